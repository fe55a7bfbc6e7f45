"""Encodings of words that recur, kept for the life of a worker within a fixed size."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

MAX_WORDS = 150_000


class WordCache:
    """Maps words to packed token ids; words not met lately are encoded in one go.

    Holds about ``max_words`` words and as many from before; those still in use move over.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], max_words: int = MAX_WORDS) -> None:
        self._encode, self._max, self._known, self._before = encode, max_words, {}, {}

    def joined(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of each text, given as its words in order."""
        if len(self._known) > self._max:
            self._known, self._before = {}, self._known
        words = set(chain.from_iterable(texts)).difference(self._known)
        again = words & self._before.keys()
        self._known.update((w, self._before[w]) for w in again)
        missing = list(words - again)
        self._known.update(zip(missing, self._encode(missing), strict=True))
        find = self._known.__getitem__
        return [b"".join(map(find, text)) for text in texts]
