"""A byte-pair vocabulary compiled, as texts need it, into a counting transducer.

A state stands for everything about the part of a word read so far that can still
change how the word splits. Reading one more byte leads to the next state, and the
transition carries by how much the number of tokens changes (a byte that completes a
merge can lower it). The last byte of a word is a symbol of its own: vocabularies
with word ends merge it differently, and it always leads back to the start state.

Texts are cut into chunks that all run side by side. A chunk that begins inside a
long unbroken word doesn't know its entry state, so it yields a map from entry states
to exit states and counts; the maps of a word compose by a parallel prefix scan.
"""

from __future__ import annotations

import json

import numpy as np

WORD_LAST = 256  # added to a byte that ends its word
START = 0
CHUNK = 512
MAX_STATES = 60_000  # the compiled table is dropped and begun anew beyond this


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


class CountingTransducer:
    """Token counts of words, equal to applying the vocabulary's merges by rank."""

    def __init__(self, tokenizer_json: str) -> None:
        model = json.loads(tokenizer_json)["model"]
        end = model.get("end_of_word_suffix") or ""
        self._rank = {tuple(pair): i for i, pair in enumerate(model["merges"])}
        letters = byte_letters()
        self._letters = letters + [x + end for x in letters]
        self._children: list[dict[str, int]] = [{}]
        self._token = [""]  # the token that a trie node completes, if any
        self._pairs: dict[tuple[str, str], bool] = {}
        for word in {*model["vocab"]}:
            if self._merged(self._split(word, end)) == [word]:
                self._insert(word, end)
        self._reset()

    def _reset(self) -> None:
        self._contexts: list[tuple] = [((0, "", 0),)]
        self._ids = {self._contexts[0]: START}
        self.next = np.full((1024, 512), -1, np.int32)
        self.delta = np.zeros((1024, 512), np.int8)

    @staticmethod
    def _split(word: str, end: str) -> list[str]:
        if end and word.endswith(end):
            body = word[: -len(end)]
            return [*body[:-1], body[-1:] + end]
        return list(word)

    def _insert(self, word: str, end: str) -> None:
        node = 0
        for x in self._split(word, end):
            if x not in self._children[node]:
                self._children[node][x] = len(self._children)
                self._children.append({})
                self._token.append("")
            node = self._children[node][x]
        self._token[node] = word

    def _merged(self, symbols: list[str]) -> list[str]:
        while len(symbols) > 1:
            rank, at = min((self._rank.get((a, b), 1 << 30), i)
                           for i, (a, b) in enumerate(zip(symbols, symbols[1:], strict=False)))
            if rank == 1 << 30:
                break
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2:]]
        return symbols

    def _stays_apart(self, left: str, right: str, right_symbols: tuple[str, ...]) -> bool:
        """Whether two neighbouring tokens are what merging their bytes gives."""
        if not left:
            return True
        key = (left, right)
        if key not in self._pairs:
            self._pairs[key] = self._merged([*left, *right_symbols]) == [left, right]
        return self._pairs[key]

    def _compile(self, state: int, symbol: int) -> None:
        """Add the transition of one state on one symbol.

        A context lists every cut from which a token can still be growing: its trie
        node, the last token before the cut, and the token count there relative to
        the count of the whole part read.
        """
        letter, grown, found = self._letters[symbol], [], None
        for node, left, count in self._contexts[state]:
            child = self._children[node].get(letter)
            if child is None:
                continue
            token = self._token[child]
            if token and found is None:
                inner = (*token[: -len(letter)], letter)
                if self._stays_apart(left, token, inner):
                    found = (token, count + 1)
            if self._children[child]:
                grown.append((child, left, count))
        if found is None:  # a byte that the vocabulary lacks gives no token
            found, grown = ("", 0), []
        last, total = found
        self.delta[state, symbol] = total
        if symbol >= WORD_LAST:
            self.next[state, symbol] = START
            return
        context = (*((n, left, c - total) for n, left, c in grown), (0, last, 0))
        to = self._ids.get(context)
        if to is None:
            to = self._ids[context] = len(self._contexts)
            self._contexts.append(context)
            if to >= len(self.next):
                self.next = np.concatenate([self.next, np.full_like(self.next, -1)])
                self.delta = np.concatenate([self.delta, np.zeros_like(self.delta)])
        self.next[state, symbol] = to

    def _run(self, symbols: np.ndarray, begin: np.ndarray, end: np.ndarray,
             entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exit state and count of each chunk from its entry state, all in step."""
        order = np.argsort(begin - end, kind="stable")  # longest first: the rest drop out at the tail
        at, length, state = begin[order], (end - begin)[order], entry[order].astype(np.int64)
        count = np.zeros(len(order), np.int64)
        live = np.searchsorted(-length, -np.arange(int(length[0]) if len(length) else 0), side="left")
        for step, n in enumerate(live):
            key = symbols.take(at[:n] + step)
            key += state[:n] * 512
            to = self.next.ravel().take(key)
            while (missing := np.flatnonzero(to < 0)).size:
                for x in set(key[missing].tolist()):
                    self._compile(x // 512, x % 512)
                to[missing] = self.next.ravel().take(key[missing])
            count[:n] += self.delta.ravel().take(key)
            state[:n] = to
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return state[back], count[back]

    def counts(self, symbols: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
        """Tokens of each text; ``symbols`` holds the bytes of all their words in a row."""
        if len(self._contexts) > MAX_STATES:
            self._reset()
        begin, inside = chunk_starts(symbols, text_ends)
        end = np.append(begin[1:], len(symbols))
        exits, counts = self._run(symbols, begin, end, np.zeros(len(begin), np.int64))
        if inside.any():
            counts = self._composed(symbols, begin, end, inside, exits, counts)
        sums = np.concatenate([[0], np.cumsum(counts)])
        return np.diff(sums[np.searchsorted(begin, np.concatenate([[0], text_ends]))])

    def _composed(self, symbols, begin, end, inside, exits, counts) -> np.ndarray:
        """Counts of chunks when each takes over the state its predecessor ends in."""
        entry, leave, total = [np.zeros(len(begin), np.int64)], [exits], [counts]
        while True:  # a map gains the exits of the map before it as entries until none is new
            coming = np.where(inside, np.roll(leave[-1], 1), START)
            fresh = np.flatnonzero(inside & ~np.any([e == coming for e in entry], axis=0))
            if not fresh.size:
                break
            e, x, c = entry[0].copy(), leave[0].copy(), total[0].copy()
            e[fresh] = coming[fresh]
            x[fresh], c[fresh] = self._run(symbols, begin[fresh], end[fresh], coming[fresh])
            entry.append(e), leave.append(x), total.append(c)
        entry, leave, total = map(np.array, (entry, leave, total))
        # slot[k, i]: the entry of chunk i that follows when the chunk before it was entered by its k-th
        before = np.roll(leave, 1, axis=1)
        slot = np.array([np.argmax(entry == row, axis=0) for row in before])
        slot[:, ~inside] = 0
        lanes = np.arange(len(begin))
        step = 1
        while step < len(begin):  # compose each map with the one `step` chunks before it
            earlier = lanes[step:] - step
            slot[:, step:] = slot[slot[:, earlier], lanes[step:]]
            step *= 2
        return total[slot[0], lanes]


def chunk_starts(symbols: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where chunks begin, and which of them begin inside a word.

    Chunks begin at texts and at the first word after each multiple of the chunk
    length; only words longer than that are cut inside.
    """
    words = np.concatenate([[0], np.flatnonzero(symbols >= WORD_LAST) + 1])
    grid = np.arange(0, len(symbols), CHUNK)
    nearest = words[np.minimum(np.searchsorted(words, grid), len(words) - 1)]
    cut = np.where(nearest - grid <= CHUNK, nearest, grid)
    begin = np.unique(np.concatenate([[0], text_ends, cut]))
    begin = begin[begin < len(symbols)]
    return begin, ~np.isin(begin, words)
