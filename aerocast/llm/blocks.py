"""Small helpers for operators that work on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_BYTES = 4_000_000


def text_blocks(texts: list[str], limit: int = BLOCK_BYTES) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``limit`` characters; a longer text is alone."""
    block, size = [], 0
    for text in texts:
        if block and size + len(text) > limit:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def ragged_take(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``flat[start:start + length]`` one after another."""
    total = int(lengths.sum())
    shift = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) if len(lengths) else 0
    return flat[np.arange(total) + shift] if total else flat[:0]
