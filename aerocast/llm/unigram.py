"""Encoding with a piece vocabulary by the likeliest split, and decoding.

Pieces lie in a double-array trie over their UTF-8 bytes. Every piece has a log score, and
a text gets the pieces with the largest sum (Viterbi). A character that no piece covers
costs ``UNKNOWN_COST`` more than the worst piece and is written as byte pieces.

White space is marked: a space becomes "▁", one is put before the text, and decoding turns
them back. No piece has a mark after another character, so the best split of a text is that
of its words in a row, and each worker keeps the splits of words it has met.

Files of merge-ranked vocabularies hold ranks, not log scores. Their pieces get the log
share that Zipf's law gives a word of that rank.

Defined results: null and empty texts have no pieces; texts with "▁" itself decode with a
space in its place; all others decode to what they were.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from aerocast.llm.blocks import text_blocks
from aerocast.llm.word_cache import WordCache

MARK = "▁"
BLOCK_CHARS = 1_000_000  # texts that are split at a time; a longer text is alone
WORDS_AT_ONCE = 20_000
UNKNOWN_COST = 10.0
#: A marked word, a run of marks at the end, or one line break.
WORDS = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n")


class DoubleArrayTrie:
    """Nodes are slots: the child of node s for byte c is base[s] + c + 1 if check there is s."""

    def __init__(self, keys: dict[bytes, int]) -> None:
        children, values = [{}], [-1]
        for key, value in keys.items():
            node = 0
            for byte in key:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    values.append(-1)
                node = children[node][byte]
            values[node] = value
        taken, after, bases = bytearray(1), {}, [0] * len(children)
        taken[0] = 1
        for node in sorted(range(len(children)), key=lambda n: -len(children[n])):
            if codes := sorted(children[node]):
                # nodes with as many children go on from the last one; single children fill the gaps
                base = after.get(len(codes), 0)
                taken.extend(bytes(max(0, base + 100_000 - len(taken))))
                while any(taken[base + c + 1] for c in codes):
                    base += 1
                for c in codes:
                    taken[base + c + 1] = 1
                after[len(codes)] = bases[node] = base
        size = len(taken) + 257
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.value = np.full(size, -1, np.int32)
        slot = [0] * len(children)
        for node, below in enumerate(children):  # parents come before their children
            self.base[slot[node]], self.value[slot[node]] = bases[node], values[node]
            for c, child in below.items():
                slot[child] = bases[node] + c + 1
                self.check[slot[child]] = slot[node]

    def matches(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and value of every key that begins at one of the starts."""
        found, node, at = [], np.zeros(len(starts), np.int64), starts
        end = starts
        while len(at):
            inside = end < len(data)
            node, at, end = node[inside], at[inside], end[inside]
            to = self.base[node] + data[end] + 1
            good = (to < len(self.check)) & (self.check[np.minimum(to, len(self.check) - 1)] == node)
            node, at, end = to[good], at[good], end[good] + 1
            hit = self.value[node] >= 0
            found.append((at[hit], end[hit], self.value[node[hit]]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (starts, starts, starts)


class PieceEncoder:
    """Splits and joins texts with the pieces of one vocabulary file."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.byte_ids = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if model.is_byte(i)}
        normal = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = np.array([model.get_score(i) for i in ids], np.float32)
        self.scores = zipf_scores(scores, normal) if is_ranked(scores[normal]) else scores
        self.unknown_score = np.float32(self.scores[normal].min() - UNKNOWN_COST)
        self.unknown_id = model.unk_id()
        if any(MARK in self.pieces[i].lstrip(MARK) for i in normal):
            raise ValueError("this vocabulary has pieces across words")
        self.trie = DoubleArrayTrie({self.pieces[i].encode(): i for i in normal})
        self._words = WordCache(self._encode_words)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        found = []
        for block in text_blocks(texts, BLOCK_CHARS):
            words = [WORDS.findall(self.model.normalize(text)) for text in block]
            found += [np.frombuffer(ids, np.int32) for ids in self._words.joined(words)]
        return found

    def _encode_words(self, words: list[str]) -> list[bytes]:
        return [ids for at in range(0, len(words), WORDS_AT_ONCE)
                for ids in self._best_splits(words[at:at + WORDS_AT_ONCE])]

    def _best_splits(self, words: list[str]) -> list[bytes]:
        """Viterbi over all words side by side; each word is followed by a zero byte."""
        coded = [w.encode() for w in words]
        data = np.frombuffer(b"\0".join(coded) + b"\0", np.uint8).astype(np.int64)
        sizes = np.array([len(w) for w in coded])
        first = np.cumsum(sizes + 1) - sizes - 1
        inside = np.ones(len(data), bool)
        inside[first + sizes] = False
        chars = np.flatnonzero(inside & ((data & 0xC0) != 0x80))
        width = 1 + (data[chars] >= 0xC0) + (data[chars] >= 0xE0) + (data[chars] >= 0xF0)
        start, end, piece = self.trie.matches(data, chars)
        covered = np.isin(chars, start[(end - start) == width[np.searchsorted(chars, start)]])
        bare = chars[~covered]
        start, end = np.concatenate([start, bare]), np.concatenate([end, bare + width[~covered]])
        piece = np.concatenate([piece, np.full(len(bare), self.unknown_id)])
        score = np.where(piece == self.unknown_id, self.unknown_score, self.scores[piece]).astype(np.float32)
        word = np.searchsorted(first, start, side="right") - 1
        order = np.lexsort((end, start - first[word]))
        start, end, piece, score, depth = start[order], end[order], piece[order], score[order], (start - first[word])[order]
        best, back = np.full(len(data) + 1, -np.inf, np.float32), np.full(len(data) + 1, -1)
        best[first] = 0
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(depth)) + 1, [len(depth)]])
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):  # ends differ among pieces at one depth
            reached = best[start[a:b]] + score[a:b]
            better = np.flatnonzero(reached > best[end[a:b]])
            best[end[a:b][better]] = reached[better]
            back[end[a:b][better]] = a + better
        at, live, steps = first + sizes, np.arange(len(words)), []
        while len(live):
            live, at = live[at > first[live]], at[at > first[live]]
            edge = back[at]
            steps.append((live, edge))
            at = start[edge]
        owner, edge = (np.concatenate(x)[::-1] for x in zip(*steps, strict=True))
        order = np.argsort(owner, kind="stable")
        owner, edge = owner[order], edge[order]
        ids = piece[edge].astype(np.int32)
        cuts = np.searchsorted(owner, np.arange(len(words) + 1))
        split = [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        for w in set(owner[ids == self.unknown_id].tolist()):
            at = slice(cuts[w], cuts[w + 1])
            split[w] = self._with_bytes(ids[at], start[edge[at]] - first[w], end[edge[at]] - first[w], coded[w])
        return [x.tobytes() for x in split]

    def _with_bytes(self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, word: bytes) -> np.ndarray:
        found = []
        for i, a, b in zip(ids.tolist(), starts, ends, strict=True):
            found += [self.byte_ids[c] for c in word[a:b]] if i == self.unknown_id and self.byte_ids else [i]
        return np.array(found, np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids: byte pieces joined to characters, marks turned to spaces."""
        data = b"".join(map(self._piece_bytes.__getitem__, ids))
        return data.decode(errors="replace").replace(MARK, " ").removeprefix(" ")

    @functools.cached_property
    def _piece_bytes(self) -> list[bytes]:
        single = {i: bytes([b]) for b, i in self.byte_ids.items()}
        return [single.get(i, b"" if self.model.is_control(i) else p.encode()) for i, p in enumerate(self.pieces)]


def is_ranked(scores: np.ndarray) -> bool:
    """Merge-ranked files count down from 0 in whole steps."""
    common = scores[scores > -1e8]
    return len(common) > 2 and bool((common == np.round(common)).all())


def zipf_scores(ranks: np.ndarray, normal: list[int]) -> np.ndarray:
    place = np.minimum(-ranks, len(ranks)) + 2.7
    share = 1 / place[normal]
    return (-np.log(place) - np.log(share.sum())).astype(np.float32)


@functools.lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder for each worker process."""
    return PieceEncoder(path)


def listed(pieces: list[np.ndarray]) -> pa.ListArray:
    """Ids of several texts as one Arrow array, without a Python object for each id."""
    ends = np.cumsum([0, *map(len, pieces)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *pieces])))


def encode_pieces(text: Column, model_path: str) -> Column:
    """Piece ids of a text."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in blocks_of(batches):
            yield listed(piece_encoder(model_path).encode(texts))

    return encode(text)


def blocks_of(batches: Iterator[pa.Array]) -> Iterator[list[str]]:
    """The texts of Arrow batches in small blocks, with nulls as empty texts."""
    for batch in batches:
        yield from text_blocks(batch.fill_null("").to_pylist(), BLOCK_CHARS)


def decode_pieces(ids: Column, model_path: str) -> Column:
    """The text of piece ids; null for null."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([None if x is None else piece_encoder(model_path).decode(x) for x in batch], dtype=object)

    return decode(ids)


def checked_pieces(text: Column, model_path: str) -> Column:
    """A struct of a text's piece ids and whether decoding them restores the text."""

    @F.arrow_udf("pieces array<int>, restored boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in blocks_of(batches):
            coder = piece_encoder(model_path)
            pieces = coder.encode(texts)
            same = pa.array([coder.decode(ids) == t for ids, t in zip(pieces, texts, strict=True)], pa.bool_())
            yield pa.StructArray.from_arrays([listed(pieces), same], ["pieces", "restored"])

    return encode(text)
