"""Collocations: phrases of two to five words that stand together more often than chance has it.

Every word and every run of words has a Rabin-Karp fingerprint, taken from prefix sums of
polynomials over whole batches of text, so no phrase is built as a string to be counted.
Tasks fold equal fingerprints and Spark adds them up, with one occurrence (document and word
number) of each phrase. Only phrases that are frequent get materialised, by cutting each from the
text of its occurrence. Two fingerprints with different bases go together, and the text cut out must
have both again, so different phrases are never taken for one.

Three passes read the texts: for words; for pairs of frequent words, by one fingerprint and
without an occurrence, to learn which may be frequent; and for phrases whose pairs all are. Which fingerprints are frequent reaches the tasks as a bitmap of
fixed size. It may let a rare one through, which only costs work: counts are exact.

Defined results: a null text has no words; a null language is ``und``. A document with a
null key, or a key on several rows, counts like any other. Phrases never cross the marks
``. , ; : ! ?`` or line ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerocast.llm.blocks import text_blocks
from aerocast.llm.storage import stored

MAX_WORDS = 5
BITMAP_BITS = 2**26
BLOCK_CHARS = 1_000_000
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)  # odd, so each has an inverse modulo 2^64
#: Zero for bytes within words, 1 for blanks, 2 for marks that end a phrase.
ROLE = np.array([1 if c in b" \t" else 2 if c in b".,;:!?\n\x0b\x0c\r" else 0 for c in range(256)], np.uint8)
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint64)
UNKNOWN = "und"
COUNTED = "lang string, words int, a bigint, b bigint, count bigint, seen bigint"
PAIR_BITS = 40  # of a pair's fingerprint, to learn which may be frequent; pairs that share them only count too high
AT_BITS, ROW_BITS = 27, 36  # an occurrence in one number: the word, and a hash of the document


@cache
def _all_powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _powers(base: int, n: int) -> np.ndarray:
    return _all_powers(base, 1 << max(n, 2).bit_length())[:n]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial fingerprint of each run ``values[start:end]``, the same wherever the run stands."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(base, len(values)), dtype=np.uint64)])
    return (sums[ends] - sums[starts]) * _powers(pow(base, -1, 2**64), len(values) + 1)[starts]


@dataclass
class Words:
    """The words of several texts: fingerprints, text and phrase they belong to, and byte range."""

    prints: list[np.ndarray]
    text: np.ndarray
    part: np.ndarray
    first: np.ndarray  # number of the text's first word
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Words:
        """``texts`` are joined by line ends, which no phrase crosses."""
        codes = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        role = ROLE[codes]
        edge = np.diff(np.concatenate([[1], (role > 0).view(np.int8), [1]]))
        starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        limits = np.cumsum([len(t) + 1 for t in texts])
        text = np.searchsorted(limits, starts, side="right")
        low = LOWER[codes] + np.uint64(1)
        prints = [_mixed(_runs(low, starts, ends, b) + (ends - starts).astype(np.uint64)) for b in BASES]
        return cls(prints, text, np.cumsum(role == 2)[starts], np.searchsorted(text, np.arange(len(texts))), starts, ends)

    def phrases(self, n: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """First words of all runs of ``n`` words within a phrase, and their fingerprints."""
        at = np.arange(max(len(self.part) - n + 1, 0))
        at = at[self.part[at] == self.part[at + n - 1]]
        if n == 1:
            return at, self.prints
        return at, [_mixed(_runs(p, at, at + n, b) + np.uint64(n)) for p, b in zip(self.prints, BASES, strict=True)]


def folded_phrases(docs: DataFrame, sizes: tuple[int, ...], frequent: np.ndarray | None) -> DataFrame:
    """Phrases of the given numbers of words by fingerprint, folded within each block of text.

    ``frequent`` marks the fingerprints of parts that a phrase must consist of: words for
    pairs, pairs for longer phrases.
    """
    shared = None if frequent is None else docs.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang", sort=False):
                numbers, at = rows["row"].to_numpy(), 0
                for texts in text_blocks(rows["text"].tolist(), BLOCK_CHARS):
                    words = Words.of([t.encode() for t in texts])
                    yield from _folded(words, sizes, shared, str(lang), numbers[at:at + len(texts)])
                    at += len(texts)

    return docs.mapInPandas(count, COUNTED)


def _folded(words: Words, sizes: tuple[int, ...], shared, lang: str, numbers: np.ndarray) -> Iterator[pd.DataFrame]:
    """Equal phrases of a block as one row each."""
    part_size = min(max(sizes) - 1, 2)  # parts that must be frequent: words of pairs, pairs of all phrases
    common = None
    if shared is not None:
        at, prints = words.phrases(part_size)
        common = np.zeros(len(words.part) + 1, bool)
        common[at] = marked(shared.value, prints[0].view(np.int64))
    for n in sizes:
        at, (a, b) = words.phrases(n)
        if common is not None:
            kept = np.logical_and.reduce([common[at + i] for i in range(n - part_size + 1)])
            at, a, b = at[kept], a[kept], b[kept]
        if not len(at):
            continue
        order = np.lexsort((b, a))
        a, b, at = a[order], b[order], at[order]
        new = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
        seen = at[new]
        yield pd.DataFrame({"lang": lang, "words": np.int32(n), "a": a[new].view(np.int64), "b": b[new].view(np.int64),
                            "count": np.diff(np.append(new, len(at))),
                            "seen": (numbers[words.text[seen]] << AT_BITS) + seen - words.first[words.text[seen]]})


def with_rare_ones_folded(counts: DataFrame, least: int) -> DataFrame:
    """Words with at least ``least`` occurrences; all others of a language as one row without fingerprint."""
    kept = lambda c: F.when(F.col("count") >= least, F.col(c)).alias(c)
    return counts.select("lang", kept("a"), kept("b"), "count").groupBy("lang", "a", "b").agg(F.sum("count").alias("count"))


def bitmap_of(rows: DataFrame, number: str) -> np.ndarray:
    """A bit for the number in every row, by its last digits; the size doesn't depend on how many there are."""
    slot = F.col(number).bitwiseAND(F.lit(BITMAP_BITS - 1)) + 1
    parts = rows.where(F.col(number).isNotNull()).groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    whole = np.zeros(BITMAP_BITS // 8, np.uint8)
    for part in parts:
        bits = np.frombuffer(part["bits"], np.uint8)
        start = (part["bucket"] - 1) * len(bits)
        whole[start:start + len(bits)] = bits
    return whole


def marked(bitmap: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    slots = numbers & (BITMAP_BITS - 1)
    return (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 > 0


PRINTS = "struct<a:bigint,b:bigint>"
TEXTS = (f"lang string, words int, a bigint, b bigint, count bigint, phrase string, "
         f"cuts array<struct<k:int,left:{PRINTS},right:{PRINTS}>>, inner array<{PRINTS}>")


def _phrase_row(words: Words, text: bytes, want) -> dict | None:
    """A phrase cut from the text of its occurrence, with the fingerprints of its parts, if it is the right one."""
    lowered = LOWER[np.frombuffer(text, np.uint8)].astype(np.uint8).tobytes()
    at, n = want["at"], want["words"]
    phrase = b" ".join(lowered[words.starts[i]:words.ends[i]] for i in range(at, min(at + n, len(words.starts))))
    own = Words.of([phrase])
    prints = {(int(i), size): {"a": int(a), "b": int(b)} for size in range(1, n + 1)
              for i, a, b in zip(*(lambda at, p: (at, *(x.view(np.int64) for x in p)))(*own.phrases(size)), strict=True)}
    if prints.get((0, n)) != {"a": want["a"], "b": want["b"]}:
        return None
    return {"words": n, "a": want["a"], "b": want["b"], "count": want["count"], "phrase": phrase.decode(),
            "cuts": [{"k": k, "left": prints[0, k], "right": prints[k, n - k]} for k in range(1, n)],
            "inner": [p for (_, size), p in prints.items() if 1 < size < n]}


def materialised(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Frequent phrases as text, from the one document that each points to."""
    word = F.col("seen").bitwiseAND(F.lit(2**AT_BITS - 1)).alias("at")
    wanted = phrases.groupBy(F.shiftright("seen", AT_BITS).alias("row")).agg(
        F.collect_list(F.struct(word, "words", "a", "b", "count")).alias("wanted"))
    rows = docs.sparkSession.sparkContext.broadcast(bitmap_of(wanted, "row"))

    @F.pandas_udf("boolean")
    def pointed_at(numbers: pd.Series) -> pd.Series:
        return pd.Series(marked(rows.value, numbers.to_numpy()))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                text = row.text.encode()
                words = Words.of([text])
                found = [r | {"lang": row.lang} for w in row.wanted if (r := _phrase_row(words, text, w))]
                if found:
                    yield pd.DataFrame(found)[["lang", "words", "a", "b", "count", "phrase", "cuts", "inner"]]

    return docs.where(pointed_at("row")).join(wanted, "row").select("lang", "text", "wanted").mapInPandas(cut, TEXTS).dropDuplicates(["lang", "a", "b"])


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, key: str = "doc_id", text: str = "text",
                 lang: str = "lang") -> DataFrame:
    """Each language's phrases that hold together best: lang, rank, phrase, a, l, r, n, score.

    A phrase with ``a`` occurrences, cut into parts with ``l`` and ``r``, scores
    ``1000 * a * n / (l * r)`` for a language of ``n`` words; its weakest cut counts. Phrases
    that occur only within a longer one are left out.
    """
    whole = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"), F.xxhash64(key, text).bitwiseAND(F.lit(2**ROW_BITS - 1)).alias("row"))
    total = F.sum("count").alias("count")
    singles = stored(with_rare_ones_folded(
        folded_phrases(whole, (1,), None).groupBy("lang", "a", "b").agg(total), least), "word-counts")
    short = F.col("a").bitwiseAND(F.lit(2**PAIR_BITS - 1)).alias("a")
    pairs = folded_phrases(whole, (2,), bitmap_of(singles, "a")).select(short, "count").groupBy("a").agg(total).where(F.col("count") >= least)
    found = stored(folded_phrases(whole, tuple(range(2, MAX_WORDS + 1)), bitmap_of(pairs, "a")).groupBy(
        "lang", "words", "a", "b").agg(total, F.min("seen").alias("seen")).where(F.col("count") >= least), "phrase-counts")
    phrases = stored(materialised(whole, found), "phrases")

    counts = singles.where("a is not null").unionByName(found.select("lang", "a", "b", "count"))
    part = lambda side, name: counts.select("lang", F.struct("a", "b").alias(side), F.col("count").alias(name))
    cuts = phrases.select("lang", "a", "b", "phrase", "count", F.inline("cuts")).join(part("left", "l"), ["lang", "left"]).join(
        part("right", "r"), ["lang", "right"]).join(singles.groupBy("lang").agg(F.sum("count").alias("n")), "lang")
    exact = lambda c: f"cast({c} as decimal(19, 0))"
    score = F.expr(f"cast(1000 * {exact('count')} * {exact('n')} div ({exact('l')} * {exact('r')}) as bigint)")
    weakest = cuts.withColumn("score", score).groupBy("lang", "a", "b", "phrase", "count", "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    around = phrases.select("lang", "count", F.inline("inner")).groupBy("lang", "a", "b").agg(F.max("count").alias("around"))
    free = weakest.join(around, ["lang", "a", "b"], "left").where("around is null or around < count")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("count"), "phrase")
    return free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", F.col("count").alias("a"), "cut.l", "cut.r", "n", "cut.score")
