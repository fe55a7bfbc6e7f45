"""Near-duplicate documents by SimHash fingerprints and a covering code.

A fingerprint has 64 bits: a bit is set if more than half the word shingles of the text
hash to a value with that bit. Two documents are linked if their fingerprints differ in
at most ``MAX_BITS`` = 3 bits, and groups are the connected components of these links.

Finding links without comparing all pairs: of two fingerprints within 3 bits, one of the
two 32-bit halves differs in at most 1 bit. The anchors for a half are the words of the
Hamming code over its lower 31 bits. This code is perfect: every value lies within 1 bit
(the covering radius) of exactly one anchor. Each fingerprint is copied to every anchor
within covering radius plus threshold, 1 + 1 = 2 bits (16 at most), so linked fingerprints
always meet at the anchor next to either, and only those at one anchor are compared.

Copies of a fingerprint are folded before that, and at an anchor every fingerprint links
to the one that first reached it, not to all it resembles, so large groups of copies or
near copies make as many links as members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from aerocast.llm.components import connected_components
from aerocast.llm.storage import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
HALF_BITS = 31  # code length; the top bit of each half takes no part in choosing anchors


def text_fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: ASCII letters in lower case, words between ASCII white space."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    size = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), (ends[size - 1:] - 1).tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash as a signed 64-bit number; null and empty texts have 0."""

    @F.pandas_udf(LongType())
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            prints = [text_fingerprint(text, shingle_words) for text in batch.fillna("")]
            yield pd.Series(np.array(prints, np.uint64).view(np.int64))

    return hashed(text)


def hex_digits(value: Column) -> Column:
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of each half within 2 bits of it, as keys, and the row each belongs to."""
    bit = np.arange(1, HALF_BITS + 1)
    keys, rows = [], []
    for half in (0, 1):
        value = ((prints >> np.uint64(32 * half)) & np.uint64((1 << HALF_BITS) - 1)).astype(np.int64)
        syndrome = np.zeros(len(value), np.int64)
        for b in bit:
            syndrome ^= np.where(value >> (b - 1) & 1, b, 0)
        near = value ^ np.where(syndrome > 0, 1 << np.maximum(syndrome - 1, 0), 0)
        keys.append(near * 2 + half), rows.append(np.arange(len(value)))
        for b in bit:  # flipping bits b and b ^ syndrome also leads to an anchor
            other = b ^ syndrome
            at = np.flatnonzero((other > b))
            keys.append((value[at] ^ (1 << (b - 1)) ^ (1 << (other[at] - 1))) * 2 + half)
            rows.append(at)
    return np.concatenate(keys), np.concatenate(rows)


def star_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that keep fingerprints together which chains of close ones connect.

    Each fingerprint is visited once, from the group's first; what it reaches leaves the
    rest at once, so a dense group costs little more than one look at its members.
    """
    links, rest = [], prints.view(np.uint64)
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        reached = [root]
        while reached and len(rest):
            close = np.bitwise_count(rest ^ reached.pop()) <= max_bits
            if close.any():
                reached.extend(rest[close])
                links.extend((int(root), int(x)) for x in rest[close])
                rest = rest[~close]
    return links


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints whose components are those of all close pairs."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the anchors cover differences of up to {MAX_BITS} bits")

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["print"].to_numpy(np.int64)
            for at in range(0, len(values), 50_000):
                part = values[at:at + 50_000]
                keys, rows = anchors(part.view(np.uint64))
                yield pd.DataFrame({"anchor": keys, "print": part[rows]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held_key, held = None, np.zeros(0, np.int64)
        for batch in batches:
            keys = np.concatenate([np.full(len(held), held_key or 0), batch["anchor"].to_numpy()])
            values = np.concatenate([held, batch["print"].to_numpy()])
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
            yield linked(values, cuts[:-1])
            held_key, held = int(keys[-1]), values[cuts[-2]:]
        yield linked(np.concatenate([held, held[:0]]), np.array([0, len(held)]))

    def linked(values: np.ndarray, cuts: np.ndarray) -> pd.DataFrame:
        found = []
        for i in np.flatnonzero(np.diff(cuts) > 1):
            found += star_links(values[cuts[i]:cuts[i + 1]], max_bits)
        pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    spread_out = prints.mapInPandas(spread, "anchor long, print long")
    at_anchors = spread_out.repartition("anchor").sortWithinPartitions("anchor")
    return at_anchors.mapInPandas(compare, "a long, b long").distinct()


def fingerprint_groups(keys_and_texts: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       max_bits: int = MAX_BITS) -> tuple[DataFrame, DataFrame]:
    """Every row's ``key`` and ``print``, and every distinct ``print`` with its smallest key (``first``) and ``component``."""
    prints = keys_and_texts.select("key", fingerprint(F.col("text"), shingle_words).alias("print")).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("key").alias("first")).checkpoint()
    groups = connected_components(close_links(distinct.select("print"), max_bits))
    return prints, distinct.join(groups, distinct["print"] == groups["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every document; a group is named by its smallest key.

    Returns ``key``, ``fingerprint`` (16 hex digits) and ``component_id``. Null, empty
    and blank texts have fingerprint zero and are linked like any other. Equal rows, and
    rows that repeat a key, come back once each. An empty table gives no rows.
    """
    prints, named = fingerprint_groups(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), shingle_words, max_bits)
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = named.join(smallest, "component").select("print", "component_id")
    return prints.join(labels, "print").select(
        F.col("key").alias(key), hex_digits(F.col("print")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Exactly one row of each near-duplicate group: the one with the smallest key.

    Every row is judged by its own text, so rows of unrelated texts stay even if they share
    a key or have none. A row without a key stays only if no row of its group has one. Where
    key and fingerprint are the same, the first text in order stays.

    The texts are not dealt anew unless so many keys go that the list of them is large.
    """
    prints, named = fingerprint_groups(docs.select(F.col(key).alias("key"), F.col(text).alias("text")))
    choice = F.min(F.struct(F.col("first").isNull(), F.col("first").alias("_key"), F.col("print").alias("_print")))
    chosen = named.groupBy("component").agg(choice.alias("c")).select("c._key", "c._print").checkpoint()
    uses = prints.select(F.col("key").alias("_key"), F.lit(1).alias("n"), F.lit(False).alias("stays")).unionByName(
        chosen.select("_key", F.lit(0).alias("n"), F.lit(True).alias("stays")))
    keys = uses.groupBy("_key").agg(F.sum("n").alias("n"), F.max("stays").alias("stays"))
    unsettled = stored(keys.where("_key is null or n > 1 or not stays"), "near-duplicates")
    once = docs.where(docs[key].isNotNull()).join(unsettled, docs[key] == unsettled["_key"], "left_anti")
    shared = unsettled.where("stays")  # keys that don't tell which of their rows stay
    if shared.isEmpty():
        return once
    rows = docs.join(shared, docs[key].eqNullSafe(shared["_key"]), "left_semi").withColumn("_print", fingerprint(F.col(text)))
    of_choice = rows[key].eqNullSafe(chosen["_key"]) & (rows["_print"] == chosen["_print"])
    one = rows.join(chosen, of_choice, "left_semi").groupBy(key, "_print").agg(
        F.min_by(F.struct(*docs.columns), F.struct(text)).alias("_row"))
    return once.unionByName(one.select("_row.*"))
