"""Benchmark items that stand in training texts.

Items are indexed in shards of at most ``SHARD_ITEMS``, a bound on what is sent to every
executor; a larger benchmark takes more shards, one after another, each read against all texts
with its finds stored before the next. Every passage
of a text queries the index, and what it retrieves is verified by five-word shingles.

Defined results: null and empty texts have no items; items of fewer than five words are found
where they stand as a whole; items without any word are never found; repeated items are each found.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.llm.item_index import ItemIndex
from aerocast.llm.storage import stored

SHARD_ITEMS = 20_000
FOUND = "array<struct<item_id:bigint,overlap:double>>"


def item_indexes(items: DataFrame, key: str = "item_id", text: str = "text") -> Iterator[ItemIndex]:
    """One index per shard, built when its turn comes."""
    rows = items.where(F.col(text).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    shards = max(1, -(-rows.count() // SHARD_ITEMS))
    shards = 1 if shards == 1 else 2 * shards  # twice as many, so that uneven shards keep the bound
    of = F.pmod(F.xxhash64("key", "text"), F.lit(shards))
    for shard in range(shards):
        yield ItemIndex([tuple(r) for r in rows.where(of == shard).collect()])


def found_items(text: Column, index: ItemIndex) -> Column:
    @F.pandas_udf(FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([[{"item_id": i, "overlap": o} for i, o in index.matches(t)] for t in batch.fillna("")], dtype=object)

    return find(text)


def with_found_items(docs: DataFrame, items: DataFrame, text: str = "text", into: str = "found_items") -> DataFrame:
    """The rows with the benchmark items that each text holds and their share of shingles found."""
    found = docs.withColumn(into, F.array().cast(FOUND))
    for number, index in enumerate(item_indexes(items)):
        found = (stored(found, "found-items") if number else found).withColumn(
            into, F.concat(into, found_items(F.col(text), index)))
    return found
