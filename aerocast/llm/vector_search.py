"""Exact top-k inner products by buckets of vectors of similar length.

Vectors are ordered by length and packed into buckets. A block of
queries reads a group of buckets from the longest vectors down. Once a query has k scores,
their smallest bounds its answer from below. For the next bucket that bound, divided by the
query's length and the bucket's greatest length, is the cosine that a vector there must
reach:

- above 1, the bucket holds no answer for this query;
- high, the leading coordinates are multiplied first, and only vectors whose remainder
  could still make up the difference are verified in full;
- low, only vectors too short for the bound are left out.

Components are scaled and rounded down to integers, so sums are exact in doubles below
2^53; longer vectors are multiplied as integers of any size, and scores beyond 64 bits
are held at its limits.

Defined results: vectors that are null or hold a null, NaN or infinite component are left
out, as query and as candidate. Shorter vectors count as padded with zeros. Ties go to the
smaller id. Repeated vectors are candidates one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerocast.llm.storage import stored

BUCKET_ROWS = 4096
QUERY_ROWS = 512
GROUP_BUCKETS = 8  # read one after another for a block of queries
HIGH_COSINE = 0.6
LEADING = 16
EXACT = 2.0**53
#: Smallest type that holds a bucket's components.
KINDS = (("i1", 127), ("i2", 32767), ("f8", float("inf")))
BUCKET = "bucket long, longest double, kind string, width int, ids binary, vectors binary"
HITS = "query_id long, vec_id long, score long"


def usable(vector: Column) -> Column:
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & whole


def packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Buckets of (id, vector), longest vectors first; each holds up to ``rows`` of them."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.iloc[at:at + rows].sort_values("id")
                width = int(part["vector"].map(len).max())
                matrix = np.zeros((len(part), width))
                for row, v in zip(matrix, part["vector"], strict=True):
                    row[: len(v)] = v
                kind = next(t for t, most in KINDS if np.abs(matrix).max(initial=0) <= most)
                yield pd.DataFrame({"bucket": [number], "longest": [part["length"].max()], "kind": [kind], "width": [width],
                                    "ids": [part["id"].to_numpy(np.int64).tobytes()],
                                    "vectors": [matrix.astype(kind).tobytes()]})
                number += 1

    lengths = vectors.withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))
    ordered = lengths.repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length"))
    return ordered.mapInPandas(pack, BUCKET)


def unpacked(ids: bytes, vectors: bytes, kind: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    names = np.frombuffer(ids, np.int64)
    return names, np.frombuffer(vectors, kind).reshape(len(names), width).astype(float)


def padded(a: np.ndarray, width: int) -> np.ndarray:
    return np.pad(a, ((0, 0), (0, width - a.shape[1])))


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    limit = np.linalg.norm(queries, axis=1).max(initial=0) * np.linalg.norm(vectors, axis=1).max(initial=0)
    if limit < EXACT:
        return queries @ vectors.T
    whole = lambda m: np.array([[int(x) for x in row] for row in m], object).reshape(m.shape)
    return np.clip(whole(queries) @ whole(vectors).T, -(1 << 63), (1 << 63) - 1)


def bucket_hits(query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, ids: np.ndarray,
                vectors: np.ndarray, longest: float, k: int) -> pd.DataFrame:
    """The k best candidates of one bucket for each query, among scores of at least its floor."""
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = padded(queries, width), padded(vectors, width)
    q_len, v_len = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    need = np.where(floors > 0, floors / np.maximum(q_len * longest, 1e-300), -1.0) * (1 - 1e-12)
    open_ = np.flatnonzero(need <= 1)
    if not len(open_):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
    query_ids, queries, floors, q_len = query_ids[open_], queries[open_], floors[open_], q_len[open_]
    cosine = need[open_].min()
    if cosine >= HIGH_COSINE and width > LEADING:
        rest = np.outer(np.linalg.norm(queries[:, LEADING:], axis=1), np.linalg.norm(vectors[:, LEADING:], axis=1))
        reach = queries[:, :LEADING] @ vectors[:, :LEADING].T + rest
        kept = np.flatnonzero((reach * (1 + 1e-12) >= floors[:, None]).any(axis=0))
    else:
        shortest = np.where(floors > 0, floors / np.maximum(q_len, 1e-300), 0).min() * (1 - 1e-12)
        kept = np.flatnonzero(v_len >= shortest)
    ids = ids[kept]
    scores = products(queries, vectors[kept])
    allowed = (scores >= floors[:, None]) & (query_ids[:, None] != ids)
    row, col = np.nonzero(allowed)
    if len(ids) > k:  # ids ascend, so among equal scores the first columns win
        ranked = np.where(allowed, scores, -np.inf).astype(float)
        least = np.partition(ranked, len(ids) - k, axis=1)[:, len(ids) - k][:, None]
        above, equal = allowed & (ranked > least), allowed & (ranked == least)
        row, col = np.nonzero(above | equal & (np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True)))
    return pd.DataFrame({"query_id": query_ids[row], "vec_id": ids[col], "score": scores[row, col].astype(np.int64)})


def top_products(vectors: DataFrame, is_query: Column, k: int, scale: int = 64, key: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """The k largest inner products of every query with all other vectors: query_id, rank, vec_id, score."""
    rows = vectors.where(usable(F.col(vector))).select(
        F.col(key).alias("id"), is_query.alias("asks"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
    buckets = stored(packed(rows.select("id", "vector"), BUCKET_ROWS), "vector-buckets")
    queries = packed(rows.where("asks").select("id", "vector"), QUERY_ROWS)
    # one small row for each bucket; every group of buckets has some of the longest vectors
    order = [r["bucket"] for r in buckets.select("bucket", "longest").orderBy(F.desc("longest"), "bucket").collect()]
    groups = -(-len(order) // GROUP_BUCKETS)
    places = [(b, i % groups, i) for i, b in enumerate(order)]
    placed = buckets.sparkSession.createDataFrame(places, "bucket long, group int, place int").join(buckets, "bucket")
    asked = queries.select(F.col("bucket").alias("block"), F.struct("ids", "vectors", "kind", "width").alias("asked"),
                           F.explode(F.sequence(F.lit(0), F.lit(max(groups, 1) - 1))).alias("group"))
    pairs = asked.join(placed, "group").repartition("block", "group").sortWithinPartitions("block", "group", "place")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, best = None, None
        for pair in (p for batch in batches for p in batch.itertuples()):
            if now != (pair.block, pair.group):
                if best:
                    yield best.hits
                now, best = (pair.block, pair.group), BestHits(*unpacked(**pair.asked), k)
            best.read(*unpacked(pair.ids, pair.vectors, pair.kind, pair.width), pair.longest)
        if best:
            yield best.hits

    merged = pairs.mapInPandas(search, HITS)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return merged.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


class BestHits:
    """The best candidates so far of one block of queries; they raise the bound for later buckets."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self._ids, self._vectors, self._k = ids, vectors, k
        self._floors = np.full(len(ids), -np.inf)
        self.hits = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)

    def read(self, ids: np.ndarray, vectors: np.ndarray, longest: float) -> None:
        new = bucket_hits(self._ids, self._vectors, self._floors, ids, vectors, longest, self._k)
        if new.empty:
            return
        both = pd.concat([self.hits, new]).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        place = both.groupby("query_id").cumcount()
        self.hits = both[place < self._k]
        last = both[place == self._k - 1]
        self._floors[np.searchsorted(self._ids, last["query_id"])] = last["score"]
