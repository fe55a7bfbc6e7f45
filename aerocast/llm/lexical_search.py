"""Ranked lexical search: the best documents for each query, term at a time.

One pass over the documents keeps, for each, its number of terms and how often each query
term occurs. Tasks then score their documents. A query's terms are taken in order of
rarity, and a document gets an accumulator when a term first meets it. Once all terms still
to come can't lift a new document to the present kth partial score, no more accumulators are
made; those that exist are updated exactly. A task returns its best ``k`` per query, which
are merged.

Queries are handled in blocks of about ``BLOCK_BYTES`` of text, so that what tasks hold of them
doesn't grow with their number; each block reads the documents once.

Scores are integers. A term that ``df`` of the ``N`` documents with terms hold weighs
``floor(1000 * ln((2N + 2) / (2df + 1)))``, times a share that grows with its count in the
document and shrinks with the document's length against the mean.

Defined results: null texts have no terms, and queries without terms give no rows. Equal
scores rank by ascending key. Documents with a null key, and queries with one, are left out.
A key on several rows stands for several documents; queries that share a key are one query.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerocast.llm.storage import stored

BLOCK_BYTES = 20_000_000
SCALE, LENGTH_SHARE = 1_000_000_000, 75  # of 100: how much a document's length counts
#: ASCII letters in lower case; all other ASCII but digits separates terms.
TERM_BYTES = bytes(c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
RESULT = "item_id bigint, doc_id bigint, score bigint"


def terms_of(text: str | None) -> list[bytes]:
    return text.encode().translate(TERM_BYTES).split() if isinstance(text, str) else []


def counted_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Number of terms of every document, and the counts of those that are numbered."""

    @F.pandas_udf("n bigint, terms array<int>, counts array<int>")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch:
                words = terms_of(text)
                held = Counter(filter(None, map(numbers.get, words)))
                found.append((len(words), list(held), list(held.values())))
            yield pd.DataFrame(found, columns=["n", "terms", "counts"])

    return docs.select("doc_id", count("text").alias("c")).select("doc_id", "c.*").where("n > 0")


class QueryBlock:
    """Queries with their weighted terms, rarest first."""

    def __init__(self, queries: dict[int, Counter], documents: int, holders: dict[int, int]) -> None:
        weigh = lambda t: math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1)))
        weights = {t: weigh(t) for t in holders}
        self.terms = {q: [(t, n * weights[t]) for t, n in sorted(c.items(), key=lambda x: (holders.get(x[0], 0), x[0]))
                          if t in weights] for q, c in queries.items()}

    def search(self, batches: Iterator[pd.DataFrame], k: int, documents: int, all_terms: int) -> Iterator[pd.DataFrame]:
        best = {q: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for q in self.terms}
        for batch in batches:
            sizes = batch["terms"].map(len).to_numpy(int)
            if not sizes.sum():
                continue
            keys = batch["doc_id"].to_numpy()
            rows = np.repeat(np.arange(len(batch)), sizes)
            terms, counts = (np.concatenate(batch[c].to_numpy()).astype(np.int64) for c in ("terms", "counts"))
            length = 100 - LENGTH_SHARE + LENGTH_SHARE * batch["n"].to_numpy() * documents // all_terms
            shares = SCALE * counts // (1000 * counts + 8 * length[rows])
            order = np.argsort(terms, kind="stable")
            found, starts = np.unique(terms[order], return_index=True)
            lists = dict(zip(found.tolist(), zip(np.split(rows[order], starts[1:]), np.split(shares[order], starts[1:]),
                                                 strict=True), strict=True))
            for query, weighted in self.terms.items():
                at, scores = self._accumulated(lists, weighted, len(batch), k, best[query][1])
                if len(at):
                    both = np.concatenate([best[query][0], keys[at]]), np.concatenate([best[query][1], scores])
                    top = np.lexsort((both[0], -both[1]))[:k]
                    best[query] = both[0][top], both[1][top]
        for query, (keys, scores) in best.items():
            if len(keys):
                yield pd.DataFrame({"item_id": query, "doc_id": keys, "score": scores})

    @staticmethod
    def _accumulated(lists: dict, weighted: list[tuple[int, int]], size: int, k: int,
                     known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a batch that may be among the best, with whole scores; ``known`` are the best scores so far."""
        present = [(*lists[t], w) for t, w in weighted if t in lists]
        to_come = sum(int(shares.max()) * w for _, shares, w in present)
        scores, held = np.zeros(size, np.int64), np.zeros(size, bool)
        floor, creating = (int(known[-1]) if len(known) == k else 0), True
        for rows, shares, weight in present:
            if creating and to_come < floor:
                creating = False
            if creating:
                held[rows] = True
            else:
                rows, shares = rows[held[rows]], shares[held[rows]]
            scores[rows] += shares * weight
            to_come -= int(shares.max()) * weight if creating else 0
            if creating and size > k:
                floor = max(floor, int(np.partition(scores, -k)[-k]))
        at = np.flatnonzero(held & (scores > 0) & (scores >= floor))
        return at, scores[at]


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 10, doc_key: str = "doc_id", query_key: str = "item_id",
                  text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores for each query: item_id, rank, doc_id, score."""
    asked = queries.where(F.col(query_key).isNotNull()).select(
        F.col(query_key).cast("long").alias("item_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    held = docs.where(F.col(doc_key).isNotNull()).select(F.col(doc_key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    blocks = max(1, -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES))
    found = [_block_results(held, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b), k) for b in range(blocks)]
    merged = found[0]
    for more in found[1:]:
        merged = merged.unionByName(more)
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return merged.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _block_results(docs: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    counts: dict[int, Counter] = {}
    for row in asked.collect():  # a block, see BLOCK_BYTES
        counts.setdefault(row["item_id"], Counter()).update(terms_of(row["text"]))
    numbers = {term: n for n, term in enumerate(sorted(set().union(*counts.values())), start=1)}
    postings = stored(counted_terms(docs, numbers), "term-counts")
    documents, all_terms = postings.agg(F.count("*"), F.sum("n")).first()
    holders = {r["term"]: r["count"] for r in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    block = QueryBlock({q: Counter({numbers[t]: n for t, n in c.items()}) for q, c in counts.items()}, documents, holders)
    return postings.mapInPandas(lambda batches: block.search(batches, k, documents, all_terms), RESULT)
