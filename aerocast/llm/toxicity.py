"""Toxicity of whole texts by hostile clauses, with words and weights learned from labels.

The insult words of the grammar (``toxicity_grammar``) come from labelled texts: words,
and word beginnings, that mark toxic texts far beyond chance. A term counts once for each
different word before it, because copies of one toxic text would otherwise make all its
words look hostile. The weights of clause kinds come from a logistic fit on the same texts.

Fitting reads about ``LABELLED_ROWS`` labelled texts, chosen by a hash of the key. Words
are counted by Spark; the terms found in them and one row of clause counts for each
labelled text reach the driver.

Defined results: null and empty texts score like texts without any hostile clause; with
no labels to learn from, the grammar's own word lists and prior weights are used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.llm.toxicity_grammar import KINDS, PRIOR, WordSymbols, clause_counts

LABELLED_ROWS = 8_000
PREFIX_SIZES = (4, 5)
MIN_EVIDENCE = 14.0  # log-likelihood ratio of a term against chance
MIN_PRECISION = 0.85


@dataclass
class ToxicityModel:
    insults: frozenset[str]
    weights: np.ndarray
    bias: float

    def scores(self, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(np.log1p(counts) @ self.weights + self.bias)))


def hostile_terms(texts: DataFrame) -> list[str]:
    """Words and word beginnings that mark toxic texts; ``texts`` has key, text and toxic."""
    words = F.expr(r"regexp_extract_all(lower(text), '[\\p{L}\\p{M}\\p{N}_]+', 0)")
    pairs = texts.select("key", "toxic", words.alias("w")).select(
        "key", "toxic", F.posexplode("w").alias("i", "word"), "w").select(
        "key", "toxic", "word", F.when(F.col("i") > 0, F.col("w")[F.col("i") - 1]).otherwise("").alias("before"))
    longer = [F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in PREFIX_SIZES]
    terms = pairs.select("key", "toxic", "before", F.explode(F.array("word", *longer)).alias("term")).where("term is not null")
    by_text = terms.groupBy("term", "key", "toxic").agg(F.min("before").alias("before"))
    counted = by_text.groupBy("term").agg(
        F.approx_count_distinct(F.when(F.col("toxic") == 1, F.col("before")), 0.02).cast("double").alias("a"),
        F.sum(1 - F.col("toxic")).alias("b"))
    n, toxic = texts.agg(F.count("*"), F.sum("toxic")).first()
    share = F.lit((toxic or 0) / max(n, 1))
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    total = F.col("a") + F.col("b")
    evidence = 2 * (part(F.col("a"), total * share) + part(F.col("b"), total * (1 - share)))
    kept = counted.where((F.col("a") >= MIN_PRECISION * total) & (evidence > MIN_EVIDENCE))
    return [r["term"] for r in kept.select("term").collect()]


def fitted_weights(counts: np.ndarray, toxic: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton steps, held near the prior where labels say little."""
    x = np.column_stack([np.log1p(counts), np.ones(len(counts))])
    prior, hold = np.array([*PRIOR, -3.0]), np.array([0.02] * (len(KINDS) + 1))
    w = prior.copy()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (toxic - p) - hold * (w - prior)
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(hold)
        w += np.clip(np.linalg.solve(curve, slope), -2, 2)
    return w[:-1], float(w[-1])


def counted_clauses(text: Column, insults: frozenset[str]) -> Column:
    """Clauses of each kind, in the order of ``KINDS``."""

    @F.pandas_udf("array<int>")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        symbols = WordSymbols(insults)
        for batch in batches:
            yield pd.Series([clause_counts(t or "", symbols) for t in batch.fillna("")])

    return count(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 toxic: str = "toxic", rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Learn from the texts of about ``rows`` rows of ``labels`` (key and 0/1 label)."""
    known = labels.where(F.col(toxic).isin(0, 1)).select(F.col(key).alias("key"), F.col(toxic).cast("int").alias("toxic"))
    share = min(1.0, rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(share * 1_000_000)).dropDuplicates(["key"])
    whole = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = whole.join(F.broadcast(chosen), "key").checkpoint()  # bounded by ``rows``
    insults = frozenset(hostile_terms(texts))
    found = texts.select("toxic", counted_clauses(F.col("text"), insults).alias("n")).toPandas()
    if found.empty:
        return ToxicityModel(insults, np.array(PRIOR), -3.0)
    return ToxicityModel(insults, *fitted_weights(np.array(found["n"].tolist()), found["toxic"].to_numpy()))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1; higher means that a toxic label is likelier."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        symbols = WordSymbols(model.insults)
        for batch in batches:
            counts = np.array([clause_counts(t, symbols) for t in batch.fillna("")]).reshape(-1, len(KINDS))
            yield pd.Series(model.scores(counts))

    return score(text)
