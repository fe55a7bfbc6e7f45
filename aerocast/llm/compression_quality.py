"""Quality of whole texts by how well they compress next to good and next to bad texts.

Two Zstandard dictionaries are built, from labelled good and from labelled bad texts. A text
is cut into pieces of ``PIECE_BYTES``, so that the dictionaries matter to its end and not
only where it starts; each piece is compressed with either. The difference between both
total sizes, divided by their sum, goes through a logistic curve fitted on labelled texts.

Fitting reads about ``ROWS_PER_LABEL`` labelled texts of each label, chosen by a hash of the
key. Dictionaries see up to ``PIECES_PER_TEXT`` pieces of each, spread evenly over the text;
these pieces, and one number for each of the texts, are all that reaches the driver.

Defined results: null and empty texts get the score of equal sizes. If either label is
missing, every text scores the share of good labels, or 0.5 without any labels. If a key
stands on several rows, one of its labels counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_LABEL = 3_000
PIECES_PER_TEXT = 8
PIECE_BYTES = 1_000
DICTIONARY_BYTES = 110_000
LEVEL = 3


def pieces(text: str | None) -> list[bytes]:
    whole = (text or "").encode()
    return [whole[at:at + PIECE_BYTES] for at in range(0, len(whole), PIECE_BYTES)]


def dictionary(samples: list[bytes]) -> bytes:
    """What the samples have in common; with too few for that, the samples themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[:DICTIONARY_BYTES]


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    slope: float
    bias: float

    def score(self, difference: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * difference + self.bias, -30, 30)))


def size_differences(texts: Iterator[pd.Series], good: bytes, bad: bytes) -> Iterator[pd.Series]:
    """How much smaller each text gets with the good dictionary: from -1 to 1."""
    settings = zstandard.ZstdCompressionParameters.from_level(LEVEL, write_content_size=0, write_dict_id=0)
    with_good, with_bad = (zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(d), compression_params=settings).compress for d in (good, bad))
    for batch in texts:
        found = []
        for text in batch:
            parts = pieces(text if isinstance(text, str) else None)
            a, b = sum(len(with_good(p)) for p in parts), sum(len(with_bad(p)) for p in parts)
            found.append((b - a) / max(a + b, 1))
        yield pd.Series(found, dtype=float)


def difference(text: Column, good: bytes, bad: bytes) -> Column:
    @F.pandas_udf("double")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from size_differences(batches, good, bad)

    return measure(text)


def fitted_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Weighted logistic regression on one number, by Newton steps with a light penalty on the slope."""
    spread = max(x.std(), 1e-6)
    rows, w = np.column_stack([x / spread, np.ones(len(x))]), np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        slope = rows.T @ (weight * (y - p)) - [w[0], 0]
        curve = (rows * (weight * p * (1 - p))[:, None]).T @ rows + np.diag([1.0, 1e-6])
        w += np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(w[0] / spread), float(w[1])


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                quality: str = "quality", rows: int = ROWS_PER_LABEL) -> QualityModel:
    """Learn from about ``rows`` texts of each label; ``labels`` has the key and a 0/1 label."""
    known = labels.where(F.col(quality).isin(0, 1) & F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.col(quality).cast("int").alias("quality"))
    counts = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    if len(counts) < 2:
        share = float(np.clip(counts.get(1, 0) / max(sum(counts.values()), 1) if counts else 0.5, 1e-9, 1 - 1e-9))
        return QualityModel(b"", b"", 0.0, float(np.log(share / (1 - share))))
    share = {label: min(1.0, rows / n) for label, n in counts.items()}
    limit = F.when(F.col("quality") == 1, share[1]).otherwise(share[0]) * 1_000_000
    chosen = known.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < limit).groupBy("key").agg(F.max("quality").alias("quality"))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")  # bounded by ``rows``

    @F.pandas_udf("array<binary>")
    def spread_pieces(batch: pd.Series) -> pd.Series:
        def some(all_pieces: list[bytes]) -> list[bytes]:
            at = np.unique(np.linspace(0, len(all_pieces) - 1, PIECES_PER_TEXT).astype(int)) if all_pieces else []
            return [all_pieces[i] for i in at]
        return pd.Series([some(pieces(t if isinstance(t, str) else None)) for t in batch])

    seen = texts.select("quality", spread_pieces("text").alias("pieces")).toPandas()
    samples = {label: sorted(p for row in seen[seen["quality"] == label]["pieces"] for p in row) for label in (0, 1)}
    good, bad = dictionary(samples[1]), dictionary(samples[0])
    measured = texts.select("quality", difference(F.col("text"), good, bad).alias("x")).toPandas()
    if measured["quality"].nunique() < 2:
        return QualityModel(good, bad, 0.0, 0.0)
    weight = 1 / measured["quality"].map(share).to_numpy(float)
    return QualityModel(good, bad, *fitted_curve(
        measured["x"].to_numpy(), measured["quality"].to_numpy(float), weight / weight.mean()))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score from 0 to 1; higher means that a good label is likelier."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for found in size_differences(batches, model.good, model.bad):
            yield pd.Series(model.score(found.to_numpy()))

    return score(text)
