"""Language identification by the nearest of several centroids per language.

A text is the vector of its letter trigrams (bytes of the lower-cased text, hashed into
``DIMENSIONS`` slots), damped by a square root, weighted by inverse document frequency
and scaled to length 1. Spherical k-means gives ``CENTROIDS`` centroids per language, so
that styles within a language need not share one mean. A text gets the language of the
centroid with the largest cosine, and is rejected if even that cosine is far below what
labelled texts of a similar length reach.

Fitting reads about ``ROWS_PER_LANGUAGE`` labelled texts of each language, chosen by a
hash of the key; their vectors, never more than that bound implies, go to the driver.

Defined results: null texts and texts without a letter are ``und`` with score 0 and are
rejected, and so is every text if there is nothing to learn from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 4096
CENTROIDS = 3
ROWS_PER_LANGUAGE = 800
#: A text is rejected below this share of the lowest cosine among labelled texts as long.
REJECT_SHARE = 0.35
UNKNOWN = "und"
RESULT = "lang_pred string, score double, accepted boolean"
LETTER = re.compile(r"[^\W\d_]")
LETTERS_ONLY = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def trigram_roots(text: str | None) -> np.ndarray:
    """Square roots of a text's hashed trigram counts."""
    words = b" ".join((text or "").lower().encode().translate(LETTERS_ONLY).split())
    codes = np.frombuffer(b" " + words + b" ", np.uint8).astype(np.uint32)
    grams = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(2654435761) >> np.uint32(20)
    return np.sqrt(np.bincount(grams, minlength=DIMENSIONS)).astype(np.float32)


def length_band(roots: np.ndarray) -> np.ndarray:
    """Texts in bands of trigram counts, each four times as long as the one before."""
    return (np.log2(1 + (roots**2).sum(axis=1)) / 2).astype(int)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    idf: np.ndarray
    floors: np.ndarray  # lowest accepted cosine of each length band

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        found = pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0, "accepted": False})
        known = [i for i, t in enumerate(texts) if t and LETTER.search(t)] if self.languages else []
        for at in range(0, len(known), 512):
            rows = known[at:at + 512]
            roots = np.array([trigram_roots(texts[i]) for i in rows])
            cosines = unit(roots * self.idf) @ self.centroids.T
            best, near = cosines.argmax(axis=1), np.clip(cosines.max(axis=1), 0, 1).astype(float)
            found.iloc[rows, 0] = np.array(self.languages, object)[best]
            found.iloc[rows, 1] = near
            found.iloc[rows, 2] = near >= self.floors[np.minimum(length_band(roots), len(self.floors) - 1)]
        return found


def clustered(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; each centroid starts at the row farthest from those before it."""
    centres = unit(rows.mean(axis=0, keepdims=True))
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = unit(np.array([rows[nearest == j].mean(axis=0) if (nearest == j).any() else c
                                 for j, c in enumerate(centres)]))
    return centres


def fit_language_model(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                       rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn centroids from rows with a text and a language."""
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy(F.col(lang).alias("lang")).count().collect() if r["lang"]}
    if not counts:
        return LanguageModel([], np.zeros((0, DIMENSIONS)), np.ones(DIMENSIONS), np.zeros(1))
    share = F.create_map(*[F.lit(x) for l, n in counts.items() for x in (l, min(1.0, rows_per_language / n))])
    chosen = rows.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([trigram_roots(t).astype(np.float16).tobytes() for t in texts])

    sample = chosen.select("lang", packed("text").alias("roots")).toPandas().sort_values(["lang", "roots"])
    if sample.empty:
        return LanguageModel([], np.zeros((0, DIMENSIONS)), np.ones(DIMENSIONS), np.zeros(1))
    roots = np.array([np.frombuffer(r, np.float16) for r in sample["roots"]]).astype(np.float32)
    idf = np.log((1 + len(roots)) / (1 + (roots > 0).sum(axis=0))) + 1
    vectors, spoken = unit(roots * idf), sample["lang"].to_numpy()
    centres = {name: clustered(vectors[spoken == name], CENTROIDS) for name in sorted(set(spoken))}
    centroids = np.vstack(list(centres.values())).astype(np.float32)
    near, bands = (vectors @ centroids.T).max(axis=1), length_band(roots)
    lowest = [near[bands == b].min() if (bands == b).any() else 0.0 for b in range(bands.max() + 1)]
    floors = REJECT_SHARE * np.array(lowest)
    return LanguageModel([name for name, c in centres.items() for _ in c], centroids, idf.astype(np.float32), floors)


def language(text: Column, model: LanguageModel) -> Column:
    """A struct of the predicted language, its cosine, and whether the text is accepted."""

    @F.pandas_udf(RESULT)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield model.predict([t if isinstance(t, str) else None for t in batch])

    return predict(text)
