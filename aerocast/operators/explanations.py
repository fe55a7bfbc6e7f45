"""Shapley values of boosted-tree forecasts: how much each input moves one prediction.

A tree's prediction is a sum over its root-to-leaf paths. Along one path a feature either
lets the row pass (1) or not (0) if it is known, and passes the share of training rows
that went that way if it isn't. With so few features on a path, the average over all
orders in which features become known is a short polynomial per path, so no coalition is
ever enumerated and all rows are done at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.operators.boosting import TreeModel

ROWS_AT_ONCE = 64


class TreePaths:
    """All root-to-leaf paths of a model, with one slot for each different feature of a path."""

    def __init__(self, model: TreeModel) -> None:
        trees, leaves = model.value.shape
        self.depth = leaves.bit_length() - 1
        reach = [model.rows]
        while reach[0].shape[1] > 1:
            reach.insert(0, reach[0].reshape(trees, -1, 2).sum(axis=2))
        leaf = np.arange(leaves)
        used = model.rows > 0
        paths = []
        for level in range(self.depth):
            node = leaf >> (self.depth - level)
            inner = node + 2**level - 1
            right = (leaf >> (self.depth - level - 1)) & 1
            came, went = reach[level][:, node], reach[level + 1][:, leaf >> (self.depth - level - 1)]
            paths.append((model.split[:, inner], model.limit[:, inner], np.broadcast_to(right, used.shape),
                          np.divide(went, came, out=np.ones_like(came, dtype=float), where=came > 0)))
        pick = lambda k: np.stack([p[k][used] for p in paths], axis=1)
        self.feature, self.limit, self.right, self.share = pick(0), pick(1), pick(2).astype(bool), pick(3)
        self.value = model.value[used]
        # a feature met again joins its first slot; the later slot then stands for no feature
        self.slot = np.array([[next(j for j in range(i + 1) if row[j] == row[i]) for i in range(self.depth)]
                              for row in self.feature]).reshape(-1, self.depth)
        self.unknown = np.ones_like(self.share)
        for i in range(self.depth):
            np.multiply.at(self.unknown, (np.arange(len(self.slot)), self.slot[:, i]), self.share[:, i])
        self.base = model.base + float((self.value * self.unknown.prod(axis=1)).sum())

    def impacts(self, x: np.ndarray, n_features: int) -> np.ndarray:
        """Shapley value of every feature, for every row of ``x``."""
        passes = (x[:, self.feature] > self.limit) == self.right
        known = np.ones(passes.shape)
        for i in range(self.depth):
            for j in range(i + 1):
                known[:, :, j] *= np.where(self.slot[:, i] == j, passes[:, :, i], 1.0)
        found = np.zeros((len(x), n_features))
        weights = [factorial(k) * factorial(self.depth - 1 - k) / factorial(self.depth) for k in range(self.depth)]
        for j in range(self.depth):
            by_size = [np.ones(passes.shape[:2])]  # products over the other slots, by how many of them are known
            for i in set(range(self.depth)) - {j}:
                without, within = self.unknown[:, i], known[:, :, i]
                by_size = [(by_size[k] * without if k < len(by_size) else 0) + (by_size[k - 1] * within if k else 0)
                           for k in range(len(by_size) + 1)]
            average = sum(w * p for w, p in zip(weights, by_size, strict=True))
            part = self.value * (known[:, :, j] - self.unknown[:, j]) * average
            for row, impact in enumerate(part):
                found[row] += np.bincount(self.feature[:, j], impact, n_features)
        return found


def top_impacts(rows: DataFrame, model: TreeModel, n: int) -> DataFrame:
    """The ``n`` features with the greatest absolute impact on each row's prediction.

    ``rows`` has station_id, date and the model's features. Ties go to the feature that
    comes first in the model. Adds ``base_value``, the prediction when nothing is known,
    and ``other_impact``, the sum of the impacts that are not listed.
    """
    schema = ("station_id bigint, date date, rank int, feature string, value double, impact double, "
              "base_value double, other_impact double")

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        paths, names = TreePaths(model), np.array(model.features)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                some = batch.iloc[at:at + ROWS_AT_ONCE]
                x = some[model.features].to_numpy(dtype=float, na_value=np.nan)
                impacts = paths.impacts(x, len(names))
                order = np.argsort(-np.abs(impacts), axis=1, kind="stable")[:, :n]
                listed = np.take_along_axis(impacts, order, axis=1)
                k = order.shape[1]
                yield pd.DataFrame({
                    "station_id": np.repeat(some["station_id"].to_numpy(), k), "date": np.repeat(some["date"].to_numpy(), k),
                    "rank": np.tile(np.arange(1, k + 1), len(some)), "feature": names[order].ravel(),
                    "value": np.take_along_axis(x, order, axis=1).ravel(), "impact": listed.ravel(), "base_value": paths.base,
                    "other_impact": np.repeat(impacts.sum(axis=1) - listed.sum(axis=1), k)})

    features = [F.col(f).cast("double").alias(f) for f in model.features]
    return rows.select("station_id", "date", *features).mapInPandas(explain, schema)
