"""A quantile forest on Spark MLlib, pooled over stations.

It follows quantile regression forests (Meinshausen 2006),
simplified: a random forest is grown on the point target, every training row
is sent down each tree (``leafCol``), each (tree, leaf) keeps approximate
quantiles of its training targets, and a new row's quantile is the mean of
its leaves' quantiles over the trees. The leaf table has at most
trees x 2^depth rows, a bound fixed by the parameters, so it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.config import QUANTILE_LEVELS, SEED, TARGET, feature_names

FOREST_PARAMS = {
    "numTrees": 40,
    "maxDepth": 6,
    "minInstancesPerNode": 10,
    "subsamplingRate": 0.8,
    "featureSubsetStrategy": "onethird",
    "seed": SEED,
}
LEAF_QUANTILE_ACCURACY = 1000


def assemble(df: DataFrame, features: Sequence[str] | None = None, out: str = "features") -> DataFrame:
    cols = list(features or feature_names())
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="keep").transform(df)


ROWS_PER_TASK = 250_000


def sized_for_fit(data: DataFrame) -> DataFrame:
    """Repartition a training frame by its size.

    Tree learners run several short jobs per tree, each with one task per
    partition, so a small frame split into many partitions pays mostly
    scheduling; a large one gets one partition per ``ROWS_PER_TASK`` rows.
    """
    n = data.count()
    return data.repartition(max(1, -(-n // ROWS_PER_TASK)))


def fit_quantile_forest(train: DataFrame, features: Sequence[str] | None = None, target: str = TARGET,
                        levels: Sequence[float] = QUANTILE_LEVELS, params: dict | None = None):
    """Grow the forest and the per-leaf quantile table. Returns (model, leaf_table)."""
    p = dict(params or FOREST_PARAMS)
    rf = RandomForestRegressor(featuresCol="features", labelCol=target, leafCol="leaves", **p)
    data = sized_for_fit(assemble(train, features).select("features", target)).persist()
    model = rf.fit(data)
    leaves = model.transform(data).select(target, F.posexplode(vector_to_array("leaves")).alias("tree", "leaf"))
    table = leaves.groupBy("tree", "leaf").agg(
        F.percentile_approx(target, list(levels), LEAF_QUANTILE_ACCURACY).alias("q")
    )
    return model, table


def predict_quantiles(model, leaf_table: DataFrame, rows: DataFrame, keys: Sequence[str],
                      features: Sequence[str] | None = None,
                      names: Sequence[str] = ("pred_lower", "pred_median", "pred_upper")) -> DataFrame:
    """Mean over trees of each row's leaf quantiles, one column per level."""
    scored = model.transform(assemble(rows.select(*keys, *(features or feature_names())), features))
    exploded = scored.select(*keys, F.posexplode(vector_to_array("leaves")).alias("tree", "leaf"))
    joined = exploded.join(F.broadcast(leaf_table), ["tree", "leaf"])
    return joined.groupBy(*keys).agg(*[F.avg(F.col("q")[i]).alias(n) for i, n in enumerate(names)])
