"""Distributions of features kept as quantile sketches that merge.

A month of a station's feature is stored as one KLL sketch of a few kilobytes at most.
The distribution of any group of stations over any months then comes from merging, without
reading daily rows again. Shares of values are right to about 1.3 % for ``SIZE`` 200,
and to half a step of ``POINTS`` where fewer values than that went in. Repeated runs may
differ within that error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.config import MIN_MONTH_SCORE_ROWS, PSI_ALERT, PSI_WARN
from aerocast.operators.drift import MONITORED_FEATURES, QUANTILE_POINTS, psi_of

SIZE = 200
POINTS = 200


def monthly_sketches(features: DataFrame, size: int = SIZE) -> DataFrame:
    """One sketch for each station, month and monitored feature with values: station_id, month, feature, sketch."""
    wide = features.groupBy("station_id", F.trunc("date", "month").alias("month")).agg(
        *[F.kll_sketch_agg_double(F.col(f).cast("double"), size).alias(f) for f in MONITORED_FEATURES])
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("sketch")) for f in MONITORED_FEATURES])
    return wide.select("station_id", "month", F.inline(entries)).where(F.kll_sketch_get_n_double("sketch") > 0)


def merged(sketches: DataFrame, *keys: str) -> DataFrame:
    """Sketch and number of values of every group; tasks merge their own share first."""
    return sketches.groupBy(*keys).agg(F.kll_merge_agg_double("sketch").alias("sketch")).withColumn(
        "n", F.kll_sketch_get_n_double("sketch"))


def inner_edges(sketch: Column) -> Column:
    """Quintile edges between the lowest and highest value."""
    return F.array_distinct(F.kll_sketch_get_quantile_double(sketch, F.array(*[F.lit(p) for p in QUANTILE_POINTS[1:-1]])))


def curve(sketch: Column) -> Column:
    """``POINTS`` values that stand for equal shares of all, in order."""
    return F.kll_sketch_get_quantile_double(sketch, F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)]))


def shares(curve: Column, edges: Column) -> Column:
    """Share of a curve's values in each bin; a bin includes its upper edge."""
    up_to = F.transform(edges, lambda e: F.size(F.filter(curve, lambda v: v <= e)) / POINTS)
    return F.zip_with(F.concat(up_to, F.array(F.lit(1.0))), F.concat(F.array(F.lit(0.0)), up_to), lambda a, b: a - b)


def change_in_a_year(sketches: DataFrame, group: str) -> DataFrame:
    """How far each quarter's values moved from those of the same quarter a year before.

    ``sketches`` has ``group``, ``feature``, ``month`` and ``sketch``. Comparing like seasons
    leaves out the yearly cycle. Returns group, feature, quarter, n, n_before, psi and status;
    quarters with few values on either side are left out.
    """
    keys = [group, "feature", "quarter"]
    now = merged(sketches.withColumn("quarter", F.trunc("month", "quarter")), *keys).where(
        F.col("n") >= MIN_MONTH_SCORE_ROWS).withColumn("curve", curve(F.col("sketch")))
    before = now.select(group, "feature", F.add_months("quarter", 12).alias("quarter"), F.col("curve").alias("before"),
                        F.col("n").alias("n_before"), inner_edges(F.col("sketch")).alias("edges"))
    psi = psi_of(shares(F.col("curve"), F.col("edges")), shares(F.col("before"), F.col("edges")))
    status = F.when(F.col("psi") >= PSI_ALERT, "alert").when(F.col("psi") >= PSI_WARN, "warn").otherwise("stable")
    return now.join(before, keys).withColumn("psi", psi).select(*keys, "n", "n_before", "psi", status.alias("status"))
