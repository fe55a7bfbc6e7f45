"""Leakage check: a feature builder must not look into the future.

For each station with more than p rows, raise the PM2.5 value of the row at
0-based position p by a large amount and rebuild the features. Every row
dated before that row must come out identical (null equal to null). Both
builds run as ordinary Spark jobs and are compared with a null-safe join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerocast.config import PM

PERTURB_POSITION = 60
PERTURB_AMOUNT = 1000.0


def perturb(daily: DataFrame, position: int = PERTURB_POSITION, amount: float = PERTURB_AMOUNT) -> DataFrame:
    """Copy of D with pm at the given position raised, plus ``_cut`` (that row's date)."""
    w = Window.partitionBy("station_id").orderBy("date")
    pos = F.row_number().over(w) - 1
    marked = daily.withColumn("_pos", pos)
    cut = F.max(F.when(F.col("_pos") == position, F.col("date"))).over(Window.partitionBy("station_id"))
    return (
        marked.withColumn("_cut", cut)
        .withColumn(PM, F.when(F.col("_pos") == position, F.col(PM) + amount).otherwise(F.col(PM)))
        .drop("_pos")
    )


def leakage_mismatches(
    daily: DataFrame,
    builders: dict[str, Callable[[DataFrame], DataFrame]],
    position: int = PERTURB_POSITION,
) -> DataFrame:
    """One row per (builder, station_id) with rows compared and rows that differ."""
    shaken = perturb(daily, position)
    cuts = shaken.select("station_id", "_cut").where(F.col("_cut").isNotNull()).distinct()
    changed = shaken.drop("_cut")
    results = []
    for name, build in builders.items():
        base = build(daily)
        alt = build(changed)
        feats = [c for c in base.columns if c not in ("station_id", "date")]
        early = [x.join(cuts, "station_id").where(F.col("date") < F.col("_cut")) for x in (base, alt)]
        a = early[0].select("station_id", "date", *[F.col(c).alias(f"a_{c}") for c in feats])
        b = early[1].select("station_id", "date", *[F.col(c).alias(f"b_{c}") for c in feats])
        same = F.lit(True)
        for c in feats:
            same = same & F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
        compared = a.join(b, ["station_id", "date"])
        per_station = compared.groupBy("station_id").agg(
            F.count(F.lit(1)).alias("n_compared"),
            F.count_if(~same).alias("mismatches"),
        )
        results.append(
            cuts.join(per_station, "station_id", "left").select(
                F.lit(name).alias("builder"),
                "station_id",
                F.coalesce("n_compared", F.lit(0).cast("bigint")).alias("n_compared"),
                F.coalesce("mismatches", F.lit(0).cast("bigint")).alias("mismatches"),
            )
        )
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out
