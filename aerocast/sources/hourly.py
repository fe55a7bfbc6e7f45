"""Clean hourly table from the landed air feed.

The feed lands rows in arrival batches: whole rows repeat, hours get revised
with later ``ingested_at`` and NaN stands for a missing value. The clean table
keeps one row per (station_id, ts): the latest arrival, ties broken by the
greatest pm2_5 then pm10 with null lowest. The choice is a ``max`` over a
struct, so the result does not depend on row order or repetition. Spark sorts
rows for such an aggregate. They are dealt by station first, so they are sorted
once, in partitions of bounded size, and not also in every split of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.functions.nulls import nan_to_null
from aerocast.functions.timecols import utc_date

CLEAN_HOURLY_COLUMNS = ("station_id", "ts", "city_id", "pm2_5", "pm10", "ingested_at")


def clean_hourly(air_hourly: DataFrame, dealt_by: tuple[str, ...] = ()) -> DataFrame:
    """One row per (station_id, ts), latest revision wins, NaN read as null.

    ``dealt_by`` names columns that follow from ``ts`` and by which the rows are partitioned
    already; they are kept, and the rows stay where they are.
    """
    rows = air_hourly.select(
        *dealt_by,
        "station_id",
        "ts",
        "city_id",
        nan_to_null(F.col("pm2_5")).alias("pm2_5"),
        nan_to_null(F.col("pm10")).alias("pm10"),
        "ingested_at",
    )
    if not dealt_by:
        rows = rows.repartition("station_id")
    best = F.max(F.struct("ingested_at", "pm2_5", "pm10", "city_id")).alias("best")
    return rows.groupBy(*dealt_by, "station_id", "ts").agg(best).select(
        *dealt_by,
        "station_id",
        "ts",
        "best.city_id",
        "best.pm2_5",
        "best.pm10",
        "best.ingested_at",
    )


def write_clean_hourly(clean: DataFrame, path: str) -> None:
    """Write the clean hourly table partitioned by UTC date of ``ts``.

    Only the partitions present in ``clean`` are replaced (dynamic partition
    overwrite), so a rerun or a restart after a stop rewrites the same files
    and never doubles rows.
    """
    (
        clean.withColumn("day", utc_date(F.col("ts")))
        .hint("rebalance", F.col("day"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )
