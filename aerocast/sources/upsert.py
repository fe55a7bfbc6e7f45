"""Merging fresh payload rows into the stored current tables.

The merge itself is a union of both sides tagged with their arrival time and
source, reduced per key by ``max`` over a struct: the later arrival wins and
on a tie the payload row wins. Applying the same payload set twice gives the
same table.

``upsert_partitions`` persists such a merge without rewriting the whole
table: it reads only the partitions the fresh rows touch, merges, stages the
result and overwrites just those partitions (dynamic partition overwrite).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from aerocast.config import WEATHER_COLUMNS
from aerocast.functions.timecols import utc_date

PAYLOAD_WINS = 1
STORED = 0


def merge_latest(stored: DataFrame, fresh: DataFrame, keys: list[str], values: list[str], time_col: str) -> DataFrame:
    """Per key the row with the later ``time_col``; on equal time the fresh row."""
    tagged = stored.select(*keys, F.col(time_col).alias("_t"), F.lit(STORED).alias("_src"), *values).unionByName(
        fresh.select(*keys, F.col(time_col).alias("_t"), F.lit(PAYLOAD_WINS).alias("_src"), *values)
    )
    best = F.max(F.struct("_t", "_src", *values)).alias("b")
    return tagged.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"b.{v}").alias(v) for v in values], F.col("b._t").alias(time_col)
    )


def weather_upsert(current: DataFrame, payload_days: DataFrame) -> DataFrame:
    """Current weather merged with parsed payload days, newer fetch replacing older values."""
    values = list(WEATHER_COLUMNS)
    return merge_latest(current, payload_days, ["station_id", "date"], values, "fetched_at")


def air_upsert(clean_hourly: DataFrame, payload_readings: DataFrame) -> DataFrame:
    """Clean hourly rows merged with parsed payload readings; ``arrival`` is the winner's time."""
    stored = clean_hourly.select("station_id", "ts", "pm2_5", "pm10", F.col("ingested_at").alias("arrival"))
    fresh = payload_readings.select("station_id", "ts", "pm2_5", "pm10", F.col("fetched_at").alias("arrival"))
    return merge_latest(stored, fresh, ["station_id", "ts"], ["pm2_5", "pm10"], "arrival")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def upsert_partitions(
    spark: SparkSession,
    table_path: str,
    fresh: DataFrame,
    keys: list[str],
    values: list[str],
    time_col: str,
    partition_col: str,
    staging_root: str,
) -> None:
    """Merge ``fresh`` into the Parquet table at ``table_path``, rewriting touched partitions only.

    ``fresh`` must carry ``partition_col``. The merged partitions are first
    written under ``staging_root`` (a shared folder) so the table is never
    read and overwritten by the same job stage.
    """
    stored = _read_or_none(spark, table_path)
    cols = [*keys, *values, time_col, partition_col]
    fresh = fresh.select(*cols)
    if stored is None:
        merged = merge_latest(fresh.limit(0), fresh, keys, [*values, partition_col], time_col)
    else:
        touched = fresh.select(partition_col).distinct()
        old = stored.join(touched, partition_col, "left_semi").select(*cols)
        merged = merge_latest(old, fresh, keys, [*values, partition_col], time_col)
    stage = f"{staging_root.rstrip('/')}/upsert-{uuid.uuid4().hex}"
    merged.hint("rebalance", F.col(partition_col)).write.mode("overwrite").partitionBy(partition_col).parquet(stage)
    (
        spark.read.parquet(stage)
        .select(*cols)
        .hint("rebalance", F.col(partition_col))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(table_path)
    )


def upsert_hourly_table(spark: SparkSession, table_path: str, payload_readings: DataFrame, stations: DataFrame,
                        staging_root: str) -> None:
    """Upsert parsed payload readings into the clean hourly table that the landing job writes."""
    fresh = payload_readings.join(stations.select("station_id", "city_id"), "station_id", "left").select(
        "station_id", "city_id", "ts", "pm2_5", "pm10", F.col("fetched_at").alias("ingested_at")
    ).withColumn("day", utc_date(F.col("ts")))
    upsert_partitions(spark, table_path, fresh, ["station_id", "ts"], ["city_id", "pm2_5", "pm10"], "ingested_at", "day",
                      staging_root)


def upsert_weather_table(spark: SparkSession, table_path: str, payload_days: DataFrame, staging_root: str) -> None:
    """Upsert parsed payload weather days into the stored weather table (partitioned by month)."""
    fresh = payload_days.select("station_id", "date", *WEATHER_COLUMNS, "fetched_at").withColumn(
        "month", F.trunc("date", "month")
    )
    upsert_partitions(
        spark, table_path, fresh, ["station_id", "date"], list(WEATHER_COLUMNS), "fetched_at", "month", staging_root
    )
