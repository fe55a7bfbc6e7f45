"""Continuous landing of hourly readings with restart-safe, idempotent upserts.

Late rows of any age must still replace older values, so a watermark that
drops old keys would be wrong, and streaming state keyed by every
(station, hour) would grow without bound. Instead the stored tables are the
state: each micro-batch (``foreachBatch``) is reduced to one row per key and
merged into the clean hourly table, rewriting only the UTC-day partitions it
touches. The merge keeps the latest ``ingested_at`` (ties: greatest pm2_5,
then pm10), an associative and idempotent choice, so a batch replayed after a
stop yields the same table and repeats never double rows. The daily means and
bands of the touched days are then recomputed from the clean table and
overwritten by day, and alert events are written per batch id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from aerocast.functions import aqi
from aerocast.functions.timecols import utc_date
from aerocast.operators.daily import daily_means
from aerocast.sources.hourly import clean_hourly

AIR_HOURLY_SCHEMA = StructType(
    [
        StructField("station_id", LongType()),
        StructField("city_id", IntegerType()),
        StructField("ts", TimestampType()),
        StructField("pm2_5", DoubleType()),
        StructField("pm10", DoubleType()),
        StructField("ingested_at", TimestampType()),
    ]
)

CLEAN_COLUMNS = ["station_id", "ts", "city_id", "pm2_5", "pm10", "ingested_at"]
# the same with like values side by side, as shuffled blocks then compress better
SHUFFLED_COLUMNS = ["city_id", "station_id", "pm2_5", "pm10", "ts", "ingested_at"]


def hourly_source(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed hourly Parquet files of a folder as they arrive; ``folder`` may also be a single file.

    Spark takes a plain path for a folder. As a pattern that matches only itself it may be either.
    """
    reader = spark.readStream.schema(AIR_HOURLY_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder[:-1]}[{folder[-1]}]")


class HourlyLanding:
    """Paths of the stored tables a landing stream maintains under one root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.clean = f"{self.root}/clean_hourly"
        self.daily = f"{self.root}/daily_means"
        self.alerts = f"{self.root}/daily_alerts"
        self.events = f"{self.root}/alert_events"
        self.checkpoint = f"{self.root}/checkpoint"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _overwrite_days(df: DataFrame, path: str, day_col: str, reads_target: bool = False, dealt: bool = False) -> None:
    """Overwrite only the day partitions present in ``df``, which may be ``dealt`` by day already.

    When ``df`` reads the very partitions it replaces (``reads_target``), its
    rows are first checkpointed to the shared checkpoint folder.
    """
    from aerocast.session import checkpoint_dir

    frozen = df
    if reads_target:
        checkpoint_dir(df.sparkSession)
        frozen = df.checkpoint(eager=True)
    (
        (frozen if dealt else frozen.hint("rebalance", F.col(day_col)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col)
        .parquet(path)
    )


def dealt_by_day(rows: DataFrame) -> DataFrame:
    """Hourly rows partitioned by UTC day; ``day`` follows from ``ts``, so it is added after the shuffle."""
    day = utc_date(F.col("ts"))
    return rows.select(*SHUFFLED_COLUMNS).repartition(day).withColumn("day", day)


def merge_batch(batch: DataFrame, batch_id: int, paths: HourlyLanding, with_daily: bool = True) -> None:
    """Merge one micro-batch into the clean table and refresh the touched days."""
    spark = batch.sparkSession
    if not batch.select("ts").take(1):
        return
    stored = _read_or_none(spark, paths.clean)
    touched = None if stored is None else batch.select(utc_date(F.col("ts")).alias("day")).distinct().persist()

    def of_touched_days(table: DataFrame) -> DataFrame:
        """The first batch touches every day there is, so nothing needs to be looked up."""
        return table.where("day is not null") if touched is None else table.join(F.broadcast(touched), "day", "left_semi")

    rows = batch.select(*CLEAN_COLUMNS)
    if stored is not None:
        rows = of_touched_days(stored).select(*CLEAN_COLUMNS).unionByName(rows)
    # one shuffle by day serves both the choice among revisions and the write
    clean = clean_hourly(dealt_by_day(rows), ("day",)).select(*CLEAN_COLUMNS, "day")
    _overwrite_days(clean, paths.clean, "day", reads_target=stored is not None, dealt=True)
    if with_daily:
        daily = daily_means(of_touched_days(spark.read.parquet(paths.clean))).withColumn("day", F.col("date"))
        _overwrite_days(daily, paths.daily, "day")
        days = of_touched_days(spark.read.parquet(paths.daily))
        bands = days.where(F.col("pm2_5_mean").isNotNull()).select(
            "station_id", "date", "pm2_5_mean",
            aqi.category(F.col("pm2_5_mean")).alias("category"),
            aqi.unhealthy(F.col("pm2_5_mean")).alias("unhealthy"), "day",
        )
        _overwrite_days(bands, paths.alerts, "day")
        events = (
            of_touched_days(spark.read.parquet(paths.alerts))
            .where(F.col("unhealthy"))
            .select("station_id", "date", "pm2_5_mean", "category", F.lit(batch_id).alias("batch_id"))
        )
        events.write.mode("overwrite").parquet(f"{paths.events}/batch_id={batch_id}")
    if touched is not None:
        touched.unpersist()


def start_landing(source: DataFrame, root: str, with_daily: bool = True,
                  available_now: bool = True) -> StreamingQuery:
    """Start the landing stream; progress is checkpointed under ``root``."""
    paths = HourlyLanding(root)
    writer = source.writeStream.foreachBatch(lambda df, bid: merge_batch(df, bid, paths, with_daily)).option(
        "checkpointLocation", paths.checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_landing(spark: SparkSession, folder: str, file_glob: str, root: str, with_daily: bool = True,
                max_files_per_trigger: int | None = None) -> HourlyLanding:
    """Process everything landed so far (``availableNow``) and return the table paths."""
    q = start_landing(hourly_source(spark, folder, file_glob, max_files_per_trigger), root, with_daily)
    q.awaitTermination()
    return HourlyLanding(root)


def stream_root(spark: SparkSession, name: str) -> str:
    """Folder for a named landing stream under the session's shared checkpoint folder."""
    from aerocast.session import checkpoint_dir

    return os.path.join(checkpoint_dir(spark), "streams", name)
