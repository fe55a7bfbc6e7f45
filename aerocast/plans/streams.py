"""Streaming jobs over the hourly feed, run to completion on what has landed."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.session import shared_folder
from aerocast.sources.tables import AIR_HOURLY, table_path
from aerocast.streaming import closed_days, hourly


def _landing(spark: SparkSession, tables_dir: str, with_daily: bool, root: str | None) -> hourly.HourlyLanding:
    """Land the feed of one table folder.

    A job that names its ``root`` takes up where it last stopped, also in a new session.
    Without one, calls resume within the application. All that has landed since is one batch:
    files hold readings of any day, so each further batch would rewrite the same days again.
    """
    feed = table_path(tables_dir, AIR_HOURLY)
    run = hashlib.sha256(f"{spark.sparkContext.applicationId} {feed} {with_daily}".encode()).hexdigest()[:16]
    root = root or hourly.stream_root(spark, f"landing-{run}")
    return hourly.run_landing(spark, feed, "*.parquet", root, with_daily)


def stream_hourly_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Clean hourly table built by the landing stream."""
    paths = _landing(spark, tables_dir, with_daily=False, root=root)
    return spark.read.parquet(paths.clean).select(*hourly.CLEAN_COLUMNS)


def stream_daily_mean(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Daily means per station kept current by the landing stream."""
    paths = _landing(spark, tables_dir, with_daily=True, root=root)
    return spark.read.parquet(paths.daily).select("station_id", "date", "pm2_5_mean", "pm10_mean", "n_readings")


def stream_alerts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Latest air-quality band per station-day kept by the landing stream."""
    paths = _landing(spark, tables_dir, with_daily=True, root=root)
    return spark.read.parquet(paths.alerts).select("station_id", "date", "pm2_5_mean", "category", "unhealthy")


def stream_alert_events(spark: SparkSession, root: str) -> DataFrame:
    """Alert events emitted by a landing stream, one row per batch and unhealthy station-day."""
    return spark.read.parquet(hourly.HourlyLanding(root).events).where(F.col("category").isNotNull())


def stream_closed_days(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Each station's closed days, emitted once while the feed streams in; late readings are set aside."""
    feed = table_path(tables_dir, AIR_HOURLY)
    root = root or shared_folder(spark, "closed-days")
    closed_days.run_closing(spark, feed, root)
    return spark.read.schema(closed_days.CLOSED_SCHEMA).parquet(f"{root}/closed_days")
