"""Payload landing, upserts and the live serving window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.functions.timecols import utc_date
from aerocast.operators import serving
from aerocast.plans import inputs
from aerocast.sources import payloads, upsert


def payload_air_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly readings parsed from landed air payloads, one row per station and hour."""
    return payloads.payload_air_readings(inputs.landed_payloads(spark, tables_dir)).drop("fetched_at")


def payload_weather_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weather parsed from landed weather payloads, one row per station and day."""
    return payloads.payload_weather_days(inputs.landed_payloads(spark, tables_dir)).drop("fetched_at")


def payload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads that could not be read, with the reason, both kinds."""
    landed = inputs.landed_payloads(spark, tables_dir)
    return payloads.hourly_quarantine(landed).withColumn("kind", F.lit("hourly")).unionByName(
        payloads.daily_quarantine(landed).withColumn("kind", F.lit("daily"))
    )


def weather_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    days = payloads.payload_weather_days(inputs.landed_payloads(spark, tables_dir))
    return upsert.weather_upsert(inputs.weather_now(spark, tables_dir), days)


def air_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = payloads.payload_air_readings(inputs.landed_payloads(spark, tables_dir))
    return upsert.air_upsert(inputs.clean_hourly_table(spark, tables_dir), readings)


def default_as_of(spark: SparkSession, tables_dir: str) -> Column:
    """Latest UTC fetch date among the landed payloads.

    One aggregated value is fetched to the driver so the window bounds are
    literals that Spark can push to the Parquet scans.
    """
    day = inputs.landed_payloads(spark, tables_dir).select(F.max(utc_date(F.col("fetched_at")))).first()[0]
    return F.lit(day).cast("date")


def live_daily_table(spark: SparkSession, tables_dir: str, as_of: Column | None = None) -> DataFrame:
    """Merged live air and weather days from as_of - 60 days to as_of + 1 day."""
    as_of = default_as_of(spark, tables_dir) if as_of is None else as_of
    return serving.live_daily_table(air_upsert(spark, tables_dir), weather_upsert(spark, tables_dir), as_of)


def latest_feature_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest complete feature row of the live window per station, as a feature map."""
    return serving.latest_feature_row(live_daily_table(spark, tables_dir))


def rejected_live_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    live = live_daily_table(spark, tables_dir)
    return serving.rejected_stations(live, serving.latest_feature_row(live))


def write_rejections(rejected: DataFrame, path: str) -> None:
    """Append the stations a forecast run could not serve, with their reason and the run time."""
    rejected.withColumn("rejected_at", F.current_timestamp()).write.mode("append").parquet(path)
