"""Shared inputs of the jobs, built lazily from a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerocast.config import WEATHER_COLUMNS
from aerocast.operators import daily as daily_ops
from aerocast.operators import features as feats
from aerocast.operators import quality, splits
from aerocast.sources import tables
from aerocast.sources.hourly import clean_hourly
from aerocast.sources.weather import current_weather


def air_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.AIR_HOURLY)


def clean_hourly_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_hourly(air_hourly(spark, tables_dir))


def hourly_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_ops.hourly_to_daily(clean_hourly_table(spark, tables_dir))


def possible_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily means on a full calendar, from hours without physically impossible PM2.5."""
    return daily_ops.hourly_to_daily(clean_hourly_table(spark, tables_dir).withColumn(
        "pm2_5", quality.possible("pm2_5", "pm2_5_mean")))


def weather_now(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_weather(tables.read_table(spark, tables_dir, tables.WEATHER_DAILY))


def daily_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily raw table D."""
    return daily_ops.join_daily(hourly_daily(spark, tables_dir), weather_now(spark, tables_dir))


def trusted_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily raw table in which physically impossible measurements count as missing."""
    hourly = clean_hourly_table(spark, tables_dir).withColumns(
        {"pm2_5": quality.possible("pm2_5", "pm2_5_mean"), "pm10": quality.possible("pm10", "pm10_mean")})
    weather = weather_now(spark, tables_dir).withColumns({c: quality.possible(c, c) for c in WEATHER_COLUMNS})
    return daily_ops.join_daily(daily_ops.hourly_to_daily(hourly), weather)


def supervised(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supervised set S with all 26 features and the target."""
    return feats.build_supervised(daily_raw(spark, tables_dir))


def supervised_with_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """S with its role and the seasonal-naive reference, from one pass over D."""
    sup = feats.build_supervised(daily_raw(spark, tables_dir), with_seasonal=True)
    return splits.with_role(sup)


def split_supervised(spark: SparkSession, tables_dir: str) -> DataFrame:
    """S with its train/test ``role``."""
    return splits.with_role(supervised(spark, tables_dir))


def stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.STATIONS)


def cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.CITIES)


def forecast_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.FORECAST_LOG)


def model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.MODEL_METRICS)


def landed_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.LANDED_PAYLOADS)
