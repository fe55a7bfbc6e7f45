"""Table folder access: one Parquet dataset per table under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

AIR_HOURLY = "air_hourly"
WEATHER_DAILY = "weather_daily"
LANDED_PAYLOADS = "landed_payloads"
FORECAST_LOG = "forecast_log"
MODEL_METRICS = "model_metrics"
STATIONS = "stations"
CITIES = "cities"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a landed table; filters and projections applied later reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
