"""Air-quality bands and alert messages."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerocast.functions import aqi


@pytest.mark.parametrize(
    "value,name",
    [
        (8.0, "Good"),
        (20.0, "Moderate"),
        (42.0, "Unhealthy for Sensitive Groups"),
        (12.0, "Good"),
        (12.05, "Moderate"),
        (150.4, "Unhealthy"),
        (250.5, "Hazardous"),
        (999.0, "Hazardous"),
        (-3.0, "Good"),
    ],
)
def test_band_of_value(spark, value, name):
    row = spark.createDataFrame([(value,)], "v double").select(aqi.category(F.col("v")).alias("c")).first()
    assert row.c == name


def test_null_and_nan_have_no_band(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "v double")
    out = df.select(aqi.category(F.col("v")).alias("c"), aqi.unhealthy(F.col("v")).alias("u")).collect()
    assert [(r.c, r.u) for r in out] == [(None, None), (None, None)]


def _log(spark, rows):
    return spark.createDataFrame(
        rows,
        "run_id bigint, station_id bigint, produced_at timestamp, feature_date date, prediction_date date, "
        "predicted_pm25 double, pm25_lower double, pm25_upper double, interval_coverage double, "
        "model_version string, status string, error string",
    )
