"""Tree models, intervals and the backtest: invariants and quality bars."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from aerocast.plans import evaluation, training


def test_persistence_offsets_nonnegative_and_bands_ordered(spark, sf001):
    off = evaluation.conformal_offsets(spark, sf001)
    assert off.where(F.col("offset") < 0).count() == 0
    band = evaluation.interval_band(spark, sf001)
    assert band.where(~((F.col("lower") <= F.col("median")) & (F.col("median") <= F.col("upper")))).count() == 0


def test_quantile_forest_band(spark, sf001):
    band = training.quantile_forest(spark, sf001)
    test = evaluation.chrono_split(spark, sf001).where("role = 'test'")
    assert band.count() == test.count()
    assert band.where(~((F.col("lower") <= F.col("median")) & (F.col("median") <= F.col("upper")))).count() == 0
    actual = evaluation.baseline_forecasts(spark, sf001).select("station_id", "date", "actual")
    cov = band.join(actual, ["station_id", "date"]).agg(
        F.avg(((F.col("actual") >= F.col("lower")) & (F.col("actual") <= F.col("upper"))).cast("double"))
    ).first()[0]
    assert 0.65 <= cov <= 0.95
    assert band.select(F.min("nominal_coverage"), F.max("nominal_coverage")).first() == (pytest.approx(0.8), pytest.approx(0.8))
