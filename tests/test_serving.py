"""Serving rows and forecast-log jobs against straightforward restatements."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from aerocast.plans import monitoring, preparation


LOG_SCHEMA = (
    "run_id bigint, station_id bigint, produced_at timestamp, feature_date date, prediction_date date, "
    "predicted_pm25 double, pm25_lower double, pm25_upper double, interval_coverage double, "
    "model_version string, status string, error string"
)


def test_approx_city_quantiles_within_rank_error(spark, sf001):
    got = monitoring.approx_city_quantiles(spark, sf001).toPandas()
    clean = preparation.hourly_ingest(spark, sf001).where(F.col("pm2_5").isNotNull()).select(
        "city_id", F.trunc(F.to_date("ts"), "month").alias("month"), "pm2_5"
    ).toPandas()
    for _, r in got.iterrows():
        vals = np.sort(clean[(clean.city_id == r.city_id) & (clean.month == r.month)]["pm2_5"].to_numpy())
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = np.searchsorted(vals, v, side="left")
            hi = np.searchsorted(vals, v, side="right")
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
