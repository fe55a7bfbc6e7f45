"""Serving from stored values, retrain outcomes and weekly drift checks."""

import datetime as dt
import json

import numpy as np
import pytest

from aerocast.operators import drift, gate


def test_retrain_outcomes(spark):
    nan = float("nan")
    stations = spark.createDataFrame([(i,) for i in range(1, 10)], "station_id bigint")
    new = spark.createDataFrame(
        [(1, 10.5), (2, 10.6), (3, 4.0), (4, 4.0), (5, nan), (6, 4.0), (7, None), (9, 0.0)], "station_id bigint, challenger_mae double")
    old = spark.createDataFrame(
        [(1, 11, 10.0, False, "v1"), (2, 12, 10.0, False, "v2"), (4, 14, None, True, "v4"), (5, 15, 10.0, False, "v5"),
         (6, 16, nan, False, "v6"), (7, 17, 10.0, False, "v7"), (8, 18, 10.0, False, "v8"), (9, 19, 0.0, False, "v9")],
        "station_id bigint, champion_doc bigint, champion_mae double, champion_malformed boolean, champion_version string")
    got = {r.station_id: r for r in gate.retrain_outcomes(stations, new, old, "new").collect()}
    assert {i: r.outcome for i, r in got.items()} == {
        1: "promoted", 2: "rejected", 3: "promoted", 4: "malformed", 5: "rejected", 6: "rejected", 7: "rejected",
        8: "withheld", 9: "promoted"}
    assert {i: r.serving_version for i, r in got.items()} == {
        1: "new", 2: "v2", 3: "new", 4: "v4", 5: "v5", 6: "v6", 7: "v7", 8: "v8", 9: "new"}
    assert got[1].delta_pct == pytest.approx(5.0) and got[3].delta_pct is None and got[9].delta_pct is None
