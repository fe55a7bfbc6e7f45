"""Weekly retraining replay, against a training from scratch for every single Monday."""

import datetime as dt
from functools import reduce

import numpy as np
import pandas as pd
import pytest
from aerocast.operators import replay

START = dt.date(2023, 1, 5)


def replayed(daily):
    rows = replay.replay_rows(daily).checkpoint()
    dates = replay.retrain_dates(rows)
    models = replay.challengers(rows, dates).checkpoint()
    decided = replay.decisions(dates.join(replay.challenger_errors(rows, models), replay.KEYS, "left"))
    return replay.weekly_errors(rows, models, decided.checkpoint()).toPandas().sort_values(replay.KEYS)


def test_no_model_without_training_rows(spark):
    week = lambda n: START + dt.timedelta(days=4 + 7 * n)
    errors = spark.createDataFrame([(1, week(0), None), (1, week(1), 10.0), (1, week(2), 10.6), (1, week(3), 10.5), (1, week(4), 11.0)],
                                   "station_id bigint, retrain_date date, challenger_mae double")
    rows = replay.decisions(errors).orderBy("retrain_date").collect()
    assert [r["promoted"] for r in rows] == [False, True, False, True, True]
    assert [r["serving_from"] for r in rows] == [None, week(1), week(1), week(3), week(4)]
