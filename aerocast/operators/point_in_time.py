"""Features as a forecast run would have seen them on the morning after each day.

Readings and weather arrive late and get revised. A model trained on the final values
learns from numbers that no forecast ever had. Here day ``t`` is described by what had
arrived by 06:00 UTC on ``t + 1``, so each earlier day counts with the value it had then.

A day's mean PM2.5 is stored once for each morning on which it changed, mostly once in
all. Each station's days then go through NumPy together, a few rows for each day; hourly
readings stay in Spark's aggregates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerocast.config import LAGS, ROLLING_WINDOWS, TARGET, feature_names
from aerocast.functions.nulls import nan_to_null
from aerocast.functions.timecols import utc_date
from aerocast.operators.daily import daily_means, join_daily
from aerocast.operators.features import calendar_columns, target_column
from aerocast.sources.hourly import clean_hourly
from aerocast.sources.weather import current_weather

HOUR = 3_600_000_000  # microseconds
CUT_HOURS = 30  # after the start of the day described
ROWS_BACK = max(*ROLLING_WINDOWS, max(LAGS) + 1)
NEVER = np.iinfo(np.int64).max
HISTORY_COLUMNS = ([f"pm25_lag{k}" for k in LAGS] + [f"pm25_rolling{n}_{s}" for n in ROLLING_WINDOWS for s in ("mean", "std")]
                   + ["pm25_diff1"])


def first_cut(arrived: Column, date: Column) -> Column:
    """The first day, not before ``date``, whose cut comes at or after an arrival; null if that is null."""
    late = F.unix_micros(arrived) - CUT_HOURS * HOUR
    day = F.date_from_unix_date(((late + F.pmod(-late, F.lit(24 * HOUR))) / (24 * HOUR)).cast("int"))
    return F.when(arrived.isNotNull(), F.greatest(date, day))


def rows_at_own_cut(air_hourly: DataFrame, weather_daily: DataFrame) -> DataFrame:
    """The daily raw row of every day from what had arrived by its own cut; only days with readings."""
    day = utc_date(F.col("ts"))
    air = air_hourly.where(first_cut(F.col("ingested_at"), day) == day)
    weather = weather_daily.where(first_cut(F.col("fetched_at"), F.col("date")) == F.col("date"))
    return join_daily(daily_means(clean_hourly(air)), current_weather(weather))


def daily_versions(air_hourly: DataFrame) -> DataFrame:
    """Mean PM2.5 of every station and day, once for each cut from which on it holds (``known_on``)."""
    day = utc_date(F.col("ts"))
    rows = air_hourly.where(F.col("ingested_at").isNotNull()).select(
        "station_id", day.alias("date"), "ts", "ingested_at", nan_to_null(F.col("pm2_5")).alias("pm2_5"),
        first_cut(F.col("ingested_at"), day).alias("known_on"))
    # dealt by station and day once; the steps below all stay within such a group
    hours = rows.repartition("station_id", "date").groupBy("station_id", "date", "ts", "known_on").agg(
        F.max(F.struct("ingested_at", "pm2_5"))["pm2_5"].alias("pm2_5"))
    replaced_on = F.lead("known_on").over(Window.partitionBy("station_id", "date", "ts").orderBy("known_on"))
    changes = F.collect_set("known_on").over(Window.partitionBy("station_id", "date"))
    spans = hours.withColumns({"replaced_on": replaced_on, "changes": changes})
    holds = F.filter("changes", lambda c: (c >= F.col("known_on")) & (F.col("replaced_on").isNull() | (c < F.col("replaced_on"))))
    return spans.select("station_id", "date", "pm2_5", F.explode(holds).alias("known_on")).groupBy(
        "station_id", "date", "known_on").agg(F.avg("pm2_5").alias("pm2_5_mean"))


def _as_known(day: np.ndarray, weather_on: np.ndarray, known_on: np.ndarray, value: np.ndarray) -> np.ndarray:
    """PM2.5 of the last rows that existed at each day's cut, newest first; NaN where there is none.

    ``known_on`` and ``value`` have one line for each version of the days.
    """
    n, depth = len(day), ROWS_BACK
    while True:
        at = np.arange(n)[:, None] - np.arange(depth)
        exists = (at >= 0) & (weather_on[np.maximum(at, 0)] <= day[:, None])
        if ((exists.sum(axis=1) >= ROWS_BACK) | (np.arange(n) < depth)).all():
            break
        depth = min(2 * depth, n)  # weather that came late leaves gaps, so look further back
    at = np.maximum(at, 0)
    newest = np.argsort(~exists, axis=1, kind="stable")[:, :ROWS_BACK]
    at, exists = np.take_along_axis(at, newest, 1), np.take_along_axis(exists, newest, 1)
    seen = np.full(at.shape, np.nan)
    for since, pm in zip(known_on, value, strict=True):
        seen = np.where(exists & (since[at] <= day[:, None]), pm[at], seen)
    return seen


def _station_history(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["day", "known_on"])
    day, first = np.unique(rows["day"].to_numpy(), return_index=True)
    version = rows.groupby("day").cumcount().to_numpy()
    place = np.searchsorted(day, rows["day"].to_numpy())
    known_on = np.full((version.max() + 1, len(day)), NEVER)
    value = np.full(known_on.shape, np.nan)
    known_on[version, place], value[version, place] = rows["known_on"], rows["pm2_5_mean"]
    seen = _as_known(day, rows["weather_on"].to_numpy()[first], known_on, value)
    out = {"station_id": rows["station_id"].iloc[0], "day": day}
    out |= {f"pm25_lag{k}": seen[:, k] for k in LAGS}
    for n in ROLLING_WINDOWS:
        out |= {f"pm25_rolling{n}_mean": seen[:, :n].mean(axis=1), f"pm25_rolling{n}_std": seen[:, :n].std(axis=1, ddof=1)}
    whole = pd.DataFrame(out | {"pm25_diff1": seen[:, 1] - seen[:, 2]})
    return whole[["station_id", "day", *HISTORY_COLUMNS]].dropna()


def history_at_own_cut(air_hourly: DataFrame, weather_daily: DataFrame) -> DataFrame:
    """Lags, rolling values and day change of every day as known at its cut; only complete rows."""
    arrived = weather_daily.where(F.col("fetched_at").isNotNull()).groupBy("station_id", "date").agg(
        F.unix_date(F.min(first_cut(F.col("fetched_at"), F.col("date")))).cast("long").alias("weather_on"))
    rows = arrived.join(daily_versions(air_hourly), ["station_id", "date"], "left").select(
        "station_id", F.unix_date("date").cast("long").alias("day"), "weather_on",
        F.coalesce(F.unix_date("known_on").cast("long"), F.lit(int(NEVER))).alias("known_on"), "pm2_5_mean")
    schema = "station_id bigint, day bigint, " + ", ".join(f"{c} double" for c in HISTORY_COLUMNS)
    history = rows.groupBy("station_id").applyInPandas(_station_history, schema)
    return history.withColumn("date", F.date_from_unix_date(F.col("day").cast("int"))).drop("day")


def point_in_time_rows(air_hourly: DataFrame, weather_daily: DataFrame, daily: DataFrame) -> DataFrame:
    """The 26 features of every day as known at its cut, with the final next-day value of ``daily`` as target.

    Days with a missing value among them are left out, as are those without a row in ``daily``.
    Readings and weather without an arrival time never count as known.
    """
    known = rows_at_own_cut(air_hourly, weather_daily).withColumns(calendar_columns())
    targets = daily.select("station_id", "date", target_column().alias(TARGET))
    rows = known.join(history_at_own_cut(air_hourly, weather_daily), ["station_id", "date"]).join(targets, ["station_id", "date"])
    return rows.select("station_id", "date", *feature_names(), TARGET).dropna()
