"""Daily values that no longer move: each station's day is closed once, in arrival time.

A UTC day closes ``GRACE_HOURS`` after its end. Until then its readings are kept in the state of
its station, one per hour. The day's means are emitted, and its readings dropped, as soon as the
station's own arrivals pass the closing time, or else by a timer when those of others do. So a
station's state holds its last few days, however much lands at once. Arrival time is the stream's
event time, so pauses and restarts don't shift a closing. Readings that arrive later than that go
to a table of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from aerocast.functions.nulls import nan_to_null
from aerocast.functions.timecols import utc_date
from aerocast.streaming.hourly import hourly_source

GRACE_HOURS = 24
CLOSED_SCHEMA = "station_id bigint, date date, pm2_5_mean double, pm10_mean double, n_readings bigint"
READINGS = ["ts", "ingested_at", "pm2_5", "pm10"]
DAY_MS = 86_400_000


def closing_time(ts: Column) -> Column:
    return F.date_trunc("day", ts) + F.expr(f"INTERVAL {24 + GRACE_HOURS} HOURS")


def latest_readings(rows: pd.DataFrame) -> pd.DataFrame:
    """One reading per hour: the last to arrive, then the greatest values; missing ones count least."""
    order = rows.assign(a=rows["pm2_5"].fillna(-np.inf), b=rows["pm10"].fillna(-np.inf)).sort_values(["ts", "ingested_at", "a", "b"])
    return order.drop_duplicates("ts", keep="last")[READINGS]


def close_days(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep a station's open days, and emit the means of those whose time has come."""
    closed_until, stored = state.get if state.exists else (0, b"")
    rows = pd.DataFrame(np.frombuffer(stored, float).reshape(-1, 4), columns=READINGS)
    arrived = state.getCurrentWatermarkMs() + 1  # the watermark stays a millisecond behind the newest arrival
    if not state.hasTimedOut:
        for batch in batches:
            arrived = max(arrived, int(batch["ingested_at"].max() // 1000))
            rows = latest_readings(pd.concat([rows, batch[READINGS].astype(float)]))
    day = rows["ts"] // (1000 * DAY_MS)
    closes = (day + 1) * DAY_MS + GRACE_HOURS * 3_600_000
    closed, still_open = (closes > closed_until) & (closes <= arrived), closes > arrived
    state.update((max(closed_until, arrived), rows[still_open].to_numpy(float).tobytes()))
    if still_open.any():
        state.setTimeoutTimestamp(max(int(closes[still_open].min()) - 2, state.getCurrentWatermarkMs() + 1))
    if closed.any():
        means = rows[closed].groupby(day[closed]).agg(
            pm2_5_mean=("pm2_5", "mean"), pm10_mean=("pm10", "mean"), n_readings=("ts", "size")).reset_index(names="date")
        yield means.assign(station_id=key[0], date=pd.to_datetime(means["date"], unit="D").dt.date)[
            ["station_id", "date", "pm2_5_mean", "pm10_mean", "n_readings"]]


def closed_days(feed: DataFrame) -> DataFrame:
    """Stream of closed days from a stream of hourly readings."""
    microseconds = lambda c: F.unix_micros(F.col(c)).cast("double").alias(c)  # exact up to the year 2255
    # late readings also tell how far arrivals have come; a filter on the event time stays above the watermark
    arrivals = feed.withColumn("arrived", F.col("ingested_at")).withWatermark("arrived", "1 millisecond")
    rows = arrivals.where(F.col("arrived") < closing_time(F.col("ts"))).select(
        "station_id", "arrived", microseconds("ts"), microseconds("ingested_at"),
        nan_to_null(F.col("pm2_5")).alias("pm2_5"), nan_to_null(F.col("pm10")).alias("pm10"))
    return rows.groupBy("station_id").applyInPandasWithState(
        close_days, CLOSED_SCHEMA, "closed_until bigint, readings binary", "append", GroupStateTimeout.EventTimeTimeout)


def run_closing(spark: SparkSession, feed_path: str, root: str) -> None:
    """Process what has landed since the last run: ``root/closed_days`` and ``root/late_readings`` grow.

    Both are written by Spark's file sink, which counts each file of a batch once, also after a stop.
    """
    feed = hourly_source(spark, feed_path)
    late = feed.where(F.col("ingested_at") >= closing_time(F.col("ts"))).withColumn("date", utc_date(F.col("ts")))
    for name, rows in (("closed_days", closed_days(feed)), ("late_readings", late)):
        rows.writeStream.format("parquet").option("path", f"{root}/{name}").option(
            "checkpointLocation", f"{root}/checkpoints/{name}").trigger(availableNow=True).start().awaitTermination()
