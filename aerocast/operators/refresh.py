"""What new, late and revised data change in the stored training table.

The feed is read once and gives two versions of every hour: as known at an earlier moment, and as
known now. A station's feature rows can differ only from its first day that changed. Features
of either version are therefore built from that day on, with the ``REACH`` rows before
it that lags and windows look back to.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerocast.config import MEASURE_COLUMNS, WEATHER_COLUMNS, feature_names
from aerocast.functions.nulls import nan_to_null
from aerocast.operators import daily as daily_ops
from aerocast.operators import features as feats

REACH = 30
TOLERANCE = 1e-5


def both_versions(rows: DataFrame, since: datetime, key: str, arrived: str, values: tuple[str, ...]) -> DataFrame:
    """The latest revision of every key, before ``since`` and over all; ``station_id`` becomes (id, now).

    Rows are dealt by station and month, so that daily sums are complete before they are shuffled.
    """
    month = F.trunc(key, "month")
    latest = F.struct(arrived, *[nan_to_null(F.col(v)).alias(v) for v in values])
    found = rows.repartition("station_id", month).groupBy("station_id", month, key).agg(
        F.max(latest).alias("new"), F.max(F.when(F.col(arrived) < F.lit(since), latest)).alias("old"))
    version = lambda name: F.struct(F.lit(name == "new").alias("now"), F.col(name).alias("best"))
    return found.select("station_id", key, F.inline(F.array(version("old"), version("new")))).where("best is not null").select(
        F.struct(F.col("station_id").alias("id"), "now").alias("station_id"), key, *[f"best.{v}" for v in values])


def daily_versions(air: DataFrame, weather: DataFrame, since: datetime) -> DataFrame:
    """The daily raw table in both versions."""
    hours = both_versions(air, since, "ts", "ingested_at", ("pm2_5", "pm10"))
    days = both_versions(weather, since, "date", "fetched_at", WEATHER_COLUMNS)
    return daily_ops.join_daily(daily_ops.hourly_to_daily(hours), days)


def _side(now: bool, columns: list[str] | list[Column]) -> Column:
    return F.max(F.when(F.col("station_id.now") == now, F.struct(*columns)))


def training_table_changes(days: DataFrame) -> DataFrame:
    """Rows added, changed or removed between both versions, with their new values.

    A station's days, in both versions, are dealt to one task, which finds its first changed day.
    """
    dealt = days.withColumn("id", F.col("station_id.id")).where("id is not null").repartition("id")
    measures = [F.round(c, 6).alias(c) for c in MEASURE_COLUMNS]  # sums differ in their last digits
    old, new = [_side(now, measures).over(Window.partitionBy("id", "date")) for now in (False, True)]
    first = F.min(F.when(~F.col("same"), F.col("date"))).over(Window.partitionBy("id"))
    stale = dealt.withColumn("same", old.eqNullSafe(new)).withColumn("first", first).where("first is not null")
    before = F.row_number().over(Window.partitionBy("id", "station_id", F.col("date") < F.col("first")).orderBy(F.desc("date")))
    part = stale.withColumn("before", before).where((F.col("date") >= F.col("first")) | (F.col("before") <= REACH))
    names = feature_names()
    rows = feats.build_features(part, extra=["first"]).dropna(how="any", subset=names).where(F.col("date") >= F.col("first"))
    numbers = [F.col(n).cast("double") for n in names]
    values = lambda now: F.max(F.when(F.col("station_id.now") == now, F.array(*numbers)))
    both = rows.groupBy(F.col("station_id.id").alias("id"), "date").agg(values(False).alias("before"), values(True).alias("after"), _side(True, names).alias("new"))
    apart = F.exists(F.zip_with("before", "after", lambda x, y: F.abs(x - y) > TOLERANCE), lambda far: far)
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").when(apart, "changed")
    return both.withColumn("change", change).where("change is not null").select(
        F.col("id").alias("station_id"), "date", "change", *[F.col("new")[n].alias(n) for n in names])


def applied(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The training table with the changes made; making them again changes nothing."""
    kept = stored.join(changes.select("station_id", "date"), ["station_id", "date"], "left_anti")
    return kept.unionByName(changes.where("change <> 'removed'").drop("change"))
