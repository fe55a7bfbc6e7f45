"""Daily tables: hourly roll-up on a full calendar, the joined daily raw table
and time-linear gap filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerocast.config import WEATHER_COLUMNS
from aerocast.functions.timecols import utc_date

DAILY_COLUMNS = ("station_id", "date", *WEATHER_COLUMNS, "pm2_5_mean", "pm10_mean")
_DAY_ENTRIES = "array<struct<date:date,n_readings:bigint,pm2_5_mean:double,pm10_mean:double>>"


def daily_means(clean_hourly: DataFrame) -> DataFrame:
    """Mean of the non-null readings per station and UTC day (observed days only)."""
    return clean_hourly.groupBy("station_id", utc_date(F.col("ts")).alias("date")).agg(
        F.avg("pm2_5").alias("pm2_5_mean"),
        F.avg("pm10").alias("pm10_mean"),
        F.count(F.lit(1)).alias("n_readings"),
    )


def station_calendar(daily: DataFrame) -> DataFrame:
    """Every calendar day between each station's first and last day."""
    bounds = daily.groupBy("station_id").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    return bounds.select("station_id", F.explode(F.sequence("lo", "hi")).alias("date"))


def hourly_to_daily(clean_hourly: DataFrame) -> DataFrame:
    """Daily means with every day from a station's first to last day present.

    Days without any row appear with null means and ``n_readings = 0``. The
    hourly input is read once: each station's first observed day carries the
    calendar of that station (generated from its first and last day), and the
    calendar rows are merged with the observed days by one aggregation in
    which an observed day always wins.
    """
    observed = daily_means(clean_hourly)
    w = Window.partitionBy("station_id")
    bounded = observed.withColumns({"_lo": F.min("date").over(w), "_hi": F.max("date").over(w)})
    zero = F.lit(0).cast("bigint")
    null = F.lit(None).cast("double")
    entries = F.array(
        F.struct(F.col("date"), F.col("n_readings"), F.col("pm2_5_mean"), F.col("pm10_mean")),
    )
    calendar = F.when(
        F.col("date") == F.col("_lo"),
        F.transform(
            F.sequence(F.col("_lo"), F.col("_hi")),
            lambda d: F.struct(d.alias("date"), zero.alias("n_readings"), null.alias("pm2_5_mean"),
                               null.alias("pm10_mean")),
        ),
    ).otherwise(F.array().cast(_DAY_ENTRIES))
    rows = bounded.select("station_id", F.inline(F.concat(entries, calendar)))
    best = F.max(F.struct("n_readings", "pm2_5_mean", "pm10_mean")).alias("b")
    return rows.groupBy("station_id", "date").agg(best).select(
        "station_id",
        "date",
        F.col("b.pm2_5_mean").alias("pm2_5_mean"),
        F.col("b.pm10_mean").alias("pm10_mean"),
        F.col("b.n_readings").alias("n_readings"),
    )


def join_daily(daily_air: DataFrame, weather: DataFrame) -> DataFrame:
    """Daily raw table D: air means inner-joined to weather on (station_id, date)."""
    air = daily_air.select("station_id", "date", "pm2_5_mean", "pm10_mean")
    wx = weather.select("station_id", "date", *WEATHER_COLUMNS)
    return wx.join(air, ["station_id", "date"], "inner").select(*DAILY_COLUMNS)


def gap_fill(daily: DataFrame, value: str = "pm2_5_mean", out: str = "pm2_5_filled") -> DataFrame:
    """Time-linear interpolation over a full daily calendar.

    A null between two observed days is interpolated by elapsed days; after
    the last observation the last value is carried; before the first it stays
    null. Previous and next observations come from two running windows (one
    ascending, one descending) so each costs O(n) per station.
    """
    obs = F.when(F.col(value).isNotNull(), F.struct(F.col("date").alias("d"), F.col(value).alias("v")))
    up = Window.partitionBy("station_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy("station_id").orderBy(F.col("date").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    prev_obs = F.last(obs, ignorenulls=True).over(up)
    next_obs = F.last(obs, ignorenulls=True).over(down)
    with_nb = daily.select("station_id", "date", value, prev_obs.alias("p"), next_obs.alias("n"))
    span = F.datediff("n.d", "p.d")
    interp = F.col("p.v") + (F.col("n.v") - F.col("p.v")) * F.datediff("date", "p.d") / span
    filled = (
        F.when(F.col(value).isNotNull(), F.col(value))
        .when(F.col("p").isNull(), F.lit(None))
        .when(F.col("n").isNull(), F.col("p.v"))
        .otherwise(interp)
    )
    return with_nb.select("station_id", "date", filled.cast("double").alias(out))
