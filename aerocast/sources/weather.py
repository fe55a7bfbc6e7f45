"""Current daily weather per station from the landed weather rows.

Re-fetched days carry revised values and a later ``fetched_at``; the latest
fetch wins, ties broken by the weather columns in table order (null lowest).
As with the hourly feed this is one ``max`` over a struct, taken where the rows
of a day have met.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.config import WEATHER_COLUMNS
from aerocast.functions.nulls import nan_to_null


def current_weather(weather_daily: DataFrame) -> DataFrame:
    rows = weather_daily.select(
        "station_id",
        "date",
        *[nan_to_null(F.col(c)).alias(c) for c in WEATHER_COLUMNS],
        "fetched_at",
    ).repartition("station_id", "date")
    best = F.max(F.struct("fetched_at", *WEATHER_COLUMNS)).alias("best")
    return rows.groupBy("station_id", "date").agg(best).select(
        "station_id",
        "date",
        *[F.col(f"best.{c}").alias(c) for c in WEATHER_COLUMNS],
        F.col("best.fetched_at").alias("fetched_at"),
    )
