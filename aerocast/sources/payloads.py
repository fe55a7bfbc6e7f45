"""Landed JSON payloads of the air and weather services.

Each row holds one raw response: parallel arrays under ``hourly`` or
``daily``. Bodies are parsed on the executors against an explicit schema,
exploded into one row per entry, and only those small rows are shuffled.
Bodies that are not readable (truncated text, error objects, missing block,
arrays of unequal length) are quarantined with a reason instead of failing.
Copies of a landing (same payload_id) produce identical rows, so the
winner choice per key absorbs them without deduplicating the long bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.config import WEATHER_COLUMNS
from aerocast.functions.json_text import is_one_document
from aerocast.functions.timecols import parse_local_time

HOURLY_VARIABLES = ("pm2_5", "pm10")

# Only what the jobs use is typed; other fields may hold anything.
_COMMON = "utc_offset_seconds string, reason string"
HOURLY_BODY_SCHEMA = (
    _COMMON + ", hourly struct<" + ", ".join(["time: array<string>"] + [f"{v}: array<double>" for v in HOURLY_VARIABLES]) + ">"
    ", _corrupt string"
)
DAILY_BODY_SCHEMA = (
    _COMMON + ", daily struct<" + ", ".join(["time: array<string>"] + [f"{v}: array<double>" for v in WEATHER_COLUMNS]) + ">"
    ", _corrupt string"
)


def read_day(text: Column) -> Column:
    return F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))


TIME_READERS = {"hourly": lambda t: parse_local_time(t, F.lit(0)), "daily": read_day}


def _parse(payloads: DataFrame, kind: str, schema: str) -> DataFrame:
    rows = payloads.where(F.col("kind") == kind).select(
        "payload_id", "station_id", "fetched_at", "body"
    )
    return rows.withColumns({
        "doc": F.from_json("body", schema, {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"}),
        "whole": is_one_document(F.col("body")),
    }).drop("body")


def _invalid_reason(block: str, variables: tuple[str, ...]) -> Column:
    arrays = ["time", *variables]
    size0 = F.size(F.col(f"doc.{block}.time"))
    missing_array = F.lit(False)
    unequal = F.lit(False)
    for a in arrays:
        missing_array = missing_array | F.col(f"doc.{block}.{a}").isNull()
        unequal = unequal | (F.size(F.col(f"doc.{block}.{a}")) != size0)
    unread_time = F.exists(f"doc.{block}.time", lambda t: t.isNotNull() & TIME_READERS[block](t).isNull())
    return (
        F.when(~F.col("whole") | F.col("doc").isNull() | F.col("doc._corrupt").isNotNull(), F.lit("unreadable JSON"))
        .when(F.col(f"doc.{block}").isNull() & F.col("doc.reason").isNotNull(), F.concat(F.lit("error object: "), F.col("doc.reason")))
        .when(F.col(f"doc.{block}").isNull(), F.lit(f"missing {block} block"))
        .when(missing_array, F.lit(f"missing array in {block} block"))
        .when(unequal, F.lit("arrays of unequal length"))
        .when(unread_time, F.lit("unreadable time"))
    )


def _quarantine(parsed: DataFrame, block: str, variables: tuple[str, ...]) -> DataFrame:
    return (
        parsed.withColumn("reason", _invalid_reason(block, variables))
        .where(F.col("reason").isNotNull())
        .select("payload_id", "station_id", "fetched_at", "reason")
        .dropDuplicates(["payload_id"])
    )


def _entries(parsed: DataFrame, block: str, variables: tuple[str, ...]) -> DataFrame:
    valid = parsed.where(_invalid_reason(block, variables).isNull())
    zipped = F.arrays_zip(*[F.col(f"doc.{block}.{a}").alias(a) for a in ("time", *variables)])
    return valid.select(
        "payload_id", "station_id", "fetched_at", F.col("doc.utc_offset_seconds").try_cast("double").cast("bigint").alias("offset"), F.inline(zipped)
    )


def hourly_quarantine(payloads: DataFrame) -> DataFrame:
    return _quarantine(_parse(payloads, "hourly", HOURLY_BODY_SCHEMA), "hourly", HOURLY_VARIABLES)


def daily_quarantine(payloads: DataFrame) -> DataFrame:
    return _quarantine(_parse(payloads, "daily", DAILY_BODY_SCHEMA), "daily", WEATHER_COLUMNS)


def payload_air_readings(payloads: DataFrame) -> DataFrame:
    """One row per (station_id, ts) from valid hourly payloads; latest fetch wins, then payload_id."""
    e = _entries(_parse(payloads, "hourly", HOURLY_BODY_SCHEMA), "hourly", HOURLY_VARIABLES)
    rows = e.select(
        "station_id",
        parse_local_time(F.col("time"), F.col("offset")).alias("ts"),
        "fetched_at",
        "payload_id",
        *HOURLY_VARIABLES,
    ).where(F.col("ts").isNotNull())
    best = F.max(F.struct("fetched_at", "payload_id", *HOURLY_VARIABLES)).alias("b")
    return rows.groupBy("station_id", "ts").agg(best).select(
        "station_id", "ts", "b.pm2_5", "b.pm10", "b.payload_id", "b.fetched_at"
    )


def payload_weather_days(payloads: DataFrame) -> DataFrame:
    """One row per (station_id, date) from valid daily payloads; latest fetch wins, then payload_id."""
    e = _entries(_parse(payloads, "daily", DAILY_BODY_SCHEMA), "daily", WEATHER_COLUMNS)
    day = read_day(F.col("time"))
    rows = e.select("station_id", day.alias("date"), "fetched_at", "payload_id", *WEATHER_COLUMNS).where(
        F.col("date").isNotNull()
    )
    best = F.max(F.struct("fetched_at", "payload_id", *WEATHER_COLUMNS)).alias("b")
    return rows.groupBy("station_id", "date").agg(best).select(
        "station_id", "date", *[F.col(f"b.{c}").alias(c) for c in WEATHER_COLUMNS], "b.payload_id", "b.fetched_at"
    )
