"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def seconds_between(later: Column, earlier: Column) -> Column:
    return F.unix_seconds(later) - F.unix_seconds(earlier)


def day_of_week(date: Column) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(date)


def parse_local_time(text: Column, offset_seconds: Column) -> Column:
    """Read an ISO local time ('YYYY-MM-DDTHH:MM', seconds optional) as UTC by removing the offset."""
    local_as_utc = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm[:ss]X"))
    return F.timestamp_seconds(F.unix_seconds(local_as_utc) - F.coalesce(offset_seconds, F.lit(0)))
