"""Missing-value normalisation: Spark has both NULL and NaN, the jobs use NULL."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def nans_to_nulls(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.withColumns({c: nan_to_null(F.col(c)) for c in columns})


def null_safe_pct_change(baseline: Column, value: Column) -> Column:
    """(baseline - value) / baseline * 100, null when baseline is 0 or null."""
    return F.try_divide(baseline - value, baseline) * F.lit(100.0)
