"""Error and distribution expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mae(err: Column) -> Column:
    return F.avg(F.abs(err))


def rmse(err: Column) -> Column:
    return F.sqrt(F.avg(err * err))


def pinball(actual: Column, prediction: Column, level: float) -> Column:
    """Mean pinball (quantile) loss at ``level``."""
    d = actual - prediction
    return F.avg(F.greatest(F.lit(level) * d, F.lit(level - 1.0) * d))


def pct_vs(baseline: Column, value: Column) -> Column:
    """Percent improvement of ``value`` over ``baseline``; null when baseline is 0."""
    return F.try_divide(baseline - value, baseline) * F.lit(100.0)


def unpivot(columns: dict[str, Column], name: str = "model", value: str = "value") -> Column:
    """Generator expression turning named columns into (name, value) rows."""
    return F.inline(
        F.array(*[F.struct(F.lit(k).alias(name), v.cast("double").alias(value)) for k, v in columns.items()])
    )
