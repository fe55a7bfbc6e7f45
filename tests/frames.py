"""Helpers to build small daily tables and compare result frames."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def seasonal(n=90, repeat=1):
    """A triangle wave of 40 days with a small pattern of 11 days on it."""
    t = np.arange(n)
    return list(np.tile(14 + 0.9 * np.abs(t % 40 - 20) + t * t % 11 / 2, repeat))


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, np.generic):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, cols) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[list(cols)].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def close(a, b, tol=1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, cols) -> None:
    a, b = rows_of(got, cols), rows_of(expected, cols)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert all(close(p, q) for p, q in zip(x, y)), f"got {x}\nexpected {y}"
