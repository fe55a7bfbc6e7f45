"""Feature drift: reference profiles and month-aware population stability index.

A profile describes each monitored feature of a station by quintile edges and
the share of training values per bin, globally and per calendar month. The
recent window is binned on the same edges and compared with PSI. Everything
is a grouped aggregate over a long (station, feature, month, value) table;
per-group arrays hold at most six edges and five fractions.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerocast.functions.rounding import py_round

from aerocast.config import (
    CALENDAR_FEATURES,
    DRIFT_WINDOW_ROWS,
    MIN_MONTH_PROFILE_ROWS,
    MIN_MONTH_SCORE_ROWS,
    PSI_ALERT,
    PSI_EPSILON,
    PSI_WARN,
    feature_names,
)

MONITORED_FEATURES = tuple(f for f in feature_names() if f not in CALENDAR_FEATURES)
QUANTILE_POINTS = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)
GLOBAL = 0  # internal month key of the global profile row (null on output)
APPROX_ACCURACY = 10000


def monitored_long(features: DataFrame) -> DataFrame:
    """(station_id, date, month, feature, value) for non-null monitored values."""
    pairs = F.array(
        *[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in MONITORED_FEATURES]
    )
    return (
        features.select("station_id", "date", F.month("date").alias("month"), F.inline(pairs))
        .where(F.col("value").isNotNull())
    )


def inner_edges(edges: Column) -> Column:
    return F.slice(edges, 2, F.greatest(F.size(edges) - 2, F.lit(0)))


def bin_index(inner: Column, value: Column) -> Column:
    """Number of inner edges <= value (right-open bins, open outer bins)."""
    return F.size(F.filter(inner, lambda e: e <= value))


def _fractions_from_bins(binned: DataFrame, keys: list[str], carry: list[str]) -> DataFrame:
    """Share of values per bin (zeros for empty bins) per ``keys``.

    ``binned`` has ``bin`` and ``k`` (number of bins); it is already
    clustered by ``keys``, so both aggregations reuse that partitioning.
    """
    counts = binned.groupBy(*keys, "bin").agg(
        F.count(F.lit(1)).alias("c"), *[F.first(c).alias(c) for c in ["k", *carry]]
    )
    per = counts.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "c"))).alias("m"),
        F.sum("c").alias("total"),
        *[F.first(c).alias(c) for c in ["k", *carry]],
    )
    fractions = F.transform(
        F.sequence(F.lit(0), F.col("k") - 1),
        lambda i: F.coalesce(F.try_element_at(F.col("m"), i), F.lit(0)).cast("double") / F.col("total"),
    )
    return per.select(*keys, *carry, "total", fractions.alias("fractions"))


PROFILE_SCHEMA = ("station_id bigint, feature string, month int, constant boolean, edges array<double>, "
                  "fractions array<double>, n bigint, mean double, std double")


def _sample_edges(ordered: np.ndarray) -> np.ndarray:
    """Distinct linear quantiles of sorted values."""
    found = []
    for point in QUANTILE_POINTS:
        at = point * (len(ordered) - 1)
        low, high = math.floor(at), math.ceil(at)
        below, above = ordered.item(low), ordered.item(high)
        found.append(below if below == above else (high - at) * below + (at - low) * above)
    return np.unique(found)


def station_profile(rows: pd.DataFrame) -> pd.DataFrame:
    """Profile rows of one station from its daily values."""
    station, months, found = rows["station_id"].iloc[0], rows["month"].to_numpy(), []
    days = {None: slice(None)} | {month: np.flatnonzero(months == month) for month in range(1, 13)}
    for feature in MONITORED_FEATURES:
        column = rows[feature].to_numpy(dtype=float, na_value=np.nan)
        for month, own in days.items():
            values = column[own]
            values = np.sort(values[~np.isnan(values)])
            if len(values) < (MIN_MONTH_PROFILE_ROWS if month else 1):
                continue
            edges = _sample_edges(values)
            constant = len(edges) < 3
            if constant and month:
                continue
            upto = [0, *np.searchsorted(values, edges[1:-1]), len(values)]  # the values are in order
            shares = None if constant else np.diff(upto) / len(values)
            found.append((station, feature, month, constant, None if constant else edges, shares,
                          len(values), values.mean(), values.std()))
            if constant:
                break
    profile = pd.DataFrame(found, columns=[c.split()[0] for c in PROFILE_SCHEMA.split(", ")])
    return profile.astype({"month": "Int32"})


def reference_profile(train_features: DataFrame) -> DataFrame:
    """Profile rows per (station_id, feature, month); month null is the global row.

    A station has one row per day, so all its samples fit into one group of the shuffle.
    """
    values = [F.col(f).cast("double").alias(f) for f in MONITORED_FEATURES]
    return train_features.select("station_id", F.month("date").alias("month"), *values).groupBy("station_id").applyInPandas(
        station_profile, PROFILE_SCHEMA)


def approx_reference_profile(train_features: DataFrame) -> DataFrame:
    """The same profile with approximate quintile edges.

    Each value is emitted twice, under its calendar month and under the global
    key, so one window pass over (station, feature, month) gives every sample's
    edges and moments, and the bin counts reuse that partitioning.
    """
    long = monitored_long(train_features)
    sample = long.select(
        "station_id", "feature", "value",
        F.explode(F.array(F.col("month"), F.lit(GLOBAL))).alias("month"),
    )
    keys = ["station_id", "feature", "month"]
    w = Window.partitionBy(*keys)
    edges = F.array_distinct(F.percentile_approx("value", list(QUANTILE_POINTS), APPROX_ACCURACY).over(w))
    stats = sample.select(
        *keys,
        "value",
        edges.alias("edges"),
        F.count(F.lit(1)).over(w).alias("n"),
        F.avg("value").over(w).alias("mean"),
        F.stddev_pop("value").over(w).alias("std"),
    ).withColumn("degenerate", F.size("edges") < 3)
    glob_degenerate = F.max(F.when(F.col("month") == GLOBAL, F.col("degenerate"))).over(
        Window.partitionBy("station_id", "feature")
    )
    keep = (F.col("month") == GLOBAL) | (
        (F.col("n") >= MIN_MONTH_PROFILE_ROWS) & ~F.col("degenerate") & ~F.col("glob_degenerate")
    )
    kept = stats.withColumn("glob_degenerate", glob_degenerate).where(keep)
    binned = kept.withColumn("bin", bin_index(inner_edges(F.col("edges")), F.col("value"))).withColumn(
        "k", F.greatest(F.size("edges") - 1, F.lit(1))
    )
    prof = _fractions_from_bins(binned, keys, ["edges", "n", "mean", "std", "degenerate"])
    return prof.select(
        "station_id",
        "feature",
        F.when(F.col("month") != GLOBAL, F.col("month")).cast("int").alias("month"),
        F.col("degenerate").alias("constant"),
        F.when(~F.col("degenerate"), F.col("edges")).alias("edges"),
        F.when(~F.col("degenerate"), F.col("fractions")).alias("fractions"),
        "n",
        "mean",
        "std",
    )


def is_recent(complete: Column, n: int = DRIFT_WINDOW_ROWS) -> Column:
    """Whether a row is one of its station's last ``n`` complete ones.

    Both counts use the order in which features are built, so rows are not sorted again.
    """
    station = Window.partitionBy("station_id")
    up_to = F.count_if(complete).over(station.orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    return complete & (F.count_if(complete).over(station) - up_to < n)


def recent_rows(complete_features: DataFrame, n: int = DRIFT_WINDOW_ROWS) -> DataFrame:
    """Last ``n`` rows (date order) of complete feature rows per station."""
    return complete_features.withColumn("_recent", is_recent(F.lit(True), n)).where("_recent").drop("_recent")


def psi_of(actual: Column, expected: Column) -> Column:
    """PSI of two aligned fraction arrays, each clipped at eps and renormalised."""
    def clip(a: Column) -> Column:
        return F.transform(a, lambda x: F.greatest(x, F.lit(PSI_EPSILON)))

    def norm(a: Column) -> Column:
        total = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x)
        return F.transform(a, lambda x: x / total)

    a = norm(clip(actual))
    e = norm(clip(expected))
    terms = F.zip_with(a, e, lambda x, y: (x - y) * F.log(x / y))
    return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)


def _psi(actual: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """``psi_of`` for rows of shares."""
    a, e = np.maximum(actual, PSI_EPSILON), np.maximum(expected, PSI_EPSILON)
    a, e = a / a.sum(axis=-1, keepdims=True), e / e.sum()
    return ((a - e) * np.log(a / e)).sum(axis=-1)


PSI_SCHEMA = "station_id bigint, check_date int, feature string, psi_raw double"


def station_psi(recent: pd.DataFrame, profile: pd.DataFrame, checks: np.ndarray) -> pd.DataFrame:
    """Row-weighted month PSI of one station for each check and profiled feature; null where it cannot be scored.

    Each recent row lists the checks it belongs to; ``checks`` are scored even without rows.
    """
    checks, which = np.unique(np.concatenate([checks, *recent["checks"]]).astype(int), return_inverse=True)
    which = which[len(which) - recent["checks"].str.len().sum():]
    at = np.repeat(np.arange(len(recent)), recent["checks"].str.len().astype(int))
    months = recent["month"].to_numpy(dtype=float, na_value=np.nan)[at]
    by_month = {month: np.flatnonzero(months == month) for month in range(1, 13)}
    known = {(feature, int(month)): (edges, shares) for feature, month, edges, shares in zip(
        profile["feature"], profile["month"].fillna(GLOBAL), profile["edges"], profile["fractions"], strict=True)}
    found = []
    for feature, constant in profile.loc[profile["month"].isna(), ["feature", "constant"]].itertuples(index=False):
        values = recent[feature].to_numpy(dtype=float, na_value=np.nan)[at]
        total, score = np.zeros(len(checks)), np.zeros(len(checks))
        for month, own in by_month.items():
            own = own[~np.isnan(values[own])]
            if constant or not len(own):
                continue
            edges, expected = known.get((feature, month), known[feature, GLOBAL])
            bins = which[own] * len(expected) + np.searchsorted(edges[1:-1], values[own], side="right")
            counts = np.bincount(bins, minlength=len(checks) * len(expected)).reshape(len(checks), -1)
            n = counts.sum(axis=1)
            enough = n >= MIN_MONTH_SCORE_ROWS
            total[enough] += n[enough]
            score[enough] += n[enough] * _psi(counts[enough] / n[enough, None], expected)
        psi = np.divide(score, total, out=np.full(len(checks), np.nan), where=total > 0)
        found.append(pd.DataFrame({"check_date": checks, "feature": feature, "psi_raw": psi}))
    return pd.concat(found) if found else pd.DataFrame(columns=["check_date", "feature", "psi_raw"])


def feature_psi(profile: DataFrame, recent_features: DataFrame, checks: DataFrame | None = None) -> DataFrame:
    """Row-weighted month PSI per (station_id, feature in profile) with status.

    Each recent value is held against its month's profile, or the global one where the month
    has none. A station's recent rows meet its profile (at most 13 rows per feature) in one
    group, so a day is shuffled as one row however many features are monitored.

    With ``checks`` (station_id, check_date) there is one result for each of them too.
    The recent rows then carry ``check_dates``, the checks that each belongs to.
    """
    values = [F.col(f).cast("double").alias(f) for f in MONITORED_FEATURES]
    days = lambda dates: F.transform(dates, F.unix_date).alias("checks")
    rows = recent_features.select("station_id", F.month("date").alias("month"), *values,
                                  F.array(F.lit(0)).alias("checks") if checks is None else days(F.col("check_dates")))
    if checks is not None:
        every = checks.groupBy("station_id").agg(days(F.collect_list("check_date")))
        rows = rows.unionByName(every, allowMissingColumns=True)
    always = np.zeros(int(checks is None), int)

    def score(key: tuple, recent: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        return station_psi(recent, known, always).assign(station_id=key[0])

    scored = rows.groupBy("station_id").cogroup(profile.select(
        "station_id", "feature", "month", "constant", "edges", "fractions").groupBy("station_id")).applyInPandas(score, PSI_SCHEMA)
    status = (
        F.when(F.col("psi_raw").isNull(), "skipped")
        .when(F.col("psi_raw") >= PSI_ALERT, "alert")
        .when(F.col("psi_raw") >= PSI_WARN, "warn")
        .otherwise("stable")
    )
    per = [] if checks is None else [F.date_from_unix_date("check_date").alias("check_date")]
    return scored.select("station_id", *per, "feature", py_round(F.col("psi_raw"), 4).alias("psi"), status.alias("status"), "psi_raw")


def _mondays(after: Column, until: Column) -> Column:
    """Every Monday later than one date, up to another."""
    first = F.next_day(after, "Mon")
    return F.when(first <= until, F.sequence(first, until, F.expr("interval 7 days"))).otherwise(
        F.array().cast("array<date>"))


def weekly_checks(daily: DataFrame, frozen: DataFrame) -> DataFrame:
    """(station_id, check_date): Mondays after the day ``frozen_on``, up to the day after the last row."""
    last = daily.groupBy("station_id").agg(F.date_add(F.max("date"), 1).alias("until"))
    return last.join(frozen, "station_id").select(
        "station_id", F.explode(_mondays(F.col("frozen_on"), F.col("until"))).alias("check_date"))


def with_check_dates(complete_features: DataFrame, daily: DataFrame, frozen: DataFrame,
                     n: int = DRIFT_WINDOW_ROWS) -> DataFrame:
    """Each complete row with the weekly checks that count it among their last ``n`` rows.

    A row leaves the window once ``n`` later rows lie before the check.
    """
    last = daily.groupBy("station_id").agg(F.date_add(F.max("date"), 1).alias("until"))
    leaves = F.lead("date", n).over(Window.partitionBy("station_id").orderBy("date"))
    rows = complete_features.withColumn("_leaves", leaves).join(last.join(frozen, "station_id"), "station_id")
    dates = _mondays(F.greatest("date", "frozen_on"), F.least("until", "_leaves"))
    return rows.withColumn("check_dates", dates).where(F.size("check_dates") > 0).drop("_leaves", "until", "frozen_on")


def drift_summary(psi: DataFrame) -> DataFrame:
    """Counts of alerting and warning features and their names by psi desc, then name."""
    drifted = F.col("status").isin("alert", "warn")
    ordered = F.sort_array(F.collect_list(F.when(drifted, F.struct((-F.col("psi")).alias("k"), "feature"))))
    return psi.groupBy("station_id").agg(
        F.count_if(F.col("status") == "alert").alias("n_alert"),
        F.count_if(F.col("status") == "warn").alias("n_warn"),
        F.transform(ordered, lambda s: s["feature"]).alias("drifted"),
    ).withColumn("feature_drift", F.col("n_alert") > 0)
