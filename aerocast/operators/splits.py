"""Chronological splits, expanding-window CV folds and walk-forward folds.

Fold membership is integer arithmetic on a row's date or position, so every
fold of every station is labelled in one pass instead of a loop of filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerocast.config import BACKTEST_INITIAL_DAYS, BACKTEST_STEP_DAYS, CV_FOLDS, TEST_DAYS


def with_role(supervised: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Add ``role``: 'train' when date <= (station's latest date - test_days)."""
    latest = F.max("date").over(Window.partitionBy("station_id"))
    role = F.when(F.col("date") <= F.date_sub(latest, test_days), "train").otherwise("test")
    return supervised.withColumn("role", role)


def chrono_split(supervised: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    return with_role(supervised.select("station_id", "date"), test_days)


def with_cv_block(train_rows: DataFrame, n_splits: int = CV_FOLDS) -> DataFrame:
    """Label each training row with its CV block.

    With n rows and s = floor(n / (k+1)), block b in 1..k holds the rows at
    0-based positions [n-(k+1-b)*s, n-(k-b)*s); block 0 holds the rows before.
    Fold b validates block b and trains on blocks < b. Stations with s = 0
    get a null block.
    """
    w = Window.partitionBy("station_id")
    n = F.count(F.lit(1)).over(w)
    pos = F.row_number().over(w.orderBy("date")) - 1
    s = F.floor(n / (n_splits + 1))
    first = n - n_splits * s
    block = (
        F.when(s == 0, F.lit(None))
        .when(pos < first, F.lit(0))
        .otherwise(F.floor((pos - first) / s) + 1)
    )
    return train_rows.withColumns({"_n": n, "_s": s}).withColumn("cv_block", block.cast("int")).drop(
        "_n", "_s"
    )


def cv_folds(train_rows: DataFrame, n_splits: int = CV_FOLDS) -> DataFrame:
    """One row per (station_id, fold) describing the expanding-window CV."""
    blocks = (
        with_cv_block(train_rows.select("station_id", "date"), n_splits)
        .where(F.col("cv_block").isNotNull())
        .groupBy("station_id", "cv_block")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("date").alias("lo"), F.max("date").alias("hi"))
    )
    w = Window.partitionBy("station_id").orderBy("cv_block")
    return (
        blocks.select(
            "station_id",
            F.col("cv_block").alias("fold"),
            F.sum("rows").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("n_train"),
            F.col("rows").alias("n_valid"),
            F.lag("hi").over(w).alias("train_end"),
            F.col("lo").alias("valid_start"),
            F.col("hi").alias("valid_end"),
        )
        .where(F.col("fold") >= 1)
        .select(
            "station_id",
            F.col("fold").cast("int").alias("fold"),
            F.col("n_train").cast("bigint").alias("n_train"),
            F.col("n_valid").cast("bigint").alias("n_valid"),
            "train_end",
            "valid_start",
            "valid_end",
        )
    )


def walk_window(
    start: Column, date: Column,
    initial_days: int = BACKTEST_INITIAL_DAYS, step_days: int = BACKTEST_STEP_DAYS,
) -> Column:
    """0-based walk-forward window index of a row, -1 for initial training rows.

    Cutoffs are start + initial + step*j; window j tests (c_j, c_j + step].
    """
    offset = F.datediff(date, start) - initial_days
    return F.when(offset <= 0, F.lit(-1)).otherwise(F.ceil(offset / step_days) - 1).cast("int")


def with_walk_window(
    supervised: DataFrame,
    initial_days: int = BACKTEST_INITIAL_DAYS,
    step_days: int = BACKTEST_STEP_DAYS,
) -> DataFrame:
    """Add ``window`` (raw window index) and ``start`` (station's first date)."""
    start = F.min("date").over(Window.partitionBy("station_id"))
    return supervised.withColumn("start", start).withColumn(
        "window", walk_window(F.col("start"), F.col("date"), initial_days, step_days)
    )


def walk_forward_folds(
    supervised: DataFrame,
    initial_days: int = BACKTEST_INITIAL_DAYS,
    step_days: int = BACKTEST_STEP_DAYS,
) -> DataFrame:
    """One row per (station_id, fold): cutoff, training and test sizes and test dates.

    Empty windows are skipped and folds renumbered densely in cutoff order.
    """
    labelled = with_walk_window(supervised.select("station_id", "date"), initial_days, step_days)
    per_window = labelled.groupBy("station_id", "window").agg(
        F.first("start").alias("start"),
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("test_start"),
        F.max("date").alias("test_end"),
    )
    w = Window.partitionBy("station_id").orderBy("window")
    return (
        per_window.select(
            "station_id",
            "window",
            F.sum("rows").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("n_train"),
            F.col("rows").alias("n_test"),
            F.date_add("start", F.lit(initial_days) + F.col("window") * step_days).alias("cutoff"),
            "test_start",
            "test_end",
        )
        .where(F.col("window") >= 0)
        .select(
            "station_id",
            F.dense_rank().over(w).cast("int").alias("fold"),
            "cutoff",
            F.col("n_train").cast("bigint").alias("n_train"),
            F.col("n_test").cast("bigint").alias("n_test"),
            "test_start",
            "test_end",
        )
    )


def short_history_stations(
    supervised: DataFrame, initial_days: int = BACKTEST_INITIAL_DAYS
) -> DataFrame:
    """Stations whose first walk-forward cutoff is not before their last date."""
    return (
        supervised.groupBy("station_id")
        .agg(F.min("date").alias("start"), F.max("date").alias("end"))
        .where(F.date_add("start", initial_days) >= F.col("end"))
        .withColumn("reason", F.lit("too little history for a first backtest cutoff"))
    )


def dataset_summary(daily: DataFrame, split: DataFrame) -> DataFrame:
    """Row counts and date ranges of D, S and the two roles per station."""
    raw = daily.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if(F.col("pm2_5_mean").isNull()).alias("n_null_pm"),
    )
    is_train = F.col("role") == "train"
    is_test = F.col("role") == "test"
    sup = split.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_supervised"),
        F.count_if(is_train).alias("n_train"),
        F.count_if(is_test).alias("n_test"),
        F.min(F.when(is_train, F.col("date"))).alias("train_start"),
        F.max(F.when(is_train, F.col("date"))).alias("train_end"),
        F.min(F.when(is_test, F.col("date"))).alias("test_start"),
        F.max(F.when(is_test, F.col("date"))).alias("test_end"),
    )
    zero = F.lit(0).cast("bigint")
    return raw.join(sup, "station_id", "left").select(
        "station_id",
        "n_raw",
        F.coalesce("n_supervised", zero).alias("n_supervised"),
        F.coalesce("n_train", zero).alias("n_train"),
        F.coalesce("n_test", zero).alias("n_test"),
        "train_start",
        "train_end",
        "test_start",
        "test_end",
        "n_null_pm",
    )


def dataset_summary_flagged(flagged: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """dataset_summary from D rows flagged ``supervised`` (build_supervised(drop=False)).

    The latest supervised date and the roles come from a window, so D is
    read once.
    """
    sup = F.col("supervised")
    latest = F.max(F.when(sup, F.col("date"))).over(Window.partitionBy("station_id"))
    rows = flagged.withColumn(
        "role",
        F.when(sup, F.when(F.col("date") <= F.date_sub(latest, test_days), "train").otherwise("test")),
    )
    is_train = F.col("role") == "train"
    is_test = F.col("role") == "test"
    return rows.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if(sup).alias("n_supervised"),
        F.count_if(is_train).alias("n_train"),
        F.count_if(is_test).alias("n_test"),
        F.min(F.when(is_train, F.col("date"))).alias("train_start"),
        F.max(F.when(is_train, F.col("date"))).alias("train_end"),
        F.min(F.when(is_test, F.col("date"))).alias("test_start"),
        F.max(F.when(is_test, F.col("date"))).alias("test_end"),
        F.count_if(F.col("pm2_5_mean").isNull()).alias("n_null_pm"),
    )
