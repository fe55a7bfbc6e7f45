"""Split-conformal interval calibration, banding and interval metrics.

Offsets come from the calibration tail of each station's training rows:
the last m = max(round_half_even(0.2 n), 5) rows by date. With a point or
quantile prediction p and actual y, the upper offset is max(Q_0.9(y - p), 0)
and the lower max(Q_0.9(p - y), 0), Q the linearly interpolated quantile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerocast.config import CALIBRATION_FRACTION, MIN_CALIBRATION_ROWS, QUANTILE_LEVELS
from aerocast.functions.stats import pinball

LOWER, MEDIAN, UPPER = QUANTILE_LEVELS
NOMINAL_COVERAGE = UPPER - LOWER


def with_calibration_flag(train_rows: DataFrame) -> DataFrame:
    """Add ``calibration`` (true on the last m rows) and ``n_train`` per station."""
    w = Window.partitionBy("station_id")
    n = F.count(F.lit(1)).over(w)
    m = F.greatest(F.bround(n * CALIBRATION_FRACTION, 0).cast("bigint"), F.lit(MIN_CALIBRATION_ROWS))
    back = F.row_number().over(w.orderBy(F.col("date").desc()))
    return train_rows.withColumns({"n_train": n, "n_calibration": m}).withColumn(
        "calibration", back <= F.col("n_calibration")
    )


def conformal_offsets(
    calibration_rows: DataFrame,
    lower_pred: str = "pred_lower",
    median_pred: str = "pred_median",
    upper_pred: str = "pred_upper",
) -> DataFrame:
    """Offsets per (station_id, level) from rows flagged ``calibration``.

    Expects ``actual``, the three prediction columns, ``n_train`` and
    ``n_calibration``. Stations with fewer than the minimum rows yield nothing.
    """
    cal = calibration_rows.where(
        F.col("calibration") & (F.col("n_train") >= MIN_CALIBRATION_ROWS)
    )
    q = 1.0 - LOWER  # 0.9: both tails use the same upper quantile of their score
    agg = cal.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_calibration"),
        F.percentile(F.col(lower_pred) - F.col("actual"), F.lit(q)).alias("lo"),
        F.percentile(F.col("actual") - F.col(upper_pred), F.lit(UPPER)).alias("hi"),
    )
    levels = F.array(
        F.struct(F.lit(LOWER).alias("level"), F.greatest(F.col("lo"), F.lit(0.0)).alias("offset")),
        F.struct(F.lit(MEDIAN).alias("level"), F.lit(0.0).alias("offset")),
        F.struct(F.lit(UPPER).alias("level"), F.greatest(F.col("hi"), F.lit(0.0)).alias("offset")),
    )
    return agg.select("station_id", F.inline(levels), "n_calibration").select(
        "station_id", "level", "n_calibration", "offset"
    )


def pooled_offsets(calibration_rows: DataFrame, lower_pred: str = "pred_lower", upper_pred: str = "pred_upper") -> DataFrame:
    """Offsets over the calibration rows of all stations, for those without rows of their own."""
    cal = calibration_rows.where(F.col("calibration"))
    agg = cal.agg(
        F.count(F.lit(1)).alias("n_calibration"),
        F.percentile_approx(F.col(lower_pred) - F.col("actual"), 1.0 - LOWER).alias("lo"),
        F.percentile_approx(F.col("actual") - F.col(upper_pred), UPPER).alias("hi"),
    )
    levels = F.array(*[F.struct(F.lit(level).alias("level"), F.greatest(F.coalesce(offset, F.lit(0.0)), F.lit(0.0)).alias("offset"))
                       for level, offset in ((LOWER, F.col("lo")), (MEDIAN, F.lit(0.0)), (UPPER, F.col("hi")))])
    return agg.select(F.lit(None).cast("bigint").alias("station_id"), F.inline(levels), "n_calibration").select(
        "station_id", "level", "n_calibration", "offset")


def offsets_for(stations: DataFrame, offsets: DataFrame) -> DataFrame:
    """Each station's own offsets, or the pooled ones (without a station) where it has none."""
    own, pooled = offsets.where("station_id is not null"), offsets.where("station_id is null").drop("station_id")
    levels = F.explode(F.array(*map(F.lit, QUANTILE_LEVELS))).alias("level")
    others = stations.select("station_id").distinct().join(own, "station_id", "left_anti").select("station_id", levels)
    return own.unionByName(others.join(pooled, "level"))


def with_inline_offsets(
    rows: DataFrame,
    lower_pred: str = "pred_lower",
    upper_pred: str = "pred_upper",
) -> DataFrame:
    """Add each station's offsets (``off_lower``, ``off_upper``) to all of its rows.

    ``rows`` holds the train and test rows of every station with ``role``.
    Calibration membership and the quantiles are window functions over the
    station, so train and test rows are read once and never joined back.
    Stations with fewer than the minimum training rows get null offsets.
    """
    w = Window.partitionBy("station_id")
    train = F.col("role") == "train"
    n = F.count(F.when(train, F.lit(1))).over(w)
    m = F.greatest(F.bround(n * CALIBRATION_FRACTION, 0).cast("bigint"), F.lit(MIN_CALIBRATION_ROWS))
    back = F.count(F.when(train, F.lit(1))).over(
        w.orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, 0)
    )
    flagged = rows.withColumns({"n_train": n, "n_calibration": m, "_back": back}).withColumn(
        "calibration", train & (F.col("_back") <= F.col("n_calibration"))
    )
    ok = F.col("n_train") >= MIN_CALIBRATION_ROWS
    cal = F.col("calibration") & ok
    q = 1.0 - LOWER
    lo = F.percentile(F.when(cal, F.col(lower_pred) - F.col("actual")), F.lit(q)).over(w)
    hi = F.percentile(F.when(cal, F.col("actual") - F.col(upper_pred)), F.lit(UPPER)).over(w)
    return flagged.withColumns(
        {
            "off_lower": F.when(ok, F.greatest(lo, F.lit(0.0))),
            "off_upper": F.when(ok, F.greatest(hi, F.lit(0.0))),
        }
    ).drop("_back")


def offsets_long(rows_with_offsets: DataFrame) -> DataFrame:
    """One row per (station_id, level) from rows carrying inline offsets."""
    per = rows_with_offsets.where(F.col("off_lower").isNotNull()).groupBy("station_id").agg(
        F.first("n_calibration").alias("n_calibration"),
        F.first("off_lower").alias("lo"),
        F.first("off_upper").alias("hi"),
    )
    levels = F.array(
        F.struct(F.lit(LOWER).alias("level"), F.col("lo").alias("offset")),
        F.struct(F.lit(MEDIAN).alias("level"), F.lit(0.0).alias("offset")),
        F.struct(F.lit(UPPER).alias("level"), F.col("hi").alias("offset")),
    )
    return per.select("station_id", F.inline(levels), "n_calibration").select(
        "station_id", "level", "n_calibration", "offset"
    )


def band_columns(
    rows: DataFrame,
    lower_pred: str = "pred_lower",
    median_pred: str = "pred_median",
    upper_pred: str = "pred_upper",
) -> DataFrame:
    """Calibrated, sorted band from inline offsets (null bounds without offsets)."""
    has = F.col("off_lower").isNotNull() & F.col("off_upper").isNotNull()
    values = F.array_sort(
        F.array(
            F.col(lower_pred) - F.col("off_lower"),
            F.col(median_pred),
            F.col(upper_pred) + F.col("off_upper"),
        )
    )
    banded = rows.withColumn("_band", F.when(has, values))
    return banded.withColumns(
        {
            "lower": F.col("_band")[0],
            "median": F.col("_band")[1],
            "upper": F.col("_band")[2],
            "nominal_coverage": F.lit(NOMINAL_COVERAGE),
        }
    ).drop("_band")


def offsets_wide(offsets: DataFrame) -> DataFrame:
    return offsets.groupBy("station_id").agg(
        F.max(F.when(F.col("level") == LOWER, F.col("offset"))).alias("off_lower"),
        F.max(F.when(F.col("level") == UPPER, F.col("offset"))).alias("off_upper"),
    )


def apply_band(
    rows: DataFrame,
    offsets: DataFrame,
    lower_pred: str = "pred_lower",
    median_pred: str = "pred_median",
    upper_pred: str = "pred_upper",
) -> DataFrame:
    """Calibrated band: lower level minus its offset, upper plus, then sorted.

    Sorting the three values keeps the band from crossing. Rows of stations
    without offsets get null bounds.
    """
    joined = rows.join(offsets_wide(offsets), "station_id", "left")
    has = F.col("off_lower").isNotNull() & F.col("off_upper").isNotNull()
    values = F.array_sort(
        F.array(
            F.col(lower_pred) - F.col("off_lower"),
            F.col(median_pred),
            F.col(upper_pred) + F.col("off_upper"),
        )
    )
    banded = joined.withColumn("_band", F.when(has, values))
    return banded.withColumns(
        {
            "lower": F.col("_band")[0],
            "median": F.col("_band")[1],
            "upper": F.col("_band")[2],
            "nominal_coverage": F.lit(NOMINAL_COVERAGE),
        }
    ).drop("_band", "off_lower", "off_upper")


def interval_metrics(banded: DataFrame) -> DataFrame:
    """Coverage, width and pinball loss per station over rows with bounds."""
    ok = banded.where(F.col("lower").isNotNull() & F.col("upper").isNotNull())
    inside = (F.col("actual") >= F.col("lower")) & (F.col("actual") <= F.col("upper"))
    return ok.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.lit(NOMINAL_COVERAGE).alias("nominal_coverage"),
        F.avg(inside.cast("double")).alias("empirical_coverage"),
        F.avg(F.col("upper") - F.col("lower")).alias("mean_width"),
        pinball(F.col("actual"), F.col("lower"), LOWER).alias("pinball_p10"),
        pinball(F.col("actual"), F.col("median"), MEDIAN).alias("pinball_p50"),
        pinball(F.col("actual"), F.col("upper"), UPPER).alias("pinball_p90"),
    )
