"""Splits, naive baselines, backtest folds and interval calibration jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.operators import baselines, conformal, splits
from aerocast.plans import inputs


def chrono_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return splits.chrono_split(inputs.supervised(spark, tables_dir))


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts and date ranges of D, S and both roles, from one pass over D."""
    from aerocast.operators import features as feats

    flagged = feats.build_supervised(inputs.daily_raw(spark, tables_dir), drop=False)
    return splits.dataset_summary_flagged(flagged)


def _train_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.split_supervised(spark, tables_dir).where(F.col("role") == "train")


def cv_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return splits.cv_folds(_train_rows(spark, tables_dir))


def walk_forward_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return splits.walk_forward_folds(inputs.supervised(spark, tables_dir))


def _forecasts(spark: SparkSession, tables_dir: str, carry: tuple[str, ...] = ()) -> DataFrame:
    return baselines.baseline_forecasts(inputs.supervised_with_baselines(spark, tables_dir), carry=carry)


def baseline_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _forecasts(spark, tables_dir)


def baseline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baselines.baseline_metrics(_forecasts(spark, tables_dir, ("role",)))


def walk_forward_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baselines.walk_forward_metrics(_forecasts(spark, tables_dir))


def walk_forward_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baselines.walk_forward_summary(_forecasts(spark, tables_dir))


def persistence_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supervised rows with role, actual and persistence as all three quantile predictions."""
    split = inputs.split_supervised(spark, tables_dir)
    p = F.col("pm2_5_mean")
    return split.select(
        "station_id",
        "date",
        "role",
        F.col("pm25_next_day").alias("actual"),
        p.alias("pred_lower"),
        p.alias("pred_median"),
        p.alias("pred_upper"),
    )


def _persistence_calibrated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conformal.with_inline_offsets(persistence_rows(spark, tables_dir))


def conformal_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split-conformal offsets of the persistence forecast per station and level."""
    return conformal.offsets_long(_persistence_calibrated(spark, tables_dir))


def _persistence_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _persistence_calibrated(spark, tables_dir)
    return conformal.band_columns(rows.where(F.col("role") == "test"))


def interval_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _persistence_band(spark, tables_dir).select(
        "station_id", "date", "lower", "median", "upper", "nominal_coverage"
    )


def interval_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conformal.interval_metrics(_persistence_band(spark, tables_dir))
