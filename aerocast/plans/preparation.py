"""Ingest, daily roll-up and feature jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerocast.operators import daily as daily_ops
from aerocast.operators import features as feats
from aerocast.operators import leakage, point_in_time
from aerocast.plans import inputs
from aerocast.session import materialize
from aerocast.sources import tables


def hourly_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean hourly table: one row per station and hour, latest revision kept."""
    return inputs.clean_hourly_table(spark, tables_dir)


def hourly_to_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily PM means per station on a full calendar between first and last day."""
    return inputs.hourly_daily(spark, tables_dir)


def weather_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current weather per station and day: latest fetch wins."""
    return inputs.weather_now(spark, tables_dir)


def daily_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily raw table D: air means joined to weather by station and date."""
    return inputs.daily_raw(spark, tables_dir)


def features_26(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 26-column feature matrix per station and day."""
    return feats.build_features(inputs.daily_raw(spark, tables_dir))


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feats.lag_features(inputs.daily_raw(spark, tables_dir))


def rolling_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feats.rolling_features(inputs.daily_raw(spark, tables_dir))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feats.calendar_features(inputs.daily_raw(spark, tables_dir))


def supervised_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supervised rows: 26 features and next-row target, no nulls."""
    return inputs.supervised(spark, tables_dir)


def target_horizons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feats.target_horizons(inputs.daily_raw(spark, tables_dir))


def candidate_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feats.candidate_features(inputs.daily_raw(spark, tables_dir))


def _candidate_builder(daily: DataFrame) -> DataFrame:
    return feats.candidate_features(daily)


def leakage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perturb one future value per station and count changed earlier feature rows."""
    builders = {"features_26": feats.build_features, "candidate_features": _candidate_builder}
    daily = materialize(spark, inputs.daily_raw(spark, tables_dir))
    return leakage.leakage_mismatches(daily, builders)


def gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_ops.gap_fill(inputs.hourly_daily(spark, tables_dir))


def rolling30_min15(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feats.rolling30_min15(inputs.daily_raw(spark, tables_dir))


def point_in_time_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows whose features hold only what had arrived by the next morning."""
    air = inputs.air_hourly(spark, tables_dir)
    weather = tables.read_table(spark, tables_dir, tables.WEATHER_DAILY)
    return point_in_time.point_in_time_rows(air, weather, inputs.daily_raw(spark, tables_dir))
