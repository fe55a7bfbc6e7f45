"""Fleet summaries, data quality, forecast-log monitoring, drift and the promotion gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerocast.operators import drift, fleet, forecast_log, gate, quality, sketches
from aerocast.functions.timecols import utc_date
from aerocast.operators import features as feats
from aerocast.operators import splits
from aerocast.plans import inputs
from aerocast.session import materialize, shared_folder


def aqi_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Air-quality band of each station-day's mean PM2.5."""
    return fleet.aqi_category(inputs.hourly_daily(spark, tables_dir))


def category_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-days per band per city and month."""
    cats = fleet.aqi_category(inputs.hourly_daily(spark, tables_dir))
    return fleet.category_day_counts(cats, inputs.stations(spark, tables_dir), inputs.cities(spark, tables_dir))


def city_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.city_daily_summary(
        inputs.hourly_daily(spark, tables_dir), inputs.stations(spark, tables_dir), inputs.cities(spark, tables_dir)
    )


def sensor_kind_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low-cost against reference sensors per city and month, on days both report."""
    return fleet.sensor_kind_bias(
        inputs.hourly_daily(spark, tables_dir), inputs.stations(spark, tables_dir), inputs.cities(spark, tables_dir)
    )


def station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.station_coverage(inputs.clean_hourly_table(spark, tables_dir))


def reading_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.reading_audit(inputs.air_hourly(spark, tables_dir))


def approx_city_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.approx_city_quantiles(inputs.clean_hourly_table(spark, tables_dir))


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """23 named data-quality checks per station over the landed daily rows."""
    from aerocast.sources import tables

    rows = quality.gate_input(
        tables.read_table(spark, tables_dir, tables.WEATHER_DAILY), inputs.hourly_daily(spark, tables_dir)
    )
    return quality.quality_report(rows)


def forecast_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_log.forecast_actuals(inputs.forecast_log(spark, tables_dir), inputs.hourly_daily(spark, tables_dir))


def forecast_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_log.forecast_skill(forecast_actuals(spark, tables_dir))


def error_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_log.error_by_month(forecast_actuals(spark, tables_dir))


def win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_log.win_rate(forecast_actuals(spark, tables_dir))


def error_regimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_log.error_regimes(forecast_actuals(spark, tables_dir))


def residual_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_log.residual_trend(forecast_actuals(spark, tables_dir))


def lag1_autocorr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of consecutive daily PM2.5 values per station."""
    daily = inputs.daily_raw(spark, tables_dir)
    prev = F.lag("pm2_5_mean").over(feats.station_order())
    pairs = daily.select("station_id", prev.alias("x"), F.col("pm2_5_mean").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    ok = (F.count(F.lit(1)) >= 2) & (F.var_pop("x") > 0) & (F.var_pop("y") > 0)
    return pairs.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.when(ok, F.corr("x", "y")).alias("autocorr")
    )


def forecast_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last 30 non-null daily values up to each station's latest complete feature row.

    Completeness, the feature date and the tail all come from one window pass
    over D; the collected list holds at most 30 entries per station.
    """
    from aerocast.config import HISTORY_TAIL, feature_names

    daily = inputs.daily_raw(spark, tables_dir)
    full = feats.build_features(daily)
    complete = F.lit(True)
    for c in feature_names():
        complete = complete & F.col(c).isNotNull()
    feature_date = F.max(F.when(complete, F.col("date"))).over(Window.partitionBy("station_id"))
    rows = full.select("station_id", "date", "pm2_5_mean", feature_date.alias("feature_date")).where(
        F.col("feature_date").isNotNull()
    )
    back = F.row_number().over(
        Window.partitionBy("station_id").orderBy(
            F.when(F.col("pm2_5_mean").isNotNull() & (F.col("date") <= F.col("feature_date")), 0).otherwise(1),
            F.col("date").desc(),
        )
    )
    ranked = rows.withColumn("_back", back)
    keep = F.col("pm2_5_mean").isNotNull() & (F.col("date") <= F.col("feature_date")) & (F.col("_back") <= HISTORY_TAIL)
    entry = F.when(keep, F.struct(F.col("date"), F.col("pm2_5_mean").alias("pm2_5")))
    return ranked.groupBy("station_id").agg(
        F.first("feature_date").alias("feature_date"),
        F.sort_array(F.collect_list(entry)).alias("history"),
    ).select(
        "station_id", "feature_date", F.date_add("feature_date", 1).alias("prediction_date"), "history"
    )


def last_good_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast served per station at the latest run time, with freshness."""
    return forecast_log.last_good_forecast(inputs.forecast_log(spark, tables_dir)).drop("feature_date")


def alert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_log.alert_messages(
        inputs.forecast_log(spark, tables_dir), inputs.stations(spark, tables_dir), inputs.cities(spark, tables_dir)
    ).drop("city_id")


def fleet_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    alerts = forecast_log.alert_messages(
        inputs.forecast_log(spark, tables_dir), inputs.stations(spark, tables_dir), inputs.cities(spark, tables_dir)
    )
    return forecast_log.fleet_alerts(alerts)


def forecast_run_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_log.forecast_run_health(inputs.forecast_log(spark, tables_dir))


def overlay_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    served = forecast_log.last_good_forecast(inputs.forecast_log(spark, tables_dir))
    return forecast_log.overlay_frame(served, inputs.daily_raw(spark, tables_dir))


def _train_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.split_supervised(spark, tables_dir).where(F.col("role") == "train")


def drift_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reference distribution profile of the 22 monitored features per station."""
    return drift.reference_profile(_train_features(spark, tables_dir))


def approx_drift_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drift.approx_reference_profile(_train_features(spark, tables_dir))


def _psi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PSI of the last 60 complete rows against the training-row profile.

    Features are built once over D; the training rows (supervised, role
    'train') and the recent window are both cut from that frame.
    """
    from aerocast.config import TEST_DAYS, feature_names

    flagged = feats.build_supervised(inputs.daily_raw(spark, tables_dir), drop=False)
    complete = F.lit(True)
    for c in feature_names():
        complete = complete & F.col(c).isNotNull()
    latest_sup = F.max(F.when(F.col("supervised"), F.col("date"))).over(Window.partitionBy("station_id"))
    rows = materialize(
        spark,
        flagged.withColumn("recent", drift.is_recent(complete)).withColumn(
            "train", F.col("supervised") & (F.col("date") <= F.date_sub(latest_sup, TEST_DAYS))
        ).where("recent or train"),
    )
    profile = materialize(spark, drift.reference_profile(rows.where(F.col("train"))))
    return drift.feature_psi(profile, rows.where(F.col("recent")))


def drift_psi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _psi(spark, tables_dir).drop("psi_raw")


def drift_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drift.drift_summary(_psi(spark, tables_dir))


def frozen_profiles(daily: DataFrame, frozen: DataFrame) -> DataFrame:
    """Profile of each station as it was when its model was trained, from rows dated before ``frozen_on``."""
    past = daily.join(frozen, "station_id").where(F.col("date") < F.col("frozen_on")).drop("frozen_on")
    return drift.reference_profile(splits.with_role(feats.build_supervised(past)).where(F.col("role") == "train"))


def drift_history(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Weekly drift of each station against the profile of the day its serving model was trained.

    The profiles are stored in ``folder`` and read from there; a later run that names the
    same folder scores against what it finds, so the yardstick never moves.
    """
    daily = materialize(spark, inputs.daily_raw(spark, tables_dir))
    frozen = gate.champion_dates(inputs.model_metrics(spark, tables_dir)).select(
        "station_id", utc_date(F.col("trained_at")).alias("frozen_on"))
    folder = folder or shared_folder(spark, "drift-profiles")
    frozen_profiles(daily, frozen).write.mode("ignore").parquet(folder)
    profile = spark.read.parquet(folder)
    recent = drift.with_check_dates(feats.complete_feature_rows(daily), daily, frozen)
    scored = drift.feature_psi(profile, recent, drift.weekly_checks(daily, frozen))
    return scored.select("station_id", "check_date", "feature", F.col("psi_raw").alias("psi"), "status")


def metrics_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gate.metrics_docs(inputs.model_metrics(spark, tables_dir))


def promotion_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gate.promotion_gate(gate.metrics_docs(inputs.model_metrics(spark, tables_dir)))


def recent_error_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = gate.metrics_docs(inputs.model_metrics(spark, tables_dir))
    return gate.recent_error_drift(forecast_actuals(spark, tables_dir), docs)


def drift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gate.drift_check(drift_summary(spark, tables_dir), recent_error_drift(spark, tables_dir))


def run_drift_check(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Drift check job with its outputs: per-feature PSI rows, the report, and retrain triggers.

    Stations with drift are appended to ``retrain_trigger`` keyed by the run
    time, the table a retraining scheduler reads.
    """
    import os

    psi = materialize(spark, _psi(spark, tables_dir))
    psi.drop("psi_raw").write.mode("overwrite").parquet(os.path.join(output_dir, "feature_psi"))
    report = materialize(spark, gate.drift_check(drift.drift_summary(psi), recent_error_drift(spark, tables_dir)))
    report.write.mode("overwrite").parquet(os.path.join(output_dir, "drift_report"))
    (
        report.where(F.col("drift_detected"))
        .select("station_id", F.current_timestamp().alias("signalled_at"), "n_alert", "error_alert")
        .write.mode("append")
        .parquet(os.path.join(output_dir, "retrain_trigger"))
    )
    return report


def publish_alerts(alerts: DataFrame, sink_path: str) -> None:
    """Write the alert rows (alert true) to the notification sink, one partition per prediction date.

    Dynamic partition overwrite makes a rerun for the same dates replace, not
    duplicate, their notifications.
    """
    (
        alerts.where(F.col("alert"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("prediction_date")
        .parquet(sink_path)
    )


def seasonal_shift(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Shift of each city's features against the same quarter a year before.

    Monthly sketches of every station are written to ``folder``, one partition a month, so a
    rerun replaces the months it read. All quarters and cities are merged from that table.
    """
    folder = folder or shared_folder(spark, "feature-sketches")
    sketches.monthly_sketches(feats.build_features(inputs.daily_raw(spark, tables_dir))).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("month").parquet(folder)
    cities = inputs.stations(spark, tables_dir).select("station_id", "city_id").dropDuplicates(["station_id"])
    return sketches.change_in_a_year(spark.read.parquet(folder).join(cities, "station_id"), "city_id")
