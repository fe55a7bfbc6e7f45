"""Reports on typical levels, episodes, alerts, run inputs and fitness for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerocast.functions import aqi
from aerocast.functions.nulls import nan_to_null
from aerocast.functions.timecols import utc_date
from aerocast.operators import neighbours, quality
from aerocast.plans import inputs, monitoring
from aerocast.session import materialize


def hourly_diurnal_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and spread of PM2.5 by hour of day (UTC) per station, over valid readings."""
    rows = inputs.clean_hourly_table(spark, tables_dir).withColumn("pm2_5", quality.possible("pm2_5", "pm2_5_mean"))
    hour = F.pmod(F.floor(F.unix_seconds("ts") / 3600), F.lit(24)).cast("int")
    return rows.where("pm2_5 is not null").groupBy("station_id", hour.alias("hour")).agg(
        F.count("*").alias("n"), F.avg("pm2_5").alias("mean_pm25"), F.stddev_pop("pm2_5").alias("std_pm25"))


def pollution_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest runs of consecutive unhealthy days per city, with their peak."""
    days = monitoring.city_daily_summary(spark, tables_dir).where(aqi.unhealthy(F.col("city_mean")))
    place = F.row_number().over(Window.partitionBy("city_id").orderBy("date"))
    run = days.withColumn("run", F.date_sub("date", place))  # the same for all days of a run
    peak = F.max(F.struct("city_mean", (-F.unix_date("date")).alias("early"), "date"))
    return run.groupBy("city_id", "city_name", "run").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count("*").alias("days"),
        peak.alias("peak"), F.avg("city_mean").alias("mean_pm25"),
    ).select("city_id", "city_name", "first_day", "last_day", "days", F.col("peak.date").alias("peak_date"),
             F.col("peak.city_mean").alias("peak_pm25"), "mean_pm25", aqi.category(F.col("peak.city_mean")).alias("worst_category"))


def alert_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unhealthy days forecast rightly, missed and forecast falsely per city, beside repeating today's level."""
    stations, cities = inputs.stations(spark, tables_dir), inputs.cities(spark, tables_dir)
    rows = monitoring.forecast_actuals(spark, tables_dir).join(stations.select("station_id", "city_id"), "station_id", "left")
    bad, warned, today = (aqi.unhealthy(F.col(c)) for c in ("actual", "predicted", "today"))
    counts = rows.groupBy("city_id").agg(
        F.count("*").alias("station_days"), F.count_if(warned & bad).alias("hits"), F.count_if(~warned & bad).alias("misses"),
        F.count_if(warned & ~bad).alias("false_alarms"), F.count_if(today & bad).alias("naive_hits"),
        F.count_if(today & ~bad).alias("naive_false_alarms"))
    share = lambda part, rest: F.try_divide(F.col(part), F.col(part) + F.col(rest))
    return counts.join(cities.select("city_id", "city_name"), "city_id", "left").select(
        "city_id", "city_name", "station_days", "hits", "misses", "false_alarms", share("hits", "misses").alias("hit_rate"),
        share("false_alarms", "hits").alias("false_alarm_ratio"), "naive_hits", "naive_false_alarms")


def run_input_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature day's PM2.5 as each forecast run could know it, and as it is known now."""
    runs = inputs.forecast_log(spark, tables_dir).where("status = 'ok' and feature_date is not null").select(
        "run_id", "station_id", "feature_date", "produced_at")
    readings = inputs.air_hourly(spark, tables_dir).select(
        "station_id", utc_date(F.col("ts")).alias("feature_date"), "ts",
        F.struct("ingested_at", nan_to_null(F.col("pm2_5")).alias("pm2_5"), nan_to_null(F.col("pm10")).alias("pm10"), "city_id").alias("r"))
    latest = runs.join(readings, ["station_id", "feature_date"], "left").groupBy(
        "run_id", "station_id", "feature_date", "ts").agg(
        F.max(F.when(F.col("r.ingested_at") <= F.col("produced_at"), F.col("r"))).alias("known"), F.max("r").alias("final"))
    sides = latest.groupBy("run_id", "station_id", "feature_date").agg(
        F.count("known.pm2_5").alias("known_hours"), F.count("final.pm2_5").alias("final_hours"),
        F.avg("known.pm2_5").alias("known_pm25"), F.avg("final.pm2_5").alias("final_pm25"))
    return sides.withColumn("change", F.col("final_pm25") - F.col("known_pm25")).withColumn(
        "category_changed", aqi.category(F.col("final_pm25")) != aqi.category(F.col("known_pm25")))


def training_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each station's cleaned daily table is fit for training, with every failed check."""
    return quality.training_gate(materialize(spark, inputs.trusted_daily(spark, tables_dir)))


def neighbour_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station-day beside an estimate from the stations within 25 km."""
    return neighbours.neighbour_estimates(inputs.possible_daily(spark, tables_dir), inputs.stations(spark, tables_dir))
