"""Every job with a reference SQL statement returns exactly what the SQL states."""

import os

import duckdb
import pytest

from aerocast.plans import (
    evaluation,
    evaluation_sql,
    ingest,
    ingest_sql,
    monitoring,
    monitoring_sql,
    preparation,
    preparation_sql,
    reports,
    reports_sql,
    streams,
)
from tests.conftest import data_root
from tests.frames import assert_same_rows

TABLES = ("air_hourly", "weather_daily", "landed_payloads", "forecast_log", "model_metrics", "stations", "cities")

CASES = [
    (preparation.hourly_ingest, preparation_sql.HOURLY_INGEST_SQL),
    (preparation.hourly_to_daily, preparation_sql.HOURLY_TO_DAILY_SQL),
    (preparation.weather_current, preparation_sql.WEATHER_CURRENT_SQL),
    (preparation.daily_table, preparation_sql.DAILY_TABLE_SQL),
    (preparation.features_26, preparation_sql.FEATURES_26_SQL),
    (preparation.lag_features, preparation_sql.LAG_FEATURES_SQL),
    (preparation.rolling_features, preparation_sql.ROLLING_FEATURES_SQL),
    (preparation.calendar_features, preparation_sql.CALENDAR_FEATURES_SQL),
    (preparation.supervised_set, preparation_sql.SUPERVISED_SET_SQL),
    (preparation.target_horizons, preparation_sql.TARGET_HORIZONS_SQL),
    (preparation.candidate_features, preparation_sql.CANDIDATE_FEATURES_SQL),
    (preparation.gap_fill, preparation_sql.GAP_FILL_SQL),
    (preparation.rolling30_min15, preparation_sql.ROLLING30_MIN15_SQL),
    (evaluation.chrono_split, evaluation_sql.CHRONO_SPLIT_SQL),
    (evaluation.dataset_summary, evaluation_sql.DATASET_SUMMARY_SQL),
    (evaluation.cv_folds, evaluation_sql.CV_FOLDS_SQL),
    (evaluation.walk_forward_folds, evaluation_sql.WALK_FORWARD_FOLDS_SQL),
    (evaluation.baseline_forecasts, evaluation_sql.BASELINE_FORECASTS_SQL),
    (evaluation.baseline_metrics, evaluation_sql.BASELINE_METRICS_SQL),
    (evaluation.walk_forward_metrics, evaluation_sql.WALK_FORWARD_METRICS_SQL),
    (evaluation.walk_forward_summary, evaluation_sql.WALK_FORWARD_SUMMARY_SQL),
    (evaluation.conformal_offsets, evaluation_sql.CONFORMAL_OFFSETS_SQL),
    (evaluation.interval_band, evaluation_sql.INTERVAL_BAND_SQL),
    (evaluation.interval_metrics, evaluation_sql.INTERVAL_METRICS_SQL),
    (monitoring.aqi_category, monitoring_sql.AQI_CATEGORY_SQL),
    (monitoring.category_day_counts, monitoring_sql.CATEGORY_DAY_COUNTS_SQL),
    (monitoring.city_daily_summary, monitoring_sql.CITY_DAILY_SUMMARY_SQL),
    (monitoring.station_coverage, monitoring_sql.STATION_COVERAGE_SQL),
    (monitoring.sensor_kind_bias, monitoring_sql.SENSOR_KIND_BIAS_SQL),
    (monitoring.reading_audit, monitoring_sql.READING_AUDIT_SQL),
    (monitoring.forecast_actuals, monitoring_sql.FORECAST_ACTUALS_SQL),
    (monitoring.forecast_skill, monitoring_sql.FORECAST_SKILL_SQL),
    (monitoring.error_by_month, monitoring_sql.ERROR_BY_MONTH_SQL),
    (monitoring.win_rate, monitoring_sql.WIN_RATE_SQL),
    (monitoring.error_regimes, monitoring_sql.ERROR_REGIMES_SQL),
    (monitoring.residual_trend, monitoring_sql.RESIDUAL_TREND_SQL),
    (monitoring.lag1_autocorr, monitoring_sql.LAG1_AUTOCORR_SQL),
    (monitoring.last_good_forecast, monitoring_sql.LAST_GOOD_FORECAST_SQL),
    (monitoring.fleet_alerts, monitoring_sql.FLEET_ALERTS_SQL),
    (monitoring.forecast_run_health, monitoring_sql.FORECAST_RUN_HEALTH_SQL),
    (monitoring.overlay_frame, monitoring_sql.OVERLAY_FRAME_SQL),
    (reports.hourly_diurnal_profile, reports_sql.HOURLY_DIURNAL_PROFILE_SQL),
    (reports.pollution_episodes, reports_sql.POLLUTION_EPISODES_SQL),
    (reports.alert_outcomes, reports_sql.ALERT_OUTCOMES_SQL),
    (reports.run_input_audit, reports_sql.RUN_INPUT_AUDIT_SQL),
    (reports.neighbour_estimates, reports_sql.NEIGHBOUR_ESTIMATES_SQL),
    (streams.stream_closed_days, reports_sql.CLOSED_DAYS_SQL),
    (ingest.payload_air_readings, ingest_sql.PAYLOAD_AIR_READINGS_SQL),
    (ingest.payload_weather_days, ingest_sql.PAYLOAD_WEATHER_DAYS_SQL),
    (ingest.weather_upsert, ingest_sql.WEATHER_UPSERT_SQL),
    (ingest.air_upsert, ingest_sql.AIR_UPSERT_SQL),
    (ingest.live_daily_table, ingest_sql.LIVE_DAILY_TABLE_SQL),
]

FOLDERS = ["sf0.01", "odd"]


def _folder(name: str) -> str:
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no table folder {name}")
    return path


def _duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    tables_dir = _folder(folder)
    got_df = job(spark, tables_dir)
    got = got_df.toPandas()
    expected = _duck(tables_dir).execute(sql).df()
    assert_same_rows(got, expected, got_df.columns)
