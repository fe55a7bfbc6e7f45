"""Reference SQL (DuckDB dialect) stating what the monitoring jobs return."""

from aerocast.plans.preparation_sql import CLEAN_HOURLY_CTE, DAILY_CTE, HOURLY_TO_DAILY_CTE


def exact_round_sql(x: str, digits: int) -> str:
    """SQL for rounding half-even on the exact binary value (as Python's round).

    The scaled value's rounding error comes from an error-free product, the
    same construction as the Spark expression the jobs use.
    """
    scale = float(10 ** digits)
    split = 134217729.0
    c = scale * split
    s_hi = c - (c - scale)
    s_lo = scale - s_hi
    p = f"(({x}) * {scale!r})"
    xc = f"(({x}) * {split!r})"
    x_hi = f"({xc} - ({xc} - ({x})))"
    x_lo = f"(({x}) - {x_hi})"
    err = f"((({x_hi} * {s_hi!r} - {p}) + {x_hi} * {s_lo!r} + {x_lo} * {s_hi!r}) + {x_lo} * {s_lo!r})"
    f = f"floor({p})"
    d = f"({p} - {f})"
    odd = f"({f} - 2 * floor({f} / 2) <> 0)"
    up = f"(CASE WHEN {d} > 0.5 THEN TRUE WHEN {d} < 0.5 THEN FALSE WHEN {err} > 0 THEN TRUE WHEN {err} < 0 THEN FALSE ELSE {odd} END)"
    return f"(({f} + CASE WHEN {up} THEN 1.0 ELSE 0.0 END) / {scale!r})"

_BAND = """CASE WHEN greatest(pm2_5_mean, 0) <= 12.0 + 1e-9 THEN '{0}' WHEN greatest(pm2_5_mean, 0) <= 35.4 + 1e-9 THEN '{1}'
  WHEN greatest(pm2_5_mean, 0) <= 55.4 + 1e-9 THEN '{2}' WHEN greatest(pm2_5_mean, 0) <= 150.4 + 1e-9 THEN '{3}'
  WHEN greatest(pm2_5_mean, 0) <= 250.4 + 1e-9 THEN '{4}' ELSE '{5}' END"""

_CATEGORY = _BAND.format("Good", "Moderate", "Unhealthy for Sensitive Groups", "Unhealthy", "Very Unhealthy", "Hazardous")
_COLOR = _BAND.format("#009966", "#ffde33", "#ff9933", "#cc0033", "#660099", "#7e0023")

AQI_CATEGORY_SQL = f"""WITH {HOURLY_TO_DAILY_CTE}
SELECT station_id, date, pm2_5_mean, {_CATEGORY} AS category, {_COLOR} AS color,
  greatest(pm2_5_mean, 0) > 35.4 + 1e-9 AS unhealthy
FROM h2d WHERE pm2_5_mean IS NOT NULL"""

CATEGORY_DAY_COUNTS_SQL = f"""WITH {HOURLY_TO_DAILY_CTE},
cat AS (SELECT station_id, date, {_CATEGORY} AS category FROM h2d WHERE pm2_5_mean IS NOT NULL)
SELECT s.city_id, c.city_name, CAST(date_trunc('month', cat.date) AS DATE) AS month, cat.category,
  count(*) AS station_days, count(DISTINCT cat.station_id) AS stations
FROM cat LEFT JOIN stations s ON s.station_id = cat.station_id LEFT JOIN cities c ON c.city_id = s.city_id
GROUP BY 1, 2, 3, 4"""

CITY_DAILY_SUMMARY_SQL = f"""WITH {HOURLY_TO_DAILY_CTE}
SELECT s.city_id, c.city_name, h.date, count(DISTINCT h.station_id) AS stations,
  avg(h.pm2_5_mean) AS city_mean, max(h.pm2_5_mean) AS city_max
FROM h2d h LEFT JOIN stations s ON s.station_id = h.station_id LEFT JOIN cities c ON c.city_id = s.city_id
WHERE h.pm2_5_mean IS NOT NULL GROUP BY 1, 2, 3"""

STATION_COVERAGE_SQL = f"""WITH {CLEAN_HOURLY_CTE},
r AS (
  SELECT station_id, ts,
    CAST((epoch(ts) - epoch(lag(ts) OVER (PARTITION BY station_id ORDER BY ts))) / 3600 AS BIGINT) AS gap
  FROM clean WHERE pm2_5 IS NOT NULL)
SELECT station_id, CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS hours,
  count(DISTINCT CAST(ts AT TIME ZONE 'UTC' AS DATE)) AS days, coalesce(max(gap), 0) AS longest_gap_hours
FROM r GROUP BY 1, 2"""

READING_AUDIT_SQL = """WITH
a AS (SELECT station_id, count(*) AS rows, count(DISTINCT ts) AS distinct_hours,
        count(*) FILTER (WHERE epoch(ingested_at) - epoch(ts) > 86400) AS late_rows,
        CAST(floor(max(epoch(ingested_at) - epoch(ts)) / 3600) AS BIGINT) AS max_lag_hours
      FROM air_hourly GROUP BY 1),
d AS (SELECT station_id, count(*) AS distinct_rows
      FROM (SELECT DISTINCT station_id, city_id, ts, pm2_5, pm10, ingested_at FROM air_hourly) GROUP BY 1),
v AS (SELECT station_id, count(*) FILTER (WHERE k > 1) AS revised_hours
      FROM (SELECT station_id, ts, count(*) AS k
            FROM (SELECT DISTINCT station_id, ts, pm2_5, pm10 FROM air_hourly) GROUP BY 1, 2) GROUP BY 1)
SELECT a.station_id, a.rows, a.distinct_hours, a.rows - d.distinct_rows AS repeated_rows, v.revised_hours,
  a.late_rows, a.max_lag_hours
FROM a JOIN d USING (station_id) JOIN v USING (station_id)"""

_LOG = """
lg AS (
  SELECT run_id, station_id, produced_at, feature_date, prediction_date,
    CASE WHEN isnan(predicted_pm25) THEN NULL ELSE predicted_pm25 END AS predicted_pm25,
    CASE WHEN isnan(pm25_lower) THEN NULL ELSE pm25_lower END AS pm25_lower,
    CASE WHEN isnan(pm25_upper) THEN NULL ELSE pm25_upper END AS pm25_upper,
    status
  FROM forecast_log),
good AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, prediction_date ORDER BY produced_at DESC, run_id DESC) AS rn
    FROM lg WHERE status = 'ok' AND predicted_pm25 IS NOT NULL)
  WHERE rn = 1)"""

FORECAST_ACTUALS_CTE = HOURLY_TO_DAILY_CTE + "," + _LOG + """,
fa AS (
  SELECT g.station_id, g.prediction_date, g.run_id, g.predicted_pm25 AS predicted, g.pm25_lower AS lower,
    g.pm25_upper AS upper, a.pm2_5_mean AS actual, t.pm2_5_mean AS today,
    g.predicted_pm25 - a.pm2_5_mean AS err, t.pm2_5_mean - a.pm2_5_mean AS persist_err,
    a.pm2_5_mean - t.pm2_5_mean AS day_change
  FROM good g
  JOIN h2d a ON a.station_id = g.station_id AND a.date = g.prediction_date
  JOIN h2d t ON t.station_id = g.station_id AND t.date = g.feature_date
  WHERE a.pm2_5_mean IS NOT NULL AND t.pm2_5_mean IS NOT NULL)"""

FORECAST_ACTUALS_SQL = f"WITH {FORECAST_ACTUALS_CTE} SELECT * FROM fa"

FORECAST_SKILL_SQL = f"""WITH {FORECAST_ACTUALS_CTE},
k AS (
  SELECT station_id, count(*) AS n, avg(abs(err)) AS mae, sqrt(avg(err * err)) AS rmse,
    avg(abs(persist_err)) AS persistence_mae,
    count(*) FILTER (WHERE lower IS NOT NULL AND upper IS NOT NULL) AS n_band,
    avg(CASE WHEN actual >= lower AND actual <= upper THEN 1.0 ELSE 0.0 END)
      FILTER (WHERE lower IS NOT NULL AND upper IS NOT NULL) AS coverage,
    avg(upper - lower) FILTER (WHERE lower IS NOT NULL AND upper IS NOT NULL) AS mean_width
  FROM fa GROUP BY 1)
SELECT station_id, n, mae, rmse, persistence_mae,
  (persistence_mae - mae) / nullif(persistence_mae, 0) * 100 AS pct_vs_persistence, n_band, coverage, mean_width
FROM k"""

ERROR_BY_MONTH_SQL = f"""WITH {FORECAST_ACTUALS_CTE}
SELECT station_id, CAST(month(prediction_date) AS INTEGER) AS month, count(*) AS n,
  avg(abs(err)) AS model_mae, avg(abs(persist_err)) AS persistence_mae
FROM fa GROUP BY 1, 2"""

WIN_RATE_SQL = f"""WITH {FORECAST_ACTUALS_CTE}
SELECT station_id, count(*) AS n, avg(CASE WHEN abs(err) < abs(persist_err) THEN 1.0 ELSE 0.0 END) AS win_rate
FROM fa GROUP BY 1"""

ERROR_REGIMES_SQL = f"""WITH {FORECAST_ACTUALS_CTE},
c AS (SELECT station_id, quantile_cont(abs(day_change), 0.75) AS move_cut, quantile_cont(actual, 0.75) AS high_cut
      FROM fa GROUP BY 1)
SELECT fa.station_id, c.move_cut,
  count(*) FILTER (WHERE abs(day_change) >= c.move_cut) AS n_big,
  avg(abs(err)) FILTER (WHERE abs(day_change) >= c.move_cut) AS big_model_mae,
  avg(abs(persist_err)) FILTER (WHERE abs(day_change) >= c.move_cut) AS big_persistence_mae,
  avg(abs(err)) FILTER (WHERE abs(day_change) < c.move_cut) AS calm_model_mae,
  avg(abs(persist_err)) FILTER (WHERE abs(day_change) < c.move_cut) AS calm_persistence_mae,
  c.high_cut, avg(err) FILTER (WHERE actual >= c.high_cut) AS high_bias
FROM fa JOIN c USING (station_id) GROUP BY fa.station_id, c.move_cut, c.high_cut"""

RESIDUAL_TREND_SQL = f"""WITH {FORECAST_ACTUALS_CTE}
SELECT station_id, count(*) AS n,
  CASE WHEN count(*) >= 2 AND var_pop(actual) > 0 THEN regr_slope(err, actual) END AS slope,
  CASE WHEN count(*) >= 2 AND var_pop(actual) > 0 THEN regr_intercept(err, actual) END AS intercept
FROM fa GROUP BY 1"""

LAG1_AUTOCORR_SQL = f"""WITH {DAILY_CTE},
p AS (SELECT station_id, lag(pm2_5_mean) OVER (PARTITION BY station_id ORDER BY date) AS x, pm2_5_mean AS y FROM d)
SELECT station_id, count(*) AS pairs,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS autocorr
FROM p WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY 1"""

LAST_GOOD_FORECAST_CTE = """
lg AS (
  SELECT run_id, station_id, produced_at, feature_date, prediction_date,
    CASE WHEN isnan(predicted_pm25) THEN NULL ELSE predicted_pm25 END AS predicted_pm25,
    CASE WHEN isnan(pm25_lower) THEN NULL ELSE pm25_lower END AS pm25_lower,
    CASE WHEN isnan(pm25_upper) THEN NULL ELSE pm25_upper END AS pm25_upper, status
  FROM forecast_log WHERE produced_at <= (SELECT max(produced_at) FROM forecast_log)),
lastrun AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY produced_at DESC, run_id DESC) AS rn FROM lg)
  WHERE rn = 1),
goodrun AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY produced_at DESC, run_id DESC) AS rn
    FROM lg WHERE status = 'ok')
  WHERE rn = 1),
served AS (
  SELECT l.station_id,
    CASE WHEN l.status = 'ok' THEN 'ok'
         WHEN l.status = 'failed' THEN CASE WHEN g.run_id IS NULL THEN 'unavailable' ELSE 'stale' END
         ELSE l.status END AS outcome,
    CASE WHEN l.status = 'ok' THEN l.run_id WHEN l.status = 'failed' THEN g.run_id END AS run_id
  FROM lastrun l LEFT JOIN goodrun g ON g.station_id = l.station_id),
lgf AS (
  SELECT s.station_id, s.outcome, s.run_id, r.produced_at, r.prediction_date, r.predicted_pm25,
    r.pm25_lower, r.pm25_upper,
    epoch((SELECT max(produced_at) FROM forecast_log)) - epoch(r.produced_at) < 900 AS fresh,
    r.feature_date
  FROM served s LEFT JOIN lg r ON r.run_id = s.run_id)"""

LAST_GOOD_FORECAST_SQL = f"""WITH {LAST_GOOD_FORECAST_CTE}
SELECT station_id, outcome, run_id, produced_at, prediction_date, predicted_pm25, pm25_lower, pm25_upper, fresh
FROM lgf"""

FLEET_ALERTS_SQL = f"""WITH {_LOG}
SELECT s.city_id, g.prediction_date, count(DISTINCT g.station_id) AS stations,
  count(DISTINCT g.station_id) FILTER (WHERE greatest(g.predicted_pm25, 0) > 35.4 + 1e-9) AS unhealthy_stations,
  max(g.predicted_pm25) AS max_predicted
FROM good g LEFT JOIN stations s ON s.station_id = g.station_id GROUP BY 1, 2"""

FORECAST_RUN_HEALTH_SQL = """
SELECT CAST(produced_at AT TIME ZONE 'UTC' AS DATE) AS day, status, count(*) AS runs,
  count(DISTINCT station_id) AS stations
FROM forecast_log GROUP BY 1, 2"""

OVERLAY_FRAME_SQL = f"""WITH {DAILY_CTE}, {LAST_GOOD_FORECAST_CTE},
anchor AS (SELECT * FROM lgf WHERE run_id IS NOT NULL AND feature_date IS NOT NULL),
tail AS (
  SELECT * FROM (
    SELECT d.station_id, d.date, d.pm2_5_mean,
      row_number() OVER (PARTITION BY d.station_id ORDER BY d.date DESC) AS back
    FROM d JOIN anchor a ON a.station_id = d.station_id
    WHERE d.pm2_5_mean IS NOT NULL AND d.date <= a.feature_date)
  WHERE back <= 30)
SELECT station_id, date, 'actual' AS kind, pm2_5_mean AS value, CAST(NULL AS DOUBLE) AS lower,
  CAST(NULL AS DOUBLE) AS upper, CAST(NULL AS DOUBLE) AS delta
FROM tail
UNION ALL
SELECT a.station_id, a.prediction_date, 'forecast', a.predicted_pm25, a.pm25_lower, a.pm25_upper,
  {exact_round_sql("a.predicted_pm25 - t.pm2_5_mean", 2)}
FROM anchor a LEFT JOIN tail t ON t.station_id = a.station_id AND t.back = 1"""

STREAM_ALERTS_SQL = f"""WITH {HOURLY_TO_DAILY_CTE}
SELECT station_id, date, pm2_5_mean, {_CATEGORY} AS category, greatest(pm2_5_mean, 0) > 35.4 + 1e-9 AS unhealthy
FROM obs WHERE pm2_5_mean IS NOT NULL"""

SENSOR_KIND_BIAS_SQL = f"""WITH {HOURLY_TO_DAILY_CTE},
k AS (
  SELECT s.city_id, h.date, lower(trim(s.sensor_kind)) AS kind, avg(h.pm2_5_mean) AS pm, count(*) AS n
  FROM h2d h JOIN stations s ON s.station_id = h.station_id
  WHERE h.pm2_5_mean IS NOT NULL GROUP BY 1, 2, 3),
p AS (
  SELECT l.city_id, l.date, l.pm AS low_cost, r.pm AS reference, l.n AS n_low, r.n AS n_ref
  FROM k l JOIN k r ON r.city_id = l.city_id AND r.date = l.date
  WHERE l.kind = 'low_cost' AND r.kind = 'reference')
SELECT p.city_id, c.city_name, CAST(date_trunc('month', p.date) AS DATE) AS month, count(*) AS days,
  avg(low_cost) AS low_cost_mean, avg(reference) AS reference_mean, avg(low_cost - reference) AS bias,
  max(n_low) AS max_low_cost_stations, max(n_ref) AS max_reference_stations
FROM p LEFT JOIN cities c ON c.city_id = p.city_id GROUP BY 1, 2, 3"""
