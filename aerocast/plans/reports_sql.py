"""Reference SQL (DuckDB dialect) of the jobs in ``reports``."""

from aerocast.plans.monitoring_sql import CITY_DAILY_SUMMARY_SQL, FORECAST_ACTUALS_SQL
from aerocast.plans.preparation_sql import HOURLY_INGEST_SQL, HOURLY_TO_DAILY_SQL

HOURLY_DIURNAL_PROFILE_SQL = f"""
SELECT station_id, CAST(extract(hour FROM ts) AS INTEGER) AS hour, count(*) AS n, avg(pm2_5) AS mean_pm25,
       stddev_pop(pm2_5) AS std_pm25
FROM ({HOURLY_INGEST_SQL}) WHERE pm2_5 BETWEEN 0 AND 500 GROUP BY ALL
"""

POLLUTION_EPISODES_SQL = f"""
WITH bad AS (SELECT * FROM ({CITY_DAILY_SUMMARY_SQL}) WHERE city_mean > 35.4 + 1e-9),
runs AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY city_id ORDER BY date) AS INTEGER) AS run FROM bad)
SELECT city_id, city_name, min(date) AS first_day, max(date) AS last_day, count(*) AS days,
       min(date) FILTER (city_mean = top) AS peak_date, max(city_mean) AS peak_pm25, avg(city_mean) AS mean_pm25,
       CASE WHEN max(city_mean) <= 55.4 + 1e-9 THEN 'Unhealthy for Sensitive Groups' WHEN max(city_mean) <= 150.4 + 1e-9 THEN 'Unhealthy'
            WHEN max(city_mean) <= 250.4 + 1e-9 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS worst_category
FROM (SELECT *, max(city_mean) OVER (PARTITION BY city_id, run) AS top FROM runs) GROUP BY city_id, city_name, run
"""

ALERT_OUTCOMES_SQL = f"""
WITH f AS (SELECT s.city_id, actual > 35.4 + 1e-9 AS bad, predicted > 35.4 + 1e-9 AS warned, today > 35.4 + 1e-9 AS before
           FROM ({FORECAST_ACTUALS_SQL}) f LEFT JOIN stations s USING (station_id)),
n AS (SELECT city_id, count(*) AS station_days, count(*) FILTER (warned AND bad) AS hits, count(*) FILTER (NOT warned AND bad) AS misses,
             count(*) FILTER (warned AND NOT bad) AS false_alarms, count(*) FILTER (before AND bad) AS naive_hits,
             count(*) FILTER (before AND NOT bad) AS naive_false_alarms FROM f GROUP BY city_id)
SELECT n.city_id, c.city_name, station_days, hits, misses, false_alarms, hits / nullif(hits + misses, 0) AS hit_rate,
       false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio, naive_hits, naive_false_alarms
FROM n LEFT JOIN cities c ON c.city_id = n.city_id
"""

RUN_INPUT_AUDIT_SQL = """
WITH r AS (SELECT run_id, station_id, feature_date, produced_at FROM forecast_log WHERE status = 'ok' AND feature_date IS NOT NULL),
a AS (SELECT DISTINCT station_id, ts, CAST(ts AS DATE) AS feature_date, ingested_at,
             CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END AS pm, CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END AS pm10 FROM air_hourly),
j AS (SELECT r.*, a.ts, a.pm, coalesce(a.ingested_at <= r.produced_at, FALSE) AS seen,
             row_number() OVER (PARTITION BY run_id, ts ORDER BY ingested_at DESC, pm DESC NULLS LAST, a.pm10 DESC NULLS LAST) AS place,
             row_number() OVER (PARTITION BY run_id, ts, coalesce(a.ingested_at <= r.produced_at, FALSE)
                                ORDER BY ingested_at DESC, pm DESC NULLS LAST, a.pm10 DESC NULLS LAST) AS seen_place
      FROM r LEFT JOIN a USING (station_id, feature_date)),
s AS (SELECT run_id, station_id, feature_date, count(pm) FILTER (seen AND seen_place = 1) AS known_hours,
             count(pm) FILTER (place = 1) AS final_hours, avg(pm) FILTER (seen AND seen_place = 1) AS known_pm25,
             avg(pm) FILTER (place = 1) AS final_pm25 FROM j GROUP BY ALL),
b AS (SELECT *, list_transform([known_pm25, final_pm25], lambda v: len(list_filter([12.0, 35.4, 55.4, 150.4, 250.4], lambda e: v > e + 1e-9))) AS band FROM s)
SELECT run_id, station_id, feature_date, known_hours, final_hours, known_pm25, final_pm25, final_pm25 - known_pm25 AS change,
       CASE WHEN known_pm25 IS NOT NULL AND final_pm25 IS NOT NULL THEN band[1] <> band[2] END AS category_changed FROM b
"""

POSSIBLE_DAILY_SQL = HOURLY_TO_DAILY_SQL.replace("avg(pm2_5)", "avg(CASE WHEN pm2_5 BETWEEN 0 AND 500 THEN pm2_5 END)")

NEIGHBOUR_ESTIMATES_SQL = f"""
WITH days AS ({POSSIBLE_DAILY_SQL}),
placed AS (SELECT * FROM stations WHERE NOT isnan(latitude) AND NOT isnan(longitude)),
pairs AS (
  SELECT a.station_id, b.station_id AS other, 2 * 6371 * asin(least(1, sqrt(
    sin(radians(b.latitude - a.latitude) / 2) ** 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2))) AS km
  FROM placed a, placed b WHERE a.station_id <> b.station_id),
found AS (
  SELECT p.station_id, d.date, sum(d.pm2_5_mean / greatest(km, 0.1) ** 2) / sum(1 / greatest(km, 0.1) ** 2) AS estimate, count(*) AS n
  FROM pairs p JOIN days d ON d.station_id = p.other WHERE km <= 25 AND d.pm2_5_mean IS NOT NULL GROUP BY ALL)
SELECT d.station_id, d.date, d.pm2_5_mean AS actual, f.estimate, coalesce(f.n, 0) AS n_neighbours, d.pm2_5_mean - f.estimate AS difference
FROM days d JOIN placed USING (station_id) LEFT JOIN found f USING (station_id, date)
"""

CLOSED_DAYS_SQL = """
WITH timely AS (
  SELECT station_id, CAST(ts AS DATE) AS date, ts, ingested_at,
         CASE WHEN NOT isnan(pm2_5) THEN pm2_5 END AS pm2_5, CASE WHEN NOT isnan(pm10) THEN pm10 END AS pm10
  FROM air_hourly WHERE ingested_at < CAST(ts AS DATE) + INTERVAL 2 DAY),
kept AS (SELECT * FROM timely QUALIFY row_number() OVER (
  PARTITION BY station_id, ts ORDER BY ingested_at DESC, pm2_5 DESC NULLS LAST, pm10 DESC NULLS LAST) = 1)
SELECT station_id, date, avg(pm2_5) AS pm2_5_mean, avg(pm10) AS pm10_mean, count(*) AS n_readings
FROM kept WHERE date + INTERVAL 2 DAY <= (SELECT max(ingested_at) FROM air_hourly) GROUP BY station_id, date
"""
