"""Reference SQL (DuckDB dialect) stating what the preparation jobs return.

Tables are views under their landed names. The statements are independent
restatements used by the tests to check the Spark jobs row by row.
"""

WEATHER = (
    "temperature_2m_mean, wind_speed_10m_max, wind_direction_10m_dominant, "
    "relative_humidity_2m_mean, precipitation_sum, surface_pressure_mean"
)

CLEAN_HOURLY_CTE = """
clean AS (
  SELECT station_id, ts, city_id, pm2_5, pm10, ingested_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY station_id, ts
      ORDER BY ingested_at DESC, pm2_5 DESC NULLS LAST, pm10 DESC NULLS LAST, city_id DESC) AS rn
    FROM (
      SELECT station_id, ts, city_id,
             CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END AS pm2_5,
             CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END AS pm10,
             ingested_at
      FROM air_hourly))
  WHERE rn = 1)"""

HOURLY_TO_DAILY_CTE = CLEAN_HOURLY_CTE + """,
obs AS (
  SELECT station_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date,
         avg(pm2_5) AS pm2_5_mean, avg(pm10) AS pm10_mean, count(*) AS n_readings
  FROM clean GROUP BY 1, 2),
cal AS (
  SELECT station_id, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
  FROM (SELECT station_id, min(date) AS lo, max(date) AS hi FROM obs GROUP BY 1)),
h2d AS (
  SELECT c.station_id, c.date, o.pm2_5_mean, o.pm10_mean, coalesce(o.n_readings, 0) AS n_readings
  FROM cal c LEFT JOIN obs o ON o.station_id = c.station_id AND o.date = c.date)"""

WEATHER_CTE = """
wx_raw AS (
  SELECT station_id, date,
    CASE WHEN isnan(temperature_2m_mean) THEN NULL ELSE temperature_2m_mean END AS temperature_2m_mean,
    CASE WHEN isnan(wind_speed_10m_max) THEN NULL ELSE wind_speed_10m_max END AS wind_speed_10m_max,
    CASE WHEN isnan(wind_direction_10m_dominant) THEN NULL ELSE wind_direction_10m_dominant END AS wind_direction_10m_dominant,
    CASE WHEN isnan(relative_humidity_2m_mean) THEN NULL ELSE relative_humidity_2m_mean END AS relative_humidity_2m_mean,
    CASE WHEN isnan(precipitation_sum) THEN NULL ELSE precipitation_sum END AS precipitation_sum,
    CASE WHEN isnan(surface_pressure_mean) THEN NULL ELSE surface_pressure_mean END AS surface_pressure_mean,
    fetched_at
  FROM weather_daily),
wx AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY station_id, date
      ORDER BY fetched_at DESC, temperature_2m_mean DESC NULLS LAST, wind_speed_10m_max DESC NULLS LAST,
               wind_direction_10m_dominant DESC NULLS LAST, relative_humidity_2m_mean DESC NULLS LAST,
               precipitation_sum DESC NULLS LAST, surface_pressure_mean DESC NULLS LAST) AS rn
    FROM wx_raw)
  WHERE rn = 1)"""

DAILY_CTE = HOURLY_TO_DAILY_CTE + "," + WEATHER_CTE + f""",
d AS (
  SELECT w.station_id, w.date, {WEATHER}, h.pm2_5_mean, h.pm10_mean
  FROM wx w JOIN h2d h ON h.station_id = w.station_id AND h.date = w.date)"""


def _rolling(n: int) -> str:
    frame = f"(PARTITION BY station_id ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return (
        f"CASE WHEN count(pm2_5_mean) OVER {frame} = {n} THEN avg(pm2_5_mean) OVER {frame} END AS pm25_rolling{n}_mean, "
        f"CASE WHEN count(pm2_5_mean) OVER {frame} = {n} THEN stddev_samp(pm2_5_mean) OVER {frame} END AS pm25_rolling{n}_std"
    )


_W = "(PARTITION BY station_id ORDER BY date)"

FEATURE_LIST = (
    "pm2_5_mean, pm10_mean, " + WEATHER + ", pm25_lag1, pm25_lag2, pm25_lag3, pm25_lag7, pm25_lag14, "
    "pm25_rolling3_mean, pm25_rolling3_std, pm25_rolling7_mean, pm25_rolling7_std, "
    "pm25_rolling14_mean, pm25_rolling14_std, pm25_rolling30_mean, pm25_rolling30_std, pm25_diff1, "
    "day_of_week, month, day_of_year, is_weekend"
)

FEATURES_CTE = DAILY_CTE + f""",
feat AS (
  SELECT station_id, date, pm2_5_mean, pm10_mean, {WEATHER},
    lag(pm2_5_mean, 1) OVER {_W} AS pm25_lag1, lag(pm2_5_mean, 2) OVER {_W} AS pm25_lag2,
    lag(pm2_5_mean, 3) OVER {_W} AS pm25_lag3, lag(pm2_5_mean, 7) OVER {_W} AS pm25_lag7,
    lag(pm2_5_mean, 14) OVER {_W} AS pm25_lag14,
    {_rolling(3)}, {_rolling(7)}, {_rolling(14)}, {_rolling(30)},
    lag(pm2_5_mean, 1) OVER {_W} - lag(pm2_5_mean, 2) OVER {_W} AS pm25_diff1,
    CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, CAST(month(date) AS INTEGER) AS month,
    CAST(dayofyear(date) AS INTEGER) AS day_of_year,
    CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
    lead(pm2_5_mean, 1) OVER {_W} AS pm25_next_day
  FROM d)"""

_NOT_NULL = " AND ".join(f"{c.strip()} IS NOT NULL" for c in (FEATURE_LIST + ", pm25_next_day").split(","))

SUPERVISED_CTE = FEATURES_CTE + f""",
s AS (SELECT * FROM feat WHERE {_NOT_NULL}),
split AS (
  SELECT station_id, date,
    CASE WHEN date <= max(date) OVER (PARTITION BY station_id) - INTERVAL 90 DAY THEN 'train' ELSE 'test' END AS role
  FROM s)"""

HOURLY_INGEST_SQL = f"WITH {CLEAN_HOURLY_CTE} SELECT * FROM clean"

HOURLY_TO_DAILY_SQL = f"WITH {HOURLY_TO_DAILY_CTE} SELECT * FROM h2d"

WEATHER_CURRENT_SQL = f"WITH {WEATHER_CTE} SELECT * FROM wx"

DAILY_TABLE_SQL = f"WITH {DAILY_CTE} SELECT * FROM d"

FEATURES_26_SQL = f"WITH {FEATURES_CTE} SELECT station_id, date, {FEATURE_LIST} FROM feat"

LAG_FEATURES_SQL = (
    f"WITH {FEATURES_CTE} SELECT station_id, date, pm25_lag1, pm25_lag2, pm25_lag3, pm25_lag7, "
    "pm25_lag14, pm25_diff1 FROM feat"
)

ROLLING_FEATURES_SQL = (
    f"WITH {FEATURES_CTE} SELECT station_id, date, pm25_rolling3_mean, pm25_rolling3_std, "
    "pm25_rolling7_mean, pm25_rolling7_std, pm25_rolling14_mean, pm25_rolling14_std, "
    "pm25_rolling30_mean, pm25_rolling30_std FROM feat"
)

CALENDAR_FEATURES_SQL = (
    f"WITH {FEATURES_CTE} SELECT station_id, date, day_of_week, month, day_of_year, is_weekend FROM feat"
)

SUPERVISED_SET_SQL = f"WITH {SUPERVISED_CTE} SELECT station_id, date, {FEATURE_LIST}, pm25_next_day FROM s"

TARGET_HORIZONS_SQL = f"""WITH {DAILY_CTE},
t AS (
  SELECT station_id, date, pm2_5_mean AS persistence,
    lead(pm2_5_mean, 1) OVER {_W} AS t1, lead(pm2_5_mean, 2) OVER {_W} AS t2,
    lead(pm2_5_mean, 3) OVER {_W} AS t3
  FROM d)
SELECT station_id, date, 1 AS horizon, t1 AS target, persistence FROM t WHERE t1 IS NOT NULL
UNION ALL SELECT station_id, date, 2, t2, persistence FROM t WHERE t2 IS NOT NULL
UNION ALL SELECT station_id, date, 3, t3, persistence FROM t WHERE t3 IS NOT NULL"""

CANDIDATE_FEATURES_SQL = f"""WITH {DAILY_CTE}
SELECT station_id, date,
  sin(radians(wind_direction_10m_dominant)) AS wind_sin, cos(radians(wind_direction_10m_dominant)) AS wind_cos,
  sin(2 * pi() * dayofyear(date) / 365.25) AS doy_sin, cos(2 * pi() * dayofyear(date) / 365.25) AS doy_cos,
  sin(2 * pi() * month(date) / 12.0) AS month_sin, cos(2 * pi() * month(date) / 12.0) AS month_cos,
  relative_humidity_2m_mean * precipitation_sum AS humid_x_rain,
  surface_pressure_mean - lag(surface_pressure_mean) OVER {_W} AS pressure_change,
  lag(pm2_5_mean, 4) OVER {_W} AS pm25_lag4, lag(pm2_5_mean, 5) OVER {_W} AS pm25_lag5,
  lag(pm2_5_mean, 21) OVER {_W} AS pm25_lag21, lag(pm2_5_mean, 28) OVER {_W} AS pm25_lag28,
  pm10_mean / nullif(pm2_5_mean, 0) AS pm_ratio,
  lag(pm10_mean / nullif(pm2_5_mean, 0)) OVER {_W} AS pm_ratio_lag1,
  lag(temperature_2m_mean) OVER {_W} AS temp_lag1,
  lag(wind_speed_10m_max) OVER {_W} AS wind_lag1,
  lag(relative_humidity_2m_mean) OVER {_W} AS humidity_lag1
FROM d"""

GAP_FILL_SQL = f"""WITH {HOURLY_TO_DAILY_CTE},
nb AS (
  SELECT h.station_id, h.date, h.pm2_5_mean,
    (SELECT max(p.date) FROM h2d p WHERE p.station_id = h.station_id AND p.date <= h.date AND p.pm2_5_mean IS NOT NULL) AS d0,
    (SELECT min(n.date) FROM h2d n WHERE n.station_id = h.station_id AND n.date >= h.date AND n.pm2_5_mean IS NOT NULL) AS d1
  FROM h2d h)
SELECT nb.station_id, nb.date,
  CASE WHEN nb.pm2_5_mean IS NOT NULL THEN nb.pm2_5_mean
       WHEN nb.d0 IS NULL THEN NULL
       WHEN nb.d1 IS NULL THEN a.pm2_5_mean
       ELSE a.pm2_5_mean + (b.pm2_5_mean - a.pm2_5_mean) * (nb.date - nb.d0) / (nb.d1 - nb.d0) END AS pm2_5_filled
FROM nb
LEFT JOIN h2d a ON a.station_id = nb.station_id AND a.date = nb.d0
LEFT JOIN h2d b ON b.station_id = nb.station_id AND b.date = nb.d1"""

ROLLING30_MIN15_SQL = f"""WITH {DAILY_CTE}
SELECT station_id, date,
  CASE WHEN count(pm2_5_mean) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) >= 15
       THEN avg(pm2_5_mean) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS rolling30
FROM d"""

STREAM_DAILY_MEAN_SQL = f"WITH {HOURLY_TO_DAILY_CTE} SELECT * FROM obs"
