"""Reference SQL (DuckDB dialect) stating what the landing and upsert jobs return."""

from aerocast.plans.preparation_sql import CLEAN_HOURLY_CTE, WEATHER, WEATHER_CTE

_VARS = ("temperature_2m_mean", "wind_speed_10m_max", "wind_direction_10m_dominant",
         "relative_humidity_2m_mean", "precipitation_sum", "surface_pressure_mean")


def _valid(block: str, arrays: tuple[str, ...]) -> str:
    conds = [
        "json_valid(body)",
        "json_type(body) = 'OBJECT'",
        f"json_type(body, '$.{block}') = 'OBJECT'",
    ]
    for a in ("time", *arrays):
        conds.append(f"json_type(body, '$.{block}.{a}') = 'ARRAY'")
        conds.append(f"json_array_length(body, '$.{block}.{a}') = json_array_length(body, '$.{block}.time')")
    return " AND ".join(conds)


PAYLOAD_AIR_CTE = f"""
hp AS (SELECT DISTINCT payload_id, station_id, fetched_at, body FROM landed_payloads WHERE kind = 'hourly'),
hv AS (SELECT * FROM hp WHERE {_valid('hourly', ('pm2_5', 'pm10'))}),
he AS (
  SELECT payload_id, station_id, fetched_at,
    coalesce(CAST(json_extract(body, '$.utc_offset_seconds') AS BIGINT), 0) AS off,
    unnest(json_extract_string(body, '$.hourly.time[*]')) AS t,
    unnest(json_extract(body, '$.hourly.pm2_5[*]')) AS p25,
    unnest(json_extract(body, '$.hourly.pm10[*]')) AS p10
  FROM hv),
hr AS (
  SELECT station_id,
    CAST(strptime(t, '%Y-%m-%dT%H:%M') AS TIMESTAMP) - to_seconds(off) AS ts,
    CAST(p25 AS DOUBLE) AS pm2_5, CAST(p10 AS DOUBLE) AS pm10, payload_id, fetched_at
  FROM he),
par AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, ts ORDER BY fetched_at DESC, payload_id DESC) AS rn FROM hr)
  WHERE rn = 1)"""

PAYLOAD_AIR_READINGS_SQL = f"WITH {PAYLOAD_AIR_CTE} SELECT station_id, ts, pm2_5, pm10, payload_id FROM par"

PAYLOAD_WEATHER_CTE = f"""
dp AS (SELECT DISTINCT payload_id, station_id, fetched_at, body FROM landed_payloads WHERE kind = 'daily'),
dv AS (SELECT * FROM dp WHERE {_valid('daily', _VARS)}),
de AS (
  SELECT payload_id, station_id, fetched_at,
    unnest(json_extract_string(body, '$.daily.time[*]')) AS t,
    {", ".join(f"unnest(json_extract(body, '$.daily.{v}[*]')) AS j_{v}" for v in _VARS)}
  FROM dv),
dr AS (
  SELECT station_id, CAST(t AS DATE) AS date,
    {", ".join(f"CAST(j_{v} AS DOUBLE) AS {v}" for v in _VARS)}, payload_id, fetched_at
  FROM de),
pwd AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, date ORDER BY fetched_at DESC, payload_id DESC) AS rn FROM dr)
  WHERE rn = 1)"""

PAYLOAD_WEATHER_DAYS_SQL = f"WITH {PAYLOAD_WEATHER_CTE} SELECT station_id, date, {WEATHER}, payload_id FROM pwd"

WEATHER_UPSERT_CTE = WEATHER_CTE + "," + PAYLOAD_WEATHER_CTE + f""",
wu AS (
  SELECT * EXCLUDE (rn, src) FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, date ORDER BY fetched_at DESC, src DESC) AS rn
    FROM (SELECT station_id, date, {WEATHER}, fetched_at, 0 AS src FROM wx
          UNION ALL SELECT station_id, date, {WEATHER}, fetched_at, 1 FROM pwd))
  WHERE rn = 1)"""

WEATHER_UPSERT_SQL = f"WITH {WEATHER_UPSERT_CTE} SELECT * FROM wu"

AIR_UPSERT_CTE = CLEAN_HOURLY_CTE + "," + PAYLOAD_AIR_CTE + """,
au AS (
  SELECT * EXCLUDE (rn, src) FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, ts ORDER BY arrival DESC, src DESC) AS rn
    FROM (SELECT station_id, CAST(ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS ts, pm2_5, pm10,
                 CAST(ingested_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS arrival, 0 AS src FROM clean
          UNION ALL
          SELECT station_id, ts, pm2_5, pm10, CAST(fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP), 1 FROM par))
  WHERE rn = 1)"""

AIR_UPSERT_SQL = f"WITH {AIR_UPSERT_CTE} SELECT * FROM au"

LIVE_DAILY_TABLE_SQL = f"""WITH {AIR_UPSERT_CTE}, {WEATHER_UPSERT_CTE},
asof_day AS (SELECT max(CAST(fetched_at AT TIME ZONE 'UTC' AS DATE)) AS d FROM landed_payloads),
air AS (SELECT station_id, CAST(ts AS DATE) AS date, avg(pm2_5) AS pm2_5_mean, avg(pm10) AS pm10_mean
        FROM au GROUP BY 1, 2)
SELECT w.station_id, w.date, {", ".join("w." + v for v in _VARS)}, a.pm2_5_mean, a.pm10_mean
FROM wu w JOIN air a ON a.station_id = w.station_id AND a.date = w.date, asof_day
WHERE w.date BETWEEN asof_day.d - INTERVAL 60 DAY AND asof_day.d + INTERVAL 1 DAY"""
