"""Reference SQL (DuckDB dialect) stating what the evaluation jobs return."""

from aerocast.plans.preparation_sql import SUPERVISED_CTE

CHRONO_SPLIT_SQL = f"WITH {SUPERVISED_CTE} SELECT * FROM split"

DATASET_SUMMARY_SQL = f"""WITH {SUPERVISED_CTE},
raw AS (SELECT station_id, count(*) AS n_raw, count(*) FILTER (WHERE pm2_5_mean IS NULL) AS n_null_pm FROM d GROUP BY 1),
sup AS (
  SELECT station_id, count(*) AS n_supervised,
    count(*) FILTER (WHERE role = 'train') AS n_train, count(*) FILTER (WHERE role = 'test') AS n_test,
    min(date) FILTER (WHERE role = 'train') AS train_start, max(date) FILTER (WHERE role = 'train') AS train_end,
    min(date) FILTER (WHERE role = 'test') AS test_start, max(date) FILTER (WHERE role = 'test') AS test_end
  FROM split GROUP BY 1)
SELECT r.station_id, r.n_raw, coalesce(s.n_supervised, 0) AS n_supervised, coalesce(s.n_train, 0) AS n_train,
  coalesce(s.n_test, 0) AS n_test, s.train_start, s.train_end, s.test_start, s.test_end, r.n_null_pm
FROM raw r LEFT JOIN sup s ON s.station_id = r.station_id"""

_TRAIN_POS = f"""WITH {SUPERVISED_CTE},
tr AS (
  SELECT station_id, date,
    row_number() OVER (PARTITION BY station_id ORDER BY date) - 1 AS pos,
    count(*) OVER (PARTITION BY station_id) AS n
  FROM split WHERE role = 'train'),
tb AS (SELECT *, n // 6 AS s FROM tr),
folds AS (SELECT DISTINCT station_id, n, s, f.k FROM tb, range(1, 6) f(k) WHERE s > 0)"""

CV_FOLDS_SQL = _TRAIN_POS + """
SELECT f.station_id, CAST(f.k AS INTEGER) AS fold, f.n - (6 - f.k) * f.s AS n_train, f.s AS n_valid,
  (SELECT max(date) FROM tb WHERE tb.station_id = f.station_id AND tb.pos < f.n - (6 - f.k) * f.s) AS train_end,
  (SELECT min(date) FROM tb WHERE tb.station_id = f.station_id AND tb.pos >= f.n - (6 - f.k) * f.s AND tb.pos < f.n - (5 - f.k) * f.s) AS valid_start,
  (SELECT max(date) FROM tb WHERE tb.station_id = f.station_id AND tb.pos >= f.n - (6 - f.k) * f.s AND tb.pos < f.n - (5 - f.k) * f.s) AS valid_end
FROM folds f"""

WALK_FORWARD_CTE = f"""{SUPERVISED_CTE},
bounds AS (SELECT station_id, min(date) AS st, max(date) AS en FROM s GROUP BY 1),
cuts AS (
  SELECT b.station_id, CAST(b.st + INTERVAL 365 DAY + j.j * INTERVAL 30 DAY AS DATE) AS cutoff
  FROM bounds b, range(0, 400) j(j)
  WHERE CAST(b.st + INTERVAL 365 DAY + j.j * INTERVAL 30 DAY AS DATE) < b.en),
win AS (
  SELECT c.station_id, c.cutoff,
    (SELECT count(*) FROM s WHERE s.station_id = c.station_id AND s.date <= c.cutoff) AS n_train,
    (SELECT count(*) FROM s WHERE s.station_id = c.station_id AND s.date > c.cutoff AND s.date <= c.cutoff + INTERVAL 30 DAY) AS n_test,
    (SELECT min(date) FROM s WHERE s.station_id = c.station_id AND s.date > c.cutoff AND s.date <= c.cutoff + INTERVAL 30 DAY) AS test_start,
    (SELECT max(date) FROM s WHERE s.station_id = c.station_id AND s.date > c.cutoff AND s.date <= c.cutoff + INTERVAL 30 DAY) AS test_end
  FROM cuts c),
wf AS (
  SELECT station_id, CAST(row_number() OVER (PARTITION BY station_id ORDER BY cutoff) AS INTEGER) AS fold,
    cutoff, n_train, n_test, test_start, test_end
  FROM win WHERE n_test > 0),
bf AS (
  SELECT s.station_id, s.date, s.pm25_next_day AS actual, s.pm2_5_mean AS persistence, r.pm2_5_mean AS seasonal_naive
  FROM s LEFT JOIN d r ON r.station_id = s.station_id AND r.date = s.date - INTERVAL 6 DAY),
wrows AS (
  SELECT w.station_id, w.fold, bf.* EXCLUDE (station_id)
  FROM wf w JOIN bf ON bf.station_id = w.station_id AND bf.date > w.cutoff AND bf.date <= w.cutoff + INTERVAL 30 DAY)"""

WALK_FORWARD_FOLDS_SQL = f"WITH {WALK_FORWARD_CTE} SELECT * FROM wf"

BASELINE_FORECASTS_SQL = f"WITH {WALK_FORWARD_CTE} SELECT * FROM bf"

BASELINE_METRICS_SQL = f"""WITH {WALK_FORWARD_CTE},
long AS (
  SELECT sp.station_id, sp.role AS split, 'persistence' AS model, bf.actual, bf.persistence AS f
  FROM bf JOIN split sp USING (station_id, date)
  UNION ALL
  SELECT sp.station_id, sp.role, 'seasonal_naive', bf.actual, bf.seasonal_naive
  FROM bf JOIN split sp USING (station_id, date)),
m AS (
  SELECT station_id, split, model, count(*) AS n, avg(abs(actual - f)) AS mae, sqrt(avg((actual - f) * (actual - f))) AS rmse
  FROM long WHERE f IS NOT NULL GROUP BY 1, 2, 3)
SELECT m.*, CASE WHEN m.model = 'persistence' THEN 0.0
                 ELSE (p.mae - m.mae) / nullif(p.mae, 0) * 100 END AS pct_vs_persistence
FROM m LEFT JOIN m p ON p.station_id = m.station_id AND p.split = m.split AND p.model = 'persistence'"""

WALK_FORWARD_METRICS_SQL = f"""WITH {WALK_FORWARD_CTE}
SELECT station_id, fold, count(*) AS n_test,
  avg(abs(actual - persistence)) AS persistence_mae, sqrt(avg((actual - persistence) ^ 2)) AS persistence_rmse,
  avg(abs(actual - seasonal_naive)) AS seasonal_mae, sqrt(avg((actual - seasonal_naive) ^ 2)) AS seasonal_rmse
FROM wrows GROUP BY 1, 2"""

WALK_FORWARD_SUMMARY_SQL = f"""WITH {WALK_FORWARD_CTE},
p AS (
  SELECT station_id, count(DISTINCT fold) AS n_folds, count(*) AS n_predictions,
    avg(abs(actual - persistence)) AS persistence_mae, sqrt(avg((actual - persistence) ^ 2)) AS persistence_rmse,
    avg(abs(actual - seasonal_naive)) AS seasonal_mae, sqrt(avg((actual - seasonal_naive) ^ 2)) AS seasonal_rmse
  FROM wrows GROUP BY 1)
SELECT *, (persistence_mae - seasonal_mae) / nullif(persistence_mae, 0) * 100 AS seasonal_pct_vs_persistence FROM p"""

_CALIBRATION = f"""WITH {SUPERVISED_CTE},
tr AS (
  SELECT s.station_id, s.date, s.pm25_next_day AS y, s.pm2_5_mean AS p,
    count(*) OVER (PARTITION BY s.station_id) AS n,
    row_number() OVER (PARTITION BY s.station_id ORDER BY s.date DESC) AS back
  FROM s JOIN split sp USING (station_id, date) WHERE sp.role = 'train'),
calib AS (SELECT * FROM tr WHERE n >= 5 AND back <= greatest(CAST(round_even(0.2 * n, 0) AS BIGINT), 5)),
off AS (
  SELECT station_id, count(*) AS n_calibration,
    greatest(quantile_cont(p - y, 0.9), 0) AS off_lo, greatest(quantile_cont(y - p, 0.9), 0) AS off_hi
  FROM calib GROUP BY 1)"""

CONFORMAL_OFFSETS_SQL = _CALIBRATION + """
SELECT station_id, 0.1 AS level, n_calibration, off_lo AS "offset" FROM off
UNION ALL SELECT station_id, 0.5, n_calibration, 0.0 FROM off
UNION ALL SELECT station_id, 0.9, n_calibration, off_hi FROM off"""

_BAND = _CALIBRATION + """,
band AS (
  SELECT s.station_id, s.date, s.pm25_next_day AS actual,
    CASE WHEN o.station_id IS NULL THEN NULL
         ELSE least(s.pm2_5_mean - o.off_lo, s.pm2_5_mean, s.pm2_5_mean + o.off_hi) END AS lower,
    CASE WHEN o.station_id IS NULL THEN NULL ELSE s.pm2_5_mean END AS median,
    CASE WHEN o.station_id IS NULL THEN NULL
         ELSE greatest(s.pm2_5_mean - o.off_lo, s.pm2_5_mean, s.pm2_5_mean + o.off_hi) END AS upper,
    0.8 AS nominal_coverage
  FROM s JOIN split sp USING (station_id, date) LEFT JOIN off o ON o.station_id = s.station_id
  WHERE sp.role = 'test')"""

INTERVAL_BAND_SQL = _BAND + " SELECT station_id, date, lower, median, upper, nominal_coverage FROM band"

INTERVAL_METRICS_SQL = _BAND + """
SELECT station_id, count(*) AS n, 0.8 AS nominal_coverage,
  avg(CASE WHEN actual >= lower AND actual <= upper THEN 1.0 ELSE 0.0 END) AS empirical_coverage,
  avg(upper - lower) AS mean_width,
  avg(greatest(0.1 * (actual - lower), -0.9 * (actual - lower))) AS pinball_p10,
  avg(greatest(0.5 * (actual - median), -0.5 * (actual - median))) AS pinball_p50,
  avg(greatest(0.9 * (actual - upper), -0.1 * (actual - upper))) AS pinball_p90
FROM band WHERE lower IS NOT NULL AND upper IS NOT NULL GROUP BY 1"""
