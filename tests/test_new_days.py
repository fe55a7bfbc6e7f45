"""Closed days, table refresh, neighbour estimates and state-space forecasts on made-up stations."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from aerocast.operators import neighbours, refresh, state_space
from aerocast.streaming import closed_days

AIR = "station_id long, city_id int, ts timestamp, pm2_5 double, pm10 double, ingested_at timestamp"
START = dt.datetime(2025, 1, 1)


def readings(days, stations=2, seed=1):
    """Hourly rows in order of arrival; some late, revised, repeated, missing or NaN."""
    rng = np.random.default_rng(seed)
    rows = []
    for station in range(1, stations + 1):
        for hour in range(0, 24 * days, 3):
            ts = START + dt.timedelta(hours=hour)
            if rng.random() < 0.05:
                continue
            value = [None, float("nan")][int(rng.integers(2))] if rng.random() < 0.05 else float(rng.integers(1, 90))
            delay = dt.timedelta(hours=float(rng.choice([1, 1, 1, 30, 60, 100])))
            rows.append((station, 1, ts, value, 2.0, ts + delay))
            if rng.random() < 0.2:
                rows.append((station, 1, ts, 77.0, 3.0, ts + delay + dt.timedelta(hours=float(rng.choice([0, 5, 40])))))
    rows += rows[::7]
    return sorted(rows, key=lambda r: r[5])


def test_days_close_once_however_the_stream_is_cut(spark, tmp_path):
    rows = readings(12)
    feed, root = str(tmp_path / "feed"), str(tmp_path / "closed")
    for part in (rows[:90], rows[90:200], rows[200:]):  # a restart after each part
        spark.createDataFrame(part, AIR).coalesce(1).write.mode("append").parquet(feed)
        closed_days.run_closing(spark, feed, root)
    got = {(r.station_id, r.date): r for r in spark.read.parquet(f"{root}/closed_days").collect()}
    assert len(got) == spark.read.parquet(f"{root}/closed_days").count()
    last, expected, late = max(r[5] for r in rows), {}, 0
    for row in rows:
        closing = dt.datetime.combine(row[2].date(), dt.time()) + dt.timedelta(days=2)
        late += row[5] >= closing
        if row[5] < closing <= last:
            known = lambda v: -1.0 if v is None or v != v else v
            day = expected.setdefault((row[0], row[2].date()), {})
            day[row[2]] = max(day.get(row[2], (dt.datetime.min, 0, 0)), (row[5], known(row[3]), known(row[4])))
    assert got.keys() == expected.keys()
    for key, hours in expected.items():
        values = [v for _, v, _ in hours.values() if v >= 0]
        assert got[key].n_readings == len(hours)
        assert got[key].pm2_5_mean == (pytest.approx(np.mean(values)) if values else None)
    assert spark.read.parquet(f"{root}/late_readings").count() == late > 0


class OneState:
    """What a station's state offers, with the watermark of a first batch."""

    exists, hasTimedOut, kept, timeout = False, False, None, None

    def getCurrentWatermarkMs(self):
        return 0

    def update(self, value):
        self.kept = value

    def setTimeoutTimestamp(self, at):
        self.timeout = at


def test_a_long_backlog_leaves_only_open_days_in_the_state():
    hours = np.arange(24 * 400) * 3.6e9
    rows = pd.DataFrame({"ts": hours, "ingested_at": hours + 60e6, "pm2_5": 7.0, "pm10": np.nan})
    state = OneState()
    closed = pd.concat(closed_days.close_days((1,), iter([rows]), state))
    assert len(closed) == 398 and set(closed["n_readings"]) == {24} and closed["pm10_mean"].isna().all()
    assert len(state.kept[1]) == 2 * 24 * 4 * 8
    assert state.timeout == 400 * 86_400_000 - 2  # the first open day closes a day after its end


def test_neighbours_across_the_dateline(spark):
    nan = float("nan")
    stations = spark.createDataFrame([(1, 10.0, 179.95), (2, 10.0, -179.95), (3, 10.0, 179.95), (4, 10.3, 179.95), (5, None, 1.0), (6, nan, 1.0)],
                                     "station_id long, latitude double, longitude double")
    day = dt.date(2025, 1, 1)
    daily = spark.createDataFrame([(1, day, 10.0), (2, day, 20.0), (3, day, None), (4, day, 99.0), (5, day, 1.0)],
                                  "station_id long, date date, pm2_5_mean double")
    got = {r.station_id: r for r in neighbours.neighbour_estimates(daily, stations).collect()}
    assert {s: r.n_neighbours for s, r in got.items()} == {1: 1, 2: 1, 3: 2, 4: 0}
    assert got[1].estimate == pytest.approx(20) and got[1].difference == pytest.approx(-10) and got[3].difference is None
    near, far = 1 / 0.1**2, 1 / (6371 * 2 * np.arcsin(np.cos(np.radians(10)) * np.sin(np.radians(0.05)))) ** 2
    assert got[3].estimate == pytest.approx((10 * near + 20 * far) / (near + far))


def test_neighbours_on_both_sides_of_a_region_edge_and_odd_rows(spark):
    stations = spark.createDataFrame([(1, 9.99, 20.0), (2, 10.01, 20.0), (3, 10.03, 20.0), (3, 10.03, 20.0), (None, 10.0, 20.0)],
                                     "station_id long, latitude double, longitude double")
    first, second = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    daily = spark.createDataFrame(
        [(1, first, 10.0), (2, first, 20.0), (3, first, 40.0), (2, second, 5.0), (3, second, None), (1, None, 7.0), (2, None, 8.0), (None, first, 9.0), (4, first, 3.0)],
        "station_id long, date date, pm2_5_mean double")
    got = neighbours.neighbour_estimates(daily, stations)
    rows = {(r.station_id, r.date): r for r in got.collect()}
    assert {k: r.n_neighbours for k, r in rows.items()} == {  # a station that is listed twice counts twice
        (1, first): 3, (2, first): 3, (3, first): 4, (2, second): 0, (3, second): 2, (1, None): 0, (2, None): 0}
    assert rows[1, first].estimate == pytest.approx((20 + 2 * 40 / 4) / (1 + 2 / 4)) and rows[2, first].estimate == pytest.approx((10 + 2 * 40) / 3)
    assert rows[3, second].actual is None and rows[3, second].estimate == pytest.approx(5) and rows[1, None].actual == 7


def test_neighbours_read_the_daily_means_once(spark):
    stations = spark.range(40).selectExpr("id as station_id", "10 + id / 1000 as latitude", "20.0D as longitude")
    daily = spark.range(4000).selectExpr("id % 40 as station_id", "date_add(date'2025-01-01', int(id / 40)) as date", "double(id) as pm2_5_mean")
    plan = neighbours.neighbour_estimates(daily, stations)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Range (0, 4000") == 1


def test_filter_equals_the_joint_normal_distribution():
    rng = np.random.default_rng(3)
    y = rng.normal(0, 1, 14)
    y[[0, 5, 6]] = np.nan
    a, k = 0.8, 0.3
    means, variances = state_space.filtered(y, np.array([a]), np.array([k]))
    days = np.arange(14)
    cov = a ** np.abs(days[:, None] - days) / (1 - a**2) + k * np.eye(14)
    for t in range(14):
        seen = np.flatnonzero(~np.isnan(y[:t]))
        gain = np.linalg.solve(cov[np.ix_(seen, seen)], cov[seen, t]) if len(seen) else np.zeros(0)
        assert means[t, 0] == pytest.approx(gain @ y[seen]) and variances[t, 0] == pytest.approx(cov[t, t] - gain @ cov[seen, t])


def test_forecasts_get_wider_after_gaps_and_short_series_give_none(spark):
    rng = np.random.default_rng(4)
    level, rows = 0.0, []
    for d in range(300):
        level = 0.9 * level + rng.normal(0, 0.2)
        rows.append((1, START.date() + dt.timedelta(d), None if 250 <= d < 256 else float(np.expm1(3 + level))))
        rows.append((2, START.date() + dt.timedelta(d), 5.0))
    rows += [(3, START.date(), 4.0)]
    got = state_space.state_space_forecasts(spark.createDataFrame(rows, "station_id long, date date, pm2_5_mean double")).toPandas()
    assert set(got["station_id"]) == {1} and len(got) == 90
    got = got.sort_values("date").reset_index(drop=True)
    width = np.log1p(got["upper"]) - np.log1p(got["lower"])
    gap = got["actual"].isna()
    assert gap.sum() == 6 and width[gap].is_monotonic_increasing and width[gap].iloc[-1] > 1.3 * width[~gap].min()
    inside = ((got["lower"] <= got["actual"]) & (got["actual"] <= got["upper"]))[~gap].mean()
    assert 0.65 < inside < 0.95
