"""Streaming landing: restart mid-stream and replay give the batch result."""

import datetime as dt
import os

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from aerocast.functions.timecols import utc_date
from aerocast.plans import preparation_sql, streams
from aerocast.sources.hourly import clean_hourly
from aerocast.streaming import hourly
from tests.conftest import data_root
from tests.frames import assert_same_rows


def _split_feed(src, folder, parts):
    table = pq.read_table(src)
    n = table.num_rows
    step = (n + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"air_hourly_{i:03d}.parquet"))


def _expected(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW air_hourly AS SELECT * FROM read_parquet('{folder}/air_hourly_*.parquet')")
    return con.execute(sql).df()


def test_restart_gives_same_final_tables(spark, tmp_path):
    src = os.path.join(data_root(), "odd", "air_hourly.parquet")
    if not os.path.exists(src):
        src = os.path.join(data_root(), "sf0.001", "air_hourly.parquet")
    feed = tmp_path / "feed"
    feed.mkdir()
    staged = tmp_path / "staged"
    staged.mkdir()
    _split_feed(src, str(staged), 2)
    root = str(tmp_path / "landing")
    files = sorted(os.listdir(staged))
    # first run sees half of the files, then stops
    for f in files[:1]:
        os.link(staged / f, feed / f)
    hourly.run_landing(spark, str(feed), "air_hourly_*.parquet", root, max_files_per_trigger=1)
    for f in files[1:]:
        os.link(staged / f, feed / f)
    # restart from the checkpoint picks up only the new files
    paths = hourly.run_landing(spark, str(feed), "air_hourly_*.parquet", root, max_files_per_trigger=1)
    # a replay of an already merged batch changes nothing
    batch = spark.read.parquet(str(staged / files[0]))
    hourly.merge_batch(batch, 99, paths)

    clean = spark.read.parquet(paths.clean).select(*hourly.CLEAN_COLUMNS)
    assert_same_rows(clean.toPandas(), _expected(str(feed), preparation_sql.HOURLY_INGEST_SQL), clean.columns)
    daily = spark.read.parquet(paths.daily).select("station_id", "date", "pm2_5_mean", "pm10_mean", "n_readings")
    assert_same_rows(daily.toPandas(), _expected(str(feed), preparation_sql.STREAM_DAILY_MEAN_SQL), daily.columns)
    alerts = spark.read.parquet(paths.alerts)
    assert alerts.count() == daily.where("pm2_5_mean is not null").count()
    events = spark.read.parquet(paths.events)
    assert events.where("category is null").count() == 0


def test_a_backlog_of_many_files_is_written_once(spark, tmp_path):
    feed = tmp_path / "air_hourly.parquet"
    feed.mkdir()
    table = pq.read_table(os.path.join(data_root(), "sf0.001", "air_hourly.parquet")).slice(0, 140)
    for i in range(70):
        pq.write_table(table.slice(2 * i, 2), feed / f"air_hourly_{i:03d}.parquet")
    root = str(tmp_path / "landing")
    clean = streams.stream_hourly_ingest(spark, str(tmp_path), root)
    assert_same_rows(clean.toPandas(), _expected(str(feed), preparation_sql.HOURLY_INGEST_SQL), clean.columns)
    assert [f for f in os.listdir(f"{root}/checkpoint/commits") if f.isdigit()] == ["0"]
    pq.write_table(pq.read_table(os.path.join(data_root(), "sf0.001", "air_hourly.parquet")).slice(100, 80), feed / "air_hourly_later.parquet")
    clean = streams.stream_hourly_ingest(spark, str(tmp_path), root)
    assert_same_rows(clean.toPandas(), _expected(str(feed), preparation_sql.HOURLY_INGEST_SQL), clean.columns)


def test_rows_dealt_by_day_are_cleaned_where_they_are(spark):
    rows = spark.read.parquet(os.path.join(data_root(), "sf0.001", "air_hourly.parquet")).withColumn("day", utc_date(F.col("ts")))
    clean = clean_hourly(rows.repartition("day"), ("day",))
    assert clean._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert clean.drop("day").exceptAll(clean_hourly(rows)).isEmpty() and clean.count() == clean_hourly(rows).count()


def test_rows_are_dealt_by_day_without_shuffling_the_day(spark):
    rows = spark.read.parquet(os.path.join(data_root(), "sf0.001", "air_hourly.parquet"))
    clean = clean_hourly(hourly.dealt_by_day(rows), ("day",))
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "date_from_unix_date" not in plan.split("REPARTITION_BY_COL")[1]
    assert clean.select(*hourly.CLEAN_COLUMNS).exceptAll(clean_hourly(rows).select(*hourly.CLEAN_COLUMNS)).isEmpty()


def test_first_and_later_batches_treat_rows_without_a_time_alike(spark, tmp_path):
    paths = hourly.HourlyLanding(str(tmp_path / "landing"))
    at = lambda day, hour: dt.datetime(2025, 1, day, hour)
    first = [(1, 7, at(1, 3), 10.0, 1.0, at(1, 4)), (1, 7, at(1, 3), 10.0, 1.0, at(1, 4)), (1, 7, at(2, 3), 4.0, None, at(2, 4)), (1, 7, None, 99.0, 9.0, at(1, 4))]
    later = [(1, 7, at(1, 5), 20.0, 3.0, at(3, 4)), (2, 7, None, 98.0, 9.0, at(3, 4)), (None, 7, at(1, 5), 6.0, 6.0, at(3, 4))]

    def daily():
        rows = spark.read.parquet(paths.daily).select("station_id", "date", "pm2_5_mean", "pm10_mean", "n_readings").collect()
        return {(r[0], r[1] and r[1].day): tuple(r[2:]) for r in rows}

    for batch_id, rows in enumerate((first[:0], first)):
        hourly.merge_batch(spark.createDataFrame(rows, hourly.AIR_HOURLY_SCHEMA), batch_id, paths)
    assert daily() == {(1, 1): (10.0, 1.0, 1), (1, 2): (4.0, None, 1)}
    hourly.merge_batch(spark.createDataFrame(later, hourly.AIR_HOURLY_SCHEMA), 2, paths)
    assert daily() == {(1, 1): (15.0, 2.0, 2), (1, 2): (4.0, None, 1), (None, 1): (6.0, 6.0, 1)}
