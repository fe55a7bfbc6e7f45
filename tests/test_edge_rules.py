"""Edge cases of landed text, missing values and constant inputs, all made up for these tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from aerocast.functions.json_text import is_one_document
from aerocast.operators import gate
from aerocast.plans import streams
from aerocast.sources import payloads
from aerocast.sources.hourly import clean_hourly

NOW = dt.datetime(2025, 3, 1, 6)


def test_one_whole_json_object(spark):
    cases = {'{"a": 1}': True, '{"a": NaN} ': True, '{"a": 1} tail': False, '{"a": 1}, {"b": 2}': False, "[1]": False, "7": False,
             "": False, '{"a"': False}
    df = spark.createDataFrame([(k,) for k in cases], "body string")
    assert {r.body: r.ok for r in df.select("body", is_one_document(F.col("body")).alias("ok")).collect()} == cases


def test_metrics_followed_by_text_are_malformed(spark):
    body = json.dumps({"model": {"test": {"mae": 2.0, "rmse": 3.0}}})
    docs = spark.createDataFrame([(1, 1, "champion", "v", NOW, body), (2, 1, "challenger", "v", NOW, body + " more")],
                                 "doc_id long, station_id long, role string, model_version string, trained_at timestamp, body string")
    found = gate.metrics_docs(docs)
    assert {r.doc_id: r.malformed for r in found.collect()} == {1: False, 2: True}
    row = gate.promotion_gate(found).first()
    assert (row.decision, row.champion_mae, row.challenger_mae) == ("malformed", 2.0, None)


def test_payload_fields_that_no_job_uses_may_hold_anything(spark):
    def body(times, **more):
        return json.dumps({"latitude": "north", "utc_offset_seconds": 3600.0, "hourly": {
            "time": times, "pm2_5": [1.0] * len(times), "pm10": [2.0] * len(times)}} | more)
    rows = [(1, body(["2025-01-01T01:00:00", "2025-01-01T02:00"])), (2, body(["yesterday"])), (3, body(["2025-01-01T05:00"]) + "x")]
    landed = spark.createDataFrame([(i, i, "hourly", NOW, b) for i, b in rows],
                                   "payload_id long, station_id long, kind string, fetched_at timestamp, body string")
    found = payloads.payload_air_readings(landed).select("station_id", F.unix_seconds("ts").alias("s")).collect()
    assert sorted(map(tuple, found)) == [(1, 1735689600), (1, 1735693200)]
    assert {r.payload_id: r.reason for r in payloads.hourly_quarantine(landed).collect()} == {
        2: "unreadable time", 3: "unreadable JSON"}


def test_stream_reads_a_folder_of_part_files_and_resumes(spark, sf0001, tmp_path):
    feed = spark.read.parquet(f"{sf0001}/air_hourly.parquet")
    rows = feed.where(F.col("ts") < F.lit(feed.agg(F.min("ts")).first()[0] + dt.timedelta(days=9)))
    rows.repartition(3).write.parquet(str(tmp_path / "air_hourly.parquet"))
    expected = clean_hourly(rows).count()
    root = str(tmp_path / "landing")
    assert streams.stream_hourly_ingest(spark, str(tmp_path), root).count() == expected > 0
    rows.limit(1).withColumn("station_id", F.lit(-1).cast("long")).write.mode("append").parquet(str(tmp_path / "air_hourly.parquet"))
    assert streams.stream_hourly_ingest(spark, str(tmp_path), root).count() == expected + 1
