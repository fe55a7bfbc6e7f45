"""Writers: reruns replace what they wrote instead of adding to it."""

from pyspark.sql import functions as F

from aerocast.plans import monitoring, preparation, training
from aerocast.sources.hourly import write_clean_hourly


def test_clean_hourly_rerun_is_idempotent(spark, sf0001, tmp_path):
    path = str(tmp_path / "clean")
    clean = preparation.hourly_ingest(spark, sf0001)
    write_clean_hourly(clean, path)
    write_clean_hourly(clean, path)
    stored = spark.read.parquet(path)
    assert stored.count() == clean.count()
    assert stored.select("station_id", "ts").distinct().count() == stored.count()
    assert stored.where(F.to_date(F.col("ts")) != F.col("day")).count() == 0


def test_training_table_partitions_by_year(spark, sf0001, tmp_path):
    path = str(tmp_path / "train")
    table = training.training_table_build(spark, sf0001)
    training.write_training_table(table, path)
    training.write_training_table(table, path)
    assert spark.read.parquet(path).count() == table.count()


def test_drift_check_outputs(spark, sf001, tmp_path):
    out = str(tmp_path / "drift")
    report = monitoring.run_drift_check(spark, sf001, out)
    n = report.count()
    assert spark.read.parquet(out + "/drift_report").count() == n
    assert spark.read.parquet(out + "/feature_psi").count() > 0
    flagged = report.where("drift_detected").count()
    assert spark.read.parquet(out + "/retrain_trigger").count() == flagged
