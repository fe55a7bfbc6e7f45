"""Stored model metrics, champion/challenger promotion and error drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerocast.config import DRIFT_WINDOW_ROWS, ERROR_RATIO_ALERT, GATE_TOLERANCE_PCT
from aerocast.functions.json_text import is_one_document
from aerocast.functions.rounding import py_round

# Only the part of a metrics document the gate reads; anything else is ignored.
METRICS_DOC_SCHEMA = "model struct<test: struct<mae: double, rmse: double>>"


def metrics_docs(model_metrics: DataFrame) -> DataFrame:
    """Test MAE/RMSE of each stored metrics document, malformed ones flagged.

    Bodies are parsed against an explicit schema; a body that is not a JSON
    object, or lacks a numeric model.test.mae, is malformed. NaN is kept.
    """
    parsed = model_metrics.withColumn("_doc", F.from_json("body", METRICS_DOC_SCHEMA))
    mae = F.col("_doc.model.test.mae")
    malformed = ~is_one_document(F.col("body")) | F.col("_doc").isNull() | mae.isNull()
    return parsed.select(
        "doc_id",
        "station_id",
        "role",
        "model_version",
        "trained_at",
        F.when(~malformed, mae).alias("test_mae"),
        F.when(~malformed, F.col("_doc.model.test.rmse")).alias("test_rmse"),
        malformed.alias("malformed"),
    )


def read_metrics_documents(spark, path: str) -> DataFrame:
    """Stored metrics documents at ``path``; a missing path reads as no documents."""
    from pyspark.sql.utils import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame(
            [], "doc_id bigint, station_id bigint, role string, model_version string, trained_at timestamp, body string"
        )


def _latest(docs: DataFrame, role: str, prefix: str) -> DataFrame:
    pick = F.max(F.struct("trained_at", "doc_id", "test_mae", "malformed", "model_version"))
    return (
        docs.where(F.col("role") == role)
        .groupBy("station_id")
        .agg(pick.alias("d"))
        .select(
            "station_id",
            F.col("d.doc_id").alias(f"{prefix}_doc"),
            F.col("d.test_mae").alias(f"{prefix}_mae"),
            F.col("d.malformed").alias(f"{prefix}_malformed"),
            F.col("d.model_version").alias(f"{prefix}_version"),
        )
    )


def latest_champions(docs: DataFrame) -> DataFrame:
    return _latest(docs, "champion", "champion")


def champion_dates(model_metrics: DataFrame) -> DataFrame:
    """When each station's serving model was trained; the documents' text is not read."""
    return model_metrics.where(F.col("role") == "champion").groupBy("station_id").agg(F.max("trained_at").alias("trained_at"))


def promotion_gate(docs: DataFrame, tolerance_pct: float = GATE_TOLERANCE_PCT) -> DataFrame:
    """Promote the newest challenger unless its MAE regresses more than the tolerance."""
    chal = _latest(docs, "challenger", "challenger")
    champ = latest_champions(docs)
    j = chal.join(champ, "station_id", "left")
    has_champ = F.col("champion_doc").isNotNull()
    malformed = F.col("challenger_malformed") | (has_champ & F.coalesce(F.col("champion_malformed"), F.lit(False)))
    c, h = F.col("challenger_mae"), F.col("champion_mae")
    any_nan = F.isnan(c) | (has_champ & F.isnan(h))
    limit = h * (1.0 + tolerance_pct / 100.0)
    within = F.when(h == 0, c <= 0).otherwise(c <= limit)
    promote = (
        F.when(malformed, F.lit(None).cast("boolean"))
        .when(any_nan, F.lit(False))
        .when(~has_champ, F.lit(True))
        .otherwise(within)
    )
    decision = (
        F.when(malformed, "malformed")
        .when(promote, "promote")
        .otherwise("reject")
    )
    delta = F.when(has_champ & ~malformed, F.try_divide(c - h, h) * 100.0)
    reason = (
        F.when(malformed, F.lit("a chosen metrics document is malformed"))
        .when(any_nan, F.lit("test MAE is NaN"))
        .when(~has_champ, F.lit("no champion yet; first model is promoted"))
        .when(promote, F.format_string("challenger MAE %.4f within %.1f%% of champion %.4f", c, F.lit(tolerance_pct), h))
        .otherwise(F.format_string("challenger MAE %.4f regresses more than %.1f%% on champion %.4f", c, F.lit(tolerance_pct), h))
    )
    return j.select(
        "station_id",
        "champion_doc",
        "challenger_doc",
        h.alias("champion_mae"),
        c.alias("challenger_mae"),
        delta.alias("delta_pct"),
        promote.alias("promote"),
        decision.alias("decision"),
        reason.alias("reason"),
    )


def retrain_outcomes(stations: DataFrame, challengers: DataFrame, champions: DataFrame, new_version: str | None,
                     tolerance_pct: float = GATE_TOLERANCE_PCT) -> DataFrame:
    """What becomes of each station's freshly trained model, and which version serves it from now on.

    ``challengers`` (station_id, challenger_mae) holds the stations that were trained; all
    others are withheld. An error that is NaN never replaces a champion, nor does a new
    model without any scored day.
    """
    new, old = F.col("challenger_mae"), F.col("champion_mae")
    has_champion = F.col("champion_doc").isNotNull()
    sound = ~F.isnan(F.coalesce(new, F.lit(0.0))) & ~F.isnan(F.coalesce(old, F.lit(0.0)))
    good = sound & (~has_champion | F.coalesce(new <= old * (1 + tolerance_pct / 100), F.lit(False)))
    outcome = (F.when(F.col("trained").isNull(), "withheld").when(F.col("champion_malformed"), "malformed")
               .when(good, "promoted").otherwise("rejected"))
    return (
        stations.join(challengers.withColumn("trained", F.lit(True)), "station_id", "left")
        .join(champions, "station_id", "left").withColumn("outcome", outcome)
        .select("station_id", "outcome", "champion_doc", "champion_mae", "challenger_mae",
                (F.try_divide(new - old, old) * 100).alias("delta_pct"),
                F.when(F.col("outcome") == "promoted", F.lit(new_version)).otherwise(F.col("champion_version")).alias("serving_version"))
    )


def recent_error_drift(actuals: DataFrame, docs: DataFrame, window_rows: int = DRIFT_WINDOW_ROWS) -> DataFrame:
    """Recent live forecast MAE against the champion's committed test MAE."""
    back = F.row_number().over(Window.partitionBy("station_id").orderBy(F.col("prediction_date").desc()))
    recent = actuals.withColumn("_back", back).where(F.col("_back") <= window_rows)
    agg = recent.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("window_rows"),
        F.min("prediction_date").alias("window_start"),
        F.max("prediction_date").alias("window_end"),
        F.avg(F.abs("err")).alias("recent_mae"),
    )
    champ = latest_champions(docs).where(~F.col("champion_malformed"))
    j = agg.join(champ, "station_id")
    committed = F.col("champion_mae")
    ratio = F.when(committed <= 0, F.lit(float("inf"))).otherwise(F.col("recent_mae") / committed)
    return j.withColumn("_ratio", ratio).select(
        "station_id",
        "window_rows",
        "window_start",
        "window_end",
        "recent_mae",
        committed.alias("committed_mae"),
        py_round(F.col("_ratio"), 3).alias("ratio"),
        (~F.isnan("_ratio") & (F.col("_ratio") > ERROR_RATIO_ALERT)).alias("alert"),
    )


def drift_check(summary: DataFrame, error_drift: DataFrame) -> DataFrame:
    """Feature and error drift combined per station; a missing part is skipped."""
    j = summary.join(error_drift, "station_id", "full_outer")
    detected = F.coalesce(F.col("feature_drift"), F.lit(False)) | F.coalesce(F.col("alert"), F.lit(False))
    return j.select(
        "station_id", "n_alert", "n_warn", "drifted", "ratio",
        F.col("alert").alias("error_alert"), detected.alias("drift_detected"),
    )
