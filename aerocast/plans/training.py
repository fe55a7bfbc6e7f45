"""Tree-model jobs: point and quantile forecasts, backtests, searches and the training run."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.utils import AnalysisException
from pyspark.sql import functions as F

from aerocast.config import (
    CV_FOLDS,
    HISTORY_TAIL,
    HORIZONS,
    QUANTILE_LEVELS,
    TARGET,
    TEST_DAYS,
    UNITS,
    feature_names,
)
from aerocast.functions import aqi
from aerocast.functions.rounding import py_round
from aerocast.functions.stats import mae, rmse
from aerocast.operators import baselines, conformal, drift, explanations, gate, quality, refresh, ridge, splits, trees
from aerocast.operators.boosting import Fit, TreeModel, TreeSettings, fit_trees, load_trees, predicted, predicted_by, save_trees
from aerocast.operators import daily as daily_ops
from aerocast.operators import features as feats
from aerocast.operators import serving
from aerocast.plans import ingest, inputs
from aerocast.session import checkpoint_dir, materialize, shared_folder
from aerocast.sources.tables import WEATHER_DAILY, read_table


def _split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """S with role and seasonal reference, materialized once for the several fits that read it."""
    return materialize(spark, inputs.supervised_with_baselines(spark, tables_dir))


PREDICTION_SCHEMA = "station_id bigint, date date, actual double, prediction double"
BAND_SCHEMA = "station_id bigint, date date, lower double, median double, upper double, nominal_coverage double"


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def is_role(role: str):
    return F.col("role") == role


def point_fit(settings: TreeSettings) -> Fit:
    return Fit(F.when(is_role("train"), F.col(TARGET)), settings=settings)


def _gbt_test_predictions(split: DataFrame, model: TreeModel | None) -> DataFrame:
    if model is None:
        return _empty(split.sparkSession, PREDICTION_SCHEMA)
    return split.where(is_role("test")).select(
        "station_id", "date", F.col(TARGET).alias("actual"), predicted(model).alias("prediction"))


def gbt_forecast(spark: SparkSession, tables_dir: str, settings: TreeSettings = TreeSettings(),
                 output_dir: str | None = None) -> DataFrame:
    """Boosted-tree next-day forecast trained on all stations' training rows, scored on held-out rows.

    The model is saved with its features and the last training day of each station.
    """
    split = _split(spark, tables_dir)
    model, = fit_trees(split, [point_fit(settings)])
    if model is not None:
        save_models(spark, {POINT: model}, None, split, output_dir or shared_folder(spark, "point-model"))
    return _gbt_test_predictions(split, model)


POINT = "point"
BAND_MODELS = {f"level {level}": level for level in QUANTILE_LEVELS}
BAND_COLUMNS = ("pred_lower", "pred_median", "pred_upper")


def with_calibration_marks(split: DataFrame) -> DataFrame:
    """Training rows with their cross-validation block and calibration flag, and the other rows without."""
    train = splits.with_cv_block(conformal.with_calibration_flag(split.where(is_role("train"))))
    return train.unionByName(split.where(~is_role("train")), allowMissingColumns=True)


def with_levels(rows: DataFrame, models: list[TreeModel | None]) -> DataFrame:
    """Forecasts of the three quantile levels, before calibration."""
    return rows.withColumns({c: predicted(m) for c, m in zip(BAND_COLUMNS, models, strict=True)})


def calibration_offsets(rows: DataFrame, models: list[TreeModel | None]) -> DataFrame:
    """Offsets per station, and pooled for stations that come without training rows.

    ``models`` have not seen the calibration rows.
    """
    scored = materialize(rows.sparkSession, with_levels(rows.where("calibration"), models).select(
        "station_id", F.col(TARGET).alias("actual"), "calibration", "n_train", "n_calibration", *BAND_COLUMNS))
    return conformal.conformal_offsets(scored).unionByName(conformal.pooled_offsets(scored))


def band_rows(models: dict[str, TreeModel], offsets: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Calibrated band per row (null bounds without quantile models)."""
    if offsets is None or not models.keys() >= BAND_MODELS.keys():
        null = F.lit(None).cast("double")
        return rows.select("station_id", "date").withColumns(
            {"lower": null, "median": null, "upper": null, "nominal_coverage": F.lit(conformal.NOMINAL_COVERAGE)})
    levels = with_levels(rows, [models[name] for name in BAND_MODELS]).select("station_id", "date", *BAND_COLUMNS)
    return conformal.apply_band(levels, conformal.offsets_for(rows, offsets))


def forest_band(split: DataFrame, rows: DataFrame) -> DataFrame:
    """Band of a quantile forest; offsets come from a forest that has not seen the calibration rows."""
    train = conformal.with_calibration_flag(split.where(is_role("train")))
    keys = ["station_id", "date"]
    before, leaves = trees.fit_quantile_forest(train.where("not calibration"))
    tail = train.where("calibration")
    scored = materialize(split.sparkSession, trees.predict_quantiles(before, leaves, tail, keys).join(
        tail.select(*keys, F.col(TARGET).alias("actual"), "calibration", "n_train", "n_calibration"), keys))
    model, leaves = trees.fit_quantile_forest(train)
    return conformal.apply_band(trees.predict_quantiles(model, leaves, rows, keys),
                                conformal.offsets_for(rows, conformal.conformal_offsets(scored)))


def quantile_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calibrated 80 % band per held-out row from a quantile forest and split-conformal offsets."""
    split = _split(spark, tables_dir)
    if split.where(F.col("role") == "train").isEmpty():
        return _empty(spark, BAND_SCHEMA)
    return forest_band(split, split.where(is_role("test"))).select("station_id", "date", "lower", "median", "upper", "nominal_coverage")


def multi_horizon(spark: SparkSession, tables_dir: str, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Direct h-day-ahead boosted-tree models with persistence at each horizon."""
    daily = inputs.daily_raw(spark, tables_dir)
    cols = feats.feature_columns()
    for h in HORIZONS:
        cols[f"t{h}"] = feats.target_column(horizon=h)
    wide = daily.select("station_id", "date", *[c.alias(n) for n, c in cols.items()]).dropna(
        how="any", subset=feature_names()
    )
    pairs = F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"t{h}").alias("target")) for h in HORIZONS])
    rows = (
        wide.select(*wide.columns, F.inline(pairs))
        .where(F.col("target").isNotNull())
        .withColumn("persistence", F.col("pm2_5_mean"))
    )
    latest = F.max("date").over(Window.partitionBy("station_id", "horizon"))
    rows = rows.withColumn(
        "role", F.when(F.col("date") <= F.date_sub(latest, TEST_DAYS), "train").otherwise("test")
    )
    rows = materialize(spark, rows)
    models = dict(zip(HORIZONS, fit_trees(rows, [
        Fit(F.when(is_role("train") & (F.col("horizon") == h), F.col("target")), settings=settings) for h in HORIZONS]), strict=True))
    out = rows.where(is_role("test")).withColumn("prediction", predicted_by(models, F.col("horizon")))
    return out.groupBy("station_id", "horizon").agg(
        F.count(F.lit(1)).alias("n_test"),
        mae(F.col("target") - F.col("persistence")).alias("persistence_mae"),
        mae(F.col("target") - F.col("prediction")).alias("model_mae"),
    )


def model_comparison(spark: SparkSession, tables_dir: str, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Held-out leaderboard of persistence, seasonal-naive, ridge and boosted trees per station."""
    split = _split(spark, tables_dir)
    base = baselines.baseline_forecasts(split.where(F.col("role") == "test"))
    long = base.select(
        "station_id", "date", "actual",
        F.inline(F.array(
            F.struct(F.lit("persistence").alias("model"), F.col("persistence").alias("prediction")),
            F.struct(F.lit("seasonal_naive").alias("model"), F.col("seasonal_naive").alias("prediction")),
        )),
    )
    coefs = ridge.fit(split.where(F.col("role") == "train"))
    rid = ridge.predict(split.where(F.col("role") == "test"), coefs, ["station_id"]).select(
        "station_id", "date", F.col(TARGET).alias("actual"), F.lit("ridge").alias("model"), "prediction"
    )
    gbt = _gbt_test_predictions(split, fit_trees(split, [point_fit(settings)])[0]).withColumn("model", F.lit("gbt"))
    allm = long.unionByName(rid).unionByName(gbt.select("station_id", "date", "actual", "model", "prediction"))
    err = F.col("actual") - F.col("prediction")
    agg = allm.where(F.col("prediction").isNotNull()).groupBy("station_id", "model").agg(
        F.count(F.lit(1)).alias("n"), mae(err).alias("mae"), rmse(err).alias("rmse")
    )
    agg = baselines.with_pct_vs_persistence(agg, ["station_id"])
    rank = F.row_number().over(Window.partitionBy("station_id").orderBy("mae", "model"))
    return agg.withColumn("rank", rank.cast("int"))


def seasonal_ar(spark: SparkSession, tables_dir: str, alpha: float = 1e-6) -> DataFrame:
    """Seasonal autoregression on lags 1, 2 and 7 of the gap-filled daily series.

    Fit per station on the training window, then each held-out day is
    forecast one step ahead from the true (gap-filled) history before it.
    """
    filled = daily_ops.gap_fill(inputs.hourly_daily(spark, tables_dir), out="v")
    w = Window.partitionBy("station_id").orderBy("date")
    ar = filled.select(
        "station_id", "date",
        F.col("v").alias("ar_lag1"), F.lag("v", 1).over(w).alias("ar_lag2"), F.lag("v", 6).over(w).alias("ar_lag7"),
        F.lead("v", 1).over(w).alias("ar_target"),
    ).dropna()
    split = inputs.split_supervised(spark, tables_dir).select("station_id", "date", "role", TARGET)
    cut = split.groupBy("station_id").agg(F.max(F.when(F.col("role") == "train", F.col("date"))).alias("cut"))
    ar_features = ("ar_lag1", "ar_lag2", "ar_lag7")
    train = ar.join(cut, "station_id").where(F.col("date") <= F.col("cut"))
    coefs = ridge.fit(train, ["station_id"], ar_features, "ar_target", alpha)
    test = ar.join(split.where(F.col("role") == "test"), ["station_id", "date"])
    return ridge.predict(test, coefs, ["station_id"], ar_features).select(
        "station_id", "date", F.col(TARGET).alias("actual"), "prediction"
    )


def training_table_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """26 leakage-safe features per station-day with every null row dropped."""
    return feats.complete_feature_rows(inputs.daily_raw(spark, tables_dir))


def write_training_table(table: DataFrame, path: str) -> None:
    """Write the training table by year; reruns replace only the years they contain."""
    (
        table.withColumn("year", F.year("date"))
        .hint("rebalance", F.col("year"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year")
        .parquet(path)
    )


def _trainable(days: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """Labelled rows of a daily table, without the stations that the training gate withholds."""
    if checked is None:
        days = materialize(days.sparkSession, days)
        checked = quality.training_gate(days)
    split = splits.with_role(feats.build_supervised(days, with_seasonal=True))
    return materialize(days.sparkSession, split.join(checked.where("accepted").select("station_id"), "station_id", "left_semi"))


REFRESH_DAYS = 7


def training_table_refresh(spark: SparkSession, tables_dir: str, since: datetime | None = None, path: str | None = None) -> DataFrame:
    """Bring the stored training table at ``path`` up to date with all data that arrived from ``since`` on.

    Returns the rows added, changed or removed. Only years with changes are written, each as a
    whole, so a refresh that is repeated or was cut short leaves the same table. Without a
    table at ``path``, the one from before ``since`` is stored first.
    """
    air = inputs.air_hourly(spark, tables_dir)
    weather = read_table(spark, tables_dir, WEATHER_DAILY)
    if since is None:
        last = air.agg(F.date_trunc("day", F.max("ts"))).first()[0]
        if last is None:
            return _empty(spark, "station_id bigint, date date, change string").join(
                training_table_build(spark, tables_dir), ["station_id", "date"])
        since = last - timedelta(days=REFRESH_DAYS)
    path = path or shared_folder(spark, "training-table")
    days = materialize(spark, refresh.daily_versions(air, weather, since))
    changes = materialize(spark, refresh.training_table_changes(days))
    try:
        stored = spark.read.parquet(path)
    except AnalysisException:
        before = days.where("not station_id.now").withColumn("station_id", F.col("station_id.id"))
        write_training_table(feats.complete_feature_rows(before), path)
        stored = spark.read.parquet(path)
    years = changes.select(F.year("date").alias("year")).distinct()
    touched = stored.join(F.broadcast(years), "year", "left_semi").drop("year")  # a few years
    write_training_table(materialize(spark, refresh.applied(touched, changes)), path)
    return changes


METRICS_SCHEMA = "station_id bigint, model string, split string, metric string, value double, trained_through date"


@dataclass
class TrainingResult:
    """Everything one training run produces."""

    metrics: DataFrame
    models: dict[str, TreeModel]
    offsets: DataFrame | None
    profile: DataFrame | None
    split: DataFrame


def _long(rows: DataFrame, model: str, split: str, metrics: Sequence[str]) -> DataFrame:
    """One row per station and metric."""
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return rows.select("station_id", F.lit(model).alias("model"), F.lit(split).alias("split"), F.inline(pairs))


def train(spark: SparkSession, split: DataFrame, settings: TreeSettings = TreeSettings()) -> TrainingResult:
    """Baselines, cross-validation, point and quantile fits, calibration, metrics and drift profile.

    The point model, the quantile models with and without the calibration rows, and the
    models of all folds grow together.
    """
    if split.where(is_role("train")).isEmpty():
        return TrainingResult(_empty(spark, METRICS_SCHEMA), {}, None, None, split)
    rows = materialize(spark, with_calibration_marks(split))
    test = rows.where(is_role("test"))
    early = F.when(~F.col("calibration"), F.col(TARGET))
    fits = {POINT: point_fit(settings)}
    fits |= {name: Fit(fits[POINT].target, level, settings=settings) for name, level in BAND_MODELS.items()}
    fits |= {f"early {name}": Fit(early, level, settings=settings) for name, level in BAND_MODELS.items()}
    fits |= {k: Fit(F.when(F.col("cv_block") < k, F.col(TARGET)), settings=settings) for k in range(1, CV_FOLDS + 1)}
    grown = dict(zip(fits, fit_trees(rows, list(fits.values())), strict=True))
    models = {name: grown[name] for name in (POINT, *BAND_MODELS)}
    before = [grown[f"early {name}"] for name in BAND_MODELS]
    offsets = None if None in before else calibration_offsets(rows, before)

    base = baselines.baseline_metrics(baselines.baseline_forecasts(split, carry=("role",))).where("split = 'test'")
    error = F.col(TARGET) - F.col("prediction")
    gbt = test.withColumn("prediction", predicted(models[POINT])).groupBy("station_id").agg(
        mae(error).alias("mae"), rmse(error).alias("rmse"))
    folds = {k: grown[k] for k in range(1, CV_FOLDS + 1)}
    per_fold = rows.where("cv_block > 0").withColumn("prediction", predicted_by(folds, F.col("cv_block"))).groupBy(
        "station_id", "cv_block").agg(mae(error).alias("mae"), rmse(error).alias("rmse"))
    spread = {f"{m}_{name}": f(m) for m in ("mae", "rmse") for name, f in (("mean", F.avg), ("std", F.stddev_pop))}
    cv = per_fold.groupBy("station_id").agg(*[c.alias(name) for name, c in spread.items()])
    bands = band_rows(models, offsets, test).join(test.select("station_id", "date", F.col(TARGET).alias("actual")), ["station_id", "date"])
    through = split.where(is_role("train")).groupBy("station_id").agg(F.max("date").alias("trained_through"))
    metrics = (
        _long(base.where("model = 'persistence'"), "persistence", "test", ("mae", "rmse"))
        .unionByName(_long(base.where("model = 'seasonal_naive'"), "seasonal_naive", "test", ("mae", "rmse")))
        .unionByName(_long(gbt, "gbt", "test", ("mae", "rmse")))
        .unionByName(_long(cv, "gbt", "cv", list(spread)))
        .unionByName(_long(conformal.interval_metrics(bands), "interval", "test", (
            "nominal_coverage", "empirical_coverage", "mean_width", "pinball_p10", "pinball_p50", "pinball_p90")))
        .join(through, "station_id")
        .select("station_id", "model", "split", "metric", "value", "trained_through")
    )
    return TrainingResult(metrics, models, offsets, drift.reference_profile(split.where(is_role("train"))), split)


def model_version(trained_through) -> str:
    """Name of a pooled model by the last training day behind it."""
    return f"BoostedTrees@{trained_through}-{len(feature_names())}feat"


def newest_version(metrics: DataFrame) -> str | None:
    day = metrics.agg(F.max("trained_through")).first()[0]
    return None if day is None else model_version(day)


def metrics_documents(metrics: DataFrame) -> DataFrame:
    """One challenger metrics document (JSON text) per station from the long metrics table."""
    found = {"model": ("gbt", "test"), "cv": ("gbt", "cv"), "persistence": ("persistence", "test"),
             "seasonal_naive": ("seasonal_naive", "test"), "interval": ("interval", "test")}
    by_metric = lambda model, split: F.map_from_entries(F.collect_list(F.when(
        (F.col("model") == model) & (F.col("split") == split), F.struct("metric", "value"))))
    wide = metrics.groupBy("station_id").agg(
        F.max("trained_through").alias("trained_through"), *[by_metric(*where).alias(name) for name, where in found.items()])
    errors = lambda name: F.struct(F.struct(*[F.col(name)[m].alias(m) for m in ("mae", "rmse")]).alias("test"))
    gain = lambda base: (1 - F.try_divide(F.col("model")["mae"], F.col(base)["mae"])) * 100
    doc = F.to_json(F.struct(
        F.struct(F.col("trained_through").cast("string").alias("train_end")).alias("data"),
        F.col("cv"), F.struct(*[errors(b).alias(b) for b in ("persistence", "seasonal_naive")]).alias("baselines"),
        errors("model").alias("model"), F.col("interval").alias("intervals"),
        F.struct(*[gain(b).alias(b) for b in ("persistence", "seasonal_naive")]).alias("mae_gain_pct")))
    return wide.select(
        "station_id", F.lit("challenger").alias("role"), F.lit(newest_version(metrics)).alias("model_version"),
        F.current_timestamp().alias("trained_at"), doc.alias("body"))


def save_models(spark: SparkSession, models: dict[str, TreeModel], offsets: DataFrame | None, split: DataFrame,
                output_dir: str) -> None:
    """Store models, calibration offsets, the feature list and the last training day of each station."""
    save_trees(spark, models, f"{output_dir}/models")
    if offsets is not None:
        offsets.write.mode("overwrite").parquet(f"{output_dir}/quantile_offsets")
    split.where(is_role("train")).groupBy("station_id").agg(F.max("date").alias("trained_through")).withColumn(
        "feature_names", F.array(*map(F.lit, feature_names()))).write.mode("overwrite").parquet(f"{output_dir}/meta")


def run_training(spark: SparkSession, split: DataFrame, output_dir: str, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Training job with its outputs: metrics documents, drift profile and saved models."""
    res = train(spark, split, settings)
    metrics = materialize(spark, res.metrics)
    if res.models:
        metrics_documents(metrics).write.mode("overwrite").parquet(f"{output_dir}/metrics_docs")
        res.profile.write.mode("overwrite").parquet(f"{output_dir}/drift_profile")
        save_models(spark, res.models, res.offsets, res.split, output_dir)
    return metrics


def run_list(spark: SparkSession, tables_dir: str) -> str:
    """The stored list of finished training runs over one folder of tables."""
    return f"{checkpoint_dir(spark)}/training-runs/{hashlib.sha256(tables_dir.encode()).hexdigest()[:16]}"


def training_run(spark: SparkSession, tables_dir: str, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Metrics of a training run over the stations fit for it.

    Its outputs go to a new shared folder, which joins the list that serving picks the newest run from.
    """
    folder = shared_folder(spark, "training-run")
    metrics = run_training(spark, _trainable(inputs.trusted_daily(spark, tables_dir)), folder, settings)
    if not metrics.isEmpty():
        spark.range(1).select(F.lit(folder).alias("folder"), F.current_timestamp().alias("finished_at")).write.mode(
            "append").parquet(run_list(spark, tables_dir))
    return metrics


def newest_run(spark: SparkSession, tables_dir: str) -> str | None:
    """Folder of the last finished training run, if there is one."""
    try:
        last = spark.read.parquet(run_list(spark, tables_dir)).agg(F.max_by("folder", "finished_at")).first()
    except AnalysisException:
        return None
    return last[0]


def serving_run(spark: SparkSession, tables_dir: str, settings: TreeSettings = TreeSettings()) -> str:
    """The run that serves: the newest one, or a first one where none has been made."""
    found = newest_run(spark, tables_dir)
    if found is None:
        training_run(spark, tables_dir, settings)
        found = newest_run(spark, tables_dir)
    return found or shared_folder(spark, "no-models")


def retrain_cycle(spark: SparkSession, tables_dir: str, folder: str | None = None,
                  settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Train challengers, compare each with its station's champion, and put the accepted ones into service.

    ``folder`` gets the run's own outputs under ``challenger``, the failed checks of
    withheld stations, and ``serving``: for promoted stations alone, the version and folder
    of the model that serves them from now on and the drift profile it goes with.
    Held-out errors decide.
    """
    folder = folder or shared_folder(spark, "retrain")
    days = materialize(spark, inputs.trusted_daily(spark, tables_dir))
    checked = materialize(spark, quality.training_gate(days))
    metrics = run_training(spark, _trainable(days, checked), f"{folder}/challenger", settings)
    scores = metrics.groupBy("station_id").agg(F.max(F.when(
        (F.col("model") == "gbt") & (F.col("split") == "test") & (F.col("metric") == "mae"), F.col("value"))).alias("challenger_mae"))
    champions = gate.latest_champions(gate.metrics_docs(inputs.model_metrics(spark, tables_dir)))
    outcomes = materialize(spark, gate.retrain_outcomes(
        checked.select("station_id"), scores, champions, newest_version(metrics)))
    checked.where("not accepted").select("station_id", "failed").write.mode("overwrite").parquet(f"{folder}/withheld")
    promoted = outcomes.where("outcome = 'promoted'").select("station_id", "serving_version")
    if not promoted.isEmpty():
        promoted.withColumn("model_dir", F.lit(f"{folder}/challenger")).write.mode("overwrite").parquet(f"{folder}/serving/models")
        spark.read.parquet(f"{folder}/challenger/drift_profile").join(promoted, "station_id", "left_semi").write.mode(
            "overwrite").parquet(f"{folder}/serving/drift_profiles")
    return outcomes


def load_models(spark: SparkSession, model_dir: str) -> tuple[dict[str, TreeModel], DataFrame | None, str | None]:
    """Saved models, calibration offsets and model version of a training run; nothing where none was saved."""
    try:
        version = newest_version(spark.read.parquet(f"{model_dir}/meta"))
    except AnalysisException:
        return {}, None, None
    try:
        offsets = spark.read.parquet(f"{model_dir}/quantile_offsets")
    except AnalysisException:  # a run without quantile models serves null bands
        offsets = None
    return load_trees(spark, f"{model_dir}/models"), offsets, version


def forecast_records(spark: SparkSession, tables_dir: str, live: DataFrame, latest: DataFrame, models: dict[str, TreeModel],
                     offsets: DataFrame | None, version: str | None) -> DataFrame:
    """Published forecast rows for the latest complete feature rows; without a model, rows without a forecast."""
    pred = latest.withColumn("prediction", predicted(models.get(POINT)))
    banded = band_rows(models, offsets, latest)
    st = inputs.stations(spark, tables_dir).select("station_id", "city_id", "latitude", "longitude")
    ct = inputs.cities(spark, tables_dir).select("city_id", "city_name")
    back = F.row_number().over(Window.partitionBy("station_id").orderBy(F.col("date").desc()))
    history = live.where("pm2_5_mean is not null").withColumn("back", back).where(F.col("back") <= HISTORY_TAIL).groupBy(
        "station_id").agg(F.sort_array(F.collect_list(F.struct("date", F.col("pm2_5_mean").alias("pm2_5")))).alias("history"))
    j = (
        pred.select("station_id", "date", "prediction")
        .join(banded.select("station_id", "date", "lower", "upper"), ["station_id", "date"], "left")
        .join(st, "station_id", "left")
        .join(ct, "city_id", "left")
        .join(history, "station_id", "left")
    )
    v = py_round(F.col("prediction"), 2)
    # the published band always contains the published point value
    lo = F.least(py_round(F.col("lower"), 2), v)
    hi = F.greatest(py_round(F.col("upper"), 2), v)
    has_band = F.col("prediction").isNotNull() & F.col("lower").isNotNull() & F.col("upper").isNotNull()
    return j.select(
        "station_id",
        F.col("city_name").alias("city"),
        "latitude",
        "longitude",
        F.col("date").alias("feature_date"),
        F.date_add("date", 1).alias("prediction_date"),
        v.alias("predicted_pm25"),
        F.when(has_band, lo).alias("pm25_lower"),
        F.when(has_band, hi).alias("pm25_upper"),
        F.when(has_band, F.lit(conformal.NOMINAL_COVERAGE)).alias("interval_coverage"),
        aqi.category(v).alias("category"),
        aqi.unhealthy(v).alias("unhealthy"),
        aqi.advice(v).alias("advice"),
        F.lit(UNITS).alias("units"),
        F.lit(version).cast("string").alias("model_version"),
        "history",
    )


def batch_forecast_from_saved(spark: SparkSession, tables_dir: str, model_dir: str, log_path: str | None = None) -> DataFrame:
    """Next-day forecast records scored with the models saved in ``model_dir``.

    With ``log_path`` the run is appended to that forecast log, stations that could not be
    served included.
    """
    live = materialize(spark, ingest.live_daily_table(spark, tables_dir))
    latest = materialize(spark, serving.latest_complete_rows(live))
    records = materialize(spark, forecast_records(spark, tables_dir, live, latest, *load_models(spark, model_dir)))
    if log_path:
        append_forecast_log(records, serving.rejected_stations(live, latest), log_path)
    return records


def batch_forecast(spark: SparkSession, tables_dir: str, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Publish every station's next-day forecast from the newest training run.

    Stations that the training gate withholds are served as well: the models are pooled.
    """
    return batch_forecast_from_saved(spark, tables_dir, serving_run(spark, tables_dir, settings),
                                     f"{run_list(spark, tables_dir)}-forecast-log")


REASONS = 5


def served_explanation(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                       settings: TreeSettings = TreeSettings()) -> DataFrame:
    """The five inputs that move each station's next-day forecast most, up or down, by Shapley values.

    Explains the saved model that ``batch_forecast`` serves. Without a model the result is empty.
    """
    models, _, _ = load_models(spark, model_dir or serving_run(spark, tables_dir, settings))
    if POINT not in models:
        return _empty(spark, "station_id bigint, rank int, feature_date date, feature string, value double, impact double, "
                             "direction string, base_value double, other_impact double, predicted_pm25 double")
    latest = materialize(spark, serving.latest_complete_rows(ingest.live_daily_table(spark, tables_dir)))
    found = explanations.top_impacts(latest, models[POINT], REASONS)
    shown = latest.select("station_id", py_round(predicted(models[POINT]), 2).alias("predicted_pm25"))
    return found.join(shown, "station_id").select(
        "station_id", "rank", F.col("date").alias("feature_date"), "feature", py_round(F.col("value"), 3).alias("value"),
        py_round(F.col("impact"), 3).alias("impact"), F.when(F.col("impact") > 0, "up").otherwise("down").alias("direction"),
        py_round(F.col("base_value"), 3).alias("base_value"), py_round(F.col("other_impact"), 3).alias("other_impact"),
        "predicted_pm25")


def append_forecast_log(records: DataFrame, rejected: DataFrame, log_path: str) -> None:
    """Append a run to the forecast log, each station with its status and a run id of its own."""
    scored = F.col("predicted_pm25").isNotNull()
    served = records.select(
        "station_id", "feature_date", "prediction_date", "predicted_pm25", "pm25_lower", "pm25_upper",
        "interval_coverage", "model_version", F.when(scored, "ok").otherwise("model_missing").alias("status"),
        F.when(~scored, "no saved model").alias("error"),
    )
    left_out = rejected.select("station_id", F.lit("insufficient_history").alias("status"), F.col("reason").alias("error"))
    rows = served.unionByName(left_out, allowMissingColumns=True)
    rows.withColumn("produced_at", F.current_timestamp()).withColumn(
        "run_id", F.xxhash64(F.lit(uuid.uuid4().hex), "station_id")).write.mode("append").parquet(log_path)
