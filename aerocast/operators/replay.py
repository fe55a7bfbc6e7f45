"""Replay of weekly retraining: which model would have served each week, and how well.

Every Monday a challenger is trained on what was known by then, judged on its last 90
days, and put into service if it keeps up with the model there. A row joins the hold-out
of one Monday and the training rows of a later one, and never leaves those. So all
trainings of a station are running sums over one aggregate, however many weeks there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerocast.config import RIDGE_FEATURES, TARGET, TEST_DAYS, feature_names
from aerocast.functions.stats import mae
from aerocast.operators import features as feats
from aerocast.operators import ridge

FIRST_AFTER_DAYS = 365
TOLERANCE = 1.05
KEYS = ["station_id", "retrain_date"]
_STATE = "struct<mae:double,since:date,log:array<struct<retrain_date:date,challenger_mae:double,promoted:boolean,serving_from:date>>>"


def replay_rows(daily: DataFrame) -> DataFrame:
    """Supervised rows with the Mondays from which on they are held out and trained on.

    ``first_run`` and ``last_run`` are the station's first and last retraining. A row is
    known once the day that its target comes from lies before the retraining.
    """
    known = daily.withColumns({TARGET: feats.target_column(), "target_date": F.lead("date").over(feats.station_order())})
    rows = feats.build_features(known, (TARGET, "target_date")).dropna(subset=[*feature_names(), TARGET])
    station = Window.partitionBy("station_id")
    # newest days first, so that the frame grows with each row instead of being read anew
    newer = station.orderBy(-F.unix_date("date")).rangeBetween(Window.unboundedPreceding, -TEST_DAYS)
    first_run = F.next_day(F.date_add(F.min("date").over(station), FIRST_AFTER_DAYS - 1), "Mon")
    monday_after = lambda d: F.when(d.isNotNull(), F.greatest(F.next_day(d, "Mon"), F.col("first_run")))
    return rows.select(
        "station_id", "date", TARGET, *RIDGE_FEATURES, "target_date", first_run.alias("first_run"),
        F.trunc(F.max("date").over(station), "week").alias("last_run"), F.last("target_date").over(newer).alias("_newer"),
    ).withColumns({"held_out_from": monday_after(F.col("target_date")), "trained_from": monday_after(F.col("_newer"))}).drop(
        "_newer", "target_date")


def retrain_dates(rows: DataFrame) -> DataFrame:
    runs = rows.select("station_id", "first_run", "last_run").distinct().where("first_run <= last_run")
    return runs.select("station_id", F.explode(F.sequence("first_run", "last_run", F.expr("interval 7 days"))).alias("retrain_date"))


def challengers(rows: DataFrame, dates: DataFrame) -> DataFrame:
    """Ridge coefficients of every retraining that has training rows."""
    new = ridge.gram(rows.where("trained_from <= last_run"), ["station_id", "trained_from"])
    blocks = dates.join(new.withColumnRenamed("trained_from", "retrain_date"), KEYS, "left")
    k = len(RIDGE_FEATURES)
    return ridge.solve(ridge.expanding_gram(blocks, ["station_id"], "retrain_date", k, own=True), KEYS, k)


def challenger_errors(rows: DataFrame, models: DataFrame) -> DataFrame:
    """MAE of every challenger on its held-out days."""
    until = F.least(F.date_sub("trained_from", 7), "last_run")
    trials = rows.where(F.col("held_out_from") <= until).withColumn(
        "retrain_date", F.explode(F.sequence("held_out_from", until, F.expr("interval 7 days"))))
    return ridge.predict(trials, models, KEYS).groupBy(*KEYS).agg(mae(F.col(TARGET) - F.col("prediction")).alias("challenger_mae"))


def decisions(errors: DataFrame) -> DataFrame:
    """Which challengers took over, and the model in service after each decision.

    Each decision depends on the one before, so a station's weeks (52 a year) are folded in order.
    """
    def decide(state, week):
        better = week["challenger_mae"].isNotNull() & (
            state["since"].isNull() | (week["challenger_mae"] <= TOLERANCE * state["mae"]))
        since = F.when(better, week["retrain_date"]).otherwise(state["since"])
        entry = F.struct(week["retrain_date"], week["challenger_mae"], better.alias("promoted"), since.alias("serving_from"))
        return F.struct(F.when(better, week["challenger_mae"]).otherwise(state["mae"]).alias("mae"), since.alias("since"),
                        F.concat(state["log"], F.array(entry)).alias("log")).cast(_STATE)

    start = F.struct(F.lit(None).alias("mae"), F.lit(None).alias("since"), F.array().alias("log")).cast(_STATE)
    weeks = F.sort_array(F.collect_list(F.struct("retrain_date", "challenger_mae")))
    return errors.groupBy("station_id").agg(weeks.alias("weeks")).select(
        "station_id", F.inline(F.aggregate("weeks", start, decide, lambda s: s["log"])))


def weekly_errors(rows: DataFrame, models: DataFrame, decided: DataFrame) -> DataFrame:
    """Errors of the served model, the newest one and persistence in the week after every retraining."""
    weeks = rows.withColumn("retrain_date", F.trunc("date", "week")).join(decided, KEYS)
    error = lambda value: mae(F.col(TARGET) - F.col(value))
    plain = weeks.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_rows"), error("pm2_5_mean").alias("persistence_mae"))
    newest = ridge.predict(weeks, models, KEYS).groupBy(*KEYS).agg(error("prediction").alias("newest_mae"))
    in_service = models.withColumnRenamed("retrain_date", "serving_from")
    served = ridge.predict(weeks, in_service, ["station_id", "serving_from"]).groupBy(*KEYS).agg(
        error("prediction").alias("served_mae"))
    return decided.join(plain, KEYS, "left").join(newest, KEYS, "left").join(served, KEYS, "left").select(
        *KEYS, "challenger_mae", "promoted", "serving_from", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        "served_mae", "newest_mae", "persistence_mae")
