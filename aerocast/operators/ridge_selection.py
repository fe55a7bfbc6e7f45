"""Choice of ridge inputs and penalty by expanding-window cross-validation.

A station has one row a day, so its history is small however large the fleet is:
Spark deals out the stations, and each one's candidates are compared in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from aerocast.config import CV_FOLDS, TARGET, TEST_DAYS, feature_names

PENALTIES = (0.1, 1.0, 10.0, 100.0, 1000.0)
BASELINE, COMBINED = "baseline", "combined"
CHOICES = "station_id bigint, feature_set string, penalty double, cv_mae double, delta double, chosen boolean"


def cross_validated_mae(x: np.ndarray, y: np.ndarray, penalties: Sequence[float], folds: int = CV_FOLDS) -> np.ndarray:
    """Mean over the folds of the mean absolute error, for each penalty; NaN if rows don't suffice.

    The last rows form equal blocks, and each is forecast from all rows before it.
    """
    size = len(y) // (folds + 1)
    if not size:
        return np.full(len(penalties), np.nan)
    errors = np.zeros((folds, len(penalties)))
    for fold in range(folds):
        cut = len(y) - (folds - fold) * size
        past, level = x[:cut], y[:cut].mean()
        constant = np.ptp(past, axis=0) == 0
        centre = np.where(constant, past[0], past.mean(axis=0))
        scale = np.where(constant, 1.0, past.std(axis=0))
        z, ahead = (past - centre) / scale, (x[cut:cut + size] - centre) / scale
        squares, moments = z.T @ z, z.T @ (y[:cut] - level)
        for i, penalty in enumerate(penalties):
            weights = np.linalg.solve(squares + penalty * np.eye(x.shape[1]), moments)
            errors[fold, i] = np.abs(y[cut:cut + size] - level - ahead @ weights).mean()
    return errors.mean(axis=0)


def training_part(days: pd.DataFrame, columns: Sequence[str]) -> pd.DataFrame:
    """Days with every column and the target, without the held-out last ones."""
    whole = days.dropna(subset=[*columns, TARGET])
    date = pd.to_datetime(whole["date"])
    return whole[date <= date.max() - pd.Timedelta(days=TEST_DAYS)]


def station_choice(days: pd.DataFrame, groups: Mapping[str, Sequence[str]],
                   penalties: Sequence[float] = PENALTIES) -> pd.DataFrame:
    """Scores of one station's input sets at every penalty, with the best one marked.

    Besides the baseline and each group on top of it, the groups that help at a
    penalty are tried together there, if there are two or more.
    """
    days = days.sort_values("date")

    def errors(names: Sequence[str], at: Sequence[float]) -> np.ndarray:
        columns = [*feature_names(), *(c for name in names for c in groups[name])]
        rows = training_part(days, columns)
        return cross_validated_mae(rows[columns].to_numpy(float), rows[TARGET].to_numpy(float), at)

    base = errors([], penalties)
    single = {name: errors([name], penalties) for name in groups}
    scores = [(BASELINE, p, base[i], i) for i, p in enumerate(penalties)]
    scores += [(name, p, mae[i], i) for name, mae in single.items() for i, p in enumerate(penalties)]
    for i, p in enumerate(penalties):
        helpful = [name for name, mae in single.items() if mae[i] < base[i]]
        if len(helpful) >= 2:
            scores.append((COMBINED, p, errors(helpful, [p])[0], i))
    out = pd.DataFrame([(name, p, mae, mae - base[i]) for name, p, mae, i in scores],
                       columns=["feature_set", "penalty", "cv_mae", "delta"]).dropna(subset=["cv_mae"])
    out = out.sort_values(["cv_mae", "feature_set", "penalty"])
    out.insert(0, "station_id", days["station_id"].iloc[0])
    out["chosen"] = np.arange(len(out)) == 0
    return out


def model_selection(days: DataFrame, groups: Mapping[str, Sequence[str]]) -> DataFrame:
    """Cross-validated error of every input set and penalty per station.

    ``days`` has station_id, date, the usual features, the columns of ``groups`` and
    the target, with nulls kept. Stations with too few rows for the folds have no result.
    """
    columns = [c for group in groups.values() for c in group]
    return days.select("station_id", "date", TARGET, *feature_names(), *columns).groupBy("station_id").applyInPandas(
        lambda station: station_choice(station, groups), CHOICES)
