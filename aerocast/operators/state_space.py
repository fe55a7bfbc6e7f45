"""Next-day forecasts by a local level that reverts to its mean, seen through noise.

On the log scale a day's value is a mean, plus a level that keeps a share ``a`` of itself from
day to day, plus noise of its own. The filter carries what is known of the level over
missing days, so gaps need no filling and forecasts after them get wider by themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

KEPT_SHARES = (0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.98)
NOISE_RATIOS = (0.0, 0.1, 0.3, 1.0, 3.0)
HELD_OUT_DAYS = 90
MIN_VALUES = 30
BAND_WIDTH = 1.2816  # standard deviations on either side of an 80 % band
SCHEMA = "station_id bigint, date date, actual double, forecast double, lower double, upper double"


def filtered(y: np.ndarray, a: np.ndarray, k: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each day's expected value and variance given all days before it, for every pair of settings.

    ``y`` is relative to its mean, with NaN on missing days; variances are in units of the level's steps.
    """
    level, spread = np.zeros(len(a)), 1 / (1 - a**2)
    means, variances = np.empty((len(y), len(a))), np.empty((len(y), len(a)))
    for day, value in enumerate(y):
        means[day], variances[day] = level, spread + k
        if not np.isnan(value):
            gain = spread / (spread + k)
            level, spread = level + gain * (value - level), spread * (1 - gain)
        level, spread = a * level, a**2 * spread + 1
    return means, variances


def station_forecasts(days: pd.DataFrame) -> pd.DataFrame:
    """Forecasts of a station's held-out days; no rows if there is too little to fit."""
    days = days.sort_values("date").reset_index(drop=True)
    y = np.log1p(days["pm2_5_mean"].to_numpy(float))
    dates = pd.to_datetime(days["date"])
    fit = (dates <= dates.iloc[-1] - pd.Timedelta(days=HELD_OUT_DAYS)).to_numpy()
    seen = fit & ~np.isnan(y)
    if seen.sum() < MIN_VALUES or np.ptp(y[seen]) == 0:
        return pd.DataFrame(columns=["station_id", "date", "actual", "forecast", "lower", "upper"])
    a, k = (grid.ravel() for grid in np.meshgrid(KEPT_SHARES, NOISE_RATIOS, indexing="ij"))
    mean = y[seen].mean()
    expected, variance = filtered(y - mean, a, k)
    misses = (y[seen, None] - mean - expected[seen]) ** 2 / variance[seen]
    scale = misses.mean(axis=0)  # the likeliest variance of the level's steps
    likelihood = -(seen.sum() * np.log(scale) + np.log(variance[seen]).sum(axis=0))
    best = int(likelihood.argmax())
    centre, width = mean + expected[~fit, best], BAND_WIDTH * np.sqrt(scale[best] * variance[~fit, best])
    later = days[~fit]
    return pd.DataFrame({"station_id": later["station_id"], "date": later["date"], "actual": later["pm2_5_mean"],
                         "forecast": np.expm1(centre), "lower": np.expm1(centre - width), "upper": np.expm1(centre + width)})


def state_space_forecasts(daily: DataFrame) -> DataFrame:
    """Forecasts for all stations of a full-calendar daily table; a station's days are one group."""
    return daily.select("station_id", "date", "pm2_5_mean").groupBy("station_id").applyInPandas(station_forecasts, SCHEMA)
