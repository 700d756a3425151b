"""Forecasts that know how long ago the last report was.

The price of a series is a hidden level plus noise, and the level wanders a little
every day, whether or not a market reports. After a long gap the last prices say less,
and a new one counts for more. A Kalman filter steps over the missing days at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandicast.config import PER_STATE, SeriesSpec

# Candidates for how much the level wanders in a day, as a share of the noise.
RATIOS = 2.0 ** np.arange(-10, 11)


def filter_levels(days: np.ndarray, prices: np.ndarray, n_train: int) -> tuple[float, np.ndarray]:
    """The likeliest ratio and, for each price, the level expected before it.

    ``days`` and ``prices`` hold the priced days in order; the first ``n_train`` of
    them choose the ratio, given the first price. Ties go to the lower ratio.
    """
    level, variance = np.full(len(RATIOS), np.nan), np.zeros(len(RATIOS))
    before = np.full((len(prices), len(RATIOS)), np.nan)
    surprise, spread = np.zeros(len(RATIOS)), np.zeros(len(RATIOS))
    for i, price in enumerate(prices):
        if i == 0:
            level, variance = np.full(len(RATIOS), price), np.ones(len(RATIOS))
            continue
        before[i] = level
        variance = variance + RATIOS * (days[i] - days[i - 1])
        error, total = price - level, variance + 1
        if i < n_train:
            surprise += error**2 / total
            spread += np.log(total)
        level = level + variance / total * error
        variance = variance / total
    best = 0
    if n_train > 1 and surprise.min() > 0:
        noise = surprise / (n_train - 1)
        best = int(np.argmin((n_train - 1) * np.log(noise) + spread))
    return float(RATIOS[best]), np.append(before[:, best], level[best])


def gap_aware_forecasts(daily: DataFrame, spec: SeriesSpec = PER_STATE, is_test: str = "is_test") -> DataFrame:
    """The rows of ``daily`` marked ``is_test`` with ``gap_pred`` and ``ratio``.

    ``gap_pred`` is the expected price given all earlier prices of the series; rows
    without a price are days without a report. Prices before a series' first test row
    choose its ``ratio``. A series is one task's work: at most a row for each day.
    """
    date, value = spec.date, spec.value
    schema = daily.drop(is_test).schema.add("gap_pred", "double").add("ratio", "double")

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(date)
        tests, priced = rows[is_test].to_numpy(bool), rows[value].notna().to_numpy()
        if not tests.any():
            return rows.iloc[:0].assign(gap_pred=0.0, ratio=0.0).drop(columns=is_test)
        days = pd.to_datetime(rows[date]).to_numpy().astype("datetime64[D]").astype(np.int64)
        earlier = np.cumsum(priced) - priced
        ratio, levels = filter_levels(days[priced], rows[value].to_numpy(float)[priced], earlier[tests.argmax()])
        found = rows.assign(gap_pred=levels[earlier], ratio=ratio)[tests]
        return found.drop(columns=is_test)

    found = daily.groupBy(*spec.keys).applyInPandas(forecast, schema)
    return found.withColumn("gap_pred", F.nanvl("gap_pred", F.lit(None).cast("double")))
