"""Find when the price level of a series shifted for good.

A series of log prices is cut into segments so that the squared distance to each
segment's mean, plus a charge for every segment, is lowest. Dynamic programming finds
the best cut up to each date from the best cuts before it; starts of a last segment that
can never win again are dropped on the way, so long series stay fast.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandicast.config import PER_STATE, SeriesSpec


def best_segments(x: np.ndarray, prune: bool = True) -> list[int]:
    """Where each segment of ``x`` starts; of equally cheap cuts, the one with fewest segments.

    A segment is charged ``ln n`` times the mean squared step between neighbours.
    """
    n = len(x)
    x = x - x.mean()
    charge = float(np.mean(np.diff(x) ** 2)) * np.log(n) if n > 1 else 0.0
    sums, squares = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(x**2)])
    close = 1e-9 * charge
    cost, segments, start = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    open_ = np.array([0])
    for end in range(1, n + 1):
        spread = squares[end] - squares[open_] - (sums[end] - sums[open_]) ** 2 / (end - open_)
        total = cost[open_] + np.maximum(spread, 0)
        lowest = total.min()
        ties = np.flatnonzero(total <= lowest + close)
        best = ties[segments[open_[ties]].argmin()]
        cost[end], segments[end], start[end] = total[best] + charge, segments[open_[best]] + 1, open_[best]
        if prune:
            open_ = open_[total <= cost[end] + close]
        open_ = np.append(open_, end)
    found = [n]
    while found[-1]:
        found.append(int(start[found[-1]]))
    return found[:0:-1]


def price_segments(daily: DataFrame, spec: SeriesSpec = PER_STATE) -> DataFrame:
    """Stretches of steady price level: one row per segment of each series.

    ``price_level`` is the geometric mean price and ``change`` how far it lies above or
    below the segment before. Rows without a price above 0 are left out; gaps between
    dates are not filled. A series is one task's work: at most a row for each day.
    """
    keys, date, value = list(spec.keys), spec.date, spec.value
    key_types = ", ".join(f"{k} {daily.schema[k].dataType.simpleString()}" for k in keys)
    schema = f"{key_types}, segment INT, first_date DATE, last_date DATE, n_dates BIGINT, price_level DOUBLE, change DOUBLE"

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(date)
        x = np.log(rows[value].to_numpy(float))
        starts = best_segments(x)
        ends = [*starts[1:], len(x)]
        levels = np.exp([x[a:b].mean() for a, b in zip(starts, ends)])
        return pd.DataFrame({
            **{k: rows[k].iloc[0] for k in keys},
            "segment": range(1, len(starts) + 1),
            "first_date": rows[date].iloc[starts].to_numpy(),
            "last_date": rows[date].iloc[[b - 1 for b in ends]].to_numpy(),
            "n_dates": np.subtract(ends, starts),
            "price_level": levels,
            "change": [None, *(levels[1:] / levels[:-1] - 1)],
        })

    priced = daily.where(F.col(value) > 0).select(*keys, date, value)
    return priced.groupBy(*keys).applyInPandas(cut, schema)
