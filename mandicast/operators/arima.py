"""Per-series ARIMA(p, 1, 0) with drift, order chosen by likelihood.

For each series the differenced price ``d_t = y_t - y_{t-1}`` is regressed on
a constant and its own ``p`` previous values, for ``p = 0 .. max_order``. The
fit is conditional least squares, which maximises the Gaussian likelihood
conditional on the first values; each order's AIC is
``n * log(RSS / n) + 2 * (p + 2)`` on the rows all orders share, and the
lowest AIC wins (ties to the smaller order).

Fitting runs per series with ``applyInPandas``: a group is one series' train
rows, one per reporting day, so its size is bounded by the calendar, not by
the number of reports. Scoring is an ordinary join and column expression.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mandicast.config import NATIONAL, SeriesSpec

MAX_ORDER = 2
# Differences the design needs: d_t, d_{t-1}, d_{t-2} from y_t and lags 1-3.
DIFFS = ("d0", "d1", "d2")


def difference_columns(spec: SeriesSpec = NATIONAL) -> dict[str, Column]:
    y = F.col(spec.value)
    return {
        "d0": y - F.col("lag_1"),
        "d1": F.col("lag_1") - F.col("lag_2"),
        "d2": F.col("lag_2") - F.col("lag_3"),
    }


def arima_coefficients(train: DataFrame, spec: SeriesSpec = NATIONAL,
                       max_order: int = MAX_ORDER) -> DataFrame:
    """Per series: ``order, c, phi1, phi2, aic, n_fit`` from its train rows.

    Rows missing the price or any of lags 1-3 are left out of the fit. A
    series with too few rows for any order gets order 0 with the mean
    difference as drift (0 with no rows at all).
    """
    keys = list(spec.keys)
    rows = train.select(*keys, spec.date, *[c.alias(n) for n, c in difference_columns(spec).items()])
    complete = rows.where(F.col("d0").isNotNull() & F.col("d1").isNotNull() & F.col("d2").isNotNull())
    key_types = ", ".join(f"{k} {train.schema[k].dataType.simpleString()}" for k in keys)
    schema = f"{key_types}, order INT, c DOUBLE, phi1 DOUBLE, phi2 DOUBLE, aic DOUBLE, n_fit BIGINT"

    date = spec.date
    diffs = list(DIFFS)

    # Self-contained, so it ships to Python workers by value.
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        d = pdf.sort_values(date)[diffs].to_numpy(dtype="float64")
        n = d.shape[0]
        order, c, p1, p2, aic = 0, float(d[:, 0].mean()) if n else 0.0, 0.0, 0.0, math.nan
        best_aic = math.inf
        for p in range(max_order + 1):
            k = p + 2
            if n <= k:
                break
            x = np.column_stack([np.ones(n)] + [d[:, j] for j in range(1, p + 1)])
            coef, *_ = np.linalg.lstsq(x, d[:, 0], rcond=None)
            rss = float(np.sum((d[:, 0] - x @ coef) ** 2))
            cand = n * math.log(rss / n) + 2 * k if rss > 0 else -math.inf
            if cand < best_aic - 1e-12:
                best_aic = cand
                phis = list(coef[1:]) + [0.0] * (max_order - p)
                order, c, p1, p2, aic = p, float(coef[0]), float(phis[0]), float(phis[1]), cand
        out = {k: [pdf[k].iloc[0]] for k in keys}
        out.update({"order": [order], "c": [c], "phi1": [p1], "phi2": [p2],
                    "aic": [aic], "n_fit": [n]})
        return pd.DataFrame(out)

    return complete.groupBy(*keys).applyInPandas(fit, schema)


def arima_prediction(spec: SeriesSpec = NATIONAL) -> Column:
    """One-step forecast ``y_{t-1} + c + phi1 d_{t-1} + phi2 d_{t-2}``.

    Null when a lag the chosen order needs is missing.
    """
    d = difference_columns(spec)
    c = F.coalesce(F.col("c"), F.lit(0.0))
    phi1 = F.coalesce(F.col("phi1"), F.lit(0.0))
    phi2 = F.coalesce(F.col("phi2"), F.lit(0.0))
    order = F.coalesce(F.col("order"), F.lit(0))
    pred = F.col("lag_1") + c + F.when(order >= 1, phi1 * d["d1"]).otherwise(0.0) + F.when(
        order >= 2, phi2 * d["d2"]
    ).otherwise(0.0)
    needed = F.col("lag_1").isNotNull() & (
        (order == 0)
        | ((order == 1) & F.col("lag_2").isNotNull())
        | (F.col("lag_2").isNotNull() & F.col("lag_3").isNotNull())
    )
    return F.when(needed, pred)
