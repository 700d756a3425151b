"""Per-row error terms; the metrics are plain averages of these.

Each term is null when the actual or the forecast is null, so ``avg`` skips
the pair. The percentage term also skips actuals below the floor in
magnitude, which keeps near-zero prices from dominating MAPE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def absolute_error(actual: Column, forecast: Column) -> Column:
    return F.abs(actual - forecast)


def squared_error(actual: Column, forecast: Column) -> Column:
    diff = actual - forecast
    return diff * diff


def percentage_error(actual: Column, forecast: Column, floor: float = 1.0) -> Column:
    """|actual - forecast| / |actual| where |actual| >= floor, else null."""
    return F.when(F.abs(actual) >= F.lit(floor), F.abs(actual - forecast) / F.abs(actual))
