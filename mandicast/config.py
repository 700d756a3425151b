"""Column names and defaults shared by every operator.

Operators take a :class:`SeriesSpec` so the same code serves the national
series (key ``commodity``) and the state series (key ``commodity, state``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Columns of an ingested report, in table order.
REPORT_COLUMNS = (
    "batch_id",
    "received_at",
    "state",
    "district",
    "market",
    "commodity",
    "variety",
    "min_price",
    "max_price",
    "modal_price",
    "arrival_date",
)
PRICE_COLUMNS = ("min_price", "max_price", "modal_price")
REPORT_KEY = ("state", "district", "market", "commodity", "variety", "arrival_date")

# Outlier band: a report is kept when low * median <= price <= high * median.
LOW_RATIO = 0.1
HIGH_RATIO = 10.0

# A series needs this many distinct dates to be forecast.
MIN_DATES = 60

# History features: lags, rolling frames and the momentum span, in reports.
LAGS = (1, 2, 3, 5, 7)
WINDOWS = (3, 5, 7)
MOMENTUM_SPAN = 3

TEST_FRACTION = 0.2
MAPE_FLOOR = 1.0
TOP_SERIES = 4
TOP_FEATURES = 8

# Default leak-free cut-offs: medians up to CLEAN_CUTOFF, test rows from SPLIT_CUTOFF.
CLEAN_CUTOFF = dt.date(2024, 3, 15)
SPLIT_CUTOFF = dt.date(2024, 3, 13)

DEFAULT_LIST = "default"

NAIVE_LABEL = "Naive (lag-1)"
FOREST_LABEL = "Random Forest"
BOOSTED_LABEL = "Gradient-boosted trees"

# The 12 history features: a row missing any of them is a warm-up row.
HISTORY_FEATURES = (
    tuple(f"lag_{k}" for k in LAGS)
    + tuple(f"rolling_{stat}_{k}" for k in WINDOWS for stat in ("mean", "std"))
    + ("pct_change_3",)
)

# The 18 model inputs, in vector order.
FEATURE_COLUMNS = (
    "day_of_week",
    "month",
    "day_of_year",
    "lag_1",
    "lag_2",
    "lag_3",
    "lag_5",
    "lag_7",
    "rolling_mean_3",
    "rolling_mean_5",
    "rolling_mean_7",
    "rolling_std_3",
    "rolling_std_5",
    "rolling_std_7",
    "pct_change_3",
    "price_range",
    "n_markets_reporting",
    "commodity_code",
)

DAILY_COLUMNS = (
    "modal_price",
    "min_price",
    "max_price",
    "n_markets_reporting",
)

# Feature-table columns after the key, in table order.
FEATURE_TABLE_COLUMNS = (
    DAILY_COLUMNS
    + ("day_of_week", "month", "day_of_year")
    + tuple(f"lag_{k}" for k in LAGS)
    + tuple(f"rolling_{stat}_{k}" for k in WINDOWS for stat in ("mean", "std"))
    + ("pct_change_3", "price_range", "commodity_code")
)


@dataclass(frozen=True)
class SeriesSpec:
    """Which columns make a series, its time axis and its value."""

    keys: tuple[str, ...] = ("commodity",)
    date: str = "arrival_date"
    value: str = "modal_price"
    code: str = "commodity_code"

    @property
    def key_cols(self) -> list[str]:
        return list(self.keys)


NATIONAL = SeriesSpec()
PER_STATE = SeriesSpec(keys=("commodity", "state"))


@dataclass(frozen=True)
class ForestParams:
    num_trees: int = 300
    max_depth: int = 10
    min_instances_per_node: int = 3
    feature_subset: str = "all"
    # A node sends a statistic of each bin, however few rows it has.
    max_bins: int = 64
    seed: int = 42


@dataclass(frozen=True)
class BoostParams:
    max_iter: int = 400
    max_depth: int = 6
    step_size: float = 0.03
    min_instances_per_node: int = 20
    max_bins: int = 255
    seed: int = 42


@dataclass(frozen=True)
class ModelParams:
    forest: ForestParams = field(default_factory=ForestParams)
    boost: BoostParams = field(default_factory=BoostParams)
