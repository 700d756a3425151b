"""Model features over daily series.

All history features count reports (rows), not days: a gap between dates is
not filled. Every window states its own order, ``keys`` partitioned and
``date`` ordered, and the lags, rolling frames and momentum share one sort.
A series has at most one row per day, so a window task never holds more than
a few thousand rows, however many reports fed the day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mandicast.config import (
    FEATURE_COLUMNS,
    FEATURE_TABLE_COLUMNS,
    HISTORY_FEATURES,
    LAGS,
    MOMENTUM_SPAN,
    NATIONAL,
    WINDOWS,
    SeriesSpec,
)
from mandicast.functions.calendar import calendar_columns
from mandicast.operators.joins import join_small


def series_window(spec: SeriesSpec = NATIONAL) -> Window:
    return Window.partitionBy(*spec.keys).orderBy(spec.date)


def lag_columns(spec: SeriesSpec = NATIONAL, lags=LAGS) -> dict[str, Column]:
    """``lag_k``: the value k rows earlier in the series."""
    w = series_window(spec)
    return {f"lag_{k}": F.lag(spec.value, k).over(w) for k in lags}


def rolling_columns(spec: SeriesSpec = NATIONAL, windows=WINDOWS) -> dict[str, Column]:
    """``rolling_mean_k`` and ``rolling_std_k`` over the k previous rows.

    The current row is excluded. A frame counts only when it holds k rows
    with k non-null values; otherwise the feature is null.
    """
    out: dict[str, Column] = {}
    y = F.col(spec.value)
    for k in windows:
        frame = series_window(spec).rowsBetween(-k, -1)
        full = F.count(y).over(frame) == F.lit(k)
        out[f"rolling_mean_{k}"] = F.when(full, F.avg(y).over(frame))
        out[f"rolling_std_{k}"] = F.when(full, F.stddev_samp(y).over(frame))
    return out


def momentum_column(spec: SeriesSpec = NATIONAL, span: int = MOMENTUM_SPAN) -> Column:
    """``y[t-1] / y[t-1-span] - 1``: a fraction, null on a zero denominator."""
    w = series_window(spec)
    num = F.lag(spec.value, 1).over(w)
    den = F.lag(spec.value, 1 + span).over(w)
    return F.try_divide(num, F.when(den != 0, den)) - F.lit(1.0)


def price_range_column() -> Column:
    """Mean maximum less mean minimum price of the same day."""
    return F.col("max_price") - F.col("min_price")


def series_codes(daily: DataFrame, spec: SeriesSpec = NATIONAL) -> DataFrame:
    """Zero-based code per series in ascending (code-point) name order.

    Computed on the distinct keys only, so the unpartitioned numbering window
    sees one row per series.
    """
    keys = list(spec.keys)
    distinct = daily.select(*keys).distinct()
    order = Window.orderBy(*[F.asc(k) for k in keys])
    return distinct.withColumn(spec.code, (F.row_number().over(order) - 1).cast("int"))


def add_features(
    daily: DataFrame,
    spec: SeriesSpec = NATIONAL,
    codes: DataFrame | None = None,
    coded: bool = True,
) -> DataFrame:
    """Every daily row with calendar, history, range and code features.

    Nothing is dropped here; :func:`drop_warmup` removes rows without full
    history. ``codes`` defaults to :func:`series_codes` of ``daily``, which
    computes the series once more; without ``coded`` the code is null instead.
    """
    cols = {}
    cols.update(calendar_columns(F.col(spec.date)))
    cols.update(lag_columns(spec))
    cols.update(rolling_columns(spec))
    cols["pct_change_3"] = momentum_column(spec)
    cols["price_range"] = price_range_column()
    featured = daily.withColumns(cols)
    if not coded:
        return featured.withColumn(spec.code, F.lit(None).cast("int"))
    if codes is None:
        codes = series_codes(daily, spec)
    return join_small(featured, codes.select(*spec.keys, spec.code), list(spec.keys), "left")


def drop_warmup(features: DataFrame, history=HISTORY_FEATURES) -> DataFrame:
    """Rows whose twelve history features are all present.

    A null label or ``price_range`` does not drop a row.
    """
    return features.dropna(subset=list(history))


def build_features(
    daily: DataFrame,
    spec: SeriesSpec = NATIONAL,
    codes: DataFrame | None = None,
    coded: bool = True,
) -> DataFrame:
    """The feature table: keys, the daily columns and 17 features."""
    table = drop_warmup(add_features(daily, spec, codes, coded))
    return table.select(*spec.keys, spec.date, *FEATURE_TABLE_COLUMNS)


def warmup_counts(daily: DataFrame, spec: SeriesSpec = NATIONAL) -> DataFrame:
    """Per series: ``n_daily``, ``n_kept`` and ``n_dropped`` by the warm-up rule."""
    featured = add_features(daily, spec, coded=False)
    complete = F.lit(True)
    for c in HISTORY_FEATURES:
        complete = complete & F.col(c).isNotNull()
    return (
        featured.groupBy(*spec.keys)
        .agg(F.count(F.lit(1)).alias("n_daily"), F.count_if(complete).alias("n_kept"))
        .withColumn("n_dropped", F.col("n_daily") - F.col("n_kept"))
    )


def usable_column(columns=FEATURE_COLUMNS, label: str = "modal_price") -> Column:
    """True when the label and every model input are present."""
    cond = F.col(label).isNotNull()
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def feature_matrix(features: DataFrame, spec: SeriesSpec = NATIONAL) -> DataFrame:
    """Keys, ``features`` (18 doubles in model order), ``label``, ``usable``."""
    return features.select(
        *spec.keys,
        spec.date,
        F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS]).alias("features"),
        F.col(spec.value).alias("label"),
        usable_column(FEATURE_COLUMNS, spec.value).alias("usable"),
    )


def leak_free_features(
    daily: DataFrame,
    spec: SeriesSpec = NATIONAL,
    codes: DataFrame | None = None,
) -> DataFrame:
    """Features whose same-day inputs come from the previous report.

    ``price_range`` and ``n_markets_reporting`` are lagged one row, so no
    input of a row depends on that row's day; rows missing either lagged
    value are dropped as warm-up rows.
    """
    w = series_window(spec)
    featured = add_features(daily, spec, codes).withColumns(
        {
            "price_range": F.lag(price_range_column(), 1).over(w),
            "n_markets_reporting": F.lag("n_markets_reporting", 1).over(w),
        }
    )
    kept = drop_warmup(featured, HISTORY_FEATURES + ("price_range", "n_markets_reporting"))
    return kept.select(
        *spec.keys,
        spec.date,
        spec.value,
        "day_of_week",
        "month",
        "day_of_year",
        *[f"lag_{k}" for k in LAGS],
        *[f"rolling_{s}_{k}" for k in WINDOWS for s in ("mean", "std")],
        "pct_change_3",
        "price_range",
        "n_markets_reporting",
        spec.code,
    )


def spike_labels(
    daily: DataFrame, threshold: float = 0.1, spec: SeriesSpec = NATIONAL
) -> DataFrame:
    """Feature rows labelled by whether the next report jumps above ``threshold``.

    ``next_price`` is the next daily row's price (taken before warm-up rows
    are dropped); ``next_change = next / current - 1``, null when either is
    null or the current price is 0.
    """
    w = series_window(spec)
    y = F.col(spec.value)
    nxt = F.lead(y, 1).over(w)
    featured = add_features(daily, spec, coded=False).withColumn("next_price", nxt)
    kept = drop_warmup(featured)
    change = F.try_divide(F.col("next_price"), F.when(y != 0, y)) - F.lit(1.0)
    return kept.select(
        *spec.keys, spec.date, spec.value, "next_price", change.alias("next_change")
    ).withColumn("spike", F.col("next_change") > F.lit(float(threshold)))
