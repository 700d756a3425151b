"""Cleaning: per-commodity medians, the outlier band and watch-list filters.

A report priced far from its commodity's median is most likely a unit
mix-up (per kg instead of per quintal, or an extra two zeros). The band is
``low_ratio * median <= price <= high_ratio * median``; prices on a bound
stay, and rows without a price, a commodity or a median always stay.

The exact median is computed without holding any group in memory: reports
are first counted per (commodity, price) with map-side combining, and the
middle ranks are then found by a running sum over those distinct prices.
Quoted prices repeat a lot, so the counted table is far smaller than the
reports, and only the prices close to the median are sorted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mandicast.config import HIGH_RATIO, LOW_RATIO
from mandicast.operators.joins import join_small, sized_broadcast


def value_band(value: Column) -> Column:
    """Bands about one percent wide, in the order of the values; null for null.

    A group has some thousand bands at most, however many values it has.
    """
    return F.signum(value) * F.floor(F.log1p(F.abs(value)) * 100)


def exact_median(
    df: DataFrame,
    value: str,
    keys: Sequence[str] = (),
    weight: str | None = None,
    median_name: str = "median",
    count_name: str = "n",
) -> DataFrame:
    """Exact median of ``value`` per ``keys`` (one row per key group).

    The median is the middle value, or the mean of the two middle values for
    an even count; nulls are skipped. ``weight`` names a column holding
    how many times each row's value occurs (1 when absent). Groups with no
    non-null value get a null median and a count of 0. With no keys the
    result is one row over the whole table.

    Values are first counted. Counts per :func:`value_band` then show which
    bands hold the middle ranks, and only the values of those bands are sorted,
    so no task ever holds all values of a group.
    """
    keys = list(keys)
    w = F.col(weight) if weight else F.lit(1)
    counted = df.groupBy(*keys, value).agg(F.sum(w).cast("long").alias("_c"))
    present = F.when(F.col(value).isNotNull(), F.col("_c")).otherwise(F.lit(0))
    counted = counted.select(*keys, value, present.alias("_p"), value_band(F.col(value)).alias("_band"))

    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1

    def covers(rank: Column) -> Column:
        return (F.col("_p") > 0) & (F.col("_cum") - F.col("_p") < rank) & (F.col("_cum") >= rank)

    group = Window.partitionBy(*keys) if keys else Window.partitionBy()
    so_far = (Window.unboundedPreceding, Window.currentRow)
    bands = counted.groupBy(*keys, "_band").agg(F.sum("_p").alias("_p"))
    bands = bands.withColumns(
        {"_cum": F.sum("_p").over(group.orderBy("_band").rowsBetween(*so_far)), "_n": F.sum("_p").over(group)}
    )
    middle = bands.where(covers(lo) | covers(hi) | (F.col("_n") == 0)).select(
        *[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)],
        F.col("_band").alias("_middle"),
        (F.col("_cum") - F.col("_p")).alias("_before"),
        "_n",
    )
    same = F.col("_band").eqNullSafe(F.col("_middle"))
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_key_{i}"))
    in_band = Window.partitionBy(*keys, "_band").orderBy(value).rowsBetween(*so_far)
    ranked = counted.join(middle, same).withColumn("_cum", F.col("_before") + F.sum("_p").over(in_band))
    result = (
        ranked.groupBy(*keys)
        .agg(
            F.max(F.when(covers(lo), F.col(value))).alias("_lo"),
            F.max(F.when(covers(hi), F.col(value))).alias("_hi"),
            F.max("_n").cast("long").alias(count_name),
        )
        .select(*keys, ((F.col("_lo") + F.col("_hi")) / 2.0).alias(median_name), count_name)
    )
    if not keys:
        # An empty input has no group at all; the whole-table median is one row.
        totals = df.agg(F.lit(1).alias("_k"))
        return totals.join(result.withColumn("_k", F.lit(1)), "_k", "left").select(
            median_name, F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name)
        )
    return result


def series_median(
    reports: DataFrame,
    keys: Sequence[str] = ("commodity",),
    value: str = "modal_price",
) -> DataFrame:
    """Exact median price per commodity: ``commodity, median_price, n_prices``.

    One row per distinct non-null key, over all dates; a commodity whose
    prices are all null has a null median.
    """
    keyed = reports.where(_all_not_null(keys))
    return exact_median(keyed, value, keys, median_name="median_price", count_name="n_prices")


def approx_series_median(
    reports: DataFrame,
    keys: Sequence[str] = ("commodity",),
    value: str = "modal_price",
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate median per commodity: ``commodity, median_approx, n_prices``.

    ``percentile_approx`` keeps a bounded sketch per group, so memory does not
    grow with the number of distinct prices. The value returned is an actual
    price whose rank is within ``n / accuracy`` of the middle.
    """
    keyed = reports.where(_all_not_null(keys))
    return keyed.groupBy(*keys).agg(
        F.percentile_approx(value, 0.5, accuracy).alias("median_approx"),
        F.count(value).alias("n_prices"),
    )


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def attach_series_median(
    reports: DataFrame,
    medians: DataFrame | None = None,
    keys: Sequence[str] = ("commodity",),
    value: str = "modal_price",
    median_col: str = "median_price",
) -> DataFrame:
    """Every report with its commodity's median; no row is lost or added.

    The median table has one row per commodity and is broadcast after a size
    check, so the reports are never shuffled for this join.
    """
    if medians is None:
        medians = series_median(reports, keys, value)
    small = medians.select(*keys, F.col(median_col).alias(median_col))
    return join_small(reports, small, list(keys), "left").select(*reports.columns, median_col)


def outlier_side(
    price: Column, median: Column, low_ratio: float = LOW_RATIO, high_ratio: float = HIGH_RATIO
) -> Column:
    """'low' or 'high' for a price outside the band, else null.

    The bounds are the median times the ratios, in doubles; a null price or
    median compares false and is never an outlier.
    """
    return F.when(price < median * F.lit(float(low_ratio)), F.lit("low")).when(
        price > median * F.lit(float(high_ratio)), F.lit("high")
    )


def flag_outliers(
    reports: DataFrame,
    medians: DataFrame | None = None,
    low_ratio: float = LOW_RATIO,
    high_ratio: float = HIGH_RATIO,
    keys: Sequence[str] = ("commodity",),
    value: str = "modal_price",
) -> DataFrame:
    """Reports plus ``median_price`` and ``outlier_side`` (null when kept)."""
    attached = attach_series_median(reports, medians, keys, value)
    return attached.withColumn(
        "outlier_side", outlier_side(F.col(value), F.col("median_price"), low_ratio, high_ratio)
    )


def filter_price_outliers(
    reports: DataFrame,
    medians: DataFrame | None = None,
    low_ratio: float = LOW_RATIO,
    high_ratio: float = HIGH_RATIO,
    keys: Sequence[str] = ("commodity",),
    value: str = "modal_price",
) -> DataFrame:
    """The reports inside the band, unchanged, repeated rows included."""
    flagged = flag_outliers(reports, medians, low_ratio, high_ratio, keys, value)
    return flagged.where(F.col("outlier_side").isNull()).select(*reports.columns)


def approx_filter_price_outliers(
    reports: DataFrame,
    low_ratio: float = LOW_RATIO,
    high_ratio: float = HIGH_RATIO,
    keys: Sequence[str] = ("commodity",),
    value: str = "modal_price",
    accuracy: int = 10_000,
) -> DataFrame:
    """The outlier filter against an approximate median, for huge inputs."""
    medians = approx_series_median(reports, keys, value, accuracy).withColumnRenamed(
        "median_approx", "median_price"
    )
    return filter_price_outliers(reports, medians, low_ratio, high_ratio, keys, value)


def cutoff_series_median(
    reports: DataFrame,
    cutoff: dt.date,
    keys: Sequence[str] = ("commodity",),
    value: str = "modal_price",
    date: str = "arrival_date",
) -> DataFrame:
    """Exact medians over reports dated on or before ``cutoff`` only."""
    dated = reports.where(F.col(date).isNotNull() & (F.col(date) <= F.lit(cutoff)))
    return series_median(dated, keys, value)


def cutoff_filter_price_outliers(
    reports: DataFrame,
    cutoff: dt.date,
    low_ratio: float = LOW_RATIO,
    high_ratio: float = HIGH_RATIO,
    keys: Sequence[str] = ("commodity",),
    value: str = "modal_price",
) -> DataFrame:
    """Leak-free cleaning: every report judged against pre-cut-off medians.

    A commodity with no price before the cut-off has no median, so all of
    its reports stay.
    """
    medians = cutoff_series_median(reports, cutoff, keys, value)
    return filter_price_outliers(reports, medians, low_ratio, high_ratio, keys, value)


def outlier_audit(
    reports: DataFrame,
    low_ratio: float = LOW_RATIO,
    high_ratio: float = HIGH_RATIO,
) -> DataFrame:
    """One row: ``n_rows, n_dropped, n_kept, dropped_share``."""
    flagged = flag_outliers(reports, None, low_ratio, high_ratio)
    return flagged.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("outlier_side").alias("n_dropped"),
    ).select(
        "n_rows",
        "n_dropped",
        (F.col("n_rows") - F.col("n_dropped")).alias("n_kept"),
        F.try_divide(F.col("n_dropped").cast("double"), F.col("n_rows")).alias("dropped_share"),
    )


def outlier_audit_by_commodity(
    reports: DataFrame,
    low_ratio: float = LOW_RATIO,
    high_ratio: float = HIGH_RATIO,
) -> DataFrame:
    """Per commodity: ``n_rows, n_low, n_high, dropped_share``."""
    flagged = flag_outliers(reports.where(F.col("commodity").isNotNull()), None, low_ratio, high_ratio)
    side = F.col("outlier_side")
    return flagged.groupBy("commodity").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(side == "low").alias("n_low"),
        F.count_if(side == "high").alias("n_high"),
    ).withColumn(
        "dropped_share",
        F.try_divide((F.col("n_low") + F.col("n_high")).cast("double"), F.col("n_rows")),
    )


def outlier_quarantine(
    reports: DataFrame,
    low_ratio: float = LOW_RATIO,
    high_ratio: float = HIGH_RATIO,
) -> DataFrame:
    """The rejected reports with ``median_price``, ``ratio`` and ``side``."""
    flagged = flag_outliers(reports, None, low_ratio, high_ratio)
    return flagged.where(F.col("outlier_side").isNotNull()).select(
        *reports.columns,
        "median_price",
        F.try_divide(F.col("modal_price"), F.col("median_price")).alias("ratio"),
        F.col("outlier_side").alias("side"),
    )


def watchlist_members(watchlists: DataFrame, list_name: str) -> DataFrame:
    """The distinct non-null commodity names of one watch list."""
    return (
        watchlists.where((F.col("list_name") == F.lit(list_name)) & F.col("commodity").isNotNull())
        .select("commodity")
        .distinct()
    )


def filter_series_allowlist(
    reports: DataFrame,
    watchlists: DataFrame | None,
    list_name: str | None = "default",
    key: str = "commodity",
) -> DataFrame:
    """Reports whose commodity is on the named list, by exact text match.

    ``list_name=None`` (or no watch-list table) keeps every row. A list with
    no rows or only null names keeps nothing; a null commodity never matches.
    """
    if watchlists is None or list_name is None:
        return reports
    members = watchlist_members(watchlists, list_name).withColumnRenamed("commodity", key)
    return reports.join(sized_broadcast(members), key, "left_semi").select(*reports.columns)


def filter_series_names(reports: DataFrame, names, key: str = "commodity") -> DataFrame:
    """Reports whose key is in ``names`` (a list, or None for all)."""
    if names is None:
        return reports
    names = list(names)
    if not names:
        return reports.where(F.lit(False))
    return reports.where(F.col(key).isin(names))
