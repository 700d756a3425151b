"""Daily series: reports reduced to one row per series key and date.

Prices of a day are unweighted means over its reports (every report line
weighs the same, so a market reporting three varieties counts three times),
and ``n_markets_reporting`` counts distinct non-null market names.

The aggregation runs in two steps: reports are first summed per
(key, date, market) — a map-side combinable grouping that also collapses
repeated lines — and the per-market sums are then folded into the day. That
gives the exact distinct-market count without Spark's row-expanding
distinct-aggregate rewrite, and a busy day's final group holds one row per
market rather than one per report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mandicast.config import NATIONAL, PRICE_COLUMNS, SeriesSpec
from mandicast.operators.joins import join_small


def _not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


# Partial sums a daily row is folded from: report lines, and per price
# column its sum and its count of non-null values.
PARTIALS = ("_rows",) + tuple(f"_{k}_{c}" for c in PRICE_COLUMNS for k in ("s", "n"))


def _partials(reports: DataFrame, by: list[str]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in PRICE_COLUMNS:
        aggs += [F.sum(c).alias(f"_s_{c}"), F.count(c).alias(f"_n_{c}")]
    return reports.groupBy(*by).agg(*aggs)


def _per_market(reports: DataFrame, group: list[str], market: str = "market") -> DataFrame:
    return _partials(reports, [*group, market])


def _fold_days(per_market: DataFrame, group: list[str]) -> DataFrame:
    means = [
        F.try_divide(F.sum(f"_s_{c}"), F.sum(f"_n_{c}")).alias(c)
        for c in ("modal_price", "min_price", "max_price")
    ]
    return per_market.groupBy(*group).agg(
        *means, F.count("market").alias("n_markets_reporting")
    )


def daily_series(reports: DataFrame, spec: SeriesSpec = NATIONAL, count_markets: bool = True) -> DataFrame:
    """One row per (keys, date): mean modal, min and max price and markets.

    Rows with a null key or date are left out. A price column with no
    non-null value on a day gives null. Without ``count_markets`` there is no
    ``n_markets_reporting``, and each task sums its reports straight into days:
    what is shuffled then grows with days, not with markets.
    """
    group = [*spec.keys, spec.date]
    dated = reports.where(_not_null(group))
    if count_markets:
        return _fold_days(_per_market(dated, group), group)
    means = [F.try_divide(F.sum(c), F.count(c)).alias(c) for c in ("modal_price", "min_price", "max_price")]
    return dated.groupBy(*group).agg(*means)


def price_cells(reports: DataFrame, spec: SeriesSpec = NATIONAL) -> DataFrame:
    """Reports summed per (keys, date, market, value): the :data:`PARTIALS`.

    Every report of a cell shares its series and its price, so the outlier
    filter keeps or drops a cell as a whole, and the daily rows of any
    filtered set of cells follow from :func:`daily_from_cells`. Repeated
    and same-priced lines of a market collapse into one row.
    """
    group = [*spec.keys, spec.date]
    return _partials(reports.where(_not_null(group)), [*group, "market", spec.value])


def daily_from_cells(cells: DataFrame, spec: SeriesSpec = NATIONAL) -> DataFrame:
    """The :func:`daily_series` rows of the reports that ``cells`` sum up."""
    group = [*spec.keys, spec.date]
    per_market = cells.groupBy(*group, "market").agg(*[F.sum(c).alias(c) for c in PARTIALS])
    return _fold_days(per_market, group)


def markets_reporting(reports: DataFrame, spec: SeriesSpec = NATIONAL) -> DataFrame:
    """Exact distinct markets and report lines per (keys, date)."""
    group = [*spec.keys, spec.date]
    per_market = _per_market(reports.where(_not_null(group)), group)
    return per_market.groupBy(*group).agg(
        F.count("market").alias("n_markets"),
        F.sum("_rows").cast("long").alias("n_reports"),
    )


def approx_markets_reporting(
    reports: DataFrame, spec: SeriesSpec = NATIONAL, log_registers: int = 14
) -> DataFrame:
    """Distinct markets per (keys, date) from a HyperLogLog sketch.

    A sketch grows with its markets up to a fixed size, so the many days with
    few markets take little memory; the report count stays exact.
    """
    # Sketches pass over empty texts, which are markets too.
    market = F.concat(F.lit("="), "market")
    group = [*spec.keys, spec.date]
    return (
        reports.where(_not_null(group))
        .groupBy(*group)
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(market, log_registers)).alias("n_markets_approx"),
            F.count(F.lit(1)).alias("n_reports"),
        )
    )


def date_coverage(daily: DataFrame, spec: SeriesSpec = NATIONAL) -> DataFrame:
    """Per series: ``n_dates``, ``first_date``, ``last_date``."""
    return daily.groupBy(*spec.keys).agg(
        F.count_distinct(spec.date).alias("n_dates"),
        F.min(spec.date).alias("first_date"),
        F.max(spec.date).alias("last_date"),
    )


def forecastable_series(
    daily: DataFrame, min_dates: int = 60, spec: SeriesSpec = NATIONAL
) -> DataFrame:
    """Series with at least ``min_dates`` distinct dates: ``keys, n_dates``."""
    return (
        daily.where(_not_null([*spec.keys, spec.date]))
        .groupBy(*spec.keys)
        .agg(F.count_distinct(spec.date).alias("n_dates"))
        .where(F.col("n_dates") >= F.lit(min_dates))
    )


def keep_covered_series(
    daily: DataFrame, min_dates: int = 60, spec: SeriesSpec = NATIONAL
) -> DataFrame:
    """Daily rows of the series with at least ``min_dates`` dates.

    A daily table has one row per series and date, so the row count per
    series is its number of distinct dates. Counting it with a window
    partitioned by the series keys shares the partitioning of the feature
    windows that follow, so the filter costs neither a join nor a second
    pass over the reports.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*spec.keys))
    return daily.withColumn("_n_dates", n).where(F.col("_n_dates") >= F.lit(min_dates)).drop("_n_dates")


def coverage_ranking(daily: DataFrame, spec: SeriesSpec = NATIONAL) -> DataFrame:
    """Series by distinct dates, most first, ties by name; ``rank`` from 1.

    The ranking window has no partition, but it runs over one row per series
    after the aggregation, never over reports.
    """
    order = Window.orderBy(F.desc("n_dates"), *[F.asc(k) for k in spec.keys])
    return date_coverage(daily, spec).withColumn(
        "rank", F.row_number().over(order).cast("int")
    )


def regional_coverage(
    reports: DataFrame,
    min_dates: int = 60,
    keys: Sequence[str] = ("commodity", "state"),
    date: str = "arrival_date",
) -> DataFrame:
    """(commodity, state) pairs with at least ``min_dates`` distinct dates."""
    keys = list(keys)
    days = reports.where(_not_null([*keys, date])).select(*keys, date).distinct()
    return (
        days.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_dates"))
        .where(F.col("n_dates") >= F.lit(min_dates))
    )


def state_daily_series(reports: DataFrame, count_markets: bool = True) -> DataFrame:
    """Daily series per (commodity, state); ``count_markets`` as in :func:`daily_series`."""
    return daily_series(reports, SeriesSpec(keys=("commodity", "state")), count_markets)


def volatility_ranking(daily: DataFrame, spec: SeriesSpec = NATIONAL) -> DataFrame:
    """Series ranked by the spread of report-to-report relative change.

    ``change = y / previous y - 1`` (null when either is null or the previous
    is 0); volatility is its sample standard deviation. Only series with at
    least two changes are ranked.
    """
    w = Window.partitionBy(*spec.keys).orderBy(spec.date)
    y = F.col(spec.value)
    prev = F.lag(y, 1).over(w)
    changes = daily.select(
        *spec.keys, (F.try_divide(y, F.when(prev != 0, prev)) - 1).alias("change")
    )
    ranked = (
        changes.groupBy(*spec.keys)
        .agg(
            F.count("change").alias("n_changes"),
            F.stddev_samp("change").alias("volatility"),
        )
        .where(F.col("n_changes") >= 2)
    )
    order = Window.orderBy(F.desc("volatility"), *[F.asc(k) for k in spec.keys])
    return ranked.withColumn("rank", F.row_number().over(order).cast("int"))


def calendar_regularize(daily: DataFrame, spec: SeriesSpec = NATIONAL) -> DataFrame:
    """Every calendar day from each series' first to last date.

    ``observed`` marks days with a daily row. Missing or null prices are
    interpolated linearly in days between the nearest earlier and later
    non-null prices; with no such pair the price stays null.

    Each daily row expands into itself and the gap days before the next row
    (a ``lead`` over the series window, then ``explode``), so the grid is
    built without a join, and the interpolation windows reuse the series
    partitioning of that first window.
    """
    keys = list(spec.keys)
    series = Window.partitionBy(*keys).orderBy(spec.date)
    rows = daily.select(
        *keys,
        F.col(spec.date).alias("_day"),
        F.col(spec.value).alias("_v"),
        F.lead(spec.date, 1).over(series).alias("_next"),
    )
    last_gap_day = F.coalesce(F.date_sub("_next", 1), F.col("_day"))
    expanded = rows.select(
        *keys,
        "_day",
        "_v",
        F.explode(F.sequence(F.col("_day"), last_gap_day, F.expr("INTERVAL 1 DAY"))).alias(spec.date),
    )
    observed = F.col(spec.date) == F.col("_day")
    known_val = F.when(observed, F.col("_v"))
    known_day = F.when(known_val.isNotNull(), F.col(spec.date))
    before = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The nearest later value is a running frame over descending dates:
    # linear per series, where a frame ending at unboundedFollowing is
    # re-aggregated for every row.
    after = (
        Window.partitionBy(*keys)
        .orderBy(F.col(spec.date).desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_edges = expanded.select(
        *keys,
        spec.date,
        observed.alias("observed"),
        known_val.alias("_y"),
        F.last(known_day, ignorenulls=True).over(before).alias("_d0"),
        F.last(known_val, ignorenulls=True).over(before).alias("_y0"),
        F.last(known_day, ignorenulls=True).over(after).alias("_d1"),
        F.last(known_val, ignorenulls=True).over(after).alias("_y1"),
    )
    span = F.datediff("_d1", "_d0").cast("double")
    step = F.datediff(spec.date, "_d0").cast("double")
    interpolated = F.col("_y0") + (F.col("_y1") - F.col("_y0")) * F.try_divide(step, span)
    return with_edges.select(
        *keys,
        spec.date,
        F.coalesce(F.col("_y"), interpolated).alias(spec.value),
        "observed",
    )


def market_price_premium(reports: DataFrame, daily: DataFrame) -> DataFrame:
    """Mean of price over national price per (commodity, state, district, market).

    ``price_ratio`` is above 1 where a market pays more than the ``daily`` price
    of the same day. Only reports with a market and a price count, on days whose
    national price is above 0. Reports are summed per market and day first, so
    the join sees one row for each.
    """
    place = ["commodity", "state", "district", "market"]
    priced = reports.where("market IS NOT NULL AND modal_price IS NOT NULL")
    days = priced.groupBy(*place, "arrival_date").agg(F.sum("modal_price").alias("_sum"), F.count("*").alias("_n"))
    national = daily.where("modal_price > 0").select("commodity", "arrival_date", F.col("modal_price").alias("_all"))
    return join_small(days, national, ["commodity", "arrival_date"], "inner").groupBy(*place).agg(
        (F.sum(F.col("_sum") / F.col("_all")) / F.sum("_n")).alias("price_ratio"),
        F.sum("_n").alias("n_reports"),
        F.count("*").alias("n_dates"),
    )
