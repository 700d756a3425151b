"""Series as they were known on a given day, before late reports came in.

A report has two dates: the day it is about and the day it was received. The price
of a day is therefore a row of versions, each valid until the next batch changes it.
What a forecast could have used on some morning are the last days known by then, each
in its version of that morning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mandicast.config import LAGS, NATIONAL, PRICE_COLUMNS, WINDOWS, SeriesSpec
from mandicast.operators.joins import join_small
from mandicast.operators.series import PARTIALS, _not_null, _partials

HISTORY_ROWS = max(LAGS + WINDOWS)


def daily_versions(reports: DataFrame, spec: SeriesSpec = NATIONAL) -> DataFrame:
    """Every state a daily row was ever in: the columns of ``daily_series`` and
    ``known_from``, the first day on whose start that state was known."""
    group = [*spec.keys, spec.date]
    dated = reports.where(_not_null(group)).withColumn("known_from", F.date_add(F.to_date("received_at"), 1))
    per_market = _partials(dated, [*group, "market", "known_from"])
    first = F.row_number().over(Window.partitionBy(*group, "market").orderBy("known_from")) == 1
    new_market = F.when(first & F.col("market").isNotNull(), 1).otherwise(0)
    changes = per_market.withColumn("_new", new_market).groupBy(*group, "known_from")
    changes = changes.agg(*[F.sum(c).alias(c) for c in (*PARTIALS, "_new")])
    so_far = Window.partitionBy(*group).orderBy("known_from").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    means = [F.try_divide(F.sum(f"_s_{c}").over(so_far), F.sum(f"_n_{c}").over(so_far)).alias(c) for c in PRICE_COLUMNS]
    return changes.select(*group, "known_from", *means, F.sum("_new").over(so_far).alias("n_markets_reporting"))


def known_rows(versions: DataFrame, origins: DataFrame, n_rows: int = HISTORY_ROWS, spec: SeriesSpec = NATIONAL) -> DataFrame:
    """For each series and day ``origin`` in ``origins``, the last ``n_rows`` daily rows
    that were known when that day began.

    A row matters until ``n_rows`` later ones are known. Its next ``n_rows`` dates
    bound that time, so each version meets only the origins that can use it.
    """
    keys = list(spec.keys)
    span = origins.groupBy(*keys).agg(F.min("origin").alias("_first"), F.max("origin").alias("_last"))
    series = Window.partitionBy(*keys).orderBy(spec.date)
    usable = F.greatest("_known", F.date_add(spec.date, 1))
    dates = versions.groupBy(*keys, spec.date).agg(F.min("known_from").alias("_known")).withColumn("_usable", usable)
    later = series.rowsBetween(1, n_rows)
    replaced = F.when(F.count("_usable").over(later) == n_rows, F.date_sub(F.max("_usable").over(later), 1))
    dates = dates.select(*keys, spec.date, "_usable", replaced.alias("_replaced"))
    next_version = F.lead("known_from").over(Window.partitionBy(*keys, spec.date).orderBy("known_from"))
    used = versions.withColumn("_until", F.date_sub(next_version, 1)).join(dates, [*keys, spec.date])
    used = join_small(used, span, keys, "inner")
    start = F.greatest("known_from", "_usable", "_first")
    used = used.withColumns({"_start": start, "_end": F.least("_until", "_replaced", "_last")})
    days = F.explode(F.sequence("_start", "_end", F.expr("INTERVAL 1 DAY"))).alias("origin")
    used = used.where("_start <= _end").select(*keys, spec.date, *PRICE_COLUMNS, "n_markets_reporting", days)
    used = used.join(origins.select(*keys, "origin"), [*keys, "origin"])
    latest = Window.partitionBy(*keys, "origin").orderBy(F.desc(spec.date))
    return used.withColumn("_rank", F.row_number().over(latest)).where(F.col("_rank") <= n_rows).drop("_rank")
