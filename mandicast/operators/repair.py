"""Correct prices given in the wrong unit, such as per kg instead of per quintal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mandicast.config import PRICE_COLUMNS
from mandicast.operators.clean import flag_outliers, series_median
from mandicast.operators.joins import join_small
from mandicast.operators.series import daily_series

FACTORS = (10.0, 100.0, 1000.0, 0.1, 0.01, 0.001)
# A repaired price must lie between these multiples of the national price.
NEAR = (0.5, 2.0)


def nearest_prices(wanted: DataFrame, daily: DataFrame) -> DataFrame:
    """``wanted`` (``commodity, arrival_date``) with ``national_price``.

    That is the price above 0 on the nearest date that has one; of two equally near
    dates, the earlier one counts.
    """
    priced = daily.where("modal_price > 0").select("commodity", "arrival_date", "modal_price")
    days = wanted.select("commodity", "arrival_date", F.lit(True).alias("_wanted")).distinct()
    days = days.join(priced, ["commodity", "arrival_date"], "full")
    day = F.when(F.col("modal_price").isNotNull(), F.struct(F.col("arrival_date").alias("date"), "modal_price"))
    series = Window.partitionBy("commodity")
    so_far = (Window.unboundedPreceding, Window.currentRow)
    days = days.select(
        "commodity",
        "arrival_date",
        "_wanted",
        F.last(day, ignorenulls=True).over(series.orderBy("arrival_date").rowsBetween(*so_far)).alias("_before"),
        F.last(day, ignorenulls=True).over(series.orderBy(F.desc("arrival_date")).rowsBetween(*so_far)).alias("_after"),
    )
    later = F.datediff("_after.date", "arrival_date") < F.datediff("arrival_date", "_before.date")
    use_later = F.col("_before").isNull() | F.coalesce(later, F.lit(False))
    price = F.when(use_later, F.col("_after.modal_price")).otherwise(F.col("_before.modal_price"))
    return days.where("_wanted").select("commodity", "arrival_date", price.alias("national_price"))


def repair_unit_mixups(reports: DataFrame) -> DataFrame:
    """Every report with ``factor`` and ``outcome``: kept, repaired or quarantined.

    Reports within the outlier band are kept, with factor 1. An outlier is repaired
    when its price times one of :data:`FACTORS` is near the national price of its day;
    all its prices are multiplied by that factor. Others are quarantined as they are,
    with a null factor. Repairs change neither medians nor national prices.
    """
    flagged = flag_outliers(reports, series_median(reports))
    outlier = F.col("outlier_side").isNotNull()
    daily = daily_series(flagged.where(~outlier), count_markets=False)
    wanted = flagged.where(outlier & F.col("arrival_date").isNotNull())
    placed = join_small(flagged, nearest_prices(wanted, daily), ["commodity", "arrival_date"], "left")
    low, high = (F.col("national_price") * share for share in NEAR)
    fits = [F.when((F.col("modal_price") * f).between(low, high), F.lit(f)) for f in FACTORS]
    factor = F.when(~outlier, F.lit(1.0)).otherwise(F.coalesce(*fits))
    placed = placed.withColumn("factor", factor)
    outcome = F.when(~outlier, "kept").when(F.col("factor").isNotNull(), "repaired").otherwise("quarantined")
    scale = F.when(F.col("factor") != 1, F.col("factor"))
    prices = {c: F.coalesce(F.col(c) * scale, F.col(c)) for c in PRICE_COLUMNS}
    return placed.withColumn("outcome", outcome).withColumns(prices).select(*reports.columns, "factor", "outcome")
