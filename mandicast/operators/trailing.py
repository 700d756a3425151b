"""Medians over any range of dates, from stored summaries of each day's prices.

A quantile sketch holds the prices of one commodity and day in a few kilobytes, and
sketches of several days merge into one. Besides single days, sketches are kept for
aligned stretches of 2, 4, 8 and more days, so that a year takes about a dozen of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The rank of a sketch's median is off by 0.3% of the prices or less in 99 of 100 cases.
SKETCH_SIZE = 1024
LEVELS = 9


def price_sketches(reports: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``commodity, level, block, sketch, n_prices``: all prices of aligned stretches.

    A stretch of level k is 2^k days long; ``block`` counts them from 1970. Reports
    without a commodity, date or price are in none.
    """
    day = F.datediff("arrival_date", F.lit("1970-01-01").cast("date"))
    priced = reports.where("commodity IS NOT NULL AND arrival_date IS NOT NULL AND modal_price IS NOT NULL")
    tier = priced.groupBy("commodity", day.alias("block")).agg(
        F.kll_sketch_agg_double("modal_price", F.lit(SKETCH_SIZE)).alias("sketch"), F.count("*").alias("n_prices")
    )
    # A day takes part in one stretch of each level; what is merged is one sketch for each day.
    level = F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level")
    spread = tier.select("commodity", level, "block", "sketch", "n_prices")
    spread = spread.groupBy("commodity", "level", F.expr("CAST(floor(block / power(2, level)) AS INT)").alias("block"))
    return spread.agg(F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"), F.sum("n_prices").alias("n_prices"))


def covering_blocks(ranges: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``ranges`` of day numbers, ``_first`` to ``_last``, each as the aligned stretches
    (``level, block``) that make it up: those inside it whose double is not."""
    size = F.expr("CAST(power(2, level) AS INT)")
    tried = ranges.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels - 1)))).withColumn("_size", size)
    tried = tried.withColumns({
        "_low": F.expr("CAST(ceil(_first / _size) AS INT)"), "_high": F.expr("CAST(floor((_last + 1) / _size) AS INT) - 1"),
    }).where("_low <= _high")
    # Below the longest stretches, only the outer ones can be left over.
    longest = F.col("level") == levels - 1
    blocks = F.when(longest, F.sequence("_low", "_high")).otherwise(F.array_distinct(F.array("_low", "_high")))
    tried = tried.withColumn("block", F.explode(blocks)).withColumn("_double", F.expr("CAST(floor(block / 2) AS INT)"))
    inside = F.expr("_double * 2 * _size >= _first AND (_double + 1) * 2 * _size <= _last + 1")
    return tried.where(longest | ~inside).drop("_size", "_low", "_high", "_double")


def medians_over(ranges: DataFrame, sketches: DataFrame) -> DataFrame:
    """``ranges`` (``commodity, first_date, last_date`` and others) with ``median_approx``,
    an actual price, and ``n_prices``, how many there are; null and 0 without any."""
    epoch = F.lit("1970-01-01").cast("date")
    ranges = ranges.withColumn("_first", F.datediff("first_date", epoch)).withColumn("_last", F.datediff("last_date", epoch))
    key = ["commodity", "first_date", "last_date"]
    asked = ranges.select(*key, "_first", "_last").distinct()
    found = covering_blocks(asked).join(sketches, ["commodity", "level", "block"]).groupBy(*key).agg(
        F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"), F.sum("n_prices").alias("n_prices")
    )
    median = F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("median_approx")
    found = found.select(*key, median, "n_prices")
    result = ranges.drop("_first", "_last").join(found, key, "left")
    return result.withColumn("n_prices", F.coalesce("n_prices", F.lit(0)).cast("long"))
