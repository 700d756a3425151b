"""Train/test splits of the feature table by time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mandicast.config import NATIONAL, TEST_FRACTION, SeriesSpec


def chronological_split(
    features: DataFrame, test_fraction: float = TEST_FRACTION, spec: SeriesSpec = NATIONAL
) -> DataFrame:
    """Per series, the first ``floor(n * (1 - f))`` rows train, the rest test.

    Adds ``position`` (1-based, date order), ``n_series`` (the series' row
    count, null labels included) and ``split``. The product is taken in
    doubles, so n = 90 with f = 0.3 gives 62 train rows; a one-row series is
    all test.
    """
    ordered = Window.partitionBy(*spec.keys).orderBy(spec.date)
    whole = Window.partitionBy(*spec.keys)
    position = F.row_number().over(ordered).cast("long")
    n = F.count(F.lit(1)).over(whole).cast("long")
    cut = F.floor(n.cast("double") * F.lit(1.0 - float(test_fraction)))
    return (
        features.withColumn("position", position)
        .withColumn("n_series", n)
        .withColumn(
            "split",
            F.when(F.col("position") <= cut, F.lit("train")).otherwise(F.lit("test")),
        )
    )


def common_cutoff_split(
    features: DataFrame, cutoff: dt.date, spec: SeriesSpec = NATIONAL
) -> DataFrame:
    """One cut-off for all series: rows on or after ``cutoff`` are test."""
    return features.withColumn(
        "split",
        F.when(F.col(spec.date) >= F.lit(cutoff), F.lit("test")).otherwise(F.lit("train")),
    )


def split_summary(split: DataFrame, spec: SeriesSpec = NATIONAL) -> DataFrame:
    """Per split value: rows, distinct series, first and last date."""
    series = F.count_distinct(*[F.col(k) for k in spec.keys])
    return split.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        series.alias("n_series"),
        F.min(spec.date).alias("first_date"),
        F.max(spec.date).alias("last_date"),
    )


def test_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "test")


def train_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "train")
