"""Jobs producing features, the design matrix and the time splits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandicast.config import DEFAULT_LIST, FEATURE_COLUMNS, SPLIT_CUTOFF, TEST_FRACTION
from mandicast.functions.calendar import calendar_columns
from mandicast.operators import features as feat
from mandicast.operators.split import common_cutoff_split as cutoff_split
from mandicast.operators.split import split_summary as summarize_split
from mandicast.plans import inputs
from mandicast.plans import sql_common as sc
from mandicast.plans.sql_common import with_steps
from mandicast.session import job_output_dir

KEY = ["commodity", "arrival_date"]


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = inputs.all_daily(spark, data_dir)
    return daily.select(*KEY, *[c.alias(n) for n, c in calendar_columns(F.col("arrival_date")).items()])


def lag_features(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    daily = inputs.listed_daily(spark, data_dir, list_name)
    return daily.select(*KEY, *[c.alias(n) for n, c in feat.lag_columns().items()])


def rolling_mean(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    daily = inputs.listed_daily(spark, data_dir, list_name)
    cols = feat.rolling_columns()
    return daily.select(*KEY, *[cols[f"rolling_mean_{k}"].alias(f"rolling_mean_{k}") for k in (3, 5, 7)])


def rolling_std(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    daily = inputs.listed_daily(spark, data_dir, list_name)
    cols = feat.rolling_columns()
    return daily.select(*KEY, *[cols[f"rolling_std_{k}"].alias(f"rolling_std_{k}") for k in (3, 5, 7)])


def momentum(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    daily = inputs.listed_daily(spark, data_dir, list_name)
    return daily.select(*KEY, feat.momentum_column().alias("pct_change_3"))


def price_range(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    daily = inputs.listed_daily(spark, data_dir, list_name)
    return daily.select(*KEY, feat.price_range_column().alias("price_range"))


def series_code(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    return feat.series_codes(inputs.listed_daily(spark, data_dir, list_name))


def build_features(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    return inputs.listed_features(spark, data_dir, list_name)


def write_features(spark: SparkSession, data_dir: str, path: str, list_name: str = DEFAULT_LIST) -> None:
    """Write the feature table as Parquet, replacing earlier output."""
    build_features(spark, data_dir, list_name).write.mode("overwrite").parquet(path)


def build_and_write_features(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Write the feature table under the job folder and return it as written."""
    path = f"{job_output_dir(spark, data_dir, 'features')}/{list_name}"
    write_features(spark, data_dir, path, list_name)
    return spark.read.parquet(path)


def drop_warmup_rows(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    return feat.warmup_counts(inputs.listed_daily(spark, data_dir, list_name))


def feature_preview(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST, n: int = 5) -> DataFrame:
    """The first ``n`` feature rows by commodity and date, inputs in model order."""
    return first_features(inputs.listed_features(spark, data_dir, list_name), n)


def first_features(features: DataFrame, n: int = 5) -> DataFrame:
    return features.select(*KEY, *FEATURE_COLUMNS, "modal_price").orderBy(*KEY).limit(n)


def feature_matrix(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    return feat.feature_matrix(inputs.listed_features(spark, data_dir, list_name))


def chronological_split(
    spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Per-series time split, persisted under the job folder so fitting
    reads a fixed table rather than recomputing the window plan."""
    path = f"{job_output_dir(spark, data_dir, 'split')}/{list_name}-{test_fraction}"
    split = inputs.listed_split(spark, data_dir, list_name, test_fraction)
    split.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*KEY, "position", "n_series", "split")


def split_summary(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    return summarize_split(inputs.listed_split(spark, data_dir, list_name))


def common_cutoff_split(
    spark: SparkSession, data_dir: str, cutoff: dt.date = SPLIT_CUTOFF, list_name: str = DEFAULT_LIST
) -> DataFrame:
    return cutoff_split(inputs.listed_features(spark, data_dir, list_name), cutoff).select(*KEY, "split")


def leak_free_features(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    return feat.leak_free_features(inputs.listed_daily(spark, data_dir, list_name))


def spike_labels(spark: SparkSession, data_dir: str, threshold: float = 0.1, list_name: str = DEFAULT_LIST) -> DataFrame:
    return feat.spike_labels(inputs.listed_daily(spark, data_dir, list_name), threshold)


# Reference SQL: what the jobs above return, stated over the raw tables.

CALENDAR_PARTS_SQL = with_steps(
    sc.TO_DAILY,
    """SELECT commodity, arrival_date, CAST(isodow(arrival_date) - 1 AS INTEGER) AS day_of_week,
       CAST(month(arrival_date) AS INTEGER) AS month, CAST(dayofyear(arrival_date) AS INTEGER) AS day_of_year
FROM daily""",
)

LAGGED_PRICES_SQL = with_steps(
    sc.TO_DAILY_LISTED + [sc.FEATURED],
    "SELECT commodity, arrival_date, lag_1, lag_2, lag_3, lag_5, lag_7 FROM featured",
)

ROLLING_MEANS_SQL = with_steps(
    sc.TO_DAILY_LISTED + [sc.FEATURED],
    "SELECT commodity, arrival_date, rolling_mean_3, rolling_mean_5, rolling_mean_7 FROM featured",
)

ROLLING_SPREADS_SQL = with_steps(
    sc.TO_DAILY_LISTED + [sc.FEATURED],
    "SELECT commodity, arrival_date, rolling_std_3, rolling_std_5, rolling_std_7 FROM featured",
)

MOMENTUM_SQL = with_steps(
    sc.TO_DAILY_LISTED + [sc.FEATURED], "SELECT commodity, arrival_date, pct_change_3 FROM featured"
)

SAME_DAY_RANGE_SQL = with_steps(
    sc.TO_DAILY_LISTED,
    "SELECT commodity, arrival_date, max_price - min_price AS price_range FROM daily_listed",
)

SERIES_CODES_SQL = with_steps(
    sc.TO_DAILY_LISTED + [sc.FEATURED], "SELECT commodity, commodity_code FROM featured_codes"
)

FEATURE_TABLE_SQL = with_steps(sc.TO_FEATURES, "SELECT * FROM features")

WARMUP_LOSS_SQL = with_steps(
    sc.TO_DAILY_LISTED + [sc.FEATURED],
    f"""SELECT commodity, count(*) AS n_daily, count_if({sc.HISTORY_PRESENT}) AS n_kept,
       count(*) - count_if({sc.HISTORY_PRESENT}) AS n_dropped
FROM featured GROUP BY commodity""",
)

FEATURE_PREVIEW_SQL = with_steps(
    sc.TO_FEATURES,
    f"""SELECT commodity, arrival_date, {sc.MODEL_INPUTS}, modal_price FROM features
ORDER BY commodity, arrival_date LIMIT 5""",
)

TIME_SPLIT_SQL = with_steps(
    sc.TO_SPLIT, "SELECT commodity, arrival_date, position, n_series, split FROM split"
)

SPLIT_SIZES_SQL = with_steps(
    sc.TO_SPLIT,
    """SELECT split, count(*) AS n_rows, count(DISTINCT commodity) AS n_series,
       min(arrival_date) AS first_date, max(arrival_date) AS last_date
FROM split GROUP BY split""",
)

CUTOFF_SPLIT_SQL = with_steps(
    sc.TO_FEATURES,
    """SELECT commodity, arrival_date,
       CASE WHEN arrival_date >= DATE '2024-03-13' THEN 'test' ELSE 'train' END AS split
FROM features""",
)

_LAGGED_SAME_DAY = """
lagged_same_day AS (
  SELECT *,
    lag(max_price - min_price) OVER (PARTITION BY commodity ORDER BY arrival_date) AS prev_range,
    lag(n_markets_reporting) OVER (PARTITION BY commodity ORDER BY arrival_date) AS prev_markets
  FROM featured
)"""

LEAK_FREE_FEATURE_TABLE_SQL = with_steps(
    sc.TO_DAILY_LISTED + [sc.FEATURED, _LAGGED_SAME_DAY],
    f"""SELECT commodity, arrival_date, modal_price, day_of_week, month, day_of_year, {sc.HISTORY},
       prev_range AS price_range, prev_markets AS n_markets_reporting, commodity_code
FROM lagged_same_day
WHERE {sc.HISTORY_PRESENT} AND prev_range IS NOT NULL AND prev_markets IS NOT NULL""",
)

NEXT_REPORT_JUMPS_SQL = with_steps(
    sc.TO_DAILY_LISTED + [sc.FEATURED],
    f""", labelled AS (
  SELECT *, lead(modal_price) OVER (PARTITION BY commodity ORDER BY arrival_date) AS next_price
  FROM featured
), kept AS (
  SELECT commodity, arrival_date, modal_price, next_price,
         next_price / NULLIF(modal_price, 0) - 1 AS next_change
  FROM labelled WHERE {sc.HISTORY_PRESENT}
)
SELECT *, next_change > 0.1 AS spike FROM kept""",
)
