"""Jobs producing daily series and their coverage statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandicast.config import DEFAULT_LIST, MIN_DATES, PER_STATE
from mandicast.operators import changes, series, trailing
from mandicast.plans import inputs
from mandicast.plans import sql_common as sc
from mandicast.plans.sql_common import with_steps
from mandicast.session import job_output_dir


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """National daily series over every commodity."""
    return inputs.all_daily(spark, data_dir)


def daily_series_listed(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    return inputs.listed_daily(spark, data_dir, list_name)


def state_daily_series(spark: SparkSession, data_dir: str, count_markets: bool = True) -> DataFrame:
    return series.state_daily_series(inputs.cleaned_reports(spark, data_dir), count_markets)


def markets_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.markets_reporting(inputs.cleaned_reports(spark, data_dir))


def approx_markets_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.approx_markets_reporting(inputs.cleaned_reports(spark, data_dir))


def forecastable_series(spark: SparkSession, data_dir: str, min_dates: int = MIN_DATES) -> DataFrame:
    return series.forecastable_series(inputs.all_daily(spark, data_dir), min_dates)


def coverage_ranking(spark: SparkSession, data_dir: str, list_name: str | None = DEFAULT_LIST) -> DataFrame:
    """Listed series by date coverage; ``list_name=None`` ranks every commodity."""
    daily = inputs.all_daily(spark, data_dir) if list_name is None else inputs.listed_daily(spark, data_dir, list_name)
    return series.coverage_ranking(daily)


def regional_coverage(spark: SparkSession, data_dir: str, min_dates: int = MIN_DATES) -> DataFrame:
    return series.regional_coverage(inputs.cleaned_reports(spark, data_dir), min_dates)


def volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.volatility_ranking(inputs.all_daily(spark, data_dir))


def calendar_regularize(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.calendar_regularize(inputs.all_daily(spark, data_dir))


def state_calendar_regularize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar grid of every (commodity, state) series."""
    return series.calendar_regularize(state_daily_series(spark, data_dir), PER_STATE)


def market_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each market pays above or below the national daily price."""
    cleaned = inputs.cleaned_reports(spark, data_dir)
    return series.market_price_premium(cleaned, series.daily_series(cleaned))


def price_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the price level of each commodity shifted for good in a state, and how far."""
    return changes.price_segments(state_daily_series(spark, data_dir, count_markets=False), PER_STATE)


def trailing_price_medians(spark: SparkSession, data_dir: str, days: int = 365) -> DataFrame:
    """The typical price of each commodity in the ``days`` before each of its dates.

    Writes the sketches, which answer any other range without the reports.
    """
    reports = inputs.reports(spark, data_dir)
    path = job_output_dir(spark, data_dir, "price-sketches")
    trailing.price_sketches(reports).write.mode("overwrite").parquet(path)
    dates = reports.where("commodity IS NOT NULL AND arrival_date IS NOT NULL").select("commodity", "arrival_date").distinct()
    ranges = dates.withColumns({"first_date": F.date_sub("arrival_date", days), "last_date": F.date_sub("arrival_date", 1)})
    found = trailing.medians_over(ranges, spark.read.parquet(path))
    return found.select("commodity", "arrival_date", "median_approx", "n_prices")


# Reference SQL: what the jobs above return, stated over the raw tables.

DAILY_SERIES_SQL = with_steps(sc.TO_DAILY, "SELECT * FROM daily")

LISTED_DAILY_SERIES_SQL = with_steps(sc.TO_DAILY_LISTED, "SELECT * FROM daily_listed")

STATE_DAILY_SERIES_SQL = with_steps(
    sc.TO_CLEANED + [sc.daily_from("cleaned", "state_daily", "commodity, state")],
    "SELECT * FROM state_daily",
)

MARKET_COUNTS_SQL = with_steps(
    sc.TO_CLEANED,
    """SELECT commodity, arrival_date, count(DISTINCT market) AS n_markets, count(*) AS n_reports
FROM cleaned WHERE commodity IS NOT NULL AND arrival_date IS NOT NULL
GROUP BY commodity, arrival_date""",
)

FORECASTABLE_SERIES_SQL = with_steps(
    sc.TO_DAILY,
    """SELECT commodity, count(DISTINCT arrival_date) AS n_dates FROM daily
GROUP BY commodity HAVING count(DISTINCT arrival_date) >= 60""",
)

LISTED_COVERAGE_RANKING_SQL = with_steps(
    sc.TO_DAILY_LISTED,
    """, coverage AS (
  SELECT commodity, count(DISTINCT arrival_date) AS n_dates, min(arrival_date) AS first_date,
         max(arrival_date) AS last_date
  FROM daily_listed GROUP BY commodity
)
SELECT *, CAST(row_number() OVER (ORDER BY n_dates DESC, commodity) AS INTEGER) AS rank FROM coverage""",
)

STATE_COVERAGE_SQL = with_steps(
    sc.TO_CLEANED,
    """SELECT commodity, state, count(DISTINCT arrival_date) AS n_dates FROM cleaned
WHERE commodity IS NOT NULL AND state IS NOT NULL AND arrival_date IS NOT NULL
GROUP BY commodity, state HAVING count(DISTINCT arrival_date) >= 60""",
)

VOLATILITY_RANKING_SQL = with_steps(
    sc.TO_DAILY,
    """, changes AS (
  SELECT commodity, modal_price / NULLIF(lag(modal_price) OVER (PARTITION BY commodity ORDER BY arrival_date), 0) - 1
         AS change
  FROM daily
), spread AS (
  SELECT commodity, count(change) AS n_changes, stddev_samp(change) AS volatility
  FROM changes GROUP BY commodity HAVING count(change) >= 2
)
SELECT *, CAST(row_number() OVER (ORDER BY volatility DESC, commodity) AS INTEGER) AS rank FROM spread""",
)

def _calendar_grid(daily: str, keys: str) -> str:
    series = f"PARTITION BY {keys} ORDER BY arrival_date ROWS BETWEEN"
    before = f"({series} UNBOUNDED PRECEDING AND CURRENT ROW)"
    after = f"({series} CURRENT ROW AND UNBOUNDED FOLLOWING)"
    day = "CASE WHEN modal_price IS NOT NULL THEN arrival_date END"
    return f""", bounds AS (SELECT {keys}, min(arrival_date) AS lo, max(arrival_date) AS hi FROM {daily} GROUP BY {keys}),
grid AS (SELECT {keys}, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS arrival_date FROM bounds),
joined AS (
  SELECT {keys}, arrival_date, modal_price, coalesce(observed, false) AS observed
  FROM grid LEFT JOIN (SELECT *, true AS observed FROM {daily}) USING ({keys}, arrival_date)
),
edges AS (
  SELECT *, last_value({day} IGNORE NULLS) OVER {before} AS d0, last_value(modal_price IGNORE NULLS) OVER {before} AS y0,
         first_value({day} IGNORE NULLS) OVER {after} AS d1, first_value(modal_price IGNORE NULLS) OVER {after} AS y1
  FROM joined
)
SELECT {keys}, arrival_date,
  coalesce(modal_price, y0 + (y1 - y0) * (CAST(arrival_date - d0 AS DOUBLE) / NULLIF(CAST(d1 - d0 AS DOUBLE), 0)))
    AS modal_price,
  observed
FROM edges"""


CALENDAR_GRID_SQL = with_steps(sc.TO_DAILY, _calendar_grid("daily", "commodity"))

STATE_CALENDAR_GRID_SQL = with_steps(
    sc.TO_CLEANED + [sc.daily_from("cleaned", "state_daily", "commodity, state")],
    _calendar_grid("state_daily", "commodity, state"),
)

MARKET_PREMIUM_SQL = with_steps(
    sc.TO_DAILY,
    """SELECT c.commodity, c.state, c.district, c.market, avg(c.modal_price / d.modal_price) AS price_ratio,
       count(*) AS n_reports, count(DISTINCT c.arrival_date) AS n_dates
FROM cleaned c JOIN daily d ON c.commodity = d.commodity AND c.arrival_date = d.arrival_date
WHERE c.market IS NOT NULL AND c.modal_price IS NOT NULL AND d.modal_price > 0
GROUP BY c.commodity, c.state, c.district, c.market""",
)
