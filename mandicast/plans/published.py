"""Jobs scoring published forecasts against actual national daily prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mandicast.operators import published
from mandicast.plans import inputs
from mandicast.plans import sql_common as sc
from mandicast.plans.sql_common import with_steps


def latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return published.latest_forecasts(inputs.forecasts(spark, data_dir))


def forecast_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current forecasts with the actual daily price of their target day."""
    return published.forecast_pairs(
        latest_forecasts(spark, data_dir), inputs.all_daily(spark, data_dir)
    )


def score_published_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return published.score_forecasts(forecast_pairs(spark, data_dir))


def forecast_errors_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return published.errors_by_series(forecast_pairs(spark, data_dir))


# Reference SQL: what the jobs above return, stated over the raw tables.

_LATEST = """
ranked_forecasts AS (
  SELECT run_id, model, commodity, target_date, forecast_id,
         CASE WHEN isnan(predicted_price) THEN NULL ELSE predicted_price END AS predicted_price, issued_at,
         row_number() OVER (PARTITION BY run_id, model, commodity, target_date
                            ORDER BY issued_at DESC, forecast_id DESC) AS rn,
         count(*) OVER (PARTITION BY run_id, model, commodity, target_date) AS n_versions
  FROM forecasts
),
latest AS (SELECT * EXCLUDE (rn) FROM ranked_forecasts WHERE rn = 1)"""

_PAIRS = """
pairs AS (
  SELECT l.*, d.modal_price AS actual FROM latest l
  LEFT JOIN daily d ON d.commodity = l.commodity AND d.arrival_date = l.target_date
)"""

LATEST_FORECASTS_SQL = with_steps([_LATEST], "SELECT * FROM latest")

PUBLISHED_SCORES_SQL = with_steps(
    sc.TO_DAILY + [_LATEST, _PAIRS],
    f""", scored AS (
  SELECT run_id, model, count(*) AS n_forecasts, {sc.errors('actual', 'predicted_price')} FROM pairs
  GROUP BY run_id, model
)
SELECT run_id, model, n_forecasts, n_pairs AS n_scored, mae, rmse, mape FROM scored""",
)

PUBLISHED_ERRORS_BY_SERIES_SQL = with_steps(
    sc.TO_DAILY + [_LATEST, _PAIRS],
    f""", scored AS (
  SELECT model, commodity, {sc.errors('actual', 'predicted_price')},
         avg(predicted_price - actual) AS bias
  FROM pairs WHERE actual IS NOT NULL AND predicted_price IS NOT NULL GROUP BY model, commodity
)
SELECT model, commodity, n_pairs AS n_scored, mae, rmse, mape, bias FROM scored""",
)
