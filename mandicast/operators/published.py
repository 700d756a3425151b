"""Published forecasts: resolve re-issues and score against actual prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandicast.config import MAPE_FLOOR
from mandicast.functions.errors import absolute_error, percentage_error, squared_error
from mandicast.operators.joins import join_small

FORECAST_KEY = ("run_id", "model", "commodity", "target_date")


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """One current forecast per (run_id, model, commodity, target_date).

    The latest ``issued_at`` wins, ties to the greater ``forecast_id``. The
    choice is a ``max`` over a struct ordered by those two fields, which
    combines partially on every partition, so a key re-issued many times
    never gathers its versions in one place.
    """
    latest = F.max(F.struct("issued_at", "forecast_id", "predicted_price"))
    return (
        forecasts.withColumn(
            "predicted_price", F.nanvl("predicted_price", F.lit(None).cast("double"))
        )
        .groupBy(*FORECAST_KEY)
        .agg(latest.alias("_v"), F.count(F.lit(1)).alias("n_versions"))
        .select(
            *FORECAST_KEY,
            F.col("_v.forecast_id").alias("forecast_id"),
            F.col("_v.predicted_price").alias("predicted_price"),
            F.col("_v.issued_at").alias("issued_at"),
            "n_versions",
        )
    )


def forecast_pairs(latest: DataFrame, daily: DataFrame) -> DataFrame:
    """Current forecasts with the actual daily price of their target day.

    ``actual`` is null when the day has no daily row. The daily table has one
    row per commodity and day, so it is joined as the small side after a
    size check.
    """
    actuals = daily.select(
        "commodity",
        F.col("arrival_date").alias("target_date"),
        F.col("modal_price").alias("actual"),
    )
    return join_small(latest, actuals, ["commodity", "target_date"], "left")


def _score_aggs(floor: float):
    y, p = F.col("actual"), F.col("predicted_price")
    return [
        F.count(absolute_error(y, p)).alias("n_scored"),
        F.avg(absolute_error(y, p)).alias("mae"),
        F.sqrt(F.avg(squared_error(y, p))).alias("rmse"),
        (F.avg(percentage_error(y, p, floor)) * F.lit(100.0)).alias("mape"),
    ]


def score_forecasts(pairs: DataFrame, floor: float = MAPE_FLOOR) -> DataFrame:
    """Per (run_id, model): kept forecasts, scored pairs, MAE, RMSE, MAPE."""
    return pairs.groupBy("run_id", "model").agg(
        F.count(F.lit(1)).alias("n_forecasts"), *_score_aggs(floor)
    ).select("run_id", "model", "n_forecasts", "n_scored", "mae", "rmse", "mape")


def errors_by_series(pairs: DataFrame, floor: float = MAPE_FLOOR) -> DataFrame:
    """Per (model, commodity) with at least one pair: errors and bias."""
    scored = pairs.where(F.col("actual").isNotNull() & F.col("predicted_price").isNotNull())
    return scored.groupBy("model", "commodity").agg(
        *_score_aggs(floor),
        F.avg(F.col("predicted_price") - F.col("actual")).alias("bias"),
    ).select("model", "commodity", "n_scored", "mae", "rmse", "mape", "bias")
