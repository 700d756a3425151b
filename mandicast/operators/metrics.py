"""Forecast error metrics, pooled over rows.

MAE, RMSE and MAPE are averages of per-row error terms, so a whole
comparison is one global aggregate with partial aggregation on every
partition: the rows are never unpivoted or shuffled, only the partial sums.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mandicast.config import MAPE_FLOOR, NAIVE_LABEL
from mandicast.functions.errors import absolute_error, percentage_error, squared_error


def _metric_aggs(actual: str, forecast: str, prefix: str, floor: float):
    y, p = F.col(actual), F.col(forecast)
    return [
        F.count(absolute_error(y, p)).alias(f"{prefix}n_pairs"),
        F.avg(absolute_error(y, p)).alias(f"{prefix}mae"),
        F.sqrt(F.avg(squared_error(y, p))).alias(f"{prefix}rmse"),
        (F.avg(percentage_error(y, p, floor)) * F.lit(100.0)).alias(f"{prefix}mape"),
    ]


def error_aggs(actual: str, forecast: str, floor: float = MAPE_FLOOR):
    """Aggregates ``n_pairs, mae, rmse, mape`` of one forecast column, for
    use in a caller's own ``agg`` next to other aggregates."""
    return _metric_aggs(actual, forecast, "", floor)


def model_comparison(
    rows: DataFrame,
    forecasts: Mapping[str, str],
    actual: str = "modal_price",
    floor: float = MAPE_FLOOR,
) -> DataFrame:
    """One row per forecast label: ``label, n_pairs, mae, rmse, mape``.

    ``forecasts`` maps a label to the column holding that forecast. Pairs
    with a null actual or forecast are skipped; MAPE only counts actuals of
    at least ``floor`` in magnitude and is null when none qualifies.
    """
    aggs = []
    for i, col in enumerate(forecasts.values()):
        aggs += _metric_aggs(actual, col, f"_{i}_", floor)
    wide = rows.agg(*aggs)
    entries = [
        F.struct(
            F.lit(label).alias("label"),
            F.col(f"_{i}_n_pairs").alias("n_pairs"),
            F.col(f"_{i}_mae").alias("mae"),
            F.col(f"_{i}_rmse").alias("rmse"),
            F.col(f"_{i}_mape").alias("mape"),
        )
        for i, label in enumerate(forecasts.keys())
    ]
    return wide.select(F.inline(F.array(*entries)))


def grouped_errors(
    rows: DataFrame,
    keys: Sequence[str],
    forecast: str,
    actual: str = "modal_price",
    floor: float = MAPE_FLOOR,
) -> DataFrame:
    """``mae, rmse, mape`` and ``n_pairs`` of one forecast per key group."""
    return rows.groupBy(*keys).agg(*_metric_aggs(actual, forecast, "", floor))


def comparison_long(comparison: DataFrame) -> DataFrame:
    """``label, metric, value`` with metric 'mae' and 'rmse'."""
    return comparison.select(
        "label",
        F.inline(
            F.array(
                F.struct(F.lit("mae").alias("metric"), F.col("mae").alias("value")),
                F.struct(F.lit("rmse").alias("metric"), F.col("rmse").alias("value")),
            )
        ),
    )


def skill_vs_baseline(comparison: DataFrame, baseline: str = NAIVE_LABEL) -> DataFrame:
    """Per other label: ``1 - error / baseline error`` for MAE and RMSE.

    The comparison holds one row per label, so the baseline is spread to the
    other rows with an unpartitioned window over that handful of rows.
    """
    everyone = Window.partitionBy()
    is_base = F.col("label") == F.lit(baseline)
    base_mae = F.max(F.when(is_base, F.col("mae"))).over(everyone)
    base_rmse = F.max(F.when(is_base, F.col("rmse"))).over(everyone)
    has_base = F.max(is_base.cast("int")).over(everyone)
    spread = comparison.select(
        "label",
        "mae",
        "rmse",
        base_mae.alias("_bm"),
        base_rmse.alias("_br"),
        has_base.alias("_has"),
    )

    def reduction(err: str, base: str):
        return F.lit(1.0) - F.try_divide(F.col(err), F.when(F.col(base) != 0, F.col(base)))

    return spread.where((F.col("_has") == 1) & ~is_base).select(
        "label",
        reduction("mae", "_bm").alias("mae_reduction"),
        reduction("rmse", "_br").alias("rmse_reduction"),
    )
