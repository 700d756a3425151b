"""Back-tests of simple forecasts and the reports built on them.

The naive forecast of a test row is its ``lag_1``: "same as the previous
report". The previous report may lie inside the test period itself, so this
is a one-step back-test. Two moving averages (``rolling_mean_3`` and
``rolling_mean_7``) are compared alongside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mandicast.config import (
    DAILY_COLUMNS,
    DEFAULT_LIST,
    MIN_DATES,
    NAIVE_LABEL,
    NATIONAL,
    PER_STATE,
    TEST_FRACTION,
    TOP_SERIES,
    SeriesSpec,
)
from mandicast.operators import metrics
from mandicast.operators.features import build_features, series_codes
from mandicast.operators.gaps import gap_aware_forecasts
from mandicast.operators.joins import join_small, sized_broadcast
from mandicast.operators.series import daily_series, keep_covered_series
from mandicast.operators.split import chronological_split, test_rows, train_rows
from mandicast.plans import inputs
from mandicast.plans import sql_common as sc
from mandicast.plans.reporting import log_table
from mandicast.plans.sql_common import with_steps
from mandicast.session import checkpoint_dir

# Forecasts SQL can reproduce: the naive forecast and two moving averages.
SIMPLE_FORECASTS = {
    NAIVE_LABEL: "lag_1",
    "Moving average (3)": "rolling_mean_3",
    "Moving average (7)": "rolling_mean_7",
}


def naive_summary(split: DataFrame, spec: SeriesSpec = NATIONAL) -> DataFrame:
    """One row: ``label, n_series, n_test, n_pairs, mae, rmse, mape`` of
    ``lag_1`` on the test rows (``n_test`` counts null labels too).

    Counts and errors come from one aggregate over the split, so the split's
    lineage is computed once: train rows carry null error terms, which the
    averages skip.
    """
    is_test = F.col("split") == "test"
    terms = split.select(
        *spec.keys,
        is_test.alias("_test"),
        F.when(is_test, F.col(spec.value)).alias("_actual"),
        F.when(is_test, F.col("lag_1")).alias("_naive"),
    )
    wide = terms.agg(
        F.count_distinct(*[F.col(k) for k in spec.keys]).alias("n_series"),
        F.count_if(F.col("_test")).alias("n_test"),
        *metrics.error_aggs("_actual", "_naive"),
    )
    return wide.select(F.lit(NAIVE_LABEL).alias("label"), "n_series", "n_test", "n_pairs", "mae",
                       "rmse", "mape")


def naive_backtest(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Naive back-test of the watch-list series: ``label, n_test, mae, rmse, mape``."""
    summary = naive_summary(inputs.listed_split(spark, data_dir, list_name, coded=False))
    return summary.select("label", "n_test", "mae", "rmse", "mape")


def naive_forecast(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Every test row with its actual price and ``naive_pred = lag_1``."""
    tests = test_rows(inputs.listed_split(spark, data_dir, list_name, coded=False))
    return tests.select(
        "commodity", "arrival_date", "modal_price", F.col("lag_1").alias("naive_pred")
    )


def model_comparison(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Pooled errors of the naive and moving-average forecasts on test rows."""
    tests = test_rows(inputs.listed_split(spark, data_dir, list_name, coded=False))
    return metrics.model_comparison(tests, SIMPLE_FORECASTS)


def series_error_breakdown(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Naive-forecast errors per commodity on its test rows."""
    naive = naive_forecast(spark, data_dir, list_name)
    errors = naive.groupBy("commodity").agg(
        F.count(F.lit(1)).alias("n_test"), *metrics.error_aggs("modal_price", "naive_pred")
    )
    return errors.select("commodity", "n_test", "mae", "rmse", "mape")


def comparison_long(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    return metrics.comparison_long(model_comparison(spark, data_dir, list_name))


def skill_vs_baseline(
    spark: SparkSession, data_dir: str, baseline: str = NAIVE_LABEL, list_name: str = DEFAULT_LIST
) -> DataFrame:
    return metrics.skill_vs_baseline(model_comparison(spark, data_dir, list_name), baseline)


def rank_series(tests: DataFrame, k: int = TOP_SERIES, key: str = "commodity") -> DataFrame:
    """The ``k`` series with most test rows (ties by name): ``key, n_test, rank``."""
    counts = tests.groupBy(key).agg(F.count(F.lit(1)).alias("n_test"))
    order = Window.orderBy(F.desc("n_test"), F.asc(key))
    return counts.withColumn("rank", F.row_number().over(order).cast("int")).where(
        F.col("rank") <= k
    )


def top_series(spark: SparkSession, data_dir: str, k: int = TOP_SERIES, list_name: str = DEFAULT_LIST) -> DataFrame:
    tests = test_rows(inputs.listed_split(spark, data_dir, list_name, coded=False))
    return rank_series(tests, k)


def top_series_rows(spark: SparkSession, data_dir: str, k: int = TOP_SERIES, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Naive-forecast test rows of the series :func:`top_series` picks."""
    naive = naive_forecast(spark, data_dir, list_name)
    chosen = rank_series(naive, k).select("commodity")
    return naive.join(sized_broadcast(chosen), "commodity", "left_semi")


def forecast_vs_actual(
    spark: SparkSession, data_dir: str, commodity: str | None = None, list_name: str = DEFAULT_LIST
) -> DataFrame:
    """Test rows of one series in date order with its simple forecasts.

    ``commodity`` defaults to the series ranked first by :func:`top_series`.
    """
    tests = test_rows(inputs.listed_split(spark, data_dir, list_name, coded=False))
    if commodity is None:
        chosen = rank_series(tests, 1).select("commodity")
        rows = tests.join(sized_broadcast(chosen), "commodity", "left_semi")
    else:
        rows = tests.where(F.col("commodity") == F.lit(commodity))
    order = Window.partitionBy("commodity").orderBy("arrival_date")
    return rows.select(
        "arrival_date",
        F.row_number().over(order).cast("long").alias("position"),
        "modal_price",
        F.col("lag_1").alias("naive_pred"),
        F.col("rolling_mean_3").alias("ma3_pred"),
        F.col("rolling_mean_7").alias("ma7_pred"),
    )


def _covered_split(daily: DataFrame, min_dates: int, test_fraction: float, spec: SeriesSpec, coded: bool) -> DataFrame:
    chosen = keep_covered_series(daily, min_dates, spec)
    if coded:
        # Both the codes and the features need these rows.
        checkpoint_dir(daily.sparkSession)
        chosen = chosen.checkpoint()
    return chronological_split(build_features(chosen, spec, coded=coded), test_fraction, spec)


def state_split(spark: SparkSession, data_dir: str, min_dates: int = MIN_DATES,
                test_fraction: float = TEST_FRACTION, coded: bool = True) -> DataFrame:
    """Split feature table of the (commodity, state) series with enough dates."""
    daily = daily_series(inputs.cleaned_reports(spark, data_dir), PER_STATE)
    return _covered_split(daily, min_dates, test_fraction, PER_STATE, coded)


def per_state_naive_backtest(spark: SparkSession, data_dir: str, min_dates: int = MIN_DATES) -> DataFrame:
    """Naive back-test over the state-level series: one pooled row."""
    summary = naive_summary(state_split(spark, data_dir, min_dates, coded=False), PER_STATE)
    return summary.select("n_series", "n_test", "mae", "rmse", "mape")


def eligible_split(spark: SparkSession, data_dir: str, min_dates: int = MIN_DATES,
                   test_fraction: float = TEST_FRACTION, coded: bool = True) -> DataFrame:
    """Split feature table of every commodity with at least ``min_dates`` dates."""
    return _covered_split(inputs.all_daily(spark, data_dir), min_dates, test_fraction, NATIONAL, coded)


def eligible_naive_backtest(spark: SparkSession, data_dir: str, min_dates: int = MIN_DATES) -> DataFrame:
    """Naive back-test over every forecastable commodity: one pooled row."""
    summary = naive_summary(eligible_split(spark, data_dir, min_dates, coded=False))
    return summary.select("n_series", "n_test", "mae", "rmse", "mape")


def autoregression_coefficients(split: DataFrame, spec: SeriesSpec = NATIONAL) -> DataFrame:
    """Per series, least squares ``d = a + b * x`` on its train rows, with
    ``d = y - lag_1`` and ``x = lag_1 - lag_2``.

    With fewer than two rows or a constant ``x``, ``b = 0`` and ``a`` is the
    mean of ``d`` (0 when there are no rows).
    """
    d = F.col(spec.value) - F.col("lag_1")
    x = F.col("lag_1") - F.col("lag_2")
    rows = train_rows(split).where(
        F.col(spec.value).isNotNull() & F.col("lag_1").isNotNull() & F.col("lag_2").isNotNull()
    ).select(*spec.keys, d.alias("d"), x.alias("x"))
    stats = rows.groupBy(*spec.keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("d").alias("mean_d"),
        F.avg("x").alias("mean_x"),
        F.covar_samp("x", "d").alias("cov"),
        F.var_samp("x").alias("var"),
    )
    fitted = (F.col("n") >= 2) & (F.col("var") > 0)
    b = F.when(fitted, F.col("cov") / F.col("var")).otherwise(F.lit(0.0))
    return stats.select(*spec.keys, b.alias("b"), "mean_d", "mean_x").select(
        *spec.keys,
        (F.col("mean_d") - F.col("b") * F.coalesce(F.col("mean_x"), F.lit(0.0))).alias("a"),
        "b",
    )


def autoregressive_forecast(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Per-series autoregression on price differences, scored on test rows."""
    split = inputs.listed_split(spark, data_dir, list_name, coded=False)
    coefs = autoregression_coefficients(split)
    tests = join_small(test_rows(split), coefs, ["commodity"], "left")
    a = F.coalesce(F.col("a"), F.lit(0.0))
    b = F.coalesce(F.col("b"), F.lit(0.0))
    pred = F.col("lag_1") + a + b * (F.col("lag_1") - F.col("lag_2"))
    return tests.select(
        "commodity",
        "arrival_date",
        "modal_price",
        F.when(F.col("lag_2").isNotNull(), pred).alias("ar_pred"),
        a.alias("a"),
        b.alias("b"),
    )


def gap_aware_forecast(spark: SparkSession, data_dir: str, min_dates: int = MIN_DATES) -> DataFrame:
    """State-level test rows forecast by a model that knows of days without reports,
    next to the naive forecast; logs the errors of both."""
    daily = daily_series(inputs.cleaned_reports(spark, data_dir), PER_STATE)
    daily = keep_covered_series(daily, min_dates, PER_STATE).select(*PER_STATE.keys, "arrival_date", *DAILY_COLUMNS)
    checkpoint_dir(spark)
    daily = daily.checkpoint()
    tests = test_rows(chronological_split(build_features(daily, PER_STATE, coded=False), TEST_FRACTION, PER_STATE))
    day = [*PER_STATE.keys, "arrival_date"]
    tests = tests.select(*day, F.col("lag_1").alias("naive_pred"), F.lit(True).alias("tested"))
    rows = daily.select(*day, "modal_price").join(tests, day, "left")
    rows = rows.withColumn("is_test", F.coalesce("tested", F.lit(False))).drop("tested")
    found = gap_aware_forecasts(rows).select(*day, "modal_price", "naive_pred", "gap_pred", "ratio").checkpoint()
    log_table("Errors by forecast", metrics.model_comparison(found, {NAIVE_LABEL: "naive_pred", "Gap-aware": "gap_pred"}))
    return found


# Reference SQL: what the jobs above return, stated over the raw tables.

_TESTS = """
tests AS (SELECT * FROM split WHERE split = 'test')"""

NAIVE_BACKTEST_SQL = with_steps(
    sc.TO_SPLIT + [_TESTS],
    f"SELECT 'Naive (lag-1)' AS label, count(*) AS n_test, "
    f"{sc.errors('modal_price', 'lag_1').replace('count(abs((modal_price - lag_1))) AS n_pairs, ', '')} FROM tests",
)

NAIVE_FORECASTS_SQL = with_steps(
    sc.TO_SPLIT + [_TESTS], "SELECT commodity, arrival_date, modal_price, lag_1 AS naive_pred FROM tests"
)

SIMPLE_FORECAST_ERRORS_SQL = with_steps(
    sc.TO_SPLIT + [_TESTS],
    f"""SELECT 'Naive (lag-1)' AS label, {sc.errors('modal_price', 'lag_1')} FROM tests
UNION ALL SELECT 'Moving average (3)', {sc.errors('modal_price', 'rolling_mean_3')} FROM tests
UNION ALL SELECT 'Moving average (7)', {sc.errors('modal_price', 'rolling_mean_7')} FROM tests""",
)

NAIVE_ERRORS_BY_SERIES_SQL = with_steps(
    sc.TO_SPLIT + [_TESTS],
    f""", per AS (SELECT commodity, count(*) AS n_test, {sc.errors('modal_price', 'lag_1')} FROM tests GROUP BY commodity)
SELECT commodity, n_test, mae, rmse, mape FROM per""",
)

_COMPARISON = f"""
comparison AS (
  SELECT 'Naive (lag-1)' AS label, {sc.errors('modal_price', 'lag_1')} FROM tests
  UNION ALL SELECT 'Moving average (3)', {sc.errors('modal_price', 'rolling_mean_3')} FROM tests
  UNION ALL SELECT 'Moving average (7)', {sc.errors('modal_price', 'rolling_mean_7')} FROM tests
)"""

ERRORS_LONG_SQL = with_steps(
    sc.TO_SPLIT + [_TESTS, _COMPARISON],
    """SELECT label, 'mae' AS metric, mae AS value FROM comparison
UNION ALL SELECT label, 'rmse', rmse FROM comparison""",
)

SKILL_SQL = with_steps(
    sc.TO_SPLIT + [_TESTS, _COMPARISON],
    """, base AS (SELECT mae AS bm, rmse AS br FROM comparison WHERE label = 'Naive (lag-1)')
SELECT label, 1 - mae / NULLIF(bm, 0) AS mae_reduction, 1 - rmse / NULLIF(br, 0) AS rmse_reduction
FROM comparison, base WHERE label <> 'Naive (lag-1)'""",
)

_TOP = """
top AS (
  SELECT * FROM (
    SELECT commodity, count(*) AS n_test,
           CAST(row_number() OVER (ORDER BY count(*) DESC, commodity) AS INTEGER) AS rank
    FROM tests GROUP BY commodity
  ) WHERE rank <= 4
)"""

TOP_SERIES_SQL = with_steps(sc.TO_SPLIT + [_TESTS, _TOP], "SELECT * FROM top")

TOP_SERIES_ROWS_SQL = with_steps(
    sc.TO_SPLIT + [_TESTS, _TOP],
    """SELECT commodity, arrival_date, modal_price, lag_1 AS naive_pred FROM tests
WHERE commodity IN (SELECT commodity FROM top)""",
)

FIRST_SERIES_FORECASTS_SQL = with_steps(
    sc.TO_SPLIT + [_TESTS, _TOP],
    """SELECT arrival_date, row_number() OVER (ORDER BY arrival_date) AS position, modal_price,
       lag_1 AS naive_pred, rolling_mean_3 AS ma3_pred, rolling_mean_7 AS ma7_pred
FROM tests WHERE commodity = (SELECT commodity FROM top WHERE rank = 1)""",
)

_POOLED_NAIVE = (
    "SELECT count(DISTINCT {keys}) AS n_series, count_if(split = 'test') AS n_test, "
    "avg(CASE WHEN split = 'test' THEN abs(modal_price - lag_1) END) AS mae, "
    "sqrt(avg(CASE WHEN split = 'test' THEN (modal_price - lag_1) * (modal_price - lag_1) END)) AS rmse, "
    "100 * avg(CASE WHEN split = 'test' AND abs(modal_price) >= 1 THEN abs(modal_price - lag_1) / abs(modal_price) END) "
    "AS mape FROM {split}"
)

ELIGIBLE_NAIVE_SQL = with_steps(
    sc.TO_DAILY
    + [
        """
eligible_daily AS (
  SELECT * FROM daily WHERE commodity IN
    (SELECT commodity FROM daily GROUP BY commodity HAVING count(DISTINCT arrival_date) >= 60)
)""",
        sc.featured_from("eligible_daily", "e_featured"),
        sc.features_from("e_featured", "e_features"),
        sc.split_from("e_features", "e_split"),
    ],
    _POOLED_NAIVE.format(keys="commodity", split="e_split"),
)

_STATE_KEYS = "commodity, state"

STATE_NAIVE_SQL = with_steps(
    sc.TO_CLEANED
    + [
        sc.daily_from("cleaned", "state_daily", _STATE_KEYS),
        """
pairs AS (
  SELECT commodity, state FROM cleaned
  WHERE commodity IS NOT NULL AND state IS NOT NULL AND arrival_date IS NOT NULL
  GROUP BY commodity, state HAVING count(DISTINCT arrival_date) >= 60
),
pair_daily AS (SELECT d.* FROM state_daily d JOIN pairs p USING (commodity, state))""",
        sc.featured_from("pair_daily", "s_featured", _STATE_KEYS),
        sc.features_from("s_featured", "s_features", _STATE_KEYS),
        sc.split_from("s_features", "s_split", _STATE_KEYS),
    ],
    _POOLED_NAIVE.format(keys="(commodity, state)", split="s_split"),
)

AUTOREGRESSION_SQL = with_steps(
    sc.TO_SPLIT + [_TESTS],
    """, fit_rows AS (
  SELECT commodity, modal_price - lag_1 AS d, lag_1 - lag_2 AS x FROM split
  WHERE split = 'train' AND modal_price IS NOT NULL AND lag_1 IS NOT NULL AND lag_2 IS NOT NULL
), stats AS (
  SELECT commodity, count(*) AS n, avg(d) AS md, avg(x) AS mx, covar_samp(x, d) AS cxd, var_samp(x) AS vx
  FROM fit_rows GROUP BY commodity
), coef AS (
  SELECT commodity, CASE WHEN n >= 2 AND vx > 0 THEN cxd / vx ELSE 0.0 END AS b, md, mx FROM stats
), ab AS (SELECT commodity, md - b * coalesce(mx, 0.0) AS a, b FROM coef)
SELECT t.commodity, t.arrival_date, t.modal_price,
       CASE WHEN t.lag_2 IS NOT NULL
            THEN t.lag_1 + coalesce(ab.a, 0.0) + coalesce(ab.b, 0.0) * (t.lag_1 - t.lag_2) END AS ar_pred,
       coalesce(ab.a, 0.0) AS a, coalesce(ab.b, 0.0) AS b
FROM tests t LEFT JOIN ab USING (commodity)""",
)


ARIMA_LABEL = "ARIMA (p,1,0)"


def arima_predictions(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Test rows with the one-step forecast of each series' ARIMA model,
    fitted on that series' train rows: ``commodity, arrival_date,
    modal_price, arima_pred, order``."""
    from mandicast.operators.arima import arima_coefficients, arima_prediction

    checkpoint_dir(spark)
    split = inputs.listed_split(spark, data_dir, list_name, coded=False).checkpoint()
    coefs = arima_coefficients(train_rows(split))
    tests = join_small(test_rows(split), coefs, ["commodity"], "left")
    return tests.select(
        "commodity",
        "arrival_date",
        "modal_price",
        "lag_1",
        arima_prediction().alias("arima_pred"),
        F.coalesce(F.col("order"), F.lit(0)).alias("order"),
    )


def arima_forecast(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Per-series ARIMA against the naive forecast and the pooled tree
    ensembles of the training job, on the same test rows: one row per label
    with ``n_pairs, mae, rmse, mape``."""
    from mandicast.plans.training import prediction_table

    arima = arima_predictions(spark, data_dir, list_name).select("commodity", "arrival_date", "arima_pred")
    trees = prediction_table(spark, data_dir, list_name)
    rows = trees.join(arima, ["commodity", "arrival_date"], "left")
    return metrics.model_comparison(
        rows,
        {NAIVE_LABEL: "naive_pred", ARIMA_LABEL: "arima_pred",
         "Random Forest": "rf_pred", "Gradient-boosted trees": "gbt_pred"},
    )
