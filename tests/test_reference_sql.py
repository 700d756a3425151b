"""Each job against its reference SQL, run in DuckDB over the same tables."""

import pytest

from mandicast.plans import backtest, cleaning, feature_jobs, profile, published, series_jobs
from sql_compare import compare

CASES = [
    (cleaning.ingest_reports, cleaning.INGESTED_REPORTS_SQL),
    (cleaning.series_median, cleaning.SERIES_MEDIAN_SQL),
    (cleaning.attach_series_median, cleaning.ATTACHED_MEDIAN_SQL),
    (cleaning.filter_price_outliers, cleaning.KEPT_REPORTS_SQL),
    (cleaning.outlier_audit, cleaning.OUTLIER_COUNTS_SQL),
    (cleaning.outlier_audit_by_commodity, cleaning.OUTLIER_COUNTS_BY_COMMODITY_SQL),
    (cleaning.outlier_quarantine, cleaning.REJECTED_REPORTS_SQL),
    (cleaning.filter_series_allowlist, cleaning.LISTED_REPORTS_SQL),
    (cleaning.cutoff_median_outlier_filter, cleaning.CUTOFF_KEPT_REPORTS_SQL),
    (cleaning.repair_unit_mixups, cleaning.REPAIRED_REPORTS_SQL),
    (cleaning.report_validation_summary, cleaning.BATCH_QUALITY_SQL),
    (cleaning.parse_report_date, cleaning.DATE_TEXT_AUDIT_SQL),
    (cleaning.commodity_name_audit, cleaning.NAME_COLLISIONS_SQL),
    (cleaning.watchlist_resolution, cleaning.MEMBER_MATCHES_SQL),
    (cleaning.report_arrival_latency, cleaning.ARRIVAL_DELAY_SQL),
    (cleaning.sparsity_profile, cleaning.REPORT_COUNT_SPREAD_SQL),
    (cleaning.upsert_report_corrections, cleaning.CURRENT_REPORT_VERSIONS_SQL),
    (series_jobs.daily_series, series_jobs.DAILY_SERIES_SQL),
    (series_jobs.daily_series_listed, series_jobs.LISTED_DAILY_SERIES_SQL),
    (series_jobs.state_daily_series, series_jobs.STATE_DAILY_SERIES_SQL),
    (series_jobs.markets_reporting, series_jobs.MARKET_COUNTS_SQL),
    (series_jobs.forecastable_series, series_jobs.FORECASTABLE_SERIES_SQL),
    (series_jobs.coverage_ranking, series_jobs.LISTED_COVERAGE_RANKING_SQL),
    (series_jobs.regional_coverage, series_jobs.STATE_COVERAGE_SQL),
    (series_jobs.volatility_ranking, series_jobs.VOLATILITY_RANKING_SQL),
    (series_jobs.calendar_regularize, series_jobs.CALENDAR_GRID_SQL),
    (series_jobs.state_calendar_regularize, series_jobs.STATE_CALENDAR_GRID_SQL),
    (series_jobs.market_price_premium, series_jobs.MARKET_PREMIUM_SQL),
    (feature_jobs.calendar_features, feature_jobs.CALENDAR_PARTS_SQL),
    (feature_jobs.lag_features, feature_jobs.LAGGED_PRICES_SQL),
    (feature_jobs.rolling_mean, feature_jobs.ROLLING_MEANS_SQL),
    (feature_jobs.rolling_std, feature_jobs.ROLLING_SPREADS_SQL),
    (feature_jobs.momentum, feature_jobs.MOMENTUM_SQL),
    (feature_jobs.price_range, feature_jobs.SAME_DAY_RANGE_SQL),
    (feature_jobs.series_code, feature_jobs.SERIES_CODES_SQL),
    (feature_jobs.build_features, feature_jobs.FEATURE_TABLE_SQL),
    (feature_jobs.drop_warmup_rows, feature_jobs.WARMUP_LOSS_SQL),
    (feature_jobs.split_summary, feature_jobs.SPLIT_SIZES_SQL),
    (feature_jobs.common_cutoff_split, feature_jobs.CUTOFF_SPLIT_SQL),
    (feature_jobs.leak_free_features, feature_jobs.LEAK_FREE_FEATURE_TABLE_SQL),
    (feature_jobs.spike_labels, feature_jobs.NEXT_REPORT_JUMPS_SQL),
    (backtest.naive_backtest, backtest.NAIVE_BACKTEST_SQL),
    (backtest.naive_forecast, backtest.NAIVE_FORECASTS_SQL),
    (backtest.model_comparison, backtest.SIMPLE_FORECAST_ERRORS_SQL),
    (backtest.series_error_breakdown, backtest.NAIVE_ERRORS_BY_SERIES_SQL),
    (backtest.comparison_long, backtest.ERRORS_LONG_SQL),
    (backtest.skill_vs_baseline, backtest.SKILL_SQL),
    (backtest.top_series, backtest.TOP_SERIES_SQL),
    (backtest.top_series_rows, backtest.TOP_SERIES_ROWS_SQL),
    (backtest.forecast_vs_actual, backtest.FIRST_SERIES_FORECASTS_SQL),
    (backtest.per_state_naive_backtest, backtest.STATE_NAIVE_SQL),
    (backtest.eligible_naive_backtest, backtest.ELIGIBLE_NAIVE_SQL),
    (backtest.autoregressive_forecast, backtest.AUTOREGRESSION_SQL),
    (published.latest_forecasts, published.LATEST_FORECASTS_SQL),
    (published.score_published_forecasts, published.PUBLISHED_SCORES_SQL),
    (published.forecast_errors_by_series, published.PUBLISHED_ERRORS_BY_SERIES_SQL),
    (profile.profile_reports, profile.STAGE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, small_dir, job, sql):
    assert compare(job(spark, small_dir), sql, small_dir) == []


def test_feature_preview_order(spark, small_dir):
    problems = compare(
        feature_jobs.feature_preview(spark, small_dir), feature_jobs.FEATURE_PREVIEW_SQL, small_dir, ordered=True
    )
    assert problems == []
