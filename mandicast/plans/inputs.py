"""The source tables of a data folder and the shared preparation steps.

A data folder holds one Parquet table per name (``price_reports``,
``watchlists``, ``forecasts``). The steps here are the common prefix of most
jobs: ingest, clean, aggregate to daily series, derive features, split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mandicast.config import DEFAULT_LIST, NATIONAL, TEST_FRACTION, SeriesSpec
from mandicast.operators.clean import filter_price_outliers, filter_series_allowlist
from mandicast.operators.features import build_features
from mandicast.operators.series import daily_series
from mandicast.operators.split import chronological_split
from mandicast.sources.reports import ingest_reports, load_reports, read_price_reports
from mandicast.sources.tables import read_forecasts, read_watchlists


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_price_reports(spark, table_path(data_dir, "price_reports"))


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested reports; invalid-date lines are set aside, not fatal."""
    return load_reports(spark, table_path(data_dir, "price_reports"), strict=False)


def watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_watchlists(spark, table_path(data_dir, "watchlists"))


def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_forecasts(spark, table_path(data_dir, "forecasts"))


def cleaned_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_price_outliers(reports(spark, data_dir))


def uncleaned_listed_reports(
    spark: SparkSession, data_dir: str, list_name: str | None = DEFAULT_LIST
) -> DataFrame:
    """Ingested reports of one watch list; no date of another commodity is parsed."""
    raw = filter_series_allowlist(raw_reports(spark, data_dir), watchlists(spark, data_dir), list_name)
    return ingest_reports(raw, strict=False).reports


def listed_reports(
    spark: SparkSession, data_dir: str, list_name: str | None = DEFAULT_LIST
) -> DataFrame:
    """Cleaned reports of one watch list. A median only depends on its own commodity."""
    return filter_price_outliers(uncleaned_listed_reports(spark, data_dir, list_name))


def listed_daily(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    return daily_series(listed_reports(spark, data_dir, list_name))


def all_daily(spark: SparkSession, data_dir: str, count_markets: bool = True) -> DataFrame:
    return daily_series(cleaned_reports(spark, data_dir), count_markets=count_markets)


def listed_features(
    spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST, coded: bool = True
) -> DataFrame:
    return build_features(listed_daily(spark, data_dir, list_name), coded=coded)


def listed_split(
    spark: SparkSession,
    data_dir: str,
    list_name: str = DEFAULT_LIST,
    test_fraction: float = TEST_FRACTION,
    spec: SeriesSpec = NATIONAL,
    coded: bool = True,
) -> DataFrame:
    """Split feature table of one watch list; ``coded`` as in ``add_features``."""
    return chronological_split(listed_features(spark, data_dir, list_name, coded), test_fraction, spec)
