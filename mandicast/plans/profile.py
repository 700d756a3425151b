"""The profiling job: table sizes at each stage of preparation.

It reports how many rows survive ingest, cleaning, daily aggregation and
feature derivation and how many commodities are forecastable. The date coverage
of the listed series and a preview of the feature table go to the log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandicast.config import DEFAULT_LIST, MIN_DATES
from mandicast.operators.clean import filter_price_outliers, filter_series_allowlist, outlier_audit
from mandicast.operators.features import build_features
from mandicast.operators.series import coverage_ranking, daily_series, forecastable_series
from mandicast.plans import inputs
from mandicast.plans import sql_common as sc
from mandicast.plans.sql_common import with_steps
from mandicast.plans.feature_jobs import first_features
from mandicast.plans.reporting import log_table
from mandicast.session import checkpoint_dir


@dataclass(frozen=True)
class Profile:
    stages: DataFrame
    coverage: DataFrame
    preview: DataFrame


def _count(df: DataFrame, stage: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(stage).alias("stage"), "n")


def profile(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST,
            min_dates: int = MIN_DATES) -> Profile:
    """The reports are counted in one scan and folded to daily rows in another;
    everything else comes from those daily rows, which are checkpointed."""
    reports = inputs.reports(spark, data_dir)
    checkpoint_dir(spark)
    daily_all = daily_series(filter_price_outliers(reports)).checkpoint()
    # A series is listed or not as a whole, so the list can be applied here.
    listed = filter_series_allowlist(daily_all, inputs.watchlists(spark, data_dir), list_name)
    features = build_features(listed)
    sizes = [F.struct(F.lit(stage).alias("stage"), F.col(c).alias("n"))
             for stage, c in (("raw", "n_rows"), ("cleaned", "n_kept"))]
    stages = (
        outlier_audit(reports).select(F.inline(F.array(*sizes)))
        .unionByName(_count(daily_all, "daily_all"))
        .unionByName(_count(forecastable_series(daily_all, min_dates), "eligible_series"))
        .unionByName(_count(listed, "daily_listed"))
        .unionByName(_count(features, "features"))
    )
    return Profile(stages=stages, coverage=coverage_ranking(listed), preview=first_features(features))


def profile_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per preparation stage, ``stage, n``; logs the date coverage of
    the listed series and the first feature rows."""
    found = profile(spark, data_dir)
    log_table("Coverage of the listed series", found.coverage)
    log_table("First feature rows", found.preview)
    return found.stages


# Reference SQL: the stage counts, stated over the raw tables.

STAGE_COUNTS_SQL = with_steps(
    sc.TO_DAILY + [sc.LISTED, sc.DAILY_LISTED, sc.FEATURED, sc.FEATURES],
    """SELECT 'raw' AS stage, count(*) AS n FROM ingested
UNION ALL SELECT 'cleaned', count(*) FROM cleaned
UNION ALL SELECT 'daily_all', count(*) FROM daily
UNION ALL SELECT 'eligible_series', count(*) FROM
  (SELECT commodity FROM daily GROUP BY commodity HAVING count(DISTINCT arrival_date) >= 60)
UNION ALL SELECT 'daily_listed', count(*) FROM daily_listed
UNION ALL SELECT 'features', count(*) FROM features""",
)
