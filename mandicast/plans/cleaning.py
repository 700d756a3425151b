"""Jobs over ingested reports: ingest, medians, outlier filters and audits.

Each ``(spark, data_dir)`` function reads the tables of one data folder and
returns the job's result table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandicast.config import CLEAN_CUTOFF, DEFAULT_LIST
from mandicast.operators import audits, clean, names, repair
from mandicast.plans import inputs
from mandicast.plans import sql_common as sc
from mandicast.plans.reporting import log, log_table
from mandicast.plans.sql_common import with_steps
from mandicast.session import job_output_dir
from mandicast.sources.reports import CSV_REQUIRED, IngestResult, read_reports_csv, write_ingest
from mandicast.sources.reports import ingest_reports as ingest


def ingest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed reports table (invalid-date lines set aside)."""
    return inputs.reports(spark, data_dir)


def ingest_job(
    spark: SparkSession,
    data_dir: str,
    reports_path: str,
    quarantine_path: str,
    strict: bool = True,
) -> dict:
    """Ingest the folder's price reports and write the reports and quarantine
    tables; returns the kept and quarantined row counts."""
    return _write_and_log(ingest(inputs.raw_reports(spark, data_dir), strict=strict), reports_path, quarantine_path)


def _write_and_log(result: IngestResult, reports_path: str, quarantine_path: str) -> dict:
    counts = write_ingest(result, reports_path, quarantine_path)
    log.info("ingest kept %(kept)d report lines and set %(quarantined)d aside", counts)
    return counts


def ingest_csv(
    spark: SparkSession, csv_path: str, reports_path: str, quarantine_path: str, strict: bool = True
) -> DataFrame:
    """Ingest headed CSV files; write the reports and quarantine tables and
    return the reports as written, in the columns that such files have."""
    _write_and_log(ingest(read_reports_csv(spark, csv_path), strict=strict), reports_path, quarantine_path)
    return spark.read.parquet(reports_path).select(*CSV_REQUIRED)


def repair_unit_mixups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports with prices in the wrong unit corrected; ``factor`` is 1 where none was.

    Writes the kept and repaired reports, and those that no factor repairs to a
    quarantine table, and logs how many there are of each outcome. Two writes
    need no sort by outcome, which would take all reports to memory or disk.
    """
    path = job_output_dir(spark, data_dir, "repaired-reports")
    repaired = repair.repair_unit_mixups(inputs.reports(spark, data_dir))
    repaired.where("outcome != 'quarantined'").write.mode("overwrite").parquet(f"{path}/reports")
    repaired.where("outcome = 'quarantined'").write.mode("overwrite").parquet(f"{path}/quarantine")
    written = spark.read.schema(repaired.schema).parquet(f"{path}/reports", f"{path}/quarantine")
    log_table("Reports by outcome", written.groupBy("outcome").count())
    return spark.read.schema(repaired.schema).parquet(f"{path}/reports").drop("outcome")


def unmatched_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported names most like the listed and forecast commodities that match no report."""
    listed = inputs.watchlists(spark, data_dir).select(F.col("commodity").alias("name"))
    forecast = inputs.forecasts(spark, data_dir).select(F.col("commodity").alias("name"))
    return names.suggest_names(listed.unionByName(forecast), inputs.reports(spark, data_dir))


def ingest_and_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest without failing on bad dates, write the reports and quarantine
    tables under the job folder and return the reports table as written."""
    root = job_output_dir(spark, data_dir, "ingest")
    ingest_job(spark, data_dir, f"{root}/reports", f"{root}/quarantine", strict=False)
    return spark.read.parquet(f"{root}/reports")


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines whose date text is invalid, with that text."""
    return ingest(inputs.raw_reports(spark, data_dir), strict=False).quarantine


def series_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.series_median(inputs.reports(spark, data_dir))


def approx_series_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.approx_series_median(inputs.reports(spark, data_dir))


def attach_series_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.attach_series_median(inputs.reports(spark, data_dir))


def filter_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.cleaned_reports(spark, data_dir)


def approx_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.approx_filter_price_outliers(inputs.reports(spark, data_dir))


def cutoff_median_outlier_filter(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CLEAN_CUTOFF
) -> DataFrame:
    return clean.cutoff_filter_price_outliers(inputs.reports(spark, data_dir), cutoff)


def outlier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.outlier_audit(inputs.reports(spark, data_dir))


def outlier_audit_by_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.outlier_audit_by_commodity(inputs.reports(spark, data_dir))


def outlier_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.outlier_quarantine(inputs.reports(spark, data_dir))


def filter_series_allowlist(
    spark: SparkSession, data_dir: str, list_name: str | None = DEFAULT_LIST
) -> DataFrame:
    return inputs.listed_reports(spark, data_dir, list_name)


def upsert_report_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per report key after merging resent reports."""
    return audits.latest_report_versions(inputs.reports(spark, data_dir))


def upsert_and_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the folder's ingested reports into a current-reports table
    under the job folder and return the merged table. A later call merges into
    what the earlier one left."""
    path = job_output_dir(spark, data_dir, "current-reports")
    audits.merge_report_versions(spark, inputs.reports(spark, data_dir), path)
    return audits.read_current_reports(spark, path)


def report_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.report_validation_summary(inputs.raw_reports(spark, data_dir))


def parse_report_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.date_text_audit(inputs.raw_reports(spark, data_dir))


def commodity_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.commodity_name_audit(inputs.raw_reports(spark, data_dir))


def watchlist_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.watchlist_resolution(
        inputs.watchlists(spark, data_dir), inputs.reports(spark, data_dir)
    )


def report_arrival_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.report_arrival_latency(inputs.reports(spark, data_dir))


def sparsity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.sparsity_profile(inputs.reports(spark, data_dir))


# Reference SQL: what the jobs above return, stated over the raw tables.

INGESTED_REPORTS_SQL = with_steps([sc.INGESTED], "SELECT * FROM ingested")

SERIES_MEDIAN_SQL = with_steps([sc.INGESTED, sc.MEDIANS], "SELECT * FROM medians")

ATTACHED_MEDIAN_SQL = with_steps(
    [sc.INGESTED, sc.MEDIANS, sc.FLAGGED], f"SELECT {sc.REPORT_COLUMNS}, median_price FROM flagged"
)

KEPT_REPORTS_SQL = with_steps(sc.TO_CLEANED, "SELECT * FROM cleaned")

OUTLIER_COUNTS_SQL = with_steps(
    [sc.INGESTED, sc.MEDIANS, sc.FLAGGED],
    """SELECT count(*) AS n_rows, count(side) AS n_dropped, count(*) - count(side) AS n_kept,
       CASE WHEN count(*) > 0 THEN count(side) / count(*) END AS dropped_share FROM flagged""",
)

OUTLIER_COUNTS_BY_COMMODITY_SQL = with_steps(
    [sc.INGESTED, sc.MEDIANS, sc.FLAGGED],
    """SELECT commodity, count(*) AS n_rows, count(*) FILTER (WHERE side = 'low') AS n_low,
       count(*) FILTER (WHERE side = 'high') AS n_high, count(side) / count(*) AS dropped_share
       FROM flagged WHERE commodity IS NOT NULL GROUP BY commodity""",
)

REJECTED_REPORTS_SQL = with_steps(
    [sc.INGESTED, sc.MEDIANS, sc.FLAGGED],
    f"""SELECT {sc.REPORT_COLUMNS}, median_price,
        CASE WHEN median_price <> 0 THEN modal_price / median_price END AS ratio, side
        FROM flagged WHERE side IS NOT NULL""",
)

LISTED_REPORTS_SQL = with_steps(sc.TO_CLEANED + [sc.LISTED], "SELECT * FROM listed")

CUTOFF_KEPT_REPORTS_SQL = with_steps(
    [
        sc.INGESTED,
        """
medians AS (
  SELECT commodity, median(modal_price) AS median_price FROM ingested
  WHERE commodity IS NOT NULL AND arrival_date IS NOT NULL AND arrival_date <= DATE '2024-03-15'
  GROUP BY commodity
)""",
        sc.FLAGGED,
        sc.CLEANED,
    ],
    "SELECT * FROM cleaned",
)

BATCH_QUALITY_SQL = f"""
SELECT batch_id, min(received_at) AS received_at, count(*) AS n_rows,
       count_if(({sc.DATE_STATUS}) = 'invalid') AS n_invalid_date,
       count_if(({sc.DATE_STATUS}) IN ('null', 'blank')) AS n_missing_date,
       count_if(modal_price IS NULL) AS n_missing_modal,
       count_if(coalesce(isnan(min_price) OR isnan(max_price) OR isnan(modal_price), false)) AS n_nan_price,
       count_if(commodity IS NULL) AS n_missing_commodity,
       count_if(coalesce(NOT isnan(min_price) AND NOT isnan(max_price) AND min_price > max_price, false))
         AS n_min_above_max
FROM price_reports GROUP BY batch_id"""

DATE_TEXT_AUDIT_SQL = f"""
SELECT arrival_date AS arrival_text, {sc.DATE_STATUS} AS status, {sc.PARSED_DATE} AS arrival_date,
       count(*) AS n_rows
FROM price_reports GROUP BY arrival_date"""

NAME_COLLISIONS_SQL = r"""
WITH texts AS (
  SELECT commodity, lower(regexp_replace(commodity, '^\s+|\s+$', '', 'g')) AS folded, count(*) AS n_rows
  FROM price_reports WHERE commodity IS NOT NULL GROUP BY commodity
),
shared AS (SELECT *, count(*) OVER (PARTITION BY folded) AS n_variants FROM texts)
SELECT commodity, folded, n_rows, n_variants FROM shared WHERE n_variants >= 2"""

MEMBER_MATCHES_SQL = with_steps(
    [sc.INGESTED],
    """SELECT w.list_id, w.list_name, w.commodity,
       count(i.commodity) AS n_reports, count(DISTINCT i.arrival_date) AS n_dates,
       count(i.commodity) > 0 AS matched
FROM (SELECT DISTINCT list_id, list_name, commodity FROM watchlists) w
LEFT JOIN ingested i ON i.commodity = w.commodity
GROUP BY w.list_id, w.list_name, w.commodity""",
)

ARRIVAL_DELAY_SQL = with_steps(
    [sc.INGESTED],
    """, delays AS (
  SELECT state, CAST(CAST(timezone('UTC', received_at) AS DATE) - arrival_date AS BIGINT) AS delay
  FROM ingested WHERE arrival_date IS NOT NULL
)
SELECT state, count(*) AS n_rows, count_if(delay > 7) AS n_late_7, count_if(delay > 30) AS n_late_30,
       count_if(delay < 0) AS n_early, CAST(max(delay) AS INTEGER) AS max_delay,
       count_if(delay > 7) / count(*) AS share_late_7
FROM delays GROUP BY state""",
).replace("\n, delays", ", delays", 1)

REPORT_COUNT_SPREAD_SQL = with_steps(
    [sc.INGESTED],
    """, sizes AS (SELECT state, market, commodity, count(*) AS size FROM ingested GROUP BY ALL)
SELECT count(*) AS n_groups, CAST(median(size) AS DOUBLE) AS median_reports,
       max(size) AS max_reports, count_if(size = 1) / count(*) AS share_single
FROM sizes""",
)

CURRENT_REPORT_VERSIONS_SQL = with_steps(
    [sc.INGESTED],
    """, ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY state, district, market, commodity, variety, arrival_date
    ORDER BY received_at DESC, batch_id DESC, modal_price DESC NULLS LAST,
             max_price DESC NULLS LAST, min_price DESC NULLS LAST) AS rn
  FROM ingested
)
SELECT state, district, market, commodity, variety, arrival_date, batch_id, received_at,
       min_price, max_price, modal_price
FROM ranked WHERE rn = 1""",
)

REPAIRED_REPORTS_SQL = with_steps(
    sc.TO_DAILY,
    """, priced AS (SELECT commodity, arrival_date AS day, modal_price AS national FROM daily WHERE modal_price > 0),
wanted AS (SELECT DISTINCT commodity, arrival_date FROM flagged WHERE side IS NOT NULL AND arrival_date IS NOT NULL),
nearest AS (
  SELECT w.commodity, w.arrival_date, arg_min(national, (abs(day - w.arrival_date), day)) AS national
  FROM wanted w JOIN priced p ON w.commodity = p.commodity GROUP BY ALL
),
factors AS (
  SELECT f.*, n.national,
         CASE WHEN side IS NULL THEN 1.0::DOUBLE
              ELSE list_filter([10.0, 100.0, 1000.0, 0.1, 0.01, 0.001]::DOUBLE[],
                               lambda x: f.modal_price * x BETWEEN national * 0.5 AND national * 2)[1] END AS factor
  FROM flagged f LEFT JOIN nearest n ON f.commodity = n.commodity AND f.arrival_date = n.arrival_date
)
SELECT batch_id, received_at, state, district, market, commodity, variety, min_price * factor AS min_price,
       max_price * factor AS max_price, modal_price * factor AS modal_price, arrival_date, factor
FROM factors WHERE factor IS NOT NULL""",
)
