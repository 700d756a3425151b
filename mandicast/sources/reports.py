"""Price reports: read, validate and ingest.

Ingest turns the received report lines into the typed reports table:

* ``arrival_date`` text becomes a DATE (day-month-year, padded or not);
  null or blank text gives a null date and the row stays;
* any other text is invalid: in strict mode the job fails, otherwise the row
  is set aside in a quarantine table together with its raw text;
* NaN prices become nulls, so averages and comparisons skip them;
* every other value passes through untouched (no trimming, no case change).

Everything is one narrow projection per row, so ingest scales with the scan
and never shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mandicast.config import PRICE_COLUMNS, REPORT_COLUMNS
from mandicast.functions.dates import is_invalid_date, parse_report_date
from mandicast.sources.tables import require_columns

# Columns of a received report line, with the date still as text.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("state", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("commodity", T.StringType()),
        T.StructField("variety", T.StringType()),
        T.StructField("min_price", T.DoubleType()),
        T.StructField("max_price", T.DoubleType()),
        T.StructField("modal_price", T.DoubleType()),
        T.StructField("arrival_date", T.StringType()),
    ]
)

# Columns a headed CSV of observations must carry; batch metadata is optional.
CSV_REQUIRED = (
    "state",
    "district",
    "market",
    "commodity",
    "variety",
    "min_price",
    "max_price",
    "modal_price",
    "arrival_date",
)

# Texts that stand for a missing value in any CSV column.
NULL_TEXTS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def _typed_raw(df: DataFrame) -> DataFrame:
    return df.select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields]
    )


def read_price_reports(spark: SparkSession, path: str) -> DataFrame:
    """Raw report lines from Parquet, bound by column name."""
    df = spark.read.parquet(path)
    require_columns(df, REPORT_COLUMNS, "price_reports")
    return _typed_raw(df)


def read_reports_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw report lines from headed CSV.

    Every field is read as text and bound by header name; files of one folder
    must share their header. The texts of :data:`NULL_TEXTS` become null, and so
    do prices that are no number. Quoted fields may hold commas, line breaks and
    doubled quotes, so a file is read by one task: give large inputs as many
    files. ``batch_id`` and ``received_at`` are null when absent.
    """
    df = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("multiLine", True)
        .option("enforceSchema", False)
        .csv(path)
    )
    require_columns(df, CSV_REQUIRED, "report CSV")
    cols = []
    for f in RAW_SCHEMA.fields:
        if f.name in df.columns:
            src = F.when(~F.col(f.name).isin(*NULL_TEXTS), F.col(f.name))
            cols.append((src.try_cast(f.dataType) if f.name in PRICE_COLUMNS else src.cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(cols)


@dataclass(frozen=True)
class IngestResult:
    """The kept reports and the quarantined lines of one ingest."""

    reports: DataFrame
    quarantine: DataFrame


def _nan_to_null(name: str):
    return F.nanvl(F.col(name), F.lit(None).cast("double")).alias(name)


def ingest_reports(raw: DataFrame, strict: bool = True) -> IngestResult:
    """Parse dates, null out NaN prices and separate invalid-date lines.

    With ``strict`` an invalid date raises when the reports are computed;
    without it those lines go to ``quarantine`` (all raw columns plus
    ``arrival_text``) and leave ``reports``.
    """
    require_columns(raw, REPORT_COLUMNS, "price_reports")
    invalid = is_invalid_date(F.col("arrival_date"))
    parsed = parse_report_date(F.col("arrival_date"))
    if strict:
        arrival = F.when(
            invalid,
            F.raise_error(
                F.concat(F.lit("invalid arrival_date text: "), F.col("arrival_date"))
            ),
        ).otherwise(parsed)
    else:
        arrival = parsed
    prices = [_nan_to_null(c) for c in PRICE_COLUMNS]
    others = [c for c in REPORT_COLUMNS if c not in PRICE_COLUMNS and c != "arrival_date"]
    base = raw if strict else raw.where(~invalid)
    reports = base.select(
        *[F.col(c) for c in others],
        *prices,
        arrival.cast("date").alias("arrival_date"),
    ).select(*REPORT_COLUMNS)
    quarantine = raw.where(invalid).select(
        *[F.col(c) for c in REPORT_COLUMNS if c != "arrival_date"],
        F.col("arrival_date").alias("arrival_text"),
    )
    return IngestResult(reports=reports, quarantine=quarantine)


def write_ingest(result: IngestResult, reports_path: str, quarantine_path: str) -> dict:
    """Write both tables (replacing earlier output) and return their row counts.

    The counts come from observed metrics of the writes themselves, so the
    input is scanned once per table rather than once more for counting.
    """
    kept_obs = Observation("ingest_kept")
    bad_obs = Observation("ingest_quarantined")
    result.reports.observe(kept_obs, F.count(F.lit(1)).alias("n")).write.mode(
        "overwrite"
    ).parquet(reports_path)
    result.quarantine.observe(bad_obs, F.count(F.lit(1)).alias("n")).write.mode(
        "overwrite"
    ).parquet(quarantine_path)
    return {"kept": kept_obs.get["n"], "quarantined": bad_obs.get["n"]}


def load_reports(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read and ingest in one step; the quarantine is dropped."""
    return ingest_reports(read_price_reports(spark, path), strict=strict).reports
