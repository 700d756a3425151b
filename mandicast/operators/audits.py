"""Data-quality audits of received reports and watch lists.

Each audit is one grouping over the reports with only counts in the
aggregation buffer, so it scales with a single scan and shuffles one row per
group and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mandicast.config import REPORT_KEY
from mandicast.functions.dates import date_status, parse_report_date
from mandicast.operators.clean import exact_median
from mandicast.operators.joins import join_small


def report_validation_summary(raw: DataFrame) -> DataFrame:
    """Per upload batch: rows, bad and missing dates, missing and NaN prices."""
    status = date_status(F.col("arrival_date"))
    nan_any = F.isnan("min_price") | F.isnan("max_price") | F.isnan("modal_price")
    ordered = (
        F.col("min_price").isNotNull()
        & F.col("max_price").isNotNull()
        & ~F.isnan("min_price")
        & ~F.isnan("max_price")
        & (F.col("min_price") > F.col("max_price"))
    )
    return raw.groupBy("batch_id").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(status == "invalid").alias("n_invalid_date"),
        F.count_if(status.isin("null", "blank")).alias("n_missing_date"),
        F.count_if(F.col("modal_price").isNull()).alias("n_missing_modal"),
        F.count_if(F.coalesce(nan_any, F.lit(False))).alias("n_nan_price"),
        F.count_if(F.coalesce(F.col("commodity").isNull(), F.lit(False))).alias(
            "n_missing_commodity"
        ),
        F.count_if(F.coalesce(ordered, F.lit(False))).alias("n_min_above_max"),
    )


def date_text_audit(raw: DataFrame) -> DataFrame:
    """Per distinct date text: status, parsed date and row count."""
    texts = raw.groupBy(F.col("arrival_date").alias("arrival_text")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    text = F.col("arrival_text")
    return texts.select(
        "arrival_text",
        date_status(text).alias("status"),
        parse_report_date(text).alias("arrival_date"),
        "n_rows",
    )


def fold_name(name):
    """Outer white space removed and letters lower-cased."""
    return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))


def commodity_name_audit(raw: DataFrame) -> DataFrame:
    """Commodity texts that collide with another text once case and outer
    white space are ignored."""
    texts = (
        raw.where(F.col("commodity").isNotNull())
        .groupBy("commodity")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("folded", fold_name(F.col("commodity")))
    )
    variants = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    return (
        texts.withColumn("n_variants", variants)
        .where(F.col("n_variants") >= 2)
        .select("commodity", "folded", "n_rows", "n_variants")
    )


def watchlist_resolution(watchlists: DataFrame, reports: DataFrame) -> DataFrame:
    """Per distinct watch-list member: matching reports, their dates, matched."""
    members = watchlists.select("list_id", "list_name", "commodity").distinct()
    per_name = (
        reports.where(F.col("commodity").isNotNull())
        .groupBy("commodity")
        .agg(
            F.count(F.lit(1)).alias("n_reports"),
            F.count_distinct("arrival_date").alias("n_dates"),
        )
    )
    joined = join_small(members, per_name, "commodity", "left")
    return joined.select(
        "list_id",
        "list_name",
        "commodity",
        F.coalesce("n_reports", F.lit(0)).cast("long").alias("n_reports"),
        F.coalesce("n_dates", F.lit(0)).cast("long").alias("n_dates"),
        (F.coalesce("n_reports", F.lit(0)) > 0).alias("matched"),
    )


def utc_date(ts):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def report_arrival_latency(reports: DataFrame) -> DataFrame:
    """Per state: how many days after the report date lines are received."""
    dated = reports.where(F.col("arrival_date").isNotNull()).withColumn(
        "delay", F.datediff(utc_date(F.col("received_at")), F.col("arrival_date"))
    )
    d = F.col("delay")
    return dated.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(d > 7).alias("n_late_7"),
        F.count_if(d > 30).alias("n_late_30"),
        F.count_if(d < 0).alias("n_early"),
        F.max(d).cast("int").alias("max_delay"),
    ).withColumn(
        "share_late_7", F.try_divide(F.col("n_late_7").cast("double"), F.col("n_rows"))
    ).select("state", "n_rows", "n_late_7", "n_late_30", "n_early", "max_delay", "share_late_7")


def sparsity_profile(
    reports: DataFrame, keys=("state", "market", "commodity")
) -> DataFrame:
    """How many reports each exact market series has: groups, median, max,
    and the share of single-report groups.

    The exact median is taken over the histogram of group sizes, which has
    one row per distinct size, not one per group.
    """
    sizes = reports.groupBy(*keys).agg(F.count(F.lit(1)).alias("size"))
    histogram = sizes.groupBy("size").agg(F.count(F.lit(1)).alias("groups"))
    summary = histogram.agg(
        F.sum("groups").cast("long").alias("n_groups"),
        F.max("size").cast("long").alias("max_reports"),
        F.sum(F.when(F.col("size") == 1, F.col("groups"))).alias("_single"),
    )
    median = exact_median(histogram, "size", (), weight="groups", median_name="median_reports")
    joined = summary.withColumn("_k", F.lit(1)).join(
        median.select(F.col("median_reports").cast("double").alias("median_reports")).withColumn(
            "_k", F.lit(1)
        ),
        "_k",
        "left",
    )
    return joined.select(
        "n_groups",
        "median_reports",
        "max_reports",
        F.try_divide(F.coalesce("_single", F.lit(0)).cast("double"), F.col("n_groups")).alias(
            "share_single"
        ),
    )


def latest_report_versions(reports: DataFrame) -> DataFrame:
    """One current row per report key (nulls equal to nulls).

    The latest ``received_at`` wins, then the greater ``batch_id``, then the
    greater modal, max and min price with nulls lowest, so exact repeats
    collapse to one row. The choice is a ``max`` over an ordered struct, for
    which Spark sorts the rows. Few keys repeat, so they are dealt by key first:
    a task then sorts one shuffle partition instead of all it read.
    """
    version = F.struct("received_at", "batch_id", "modal_price", "max_price", "min_price")
    return reports.repartition(*REPORT_KEY).groupBy(*REPORT_KEY).agg(F.max(version).alias("_v")).select(
        *REPORT_KEY,
        "_v.batch_id",
        "_v.received_at",
        "_v.min_price",
        "_v.max_price",
        "_v.modal_price",
    )


def _table_exists(spark, path: str) -> bool:
    from pyspark.errors import AnalysisException

    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def merge_report_versions(spark, incoming: DataFrame, path: str, replace: bool = False) -> None:
    """Merge report lines into the current-reports table at ``path``.

    The table is partitioned by report month. A merge reads only the months
    the incoming lines touch (named in the scan's partition filter),
    keeps the latest version per key over old and new rows, and rewrites
    just those months with dynamic partition overwrite. Where there is a table,
    the merged rows are checkpointed first, so the months being replaced are no
    longer read while they are written. Merging the same lines twice changes nothing.
    ``replace`` starts the table afresh from ``incoming``.
    """
    month = F.trunc("arrival_date", "month")
    incoming = incoming.select(*[F.col(c) for c in incoming.columns])
    exists = _table_exists(spark, path)
    if replace or not exists:
        merged = latest_report_versions(incoming)
        mode_option = "static"
    else:
        months = [row[0] for row in incoming.select(month).distinct().collect()]
        own = F.col("report_month").isin([m for m in months if m])
        if None in months:
            own = own | F.col("report_month").isNull()
        current = spark.read.parquet(path).where(own).drop("report_month")
        merged = latest_report_versions(
            current.unionByName(incoming.select(*current.columns))
        )
        mode_option = "dynamic"
    merged = merged.withColumn("report_month", month)
    if exists:
        merged = merged.checkpoint()
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", mode_option)
        .partitionBy("report_month")
        .parquet(path)
    )


def read_current_reports(spark, path: str) -> DataFrame:
    """The current-reports table in key-then-value column order."""
    return spark.read.parquet(path).select(
        *REPORT_KEY, "batch_id", "received_at", "min_price", "max_price", "modal_price"
    )
