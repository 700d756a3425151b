"""Typed readers and writers for the small and medium tables.

Columns are bound by name, never by position, and a missing column fails
before any job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mandicast.config import FEATURE_TABLE_COLUMNS

WATCHLIST_SCHEMA = T.StructType(
    [
        T.StructField("list_id", T.LongType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("commodity", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("forecast_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("commodity", T.StringType()),
        T.StructField("target_date", T.DateType()),
        T.StructField("predicted_price", T.DoubleType()),
        T.StructField("issued_at", T.TimestampType()),
    ]
)

_FEATURE_TYPES = {
    "n_markets_reporting": T.LongType(),
    "day_of_week": T.IntegerType(),
    "month": T.IntegerType(),
    "day_of_year": T.IntegerType(),
    "commodity_code": T.IntegerType(),
}

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("commodity", T.StringType()),
        T.StructField("arrival_date", T.DateType()),
    ]
    + [T.StructField(c, _FEATURE_TYPES.get(c, T.DoubleType())) for c in FEATURE_TABLE_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in ("naive_pred", "rf_pred", "gbt_pred")]
)

COMPARISON_SCHEMA = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("mape", T.DoubleType()),
    ]
)


def require_columns(df: DataFrame, columns, what: str) -> None:
    """Raise ValueError naming every required column the frame lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")


def _typed(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    require_columns(df, schema.fieldNames(), what)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_watchlists(spark: SparkSession, path: str) -> DataFrame:
    return _typed(spark.read.parquet(path), WATCHLIST_SCHEMA, "watchlists")


def read_forecasts(spark: SparkSession, path: str) -> DataFrame:
    """Published forecasts with NaN predictions turned into nulls."""
    df = _typed(spark.read.parquet(path), FORECAST_SCHEMA, "forecasts")
    return df.withColumn(
        "predicted_price", F.nanvl("predicted_price", F.lit(None).cast("double"))
    )


def write_predictions_csv(predictions: DataFrame, path: str) -> None:
    """Headed CSV, replacing whatever was at ``path``."""
    (
        predictions.select(PREDICTION_SCHEMA.fieldNames())
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_predictions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Predictions read back with their declared types.

    The file is read as text and cast by header name, so a file whose columns
    were reordered still binds correctly.
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(path)
    )
    return _typed(raw, PREDICTION_SCHEMA, "predictions")


def write_comparison_csv(comparison: DataFrame, path: str) -> None:
    """One row per model, so a single output file is safe."""
    (
        comparison.select(COMPARISON_SCHEMA.fieldNames())
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .csv(path)
    )


def read_comparison_csv(spark: SparkSession, path: str) -> DataFrame:
    raw = spark.read.option("header", True).option("escape", '"').csv(path)
    return _typed(raw, COMPARISON_SCHEMA, "comparison")
