"""How wrong a live forecast service would have been: back-tests on late data."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandicast.config import DEFAULT_LIST, ModelParams, SeriesSpec
from mandicast.operators import metrics, models
from mandicast.operators.features import leak_free_features
from mandicast.operators.replay import daily_versions, known_rows
from mandicast.plans.reporting import log_table
from mandicast.plans.training import FORECAST_LABELS, leak_free_reports, leak_free_run

# One series for each commodity and day on which it is forecast.
AS_KNOWN = SeriesSpec(keys=("commodity", "origin"))


def replay_live_forecasts(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST,
                          params: ModelParams | None = None) -> DataFrame:
    """Forecasts of the leak-free job's test rows from what was known at the time.

    The series of each test day ends with the last report received before that day
    began; the saved models forecast from it. ``known_date`` is the last date then
    known and ``naive_pred`` its price. A forecast without a whole history is null.
    Logs the errors of the three forecasts.
    """
    run = leak_free_run(spark, data_dir, list_name, params)
    tests = spark.read.parquet(run.split).where("split = 'test'").select("commodity", "arrival_date", "modal_price")
    origins = tests.select("commodity", F.col("arrival_date").alias("origin"))
    known = known_rows(daily_versions(leak_free_reports(spark, data_dir, list_name)), origins).checkpoint()
    last = known.groupBy("commodity", "origin").agg(
        F.max("arrival_date").alias("known_date"), F.max_by("modal_price", "arrival_date").alias("naive_pred")
    )
    codes = origins.join(F.broadcast(spark.read.parquet(run.codes)), "commodity")
    future = origins.withColumn("arrival_date", F.col("origin"))
    rows = leak_free_features(known.unionByName(future, allowMissingColumns=True), AS_KNOWN, codes)
    rows = rows.where("arrival_date = origin AND commodity_code IS NOT NULL").withColumn("usable", F.lit(True))
    for path, prediction in ((run.forest, "rf_pred"), (run.boosted, "gbt_pred")):
        rows = models.score(PipelineModel.load(path), rows, prediction)
    scored = rows.select("commodity", "arrival_date", "rf_pred", "gbt_pred")
    replayed = tests.join(last.withColumnRenamed("origin", "arrival_date"), ["commodity", "arrival_date"], "left")
    replayed = replayed.join(scored, ["commodity", "arrival_date"], "left")
    path = f"{run.root}/live-{uuid.uuid4().hex}"
    replayed.write.parquet(path)
    replayed = spark.read.parquet(path)
    log_table("Errors of live forecasts", metrics.model_comparison(replayed, FORECAST_LABELS))
    return replayed
