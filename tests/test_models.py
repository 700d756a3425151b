"""The training job on a planted weekly price pattern.

The series below are made up for the test: each price is a commodity level
times a day-of-week factor plus small noise, so the calendar inputs carry
most of the signal and the previous report does not.
"""

import datetime as dt
import math
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from mandicast.config import FEATURE_COLUMNS
from mandicast.operators import models
from mandicast.operators.features import build_features
from mandicast.operators.split import chronological_split
from mandicast.plans import training

WEEK = (1.0, 1.3, 0.8, 1.2, 0.7, 1.1, 0.9)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    rnd = random.Random(7)
    rows = []
    for name, level in (("Alpha", 1000.0), ("Beta", 2500.0), ("Gamma", 4000.0)):
        for i in range(220):
            day = dt.date(2023, 1, 2) + dt.timedelta(days=i)
            price = level * WEEK[day.weekday()] * (1 + rnd.uniform(-0.02, 0.02))
            rows.append((name, day, price, price * 0.9, price * 1.1, 3))
    daily = spark.createDataFrame(
        rows, "commodity STRING, arrival_date DATE, modal_price DOUBLE, min_price DOUBLE, "
              "max_price DOUBLE, n_markets_reporting BIGINT")
    split = chronological_split(build_features(daily))
    paths = training.RunPaths(str(tmp_path_factory.mktemp("run")))
    training.fit_and_write(spark, training.TrainingSetup(split), paths)
    return paths


def test_trees_beat_the_naive_forecast(spark, run):
    comparison = {r["label"]: r for r in training.read_comparison_csv(spark, run.comparison).collect()}
    naive = comparison["Naive (lag-1)"]["mae"]
    assert comparison["Random Forest"]["mae"] < naive
    assert comparison["Gradient-boosted trees"]["mae"] < naive
    for r in comparison.values():
        assert r["rmse"] >= r["mae"]


def test_predictions_are_finite_and_forest_within_train_labels(spark, run):
    preds = training.read_predictions_csv(spark, run.predictions)
    split = spark.read.parquet(run.split)
    lo, hi = split.where("split = 'train' AND usable").agg(F.min("modal_price"), F.max("modal_price")).first()
    for r in preds.where(F.col("rf_pred").isNotNull()).collect():
        assert math.isfinite(r["rf_pred"]) and math.isfinite(r["gbt_pred"])
        assert lo <= r["rf_pred"] <= hi


def test_importance_covers_all_inputs_and_gains_sum_to_one(spark, run):
    imp = spark.read.parquet(run.importance).collect()
    assert sorted(r["feature"] for r in imp) == sorted(FEATURE_COLUMNS)
    assert math.isclose(sum(r["gain"] for r in imp), 1.0, rel_tol=1e-9)
    assert all(r["gain"] >= 0 for r in imp)
    constant = {r["feature"]: r for r in imp}["n_markets_reporting"]
    assert constant["importance"] == 0 and constant["gain"] == 0.0


def test_reloaded_models_reproduce_predictions(spark, run):
    split = spark.read.parquet(run.split).where("split = 'test' AND usable")
    forest = PipelineModel.load(run.forest)
    again = models.score(forest, split, "rf_pred").select("commodity", "arrival_date", "rf_pred")
    written = training.read_predictions_csv(spark, run.predictions).select(
        "commodity", "arrival_date", F.col("rf_pred").alias("w"))
    joined = again.join(written, ["commodity", "arrival_date"]).collect()
    assert len(joined) == split.count()
    assert all(abs(r["rf_pred"] - r["w"]) < 1e-6 for r in joined)


def test_refitting_with_the_same_seed_gives_the_same_forest(spark, run):
    from mandicast.config import ForestParams

    split = spark.read.parquet(run.split)
    train = split.where("split = 'train' AND usable")
    tests = split.where("split = 'test' AND usable")
    a = models.forest_pipeline(ForestParams()).fit(train)
    b = models.forest_pipeline(ForestParams()).fit(train)
    pa = [r["rf_pred"] for r in models.score(a, tests, "rf_pred").orderBy("commodity", "arrival_date").collect()]
    pb = [r["rf_pred"] for r in models.score(b, tests, "rf_pred").orderBy("commodity", "arrival_date").collect()]
    assert pa == pb


def test_mismatched_code_table_is_refused(spark):
    saved = spark.createDataFrame([("A", 0), ("B", 1)], "commodity STRING, commodity_code INT")
    current = spark.createDataFrame([("A", 0), ("C", 1)], "commodity STRING, commodity_code INT")
    with pytest.raises(ValueError):
        training.check_codes(saved, current)
