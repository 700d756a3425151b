"""The training jobs on a small price table made up for the test, with small models."""

import datetime as dt
import logging

import pytest

from mandicast.config import BoostParams, ForestParams, ModelParams
from mandicast.operators import clean
from mandicast.plans import backtest, inputs, training
from mandicast.sources.reports import RAW_SCHEMA

PARAMS = ModelParams(forest=ForestParams(num_trees=3, max_depth=3), boost=BoostParams(max_iter=3, max_depth=2))
SERIES = {"Onion": 160, "Onion ": 150, '"Red" Gram': 140, "Seven": 7, "Five": 5}


def price(name, day):
    return 1000.0 + 100 * len(name) + 10 * (day % 7)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("prices"))
    lines = []
    for name, n_days in SERIES.items():
        for i in range(n_days):
            day = dt.date(2023, 12, 1) + dt.timedelta(days=i)
            p = price(name, i)
            received = dt.datetime.combine(day, dt.time(12))
            lines.append((1, received, "S", "D", "M", name, "V", p - 50, p + 50, p, day.strftime("%d-%m-%Y")))
    spark.createDataFrame(lines, RAW_SCHEMA).write.parquet(f"{root}/price_reports.parquet")
    members = [(1, "default", name, dt.datetime(2023, 1, 1)) for name in SERIES]
    members = spark.createDataFrame(members, "list_id long, list_name string, commodity string, added_at timestamp")
    members.write.parquet(f"{root}/watchlists.parquet")
    return root


def test_readers_share_a_run_until_reports_change(spark, data_dir):
    first = training.standard_run(spark, data_dir, params=PARAMS)
    assert training.standard_run(spark, data_dir, params=PARAMS) == first
    assert training.standard_run(spark, data_dir, params=PARAMS, only="forest") == first
    fresh = training.standard_run(spark, data_dir, params=PARAMS, fresh=True)
    assert fresh != first
    assert training.standard_run(spark, data_dir, params=PARAMS) == fresh
    more = spark.read.parquet(f"{data_dir}/price_reports.parquet").limit(1)
    more.write.mode("append").parquet(f"{data_dir}/price_reports.parquet")
    assert training.standard_run(spark, data_dir, params=PARAMS, only="boosted") not in (first, fresh)


def test_names_survive_written_predictions(spark, data_dir):
    paths = training.standard_run(spark, data_dir, params=PARAMS)
    names = {r[0] for r in training.read_predictions_csv(spark, paths.predictions).select("commodity").collect()}
    assert {"Onion", "Onion ", '"Red" Gram'} <= names


def test_next_report_follows_every_series_with_a_whole_history(spark, data_dir):
    rows = {r["commodity"]: r for r in training.next_report_forecast(spark, data_dir, params=PARAMS).collect()}
    assert set(rows) == set(SERIES) - {"Five"}
    for name, row in rows.items():
        assert row["last_date"] == dt.date(2023, 12, 1) + dt.timedelta(days=SERIES[name] - 1)
        assert row["naive_pred"] == pytest.approx(price(name, SERIES[name] - 1))
        assert row["rf_pred"] > 0 and row["gbt_pred"] > 0


def test_search_marks_the_lowest_error_once(spark, data_dir):
    grid = ((2, 3, 0.1), (2, 1, 0.1), (1, 1, 0.1))
    rows = training.parameter_search(spark, data_dir, grid).collect()
    assert {(r["max_depth"], r["n_rounds"], r["step_size"]) for r in rows} == set(grid)
    best = [r for r in rows if r["best"]]
    assert len(best) == 1 and best[0]["val_mae"] == min(r["val_mae"] for r in rows)


def test_report_logs_the_errors_by_model(spark, data_dir, caplog, monkeypatch):
    run = training.standard_run(spark, data_dir, params=PARAMS)
    monkeypatch.setattr(training, "standard_run", lambda *a, **k: run)
    with caplog.at_level(logging.INFO, "mandicast"):
        rows = training.forecast_report(spark, data_dir).count()
    assert rows == training.read_predictions_csv(spark, run.predictions).count()
    assert "Random Forest" in caplog.text


def test_training_tables_are_split_without_reading_the_reports_again(spark, data_dir):
    setups = [training._listed_setup(spark, data_dir, "default")().split, training.leak_free_setup(spark, data_dir).split,
              backtest.eligible_split(spark, data_dir), backtest.state_split(spark, data_dir)]
    assert [split.inputFiles() for split in setups] == [[]] * 4


def test_a_list_is_cleaned_with_the_medians_of_all_reports(spark, data_dir):
    cleaned = clean.filter_series_allowlist(inputs.cleaned_reports(spark, data_dir), inputs.watchlists(spark, data_dir))
    listed = inputs.listed_reports(spark, data_dir)
    assert listed.count() and not listed.exceptAll(cleaned).count() and not cleaned.exceptAll(listed).count()
