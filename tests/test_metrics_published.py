import datetime as dt
import math

from helpers import D
from mandicast.operators import audits, metrics, published


def test_comparison_skips_null_pairs_and_floors_mape(spark):
    rows = spark.createDataFrame(
        [(100.0, 90.0, None), (0.5, 1.5, 0.5), (None, 3.0, 3.0), (200.0, None, 200.0)],
        "modal_price DOUBLE, f1 DOUBLE, f2 DOUBLE",
    )
    got = {r["label"]: r for r in metrics.model_comparison(rows, {"one": "f1", "two": "f2"}).collect()}
    assert got["one"]["n_pairs"] == 2
    assert math.isclose(got["one"]["mae"], 5.5)
    assert math.isclose(got["one"]["rmse"], math.sqrt((100 + 1) / 2))
    assert math.isclose(got["one"]["mape"], 10.0)
    assert got["two"]["mape"] == 0.0


def test_mape_null_when_no_actual_reaches_one(spark):
    rows = spark.createDataFrame([(0.5, 1.0)], "modal_price DOUBLE, f DOUBLE")
    assert metrics.model_comparison(rows, {"x": "f"}).first()["mape"] is None


def test_skill_against_published_figures(spark):
    comparison = spark.createDataFrame(
        [("Naive (lag-1)", 520.26, 779.43), ("Random Forest", 407.20, 592.40)],
        "label STRING, mae DOUBLE, rmse DOUBLE",
    )
    r = metrics.skill_vs_baseline(comparison).first()
    assert r["label"] == "Random Forest" and round(r["mae_reduction"], 3) == 0.217
    assert metrics.skill_vs_baseline(comparison, "absent").count() == 0


def test_latest_forecast_wins_by_time_then_id(spark):
    t = dt.datetime(2024, 5, 1)
    rows = [(1, 7, "Naive (lag-1)", "Onion", D(2024, 5, 2), 10.0, t),
            (2, 7, "Naive (lag-1)", "Onion", D(2024, 5, 2), float("nan"), t + dt.timedelta(hours=1)),
            (3, 7, "Naive (lag-1)", "Onion", D(2024, 5, 2), 30.0, t + dt.timedelta(hours=1)),
            (4, 7, "Naive (lag-1)", "Onion", D(2024, 5, 3), float("nan"), t)]
    df = spark.createDataFrame(
        rows, "forecast_id BIGINT, run_id BIGINT, model STRING, commodity STRING, target_date DATE, "
              "predicted_price DOUBLE, issued_at TIMESTAMP")
    got = {r["target_date"]: (r["forecast_id"], r["predicted_price"], r["n_versions"])
           for r in published.latest_forecasts(df).collect()}
    assert got == {D(2024, 5, 2): (3, 30.0, 3), D(2024, 5, 3): (4, None, 1)}


def test_report_versions_keep_latest_and_are_idempotent(spark, scratch):
    t = dt.datetime(2024, 1, 1)
    cols = ("batch_id BIGINT, received_at TIMESTAMP, state STRING, district STRING, market STRING, "
            "commodity STRING, variety STRING, min_price DOUBLE, max_price DOUBLE, modal_price DOUBLE, "
            "arrival_date DATE")
    first = spark.createDataFrame(
        [(1, t, "S", "D", "M", "Onion", None, 1.0, 3.0, 2.0, D(2024, 1, 1)),
         (1, t, "S", "D", "M", "Onion", None, 1.0, 3.0, 2.0, D(2024, 1, 1)),
         (1, t, "S", "D", "M", "Onion", "V", 1.0, 3.0, None, None)], cols)
    later = spark.createDataFrame(
        [(2, t + dt.timedelta(days=3), "S", "D", "M", "Onion", None, 1.0, 5.0, 4.0, D(2024, 1, 1))], cols)
    path = f"{scratch}/current"
    audits.merge_report_versions(spark, first, path, replace=True)
    audits.merge_report_versions(spark, later, path)
    audits.merge_report_versions(spark, later, path)
    got = sorted((r["variety"] or "", r["modal_price"]) for r in audits.read_current_reports(spark, path).collect())
    assert got == [("", 4.0), ("V", None)]
