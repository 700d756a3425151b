from pyspark.sql import functions as F

from helpers import D
from mandicast.operators import clean


def _reports(spark, rows):
    return spark.createDataFrame(rows, "commodity STRING, modal_price DOUBLE, arrival_date DATE")


def test_exact_median_odd_even_nulls_and_repeats(spark):
    rows = [("A", 1.0, None), ("A", 3.0, None), ("A", 2.0, None),
            ("B", 1.0, None), ("B", 4.0, None), ("B", 4.0, None), ("B", 10.0, None), ("B", None, None),
            ("C", None, None), (None, 5.0, None)]
    got = {r["commodity"]: (r["median_price"], r["n_prices"])
           for r in clean.series_median(_reports(spark, rows)).collect()}
    assert got == {"A": (2.0, 3), "B": (4.0, 4), "C": (None, 0)}


def test_band_keeps_bounds_and_null_rules(spark):
    # Median of A is 100: bounds are 10 and 1000.
    rows = [("A", 100.0, None)] * 5 + [("A", 10.0, None), ("A", 1000.0, None), ("A", 9.99, None),
                                        ("A", 1000.5, None), ("A", None, None), (None, 1.0, None)]
    kept = clean.filter_price_outliers(_reports(spark, rows))
    prices = sorted((r["modal_price"] is None, r["modal_price"] or 0) for r in kept.collect())
    assert len(prices) == 9
    assert (False, 9.99) not in prices and (False, 1000.5) not in prices


def test_zero_and_negative_medians(spark):
    zero = [("Z", 0.0, None)] * 3 + [("Z", 5.0, None)]
    neg = [("N", -5.0, None)] * 3
    kept = clean.filter_price_outliers(_reports(spark, zero + neg))
    got = sorted((r["commodity"], r["modal_price"]) for r in kept.collect())
    assert got == [("Z", 0.0)] * 3


def test_quarantine_and_filter_partition_the_input(spark):
    rows = [("A", 100.0, None)] * 5 + [("A", 1.0, None), ("A", 5000.0, None)]
    df = _reports(spark, rows)
    q = clean.outlier_quarantine(df.withColumn("batch_id", F.lit(1)))
    sides = sorted(r["side"] for r in q.collect())
    assert sides == ["high", "low"]
    assert clean.filter_price_outliers(df).count() + q.count() == df.count()


def test_cutoff_medians_ignore_later_reports(spark):
    rows = [("A", 100.0, D(2024, 1, 1))] * 3 + [("A", 5.0, D(2024, 6, 1))] * 10
    kept = clean.cutoff_filter_price_outliers(_reports(spark, rows), D(2024, 3, 15))
    assert kept.count() == 3


def test_allowlist_matches_exact_text(spark):
    reports = _reports(spark, [("Onion", 1.0, None), ("onion", 1.0, None), ("Onion ", 1.0, None),
                               (None, 1.0, None)])
    lists = spark.createDataFrame(
        [("default", "Onion"), ("default", "Onion"), ("default", None), ("empty", None)],
        "list_name STRING, commodity STRING",
    )
    kept = clean.filter_series_allowlist(reports, lists, "default")
    assert [r["commodity"] for r in kept.collect()] == ["Onion"]
    assert clean.filter_series_allowlist(reports, lists, "empty").count() == 0
    assert clean.filter_series_allowlist(reports, lists, None).count() == 4


def test_approx_median_is_a_real_price_near_the_middle(spark):
    rows = [("A", float(i), None) for i in range(1, 1002)]
    got = clean.approx_series_median(_reports(spark, rows)).first()
    assert abs(got["median_approx"] - 501.0) <= 0.01 * 1001 + 1
