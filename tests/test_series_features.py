import math

from helpers import D, daily_rows
from mandicast.operators import features, series, split


def _reports(spark, rows):
    return spark.createDataFrame(
        rows,
        "commodity STRING, arrival_date DATE, market STRING, min_price DOUBLE, "
        "max_price DOUBLE, modal_price DOUBLE, state STRING",
    )


def test_daily_means_are_unweighted_and_markets_distinct(spark):
    d = D(2024, 1, 1)
    rows = [("A", d, "M1", 10.0, 20.0, 15.0, "S1"), ("A", d, "M1", 10.0, 20.0, 15.0, "S1"),
            ("A", d, "M2", None, 40.0, 30.0, "S2"), ("A", d, None, 1.0, 2.0, None, "S2"),
            ("A", None, "M3", 1.0, 1.0, 1.0, "S1"), (None, d, "M4", 1.0, 1.0, 1.0, "S1")]
    row = series.daily_series(_reports(spark, rows)).collect()
    assert len(row) == 1
    r = row[0]
    assert r["modal_price"] == 20.0
    assert math.isclose(r["min_price"], 7.0)
    assert math.isclose(r["max_price"], 20.5)
    assert r["n_markets_reporting"] == 2


def test_markets_count_zero_when_all_null(spark):
    d = D(2024, 1, 1)
    rows = [("A", d, None, 1.0, 1.0, 1.0, "S"), ("A", d, None, 1.0, 1.0, 1.0, "S")]
    r = series.markets_reporting(_reports(spark, rows)).first()
    assert (r["n_markets"], r["n_reports"]) == (0, 2)


def test_calendar_regularize_interpolates_in_days(spark):
    daily = spark.createDataFrame(
        [("A", D(2024, 1, 1), 10.0), ("A", D(2024, 1, 3), None), ("A", D(2024, 1, 5), 30.0)],
        "commodity STRING, arrival_date DATE, modal_price DOUBLE",
    )
    got = [(r["arrival_date"].day, r["modal_price"], r["observed"])
           for r in series.calendar_regularize(daily).orderBy("arrival_date").collect()]
    assert got == [(1, 10.0, True), (2, 15.0, False), (3, 20.0, True), (4, 25.0, False), (5, 30.0, True)]


def test_lags_and_rolling_count_rows_and_respect_nulls(spark):
    prices = [1.0, 2.0, 3.0, None, 5.0, 6.0, 7.0, 8.0, 9.0, 10.0, 11.0, 12.0]
    daily = daily_rows(spark, "A", prices, step_days=2)
    rows = features.add_features(daily).orderBy("arrival_date").collect()
    assert rows[1]["lag_1"] == 1.0 and rows[0]["lag_1"] is None
    assert rows[4]["lag_1"] is None and rows[4]["lag_2"] == 3.0
    assert rows[3]["rolling_mean_3"] == 2.0
    assert rows[4]["rolling_mean_3"] is None
    assert rows[7]["rolling_mean_3"] == 6.0 and math.isclose(rows[7]["rolling_std_3"], 1.0)
    assert rows[3]["pct_change_3"] is None
    assert math.isclose(rows[5]["pct_change_3"], 5.0 / 2.0 - 1)
    assert rows[0]["day_of_week"] == 0  # 2024-01-01 was a Monday.


def test_momentum_null_on_zero_denominator(spark):
    daily = daily_rows(spark, "A", [0.0, 1.0, 2.0, 3.0, 4.0, 5.0])
    rows = features.add_features(daily).orderBy("arrival_date").collect()
    assert rows[4]["pct_change_3"] is None
    assert math.isclose(rows[5]["pct_change_3"], 4.0 / 1.0 - 1)


def test_warmup_drops_first_seven_and_rows_after_a_null(spark):
    prices = [float(i) for i in range(1, 21)]
    prices[10] = None
    daily = daily_rows(spark, "A", prices)
    kept = features.build_features(daily)
    dates = [r["arrival_date"].day for r in kept.orderBy("arrival_date").collect()]
    # Rows 1-7 lack history; the null on day 11 removes days 12-18, not itself.
    assert dates == [8, 9, 10, 11, 19, 20]
    counts = features.warmup_counts(daily).first()
    assert (counts["n_daily"], counts["n_kept"], counts["n_dropped"]) == (20, 6, 14)


def test_series_codes_use_code_point_order(spark):
    daily = spark.createDataFrame(
        [("Wheat", D(2024, 1, 1)), ("Tomato", D(2024, 1, 1)), ("apple", D(2024, 1, 1)), ("Apple", D(2024, 1, 2))],
        "commodity STRING, arrival_date DATE",
    )
    got = {r["commodity"]: r["commodity_code"] for r in features.series_codes(daily).collect()}
    assert got == {"Apple": 0, "Tomato": 1, "Wheat": 2, "apple": 3}


def test_chronological_split_takes_floor_in_doubles(spark):
    a = daily_rows(spark, "A", [1.0] * 90)
    b = daily_rows(spark, "B", [1.0])
    s = split.chronological_split(a.unionByName(b), 0.3)
    counts = {(r["commodity"], r["split"]): r["count"] for r in s.groupBy("commodity", "split").count().collect()}
    assert counts == {("A", "train"): 62, ("A", "test"): 28, ("B", "test"): 1}


def test_spike_labels_use_next_daily_row(spark):
    prices = [100.0] * 8 + [100.0, 120.0, 0.0, 50.0]
    daily = daily_rows(spark, "A", prices)
    rows = features.spike_labels(daily, 0.1).orderBy("arrival_date").collect()
    got = [(r["modal_price"], r["next_price"], r["spike"]) for r in rows]
    assert got[0] == (100.0, 100.0, False)
    assert got[1] == (100.0, 120.0, True)
    assert got[3] == (0.0, 50.0, None)
    assert got[-1] == (50.0, None, None)


def test_market_sketches_are_close_and_count_empty_names(spark):
    from mandicast.operators.series import approx_markets_reporting

    # Made-up markets: one day with many, one with few, one without any.
    lines = spark.range(9000).selectExpr(
        "'Onion' AS commodity", "IF(id < 8990, DATE'2024-01-01', IF(id < 8997, DATE'2024-01-02', DATE'2024-01-03')) AS arrival_date",
        "CASE WHEN id = 8990 THEN '' WHEN id < 8997 THEN concat('M', id % 5000) END AS market")
    found = approx_markets_reporting(lines)
    many, few, none = (tuple(r)[2:] for r in found.orderBy("arrival_date").collect())
    assert abs(many[0] - 5000) <= 250 and many[1] == 8990
    assert few == (7, 7) and none == (0, 3)
    # Memory follows the markets of a day: no register is set aside before one reports.
    assert "ObjectHashAggregate" in found._jdf.queryExecution().executedPlan().toString()
