"""Late reports, gaps between reports and prices in the wrong unit, on rows made up here."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import raw_rows
from mandicast.config import BoostParams, ForestParams, ModelParams
from mandicast.operators.gaps import RATIOS, filter_levels, gap_aware_forecasts
from mandicast.operators.repair import repair_unit_mixups
from mandicast.operators.replay import daily_versions, known_rows
from mandicast.operators.series import daily_series
from mandicast.plans import live
from mandicast.sources.reports import RAW_SCHEMA, ingest_reports

DAY = dt.timedelta(days=1)
PARAMS = ModelParams(forest=ForestParams(num_trees=3, max_depth=3), boost=BoostParams(max_iter=3, max_depth=2))


def late_reports(spark, n=400, seed=2):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        day = dt.datetime(2024, 1, 1) + DAY * rnd.randint(0, 40)
        delay = rnd.choice([0, 0, 1, 1, 2, 15, 60])
        received = day + DAY * delay + dt.timedelta(hours=rnd.choice([0, 7, 23]))
        rows.append({"commodity": rnd.choice(["Onion", "Wheat"]), "arrival_date": f"{day:%d-%m-%Y}", "received_at": received,
                     "market": rnd.choice(["A", "B", "C", None]), "modal_price": rnd.choice([None, 90.0, 100.0, 130.0]),
                     "min_price": 80.0, "max_price": rnd.choice([None, 150.0])})
    return ingest_reports(raw_rows(spark, rows)).reports


def test_known_rows_are_the_series_of_the_reports_received_by_then(spark):
    reports = late_reports(spark).cache()
    days = [dt.date(2024, 1, 2) + DAY * i for i in range(0, 60, 3)]
    origins = spark.createDataFrame([(c, d) for c in ("Onion", "Wheat", "Rice") for d in days], "commodity string, origin date")
    found = {}
    for r in known_rows(daily_versions(reports), origins, n_rows=4).collect():
        found.setdefault((r.commodity, r.origin), []).append(r)
    for day in days:
        then = reports.where((F.col("arrival_date") < F.lit(day)) & (F.col("received_at") < F.lit(day).cast("timestamp")))
        series = daily_series(then).orderBy("arrival_date").collect()
        for name in ("Onion", "Wheat", "Rice"):
            expected = [r for r in series if r.commodity == name][-4:]
            rows = sorted(found.get((name, day), []), key=lambda r: r.arrival_date)
            assert [r.arrival_date for r in rows] == [r.arrival_date for r in expected]
            for row, own in zip(rows, expected):
                for c in ("modal_price", "min_price", "max_price", "n_markets_reporting"):
                    assert row[c] == pytest.approx(own[c])


def test_late_report_changes_no_earlier_forecast(spark, tmp_path_factory):
    def replay(extra):
        root = str(tmp_path_factory.mktemp("prices"))
        lines = []
        for i in range(130):
            day = dt.datetime(2023, 12, 1) + DAY * i
            p = 1000.0 + 10 * (i % 7)
            lines.append((1, day + DAY * (i % 3), "S", "D", "M", "Onion", "V", p - 50, p + 50, p, f"{day:%d-%m-%Y}"))
        spark.createDataFrame(lines + extra, RAW_SCHEMA).write.parquet(f"{root}/price_reports.parquet")
        spark.createDataFrame([(1, "default", "Onion", dt.datetime(2023, 1, 1))],
                              "list_id long, list_name string, commodity string, added_at timestamp"
                              ).write.parquet(f"{root}/watchlists.parquet")
        return {r.arrival_date: r for r in live.replay_live_forecasts(spark, root, params=PARAMS).collect()}

    received = dt.datetime(2024, 3, 28, 5)
    late = (2, received, "S", "D", "New", "Onion", "V", 1400.0, 1600.0, 1500.0, "20-03-2024")
    before, after = replay([]), replay([late])
    assert set(before) == set(after) and min(before) == dt.date(2024, 3, 13)
    for day, row in before.items():
        same = [after[day][c] == row[c] for c in ("known_date", "naive_pred", "rf_pred", "gbt_pred")]
        assert all(same) or day > received.date()
        assert row.rf_pred is not None and row.known_date < day
    assert after[dt.date(2024, 3, 20)].modal_price != before[dt.date(2024, 3, 20)].modal_price


def test_filter_matches_the_joint_distribution():
    rng = np.random.default_rng(5)
    days = np.cumsum(rng.integers(1, 9, 25))
    prices = 100 + np.cumsum(rng.normal(0, 2, 25)) + rng.normal(0, 3, 25)
    chosen, levels = filter_levels(days, prices, 20)
    # Given the first price, the others are normal around it: their common noise and
    # the steps of the level since then.
    since = days[1:] - days[0]
    fits, covers = [], {}
    for ratio in RATIOS:
        cover = np.eye(24) + 1 + ratio * np.minimum.outer(since, since)
        covers[ratio] = cover
        part, rest = cover[:19, :19], prices[1:20] - prices[0]
        noise = rest @ np.linalg.solve(part, rest) / 19
        fits.append(19 * np.log(noise) + np.linalg.slogdet(part)[1])
    assert chosen == RATIOS[int(np.argmin(fits))]
    cover = covers[chosen]
    for i in range(1, 24):
        weights = np.linalg.solve(cover[:i, :i], cover[:i, i] )
        assert levels[i + 1] == pytest.approx(prices[0] + weights @ (prices[1 : i + 1] - prices[0]))


def test_gap_aware_rows(spark):
    rows = [("Onion", "S", dt.date(2024, 1, 1) + DAY * i, p, i > 3) for i, p in enumerate([None, 10.0, 12.0, 11.0, None, 14.0, 13.0])]
    rows += [("Flat", "S", dt.date(2024, 1, 1) + DAY * i, 5.0, i > 2) for i in range(5)]
    rows += [("New", "S", dt.date(2024, 1, 1), 5.0, True), ("Old", "S", dt.date(2024, 1, 1), 5.0, False)]
    daily = spark.createDataFrame(rows, "commodity string, state string, arrival_date date, modal_price double, is_test boolean")
    found = gap_aware_forecasts(daily).orderBy("commodity", "arrival_date").collect()
    assert [r.commodity for r in found] == ["Flat"] * 2 + ["New"] + ["Onion"] * 3
    assert [r.gap_pred for r in found[:3]] == [5.0, 5.0, None] and found[0].ratio == 2.0**-10
    doubled = gap_aware_forecasts(daily.withColumn("modal_price", F.col("modal_price") * 2))
    for row, twice in zip(found, doubled.orderBy("commodity", "arrival_date").collect()):
        assert twice.ratio == row.ratio
        assert twice.gap_pred == (None if row.gap_pred is None else pytest.approx(2 * row.gap_pred))


def test_wrong_units_are_repaired_and_extremes_are_not(spark):
    usual = [{"arrival_date": f"{d:02}-01-2024", "modal_price": 1000.0 + d} for d in (1, 2, 3, 4, 5, 9) for _ in range(4)]
    odd = [("02-01-2024", 10.0), ("07-01-2024", 101_000.0), ("03-01-2024", 1.0), ("01-01-2024", 40_000.0), (None, 10.0),
           ("09-01-2024", 5.0)]
    rows = usual + [{"arrival_date": day, "modal_price": p, "min_price": p / 2, "max_price": None} for day, p in odd]
    rows += [{"arrival_date": "01-01-2024", "modal_price": None}, {"arrival_date": "01-01-2024", "modal_price": 3.0, "commodity": None}]
    found = repair_unit_mixups(ingest_reports(raw_rows(spark, rows)).reports).collect()
    assert len(found) == len(rows)
    by_market = {r.market: r for r in found}
    results = [by_market[f"M{len(usual) + i}"] for i in range(len(odd) + 2)]
    assert [r.outcome for r in results] == ["repaired"] * 3 + ["quarantined"] * 2 + ["quarantined", "kept", "kept"]
    assert [r.factor for r in results] == [100.0, 0.01, 1000.0, None, None, None, 1.0, 1.0]
    assert (results[1].modal_price, results[1].min_price, results[1].max_price) == (1010.0, 505.0, None)
    assert results[3].modal_price == 40_000.0
