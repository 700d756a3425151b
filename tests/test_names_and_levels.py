"""Similar names, price shifts and trailing medians against brute force, on data made up here."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import daily_rows, raw_rows
from mandicast.operators.changes import best_segments, price_segments
from mandicast.operators.names import suggest_names
from mandicast.operators.trailing import medians_over, price_sketches
from mandicast.config import NATIONAL
from mandicast.sources.reports import ingest_reports


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_match_a_comparison_of_all_names(spark):
    rnd = random.Random(4)
    word = lambda: "".join(rnd.choice("aéB ") for _ in range(rnd.randint(0, 7)))
    texts = sorted({word() for _ in range(70)} | {"Onion", " ONION\t", "Красный лук", "x"})
    wanted = sorted({word() for _ in range(50)} | {"Onoin", "onion ", "КРАСНЫЙ лук", "nothing like it", "", "yz"})
    reports = spark.createDataFrame([(t,) for t in texts + texts[:9] + [None]], "commodity string")
    names = spark.createDataFrame([(n,) for n in wanted + wanted[:5] + [None, texts[0]]], "name string")
    expected = set()
    for name in set(wanted) - set(texts):
        near = [(t, edits(name.strip().lower(), t.strip().lower())) for t in texts]
        rows = {(name, t, d, 2 if t in texts[:9] else 1) for t, d in near if d <= 2}
        expected |= rows or {(name, None, None, 0)}
    found = [(r.name, r.suggestion, r.distance, r.n_reports) for r in suggest_names(names, reports).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_pruned_cuts_are_as_good_as_all_cuts():
    rng = np.random.default_rng(6)
    for n in (1, 2, 3, 30, 200):
        x = np.repeat(rng.normal(0, 3, n // 25 + 1), 25)[:n] + rng.normal(0, 0.2, n)
        assert best_segments(x) == best_segments(x, prune=False) == best_segments(x + 5)
    assert best_segments(np.full(50, 3.3)) == [0]


def test_planted_shifts_are_found(spark):
    rnd = random.Random(2)
    levels = [100.0] * 40 + [150.0] * 30 + [90.0] * 50
    prices = [p * (1 + rnd.uniform(-0.01, 0.01)) for p in levels]
    daily = daily_rows(spark, "Onion", [*prices, None, 0.0]).unionByName(daily_rows(spark, "One", [5.0]))
    rows = {(r.commodity, r.segment): r for r in price_segments(daily, NATIONAL).collect()}
    assert [rows["Onion", i].n_dates for i in (1, 2, 3)] == [40, 30, 50] and len(rows) == 4
    assert rows["Onion", 2].change == pytest.approx(0.5, abs=0.01) and rows["Onion", 1].change is None
    assert rows["Onion", 2].first_date == dt.date(2024, 2, 10)
    assert (rows["One", 1].price_level, rows["One", 1].change) == (pytest.approx(5.0), None)


def test_trailing_medians_stay_within_their_bound(spark):
    rnd = random.Random(3)
    rows = []
    for _ in range(6000):
        day = dt.date(2021, 1, 1) + dt.timedelta(days=rnd.randint(0, 900))
        price = rnd.choice([None, 100.0, 120.0, rnd.uniform(50, 500)])
        rows.append({"commodity": rnd.choice(["Onion", "Onion", "Rice"]), "arrival_date": f"{day:%d-%m-%Y}", "modal_price": price})
    reports = ingest_reports(raw_rows(spark, rows)).reports.cache()
    spans = [(1, 365), (1, 1), (3, 70), (1, 700)]
    asked = [(c, dt.date(2021, 1, 1) + dt.timedelta(days=d), a, b) for c in ("Onion", "Rice", "None") for d in range(0, 900, 45) for a, b in spans]
    asked = [(c, d - dt.timedelta(days=b), d - dt.timedelta(days=a)) for c, d, a, b in asked]
    ranges = spark.createDataFrame(asked, "commodity string, first_date date, last_date date")
    prices = {}
    for r in reports.where("modal_price IS NOT NULL").collect():
        prices.setdefault(r.commodity, []).append((r.arrival_date, r.modal_price))
    found = medians_over(ranges, price_sketches(reports)).collect()
    assert len(found) == len(asked)
    for r in found:
        held = sorted(p for d, p in prices.get(r.commodity, []) if r.first_date <= d <= r.last_date)
        assert r.n_prices == len(held)
        if held:
            ranks = np.searchsorted(held, r.median_approx) + 1, np.searchsorted(held, r.median_approx, "right")
            assert r.median_approx in held
            assert ranks[0] - 0.01 * len(held) - 1 <= len(held) / 2 <= ranks[1] + 0.01 * len(held) + 1
        else:
            assert r.median_approx is None
