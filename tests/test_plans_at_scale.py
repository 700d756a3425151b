"""What tasks exchange and hold, which decides how jobs do on large tables."""

from helpers import D, raw_rows
from mandicast.operators.audits import latest_report_versions
from mandicast.operators.repair import repair_unit_mixups
from mandicast.operators.series import daily_series
from mandicast.plans import series_jobs
from mandicast.sources.reports import ingest_reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _reports(spark, prices=(100.0, 101.0, 1.0)):
    rows = [{"arrival_date": "1-1-2024", "modal_price": p} for p in prices]
    return ingest_reports(raw_rows(spark, rows), strict=False).reports


def test_versions_are_sorted_after_they_are_dealt_by_key(spark):
    plan = _plan(latest_report_versions(_reports(spark)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("partial_max") < plan.index("Exchange hashpartitioning")


def test_repair_exchanges_days_not_markets(spark):
    repaired = repair_unit_mixups(_reports(spark))
    exchanges = [line for line in _plan(repaired).splitlines() if "Exchange hashpartitioning" in line]
    assert not [line for line in exchanges if "market" in line]
    assert sorted(r["factor"] for r in repaired.collect()) == [1.0, 1.0, 100.0]


def test_days_have_the_same_prices_without_counting_markets(spark):
    reports = _reports(spark, (100.0, None, 103.0))
    counted, plain = daily_series(reports).first(), daily_series(reports, count_markets=False).first()
    assert "n_markets_reporting" not in plain
    assert plain["arrival_date"] == D(2024, 1, 1) and plain["modal_price"] == counted["modal_price"] == 101.5


def test_price_shifts_exchange_days_not_markets(spark, scratch):
    odd = [{"state": None}, {"commodity": None}, {"arrival_date": None}, {"modal_price": None}, {"state": ""}, {"market": None}]
    rows = [{"arrival_date": "1-1-2024", "modal_price": 100.0} | r for r in [{}, {}, *odd]]
    raw_rows(spark, rows).write.parquet(f"{scratch}/price_reports.parquet")
    found = series_jobs.price_change_points(spark, scratch)
    exchanges = [line for line in _plan(found).splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not [line for line in exchanges if "market" in line]
    assert sorted((r.commodity, r.state, r.n_dates, round(r.price_level, 6)) for r in found.collect()) == [
        ("Onion", "", 1, 100.0), ("Onion", "S", 1, 100.0)
    ]
