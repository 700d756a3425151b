import math

import pytest
from pyspark.sql import functions as F

from helpers import D, raw_rows
from mandicast.sources.reports import ingest_reports


def test_dates_parse_padded_and_unpadded_and_bad_text_is_quarantined(spark):
    texts = ["05-01-2024", "5-1-2024", "29-02-2024", "29-02-2023", "31-02-2023", "2024-01-05",
             "", "   ", None, "5-1-24"]
    raw = raw_rows(spark, [{"arrival_date": t, "modal_price": 100.0} for t in texts])
    result = ingest_reports(raw, strict=False)
    kept = [r["arrival_date"] for r in result.reports.orderBy("market").collect()]
    assert kept == [D(2024, 1, 5), D(2024, 1, 5), D(2024, 2, 29), None, None, None]
    bad = sorted(r["arrival_text"] for r in result.quarantine.collect())
    assert bad == sorted(["29-02-2023", "31-02-2023", "2024-01-05", "5-1-24"])


def test_nan_prices_become_null_and_text_is_untouched(spark):
    raw = raw_rows(spark, [{"arrival_date": "1-1-2024", "modal_price": float("nan"),
                            "min_price": float("nan"), "max_price": 5.0, "market": " Lasalgaon  "}])
    row = ingest_reports(raw, strict=False).reports.first()
    assert row["modal_price"] is None and row["min_price"] is None and row["max_price"] == 5.0
    assert row["market"] == " Lasalgaon  "


def test_repeated_lines_are_all_kept(spark):
    raw = raw_rows(spark, [{"arrival_date": "1-1-2024", "market": "M", "modal_price": 1.0}] * 3)
    assert ingest_reports(raw, strict=False).reports.count() == 3


def test_strict_mode_fails_on_an_invalid_date(spark):
    raw = raw_rows(spark, [{"arrival_date": "31-02-2023"}])
    with pytest.raises(Exception):
        ingest_reports(raw, strict=True).reports.collect()


def test_missing_column_fails_before_running(spark):
    raw = raw_rows(spark, [{"arrival_date": "1-1-2024"}]).drop("modal_price")
    with pytest.raises(ValueError, match="modal_price"):
        ingest_reports(raw)


def test_ingest_job_writes_both_tables_and_counts(spark, small_dir, scratch):
    from mandicast.plans.cleaning import ingest_job

    counts = ingest_job(spark, small_dir, f"{scratch}/r", f"{scratch}/q", strict=False)
    assert counts["kept"] == spark.read.parquet(f"{scratch}/r").count()
    assert counts["quarantined"] == spark.read.parquet(f"{scratch}/q").count()
    raw = spark.read.parquet(f"{small_dir}/price_reports.parquet").count()
    assert counts["kept"] + counts["quarantined"] == raw
    assert not math.isnan(counts["kept"])
    assert spark.read.parquet(f"{scratch}/r").where(F.isnan("modal_price")).count() == 0


def test_csv_columns_bind_by_name_and_keep_their_text(spark, scratch):
    from mandicast.plans.cleaning import ingest_csv

    lines = [
        "modal_price,extra,commodity,market,state,district,variety,min_price,max_price,arrival_date",
        '12.5,x,"Onion, ""red""", Lasalgaon ,S,D,"two\nlines",NA,,5-1-2024',
        '"7",x,NA,null,S,D,"",1,2,31-02-2023',
        "nan,x,onion,M,S,D,V,1,2,",
    ]
    with open(f"{scratch}/reports.csv", "w") as f:
        f.write("\n".join(lines) + "\n")
    rows = ingest_csv(spark, f"{scratch}/reports.csv", f"{scratch}/r", f"{scratch}/q", strict=False).collect()
    assert sorted(rows, key=lambda r: r["commodity"]) == [
        ("S", "D", " Lasalgaon ", 'Onion, "red"', "two\nlines", None, None, 12.5, D(2024, 1, 5)),
        ("S", "D", "M", "onion", "V", 1.0, 2.0, None, None),
    ]
    bad = spark.read.parquet(f"{scratch}/q").first()
    assert bad["arrival_text"] == "31-02-2023" and bad["commodity"] is None and bad["variety"] is None
    with pytest.raises(Exception):
        ingest_csv(spark, f"{scratch}/reports.csv", f"{scratch}/r2", f"{scratch}/q2")
