"""Small builders shared by the tests."""

import datetime as dt

from mandicast.sources.reports import RAW_SCHEMA

D = dt.date
T0 = dt.datetime(2024, 1, 1, 6, 0, 0)


def raw_rows(spark, rows):
    """Raw report lines from dicts; missing fields are null."""
    names = RAW_SCHEMA.fieldNames()
    full = []
    for i, r in enumerate(rows):
        base = {"batch_id": 1, "received_at": T0, "state": "S", "district": "D", "market": f"M{i}",
                "commodity": "Onion", "variety": "V"}
        base.update(r)
        full.append(tuple(base.get(n) for n in names))
    return spark.createDataFrame(full, RAW_SCHEMA)


def daily_rows(spark, commodity, prices, start=D(2024, 1, 1), step_days=1):
    """A daily series with one row per price, ``step_days`` apart."""
    rows = [
        (commodity, start + dt.timedelta(days=i * step_days), p, p, p, 1)
        for i, p in enumerate(prices)
    ]
    return spark.createDataFrame(
        rows,
        "commodity STRING, arrival_date DATE, modal_price DOUBLE, min_price DOUBLE, "
        "max_price DOUBLE, n_markets_reporting BIGINT",
    )
