"""ARIMA order search on a made-up series with known dynamics."""

import datetime as dt
import random

from pyspark.sql import functions as F

from mandicast.operators.arima import arima_coefficients, arima_prediction
from mandicast.operators.features import add_features


def _series(spark, name, n, phi, drift, seed):
    rnd = random.Random(seed)
    y, d_prev, rows = 1000.0, 0.0, []
    for i in range(n):
        d = drift + phi * d_prev + rnd.gauss(0, 5)
        y += d
        d_prev = d
        rows.append((name, dt.date(2022, 1, 1) + dt.timedelta(days=i), y, y, y, 1))
    return rows


def test_recovers_ar1_in_differences_and_scores_one_step(spark):
    rows = _series(spark, "A", 600, 0.6, 1.0, 3) + _series(spark, "B", 3, 0.0, 0.0, 4)
    daily = spark.createDataFrame(
        rows, "commodity STRING, arrival_date DATE, modal_price DOUBLE, min_price DOUBLE, "
              "max_price DOUBLE, n_markets_reporting BIGINT")
    featured = add_features(daily)
    coefs = {r["commodity"]: r for r in arima_coefficients(featured).collect()}
    a = coefs["A"]
    assert a["order"] >= 1 and abs(a["phi1"] - 0.6) < 0.1
    assert "B" not in coefs  # too short to have lags 1-3 on any row
    scored = featured.join(arima_coefficients(featured), "commodity", "left").withColumn(
        "pred", arima_prediction())
    r = scored.where((F.col("commodity") == "A") & F.col("lag_3").isNotNull()).first()
    expected = r["lag_1"] + r["c"] + r["phi1"] * (r["lag_1"] - r["lag_2"]) + (
        r["phi2"] * (r["lag_2"] - r["lag_3"]) if r["order"] >= 2 else 0.0)
    assert abs(r["pred"] - expected) < 1e-9
    b = scored.where(F.col("commodity") == "B").orderBy("arrival_date").collect()
    assert b[1]["pred"] == b[1]["lag_1"]
