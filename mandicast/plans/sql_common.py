"""Shared SQL steps for the reference queries of the plan modules.

Each plan module states, as plain SQL over the tables ``price_reports``,
``watchlists`` and ``forecasts``, what some of its jobs return. The tests
run that SQL in DuckDB and compare it with the Spark job. These constants
are the common prefixes: ingest, cleaning, daily series, features, split.
Each is a ``WITH`` list entry; a query is ``WITH`` + the steps it needs +
its own ``SELECT``.
"""

# Report-date text that reads day-month-year, one or two digits for day and
# month and four for the year.
DATE_TEXT = r"regexp_full_match(arrival_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')"
PARSED_DATE = f"CASE WHEN {DATE_TEXT} THEN CAST(try_strptime(arrival_date, '%d-%m-%Y') AS DATE) END"
BLANK_TEXT = r"regexp_full_match(arrival_date, '\s*')"
DATE_STATUS = (
    f"CASE WHEN arrival_date IS NULL THEN 'null' WHEN {BLANK_TEXT} THEN 'blank' "
    f"WHEN ({PARSED_DATE}) IS NOT NULL THEN 'valid' ELSE 'invalid' END"
)

INGESTED = f"""
ingested AS (
  SELECT batch_id, received_at, state, district, market, commodity, variety,
         CASE WHEN isnan(min_price) THEN NULL ELSE min_price END AS min_price,
         CASE WHEN isnan(max_price) THEN NULL ELSE max_price END AS max_price,
         CASE WHEN isnan(modal_price) THEN NULL ELSE modal_price END AS modal_price,
         {PARSED_DATE} AS arrival_date
  FROM price_reports
  WHERE ({DATE_STATUS}) <> 'invalid'
)"""

MEDIANS = """
medians AS (
  SELECT commodity, median(modal_price) AS median_price, count(modal_price) AS n_prices
  FROM ingested WHERE commodity IS NOT NULL GROUP BY commodity
)"""

FLAGGED = """
flagged AS (
  SELECT i.*, m.median_price,
         CASE WHEN i.modal_price < m.median_price * 0.1 THEN 'low'
              WHEN i.modal_price > m.median_price * 10.0 THEN 'high' END AS side
  FROM ingested i LEFT JOIN medians m ON i.commodity = m.commodity
)"""

REPORT_COLUMNS = (
    "batch_id, received_at, state, district, market, commodity, variety, "
    "min_price, max_price, modal_price, arrival_date"
)

CLEANED = f"""
cleaned AS (SELECT {REPORT_COLUMNS} FROM flagged WHERE side IS NULL)"""

LISTED = """
listed AS (
  SELECT * FROM cleaned
  WHERE commodity IN (SELECT commodity FROM watchlists
                      WHERE list_name = 'default' AND commodity IS NOT NULL)
)"""


def daily_from(source: str, name: str, keys: str = "commodity") -> str:
    return f"""
{name} AS (
  SELECT {keys}, arrival_date,
         avg(modal_price) AS modal_price, avg(min_price) AS min_price, avg(max_price) AS max_price,
         count(DISTINCT market) AS n_markets_reporting
  FROM {source}
  WHERE {' AND '.join(f'{k} IS NOT NULL' for k in keys.split(', '))} AND arrival_date IS NOT NULL
  GROUP BY {keys}, arrival_date
)"""


DAILY = daily_from("cleaned", "daily")
DAILY_LISTED = daily_from("listed", "daily_listed")


def featured_from(source: str, name: str, keys: str = "commodity") -> str:
    """Every daily row with calendar, history, range and code features."""
    part = f"PARTITION BY {keys} ORDER BY arrival_date"
    frames = {k: f"({part} ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING)" for k in (3, 5, 7)}
    rolling = ",\n         ".join(
        f"CASE WHEN count(modal_price) OVER {frames[k]} = {k} THEN avg(modal_price) OVER {frames[k]} END AS rolling_mean_{k},\n"
        f"         CASE WHEN count(modal_price) OVER {frames[k]} = {k} THEN stddev_samp(modal_price) OVER {frames[k]} END AS rolling_std_{k}"
        for k in (3, 5, 7)
    )
    order_keys = keys
    return f"""
{name}_codes AS (
  SELECT {keys}, CAST(row_number() OVER (ORDER BY {order_keys}) - 1 AS INTEGER) AS commodity_code
  FROM (SELECT DISTINCT {keys} FROM {source})
),
{name} AS (
  SELECT d.*,
         CAST(isodow(d.arrival_date) - 1 AS INTEGER) AS day_of_week,
         CAST(month(d.arrival_date) AS INTEGER) AS month,
         CAST(dayofyear(d.arrival_date) AS INTEGER) AS day_of_year,
         lag(modal_price, 1) OVER ({part}) AS lag_1,
         lag(modal_price, 2) OVER ({part}) AS lag_2,
         lag(modal_price, 3) OVER ({part}) AS lag_3,
         lag(modal_price, 5) OVER ({part}) AS lag_5,
         lag(modal_price, 7) OVER ({part}) AS lag_7,
         {rolling},
         lag(modal_price, 1) OVER ({part}) / NULLIF(lag(modal_price, 4) OVER ({part}), 0) - 1 AS pct_change_3,
         max_price - min_price AS price_range,
         c.commodity_code
  FROM {source} d JOIN {name}_codes c USING ({keys})
)"""


HISTORY = (
    "lag_1, lag_2, lag_3, lag_5, lag_7, rolling_mean_3, rolling_std_3, rolling_mean_5, "
    "rolling_std_5, rolling_mean_7, rolling_std_7, pct_change_3"
)
HISTORY_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in HISTORY.split(", "))

FEATURE_TABLE_COLUMNS = (
    "modal_price, min_price, max_price, n_markets_reporting, day_of_week, month, day_of_year, "
    f"{HISTORY}, price_range, commodity_code"
)

MODEL_INPUTS = (
    "day_of_week, month, day_of_year, lag_1, lag_2, lag_3, lag_5, lag_7, rolling_mean_3, "
    "rolling_mean_5, rolling_mean_7, rolling_std_3, rolling_std_5, rolling_std_7, pct_change_3, "
    "price_range, n_markets_reporting, commodity_code"
)


def features_from(featured: str, name: str, keys: str = "commodity") -> str:
    return f"""
{name} AS (
  SELECT {keys}, arrival_date, {FEATURE_TABLE_COLUMNS}
  FROM {featured} WHERE {HISTORY_PRESENT}
)"""


def split_from(features: str, name: str, keys: str = "commodity", test_fraction: float = 0.2) -> str:
    return f"""
{name}_numbered AS (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY arrival_date) AS position,
         count(*) OVER (PARTITION BY {keys}) AS n_series
  FROM {features}
),
{name} AS (
  SELECT *, CASE WHEN position <= floor(n_series * CAST({1.0 - test_fraction!r} AS DOUBLE))
                 THEN 'train' ELSE 'test' END AS split
  FROM {name}_numbered
)"""


FEATURED = featured_from("daily_listed", "featured")
FEATURES = features_from("featured", "features")
SPLIT = split_from("features", "split")

# Steps up to each stage, in order.
TO_CLEANED = [INGESTED, MEDIANS, FLAGGED, CLEANED]
TO_DAILY = TO_CLEANED + [DAILY]
TO_DAILY_LISTED = TO_CLEANED + [LISTED, DAILY_LISTED]
TO_FEATURES = TO_DAILY_LISTED + [FEATURED, FEATURES]
TO_SPLIT = TO_FEATURES + [SPLIT]


def with_steps(steps, select: str) -> str:
    return "WITH " + ",".join(steps) + "\n" + select


def errors(actual: str, forecast: str) -> str:
    """n_pairs, mae, rmse and mape of one forecast column."""
    diff = f"({actual} - {forecast})"
    return (
        f"count(abs({diff})) AS n_pairs, avg(abs({diff})) AS mae, sqrt(avg({diff} * {diff})) AS rmse, "
        f"100 * avg(CASE WHEN abs({actual}) >= 1 THEN abs({diff}) / abs({actual}) END) AS mape"
    )
