"""Compare a job's result with its reference SQL run in DuckDB over the same folder."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("price_reports", "watchlists", "forecasts")


def duck_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 4)))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(spark_df, sql: str, data_dir: str, ordered: bool = False) -> list[str]:
    """Problems found, empty when the two results are equal as multisets
    (as sequences when ``ordered``) up to float tolerance."""
    problems = []
    cols, duck = duck_rows(sql, data_dir)
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: spark {spark_df.columns} sql {cols}")
        return problems
    ours = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    theirs = [tuple(_norm(v) for v in r) for r in duck]
    if len(ours) != len(theirs):
        problems.append(f"row counts differ: spark {len(ours)} sql {len(theirs)}")
        return problems
    if not ordered:
        ours.sort(key=_key)
        theirs.sort(key=_key)
    bad = 0
    for a, b in zip(ours, theirs):
        if not all(_close(x, y) for x, y in zip(a, b)):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs: spark {a} sql {b}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems
