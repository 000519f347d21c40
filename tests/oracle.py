"""Compare a Spark job's result with its reference SQL run by DuckDB over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ["drivers", "riders", "rides", "ride_routes", "ride_reviews", "weather", "demographics",
              "access_log", "posts", "duration_requests"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v))
                 for v in row)


def _close(a, b, rel=1e-7, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con, sql: str, rel: float = 1e-7) -> list[str]:
    """Differences between the Spark rows and the SQL rows (order-insensitive); empty if equal."""
    cols = spark_df.columns
    srows = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    res = con.execute(sql)
    dcols = [d[0] for d in res.description]
    drows = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in dcols]:
        problems.append(f"columns differ: {cols} vs {dcols}")
        return problems
    if len(srows) != len(drows):
        problems.append(f"row counts differ: spark {len(srows)} vs sql {len(drows)}")
    srows.sort(key=_key)
    drows.sort(key=_key)
    for a, b in zip(srows, drows):
        if not _close(a, b, rel):
            problems.append(f"row differs: spark {a} vs sql {b}")
            if len(problems) > 5:
                break
    return problems
