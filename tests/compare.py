"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("feed_actions", "message_actions", "alert_rules")


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def diff(spark_cols, spark_rows, duck_cols, duck_rows, digits: int = 9) -> str | None:
    """None when equal as multisets (floats compared to ``digits`` places), else a report."""
    if list(spark_cols) != list(duck_cols):
        return f"columns differ: spark={spark_cols} duck={duck_cols}"
    a = Counter(tuple(_norm(v, digits) for v in r) for r in spark_rows)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in duck_rows)
    if a == b:
        return None
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return f"rows differ ({sum(a.values())} vs {sum(b.values())}); spark only: {only_a}; duck only: {only_b}"
