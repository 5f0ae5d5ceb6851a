"""Helpers to compare a Spark job with reference SQL run by DuckDB over the same Parquet sources."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

from reclaim.sources.tables import SOURCE_TABLES


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", format(v.normalize(), "f") if v != 0 else "0")
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", str(v))
    if isinstance(v, float):
        return ("float", round(v, 6))
    if v is None:
        return ("null",)
    return ("str", v)


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def diff(spark_df, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets, else a short description of the differences."""
    cols = spark_df.columns
    ref = con.execute(sql)
    ref_cols = [d[0] for d in ref.description]
    ref_rows = ref.fetchall()
    if [c.lower() for c in ref_cols] != [c.lower() for c in cols]:
        return f"columns differ: spark {cols} vs reference {ref_cols}"
    a, b = multiset(spark_rows(spark_df)), multiset(ref_rows)
    if a == b:
        return None
    only_s, only_r = a - b, b - a
    return (f"spark rows {sum(a.values())}, reference rows {sum(b.values())}; "
            f"only in spark {sum(only_s.values())}: {list(only_s)[:limit]}; "
            f"only in reference {sum(only_r.values())}: {list(only_r)[:limit]}")
