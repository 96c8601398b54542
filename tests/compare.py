"""Run a reference statement in DuckDB and compare it with a Spark result as a multiset."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("offices", "employees", "customers", "products", "order_headers",
          "order_details", "payments", "order_changes", "remittances", "customer_terms")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, Decimal):
        return ("n", v.normalize() if v == v.to_integral_value() else v.normalize())
    if isinstance(v, int):
        return ("n", Decimal(v).normalize())
    if isinstance(v, float):
        return ("f", round(v, 6) if math.isfinite(v) else v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(item) for item in v)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, folder: str, sql: str) -> None:
    cols, expected = duck_rows(folder, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_df.columns], (cols, spark_df.columns)
    got = as_multiset(tuple(r) for r in spark_df.collect())
    want = as_multiset(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}")
