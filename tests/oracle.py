"""Compare a Spark result with expected-result SQL run by DuckDB over the same feeds."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

FEEDS = ["visit_records", "billing_records", "pharmacy_counts", "health_reports", "address_changes"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal(1).scaleb(-6))
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time() else v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def rows_of_spark(df, columns) -> Counter:
    return Counter(tuple(_norm(r[c], 6) for c in columns) for r in df.select(*columns).collect())


def rows_of_sql(con, sql: str, columns) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i], 6) for i in idx) for row in rel.fetchall())


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(df, con, sql: str) -> None:
    """Same multiset of rows; floating values compare with a small tolerance."""
    columns = df.columns
    got = rows_of_spark(df, columns)
    want = rows_of_sql(con, sql, columns)
    missing = want - got
    extra = got - want
    if missing and extra and sum(missing.values()) == sum(extra.values()):
        left = sorted(missing.elements(), key=repr)
        right = sorted(extra.elements(), key=repr)
        if all(len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)) for a, b in zip(left, right)):
            return
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}"
    )
