"""Order-insensitive comparison of a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "layoff_reports",
    "staff_profiles",
    "staff_pay",
    "departments",
    "pay_updates",
    "user_sessions",
    "pay_audit_log",
    "fiscal_status",
    "earlier_profiles",
    "staff_intake",
]


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, sql: str, root: str, limit: int = 5) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    s_names, s_rows = spark_rows(spark_df)
    d_names, d_rows = duckdb_rows(sql, root)
    if s_names != d_names:
        return f"columns differ: spark={s_names} duckdb={d_names}"
    a, b = normalize(s_rows), normalize(d_rows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return (
        f"rows differ: spark={sum(a.values())} duckdb={sum(b.values())}\n"
        f"  only in spark: {only_s}\n  only in duckdb: {only_d}"
    )
