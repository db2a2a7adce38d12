"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("treatment_records", "record_revisions", "treatment_discharges")


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base_dir, t)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if hasattr(v, "timestamp"):
        return round(v.timestamp() * 1_000_000)
    return v


def same_result(spark_df, base_dir: str, sql: str) -> tuple[bool, str]:
    """Order-insensitive comparison; doubles compared to nine significant digits."""
    cols, rows = duckdb_rows(base_dir, sql)
    if sorted(cols) != sorted(spark_df.columns):
        return False, f"columns differ: {spark_df.columns} vs {cols}"
    idx = [cols.index(c) for c in spark_df.columns]
    want = Counter(tuple(_norm(r[i]) for i in idx) for r in rows)
    got = Counter(tuple(_norm(v) for v in r) for r in spark_df.collect())
    if want == got:
        return True, ""
    missing = list((want - got).elements())[:3]
    extra = list((got - want).elements())[:3]
    return False, f"{sum(got.values())} vs {sum(want.values())} rows; missing {missing}; extra {extra}"
