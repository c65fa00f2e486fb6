"""Helpers to compare a Spark result with rows from a reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLE_NAMES = (
    "item_master", "bom", "item_facility", "routing", "work_orders", "inventory", "work_centers",
    "bulk_codes", "fg_plan", "schedule_bulk", "schedule_sku", "unpacked_backlog", "order_extrusion", "order_packing",
)


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, f"{float(v):.3e}"))
        else:
            out.append((2, str(v)))
    return out


def close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def diff_rows(spark_rows: list[tuple], ref_rows: list[tuple], rel=1e-6, abs_=1e-6, limit: int = 5) -> list[str]:
    """Differences between two multisets of rows (floats compared with a tolerance)."""
    a = sorted([tuple(_canon(v) for v in r) for r in spark_rows], key=_sort_key)
    b = sorted([tuple(_canon(v) for v in r) for r in ref_rows], key=_sort_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != reference {len(b)}")
    unmatched_a = []
    j = 0
    pool = list(b)
    for r in a:
        found = None
        for k in range(max(0, j - 50), min(len(pool), j + 50)):
            cand = pool[k]
            if cand is not None and len(cand) == len(r) and all(close(x, y, rel, abs_) for x, y in zip(r, cand)):
                found = k
                break
        if found is None:
            unmatched_a.append(r)
        else:
            pool[found] = None
            j = found
    unmatched_b = [r for r in pool if r is not None]
    for r in unmatched_a[:limit]:
        problems.append(f"only in spark: {r}")
    for r in unmatched_b[:limit]:
        problems.append(f"only in reference: {r}")
    if unmatched_a or unmatched_b:
        problems.append(f"{len(unmatched_a)} spark rows and {len(unmatched_b)} reference rows unmatched")
    return problems


def compare_with_sql(df, con, sql: str, rel=1e-6, abs_=1e-6) -> list[str]:
    """Compare a Spark DataFrame with a DuckDB query; column names must agree."""
    rel_ = con.execute(sql)
    ref_cols = [d[0] for d in rel_.description]
    ref_rows = rel_.fetchall()
    problems = []
    if [c.lower() for c in ref_cols] != [c.lower() for c in df.columns]:
        problems.append(f"columns differ: spark {df.columns} vs reference {ref_cols}")
        common = [c for c in df.columns if c in ref_cols]
        idx = [ref_cols.index(c) for c in common]
        ref_rows = [tuple(r[i] for i in idx) for r in ref_rows]
        df = df.select(*common)
    spark_rows = [tuple(r) for r in df.collect()]
    return problems + diff_rows(spark_rows, ref_rows, rel, abs_)
