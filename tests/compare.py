"""Result comparison: a Spark DataFrame against DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("observations", "stations", "date_requests", "published_days")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6) + 0.0:.6f}"))
        else:
            out.append((2, str(v)))
    return out


def same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9) -> str | None:
    """None when the two row multisets match (floats within tolerance), else a message."""
    a = sorted([tuple(_norm(v) for v in r) for r in actual], key=_sort_key)
    e = sorted([tuple(_norm(v) for v in r) for r in expected], key=_sort_key)
    if len(a) != len(e):
        return f"row count {len(a)} != {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        if len(ra) != len(re_):
            return f"row {i}: width {len(ra)} != {len(re_)}"
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, float):
                if not math.isclose(va, ve, rel_tol=rel, abs_tol=abs_tol):
                    return f"row {i}: {ra} != {re_}"
            elif isinstance(va, (int, float)) and isinstance(ve, (int, float)) and not isinstance(va, bool):
                if not math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol):
                    return f"row {i}: {ra} != {re_}"
            elif va != ve:
                return f"row {i}: {ra} != {re_}"
    return None


def check_against_sql(df, data_dir: str, sql: str) -> str | None:
    cols, expected = duckdb_rows(data_dir, sql)
    if list(df.columns) != cols:
        return f"columns {df.columns} != {cols}"
    return same_rows([tuple(r) for r in df.collect()], expected)
