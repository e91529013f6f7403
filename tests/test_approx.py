"""Approximate statistics stay within their stated error, checked against
exact ranks and counts computed by DuckDB on the same table."""

import math
import os

import pytest

from daily_rollup import jobs
from tests.compare import duckdb_rows
from tests.conftest import data_root

VALID = "temp IS NOT NULL AND NOT isnan(temp) AND temp <> -99"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _rank_interval(values: list[float], v: float) -> tuple[int, int]:
    """1-based first and last rank of value ``v`` among sorted ``values``."""
    import bisect

    return bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)


def _within(values, v, target, slack) -> bool:
    lo, hi = _rank_interval(values, v)
    return lo <= hi and hi >= target - slack and lo <= target + slack


def test_distinct_stations_within_five_percent(spark, tables_dir):
    got = {(r["year"], r["month"], r["day"]): (r["rows"], r["stations"]) for r in jobs.approx_distinct_stations_per_day(spark, tables_dir).collect()}
    _, exact = duckdb_rows(tables_dir, "SELECT year, month, day, COUNT(*), COUNT(DISTINCT station_id) FROM observations GROUP BY 1, 2, 3")
    assert len(got) == len(exact)
    for y, m, d, rows, stations in exact:
        approx_rows, approx = got[(y, m, d)]
        assert approx_rows == rows
        allowed = 1 if stations < 20 else round(0.05 * stations)
        assert abs(approx - stations) <= allowed


def test_monthly_quantiles_rank_error(spark, tables_dir):
    _, temps = duckdb_rows(tables_dir, f"SELECT year, month, list(temp ORDER BY temp) FROM observations WHERE {VALID} GROUP BY 1, 2")
    by_month = {(y, m): t for y, m, t in temps}
    rows = jobs.approx_monthly_temp_quantiles(spark, tables_dir).collect()
    assert len(rows) == len(by_month)
    for r in rows:
        values = by_month[(r["year"], r["month"])]
        n = len(values)
        assert r["n"] == n
        for p, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            assert _within(values, r[col], math.ceil(p * n), 0.01 * n)


def test_station_month_median_rank_error(spark, tables_dir):
    _, temps = duckdb_rows(
        tables_dir,
        f"SELECT branch_name, year, month, list(temp ORDER BY temp) FROM observations "
        f"WHERE branch_name IS NOT NULL AND {VALID} GROUP BY 1, 2, 3",
    )
    groups = {(b, y, m): t for b, y, m, t in temps}
    rows = jobs.approx_station_month_median_temp(spark, tables_dir).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = groups[(r["branch_name"], r["year"], r["month"])]
        n = len(values)
        assert r["n"] == n
        assert _within(values, r["median_temp"], math.ceil(n / 2), 0.01 * n)


def test_result_layouts(spark, sf0001):
    layouts = {
        "approx_distinct_stations_per_day": "year:int month:int day:int rows:bigint stations:bigint",
        "approx_monthly_temp_quantiles": "year:int month:int n:bigint p05:double p50:double p95:double",
        "approx_station_month_median_temp": "branch_name:string year:int month:int n:bigint median_temp:double",
        "check_observation_schema": "column_name:string expected:string actual:string ok:boolean",
    }
    for name, layout in layouts.items():
        df = getattr(jobs, name)(spark, sf0001)
        assert " ".join(f"{c}:{t}" for c, t in df.dtypes) == layout, name
