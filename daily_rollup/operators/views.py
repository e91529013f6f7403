"""SQL over DataFrames and bounded previews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sql_over_view(df: DataFrame, view: str, query: str, args: Mapping[str, Any] | None = None) -> DataFrame:
    """Runs ``query`` on ``df`` as a session view, which replaces any of that name and is
    dropped again. Values go in as named parameters (``:name``), never as text."""
    df.createOrReplaceTempView(view)
    try:
        return df.sparkSession.sql(query, args=dict(args) if args else None)
    finally:
        df.sparkSession.catalog.dropTempView(view)


def preview_rows(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order (ascending, NULLs first)
    when given. Spark plans ``orderBy().limit()`` as a top-k: each task keeps
    its ``n`` best rows and only those reach the final sort."""
    if order_by:
        df = df.orderBy(*(F.col(c).asc_nulls_first() for c in order_by))
    return df.limit(n)
