"""Measure expressions: plain SQL means, and the cleaned variants.

Plain means follow SQL ``AVG``: NULLs are skipped, an all-NULL group gives
NULL, one NaN makes the mean NaN, and sentinels count as readings.
"Clean" values drop NULL, NaN and the ``-99`` sentinel.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from daily_rollup.schema import MEASURES, SENTINEL, avg_name


def avg_columns(measures: Iterable[str] = MEASURES) -> list[Column]:
    """``AVG(m) AS avg_<m>`` for each measure, in order."""
    return [F.avg(m).alias(avg_name(m)) for m in measures]


def is_valid(col: str | Column) -> Column:
    """True when a value is a real reading: not NULL, not NaN, not the sentinel."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c) & (c != F.lit(SENTINEL))


def clean(col: str) -> Column:
    """The value when it is a real reading, else NULL."""
    return F.when(is_valid(col), F.col(col))


def valid_temp() -> Column:
    return is_valid("temp")


def partial_sums(measures: Iterable[str] = MEASURES) -> list[Column]:
    """Re-aggregatable pieces of each mean: ``sum_<m>`` (double) and ``n_<m>``.

    NaN stays in the sum, so a mean rebuilt from these pieces is NaN exactly
    when one reading was NaN.
    """
    out: list[Column] = []
    for m in measures:
        out.append(F.sum(F.col(m).cast("double")).alias(f"sum_{m}"))
        out.append(F.count(m).alias(f"n_{m}"))
    return out


def means_from_sums(measures: Iterable[str] = MEASURES) -> list[Column]:
    """``avg_<m>`` from ``sum_<m>`` / ``n_<m>`` pieces (summed again when grouped)."""
    out = []
    for m in measures:
        s, n = F.sum(f"sum_{m}"), F.sum(f"n_{m}")
        out.append(F.when(n > 0, s / n).alias(avg_name(m)))
    return out
