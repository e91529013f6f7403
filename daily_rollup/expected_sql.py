"""DuckDB statements that state what a query returns, for checking results.

Each ``.sql`` file sits beside the module that computes the same result and
reads the input tables as views named ``observations``, ``stations``,
``date_requests`` and ``published_days``.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_text(relative: str) -> str:
    """The statement in ``<package>/<relative>``, e.g. ``operators/station_day_averages.sql``."""
    return (_ROOT / relative).read_text(encoding="utf-8")
