"""Approximate statistics with stated error bounds.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx``
(Greenwald-Khanna summaries) are mergeable sketches: each task builds a
sketch over its rows, and only sketches cross the shuffle, so neither a busy
station nor a busy month concentrates rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daily_rollup.functions.measures import valid_temp
from daily_rollup.schema import DAY_KEYS, STATION

KEYS = list(DAY_KEYS)

# Relative standard deviation of the distinct-count sketch (well inside 5%).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / ACCURACY (well inside 0.01 n).
QUANTILE_ACCURACY = 10_000


def approx_distinct_stations_per_day(obs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact readings and approximate distinct non-NULL station ids per day."""
    return obs.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("station_id", rsd).alias("stations"),
    )


def approx_monthly_temp_quantiles(obs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """5th, 50th and 95th percentile of valid temperatures per month, all stations."""
    q = F.percentile_approx("temp", [0.05, 0.5, 0.95], accuracy)
    agg = obs.where(valid_temp()).groupBy("year", "month").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("year", "month", "n", *(F.col("_q")[i].alias(n) for i, n in enumerate(("p05", "p50", "p95"))))


def approx_station_month_median_temp(obs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median of valid temperatures per named station and month."""
    return (
        obs.where(F.col(STATION).isNotNull() & valid_temp())
        .groupBy(STATION, "year", "month")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("temp", 0.5, accuracy).alias("median_temp"))
    )
