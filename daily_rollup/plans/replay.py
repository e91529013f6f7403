"""Replays past job requests: the average table as the rule "the first publication wins" would have left it.

A request publishes its day if the table lacks the day and at least one of the
day's readings had arrived by then. So a day's publishing request is its first one
at or after the day's first arrival, which needs no loop over requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daily_rollup.functions.measures import avg_columns
from daily_rollup.operators.publication import requested_days
from daily_rollup.operators.quality import require_observation_schema
from daily_rollup.schema import AVG_COLUMNS, DAY_KEYS, STATION, TARGET_TABLE
from daily_rollup.sources.catalog import append_partitioned_table, list_day_partitions

KEYS = list(DAY_KEYS)


def publishing_requests(requests: DataFrame, obs: DataFrame) -> DataFrame:
    """``year, month, day, published_at``: the first request of each day that found readings."""
    asked = requested_days(requests.where(F.col("job") == TARGET_TABLE)).where("valid").select(*KEYS, "requested_at")
    arrived = obs.groupBy(*KEYS).agg(F.min("loaded_at").alias("first_loaded_at"))
    found = asked.join(arrived, KEYS).where(F.col("requested_at") >= F.col("first_loaded_at"))
    return found.groupBy(*KEYS).agg(F.min("requested_at").alias("published_at"))


def replay_table_requests(
    spark: SparkSession, requests: DataFrame, source: DataFrame, target_table: str, format: str = "parquet", path: str | None = None
) -> DataFrame:
    """Appends every requested day's averages as its publishing request saw the readings; days that the table holds are left alone.

    Returns the rejected requests (``request_id, date_arg``), which do not stop the others."""
    require_observation_schema(source)
    days = publishing_requests(requests, source).join(list_day_partitions(spark, target_table), KEYS, "left_anti")
    visible = source.join(days, KEYS).where(F.col("loaded_at") <= F.col("published_at"))
    averages = visible.groupBy(STATION, *KEYS, "published_at").agg(*avg_columns())
    append_partitioned_table(averages.select(STATION, *AVG_COLUMNS, "published_at", *KEYS), target_table, format=format, path=path)
    return requested_days(requests.where(F.col("job") == TARGET_TABLE)).where("not valid").select("request_id", "date_arg")
