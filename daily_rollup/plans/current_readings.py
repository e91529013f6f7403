"""A current-readings table keyed by reading id.

Loggers re-send readings and send corrections under the same ``obs_id`` with
a later ``loaded_at``. The table keeps, per id, the version with the greatest
``loaded_at``; an older version never replaces a newer one, so applying the
same rows twice changes nothing.

For Iceberg and Delta tables the upsert is a ``MERGE INTO`` (the format
rewrites only the files holding matched ids). For plain Parquet tables, the
table is partitioned by the producer's day and an upsert rewrites only the
days that the incoming rows touch (plus the days where those ids were stored
before), through dynamic partition overwrite; the merged rows are stored in
a folder of their own first, because a table cannot be overwritten from a plan
that still reads it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from daily_rollup.functions.dates import days_filter
from daily_rollup.operators.averages import latest_versions
from daily_rollup.schema import DAY_KEYS
from daily_rollup.sources.catalog import clear_days, insert_overwrite_days, table_exists
from daily_rollup.workspace import fresh_dir

KEYS = list(DAY_KEYS)


# Table formats with row-level MERGE; there the upsert is one MERGE statement.
MERGE_FORMATS = frozenset({"iceberg", "delta"})


def merge_latest(incoming: DataFrame, table: str, key: str = "obs_id", order: str = "loaded_at") -> None:
    """Upsert through ``MERGE INTO``: a stored row is replaced only by a newer
    version, and new ids are inserted. ``incoming`` holds one row per id."""
    view = f"incoming_{key}_versions"
    incoming.createOrReplaceTempView(view)
    incoming.sparkSession.sql(
        f"MERGE INTO {table} AS t USING {view} AS s ON t.{key} = s.{key} "
        f"WHEN MATCHED AND s.{order} > t.{order} THEN UPDATE SET * "
        "WHEN NOT MATCHED THEN INSERT *"
    )


def upsert_latest(
    spark: SparkSession,
    updates: DataFrame,
    table: str,
    key: str = "obs_id",
    order: str = "loaded_at",
    format: str = "parquet",
    path: str | None = None,
) -> None:
    if format in MERGE_FORMATS and table_exists(spark, table):
        merge_latest(latest_versions(updates, key, order), table, key, order)
        return
    if not table_exists(spark, table):
        writer = latest_versions(updates, key, order).hint("rebalance", *KEYS).write.format(format).mode("append").partitionBy(*KEYS)
        if path:
            writer = writer.option("path", path)
        writer.saveAsTable(table)
        return
    current = spark.table(table)
    cols = current.columns
    ids = updates.select(key).distinct()
    moved_from = current.select(key, *KEYS).join(ids, key, "left_semi").select(*KEYS)
    # At most one entry per calendar day, as is every list of days below.
    touched = _days(moved_from.union(updates.select(*KEYS)))
    stored = current.where(days_filter(touched))
    folder = fresh_dir(spark, "merged_readings")
    latest_versions(stored.unionByName(updates.select(*cols)), key, order).write.parquet(folder)
    merged = spark.read.schema(current.schema).parquet(folder)
    insert_overwrite_days(merged, table)
    # Days that corrections have moved all readings away from.
    kept = set(_days(merged))
    left = [day for day in touched if day not in kept]
    if left:
        clear_days(spark, table, _days(spark.table(table).where(days_filter(left))))


def _days(readings: DataFrame) -> list[dt.date]:
    return [dt.date(*r) for r in readings.select(*KEYS).distinct().collect()]
