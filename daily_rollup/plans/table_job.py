"""The table job: per-station averages of one day, appended to a table
partitioned by ``year, month, day``.

A day counts as published as soon as the destination holds any row of it; a
published day is skipped, so the first publication wins. The destination is
created by the first append. A day without source rows appends nothing and
stays pending. Check-then-append is safe for sequential reruns; two
concurrent runs of the same day could both append.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daily_rollup.functions.dates import day_filter, days_filter, parse_date_arg_py
from daily_rollup.operators.averages import avg_by_station_day, filter_day
from daily_rollup.operators.publication import list_published_days, requested_days, stale_published_days
from daily_rollup.operators.quality import require_observation_schema
from daily_rollup.plans.file_job import listed_as_published
from daily_rollup.schema import DAY_KEYS, TABLE_AVERAGE_SCHEMA, TARGET_TABLE
from daily_rollup.sources.catalog import append_partitioned_table, list_day_partitions, overwrite_table_days, table_exists

KEYS = list(DAY_KEYS)


def table_holds_day(spark: SparkSession, table: str, day: dt.date) -> bool:
    if not table_exists(spark, table):
        return False
    return bool(spark.table(table).where(day_filter(day)).limit(1).count())


def publish_day_table(
    spark: SparkSession,
    source: DataFrame,
    target_table: str,
    date_arg: str,
    listing: DataFrame | None = None,
    format: str = "parquet",
    path: str | None = None,
) -> bool:
    """Appends one day's averages unless the destination holds the day.

    ``source`` is the observation table (``spark.table(name)`` or a Parquet
    dataset); the day filter reaches its scan as partition or row-group
    filters. Returns ``False`` when skipped. Raises ``ValueError`` for an
    invalid date argument, before anything is read.
    """
    day = parse_date_arg_py(date_arg)
    require_observation_schema(source)
    if table_holds_day(spark, target_table, day) or listed_as_published(listing, TARGET_TABLE, day):
        return False
    averages = avg_by_station_day(filter_day(source, day))
    append_partitioned_table(averages, target_table, format=format, path=path)
    return True


@dataclass
class TableRun:
    """Outcome of publishing several days to the table target."""

    requested: list[dt.date] = field(default_factory=list)
    appended: list[dt.date] = field(default_factory=list)
    skipped: list[dt.date] = field(default_factory=list)
    rejected: DataFrame | None = None


def _collect_days(df: DataFrame) -> list[dt.date]:
    return sorted(dt.date(r["year"], r["month"], r["day"]) for r in df.select(*KEYS).distinct().collect())


def backfill_table(
    spark: SparkSession,
    requests: DataFrame,
    source: DataFrame,
    target_table: str,
    listing: DataFrame | None = None,
    format: str = "parquet",
    path: str | None = None,
) -> TableRun:
    """Runs the table job for every distinct valid date requested for it, in
    one append.

    Days the table holds (or that ``listing`` shows for the table) are
    skipped. The pending days, at most one per calendar day, are fixed before
    the append; the source is filtered to them, which prunes a day-partitioned
    source to their partitions, and averaged in one aggregation, so a rerun after a stop appends only the
    days still missing.
    """
    require_observation_schema(source)
    parsed = requested_days(requests.where(F.col("job") == TARGET_TABLE))
    wanted = _collect_days(parsed.where("valid"))
    held = set(_collect_days(list_day_partitions(spark, target_table)))
    if listing is not None:
        held |= set(_collect_days(list_published_days(listing).where(F.col("target") == TARGET_TABLE)))
    pending = [d for d in wanted if d not in held]
    run = TableRun(requested=wanted, skipped=[d for d in wanted if d in held])
    run.rejected = parsed.where(~F.col("valid")).select("request_id", "date_arg")
    if pending:
        todo = source.where(days_filter(pending))
        # Days that have readings, from the three key columns only; the
        # others append nothing and stay pending. The append runs even when
        # empty, so that a missing destination table is created.
        with_rows = set(_collect_days(todo))
        append_partitioned_table(avg_by_station_day(todo), target_table, format=format, path=path)
        run.appended = [d for d in pending if d in with_rows]
    return run


def read_table_days(spark: SparkSession, table: str, days: list[dt.date]) -> DataFrame:
    """The destination's rows of ``days`` in the 16-column layout."""
    if not days or not table_exists(spark, table):
        return spark.createDataFrame([], TABLE_AVERAGE_SCHEMA)
    rows = spark.table(table).where(days_filter(days))
    return rows.select(*TABLE_AVERAGE_SCHEMA.fieldNames())


def averages_at_publication(listing: DataFrame, obs: DataFrame) -> DataFrame:
    """The averages of the days listed for the table over readings that had arrived when each was committed."""
    committed = listing.where(F.col("target") == TARGET_TABLE).groupBy(*KEYS).agg(F.min("committed_at").alias("committed_at"))
    arrived = F.col("committed_at").isNull() | (F.col("loaded_at") <= F.col("committed_at"))
    return avg_by_station_day(obs.join(committed, KEYS).where(arrived))


def restate_late_days(
    spark: SparkSession,
    listing: DataFrame,
    obs: DataFrame,
    target_table: str,
    format: str = "parquet",
    path: str | None = None,
) -> list[dt.date]:
    """Replaces the table's rows of every day that received readings after it
    was published with averages over all current readings of that day.

    Only those days' partitions are rewritten (dynamic partition overwrite);
    a rerun writes the same rows again. Returns the restated days.
    """
    require_observation_schema(obs)
    stale = stale_published_days(listing, obs).where(F.col("target") == TARGET_TABLE)
    days = _collect_days(stale)
    if days:
        fresh = avg_by_station_day(obs.where(days_filter(days)))
        overwrite_table_days(fresh, target_table, format=format, path=path)
    return days
