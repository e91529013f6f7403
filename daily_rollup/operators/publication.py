"""Publication state: requested days, days each target holds, and what to do.

A destination listing has one row per day found in a target: ``target``
(``file`` or ``table``), ``year, month, day``, and for the file target whether
the day's ``_SUCCESS`` marker exists. A file day counts as published only with
its marker; a table day counts as soon as any row of it is present.

Everything here works on day-grain tables (at most one row per calendar day
and target), joined with requests or readings that Spark aggregates first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daily_rollup.functions.dates import calendar_days, derive_partition_keys
from daily_rollup.schema import DAY_KEYS, TARGET_FILE, TARGET_TABLE

KEYS = list(DAY_KEYS)


def counting_listings(listing: DataFrame) -> DataFrame:
    """Listings that make a day published: file days with their marker, any table day."""
    return listing.where(
        ((F.col("target") == TARGET_FILE) & (F.col("marker") == F.lit(True))) | (F.col("target") == TARGET_TABLE)
    )


def list_published_days(listing: DataFrame) -> DataFrame:
    """One row per target and published day; repeated listings collapse."""
    return counting_listings(listing).select("target", *KEYS).distinct()


def half_written_days(listing: DataFrame) -> DataFrame:
    """File days listed only with ``marker`` false: an interrupted write left
    stray files and no marker."""
    file_rows = listing.where(F.col("target") == TARGET_FILE)
    return (
        file_rows.groupBy(*KEYS)
        .agg(F.max(F.coalesce(F.col("marker").cast("int"), F.lit(0))).alias("_marked"))
        .where(F.col("_marked") == 0)
        .select(*KEYS)
    )


def requested_days(requests: DataFrame) -> DataFrame:
    """Requests with their parsed day: adds ``valid`` and integer ``year, month, day``."""
    return derive_partition_keys(requests, "date_arg")


def valid_requested_days(requests: DataFrame) -> DataFrame:
    """Distinct ``job, year, month, day`` among valid requests."""
    return requested_days(requests).where("valid").select("job", *KEYS).distinct()


def pending_days(requested: DataFrame, published: DataFrame) -> DataFrame:
    """Requested days the destination lacks (``left_anti`` on the day and job/target).

    ``requested`` has ``job, year, month, day``; ``published`` has
    ``target, year, month, day``. One published row makes the whole day done.
    """
    done = published.select(F.col("target").alias("job"), *KEYS)
    return requested.join(done, ["job", *KEYS], "left_anti")


def pending_requested_days(requests: DataFrame, listing: DataFrame) -> DataFrame:
    return pending_days(valid_requested_days(requests), list_published_days(listing))


def validate_date_arguments(requests: DataFrame) -> DataFrame:
    """One row per distinct non-null argument, with how often it was given and
    its parsed parts. Counting happens before parsing, so each distinct
    argument is parsed once."""
    counts = requests.where(F.col("date_arg").isNotNull()).groupBy("date_arg").agg(F.count(F.lit(1)).alias("requests"))
    parsed = requested_days(counts)
    return parsed.select("date_arg", "requests", "valid", *KEYS)


def plan_date_requests(requests: DataFrame, listing: DataFrame) -> DataFrame:
    """Per request: valid, its day, whether that day is published for the
    request's job, and the action (``reject``, ``skip`` or ``publish``)."""
    parsed = requested_days(requests)
    done = list_published_days(listing).select(
        F.col("target").alias("job"), *KEYS, F.lit(True).alias("_published")
    )
    planned = parsed.join(done, ["job", *KEYS], "left")
    published = F.when(F.col("valid"), F.coalesce(F.col("_published"), F.lit(False)))
    action = F.when(~F.col("valid"), "reject").when(published, "skip").otherwise("publish")
    return planned.select(
        "request_id", "job", "date_arg", "valid", *KEYS, published.alias("published"), action.alias("action")
    )


def target_divergence(listing: DataFrame) -> DataFrame:
    """Days that exactly one target holds, and which one."""
    held = list_published_days(listing)
    per_day = held.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("_n"), F.first("target").alias("held_by"))
    return per_day.where(F.col("_n") == 1).select(*KEYS, "held_by")


def committed_days(listing: DataFrame) -> DataFrame:
    """``target, year, month, day, committed_at``: the earliest non-null commit time of each published day's listings."""
    committed = counting_listings(listing).where(F.col("committed_at").isNotNull())
    return committed.groupBy("target", *KEYS).agg(F.min("committed_at").alias("committed_at"))


def stale_published_days(listing: DataFrame, obs: DataFrame) -> DataFrame:
    """Published days that received readings after they were committed.

    The day list is small (one row per target and day), so the join with
    readings is a broadcast hash join chosen by Spark from its measured size.
    """
    readings = obs.select(*KEYS, "loaded_at")
    late = readings.join(committed_days(listing), KEYS).where(F.col("loaded_at") > F.col("committed_at"))
    return late.groupBy("target", *KEYS).agg(
        F.min("committed_at").alias("committed_at"),
        F.count(F.lit(1)).alias("late_rows"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def publication_status_by_day(
    spark: SparkSession, obs: DataFrame, requests: DataFrame, listing: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Per calendar day from ``start`` to ``end``: readings received, valid
    requests naming it, and the state of both targets."""
    days = calendar_days(spark, start, end).select(*KEYS)
    readings = obs.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("readings"))
    reqs = requested_days(requests).where("valid").groupBy(*KEYS).agg(F.count(F.lit(1)).alias("requests"))
    marker = F.coalesce(F.col("marker").cast("int"), F.lit(0))
    state = listing.groupBy(*KEYS).agg(
        F.max(F.when(F.col("target") == TARGET_FILE, marker)).alias("_file_marked"),
        F.max(F.when(F.col("target") == TARGET_FILE, 1)).alias("_file_listed"),
        F.max(F.when(F.col("target") == TARGET_TABLE, 1)).alias("_table_listed"),
    )
    out = days.join(readings, KEYS, "left").join(reqs, KEYS, "left").join(state, KEYS, "left")
    return out.select(
        *KEYS,
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
        (F.coalesce("_file_marked", F.lit(0)) == 1).alias("file_published"),
        ((F.coalesce("_file_listed", F.lit(0)) == 1) & (F.coalesce("_file_marked", F.lit(0)) == 0)).alias(
            "file_half_written"
        ),
        (F.coalesce("_table_listed", F.lit(0)) == 1).alias("table_published"),
    )
