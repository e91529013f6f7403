"""Reporting sessions: a station's readings split where more than a gap
passes without one.

A window over each station's raw readings would sort a busy station's whole
history in one task. Instead readings are first summarised per station and
clock hour (first time, last time, count) with partial aggregation. With a
gap of at least one hour, a break can only fall between two hour summaries
(readings inside one hour are never more than an hour apart), so the
sessions are found exactly on the summaries, at most 24 rows per station and
day however many readings arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Silence longer than this ends a station's reporting session.
SESSION_GAP_HOURS = 3


def hour_summaries(obs: DataFrame, key: str = "station_id") -> DataFrame:
    """Per key and clock hour: first and last reading time and the count."""
    return (
        obs.where(F.col(key).isNotNull())
        .groupBy(key, F.window("obs_time", "1 hour").alias("hour"))
        .agg(F.min("obs_time").alias("first_obs"), F.max("obs_time").alias("last_obs"), F.count(F.lit(1)).alias("readings"))
        .select(key, F.col("hour.start").alias("hour_start"), "first_obs", "last_obs", "readings")
    )


def sessions_from_hours(hours: DataFrame, gap_hours: int = SESSION_GAP_HOURS, key: str = "station_id") -> DataFrame:
    """Sessions from hour summaries: a bucket whose first reading comes more
    than the gap after the previous bucket's last reading starts a session."""
    if gap_hours < 1:
        raise ValueError("gap_hours must be at least one hour")
    w = Window.partitionBy(key).orderBy("hour_start")
    prev_last = F.lag("last_obs").over(w)
    gap = F.make_interval(hours=F.lit(gap_hours))
    starts = hours.withColumn(
        "_new", F.when(prev_last.isNull() | (F.col("first_obs") > prev_last + gap), 1).otherwise(0)
    )
    numbered = starts.withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(key, "_session").agg(
        F.min("first_obs").alias("session_start"),
        F.max("last_obs").alias("session_end"),
        F.sum("readings").alias("readings"),
    ).drop("_session")


def report_sessions(obs: DataFrame, gap_hours: int = SESSION_GAP_HOURS, key: str = "station_id") -> DataFrame:
    """Sessions of each station's readings split by gaps over ``gap_hours``."""
    return sessions_from_hours(hour_summaries(obs, key), gap_hours, key)


def longest_gaps(obs: DataFrame, key: str = "station_id") -> DataFrame:
    """Per key and month, the longest time between two successive readings, and when it began.

    Silences inside a day are found within that day; those across midnight
    between the days' first and last readings. So no task sorts more than one
    day's reading times or one row per day of a station."""
    times = obs.where(F.col(key).isNotNull()).select(key, "obs_time", F.to_date("obs_time").alias("date")).distinct()
    in_day = Window.partitionBy(key, "date").orderBy("obs_time")
    inside = times.select(key, F.col("obs_time").alias("gap_start"), F.lead("obs_time").over(in_day).alias("gap_end"))
    days = times.groupBy(key, "date").agg(F.min("obs_time").alias("first"), F.max("obs_time").alias("gap_start"))
    across = days.select(key, "gap_start", F.lead("first").over(Window.partitionBy(key).orderBy("date")).alias("gap_end"))
    gaps = inside.unionByName(across).where(F.col("gap_end").isNotNull())
    # Parts of the difference: converting the times themselves would depend on the session's time zone.
    length = F.col("gap_end") - F.col("gap_start")
    part = {p: F.extract(F.lit(p), length) for p in ("DAY", "HOUR", "MINUTE", "SECOND")}
    seconds = ((part["DAY"] * 24 + part["HOUR"]) * 60 + part["MINUTE"]) * 60 + part["SECOND"]
    gaps = gaps.withColumn("hours", seconds.cast("double") / 3600)
    longest = F.min(F.struct((-F.col("hours")).alias("shortest"), "gap_start", "gap_end", "hours")).alias("gap")
    month = [F.year("gap_start").cast("int").alias("year"), F.month("gap_start").cast("int").alias("month")]
    return gaps.groupBy(key, *month).agg(longest).select(key, "year", "month", "gap.gap_start", "gap.gap_end", F.col("gap.hours").alias("gap_hours"))
