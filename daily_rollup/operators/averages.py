"""Means of the twelve measures over various groupings.

Every grouping here is algebraic, so Spark aggregates partially inside each
input task before the shuffle: a station or day holding a large share of the
rows still sends one partial row per task, and skew never reaches the
exchange.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daily_rollup.functions.dates import day_date, day_filter
from daily_rollup.functions.measures import avg_columns, clean, means_from_sums, partial_sums
from daily_rollup.schema import AVG_COLUMNS, DAY_KEYS, MEASURES, STATION, avg_name


def filter_day(df: DataFrame, day: dt.date) -> DataFrame:
    """Keeps one producer day; on a day-partitioned source this prunes partitions."""
    return df.where(day_filter(day))


def averages_by(df: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES) -> DataFrame:
    """One row per key combination with ``avg_<m>`` for every measure (keys first)."""
    return df.groupBy(*keys).agg(*avg_columns(measures))


def project_averages(df: DataFrame, with_day: bool, station: str = STATION) -> DataFrame:
    """The published layout: station, the 12 averages, then (table job) the day."""
    cols = [station, *AVG_COLUMNS]
    if with_day:
        cols += list(DAY_KEYS)
    return df.select(*cols)


def avg_by_station(df: DataFrame, station: str = STATION, measures: Sequence[str] = MEASURES) -> DataFrame:
    """The file job's 13 columns: means per station over all input rows."""
    return averages_by(df, [station], measures)


def avg_by_station_day(df: DataFrame, station: str = STATION, measures: Sequence[str] = MEASURES) -> DataFrame:
    """The table job's 16 columns: means per station and producer day, day last."""
    return project_averages(averages_by(df, [station, *DAY_KEYS], measures), with_day=True, station=station)


def station_averages_for_day(obs: DataFrame, day: dt.date) -> DataFrame:
    """Per-station means over one producer day's readings (13 columns)."""
    return project_averages(avg_by_station(filter_day(obs, day)), with_day=False)


def station_id_day_averages(obs: DataFrame) -> DataFrame:
    """Per station number and day, so that name spellings cannot split a station."""
    return project_averages(averages_by(obs, ["station_id", *DAY_KEYS]), with_day=True, station="station_id")


def station_day_averages_clean(obs: DataFrame) -> DataFrame:
    """The table job's averages and, per measure, the mean without NULL, NaN and the sentinel."""
    cleaned = [F.avg(clean(m)).alias(f"clean_{avg_name(m)}") for m in MEASURES]
    means = obs.groupBy(STATION, *DAY_KEYS).agg(*avg_columns(), *cleaned)
    return means.select(*[c for c in means.columns if c not in DAY_KEYS], *DAY_KEYS)


def station_month_averages(obs: DataFrame) -> DataFrame:
    return obs.groupBy(STATION, "year", "month").agg(F.count(F.lit(1)).alias("readings"), *avg_columns())


def station_week_averages(obs: DataFrame) -> DataFrame:
    """Per station and ISO-8601 week of the producer's day (weeks start on
    Monday; week 1 holds the year's first Thursday)."""
    d = day_date()
    weeks = obs.withColumn("iso_year", F.extract(F.lit("YEAROFWEEK"), d).cast("int")).withColumn(
        "iso_week", F.weekofyear(d).cast("int")
    )
    return weeks.groupBy(STATION, "iso_year", "iso_week").agg(*avg_columns())


def station_obs_date_averages(obs: DataFrame) -> DataFrame:
    """Per station and calendar date of the reading time, whatever the producer's day."""
    dated = obs.withColumn("obs_date", F.to_date("obs_time"))
    return dated.groupBy(STATION, "obs_date").agg(*avg_columns())


def daily_all_station_averages(obs: DataFrame) -> DataFrame:
    """Network-wide means per producer day; every reading weighs the same."""
    return obs.groupBy(*DAY_KEYS).agg(F.count(F.lit(1)).alias("readings"), *avg_columns())


def station_day_averages_dedup(obs: DataFrame) -> DataFrame:
    """Like the table job's averages, but identical repeated rows count once.

    ``distinct`` groups NULL with NULL and NaN with NaN. It shuffles on all
    columns (well spread, since ``obs_id`` is among them) and the mean then
    shuffles partial sums on the station-day key.
    """
    return avg_by_station_day(obs.distinct())


def latest_versions(obs: DataFrame, key: str = "obs_id", order: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the version with the greatest ``order`` value.

    ``max_by`` over a struct of all columns is a partial aggregate, so a key
    delivered many times is reduced map-side before the shuffle.
    """
    cols = obs.columns
    latest = obs.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_row"))
    return latest.select("_row.*")


def earliest_versions(obs: DataFrame, key: str = "obs_id", order: str = "loaded_at") -> DataFrame:
    cols = obs.columns
    first = obs.groupBy(key).agg(F.min_by(F.struct(*cols), F.col(order)).alias("_row"))
    return first.select("_row.*")


def corrected_station_day_averages(obs: DataFrame) -> DataFrame:
    """Station-day means over the latest version of each reading: re-sends
    count once and corrections replace originals."""
    return avg_by_station_day(latest_versions(obs))


def province_day_averages(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Means per forecast region and producer day, over readings (not over
    station means). Readings without a registered station are left out.

    Readings are first reduced to per-station-day sums and counts, so the join
    with the register moves one row per station and day; the register side is
    small and Spark's adaptive planner broadcasts it when its measured size is
    under the broadcast threshold, and sort-merges otherwise.
    """
    per_station = (
        obs.where(F.col("station_id").isNotNull())
        .groupBy("station_id", *DAY_KEYS)
        .agg(F.count(F.lit(1)).alias("readings"), *partial_sums())
    )
    register = stations.select("station_id", "province")
    joined = per_station.join(register, "station_id", "inner")
    return joined.groupBy("province", *DAY_KEYS).agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum("readings").alias("readings"),
        *means_from_sums(),
    )
