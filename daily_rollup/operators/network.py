"""Stations beside the other stations of their province: estimates for silent hours, level shifts, common outages.

A station is compared with all others of its province through the province's sum
and count, from which its own part is taken off. No two stations are joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daily_rollup.functions.dates import day_date
from daily_rollup.functions.measures import valid_temp
from daily_rollup.operators.quality import station_operating_days
from daily_rollup.operators.sessions import SESSION_GAP_HOURS, hour_summaries
from daily_rollup.schema import DAY_KEYS

#: Days with a reference that a station needs before a shift is looked for, and the least on either side of it.
SHIFT_DAYS = 30
SHIFT_MARGIN = 10
#: The test statistic above which a shift counts as real.
SHIFT_LIMIT = 15
#: Differences from the province that vary less than this, in degrees, count as constant; rounding stays far below.
CONSTANT = 1e-9


def _with_others(own: DataFrame, when: str) -> tuple[DataFrame, DataFrame]:
    """``own`` (``station_id, province, <when>, own``) with ``others``, the mean of the province's other stations; and the province's totals."""
    totals = own.groupBy("province", when).agg(F.sum("own").alias("total"), F.count("own").alias("reporting"))
    others = F.when(F.col("reporting") > 1, (F.col("total") - F.col("own")) / (F.col("reporting") - 1))
    return own.join(totals, ["province", when]).select("station_id", "province", when, "own", others.alias("others")), totals


def _own_means(obs: DataFrame, stations: DataFrame, when: Column, name: str) -> DataFrame:
    """Mean valid temperature of each registered station and time."""
    means = obs.where(F.col("station_id").isNotNull() & valid_temp()).groupBy("station_id", when.alias(name)).agg(F.avg("temp").alias("own"))
    return means.join(stations.select("station_id", "province").distinct(), "station_id")


def complete_station_hour_temps(obs: DataFrame, stations: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """An hourly temperature series without gaps for every registered station on its operating days.

    An hour without a valid reading is estimated: the mean of the province's other
    stations in that hour, plus the station's usual difference from them."""
    own = _own_means(obs, stations, F.window("obs_time", "1 hour"), "hour").withColumn("hour_start", F.col("hour.start")).drop("hour")
    compared, totals = _with_others(own, "hour_start")
    offsets = compared.groupBy("station_id").agg(F.avg(F.col("own") - F.col("others")).alias("offset"))
    hours = F.explode(F.sequence(F.lit(0), F.lit(23)))
    days = station_operating_days(stations, start, end).select("station_id", "date").distinct().withColumn("hour", hours)
    grid = days.select("station_id", (F.col("date").cast("timestamp_ntz") + F.make_interval(hours="hour")).alias("hour_start"))
    grid = grid.join(stations.select("station_id", "province").distinct(), "station_id")
    full = grid.join(own.drop("province"), ["station_id", "hour_start"], "left").join(totals, ["province", "hour_start"], "left").join(offsets, "station_id", "left")
    # The station itself is missing in this hour, so the total is that of the others.
    estimate = F.col("total") / F.col("reporting") + F.col("offset")
    source = F.when(F.col("own").isNotNull(), "observed").when(estimate.isNotNull(), "estimated").otherwise("missing")
    return full.select("station_id", "hour_start", F.coalesce("own", estimate).alias("temp"), source.alias("source"))


def sensor_shifts(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station, the day at which its temperatures most likely shifted against its province, and by how much.

    For each possible break, the standard normal homogeneity test weighs the means of
    the standardised differences before and after it. One row per station and day is
    all that a station's running sums go over."""
    date = day_date()
    compared, _ = _with_others(_own_means(obs, stations, date, "date"), "date")
    daily = compared.where("others is not null").select("station_id", "date", (F.col("own") - F.col("others")).alias("d"))
    station = Window.partitionBy("station_id")
    in_order = station.orderBy("date")
    series = daily.select(
        "station_id", "date", (F.col("d") - F.avg("d").over(station)).alias("off"), F.stddev_samp("d").over(station).alias("sd"),
        F.count("d").over(station).alias("n"), F.row_number().over(in_order).alias("k"), F.lead("date").over(in_order).alias("break_date"),
    )
    series = series.where((F.col("n") >= SHIFT_DAYS) & (F.col("sd") > CONSTANT)).withColumn("sum", F.sum("off").over(in_order))
    # The offsets sum to zero, so those after the break sum to minus those before it.
    spread = 1 / F.col("k") + 1 / (F.col("n") - F.col("k"))
    t = F.pow(F.col("sum") / F.col("sd"), 2) * spread
    best = F.min(F.struct((-t).alias("less"), "k", "break_date", (-F.col("sum") * spread).alias("shift"))).alias("best")
    found = series.where(F.col("k").between(SHIFT_MARGIN, F.col("n") - SHIFT_MARGIN)).groupBy("station_id").agg(F.first("n").cast("int").alias("days"), best)
    return found.select("station_id", "days", "best.break_date", (-F.col("best.less")).alias("t_max"), "best.shift", (-F.col("best.less") > SHIFT_LIMIT).alias("shifted"))


def silences(obs: DataFrame, gap_hours: int = SESSION_GAP_HOURS) -> DataFrame:
    """``station_id, silent_from, silent_to``: successive readings of a station more than ``gap_hours`` apart."""
    before = F.lag("last_obs").over(Window.partitionBy("station_id").orderBy("hour_start"))
    gaps = hour_summaries(obs).select("station_id", before.alias("silent_from"), F.col("first_obs").alias("silent_to"))
    return gaps.where(F.col("silent_to") > F.col("silent_from") + F.make_interval(hours=F.lit(gap_hours)))


def overlapping_outages(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Per province and day, how many stations were silent, and when most of them were at once.

    Each silence adds one station when it begins and takes it off when it ends; the
    running sum of these changes is the number silent at any time. Silences are cut at
    midnight, so a running sum goes over one province's changes of one day."""
    located = silences(obs).join(stations.select("station_id", "province").distinct(), "station_id")
    days = F.explode(F.sequence(F.to_date("silent_from"), F.to_date("silent_to"), F.expr("INTERVAL 1 DAY")))
    cut = located.withColumn("day", days).withColumns({"midnight": F.col("day").cast("timestamp_ntz"), "next": F.date_add("day", 1).cast("timestamp_ntz")})
    cut = cut.withColumns({"silent_from": F.greatest("silent_from", "midnight"), "silent_to": F.least("silent_to", "next")}).where("silent_from < silent_to")
    silent = cut.groupBy("province", "day").agg(F.count_distinct("station_id").alias("silent_stations"))
    change = F.explode(F.array(F.struct(F.col("silent_from").alias("at"), F.lit(1).alias("change")), F.struct(F.col("silent_to").alias("at"), F.lit(-1).alias("change"))))
    changes = cut.select("province", "day", "next", change.alias("c")).select("province", "day", "next", "c.*").where("at < next")
    changes = changes.groupBy("province", "day", "next", "at").agg(F.sum("change").alias("change")).where("change != 0")
    in_order = Window.partitionBy("province", "day").orderBy("at")
    levels = changes.select("province", "day", "at", F.sum("change").over(in_order).alias("silent"), F.coalesce(F.lead("at").over(in_order), "next").alias("until"))
    peak = levels.groupBy("province", "day").agg(F.min(F.struct((-F.col("silent")).alias("less"), "at", "until")).alias("peak"))
    return silent.join(peak, ["province", "day"]).select(
        "province", "day", "silent_stations", (-F.col("peak.less")).alias("most_at_once"), F.col("peak.at").alias("peak_start"), F.col("peak.until").alias("peak_end")
    )
