"""When readings arrived: quantiles of arrival per day, and the newest reading at a given time.

A day's readings are never sorted in one place. Times are counted or reduced
per clock hour first, then only inside the hour that holds the answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daily_rollup.operators.publication import requested_days
from daily_rollup.schema import DAY_KEYS

KEYS = list(DAY_KEYS)

#: Shares of a day's readings whose arrival is reported, in per cent.
SHARES = (50, 90, 99)


def _second(time: str) -> Column:
    """The whole second of a wall-clock time."""
    parts = [f(time) for f in (F.year, F.month, F.dayofmonth, F.hour, F.minute, F.second)]
    return F.make_timestamp_ntz(*parts)


def _hour(time: str) -> Column:
    parts = [f(time) for f in (F.year, F.month, F.dayofmonth, F.hour)]
    return F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0))


def _reached(counts: DataFrame, wanted: DataFrame, within: list[str], step: str) -> DataFrame:
    """Narrows ``wanted`` down to the first ``step`` at which the running count reaches ``rank``.

    ``counts`` has ``within``, ``step`` and ``n``; the rank that is left inside the step replaces the old one."""
    before = F.coalesce(F.sum("n").over(Window.partitionBy(*within).orderBy(step).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    running = counts.withColumn("before", before)
    hit = (F.col("before") < F.col("rank")) & (F.col("before") + F.col("n") >= F.col("rank"))
    return wanted.join(running, within).where(hit).withColumn("rank", F.col("rank") - F.col("before")).drop("before", "n")


def day_arrival_progress(obs: DataFrame) -> DataFrame:
    """Per producer day, when 50, 90, 99 and 100 per cent of its readings had arrived.

    The times are exact and occur in the data. Arrivals are counted per second; the
    running count over a day's hours finds the hour of each share, that over the
    hour's seconds the second, and that over the second's times the arrival itself.
    Each running count has a length that the clock bounds, however many readings a day has."""
    seconds = obs.groupBy(*KEYS, _second("loaded_at").alias("second")).agg(F.count(F.lit(1)).alias("n"), F.max("loaded_at").alias("last"))
    seconds = seconds.withColumn("hour", _hour("second"))
    hours = seconds.groupBy(*KEYS, "hour").agg(F.sum("n").alias("n"), F.max("last").alias("last"))
    days = hours.groupBy(*KEYS).agg(F.sum("n").alias("readings"), F.max("last").alias("arrived_all"))
    shares = F.explode(F.array(*map(F.lit, SHARES))).alias("share")
    wanted = days.select(*KEYS, "readings", shares).select(*KEYS, "share", F.expr("(share * readings + 99) div 100").alias("rank"))
    wanted = _reached(hours.drop("last"), wanted, KEYS, "hour")
    wanted = _reached(seconds.drop("last"), wanted, [*KEYS, "hour"], "second")
    found = wanted.select(*KEYS, "second").distinct()
    inside = obs.select(*KEYS, "loaded_at", _second("loaded_at").alias("second")).join(found, [*KEYS, "second"])
    times = inside.groupBy(*KEYS, "second", "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    exact = _reached(times, wanted.drop("hour"), [*KEYS, "second"], "loaded_at")
    arrived = [F.max(F.when(F.col("share") == s, F.col("loaded_at"))).alias(f"arrived_{s}") for s in SHARES]
    return days.join(exact.groupBy(*KEYS).agg(*arrived), KEYS).select(*KEYS, "readings", *(f"arrived_{s}" for s in SHARES), "arrived_all")


def latest_before(left: DataFrame, right: DataFrame, keys: list[str], left_time: str, right_time: str, row: Column) -> DataFrame:
    """Each row of ``left`` with ``latest``: ``time`` and ``row`` of the last ``right`` row that has the same keys and is not later.

    Right rows that tie on time give the greatest ``row``; without a right row, or with a
    null key or time, ``latest`` is null. The last right row of each key and hour is carried
    forward to later hours; only within its own hour is a left row sorted among right rows.
    So no task sorts all rows of a key."""
    place = [*keys, "_hour"]
    last = F.struct(F.col(right_time).alias("time"), row.alias("row")).alias("_last")
    right = right.where(F.col(right_time).isNotNull()).select(*keys, _hour(right_time).alias("_hour"), last)
    left = left.select(*keys, _hour(left_time).alias("_hour"), F.col(left_time).alias("_time"), F.struct(*left.columns).alias("_left"))
    asked = left.select(*place).distinct()

    rivals = right.join(asked, place, "left_semi").withColumn("_time", F.col("_last.time"))
    in_order = Window.partitionBy(*place).orderBy("_time", F.col("_left").isNotNull())
    near = rivals.unionByName(left, allowMissingColumns=True).withColumn("_near", F.max("_last").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))

    hours = right.unionByName(asked, allowMissingColumns=True).groupBy(*place).agg(F.max("_last").alias("_last"))
    before = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.withColumn("_carried", F.max("_last").over(before)).drop("_last")
    found = near.where(F.col("_left").isNotNull()).join(carried, place, "left")
    return found.select("_left.*", F.coalesce("_near", "_carried").alias("latest"))


def reading_before_request(requests: DataFrame, obs: DataFrame) -> DataFrame:
    """For each valid job request, the newest reading of its day that had arrived when the job started.

    ``minutes_old`` is the reading's age then. A request that ran before any of its day's
    readings arrived has nulls: the job had nothing to publish. Of readings that arrived
    together, the one with the greatest ``obs_id`` is named."""
    asked = requested_days(requests).where("valid").select("request_id", "job", "requested_at", *KEYS)
    latest = latest_before(asked, obs, KEYS, "requested_at", "loaded_at", F.struct("obs_id", "station_id"))
    age = F.col("requested_at") - F.col("latest.time")
    minutes = (F.extract(F.lit("DAY"), age) * 24 + F.extract(F.lit("HOUR"), age)) * 60 + F.extract(F.lit("MINUTE"), age)
    return latest.select(
        "request_id", "job", "requested_at", *KEYS, F.col("latest.time").alias("loaded_at"),
        "latest.row.obs_id", "latest.row.station_id", minutes.cast("bigint").alias("minutes_old"),
    )
