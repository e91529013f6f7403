"""Storm signs over a few hours: pressure tendency and peak rainfall.

Both look back from each reading over a fixed number of hours. A station's readings
are dealt to tasks by day, and the hours before midnight also go to the next day as
context, so no task sorts all readings of a busy station.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daily_rollup.functions.measures import is_valid

HOUR = 3_600_000_000
#: Lengths, in hours, for which the greatest rainfall is reported.
RAIN_HOURS = (1, 3, 6, 12, 24)


def _micros(time: str) -> Column:
    """A wall-clock time as a number of microseconds, whatever the session's time zone."""
    minutes = (F.unix_date(F.to_date(time)).cast("bigint") * 24 + F.hour(time)) * 60 + F.minute(time)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), F.col(time)) * 1_000_000).cast("bigint")


def with_lookback(rows: DataFrame, time: str, hours: int) -> DataFrame:
    """Each row in the ``block`` of its date, and those of a date's last ``hours`` (24 at most) once more in the next one.

    ``own`` is false for these second copies, ``at`` is the time in microseconds."""
    date = F.to_date(time)
    following = F.when(F.hour(time) >= 24 - hours, F.date_add(date, 1))
    blocks = rows.withColumn("block", F.explode(F.array_compact(F.array(date, following))))
    return blocks.withColumns({"own": F.col("block") == date, "at": _micros(time)})


def pressure_tendency(obs: DataFrame) -> DataFrame:
    """Per station and time, the sea-level pressure and its change from the latest reading 3 to 4 hours earlier.

    Of several valid pressures at one time the greatest counts. The earlier time and the
    change are null if the station sent no valid pressure in that hour."""
    valid = obs.where(F.col("station_id").isNotNull() & is_valid("pressure_sea"))
    times = valid.groupBy("station_id", "obs_time").agg(F.max("pressure_sea").alias("pressure"))
    before = Window.partitionBy("station_id", "block").orderBy("at").rangeBetween(-4 * HOUR, -3 * HOUR)
    compared = with_lookback(times, "obs_time", 4).withColumn("earlier", F.last(F.struct("obs_time", "pressure")).over(before))
    return compared.where("own").select(
        "station_id", "obs_time", "pressure", F.col("earlier.obs_time").alias("earlier_time"), (F.col("pressure") - F.col("earlier.pressure")).alias("tendency")
    )


def peak_rain_by_duration(obs: DataFrame) -> DataFrame:
    """Per station, the greatest rainfall within 1, 3, 6, 12 and 24 hours, and when that window ended.

    A window ends at a reading and leaves out the time exactly its length before. Of several
    valid amounts at one time the greatest counts; of windows with equal sums the last is named."""
    valid = obs.where(F.col("station_id").isNotNull() & is_valid("rain") & (F.col("rain") >= 0))
    times = valid.groupBy("station_id", "obs_time").agg(F.max("rain").alias("rain"))
    window = Window.partitionBy("station_id", "block").orderBy("at")
    sums = {f"sum_{h}": F.sum("rain").over(window.rangeBetween(1 - h * HOUR, 0)) for h in RAIN_HOURS}
    totals = with_lookback(times, "obs_time", max(RAIN_HOURS)).withColumns(sums).where("own")
    # Sums that differ by rounding alone are ties.
    peaks = [
        F.struct(F.lit(h).alias("hours"), F.max(f"sum_{h}").alias("max_rain"), F.max(F.struct(F.round(f"sum_{h}", 6), "obs_time"))["obs_time"].alias("window_end"))
        for h in RAIN_HOURS
    ]
    return totals.groupBy("station_id").agg(F.array(*peaks).alias("peaks")).select("station_id", F.inline("peaks"))
