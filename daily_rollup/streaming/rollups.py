"""Streaming rollups: the query builders and bounded runs that return results.

Each ``*_stream`` function turns a stream of readings into a streaming
DataFrame; each ``run_*`` function drives one to the end of the available
input with a checkpoint (so a stopped run resumes without losing or
re-counting rows) and returns the current result read back from its sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daily_rollup.functions.dates import day_close, wall_clock
from daily_rollup.functions.measures import avg_columns, valid_temp
from daily_rollup.operators.averages import avg_by_station_day, earliest_versions
from daily_rollup.operators.sessions import sessions_from_hours
from daily_rollup.schema import DAY_KEYS, MEASURES, OBSERVATION_SCHEMA, STATION, TABLE_AVERAGE_SCHEMA, avg_name
from daily_rollup.sources.day_folders import path_exists
from daily_rollup.streaming.sinks import BatchFolders, read_latest_by_key, run_to_end

KEYS = list(DAY_KEYS)

# Readings arriving later than this after their day ends are late.
LATE_AFTER_HOURS = 48


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


# --- query builders -------------------------------------------------------


def station_day_averages_stream(stream: DataFrame) -> DataFrame:
    """The table job's averages, updated as readings arrive (update mode)."""
    return avg_by_station_day(stream)


def on_time_averages_stream(stream: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """The table job's averages over readings that arrived at most ``hours`` after their day ended,
    with their number and the last arrival of any reading, late ones included."""
    on_time = F.col("loaded_at") <= day_close(hours)
    means = [F.avg(F.when(on_time, F.col(m))).alias(avg_name(m)) for m in MEASURES]
    return (
        stream.groupBy(STATION, *KEYS)
        .agg(*means, F.count_if(on_time).alias("counted"), F.max("loaded_at").alias("last_loaded_at"))
        .select(STATION, *(avg_name(m) for m in MEASURES), *KEYS, "counted", "last_loaded_at")
    )


def hourly_station_averages_stream(stream: DataFrame) -> DataFrame:
    """Tumbling one-hour windows of reading time per station; no watermark,
    so a reading counts however late it arrives."""
    return (
        stream.where(F.col("station_id").isNotNull())
        .groupBy("station_id", F.window("obs_time", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            *avg_columns(["temp", "humidity", "wind_speed", "rain"]),
        )
        .select(
            "station_id",
            F.col("window.start").alias("window_start"),
            "readings",
            "avg_temp",
            "avg_humidity",
            "avg_wind_speed",
            "avg_rain",
        )
    )


def hourly_temp_sums_stream(stream: DataFrame) -> DataFrame:
    """Per station and clock hour: sum and count of valid temperatures.

    The state of the sliding 24-hour mean: a reading updates one hourly
    bucket instead of 24 overlapping windows.
    """
    return (
        stream.where(F.col("station_id").isNotNull() & valid_temp())
        .groupBy("station_id", F.window("obs_time", "1 hour").alias("w"))
        .agg(F.sum("temp").alias("sum_temp"), F.count(F.lit(1)).alias("readings"))
        .select("station_id", F.col("w.start").alias("hour_start"), "sum_temp", "readings")
    )


def sliding_24h_from_hours(hours: DataFrame, window_hours: int = 24) -> DataFrame:
    """24-hour windows starting at every whole hour, from hourly sums (one row
    per station and hour).

    Each window is made once, by the first hour with data in it: an hour makes
    the windows that start after the hour with data before it. A running frame
    then adds up the hours of each window, so no hour is copied into all the
    windows that hold it."""
    station = Window.partitionBy("station_id")
    hour = F.expr("INTERVAL 1 HOUR")
    earliest = F.col("hour_start") - F.make_interval(hours=F.lit(window_hours - 1))
    after_previous = F.lag("hour_start").over(station.orderBy("hour_start")) + hour
    starts = hours.withColumn("first_start", F.greatest(earliest, after_previous))
    starts = starts.withColumn("window_start", F.explode(F.sequence("first_start", "hour_start", hour)))
    own = F.col("window_start") == F.col("hour_start")
    starts = starts.select("station_id", "window_start", *(F.when(own, F.col(c)).alias(c) for c in ("sum_temp", "readings")))
    number = F.unix_date(F.to_date("window_start")) * 24 + F.hour("window_start")
    ahead = station.orderBy(number).rangeBetween(0, window_hours - 1)
    sums = starts.select("station_id", "window_start", F.sum("sum_temp").over(ahead).alias("sum_temp"), F.sum("readings").over(ahead).alias("readings"))
    return sums.select("station_id", "window_start", (F.col("sum_temp") / F.col("readings")).alias("mean_temp"), "readings")


def late_readings_stream(stream: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per producer day, readings that arrived more than ``hours`` after the day ended."""
    late = stream.where(F.col("loaded_at") > day_close(hours))
    return late.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("late_rows"), F.max("loaded_at").alias("last_loaded_at"))


def hour_summaries_stream(stream: DataFrame) -> DataFrame:
    """Per station and clock hour: first and last reading time and count.

    The state behind reporting sessions: one small row per station-hour, kept
    current in update mode however late a reading arrives. Sessions are
    derived from it when read (:func:`sessions.sessions_from_hours`), so no
    task ever sorts a station's raw readings.
    """
    return (
        stream.where(F.col("station_id").isNotNull())
        .groupBy("station_id", F.window("obs_time", "1 hour").alias("w"))
        .agg(F.min("obs_time").alias("first_obs"), F.max("obs_time").alias("last_obs"), F.count(F.lit(1)).alias("readings"))
        .select("station_id", F.col("w.start").alias("hour_start"), "first_obs", "last_obs", "readings")
    )


# --- bounded runs ---------------------------------------------------------

STATION_DAY_SCHEMA = TABLE_AVERAGE_SCHEMA
_LONG, _DOUBLE, _INT, _TS = T.LongType(), T.DoubleType(), T.IntegerType(), T.TimestampNTZType()
ON_TIME_SCHEMA = T.StructType([*STATION_DAY_SCHEMA.fields, *_schema(("counted", _LONG), ("last_loaded_at", _TS)).fields])
HOURLY_SCHEMA = _schema(
    ("station_id", _LONG), ("window_start", _TS), ("readings", _LONG), ("avg_temp", _DOUBLE),
    ("avg_humidity", _DOUBLE), ("avg_wind_speed", _DOUBLE), ("avg_rain", _DOUBLE),
)
HOUR_SUMS_SCHEMA = _schema(("station_id", _LONG), ("hour_start", _TS), ("sum_temp", _DOUBLE), ("readings", _LONG))
LATE_SCHEMA = _schema(("year", _INT), ("month", _INT), ("day", _INT), ("late_rows", _LONG), ("last_loaded_at", _TS))
HOUR_SPANS_SCHEMA = _schema(
    ("station_id", _LONG), ("hour_start", _TS), ("first_obs", _TS), ("last_obs", _TS), ("readings", _LONG)
)


def _run_update(spark: SparkSession, result: DataFrame, root: str, keys, schema) -> DataFrame:
    writer = result.writeStream.outputMode("update").foreachBatch(BatchFolders(f"{root}/out"))
    run_to_end(writer, f"{root}/checkpoint")
    return read_latest_by_key(spark, f"{root}/out", keys, schema)


def run_station_day_averages(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    return _run_update(spark, station_day_averages_stream(stream), root, [STATION, *KEYS], STATION_DAY_SCHEMA)


def run_hourly_station_averages(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    return _run_update(spark, hourly_station_averages_stream(stream), root, ["station_id", "window_start"], HOURLY_SCHEMA)


def run_sliding_24h_temp(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    hours = _run_update(spark, hourly_temp_sums_stream(stream), root, ["station_id", "hour_start"], HOUR_SUMS_SCHEMA)
    return sliding_24h_from_hours(hours)


def run_late_readings(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    return _run_update(spark, late_readings_stream(stream), root, KEYS, LATE_SCHEMA)


class FirstVersions(BatchFolders):
    """Passes each reading id on once, in its earliest version.

    What was passed on before is the only state: a micro-batch is reduced to its
    earliest version per id and joined with the ids and arrival times in earlier
    folders, so later re-sends and corrections are held back and no executor keeps
    all ids in memory. If files come out of order, an id is passed on again when an
    earlier version turns up, which then replaces the one before; equal arrival
    times don't.
    """

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        firsts = earliest_versions(batch)
        if batch_id:
            passed = batch.sparkSession.read.schema("obs_id long, loaded_at timestamp_ntz, batch_id int").parquet(self.root)
            passed = passed.where(F.col("batch_id") < batch_id).select(F.col("obs_id").alias("passed_id"), F.col("loaded_at").alias("passed_at"))
            firsts = firsts.join(passed, F.col("obs_id").eqNullSafe(F.col("passed_id")) & (F.col("passed_at") <= F.col("loaded_at")), "left_anti")
        super().__call__(firsts, batch_id)


def run_first_versions(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    run_to_end(stream.writeStream.foreachBatch(FirstVersions(f"{root}/out")), f"{root}/checkpoint")
    return read_latest_by_key(spark, f"{root}/out", ["obs_id"], OBSERVATION_SCHEMA)


def run_report_sessions(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    hours = _run_update(
        spark, hour_summaries_stream(stream), root, ["station_id", "hour_start"], HOUR_SPANS_SCHEMA
    )
    return sessions_from_hours(hours)


def run_closed_day_averages(spark: SparkSession, stream: DataFrame, root: str, include_open: bool = False) -> DataFrame:
    """Publishes station-days once, after their day closes, and returns all published so far.

    The stream keeps the averages of every station-day current; the greatest
    ``loaded_at`` it has seen is the arrival clock. When the available input is
    used up, station-days that the clock has closed are appended to the
    published ones. With ``include_open`` the days still open are returned too,
    as they stand, but never published."""
    days = _run_update(spark, on_time_averages_stream(stream), root, [STATION, *KEYS], ON_TIME_SCHEMA)
    clock = days.agg(F.max("last_loaded_at")).first()[0]
    days = days.where("counted > 0")
    closed = day_close(LATE_AFTER_HOURS) < wall_clock(clock)
    published = f"{root}/published"
    done = _published(spark, published).select(*(F.col(c).alias(f"done_{c}") for c in [STATION, *KEYS]))
    same = F.col(STATION).eqNullSafe(F.col(f"done_{STATION}"))
    for key in KEYS:
        same = same & (F.col(key) == F.col(f"done_{key}"))
    fresh = days.where(closed).join(done, same, "left_anti").select(*STATION_DAY_SCHEMA.fieldNames())
    # The first run's append makes the folder, even without a row.
    fresh.write.mode("append").parquet(published)
    result = _published(spark, published)
    if include_open and clock is not None:
        result = result.unionByName(days.where(~closed).select(*STATION_DAY_SCHEMA.fieldNames()))
    return result


def _published(spark: SparkSession, folder: str) -> DataFrame:
    if not path_exists(spark, folder):
        return spark.createDataFrame([], STATION_DAY_SCHEMA)
    return spark.read.schema(STATION_DAY_SCHEMA).parquet(folder)
