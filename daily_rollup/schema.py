"""Column names and types shared by every job.

The twelve measures are averaged in this order everywhere; published averages
are named ``avg_<measure>``. ``pressure_vaper`` keeps the source spelling.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve averaged weather measures, in published column order.
MEASURES: tuple[str, ...] = (
    "temp",
    "rain",
    "snow",
    "cloud_cover_total",
    "cloud_cover_lowmiddle",
    "cloud_lowest",
    "humidity",
    "wind_speed",
    "pressure_local",
    "pressure_sea",
    "pressure_vaper",
    "dew_point",
)

# Integer-valued measures (cloud tenths, cloud height, humidity); the rest are doubles.
INT_MEASURES = frozenset({"cloud_cover_total", "cloud_cover_lowmiddle", "cloud_lowest", "humidity"})

# The producer's day of a reading, used as partition key by both targets.
DAY_KEYS: tuple[str, ...] = ("year", "month", "day")

STATION = "branch_name"

# Sentinel that loggers send for a missing reading.
SENTINEL = -99

TARGET_FILE = "file"
TARGET_TABLE = "table"


def avg_name(measure: str) -> str:
    return f"avg_{measure}"


AVG_COLUMNS: tuple[str, ...] = tuple(avg_name(m) for m in MEASURES)


def measure_type(measure: str) -> T.DataType:
    return T.IntegerType() if measure in INT_MEASURES else T.DoubleType()


# Columns the averaging jobs need, with the type each job expects.
REQUIRED_OBSERVATION_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    (STATION, T.StringType()),
    *((m, measure_type(m)) for m in MEASURES),
    *((k, T.IntegerType()) for k in DAY_KEYS),
)

# Full layout of a delivered observations row.
OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("obs_id", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField(STATION, T.StringType()),
        T.StructField("obs_time", T.TimestampNTZType()),
        *(T.StructField(m, measure_type(m)) for m in MEASURES),
        *(T.StructField(k, T.IntegerType()) for k in DAY_KEYS),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# The file job's 13 published columns.
FILE_AVERAGE_SCHEMA = T.StructType(
    [T.StructField(STATION, T.StringType())] + [T.StructField(c, T.DoubleType()) for c in AVG_COLUMNS]
)

# The table job's 16 published columns: the file layout, then the day.
TABLE_AVERAGE_SCHEMA = T.StructType(
    FILE_AVERAGE_SCHEMA.fields + [T.StructField(k, T.IntegerType()) for k in DAY_KEYS]
)
