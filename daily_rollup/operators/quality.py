"""Input quality: copies, sentinels, name spellings, unknown stations,
schema drift, missing values and coverage.

Checks over readings aggregate first (partial aggregation before any
shuffle) and only then join, unpivot or rank, so their cost is one pass over
the readings plus work on small aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daily_rollup.functions.dates import day_date
from daily_rollup.functions.names import normalize_name
from daily_rollup.schema import DAY_KEYS, MEASURES, REQUIRED_OBSERVATION_COLUMNS, SENTINEL, STATION

KEYS = list(DAY_KEYS)

# Quarantine reasons, in the order they are tested; the first that applies wins.
REASON_NO_STATION = "no_station"
REASON_SENTINEL = "sentinel"
REASON_NAN = "nan"
REASON_CLEAN = "clean"
REASONS = (REASON_NO_STATION, REASON_SENTINEL, REASON_NAN, REASON_CLEAN)

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATING = (T.FloatType, T.DoubleType)


def duplicate_readings(obs: DataFrame) -> DataFrame:
    """Sets of two or more rows identical in every column (NULL equals NULL,
    NaN equals NaN), with how many copies each set has."""
    copies = obs.groupBy(*obs.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    return copies.select("obs_id", "loaded_at", STATION, "obs_time", "copies")


def quarantine_reason(measures=MEASURES) -> F.Column:
    """The first reason that applies to a row: no station name, a sentinel in
    any measure, a NaN in any measure, else ``clean``."""
    any_sentinel = F.lit(False)
    any_nan = F.lit(False)
    for m in measures:
        any_sentinel = any_sentinel | F.coalesce(F.col(m) == F.lit(SENTINEL), F.lit(False))
        any_nan = any_nan | F.coalesce(F.isnan(F.col(m)), F.lit(False))
    return (
        F.when(F.col(STATION).isNull(), REASON_NO_STATION)
        .when(any_sentinel, REASON_SENTINEL)
        .when(any_nan, REASON_NAN)
        .otherwise(REASON_CLEAN)
    )


def with_quarantine_reason(obs: DataFrame) -> DataFrame:
    return obs.withColumn("reason", quarantine_reason())


def station_name_variants(obs: DataFrame) -> DataFrame:
    """Raw names whose normalised form (NFC, trimmed, lower case) is shared by
    another raw name. Names are counted first; only distinct names reach the
    normalising UDF."""
    names = obs.where(F.col(STATION).isNotNull()).groupBy(STATION).agg(F.count(F.lit(1)).alias("rows"))
    normalized = names.withColumn("normalized", normalize_name(F.col(STATION)))
    w = Window.partitionBy("normalized")
    shared = normalized.withColumn("_variants", F.count(F.lit(1)).over(w)).where(F.col("_variants") >= 2)
    return shared.select("normalized", STATION, "rows")


def unknown_stations(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Station ids that send readings but are not in the register.

    Readings are reduced to one row per id and name before the anti join, so
    the join and the final count of names handle small tables.
    """
    per_name = (
        obs.where(F.col("station_id").isNotNull())
        .groupBy("station_id", STATION)
        .agg(F.count(F.lit(1)).alias("rows"), F.min("obs_time").alias("first_obs"), F.max("obs_time").alias("last_obs"))
    )
    unknown = per_name.join(stations.select("station_id"), "station_id", "left_anti")
    return unknown.groupBy("station_id").agg(
        F.sum("rows").alias("rows"),
        F.min("first_obs").alias("first_obs"),
        F.max("last_obs").alias("last_obs"),
        F.count(STATION).alias("names"),
    )


def shared_station_names(stations: DataFrame) -> DataFrame:
    """Register rows whose name the register also gives to another station id."""
    w = Window.partitionBy(STATION)
    shared = stations.withColumn("_ids", F.count(F.lit(1)).over(w)).where(F.col("_ids") >= 2)
    return shared.select(STATION, "station_id", "opened_on", "closed_on")


def partition_day_mismatch(obs: DataFrame) -> DataFrame:
    """Readings whose producer day is not the calendar date of their time,
    counted per producer day and reading date."""
    dated = obs.select(*KEYS, F.to_date("obs_time").alias("obs_date"))
    return (
        dated.where(day_date() != F.col("obs_date")).groupBy(*KEYS, "obs_date").agg(F.count(F.lit(1)).alias("rows"))
    )


def _compatible(expected: T.DataType, actual: T.DataType | None) -> bool:
    if actual is None:
        return False
    if expected == actual:
        return True
    numeric = _INTEGRAL + _FLOATING
    return isinstance(expected, numeric) and isinstance(actual, numeric)


def schema_report_rows(schema: T.StructType, with_day: bool = True) -> list[tuple[str, str, str | None, bool]]:
    """``(column_name, expected, actual, ok)`` for every column the averaging
    jobs need. Integer and floating types are interchangeable: the mean is a
    double either way. ``with_day=False`` leaves out ``year, month, day``,
    which a day folder carries in its path rather than in its files."""
    found = {f.name: f.dataType for f in schema.fields}
    rows = []
    for name, expected in REQUIRED_OBSERVATION_COLUMNS:
        if not with_day and name in DAY_KEYS:
            continue
        actual = found.get(name)
        rows.append((name, expected.simpleString(), actual.simpleString() if actual else None, _compatible(expected, actual)))
    return rows


def check_observation_schema(spark: SparkSession, obs: DataFrame) -> DataFrame:
    """The schema report as a DataFrame (reads only metadata)."""
    schema = "column_name string, expected string, actual string, ok boolean"
    return spark.createDataFrame(schema_report_rows(obs.schema), schema)


class SchemaMismatch(ValueError):
    pass


def require_observation_schema(obs: DataFrame, with_day: bool = True) -> None:
    """Stops a job before it publishes anything when a needed column is
    missing or has an incompatible type (reads only metadata)."""
    bad = [r for r in schema_report_rows(obs.schema, with_day) if not r[3]]
    if bad:
        raise SchemaMismatch("observation input does not fit: " + ", ".join(f"{n} expected {e}, found {a}" for n, e, a, _ in bad))


def measure_null_rates(obs: DataFrame, measures=MEASURES) -> DataFrame:
    """Share of missing values per month and measure. One aggregation counts
    the NULLs of all measures; the result is then unpivoted to rows."""
    counts = obs.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        *(F.count(F.when(F.col(m).isNull(), 1)).alias(m) for m in measures),
    )
    long = counts.unpivot(["year", "month", "rows"], list(measures), "measure", "nulls")
    return long.select("year", "month", "measure", "rows", "nulls", (F.col("nulls") / F.col("rows")).alias("null_rate"))


def station_day_coverage(obs: DataFrame, measures=MEASURES) -> DataFrame:
    """Readings and non-NULL values of each measure per station and producer day."""
    return obs.groupBy(STATION, *KEYS).agg(
        F.count(F.lit(1)).alias("readings"), *(F.count(m).alias(f"n_{m}") for m in measures)
    )


def _operating_range(stations: DataFrame, start: dt.date, end: dt.date):
    first = F.greatest(F.coalesce(F.col("opened_on"), F.lit(start)), F.lit(start))
    last = F.least(F.coalesce(F.col("closed_on"), F.lit(end)), F.lit(end))
    return first, last


def station_operating_days(stations: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row per register row and day it operated between ``start`` and
    ``end``. The register is small; this is at most stations x days rows."""
    first, last = _operating_range(stations, start, end)
    ranged = stations.select("station_id", STATION, first.alias("_first"), last.alias("_last")).where(
        F.col("_first") <= F.col("_last")
    )
    days = ranged.select(
        "station_id", STATION, F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    return days.select(
        "station_id",
        STATION,
        "date",
        F.year("date").cast("int").alias("year"),
        F.month("date").cast("int").alias("month"),
        F.dayofmonth("date").cast("int").alias("day"),
    )


def missing_station_days(obs: DataFrame, stations: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Days on which a registered, operating station sent no reading at all."""
    expected = station_operating_days(stations, start, end)
    in_period = F.col("year").between(start.year, end.year) & day_date().between(F.lit(start), F.lit(end))
    seen = obs.where(F.col("station_id").isNotNull() & in_period).select("station_id", *KEYS).distinct()
    return expected.join(seen, ["station_id", *KEYS], "left_anti").select("station_id", STATION, *KEYS)


def station_hour_availability(obs: DataFrame, stations: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Share of operating clock hours per station and month with at least one
    reading. Readings outside operating days still count as reported hours."""
    operating = station_operating_days(stations, start, end)
    expected = operating.groupBy("station_id", "year", "month").agg((F.count(F.lit(1)) * 24).alias("expected_hours"))
    hours = (
        obs.where(F.col("station_id").isNotNull() & (F.col("obs_time") >= F.lit(start)) & (F.col("obs_time") < F.lit(end + dt.timedelta(days=1))))
        .select("station_id", F.window("obs_time", "1 hour")["start"].alias("_hour"))
        .distinct()
    )
    reported = hours.groupBy(
        "station_id", F.year("_hour").cast("int").alias("year"), F.month("_hour").cast("int").alias("month")
    ).agg(F.count(F.lit(1)).alias("reported_hours"))
    out = expected.join(reported, ["station_id", "year", "month"], "left")
    reported_hours = F.coalesce(F.col("reported_hours"), F.lit(0)).cast("bigint")
    return out.where(F.col("expected_hours") > 0).select(
        "station_id",
        "year",
        "month",
        F.col("expected_hours").cast("bigint").alias("expected_hours"),
        reported_hours.alias("reported_hours"),
        (reported_hours / F.col("expected_hours")).alias("availability"),
    )


def station_rename_timeline(obs: DataFrame) -> DataFrame:
    """Per station and exact spelling of its name, the first and last reading that carries it."""
    named = obs.where(F.col("station_id").isNotNull() & F.col(STATION).isNotNull())
    return named.groupBy("station_id", STATION).agg(F.min("obs_time").alias("first_obs"), F.max("obs_time").alias("last_obs"))
