"""Date arguments and day arithmetic.

A job's date argument is valid only if it is exactly eight ASCII digits
``YYYYMMDD`` that name a calendar date. Nothing is trimmed: a leading space, a
trailing newline, dashes, full-width digits, seven or nine digits all fail.
Parsing happens once, in Spark, so a whole column of arguments is checked in
one pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_arg(arg: Column | str) -> Column:
    """The date named by a ``YYYYMMDD`` argument, or NULL when it is invalid.

    ``length = 8`` plus an all-digit match rules out padding and line breaks
    (Java's ``$`` also matches before a final newline); ``[0-9]`` only matches
    ASCII digits; ``try_to_date`` rejects impossible days such as 20230229.
    """
    a = _col(arg)
    shaped = (F.length(a) == 8) & a.rlike("^[0-9]{8}$")
    parsed = F.try_to_date(a, "yyyyMMdd")
    return F.when(shaped & (F.year(parsed) >= 1), parsed)


def derive_partition_keys(df: DataFrame, date_col: str) -> DataFrame:
    """Adds ``valid`` and integer ``year, month, day`` parsed from a column of
    ``YYYYMMDD`` arguments; invalid arguments get NULL parts."""
    d = parse_date_arg(date_col)
    return (
        df.withColumn("_parsed", d)
        .withColumn("valid", F.col("_parsed").isNotNull())
        .withColumn("year", F.year("_parsed").cast("int"))
        .withColumn("month", F.month("_parsed").cast("int"))
        .withColumn("day", F.dayofmonth("_parsed").cast("int"))
        .drop("_parsed")
    )


def parse_date_arg_py(arg: str | None) -> dt.date:
    """Driver-side check of a single job argument, with the same rule as
    :func:`parse_date_arg`. Raises ``ValueError`` when the argument is invalid."""
    if arg is None or len(arg) != 8 or not all("0" <= ch <= "9" for ch in arg):
        raise ValueError(f"date argument must be eight digits YYYYMMDD, got {arg!r}")
    try:
        return dt.date(int(arg[0:4]), int(arg[4:6]), int(arg[6:8]))
    except ValueError as exc:
        raise ValueError(f"date argument {arg!r} is not a calendar date") from exc


def day_date(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """The producer's day as a DATE."""
    return F.make_date(F.col(year), F.col(month), F.col(day))


def day_close(hours_after_end: int, year: str = "year", month: str = "month", day: str = "day") -> Column:
    """Midnight ending the producer's day, plus ``hours_after_end`` hours, as TIMESTAMP_NTZ."""
    end = F.date_add(day_date(year, month, day), 1).cast("timestamp_ntz")
    return end + F.make_interval(hours=F.lit(hours_after_end))


def wall_clock(value: dt.datetime | None) -> Column:
    """A TIMESTAMP_NTZ literal. It is written as text, because a ``datetime``
    passed to ``lit`` goes through the machine's and the session's time zones."""
    return F.lit(None if value is None else value.isoformat(sep=" ")).cast("timestamp_ntz")


def day_parts(date_col: Column) -> list[Column]:
    """``year, month, day`` integer columns of a DATE column."""
    return [
        F.year(date_col).cast("int").alias("year"),
        F.month(date_col).cast("int").alias("month"),
        F.dayofmonth(date_col).cast("int").alias("day"),
    ]


def calendar_days(spark, start: dt.date, end: dt.date):
    """One row per day from ``start`` through ``end`` inclusive: ``date, year, month, day``."""
    seq = F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date")
    days = spark.range(1).select(seq)
    return days.select("date", *day_parts(F.col("date")))


def days_filter(days: list[dt.date]) -> Column:
    """Selects several producer days by a plain condition on ``year, month, day``,
    which prunes the partitions of a day-partitioned source."""
    number = F.col("year") * 10000 + F.col("month") * 100 + F.col("day")
    return number.isin([d.year * 10000 + d.month * 100 + d.day for d in days])


def day_filter(day: dt.date) -> Column:
    """The three integer equalities that select one producer day (pushed to the scan)."""
    return (F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day)

