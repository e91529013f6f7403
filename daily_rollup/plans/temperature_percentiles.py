"""Heat and cold thresholds per province, kept up to date from one stored sketch per day.

A day's temperatures are read once, into a quantile sketch per province. Thresholds
merge the sketches of the last 30 days, so older readings are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daily_rollup.functions.dates import day_date
from daily_rollup.functions.measures import valid_temp
from daily_rollup.schema import DAY_KEYS
from daily_rollup.sources.catalog import append_partitioned_table, list_day_partitions

KEYS = list(DAY_KEYS)

#: Size of a sketch: ranks are off by more than 0.5 % in one of a hundred cases, and by 1 % practically never.
SKETCH_SIZE = 1000
#: Calendar days that the thresholds look back, the day itself included.
PERIOD_DAYS = 30
PERCENTS = (10, 50, 90)


def day_sketches(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """``province, n, sketch, year, month, day`` for each province and day with valid temperatures."""
    provinces = stations.select("station_id", "province").distinct()
    temps = obs.where(valid_temp()).join(provinces, "station_id").groupBy("province", *KEYS)
    return temps.agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("temp", SKETCH_SIZE).alias("sketch")).select("province", "n", "sketch", *KEYS)


def add_day_sketches(spark: SparkSession, obs: DataFrame, stations: DataFrame, table: str, path: str | None = None) -> None:
    """Appends the sketches of days that the table lacks; those it holds stay as they are."""
    new = obs.join(list_day_partitions(spark, table), KEYS, "left_anti")
    append_partitioned_table(day_sketches(new, stations), table, path=path)


def rolling_percentiles(sketches: DataFrame) -> DataFrame:
    """Per province and sketched day, the 10th, 50th and 90th percentile of the last 30 days, from sketches alone."""
    period = Window.partitionBy("province").orderBy(F.unix_date(day_date())).rangeBetween(1 - PERIOD_DAYS, 0)
    merged = sketches.select("province", *KEYS, F.sum("n").over(period).alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).over(period).alias("merged"))
    found = merged.withColumn("found", F.kll_sketch_get_quantile_double("merged", F.array(*[F.lit(p / 100) for p in PERCENTS])))
    return found.select("province", *KEYS, "n", *[F.col("found")[i].alias(f"p{p}") for i, p in enumerate(PERCENTS)])
