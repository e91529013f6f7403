"""What changed after the first delivery: corrected readings, and published averages that late readings moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daily_rollup.functions.measures import avg_columns
from daily_rollup.operators.publication import committed_days
from daily_rollup.schema import DAY_KEYS, MEASURES, STATION, avg_name

KEYS = list(DAY_KEYS)


def reading_corrections(obs: DataFrame) -> DataFrame:
    """One row per reading, later version and measure whose value differs from the version just before.

    Rows that arrived together are one version, with the greatest value of each measure.
    Null and NaN count as values: a value that appears or disappears is a correction."""
    # Dealt by reading once; the grouping and the window both keep to that.
    versions = obs.repartition("obs_id").groupBy("obs_id", "loaded_at").agg(*[F.max(m).cast("double").alias(m) for m in MEASURES])
    in_order = Window.partitionBy("obs_id").orderBy("loaded_at")
    compared = versions.withColumn("before", F.lag(F.struct(*MEASURES)).over(in_order)).where("before IS NOT NULL")
    values = [F.struct(F.lit(m).alias("measure"), F.col(f"before.{m}").alias("old_value"), F.col(m).alias("new_value")) for m in MEASURES]
    changed = F.filter(F.array(*values), lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))
    return compared.select("obs_id", F.col("loaded_at").alias("changed_at"), F.inline(changed))


def published_average_drift(listing: DataFrame, obs: DataFrame) -> DataFrame:
    """Per target, published day and station with readings that came after publication: how
    many, and the averages without and with them."""
    late = F.col("loaded_at") > F.col("committed_at")
    frozen = [F.avg(F.when(~late, F.col(m))).alias(f"published_{avg_name(m)}") for m in MEASURES]
    current = [column.alias(f"current_{avg_name(m)}") for m, column in zip(MEASURES, avg_columns())]
    groups = obs.join(committed_days(listing), KEYS).groupBy("target", *KEYS, STATION)
    return groups.agg(F.count(F.when(late, 1)).alias("late_rows"), *frozen, *current).where("late_rows > 0")
