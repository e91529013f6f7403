"""Splitting raw readings into clean and quarantined rows before averaging.

One pass writes every reading under ``<root>/reason=<reason>``: clean rows
under ``reason=clean`` with their columns unchanged, quarantined rows under
their reason (``no_station``, ``sentinel`` or ``nan``; the first that
applies). Reading ``<root>`` gives every row with its ``reason``; reading
``<root>/reason=clean`` gives the clean input for averaging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daily_rollup.operators.quality import REASON_CLEAN, REASONS, with_quarantine_reason
from daily_rollup.workspace import session_setting


def write_quarantine_split(obs: DataFrame, root: str) -> None:
    # Without a shuffle each task writes at most one file per reason. With a file open for
    # every reason it writes rows as they come; otherwise it would first sort all of them.
    with session_setting(obs.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(len(REASONS))):
        with_quarantine_reason(obs).write.mode("overwrite").partitionBy("reason").parquet(root)


def read_clean(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/reason={REASON_CLEAN}")


def reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per reason, counted from what was written."""
    return spark.read.parquet(root).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
