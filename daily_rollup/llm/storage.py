"""Reading the corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daily_rollup.sources.tables import read_table
from daily_rollup.workspace import fresh_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame's rows, written once to the cluster's shared folder and read back.

    Later jobs read the files, so a lost executor costs no recomputation and
    every job sees the same rows."""
    folder = fresh_dir(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
