"""Streaming sources of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daily_rollup.schema import OBSERVATION_SCHEMA


def observation_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings from Parquet files under ``path`` (a folder or a glob),
    picked up in file-arrival order. The schema is fixed, so no file is read
    to infer it."""
    reader = spark.readStream.schema(OBSERVATION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def file_as_stream_path(path: str) -> str:
    """A single Parquet file as a one-file glob, which the file stream source
    accepts (it requires a folder or a pattern)."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
