"""The input tables, stored as one Parquet dataset each under a data folder.

``<data_dir>/<name>.parquet`` may be a file or a folder of part files; either
way Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OBSERVATIONS = "observations"
STATIONS = "stations"
DATE_REQUESTS = "date_requests"
PUBLISHED_DAYS = "published_days"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OBSERVATIONS)


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STATIONS)


def date_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DATE_REQUESTS)


def published_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PUBLISHED_DAYS)
