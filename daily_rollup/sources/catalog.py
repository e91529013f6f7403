"""Catalog tables: the table job's source and its day-partitioned destination.

The destination format is an argument (``parquet`` in the session catalog,
``iceberg`` or ``delta`` where those catalogs are configured). Tables are
addressed by name; a location may be given for a new table.
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from daily_rollup.schema import DAY_KEYS
from daily_rollup.workspace import session_setting


def scan_catalog_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table)


@contextmanager
def folder_as_table(spark: SparkSession, path: str, table: str):
    """Parquet files under ``path`` as a catalog table for the time of a ``with`` block.

    A folder partitioned by name (``year=2024/...``) has its partitions registered;
    without that the table would look empty. Leaving the block drops the catalog
    entry and keeps the files."""
    spark.catalog.createTable(table, path=path, source="parquet")
    try:
        if any(column.isPartition for column in spark.catalog.listColumns(table)):
            spark.catalog.recoverPartitions(table)
        yield scan_catalog_table(spark, table)
    finally:
        spark.sql(f"DROP TABLE {table}")


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def list_day_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Distinct days a table holds (empty when the table does not exist).

    ``distinct`` rather than ``SHOW PARTITIONS``: the latter also lists
    registered partitions that hold no rows. Only the three key columns are
    read, and partition columns come from the folder names."""
    if not table_exists(spark, table):
        return spark.createDataFrame([], "year int, month int, day int")
    return spark.table(table).select(*DAY_KEYS).distinct()


def append_partitioned_table(
    df: DataFrame, table: str, format: str = "parquet", path: str | None = None
) -> None:
    """Appends ``df`` to a table partitioned by ``year, month, day``, matching
    columns by name; the first append creates the table (at ``path`` if given).

    The ``rebalance`` hint gathers each day into as few tasks as its size
    needs (adaptive execution splits a large day), so a day gets few files."""
    writer = df.hint("rebalance", *DAY_KEYS).write.format(format).mode("append").partitionBy(*DAY_KEYS)
    if path and not table_exists(df.sparkSession, table):
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def overwrite_table_days(df: DataFrame, table: str, format: str = "parquet", path: str | None = None) -> None:
    """Replaces the partitions of exactly the days present in ``df``; other
    days are untouched. Creates the table when it is missing."""
    spark = df.sparkSession
    if not table_exists(spark, table):
        append_partitioned_table(df, table, format=format, path=path)
        return
    insert_overwrite_days(df, table)


def insert_overwrite_days(df: DataFrame, table: str) -> None:
    """Replaces, in an existing day-partitioned table, the partitions present
    in ``df`` (columns matched by name)."""
    spark = df.sparkSession
    cols = spark.table(table).columns
    # Inserts into catalog tables read the overwrite mode from the session, not from writer options.
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        df.select(*cols).hint("rebalance", *DAY_KEYS).write.insertInto(table, overwrite=True)


def clear_days(spark: SparkSession, table: str, days: list[dt.date]) -> None:
    """Removes all rows of the given days from a day-partitioned table. A dynamic
    overwrite leaves partitions alone that get no rows; naming the partition clears it."""
    columns = ", ".join(f"CAST(NULL AS {kind})" for c, kind in spark.table(table).dtypes if c not in DAY_KEYS)
    for day in days:
        partition = f"year={day.year}, month={day.month}, day={day.day}"
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({partition}) SELECT {columns} WHERE false")
