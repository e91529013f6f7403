"""Day-folder Parquet trees: ``<root>/year=Y/month=M/day=D`` with unpadded numbers.

The file job reads one day's folder and replaces one day's output folder,
leaving a ``_SUCCESS`` marker that says the day is complete. Spark's readers
hide files whose names start with ``_``, so markers are checked and written
through the Hadoop ``FileSystem`` of the root's URI (local, HDFS, ``s3a://``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from daily_rollup.schema import DAY_KEYS

MARKER = "_SUCCESS"


def day_path(root: str, day: dt.date) -> str:
    """``<root>/year=Y/month=M/day=D``; numbers are not zero-padded."""
    return f"{root.rstrip('/')}/year={day.year}/month={day.month}/day={day.day}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def marker_exists(spark: SparkSession, root: str, day: dt.date) -> bool:
    """True when the day's output folder holds its completion marker."""
    return path_exists(spark, f"{day_path(root, day)}/{MARKER}")


def write_marker(spark: SparkSession, root: str, day: dt.date) -> None:
    fs, p = _fs_path(spark, f"{day_path(root, day)}/{MARKER}")
    fs.create(p, True).close()


def write_markers(spark: SparkSession, root: str, days: Iterable[dt.date], parallelism: int = 16) -> None:
    """Marks many days complete. Each marker is one small object-store or
    file-system request, so they are issued from a few threads at once."""
    days = list(days)
    if not days:
        return
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(days)))) as pool:
        list(pool.map(lambda d: write_marker(spark, root, d), days))


def _glob_days(spark: SparkSession, pattern: str, levels_up: int) -> set[dt.date]:
    """Days named by the ``year=/month=/day=`` folders that a glob matches
    (``levels_up`` is how far the matched entry sits below the day folder)."""
    fs, p = _fs_path(spark, pattern)
    found = fs.globStatus(p)
    days: set[dt.date] = set()
    for status in found or []:
        path = status.getPath()
        for _ in range(levels_up):
            path = path.getParent()
        d, m, y = path.getName(), path.getParent().getName(), path.getParent().getParent().getName()
        try:
            days.add(dt.date(int(y.split("=", 1)[1]), int(m.split("=", 1)[1]), int(d.split("=", 1)[1])))
        except (IndexError, ValueError):
            continue
    return days


def marked_days(spark: SparkSession, root: str) -> set[dt.date]:
    """Every day under ``root`` whose folder holds its completion marker, in
    one glob listing rather than one request per day."""
    return _glob_days(spark, f"{root.rstrip('/')}/year=*/month=*/day=*/{MARKER}", 1)


def present_days(spark: SparkSession, root: str) -> set[dt.date]:
    """Every day that has a folder under ``root``, in one glob listing."""
    return _glob_days(spark, f"{root.rstrip('/')}/year=*/month=*/day=*", 0)


def scan_day_parquet(spark: SparkSession, root: str, day: dt.date, file_name: str | None = None) -> DataFrame:
    """One day's readings, read from its folder only (no listing of other days).

    The result has no ``year, month, day`` columns. A missing folder raises
    Spark's ``PATH_NOT_FOUND`` error.
    """
    path = day_path(root, day)
    if file_name:
        path = f"{path}/{file_name}"
    return spark.read.parquet(path)


def scan_days_parquet(spark: SparkSession, root: str, days: Iterable[dt.date]) -> DataFrame:
    """Several days' readings with their ``year, month, day`` columns, reading
    only those days' folders (which must exist; see :func:`present_days`)."""
    paths = [day_path(root, d) for d in days]
    if not paths:
        raise FileNotFoundError(f"no day folders under {root}")
    return spark.read.option("basePath", root).parquet(*paths)


def write_day_parquet(df: DataFrame, root: str, day: dt.date, compression: str = "none") -> None:
    """Replaces one day's folder with ``df`` and a ``_SUCCESS`` marker; other
    days are untouched."""
    df.write.mode("overwrite").option("compression", compression).parquet(day_path(root, day))


def write_days_parquet(df: DataFrame, root: str, compression: str = "none") -> None:
    """Replaces the folders of exactly the days present in ``df`` (which has
    ``year, month, day`` columns), in one job. Markers are written separately,
    after the job commits, by :func:`write_marker`."""
    (
        df.hint("rebalance", *DAY_KEYS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .partitionBy("year", "month", "day")
        .parquet(root)
    )
