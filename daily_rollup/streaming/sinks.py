"""Exactly-once sinks for streaming results and readers of their current state.

``BatchFolders`` is a ``foreachBatch`` writer: micro-batch ``n`` goes to
``<root>/batch_id=n`` with overwrite, so a batch replayed after a failure
replaces its own earlier attempt and nothing is counted twice.

* For update-mode aggregations each folder holds the keys changed in that
  batch; the current result is the newest row per key
  (:func:`read_latest_by_key`, a partial ``max_by`` aggregate).
* For append-only outputs every folder holds new rows (:func:`read_all`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daily_rollup.sources.day_folders import path_exists


class BatchFolders:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def folder(self, batch_id: int) -> str:
        return f"{self.root}/batch_id={batch_id}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(self.folder(batch_id))


def run_to_end(stream_writer, checkpoint: str):
    """Starts a query that processes everything available now, then stops;
    rerunning with the same checkpoint resumes after the last committed batch."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _read(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, root):
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("batch_id", T.IntegerType())]))
    return spark.read.parquet(root)


def read_all(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    return _read(spark, root, schema).select(*schema.fieldNames())


def read_latest_by_key(spark: SparkSession, root: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    cols = schema.fieldNames()
    df = _read(spark, root, schema)
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_row"))
    return latest.select("_row.*")
