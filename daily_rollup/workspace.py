"""Where jobs put the folders and tables they create.

Every writing job gets a fresh folder under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), so runs never collide and executors on any
machine can read what another wrote. A session without that setting gets a
private temporary folder only when it runs in local mode; on a cluster the
setting is required.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="daily-rollup-")
        spark.sparkContext.setCheckpointDir(base)
        return base
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root (not created yet)."""
    return f"{shared_root(spark)}/daily_rollup/{name}-{uuid.uuid4().hex[:12]}"


def fresh_table_name(name: str) -> str:
    return f"{name}_{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Makes ``DataFrame.checkpoint()`` usable: sets the context's folder from
    the shared root when it has none yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/daily_rollup/checkpoints")


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Switches a setting of the session for the time of a ``with`` block."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
