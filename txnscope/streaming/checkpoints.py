"""Checkpoint folders that survive a stop at any point.

A query stopped while it writes its very first offset entry leaves a
checkpoint holding only a temporary file; Spark then refuses to start there.
Such a checkpoint recorded no progress (no batch was planned, so nothing
was committed to any sink).  Each query therefore uses ``<root>/attempt-N``:
the latest attempt that recorded an offset, or a new attempt when the
latest recorded none.  Earlier folders are left untouched.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def has_progress(spark: SparkSession, checkpoint: str) -> bool:
    """True when the checkpoint's offset log holds at least one complete entry."""
    return any(name.isdigit() for name in _children(spark, f"{checkpoint}/offsets"))


def resumable_checkpoint(spark: SparkSession, root: str) -> str:
    """The checkpoint folder a (re)started query should use under ``root``."""
    attempts = sorted(int(n.split("-", 1)[1]) for n in _children(spark, root) if n.startswith("attempt-") and n[8:].isdigit())
    if not attempts:
        return f"{root}/attempt-0"
    latest = attempts[-1]
    if has_progress(spark, f"{root}/attempt-{latest}") or not _children(spark, f"{root}/attempt-{latest}"):
        return f"{root}/attempt-{latest}"
    return f"{root}/attempt-{latest + 1}"
