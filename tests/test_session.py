"""Intermediate results written by the session helpers."""

import time
from pathlib import Path

from pyspark.sql import functions as F

from txnscope.session import checkpointed, stored


def _shuffle_files(spark) -> set[Path]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {file for folder in disk.localDirs() for file in Path(folder.getPath()).rglob("shuffle_*")}


def test_written_rows_leave_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    counts = spark.range(1000, numPartitions=4).groupBy((F.col("id") % 10).alias("k")).count()
    for rows in (checkpointed(counts), stored(counts, "session-test")):
        assert sorted(map(tuple, rows.collect())) == [(k, 100) for k in range(10)]
    deadline = time.time() + 20
    while (left := _shuffle_files(spark) - before) and time.time() < deadline:
        time.sleep(0.1)
    assert not left
