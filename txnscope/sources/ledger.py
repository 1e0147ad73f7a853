"""Loads that are committed once, across all tables that they fill.

A load writes its results to a new folder and then commits with one small file in the
ledger.  Only committed loads are read, so a stop before the commit leaves the tables as
they were, and the same load can simply run again.  A stop after it changes nothing
either: a load whose number is in the ledger is not written a second time.

Results that can be merged (counts, sums, latest rows) are kept per load.  A refresh merges
these small parts instead of reading old rows again.  Every ``MERGE_EVERY`` loads, one of them
writes the merged state of all, and readers leave out the parts before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession

MERGE_EVERY = 16
_ENTRY = "number bigint, folder string, merged boolean, source_rows bigint, loaded_rows bigint, rows_with_errors bigint"


class LoadLedger:
    """The committed loads under ``root``, a folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._entries = jvm.org.apache.hadoop.fs.Path(f"{self.root}/ledger")
        self._entries.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(self._entries)

    def loads(self) -> list[Row]:
        """One entry per committed load, in order."""
        return sorted(set(self.spark.read.schema(_ENTRY).json(f"{self.root}/ledger").collect()))

    def __contains__(self, number: int) -> bool:
        return any(load.number == number for load in self.loads())

    def start(self, number: int) -> str:
        """A new folder for the results of a load."""
        return f"{self.root}/load-{number:09d}-{uuid.uuid4().hex[:12]}"

    def commit(self, number: int, folder: str, merged: bool = False, counts: tuple[int, int, int] = (0, 0, 0)) -> None:
        """Make a load's results count.  ``counts``: its source rows, loaded rows and rows with errors."""
        entry = self.spark.createDataFrame([(number, folder, merged, *counts)], _ENTRY)
        entry.coalesce(1).write.mode("append").json(f"{self.root}/ledger")

    def folders(self, table: str) -> dict[str, str]:
        """Where each load's rows of a table lie."""
        return {f"{load.number:09d}": f"{load.folder}/{table}" for load in self.loads()}

    def rows(self, table: str, schema: str) -> DataFrame:
        """The rows of a table over all committed loads."""
        paths = list(self.folders(table).values())
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def parts(self, table: str, schema: str) -> DataFrame:
        """The parts of a mergeable table that still count: those from the last merged one on."""
        loads = self.loads()
        first = max((i for i, load in enumerate(loads) if load.merged), default=0)
        paths = [f"{load.folder}/{table}" for load in loads[first:]]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def merges_now(self) -> bool:
        """Whether the next load should write the merged state of all loads."""
        return (len(self.loads()) + 1) % MERGE_EVERY == 0

    def write_part(self, part: DataFrame, folder: str, table: str, schema: str, merge: Callable[[DataFrame], DataFrame], merged: bool) -> None:
        """Write a load's part of a mergeable table; with ``merged``, together with all earlier parts."""
        if merged:
            part = merge(self.parts(table, schema).unionByName(part))
        part.write.parquet(f"{folder}/{table}")
