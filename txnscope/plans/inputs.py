"""Access to the input tables of a data folder and a per-run warehouse."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from txnscope.session import work_folder
from txnscope.sources.tables import Warehouse, load_table


class Inputs:
    """The input tables of one data folder, read lazily as Parquet."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.folder, name)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @property
    def txn(self) -> DataFrame:
        return self.table("txn")

    @property
    def lines(self) -> DataFrame:
        return self.table("txn_lines")

    @property
    def landing_files(self) -> DataFrame:
        return self.table("landing_files")

    @property
    def domain_values(self) -> DataFrame:
        return self.table("domain_values")


def new_warehouse(spark: SparkSession, purpose: str = "warehouse") -> Warehouse:
    """An empty warehouse database of its own under the shared folder."""
    root = work_folder(spark, purpose)
    return Warehouse(spark, root, database=f"txnscope_{uuid.uuid4().hex[:12]}")
