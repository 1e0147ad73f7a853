"""Small helpers shared by the corpus operators: reading tables, row keys and written intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.session import checkpointed, ship_package, shuffles_dropped, work_folder

NO_ID = -(2**63)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents")


def row_key() -> list[Column]:
    """Two columns, ``id_key`` and ``text_key``, that tell documents apart.

    doc_id alone does so in a clean table.  The text's short hash also parts rows
    that repeat a doc_id with another text, and rows without a doc_id.
    """
    return [
        F.coalesce(F.col("doc_id"), F.lit(NO_ID)).alias("id_key"),
        F.hash("text").alias("text_key"),
    ]


def written(df: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder, so that later steps start from them."""
    return checkpointed(df)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written once as a compressed table under the shared folder; for intermediate results with texts."""
    folder = work_folder(df.sparkSession, purpose)
    with shuffles_dropped(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
