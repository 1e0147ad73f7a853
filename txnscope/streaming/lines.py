"""Landed lines and the landing log as streams.

A landed file reaches a stream as rows, one per line, so many tasks share a large file and
no task ever holds a whole one.  The landing log is a stream of its own, with one row per file;
it also names the files that have no lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LANDED_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)
LANDING_LOG = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("etag", T.StringType()),
    ]
)


def _read_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def read_lines_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming landed lines from Parquet files in ``folder``, oldest file first."""
    return _read_stream(spark, folder, LANDED_LINES, files_per_trigger)


def read_log_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landing log as a stream, from Parquet files in ``folder``."""
    return _read_stream(spark, folder, LANDING_LOG, files_per_trigger)
