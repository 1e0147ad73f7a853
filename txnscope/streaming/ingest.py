"""Load landed files into the processed table as they arrive.

The load is a file-sink streaming query.  Its checkpoint records which
files were taken and which output files each micro-batch committed, so:

* a restart loads only files that were not loaded yet;
* a batch interrupted during its write is redone, and readers never see its
  partial files (the sink's log lists only committed files);
* a run with no new file adds nothing.

The sink folder belongs to the stream alone; batch appends go elsewhere,
because files added behind the sink's log would be invisible to readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnscope.streaming.checkpoints import resumable_checkpoint

from txnscope.schema import LOADED_SCHEMA, TXN_COLUMNS
from txnscope.sources.landed import typed_rows


def start_ingest(lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start appending the typed data rows of streamed lines, with their file and line number, to the Parquet folder ``sink``."""
    writer = (
        typed_rows(lines)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", resumable_checkpoint(lines.sparkSession, checkpoint))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def loaded_rows(spark: SparkSession, sink: str) -> DataFrame:
    """The committed rows of the sink, with file name and line number."""
    return spark.read.schema(LOADED_SCHEMA).parquet(sink)


def processed_rows(spark: SparkSession, sink: str) -> DataFrame:
    """The committed rows of the sink as the 13 processed columns."""
    return loaded_rows(spark, sink).select(*TXN_COLUMNS)


def per_file_ledger(spark: SparkSession, sink: str, landing_files: DataFrame) -> DataFrame:
    """Rows loaded per landed file (0 for files that gave none)."""
    counts = loaded_rows(spark, sink).groupBy("file_name").agg(F.count(F.lit(1)).alias("_n"))
    joined = landing_files.select("file_name").join(counts, "file_name", "left")
    return joined.select("file_name", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("rows_loaded"))
