"""File arrivals per hour, marking files whose content was already seen.

Whether a file repeats earlier content depends on every earlier file with
the same etag, across micro-batches.  That is kept as custom state per etag
(the earliest arrival seen) with ``applyInPandasWithState``; each file is
flagged once and appended to a sink, and the hourly counts are an aggregate
over that sink.  Groups are small (the files sharing one etag in one batch),
so the Python step handles a handful of rows per call, as plain tuples: a pandas
operation costs more than all else that is done for such a group.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from txnscope.streaming.checkpoints import resumable_checkpoint

FLAGGED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_us", T.LongType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("is_repeat", T.BooleanType()),
    ]
)
_STATE_SCHEMA = T.StructType([T.StructField("first_us", T.LongType()), T.StructField("first_name", T.StringType())])

# Ship this module's state function with the job, so Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _flag_repeats(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    files = [file for b in batches for file in zip(*(b[c].tolist() for c in ("arrived_us", "file_name", "size_bytes")))]
    first = min([*(file[:2] for file in files), *([state.get] if state.exists else [])])
    state.update(first)
    arrived_us, names, sizes = zip(*files)
    yield pd.DataFrame(
        {"file_name": names, "arrived_us": arrived_us, "size_bytes": sizes, "is_repeat": [file[:2] != first for file in files]}
    )


def flagged_files_stream(log: DataFrame) -> DataFrame:
    """One row per arriving file with ``is_repeat``: its etag belongs to a file that arrived earlier."""
    files = log.select(
        "file_name", F.unix_micros("arrived_at").alias("arrived_us"), "size_bytes", "etag"
    )
    return files.groupBy("etag").applyInPandasWithState(
        _flag_repeats, FLAGGED_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def start_flagging(log: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = (
        flagged_files_stream(log)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", resumable_checkpoint(log.sparkSession, checkpoint))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def arrivals_per_hour(spark: SparkSession, sink: str) -> DataFrame:
    """Files, bytes and repeated-content files per UTC arrival hour, from the flagged sink."""
    flagged = spark.read.schema(FLAGGED_SCHEMA).parquet(sink)
    hour = F.timestamp_seconds(F.floor(F.col("arrived_us") / F.lit(3_600_000_000)) * F.lit(3600))
    return flagged.groupBy(hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").cast("bigint").alias("total_bytes"),
        F.count_if("is_repeat").alias("repeat_files"),
    )
