"""Reports kept current while transactions or landed files stream in.

Each report is a streaming aggregation whose state lives in the query's
checkpoint, so it survives restarts and never rescans earlier input.  After
every micro-batch the full current result (``complete`` mode) is handed to a
writer that replaces a table atomically (``Warehouse.replace``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnscope.streaming.checkpoints import resumable_checkpoint

from txnscope.functions.parse import field_at, split_fields
from txnscope.functions.predicates import SECONDS_MAX, SECONDS_MIN
from txnscope.operators.analytics import MAX_EPOCH_SECOND
from txnscope.operators.quality import region_error
from txnscope.schema import TXN_COLUMNS
from txnscope.sources.landed import data_lines, typed_rows


def start_snapshots(
    aggregated: DataFrame,
    on_snapshot: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Run ``on_snapshot(current_result, batch_id)`` after every micro-batch of a streaming aggregate."""
    writer = (
        aggregated.writeStream.outputMode("complete")
        .option("checkpointLocation", resumable_checkpoint(aggregated.sparkSession, checkpoint))
        .foreachBatch(on_snapshot)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def region_risk_state(txn: DataFrame) -> DataFrame:
    """Mean risk_score per exact region value over all rows received so far."""
    return txn.groupBy("location_region").agg(F.avg("risk_score").alias("avg_risk_score"))


def quality_counts_state(lines: DataFrame, log: DataFrame) -> DataFrame:
    """One row over all files received: data_rows, rows_with_errors, files_seen (files without lines too)."""
    region = field_at(split_fields(F.col("line")), TXN_COLUMNS.index("location_region"))
    rows = data_lines(lines).select(F.lit(1).alias("_row"), region_error(region).cast("int").alias("_error"), F.lit(0).alias("_file"))
    files = log.select(F.lit(0).alias("_row"), F.lit(0).alias("_error"), F.lit(1).alias("_file"))
    return rows.unionByName(files).agg(
        F.coalesce(F.sum("_row"), F.lit(0)).cast("bigint").alias("data_rows"),
        F.coalesce(F.sum("_error"), F.lit(0)).cast("bigint").alias("rows_with_errors"),
        F.coalesce(F.sum("_file"), F.lit(0)).cast("bigint").alias("files_seen"),
    )


def distinct_rows_stream(lines: DataFrame, within: str | None = None) -> DataFrame:
    """Typed rows passed on the first time their 13 values occur (NULL equals NULL, NaN equals NaN).

    By default the seen-row state keeps every distinct row, which is what
    "however late" requires; it lives in the checkpoint and grows with the
    number of distinct rows.  With ``within`` (e.g. "7 days") the state is
    bounded instead: a copy is dropped only if it arrives before the event-time
    watermark (largest transaction time seen minus ``within``) has passed the
    first copy, and rows without a plausible epoch-second timestamp are passed
    on as they come.
    """
    rows = typed_rows(lines, keep_position=False)
    if within is None:
        return rows.dropDuplicates(TXN_COLUMNS)
    plausible = F.col("timestamp").between(SECONDS_MIN, SECONDS_MAX)
    timed = rows.where(plausible).withColumn("_event_time", F.timestamp_seconds("timestamp"))
    deduped = timed.withWatermark("_event_time", within).dropDuplicatesWithinWatermark(TXN_COLUMNS).drop("_event_time")
    return deduped.unionByName(rows.where(~plausible | F.col("timestamp").isNull()))


def hour_start(epoch_seconds: Column) -> Column:
    return F.timestamp_seconds(F.floor(epoch_seconds / F.lit(3600)) * F.lit(3600))


def hourly_volume_state(lines: DataFrame) -> DataFrame:
    """Rows and amount per event-time hour, updated whenever rows of that hour arrive (no lateness cut)."""
    rows = typed_rows(lines, keep_position=False)
    rows = rows.where(F.col("timestamp").between(0, MAX_EPOCH_SECOND))
    return rows.groupBy(hour_start(F.col("timestamp")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount")
    )


def hourly_volume_watermarked(lines: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Rows and amount per event-time hour with bounded state (``append`` mode).

    An hour is emitted once the watermark (largest event time seen in earlier
    batches minus ``lateness``) passes its end, and its state is dropped;
    rows for an emitted hour are dropped when they arrive.  As in any Spark
    watermark, a late row that arrives while its hour is still open counts.  Only
    plausible epoch seconds (years 2000 to 2100) take part, so a stray
    far-future or millisecond value cannot close every window at once.
    """
    rows = typed_rows(lines, keep_position=False)
    rows = rows.where(F.col("timestamp").between(SECONDS_MIN, SECONDS_MAX))
    rows = rows.select(F.timestamp_seconds("timestamp").alias("event_time"), "amount")
    windows = (
        rows.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount"))
    )
    return windows.select(F.col("window.start").alias("hour_start"), "txn_count", "total_amount")


def rows_without_hour(lines: DataFrame) -> DataFrame:
    """Typed rows that ``hourly_volume_watermarked`` leaves out, with their file and line number."""
    return typed_rows(lines).where(~F.coalesce(F.col("timestamp").between(SECONDS_MIN, SECONDS_MAX), F.lit(False)))


def late_rows_by_arrival_day_state(lines: DataFrame, allowance_seconds: int = 86_400) -> DataFrame:
    """Per UTC arrival day: data rows and rows older than ``allowance_seconds`` when their file arrived."""
    rows = typed_rows(lines, keep_position=False, carry=("arrived_at",))
    arrived = F.unix_seconds("arrived_at")
    late = F.col("timestamp").isNotNull() & (F.try_subtract(arrived, F.col("timestamp")) > allowance_seconds)
    day = F.date_from_unix_date(F.floor(arrived / F.lit(86400)).cast("int"))
    return rows.groupBy(day.alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("data_rows"), F.count_if(late).alias("late_rows")
    )
