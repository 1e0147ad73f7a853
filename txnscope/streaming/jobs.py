"""Streaming jobs run to the end of the available input (``availableNow``).

Each job keeps its checkpoints and sinks under ``work`` (a folder on shared
storage) and returns the final result as a batch DataFrame.  Deployed with a
processing-time trigger instead, the same queries run continuously.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from txnscope.operators.ordering import sort_orders
from txnscope.operators.reports import BY_AMOUNT, BY_RISK
from txnscope.schema import TXN_COLUMNS, TXN_SCHEMA
from txnscope.sources.ledger import LoadLedger
from txnscope.sources.tables import PROCESSED, REGION_RESULTS, SALES_RESULTS, TableSpec, Warehouse
from txnscope.streaming import arrivals, ingest, reports, results
from txnscope.streaming.checkpoints import resumable_checkpoint
from txnscope.streaming.ingest import run_until_done
from txnscope.streaming.lines import read_lines_stream, read_log_stream


def read_txn_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Processed transactions arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(TXN_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder).select(*TXN_COLUMNS)


def _snapshot_table(name: str, frame: DataFrame, comment: str) -> TableSpec:
    return TableSpec(name, frame.schema, comment)


def _replace_into(warehouse: Warehouse, spec: TableSpec):
    def write(snapshot: DataFrame, batch_id: int) -> None:
        warehouse.replace(snapshot, spec)

    return write


def _append(rows: DataFrame, sink: str, checkpoint: str) -> None:
    """Append streamed rows to a Parquet folder until the input ends."""
    writer = rows.writeStream.format("parquet").outputMode("append").trigger(availableNow=True)
    run_until_done(writer.option("checkpointLocation", resumable_checkpoint(rows.sparkSession, checkpoint)).start(sink))


def add_to_results(txn: DataFrame, ledger: LoadLedger, checkpoint: str, after_load: Callable[[], None] = lambda: None) -> None:
    """Write what each batch of streamed transactions adds to the results, for the regions and receivers in it only."""

    def load(batch: DataFrame, number: int) -> None:
        if number not in ledger:
            folder, merged = ledger.start(number), ledger.merges_now()
            results.write_parts(ledger, folder, batch, merged)
            ledger.commit(number, folder, merged)
        after_load()

    writer = txn.writeStream.foreachBatch(load).trigger(availableNow=True)
    run_until_done(writer.option("checkpointLocation", resumable_checkpoint(txn.sparkSession, checkpoint)).start())


def load_landed_stream(spark: SparkSession, lines_folder: str, work: str, files_per_trigger: int | None = None) -> DataFrame:
    """Load every landed file once into the stream's processed folder; return the 13 processed columns."""
    lines = read_lines_stream(spark, lines_folder, files_per_trigger)
    run_until_done(ingest.start_ingest(lines, f"{work}/processed", f"{work}/checkpoints/ingest"))
    return ingest.processed_rows(spark, f"{work}/processed")


def maintain_region_risk(spark: SparkSession, txn_folder: str, work: str, warehouse: Warehouse, files_per_trigger: int | None = None) -> DataFrame:
    state = reports.region_risk_state(read_txn_stream(spark, txn_folder, files_per_trigger))
    warehouse.declare(REGION_RESULTS)
    run_until_done(reports.start_snapshots(state, _replace_into(warehouse, REGION_RESULTS), f"{work}/checkpoints/region"))
    return warehouse.read(REGION_RESULTS).orderBy(*sort_orders(BY_RISK))


def maintain_latest_sales(spark: SparkSession, txn_folder: str, work: str, files_per_trigger: int | None = None) -> DataFrame:
    """Keep every receiver's latest sale; a batch writes only the receivers that it touches."""
    ledger = LoadLedger(spark, f"{work}/latest")
    add_to_results(read_txn_stream(spark, txn_folder, files_per_trigger), ledger, f"{work}/checkpoints/latest")
    return results.latest_sales(ledger)


def maintain_top_latest_sales(
    spark: SparkSession, txn_folder: str, work: str, warehouse: Warehouse, files_per_trigger: int | None = None, k: int = 3
) -> DataFrame:
    ledger = LoadLedger(spark, f"{work}/top")
    warehouse.declare(SALES_RESULTS)

    def publish() -> None:
        warehouse.replace(results.top_latest_sales(ledger, k), SALES_RESULTS)

    add_to_results(read_txn_stream(spark, txn_folder, files_per_trigger), ledger, f"{work}/checkpoints/top", publish)
    return warehouse.read(SALES_RESULTS).orderBy(*sort_orders(BY_AMOUNT))


def maintain_quality_counts(
    spark: SparkSession, lines_folder: str, log_folder: str, work: str, warehouse: Warehouse, files_per_trigger: int | None = None
) -> DataFrame:
    state = reports.quality_counts_state(read_lines_stream(spark, lines_folder, files_per_trigger), read_log_stream(spark, log_folder, files_per_trigger))
    spec = _snapshot_table("stream_quality_counts", state, "Running quality counts over landed files")
    warehouse.declare(spec)
    run_until_done(reports.start_snapshots(state, _replace_into(warehouse, spec), f"{work}/checkpoints/quality"))
    return warehouse.read(spec)


def dedupe_landed_stream(spark: SparkSession, lines_folder: str, work: str, warehouse: Warehouse, files_per_trigger: int | None = None) -> DataFrame:
    """Append each distinct typed row once to the processed table, which lies where the stream writes; return the table.

    The warehouse must not have a processed table elsewhere.
    """
    rows = reports.distinct_rows_stream(read_lines_stream(spark, lines_folder, files_per_trigger))
    _append(rows, f"{work}/distinct", f"{work}/checkpoints/dedupe")
    warehouse.declare(PROCESSED, location=f"{work}/distinct")
    spark.catalog.refreshTable(warehouse.name(PROCESSED))
    return warehouse.read(PROCESSED)


def maintain_hourly_volume(spark: SparkSession, lines_folder: str, work: str, warehouse: Warehouse, files_per_trigger: int | None = None) -> DataFrame:
    state = reports.hourly_volume_state(read_lines_stream(spark, lines_folder, files_per_trigger))
    spec = _snapshot_table("hourly_volume", state, "Transactions per event-time hour")
    warehouse.declare(spec)
    run_until_done(reports.start_snapshots(state, _replace_into(warehouse, spec), f"{work}/checkpoints/hourly"))
    return warehouse.read(spec)


def hourly_volume_watermarked(
    spark: SparkSession, lines_folder: str, work: str, files_per_trigger: int | None = None, lateness: str = "2 days"
) -> DataFrame:
    """Closed hours appended to a sink as the watermark passes them; returns the sink's rows.

    Rows without a plausible time belong to no hour; they are kept in ``<work>/without_hour``.
    """
    lines = read_lines_stream(spark, lines_folder, files_per_trigger)
    windows = reports.hourly_volume_watermarked(lines, lateness)
    _append(windows, f"{work}/hourly_closed", f"{work}/checkpoints/hourly_wm")
    _append(reports.rows_without_hour(lines), f"{work}/without_hour", f"{work}/checkpoints/without_hour")
    return spark.read.schema(windows.schema).parquet(f"{work}/hourly_closed")


def maintain_late_rows_by_arrival_day(
    spark: SparkSession, lines_folder: str, work: str, warehouse: Warehouse, files_per_trigger: int | None = None
) -> DataFrame:
    state = reports.late_rows_by_arrival_day_state(read_lines_stream(spark, lines_folder, files_per_trigger))
    spec = _snapshot_table("late_rows_by_arrival_day", state, "Data rows and late rows per arrival day")
    warehouse.declare(spec)
    run_until_done(reports.start_snapshots(state, _replace_into(warehouse, spec), f"{work}/checkpoints/late"))
    return warehouse.read(spec)


def file_arrivals(spark: SparkSession, log_folder: str, work: str, files_per_trigger: int | None = None) -> DataFrame:
    log = read_log_stream(spark, log_folder, files_per_trigger)
    run_until_done(arrivals.start_flagging(log, f"{work}/flagged", f"{work}/checkpoints/arrivals"))
    return arrivals.arrivals_per_hour(spark, f"{work}/flagged")


def refresh_results(
    spark: SparkSession,
    txn_folder: str,
    lines_folder: str,
    work: str,
    warehouse: Warehouse,
    files_per_trigger: int | None = None,
    k: int = 3,
) -> DataFrame:
    """Keep both result tables equal to the reports over the whole processed table.

    The processed table is what lies in ``txn_folder`` plus the rows the
    streaming load appends to its sink.  A second query streams both folders and
    adds each batch to the results; then the result tables are replaced
    (never appended).  No batch rescans earlier rows, and a later call with
    the same ``work`` folder takes up only new files.
    """
    lines = read_lines_stream(spark, lines_folder, files_per_trigger)
    run_until_done(ingest.start_ingest(lines, f"{work}/processed_stream", f"{work}/checkpoints/ingest"))
    ledger = LoadLedger(spark, f"{work}/results")
    warehouse.declare(REGION_RESULTS)
    warehouse.declare(SALES_RESULTS)

    def publish() -> None:
        warehouse.replace(results.region_risk(ledger), REGION_RESULTS)
        warehouse.replace(results.top_latest_sales(ledger, k), SALES_RESULTS)

    processed = read_txn_stream(spark, txn_folder).unionByName(read_txn_stream(spark, f"{work}/processed_stream"))
    add_to_results(processed, ledger, f"{work}/checkpoints/results", publish)
    return warehouse.read(SALES_RESULTS).orderBy(*sort_orders(BY_AMOUNT))


__all__ = [
    "read_txn_stream",
    "load_landed_stream",
    "maintain_region_risk",
    "maintain_latest_sales",
    "maintain_top_latest_sales",
    "maintain_quality_counts",
    "dedupe_landed_stream",
    "maintain_hourly_volume",
    "hourly_volume_watermarked",
    "maintain_late_rows_by_arrival_day",
    "file_arrivals",
    "refresh_results",
]
