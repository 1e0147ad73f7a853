"""Load jobs: landed files into the processed table, and the runs built on it.

The load copies every data row: no filter, cleaning or deduplication, and
the only change is typing by position.  Appending is the default, so
running a load twice doubles the table; ``overwrite=True`` replaces it
atomically instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.operators import history, quality, reports
from txnscope.operators.ordering import sort_orders
from txnscope.plans.inputs import Inputs, new_warehouse
from txnscope.sources.landed import TYPED_ROWS_SQL, data_lines, name_within, processed_columns, read_landed_lines, typed_rows
from txnscope.sources.tables import (
    LOADED,
    LOADED_WINDOWS,
    PROCESSED,
    QUALITY,
    QUALITY_HISTORY,
    RAW,
    RAW_TEXT,
    REGION_HISTORY,
    REGION_RESULTS,
    SALES_HISTORY,
    SALES_RESULTS,
    TableSpec,
    Warehouse,
    export_csv,
    import_csv,
)
from txnscope.schema import TXN_SCHEMA
from txnscope.session import stored, work_folder


def load_processed(lines: DataFrame, warehouse: Warehouse, overwrite: bool = False) -> None:
    """Declare the processed table if absent and load the typed data rows of ``lines`` into it."""
    warehouse.declare(PROCESSED)
    warehouse.write(processed_columns(typed_rows(lines, keep_position=False)), PROCESSED, overwrite)


def declare_raw(warehouse: Warehouse, lines_location: str) -> str:
    """Register the landed lines where they already are, as an external raw table (no copy)."""
    return warehouse.declare(RAW, location=lines_location)


def ingest_landed_files(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, overwrite: bool = False) -> DataFrame:
    """Load every data row of the landed files, typed, into the processed table; return the table."""
    wh = warehouse or new_warehouse(spark)
    load_processed(Inputs(spark, data_dir).lines, wh, overwrite)
    return wh.read(PROCESSED)


def run_ingest_and_report(lines_location: str, lines: DataFrame, warehouse: Warehouse, overwrite: bool = False) -> DataFrame:
    """Declare raw, processed and quality tables; load; then append the quality row and return it.

    The report is computed only after the load's write has finished, from the
    raw table and the processed table as stored.
    """
    raw_name = declare_raw(warehouse, lines_location)
    warehouse.declare(QUALITY)
    load_processed(lines, warehouse, overwrite)
    raw = warehouse.spark.table(raw_name)
    report = quality.quality_report(data_lines(raw), warehouse.read(PROCESSED))
    return warehouse.record(report, QUALITY)


def ingest_and_report(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, overwrite: bool = False) -> DataFrame:
    """The ingest run: load every landed file into the processed table, then report on the table."""
    inputs = Inputs(spark, data_dir)
    wh = warehouse or new_warehouse(spark)
    return run_ingest_and_report(inputs.path("txn_lines"), inputs.lines, wh, overwrite)


def end_to_end_run(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, overwrite: bool = False) -> DataFrame:
    """Landed files to all outputs: load, quality report, region ranking and top latest sales.

    Returns this run's top latest sales, in ranking order.
    """
    inputs = Inputs(spark, data_dir)
    wh = warehouse or new_warehouse(spark)
    run_ingest_and_report(inputs.path("txn_lines"), inputs.lines, wh, overwrite)
    return refresh_results(wh, overwrite)


def refresh_results(warehouse: Warehouse, overwrite: bool = False, k: int = 3) -> DataFrame:
    """Write the region ranking and the top latest sales of the stored processed table; return the latter, in order."""
    warehouse.declare(REGION_RESULTS)
    warehouse.declare(SALES_RESULTS)
    processed = warehouse.read(PROCESSED)
    warehouse.write(reports.region_risk(processed), REGION_RESULTS, overwrite)
    return warehouse.record(reports.top_latest_sales(processed, k), SALES_RESULTS, overwrite).orderBy(*sort_orders(reports.BY_AMOUNT))


def rebuild_from_csv_folder(spark: SparkSession, csv_folder: str, warehouse: Warehouse | None = None, overwrite: bool = False) -> DataFrame:
    """Load a folder of raw CSV files, then write the quality report, region ranking and top latest sales.

    Appends to all tables by default; with ``overwrite`` each of them is
    replaced.  Returns the loaded table: the processed rows with their file's
    path below the folder and line number.  The processed table is a view of it.
    """
    wh = warehouse or new_warehouse(spark)
    wh.declare(RAW_TEXT, location=csv_folder, fmt="text")
    for spec in (LOADED, QUALITY):
        wh.declare(spec)
    wh.declare_view(PROCESSED, LOADED)
    lines = read_landed_lines(spark, csv_folder).withColumn("file_name", name_within(spark, csv_folder))
    wh.write(typed_rows(lines), LOADED, overwrite)
    wh.write(quality.quality_report(data_lines(lines), wh.read(PROCESSED)), QUALITY, overwrite)
    refresh_results(wh, overwrite)
    return wh.read(LOADED)


def results_history_by_load_month(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Replay the loads month by month and keep each month's quality report, region ranking and top latest sales.

    Each of the three history tables is replaced.  Returns the top latest sales by month.
    """
    inputs = Inputs(spark, data_dir)
    wh = warehouse or new_warehouse(spark)
    months = stored(history.load_months(inputs.landing_files), "load-months")
    last = months.agg(F.max(history.MONTH)).first()[0]
    arrivals = inputs.landing_files.select("file_name", history.arrival_month(F.col("arrived_at")).alias(history.MONTH))
    rows = typed_rows(inputs.lines.join(arrivals, "file_name"), keep_position=False, carry=(history.MONTH,))
    rows = stored(rows.select(history.MONTH, "transaction_type", "receiving_address", "amount", "timestamp", "location_region", "risk_score"), "load-history")
    for spec, report in (
        (QUALITY_HISTORY, history.quality_by_month(rows, months)),
        (REGION_HISTORY, history.region_risk_by_month(rows, months, last)),
        (SALES_HISTORY, history.top_latest_sales_by_month(rows, months, last)),
    ):
        wh.declare(spec)
        wh.replace(report, spec)
    return wh.read(SALES_HISTORY)


def append_twice(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append the same typed load twice: every row ends up exactly twice."""
    lines = Inputs(spark, data_dir).lines
    wh = warehouse or new_warehouse(spark)
    load_processed(lines, wh)
    load_processed(lines, wh)
    return wh.read(PROCESSED)


def overwrite_reload(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Start from txn as the processed table (registered where it lies), then reload with overwrite, twice."""
    inputs = Inputs(spark, data_dir)
    wh = warehouse or new_warehouse(spark)
    wh.declare(PROCESSED, location=inputs.path("txn"))
    load_processed(inputs.lines, wh, overwrite=True)
    load_processed(inputs.lines, wh, overwrite=True)
    return wh.read(PROCESSED)


def csv_export_round_trip(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Export txn as CSV files with a header into a folder (replacing it) and read them back."""
    target = folder or work_folder(spark, "csv-export")
    export_csv(Inputs(spark, data_dir).txn, target)
    return import_csv(spark, target, TXN_SCHEMA)


def ingest_skipping_resent_files(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load typed rows of all files except re-sent copies; record the skipped copies.

    Returns the loaded rows with their file name and line number.
    """
    inputs = Inputs(spark, data_dir)
    wh = warehouse or new_warehouse(spark)
    flags = quality.resent_files(inputs.landing_files)
    copies = flags.where("is_copy").select("file_name")
    kept = typed_rows(inputs.lines).join(copies, "file_name", "left_anti")
    wh.declare(PROCESSED)
    wh.append(processed_columns(kept), PROCESSED)
    skipped = TableSpec(
        "skipped_resent_files",
        flags.schema,
        "Landed files not loaded because their content repeats an earlier file",
    )
    wh.declare(skipped)
    wh.append(flags.where(F.col("is_copy")), skipped)
    return kept


def _utc(moment: dt.datetime) -> dt.datetime:
    """A datetime without a zone is taken as UTC, whatever the session or process time zone."""
    return moment if moment.tzinfo is not None else moment.replace(tzinfo=dt.timezone.utc)


def files_in_window(landing_files: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Files with start <= arrived_at < end; datetimes without a zone are UTC."""
    low, high = F.lit(_utc(start)), F.lit(_utc(end))
    return landing_files.where((F.col("arrived_at") >= low) & (F.col("arrived_at") < high))


def backfill_window(
    lines: DataFrame,
    landing_files: DataFrame,
    warehouse: Warehouse,
    start: dt.datetime,
    end: dt.datetime,
) -> DataFrame:
    """(Re)load the files that arrived in [start, end) into the processed table; return their rows.

    Rows are stored by window, with their source; the processed table is a
    view of all windows.  A rerun replaces its own window's rows atomically,
    so reruns never append twice and other windows stay as they are.
    """
    selected = files_in_window(landing_files, start, end).select("file_name")
    rows = typed_rows(lines).join(selected, "file_name", "left_semi")
    window = f"{_utc(start).astimezone(dt.timezone.utc).isoformat()}/{_utc(end).astimezone(dt.timezone.utc).isoformat()}"
    warehouse.declare(LOADED_WINDOWS)
    warehouse.declare_view(PROCESSED, LOADED_WINDOWS)
    warehouse.replace_partition(rows, LOADED_WINDOWS, window)
    return warehouse.read(LOADED_WINDOWS).where(F.col("arrival_window") == window).drop("arrival_window")


def backfill_arrival_window(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime = dt.datetime(2000, 1, 1),
    end: dt.datetime = dt.datetime(2100, 1, 1),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the landed files that arrived in [start, end); by default a window spanning all arrivals."""
    inputs = Inputs(spark, data_dir)
    wh = warehouse or new_warehouse(spark)
    return backfill_window(inputs.lines, inputs.landing_files, wh, start, end)


# ---------------------------------------------------------------------------
# What the load jobs leave behind, in plain SQL (DuckDB dialect) over views
# named after the input tables.

_TXN_COLUMN_LIST = ", ".join(f.name for f in TXN_SCHEMA.fields)

INGEST_LANDED_FILES_SQL = f"SELECT {_TXN_COLUMN_LIST} FROM ({TYPED_ROWS_SQL}) AS typed"

APPEND_TWICE_SQL = f"{INGEST_LANDED_FILES_SQL}\nUNION ALL\n{INGEST_LANDED_FILES_SQL}"

OVERWRITE_RELOAD_SQL = INGEST_LANDED_FILES_SQL

INGEST_AND_REPORT_SQL = f"""SELECT count(*) AS source_table_row_count, count(*) AS destination_table_row,
       CASE WHEN count(*) = 0 THEN NULL ELSE 1.0 END AS integrity,
       count(*) FILTER (WHERE location_region IS NOT NULL
                        AND location_region NOT IN ('Europe', 'South America', 'Asia', 'Africa', 'North America'))
         AS rows_with_errors
FROM ({TYPED_ROWS_SQL}) AS typed"""

END_TO_END_RUN_SQL = f"""SELECT receiving_address, amount, timestamp FROM (
  SELECT receiving_address, amount, timestamp,
         row_number() OVER (PARTITION BY receiving_address
                            ORDER BY timestamp DESC NULLS LAST, amount DESC NULLS LAST) AS rn
  FROM ({TYPED_ROWS_SQL}) AS typed WHERE transaction_type = 'sale') AS ranked
WHERE rn = 1
ORDER BY amount DESC NULLS LAST, receiving_address ASC NULLS LAST
LIMIT 3"""

CSV_EXPORT_ROUND_TRIP_SQL = "SELECT * FROM txn"

INGEST_SKIPPING_RESENT_FILES_SQL = f"""SELECT * FROM ({TYPED_ROWS_SQL}) AS typed
WHERE file_name NOT IN (
  SELECT file_name FROM landing_files AS a
  WHERE EXISTS (SELECT 1 FROM landing_files AS b
                WHERE b.etag = a.etag
                  AND (b.arrived_at < a.arrived_at OR (b.arrived_at = a.arrived_at AND b.file_name < a.file_name))))"""

BACKFILL_ARRIVAL_WINDOW_SQL = f"""SELECT * FROM ({TYPED_ROWS_SQL}) AS typed
WHERE file_name IN (SELECT file_name FROM landing_files
                    WHERE arrived_at >= TIMESTAMPTZ '2000-01-01 00:00:00+00'
                      AND arrived_at < TIMESTAMPTZ '2100-01-01 00:00:00+00')"""

_RUNS_SQL = """runs AS (SELECT DISTINCT CAST(date_trunc('month', arrived_at) AS DATE) AS run_month FROM landing_files)"""
_COVERED_SQL = f"""covered AS (
  SELECT runs.run_month, typed.* FROM runs
  JOIN landing_files AS l ON CAST(date_trunc('month', l.arrived_at) AS DATE) <= runs.run_month
  JOIN ({TYPED_ROWS_SQL}) AS typed ON typed.file_name = l.file_name)"""

RESULTS_HISTORY_BY_LOAD_MONTH_SQL = f"""WITH {_RUNS_SQL}, {_COVERED_SQL},
latest AS (
  SELECT *, row_number() OVER (PARTITION BY run_month, receiving_address
                               ORDER BY timestamp DESC NULLS LAST, amount DESC NULLS LAST) AS rn
  FROM covered WHERE transaction_type = 'sale'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_month
                               ORDER BY amount DESC NULLS LAST, receiving_address ASC NULLS LAST) AS rank
  FROM latest WHERE rn = 1)
SELECT run_month, CAST(rank AS INTEGER) AS rank, receiving_address, amount, timestamp FROM ranked WHERE rank <= 3"""

REGION_RISK_BY_LOAD_MONTH_SQL = f"""WITH {_RUNS_SQL}, {_COVERED_SQL}
SELECT run_month, location_region, avg(risk_score) AS avg_risk_score FROM covered GROUP BY ALL"""

QUALITY_BY_LOAD_MONTH_SQL = f"""WITH {_RUNS_SQL}, {_COVERED_SQL}
SELECT run_month, count(file_name) AS source_table_row_count, count(file_name) AS destination_table_row,
       CASE WHEN count(file_name) > 0 THEN 1.0::DOUBLE END AS integrity,
       count(*) FILTER (WHERE location_region NOT IN ('Europe', 'South America', 'Asia', 'Africa', 'North America')) AS rows_with_errors
FROM runs LEFT JOIN covered USING (run_month) GROUP BY run_month"""
