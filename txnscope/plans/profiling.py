"""Profiling jobs: table summaries, head samples and first-seen region lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnscope.operators import profile
from txnscope.plans.inputs import Inputs
from txnscope.schema import TXN_COLUMNS, TXN_FIELDS
from txnscope.session import work_folder
from txnscope.sources.landed import FILE_ORDER, TYPED_ROWS_SQL, typed_rows, with_file_order
from txnscope.sources.tables import export_csv


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (NULL, or NaN for doubles) per column of the processed table, in schema order."""
    return profile.null_counts(Inputs(spark, data_dir).txn)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the processed table."""
    return profile.shape(Inputs(spark, data_dir).txn)


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type and count of present values per column of the processed table."""
    return profile.column_info(Inputs(spark, data_dir).txn)


def ordered_landed_rows(inputs: Inputs) -> DataFrame:
    """Typed landed data rows with the columns that define file order (every row joined to the log)."""
    return with_file_order(typed_rows(inputs.lines), inputs.landing_files)


def head_in_file_order(typed: DataFrame, landing_files: DataFrame, n: int = 5000) -> DataFrame:
    """The first ``n`` typed rows in file order (arrival, file name, line), numbered from 1.

    Only the files that can hold those rows are read again: rows are counted
    per file (a partial aggregate), the first ``n`` files in arrival order
    are kept (a top-n, so at most ``n`` rows), and of those only the files
    whose earlier files hold fewer than ``n`` rows.  That list is bounded by
    ``n`` and broadcast; no step joins every landed line with the log.
    """
    per_file = typed.groupBy("file_name").agg(F.count(F.lit(1)).alias("_rows"))
    arrivals = landing_files.select("file_name", "arrived_at")
    first_files = profile.head(per_file.join(arrivals, "file_name", "left"), FILE_ORDER[:2], n, "_file_rank")
    before = F.sum("_rows").over(Window.orderBy("_file_rank").rowsBetween(Window.unboundedPreceding, -1))
    needed = first_files.withColumn("_before", F.coalesce(before, F.lit(0))).where(F.col("_before") < n)
    rows = typed.join(F.broadcast(needed.select("file_name", "arrived_at")), "file_name", "inner")
    return profile.head(rows, FILE_ORDER, n)


def first_seen_in_file_order(typed: DataFrame, landing_files: DataFrame, column: str) -> DataFrame:
    """Each distinct value of ``column`` (NULL included) ranked by its first row in file order.

    Rows are first reduced to the first line per (file, value), a partial
    aggregate; only those few rows meet the landing log.
    """
    firsts = typed.groupBy("file_name", column).agg(F.min("line_no").alias("line_no"))
    arrivals = landing_files.select("file_name", "arrived_at")
    return profile.distinct_first_seen(firsts.join(arrivals, "file_name", "left"), column, FILE_ORDER)


def export_head_sample(typed: DataFrame, landing_files: DataFrame, folder: str, n: int = 5000) -> DataFrame:
    """Write the first ``n`` rows in file order as CSV with a header, replacing an earlier export; returns the numbered rows."""
    sample = head_in_file_order(typed, landing_files, n).select("row_number", *TXN_COLUMNS)
    export_csv(sample.coalesce(1).sortWithinPartitions("row_number").select(TXN_COLUMNS), folder)
    return sample


def head_sample(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Export the first 5,000 landed data rows in file order as CSV; returns the exported rows."""
    inputs = Inputs(spark, data_dir)
    return export_head_sample(typed_rows(inputs.lines), inputs.landing_files, folder or work_folder(spark, "head-sample"))


def distinct_regions_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct region value of the landed data, ranked by where it first appears in file order."""
    inputs = Inputs(spark, data_dir)
    return first_seen_in_file_order(typed_rows(inputs.lines), inputs.landing_files, "location_region")


def eda_profile(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Profile the typed landed rows per column; also export the head sample and the region list.

    The landed lines are parsed once, into a table of typed rows that is kept beside the exports.
    """
    inputs = Inputs(spark, data_dir)
    out = folder or work_folder(spark, "eda")
    typed = typed_rows(inputs.lines)
    summary = profile.write_and_summarise(typed, f"{out}/rows", TXN_COLUMNS)
    rows = spark.read.schema(typed.schema).parquet(f"{out}/rows")
    export_head_sample(rows, inputs.landing_files, f"{out}/head_sample")
    first_seen_in_file_order(rows, inputs.landing_files, "location_region").write.parquet(f"{out}/regions_first_seen")
    return summary


# ---------------------------------------------------------------------------
# What the profiles return, in plain SQL (DuckDB dialect) over views named
# after the input tables.


def _missing_sql(name: str, dtype) -> str:
    if dtype.simpleString() == "double":
        return f"({name} IS NULL OR isnan({name}))"
    return f"{name} IS NULL"


def _summary_sql(source: str) -> str:
    parts = []
    for i, (name, dtype, _) in enumerate(TXN_FIELDS):
        parts.append(
            f"SELECT CAST({i + 1} AS INTEGER) AS position, '{name}' AS column_name, "
            f"'{dtype.simpleString()}' AS data_type, "
            f"count(*) FILTER (WHERE NOT {_missing_sql(name, dtype)}) AS present_count, "
            f"count(*) FILTER (WHERE {_missing_sql(name, dtype)}) AS missing_count, "
            f"count(*) AS n_rows FROM ({source}) AS src"
        )
    return "\nUNION ALL\n".join(parts)


NULL_COUNTS_SQL = f"SELECT column_name, missing_count AS null_count FROM ({_summary_sql('SELECT * FROM txn')}) AS s"

TABLE_SHAPE_SQL = "SELECT count(*) AS n_rows, CAST(13 AS INTEGER) AS n_columns FROM txn"

COLUMN_INFO_SQL = f"""SELECT position, column_name, data_type, present_count AS non_null_count
FROM ({_summary_sql('SELECT * FROM txn')}) AS s"""

EDA_PROFILE_SQL = _summary_sql(TYPED_ROWS_SQL)

_ORDERED_ROWS_SQL = f"""SELECT t.*, lf.arrived_at FROM ({TYPED_ROWS_SQL}) AS t
LEFT JOIN landing_files AS lf ON t.file_name = lf.file_name"""

HEAD_SAMPLE_SQL = f"""SELECT * EXCLUDE (file_name, line_no, arrived_at) FROM (
  SELECT CAST(row_number() OVER (ORDER BY arrived_at NULLS LAST, file_name, line_no) AS INTEGER) AS row_number, *
  FROM ({_ORDERED_ROWS_SQL}) AS o) AS n
WHERE row_number <= 5000"""

DISTINCT_REGIONS_FIRST_SEEN_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY pos) AS INTEGER) AS first_seen, location_region FROM (
  SELECT location_region, min(pos) AS pos FROM (
    SELECT location_region, row_number() OVER (ORDER BY arrived_at NULLS LAST, file_name, line_no) AS pos
    FROM ({_ORDERED_ROWS_SQL}) AS o) AS p
  GROUP BY location_region) AS f"""
