"""Readers for landed delimited transaction files.

Landed data reaches these functions as *lines*: one row per text line with
``file_name``, ``line_no`` (1-based) and ``line``.  ``read_landed_lines``
builds that frame from a folder of real files; a table of lines that another
system already extracted works the same way.

Rules shared by every reader:

* line 1 of every file is a header and is skipped by position, whatever it holds;
* one final carriage return is dropped, and lines empty after that are skipped;
* the 13 columns are applied by position, never matched against the header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscope.operators.ordering import asc
from txnscope.functions.parse import NULL_MARKER, drop_final_cr, field_at, parse_as, split_fields
from txnscope.schema import TXN_FIELDS, TXN_SCHEMA
from txnscope.session import stored

# Options of Spark's CSV parser for the quoted-CSV dialect: a doubled quote
# inside a quoted field stands for one quote, \N and empty unquoted fields are NULL.
CSV_DIALECT_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "mode": "PERMISSIVE",
}

_ALL_TEXT = T.StructType([T.StructField(name, T.StringType(), True) for name, _, _ in TXN_FIELDS])


def data_lines(lines: DataFrame, keep_stored: bool = False) -> DataFrame:
    """Data rows of landed lines: not line 1, one final CR dropped, not empty.

    With ``keep_stored`` the line as stored is kept in ``stored_line``.
    Row-level only (no shuffle), so it works on streams as well.
    """
    text = drop_final_cr(F.col("line"))
    rows = lines.where((F.col("line_no") != 1) & (text != F.lit("")))
    if keep_stored:
        rows = rows.withColumn("stored_line", F.col("line"))
    return rows.withColumn("line", text)


def typed_columns(fields: Column) -> list[Column]:
    """The 13 typed transaction columns from an array of split text fields."""
    out = []
    for index, (name, dtype, _) in enumerate(TXN_FIELDS):
        out.append(parse_as(field_at(fields, index), dtype).cast(dtype).alias(name))
    return out


def type_data_rows(rows: DataFrame, keep_position: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Type data rows that ``data_lines`` already selected and cleaned (plain comma split).

    ``carry`` names extra input columns to keep after the typed ones.
    """
    fields = split_fields(F.col("line"))
    position = [F.col("file_name"), F.col("line_no")] if keep_position else []
    return rows.select(*position, *typed_columns(fields), *carry)


def typed_rows(lines: DataFrame, keep_position: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Type landed lines by the plain comma split.

    Every comma splits (quotes are ordinary characters); missing fields are
    NULL and extra fields ignored; ``\\N`` is NULL; strings stay exactly as
    written; numbers follow the strict rules of ``txnscope.functions.parse``.
    With ``keep_position`` the result starts with ``file_name`` and ``line_no``.
    """
    return type_data_rows(data_lines(lines), keep_position, carry)


def csv_dialect_rows(lines: DataFrame, keep_position: bool = True) -> DataFrame:
    """Type landed lines with quoted-CSV rules (Spark's CSV parser, per line).

    A quoted field may hold commas, ``""`` inside quotes is one quote, and an
    empty unquoted field or ``\\N`` is NULL.  Numbers are parsed as in
    ``typed_rows``.
    """
    rows = data_lines(lines)
    parsed = F.from_csv(F.col("line"), _ALL_TEXT.simpleString(), CSV_DIALECT_OPTIONS)
    position = [F.col("file_name"), F.col("line_no")] if keep_position else []
    typed = [parse_as(F.col("_f")[name], dtype).cast(dtype).alias(name) for name, dtype, _ in TXN_FIELDS]
    return rows.select(*position, parsed.alias("_f")).select(*position, *typed)


def processed_columns(df: DataFrame) -> DataFrame:
    """Only the 13 transaction columns, in their declared order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TXN_SCHEMA])


def with_file_order(lines: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Add ``arrived_at`` from the landing log, so rows sort in file order.

    File order is arrival time, then file name, then line number.  The landing
    log has one row per file, far fewer than lines; Spark's adaptive execution
    broadcasts it when its measured size is small and shuffles otherwise.
    """
    arrivals = landing_files.select("file_name", "arrived_at")
    return lines.join(arrivals, "file_name", "left")


# File order: arrival time, then file name, then line number.
FILE_ORDER = [asc("arrived_at"), asc("file_name"), asc("line_no")]


TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def fix_splits(spark: SparkSession) -> None:
    """Make Spark cut files into the same blocks however many executors there are at the moment.

    Lines are numbered in two passes, which must see the same blocks even if executors come or go.
    """
    key = "spark.sql.files.minPartitionNum"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(spark.sparkContext.defaultParallelism))


def text_blocks(text: DataFrame) -> DataFrame:
    """The lines of Spark's text source (batch or stream) with their file and the block they lie in."""
    return text.select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))


def numbered_lines(blocks: DataFrame) -> DataFrame:
    """file_name, line_no and line of the lines that ``text_blocks`` gives.

    Spark numbers the lines of a task in reading order, so a first pass counts the lines of
    every block, and a line's number is its place in its block after the lines of earlier blocks.
    """
    lines = blocks.withColumn("place", F.monotonically_increasing_id())
    counts = lines.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("file_name", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    # One short row per block.  Stored, so that Spark knows their size and broadcasts them while they are few.
    return lines.join(stored(counts, "line-counts"), ["file_name", "block"]).select("file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of landed text files into lines with file name (its full path) and line number.

    Folders below ``path`` are read as well.  Only newlines end a line; blank lines and carriage returns are kept.
    Large files are read in blocks by many tasks.
    """
    fix_splits(spark)
    return numbered_lines(text_blocks(spark.read.options(**TEXT_OPTIONS).text(path)))


# ---------------------------------------------------------------------------
# The same reading rules stated in plain SQL (DuckDB dialect) over a view
# named ``txn_lines``; tests compare the Spark readers with them.


def _sql_trim(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9))"


def _sql_parse(expr: str, dtype: T.DataType) -> str:
    t = _sql_trim(expr)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        target = "BIGINT" if isinstance(dtype, T.LongType) else "INTEGER"
        return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {target}) END"
    if isinstance(dtype, T.DoubleType):
        return (
            f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"OR regexp_full_match({t}, '(?i)[+-]?inf(inity)?|nan') THEN TRY_CAST({t} AS DOUBLE) END"
        )
    return expr


def _sql_typed_columns() -> str:
    cols = []
    for index, (name, dtype, _) in enumerate(TXN_FIELDS):
        raw = f"NULLIF(f[{index + 1}], '{NULL_MARKER}')"
        cols.append(f"{_sql_parse(raw, dtype)} AS {name}")
    return ",\n       ".join(cols)


# Data rows of txn_lines: not line 1, one final CR dropped, not empty (the stored text kept too).
DATA_ROWS_WITH_STORED_SQL = """SELECT file_name, line_no, line, stored_line FROM (
  SELECT file_name, line_no, line AS stored_line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM txn_lines WHERE line_no <> 1) AS stripped
WHERE line <> ''"""
DATA_ROWS_SQL = f"SELECT file_name, line_no, line FROM ({DATA_ROWS_WITH_STORED_SQL}) AS data_rows"

# Typed data rows of txn_lines by the plain comma split, with file_name and line_no.
TYPED_ROWS_SQL = f"""SELECT file_name, line_no,
       {_sql_typed_columns()}
FROM (SELECT file_name, line_no, string_split(line, ',') AS f FROM ({DATA_ROWS_SQL}) AS data_rows) AS split_rows"""


def name_within(spark: SparkSession, folder: str) -> Column:
    """The path below ``folder`` of a line's file, from the full path in ``file_name``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath().rstrip("/")
    # Spark gives paths in URL encoding, but leaves "+" as it is.
    below_host = F.regexp_replace("file_name", "^[A-Za-z0-9+.-]+:(//[^/]*)?", "")
    return F.substr(F.url_decode(F.replace(below_host, F.lit("+"), F.lit("%2B"))), F.lit(len(root) + 2))


def read_delimited(spark: SparkSession, path: str, dialect: str = "plain") -> DataFrame:
    """Typed data rows of the landed files in ``path``, with file name and line number.

    ``dialect`` is "plain" (split on every comma, as the processed table is
    defined) or "csv" (quoted fields may hold commas; empty unquoted fields
    are NULL).
    """
    lines = read_landed_lines(spark, path)
    if dialect == "plain":
        return typed_rows(lines)
    if dialect == "csv":
        return csv_dialect_rows(lines)
    raise ValueError(f"unknown dialect {dialect!r}; use 'plain' or 'csv'")
