"""Data quality check jobs over processed transactions and landed files."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.operators import quality, repairs
from txnscope.operators.drift import DRIFT_COLUMNS, monthly_drift
from txnscope.operators.history import arrival_month
from txnscope.plans.inputs import Inputs, new_warehouse
from txnscope.functions.parse import NULL_MARKER
from txnscope.schema import EXPECTED_HEADER, NUMERIC_COLUMNS, TXN_COLUMNS, TXN_FIELDS
from txnscope.sources.landed import DATA_ROWS_SQL, DATA_ROWS_WITH_STORED_SQL, TYPED_ROWS_SQL, _sql_parse, processed_columns, type_data_rows, typed_rows
from txnscope.sources.tables import PROCESSED, QUARANTINE, REPAIRED, Warehouse


def invalid_region_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose region is present and not exactly one of the five valid regions."""
    return quality.invalid_region_rows(Inputs(spark, data_dir).txn)


def domain_violations_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per categorical column, each present value outside its allowed list, with its row count."""
    inputs = Inputs(spark, data_dir)
    return quality.domain_violations(inputs.txn, inputs.domain_values)


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that occur more than once as identical rows, with their number of copies."""
    return quality.duplicate_rows(Inputs(spark, data_dir).txn)


def dedupe_processed(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Register txn as the processed table where it lies, then replace the table with its distinct rows.

    The replacement is a new version folder; the original files are never touched.
    """
    wh = warehouse or new_warehouse(spark)
    wh.declare(PROCESSED, location=Inputs(spark, data_dir).path("txn"))
    wh.replace(quality.dedupe(wh.read(PROCESSED)), PROCESSED)
    return wh.read(PROCESSED)


def repair_processed_values(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Repair categories, addresses and timestamps of txn, write the rows to a table of their own and return it."""
    inputs = Inputs(spark, data_dir)
    wh = warehouse or new_warehouse(spark)
    wh.declare(REPAIRED)
    wh.replace(repairs.repaired_values(inputs.txn, inputs.domain_values), REPAIRED)
    return wh.read(REPAIRED)


def trace_repeats_to_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file and line where each repeated landed row first appeared, and why it is repeated."""
    inputs = Inputs(spark, data_dir)
    return quality.repeats_with_source(inputs.lines, inputs.landing_files)


def delivery_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's deliveries differ from the month before, column by column."""
    inputs = Inputs(spark, data_dir)
    arrivals = inputs.landing_files.select("file_name", arrival_month(F.col("arrived_at")).alias("month"))
    return monthly_drift(typed_rows(inputs.lines.join(arrivals, "file_name"), keep_position=False, carry=("month",)), "month")


def timestamp_unit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, min and max timestamp per class: seconds, milliseconds, null, other."""
    return quality.timestamp_unit_check(Inputs(spark, data_dir).txn)


def address_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per address column and format class against the canonical 0x + 40 lower-case hex form."""
    return quality.address_format_check(Inputs(spark, data_dir).txn)


def field_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed data lines per number of comma-separated fields (13 expected)."""
    return quality.field_count_histogram(Inputs(spark, data_dir).lines)


def numeric_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric column: present fields that do not parse, missing fields and distinct failing texts."""
    return quality.numeric_parse_failures(Inputs(spark, data_dir).lines)


def quality_report_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: data rows, rows with an invalid region and quarantined lines."""
    inputs = Inputs(spark, data_dir)
    return quality.quality_report_per_file(inputs.lines, inputs.landing_files)


def late_rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file with data: rows, rows more than a day older than the file's arrival, largest lag."""
    inputs = Inputs(spark, data_dir)
    return quality.late_rows_per_file(inputs.lines, inputs.landing_files)


def file_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file with data: rows, newest plausible transaction time and its delay to the file's arrival."""
    inputs = Inputs(spark, data_dir)
    return quality.file_arrival_delay(inputs.lines, inputs.landing_files)


def reconcile_files_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing log against landed lines: line counts, UTF-8 byte sizes and line numbering per file."""
    inputs = Inputs(spark, data_dir)
    return quality.reconcile_files_to_lines(inputs.lines, inputs.landing_files)


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file, whether line 1 is the expected header exactly, after normalizing, or not at all."""
    inputs = Inputs(spark, data_dir)
    return quality.header_check(inputs.lines, inputs.landing_files)


def flag_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file, whether its content (etag) repeats an earlier file, and the original's name."""
    return quality.resent_files(Inputs(spark, data_dir).landing_files)


def quarantine_summary_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file with malformed lines: the number of quarantined lines per reason."""
    return quality.quarantine_summary_per_file(Inputs(spark, data_dir).lines)


def quarantine_bad_lines(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load good lines, typed, to the processed table and bad lines with their reason to quarantine."""
    lines = Inputs(spark, data_dir).lines
    wh = warehouse or new_warehouse(spark)
    wh.declare(PROCESSED)
    wh.declare(QUARANTINE)
    wh.append(processed_columns(type_data_rows(quality.good_lines(lines))), PROCESSED)
    wh.append(quality.quarantined_lines(lines), QUARANTINE)
    return wh.read(QUARANTINE)


# ---------------------------------------------------------------------------
# What the checks return, in plain SQL (DuckDB dialect) over views named
# after the input tables.

_COLUMNS = ", ".join(TXN_COLUMNS)
_NUMERIC = [(i, n, d) for i, (n, d, _) in enumerate(TXN_FIELDS) if n in NUMERIC_COLUMNS]


def _bad_number_sql(index: int, dtype) -> str:
    raw = f"f[{index + 1}]"
    return f"({raw} IS NOT NULL AND {raw} <> '' AND {raw} <> '{NULL_MARKER}' AND ({_sql_parse(raw, dtype)}) IS NULL)"


_CHECKED_LINES_SQL = f"""SELECT file_name, line_no, line, stored_line, f, len(f) AS n_fields,
       CASE WHEN len(f) <> 13 THEN 'field_count'
            WHEN {' OR '.join(_bad_number_sql(i, d) for i, _, d in _NUMERIC)} THEN 'bad_number' END AS reason
FROM (SELECT file_name, line_no, line, stored_line, string_split(line, ',') AS f
      FROM ({DATA_ROWS_WITH_STORED_SQL}) AS d) AS s"""

INVALID_REGION_ROWS_SQL = """SELECT * FROM txn
WHERE location_region IS NOT NULL
  AND location_region NOT IN ('Europe', 'South America', 'Asia', 'Africa', 'North America')"""

DOMAIN_VIOLATIONS_BY_COLUMN_SQL = (
    "SELECT column_name, bad_value, count(*) AS row_count FROM (\n"
    + "\n  UNION ALL ".join(
        f"SELECT '{n}' AS column_name, {n} AS bad_value FROM txn"
        for n, d, _ in TXN_FIELDS
        if d.simpleString() == "string"
    )
    + """) AS v
WHERE bad_value IS NOT NULL
  AND column_name IN (SELECT column_name FROM domain_values)
  AND NOT EXISTS (SELECT 1 FROM domain_values AS d
                  WHERE d.column_name = v.column_name AND d.allowed_value = v.bad_value)
GROUP BY column_name, bad_value"""
)

DUPLICATE_ROW_REPORT_SQL = f"""SELECT {_COLUMNS}, count(*) AS copies FROM txn
GROUP BY {_COLUMNS} HAVING count(*) > 1"""

DEDUPE_PROCESSED_SQL = "SELECT DISTINCT * FROM txn"

TIMESTAMP_UNIT_CHECK_SQL = """SELECT ts_class, count(*) AS row_count, min(timestamp) AS min_ts, max(timestamp) AS max_ts
FROM (SELECT timestamp,
             CASE WHEN timestamp IS NULL THEN 'null'
                  WHEN timestamp BETWEEN 946684800 AND 4102444800 THEN 'seconds'
                  WHEN timestamp BETWEEN 946684800000 AND 4102444800000 THEN 'milliseconds'
                  ELSE 'other' END AS ts_class FROM txn) AS c
GROUP BY ts_class"""

ADDRESS_FORMAT_CHECK_SQL = """SELECT column_name, address_class, count(*) AS row_count FROM (
  SELECT column_name,
         CASE WHEN a IS NULL THEN 'null'
              WHEN regexp_full_match(a, '0x[0-9a-f]{40}') THEN 'ok'
              WHEN regexp_full_match(a, '0x[0-9a-fA-F]{40}') THEN 'upper_hex'
              WHEN regexp_full_match(trim(a, ' '), '0x[0-9a-fA-F]{40}') THEN 'blank_padded'
              ELSE 'other' END AS address_class
  FROM (SELECT 'sending_address' AS column_name, sending_address AS a FROM txn
        UNION ALL SELECT 'receiving_address', receiving_address FROM txn) AS u) AS c
GROUP BY column_name, address_class"""

FIELD_COUNT_HISTOGRAM_SQL = f"""SELECT CAST(len(string_split(line, ',')) AS INTEGER) AS n_fields, count(*) AS line_count
FROM ({DATA_ROWS_SQL}) AS d GROUP BY 1"""

NUMERIC_PARSE_FAILURES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS column_name,
       count(*) FILTER (WHERE {_bad_number_sql(i, d)}) AS failed_count,
       count(*) FILTER (WHERE f[{i + 1}] IS NULL OR f[{i + 1}] = '' OR f[{i + 1}] = '{NULL_MARKER}') AS missing_count,
       count(DISTINCT CASE WHEN {_bad_number_sql(i, d)} THEN f[{i + 1}] END) AS distinct_failures
FROM (SELECT string_split(line, ',') AS f FROM ({DATA_ROWS_SQL}) AS d) AS s"""
    for i, n, d in _NUMERIC
)

QUALITY_REPORT_PER_FILE_SQL = f"""SELECT lf.file_name,
       coalesce(c.data_rows, 0) AS data_rows,
       coalesce(c.rows_with_errors, 0) AS rows_with_errors,
       coalesce(c.bad_lines, 0) AS bad_lines
FROM landing_files AS lf LEFT JOIN (
  SELECT file_name, count(*) AS data_rows,
         count(*) FILTER (WHERE NULLIF(f[6], '{NULL_MARKER}') IS NOT NULL
                          AND NULLIF(f[6], '{NULL_MARKER}') NOT IN ('Europe', 'South America', 'Asia', 'Africa', 'North America')) AS rows_with_errors,
         count(*) FILTER (WHERE reason IS NOT NULL) AS bad_lines
  FROM ({_CHECKED_LINES_SQL}) AS chk GROUP BY file_name) AS c
ON lf.file_name = c.file_name"""

QUARANTINE_BAD_LINES_SQL = f"""SELECT file_name, line_no, stored_line AS line, reason FROM ({_CHECKED_LINES_SQL}) AS chk
WHERE reason IS NOT NULL"""

LATE_ROWS_PER_FILE_SQL = f"""SELECT t.file_name, count(*) AS data_rows,
       count(*) FILTER (WHERE epoch_us(lf.arrived_at) // 1000000 - t.timestamp > 86400) AS late_rows,
       max(epoch_us(lf.arrived_at) // 1000000 - t.timestamp) AS max_lag_seconds
FROM ({TYPED_ROWS_SQL}) AS t LEFT JOIN landing_files AS lf ON t.file_name = lf.file_name
GROUP BY t.file_name"""

RECONCILE_FILES_TO_LINES_SQL = """WITH per_file AS (
  SELECT file_name, count(*) AS n, sum(strlen(line) + 1) AS b, min(line_no) AS lo, max(line_no) AS hi, count(DISTINCT line_no) AS numbers
  FROM txn_lines GROUP BY file_name)
SELECT coalesce(p.file_name, lf.file_name) AS file_name,
       coalesce(p.n, 0) AS line_count,
       CAST(coalesce(p.b, 0) AS BIGINT) AS line_bytes,
       lf.size_bytes,
       CASE WHEN lf.file_name IS NULL THEN 'missing_file'
            WHEN CAST(coalesce(p.b, 0) AS BIGINT) <> lf.size_bytes THEN 'size_mismatch'
            ELSE 'ok' END AS status,
       CASE WHEN p.n IS NULL THEN true ELSE p.lo = 1 AND p.hi = p.n AND p.numbers = p.n END AS line_numbers_ok
FROM per_file AS p FULL OUTER JOIN landing_files AS lf ON p.file_name = lf.file_name"""

HEADER_CHECK_SQL = f"""SELECT lf.file_name,
       CASE WHEN h.line IS NULL THEN 'empty'
            WHEN h.line = '{EXPECTED_HEADER}' THEN 'exact'
            WHEN (CASE WHEN suffix(h.n, chr(13)) THEN left(h.n, length(h.n) - 1) ELSE h.n END)
                 = '{EXPECTED_HEADER}' THEN 'normalized'
            ELSE 'mismatch' END AS header_status
FROM landing_files AS lf LEFT JOIN (
  SELECT file_name, line,
         CASE WHEN prefix(line, chr(65279)) THEN substr(line, 2) ELSE line END AS n
  FROM txn_lines WHERE line_no = 1) AS h
ON lf.file_name = h.file_name"""

FLAG_RESENT_FILES_SQL = """SELECT file_name, etag, file_name <> original_file AS is_copy, original_file FROM (
  SELECT file_name, etag,
         first_value(file_name) OVER (PARTITION BY etag ORDER BY arrived_at, file_name) AS original_file
  FROM landing_files) AS f"""

QUARANTINE_SUMMARY_PER_FILE_SQL = f"""SELECT file_name, reason, count(*) AS line_count
FROM ({_CHECKED_LINES_SQL}) AS chk WHERE reason IS NOT NULL GROUP BY file_name, reason"""

FILE_ARRIVAL_DELAY_SQL = f"""SELECT t.file_name, count(*) AS data_rows,
       max(CASE WHEN t.timestamp BETWEEN 946684800 AND 4102444800 THEN t.timestamp END) AS newest_ts,
       max(epoch_us(lf.arrived_at) // 1000000)
         - max(CASE WHEN t.timestamp BETWEEN 946684800 AND 4102444800 THEN t.timestamp END) AS delay_seconds
FROM ({TYPED_ROWS_SQL}) AS t LEFT JOIN landing_files AS lf ON t.file_name = lf.file_name
GROUP BY t.file_name"""


def _sql_stripped(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase} ' || chr(9) || chr(160) || chr(8203), '{ascii_lowercase}')"


def _sql_repaired(column: str) -> str:
    if column == "timestamp":
        return "CASE WHEN timestamp BETWEEN 946684800000 AND 4102444800000 THEN timestamp // 1000 ELSE timestamp END"
    if column in repairs.ADDRESSES:
        return f"CASE WHEN regexp_full_match({_sql_stripped(column)}, '0x[0-9a-f]{{40}}') THEN {_sql_stripped(column)} ELSE {column} END"
    if column not in repairs.CATEGORIES:
        return column
    allowed = f"FROM domain_values AS d WHERE d.column_name = '{column}' AND"
    return f"""CASE WHEN EXISTS (SELECT 1 {allowed} d.allowed_value = txn.{column}) THEN {column}
         ELSE coalesce((SELECT min(d.allowed_value) {allowed} {_sql_stripped("d.allowed_value")} = {_sql_stripped(f"txn.{column}")}), {column}) END"""


REPAIR_PROCESSED_VALUES_SQL = f"""SELECT {", ".join(f"new_{c} AS {c}" for c in TXN_COLUMNS)},
       {" + ".join(f"CAST(new_{c} IS DISTINCT FROM {c} AS INTEGER)" for c in TXN_COLUMNS)} AS repaired_columns
FROM (SELECT *, {", ".join(f"{_sql_repaired(c)} AS new_{c}" for c in TXN_COLUMNS)} FROM txn) AS both_forms"""

TRACE_REPEATS_TO_SOURCE_SQL = f"""WITH placed AS (
  SELECT t.*, l.etag, first_value({{'file': t.file_name, 'line': t.line_no, 'etag': l.etag}}) OVER (
           PARTITION BY {", ".join(f"t.{c}" for c in TXN_COLUMNS)}
           ORDER BY l.arrived_at NULLS LAST, t.file_name, t.line_no) AS source
  FROM ({TYPED_ROWS_SQL}) AS t LEFT JOIN landing_files AS l ON l.file_name = t.file_name)
SELECT file_name, line_no, source.file AS first_file_name, source.line AS first_line_no,
       CASE WHEN file_name = source.file THEN 'same_file' WHEN etag = source.etag THEN 'resent_file' ELSE 'other_file' END AS cause
FROM placed WHERE file_name <> source.file OR line_no <> source.line"""


def _drift_sql(column: str) -> str:
    if column in NUMERIC_COLUMNS:
        # The gap between the two cumulative distributions at every number of either month.
        share = "count(*) FILTER (WHERE {0} <= x) / nullif(count({0}), 0)".format(column)
        distance = f"""(SELECT max(abs((SELECT {share} FROM monthly WHERE month = m.month) - (SELECT {share} FROM monthly WHERE month = m.earlier)))
          FROM (SELECT DISTINCT {column} AS x FROM monthly WHERE {column} IS NOT NULL AND month IN (m.month, m.earlier)))"""
    else:
        distance = f"""(SELECT sum(abs(now / m.n - before / m.earlier_n)) / 2 FROM (
          SELECT count(*) FILTER (WHERE month = m.month) AS now, count(*) FILTER (WHERE month = m.earlier) AS before
          FROM monthly WHERE month IN (m.month, m.earlier) GROUP BY {column}))"""
    return f"""SELECT m.month, '{column}' AS column_name, (SELECT count(*) FROM monthly WHERE month = m.month AND {column} IS NULL) / m.n AS null_share,
       CASE WHEN m.earlier IS NOT NULL THEN {distance} END AS drift FROM months AS m"""


DELIVERY_DRIFT_REPORT_SQL = f"""WITH monthly AS MATERIALIZED (
  SELECT CAST(date_trunc('month', l.arrived_at) AS DATE) AS month, typed.*
  FROM ({TYPED_ROWS_SQL}) AS typed JOIN landing_files AS l ON l.file_name = typed.file_name),
months AS (SELECT month, count(*) AS n, lag(month) OVER (ORDER BY month) AS earlier, lag(count(*)) OVER (ORDER BY month) AS earlier_n
           FROM monthly GROUP BY month)
""" + "\nUNION ALL\n".join(map(_drift_sql, DRIFT_COLUMNS))
