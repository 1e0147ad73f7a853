"""Scan jobs: the landed files read by the plain split, by quoted-CSV rules, or with inferred types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnscope.operators.inference import infer_types
from txnscope.plans.inputs import Inputs
from txnscope.functions.parse import NULL_MARKER
from txnscope.schema import TXN_FIELDS
from txnscope.sources.landed import DATA_ROWS_SQL, TYPED_ROWS_SQL, _sql_parse, csv_dialect_rows, typed_rows


def typed_delimited_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed data rows typed by the plain comma split, with file name and line number."""
    return typed_rows(Inputs(spark, data_dir).lines)


def csv_dialect_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed data rows typed with quoted-CSV rules, with file name and line number."""
    return csv_dialect_rows(Inputs(spark, data_dir).lines)


def inferred_schema_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type an exploratory read would infer for each header column of the landed files."""
    inputs = Inputs(spark, data_dir)
    return infer_types(inputs.lines, inputs.landing_files)


# The plain-split scan in SQL (DuckDB dialect) over a view named txn_lines.
TYPED_DELIMITED_SCAN_SQL = TYPED_ROWS_SQL



def _sql_csv_field(index: int) -> str:
    raw = f"raw[{index + 1}]"
    unquoted = (
        f"CASE WHEN prefix({raw}, '\"') AND suffix({raw}, '\"') AND length({raw}) >= 2 "
        f"THEN replace(substr({raw}, 2, length({raw}) - 2), '\"\"', '\"') END"
    )
    return (
        f"CASE WHEN {raw} IS NULL OR {raw} = '' OR {raw} = '{NULL_MARKER}' THEN NULL "
        f"WHEN ({unquoted}) IS NOT NULL THEN ({unquoted}) ELSE {raw} END"
    )


# The quoted-CSV scan in SQL (DuckDB dialect) over a view named txn_lines: after a leading
# comma is added, every field is a comma followed by a quoted run (with "" for a quote) or a
# run without commas; quotes are then removed.
CSV_DIALECT_SCAN_SQL = f"""SELECT file_name, line_no,
       {", ".join(f"{_sql_parse(_sql_csv_field(i), dtype)} AS {name}" for i, (name, dtype, _) in enumerate(TXN_FIELDS))}
FROM (SELECT file_name, line_no, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw
      FROM ({DATA_ROWS_SQL}) AS d) AS s"""


def _sql_unquoted(raw: str) -> str:
    """A split CSV field without its quotes (\\N stays text); NULL for an empty field."""
    inner = f"replace(substr({raw}, 2, length({raw}) - 2), '\"\"', '\"')"
    quoted = f"prefix({raw}, '\"') AND suffix({raw}, '\"') AND length({raw}) >= 2"
    return f"NULLIF(CASE WHEN {quoted} THEN {inner} ELSE {raw} END, '')"


_INFER_CHECKS = {
    "int": "regexp_full_match(trim(v, ' ' || chr(9)), '[+-]?[0-9]+') AND TRY_CAST(trim(v, ' ' || chr(9)) AS INTEGER) IS NOT NULL",
    "bigint": "regexp_full_match(trim(v, ' ' || chr(9)), '[+-]?[0-9]+') AND TRY_CAST(trim(v, ' ' || chr(9)) AS BIGINT) IS NOT NULL",
    "double": (
        "regexp_full_match(trim(v, ' ' || chr(9)), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        "OR regexp_full_match(trim(v, ' ' || chr(9)), '(?i)[+-]?inf(inity)?|nan')"
    ),
}

# Type inference in SQL (DuckDB dialect) over views txn_lines and landing_files.
INFERRED_SCHEMA_SCAN_SQL = f"""WITH header AS (
  SELECT string_split(CASE WHEN prefix(l.line, chr(65279)) THEN substr(l.line, 2) ELSE l.line END, ',') AS names
  FROM txn_lines AS l LEFT JOIN landing_files AS f ON l.file_name = f.file_name
  WHERE l.line_no = 1 ORDER BY f.arrived_at NULLS LAST, l.file_name LIMIT 1),
columns AS (SELECT CAST(generate_subscripts(names, 1) AS INTEGER) AS position, unnest(names) AS column_name FROM header),
rows AS (SELECT regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw FROM ({DATA_ROWS_SQL}) AS d),
cells AS (SELECT c.position, c.column_name, {_sql_unquoted("r.raw[c.position]")} AS v FROM columns AS c, rows AS r)
SELECT position, column_name,
       CASE WHEN count(v) = 0 THEN 'string'
            WHEN count(v) FILTER (WHERE NOT coalesce({_INFER_CHECKS["int"]}, false)) = 0 THEN 'int'
            WHEN count(v) FILTER (WHERE NOT coalesce({_INFER_CHECKS["bigint"]}, false)) = 0 THEN 'bigint'
            WHEN count(v) FILTER (WHERE NOT coalesce({_INFER_CHECKS["double"]}, false)) = 0 THEN 'double'
            ELSE 'string' END AS inferred_type
FROM cells GROUP BY position, column_name"""
