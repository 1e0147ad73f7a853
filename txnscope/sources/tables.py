"""Registered tables: declare, append, replace atomically, export and re-read.

A ``Warehouse`` is a catalog database whose tables live under one root
folder.  Tables are Parquet (lossless and columnar, so later scans prune
columns and push filters down).  Writes match columns by position after
conforming the frame to the table's schema, as ``INSERT INTO`` does.

Replacing a table never deletes the old files first: the new contents are
written to a fresh version folder and the table is then pointed at it in
one catalog update, so a reader sees either the old or the new rows.
Old version folders are left for the owner to remove.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscope.schema import (
    LINES_SCHEMA,
    LOADED_SCHEMA,
    QUALITY_SCHEMA,
    REGION_RESULT_SCHEMA,
    SALES_RESULT_SCHEMA,
    TXN_SCHEMA,
)
from txnscope.session import shared_root


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    comment: str
    properties: dict = field(default_factory=dict)
    partition: str | None = None
    options: dict = field(default_factory=dict)


RAW = TableSpec(
    "fraud_credit",
    LINES_SCHEMA,
    "Landed transaction files, one row per text line; data rows follow each file's header line.",
    {"classification": "lines", "header.lines": "1"},
)
#: The raw table where the landed files themselves are registered: one row per text line.
RAW_TEXT = TableSpec(
    "fraud_credit",
    T.StructType([T.StructField("line", T.StringType())]),
    "Landed transaction files as they are; each file starts with a header line",
    options={"recursiveFileLookup": "true", "lineSep": "\n"},
)
#: Lets scans skip row groups without a wanted wallet.
ADDRESS_FILTERS = {f"parquet.bloom.filter.enabled#{column}": "true" for column in ("sending_address", "receiving_address")}
PROCESSED = TableSpec(
    "processed_fraud_credit",
    TXN_SCHEMA,
    "Typed transactions: one row per data row of the landed files, in the fixed 13-column layout.",
    {"classification": "parquet"},
    options=ADDRESS_FILTERS,
)
LOADED = TableSpec("loaded_fraud_credit", LOADED_SCHEMA, "Typed transactions with the landed file and line each came from")
LOADED_WINDOWS = TableSpec(
    "loaded_fraud_credit_windows",
    T.StructType([*LOADED_SCHEMA.fields, T.StructField("arrival_window", T.StringType())]),
    "Typed transactions with their source, one partition per loaded window of arrival times",
    partition="arrival_window",
)
LOADED_ON_ARRIVAL = TableSpec(
    "loaded_fraud_credit_arrivals",
    T.StructType([*LOADED_SCHEMA.fields, T.StructField("load", T.StringType())]),
    "Typed transactions with their source, one partition per load of newly landed files",
    partition="load",
)
QUALITY_ON_ARRIVAL = TableSpec(
    "data_quality_arrivals",
    T.StructType([*QUALITY_SCHEMA.fields, T.StructField("load", T.StringType())]),
    "Data quality report after each load of newly landed files",
    partition="load",
)
SALE_CHANGES = TableSpec(
    "latest_sale_changes",
    T.StructType(
        [
            T.StructField("load_date", T.DateType(), True, {"comment": "UTC date on which the load's files arrived"}),
            *SALES_RESULT_SCHEMA.fields,
            T.StructField("load", T.StringType()),
        ]
    ),
    "Receivers whose latest sale changed with a daily load",
    partition="load",
)
QUALITY = TableSpec("data_quality_table", QUALITY_SCHEMA, "Data quality report, one row per load", {})
REGION_RESULTS = TableSpec("results1", REGION_RESULT_SCHEMA, "Regions ranked by mean risk score", {})
SALES_RESULTS = TableSpec("results2", SALES_RESULT_SCHEMA, "Largest amounts among each receiver's latest sale", {})
_RUN_MONTH = T.StructField("run_month", T.DateType(), True, {"comment": "First day of the month up to which files had arrived."})
QUALITY_HISTORY = TableSpec("data_quality_history", T.StructType([_RUN_MONTH, *QUALITY_SCHEMA.fields]), "Quality report after each monthly load")
REGION_HISTORY = TableSpec("results1_history", T.StructType([_RUN_MONTH, *REGION_RESULT_SCHEMA.fields]), "Mean risk score per region after each monthly load")
SALES_HISTORY = TableSpec(
    "results2_history",
    T.StructType([_RUN_MONTH, T.StructField("rank", T.IntegerType()), *SALES_RESULT_SCHEMA.fields]),
    "Largest amounts among the receivers' latest sales after each monthly load",
)
REPAIRED = TableSpec(
    "repaired_fraud_credit",
    T.StructType([*TXN_SCHEMA.fields, T.StructField("repaired_columns", T.IntegerType())]),
    "Processed transactions with miswritten values repaired, and how many values of each row that changed",
)
QUARANTINE = TableSpec(
    "quarantined_lines",
    T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("line", T.StringType()),
            T.StructField("reason", T.StringType()),
        ]
    ),
    "Landed data lines that failed validation, with the reason",
    {},
)


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ddl_columns(schema: T.StructType) -> str:
    cols = []
    for f in schema.fields:
        comment = f.metadata.get("comment")
        col = f"`{f.name}` {f.dataType.simpleString()}"
        if comment:
            col += f" COMMENT {_quote(comment)}"
        cols.append(col)
    return ", ".join(cols)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, in its order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Warehouse:
    """A catalog database of Parquet tables under ``root`` (a shared folder on a cluster)."""

    def __init__(self, spark: SparkSession, root: str, database: str = "default"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        if database != "default":
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_quote(self.root)}")

    def name(self, spec: TableSpec) -> str:
        return f"`{self.database}`.`{spec.name}`"

    def _make_folder(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)

    def declare(self, spec: TableSpec, location: str | None = None, fmt: str = "parquet") -> str:
        """CREATE TABLE IF NOT EXISTS with column comments, a table comment and properties.

        Without ``location`` the table gets an empty folder of its own in the warehouse.
        """
        where = location
        if where is None:
            where = f"{self.root}/{spec.name}/v-initial"
            self._make_folder(where)
        props = ""
        if spec.properties:
            props = " TBLPROPERTIES (" + ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in spec.properties.items()) + ")"
        options = ""
        if spec.options:
            options = "OPTIONS (" + ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in spec.options.items()) + ") "
        parts = f"PARTITIONED BY (`{spec.partition}`) " if spec.partition else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(spec)} ({_ddl_columns(spec.schema)}) USING {fmt} {options}{parts}"
            f"COMMENT {_quote(spec.comment)} LOCATION {_quote(where)}{props}"
        )
        return self.name(spec)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.table(self.name(spec))

    def append(self, df: DataFrame, spec: TableSpec) -> None:
        """INSERT INTO: add the rows, matching columns by position after conforming."""
        conform(df, spec.schema).write.insertInto(self.name(spec), overwrite=False)

    def replace(self, df: DataFrame, spec: TableSpec) -> str:
        """Replace the table's rows atomically: write a new version folder, then repoint the table."""
        version = f"{self.root}/{spec.name}/v-{uuid.uuid4().hex}"
        conform(df, spec.schema).write.mode("errorifexists").options(**spec.options).parquet(version)
        self.spark.sql(f"ALTER TABLE {self.name(spec)} SET LOCATION {_quote(version)}")
        self.spark.catalog.refreshTable(f"{self.database}.{spec.name}")
        return version

    def write(self, df: DataFrame, spec: TableSpec, overwrite: bool = False) -> None:
        if overwrite:
            self.replace(df, spec)
        else:
            self.append(df, spec)

    def record(self, report: DataFrame, spec: TableSpec, overwrite: bool = False) -> DataFrame:
        """Write a report to its table and return just these rows, not those of earlier runs.

        The report is computed once and kept in the shared checkpoint folder.
        """
        shared_root(self.spark)
        rows = conform(report, spec.schema).checkpoint()
        self.write(rows, spec, overwrite)
        return rows

    def replace_partition(self, df: DataFrame, spec: TableSpec, value: str) -> None:
        """Replace the rows of one partition atomically: write them to a new folder, then repoint the partition."""
        version = f"{self.root}/{spec.name}/v-{uuid.uuid4().hex}"
        stored = T.StructType([f for f in spec.schema.fields if f.name != spec.partition])
        conform(df, stored).write.mode("errorifexists").parquet(version)
        part = f"PARTITION (`{spec.partition}` = {_quote(value)})"
        self.spark.sql(f"ALTER TABLE {self.name(spec)} ADD IF NOT EXISTS {part} LOCATION {_quote(version)}")
        self.spark.sql(f"ALTER TABLE {self.name(spec)} {part} SET LOCATION {_quote(version)}")
        self.spark.catalog.refreshTable(f"{self.database}.{spec.name}")

    def attach_partitions(self, spec: TableSpec, folders: dict[str, str]) -> None:
        """Register folders of rows, written elsewhere, as partitions; known ones stay as they are."""
        known = {row[0].partition("=")[2] for row in self.spark.sql(f"SHOW PARTITIONS {self.name(spec)}").collect()}
        new = [f"PARTITION (`{spec.partition}` = {_quote(value)}) LOCATION {_quote(folder)}" for value, folder in folders.items() if value not in known]
        if new:
            self.spark.sql(f"ALTER TABLE {self.name(spec)} ADD IF NOT EXISTS {' '.join(new)}")
            self.spark.catalog.refreshTable(f"{self.database}.{spec.name}")

    def declare_view(self, view: TableSpec, source: TableSpec) -> None:
        """Show the view's columns of a declared table under the view's name."""
        columns = ", ".join(f"`{f.name}`" for f in view.schema.fields)
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.name(view)} COMMENT {_quote(view.comment)} AS SELECT {columns} FROM {self.name(source)}"
        )


# Settings that make a CSV export read back to the same rows: a header line,
# quotes doubled inside quoted fields, blanks kept, and quoted line breaks
# allowed.  The writer puts NULL as an empty unquoted field and '' as a quoted
# empty field ("").  Spark's reader turns a field into NULL when it equals
# ``nullValue``; the parser hands an empty unquoted field over as that value
# and a quoted empty field as ``emptyValue``.  Reading with a ``nullValue``
# that is not '' therefore keeps the two apart.
_READ_NULL = "\u0000txnscope:null\u0000"
CSV_EXPORT_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_IMPORT_OPTIONS = {
    **CSV_EXPORT_OPTIONS,
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "nullValue": _READ_NULL,
    "emptyValue": "",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of CSV files with one header line each, replacing an earlier export there."""
    df.write.mode("overwrite").options(**CSV_EXPORT_OPTIONS).csv(path)


def import_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``export_csv`` back with ``schema``."""
    return spark.read.schema(schema).options(**CSV_IMPORT_OPTIONS).csv(path)


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
