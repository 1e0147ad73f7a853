"""Load each landed content once, and only if it is sound.

A stored record of decisions tells later runs which files are known.  It is committed together
with the loaded rows and what they add to the results, so a stop at any point changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.functions.parse import field_at, split_fields
from txnscope.operators.quality import region_error
from txnscope.plans.inputs import Inputs, new_warehouse
from txnscope.schema import LOADED_SCHEMA, TXN_COLUMNS
from txnscope.session import stored
from txnscope.sources.landed import TYPED_ROWS_SQL, data_lines, typed_rows
from txnscope.sources.ledger import LoadLedger
from txnscope.sources.tables import ADDRESS_FILTERS, LOADED_ON_ARRIVAL, PROCESSED, REGION_RESULTS, SALES_RESULTS, Warehouse
from txnscope.streaming import results

MOST_ERRORS = 0.05
_DECISIONS = "file_name string, etag string, data_rows bigint, rows_with_errors bigint, decision string"


def judge_files(lines: DataFrame, files: DataFrame, known: DataFrame, most_errors: float = MOST_ERRORS) -> DataFrame:
    """A decision for each of ``files`` (file_name, arrived_at, etag), which arrived after the known ones.

    'repeat' if an earlier file has the same content, whatever was decided on that one; else 'rejected'
    if more than ``most_errors`` of its rows have an invalid region; else 'loaded'.
    """
    region = field_at(split_fields(F.col("line")), TXN_COLUMNS.index("location_region"))
    rows = data_lines(lines).groupBy("file_name").agg(F.count(F.lit(1)).alias("data_rows"), F.count_if(region_error(region)).alias("rows_with_errors"))
    firsts = files.groupBy("etag").agg(F.min(F.struct("arrived_at", "file_name")).alias("first"))
    seen = known.select("etag", F.lit(True).alias("seen")).distinct()
    judged = files.join(firsts, "etag").join(seen, "etag", "left").join(rows, "file_name", "left").fillna(0, ["data_rows", "rows_with_errors"])
    repeat = F.col("seen").isNotNull() | (F.col("first.file_name") != F.col("file_name"))
    faulty = F.col("rows_with_errors") > F.col("data_rows") * most_errors
    decision = F.when(repeat, "repeat").when(faulty, "rejected").otherwise("loaded")
    return judged.select("file_name", "etag", "data_rows", "rows_with_errors", decision.alias("decision"))


def load_trusted(lines: DataFrame, files: DataFrame, warehouse: Warehouse, most_errors: float = MOST_ERRORS) -> DataFrame:
    """Judge the files that no earlier run has judged, load the sound ones and refresh the results; return all decisions.

    Files must be given in order of arrival: a run may not get files that arrived before those of an
    earlier run.  The processed table shows exactly the rows of the loaded files.
    """
    spark, ledger = warehouse.spark, LoadLedger(warehouse.spark, f"{warehouse.root}/trusted")
    warehouse.declare(LOADED_ON_ARRIVAL)
    warehouse.declare_view(PROCESSED, LOADED_ON_ARRIVAL)
    known = ledger.rows("decisions", _DECISIONS)
    new = stored(files.select("file_name", "arrived_at", "etag").join(known, "file_name", "left_anti"), "new-files")
    if not new.isEmpty():
        number = len(ledger.loads())
        folder, merged = ledger.start(number), ledger.merges_now()
        new_lines = lines.join(new.select("file_name"), "file_name", "left_semi")
        judge_files(new_lines, new, known, most_errors).write.parquet(f"{folder}/decisions")
        sound = spark.read.schema(_DECISIONS).parquet(f"{folder}/decisions").where("decision = 'loaded'").select("file_name")
        typed_rows(new_lines.join(sound, "file_name", "left_semi")).write.options(**ADDRESS_FILTERS).parquet(f"{folder}/rows")
        results.write_parts(ledger, folder, spark.read.schema(LOADED_SCHEMA).parquet(f"{folder}/rows"), merged)
        ledger.commit(number, folder, merged)
    warehouse.attach_partitions(LOADED_ON_ARRIVAL, ledger.folders("rows"))
    for spec, report in ((REGION_RESULTS, results.region_risk(ledger)), (SALES_RESULTS, results.top_latest_sales(ledger))):
        warehouse.declare(spec)
        warehouse.replace(report, spec)
    return ledger.rows("decisions", _DECISIONS).drop("etag")


def load_trusted_files(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load each landed content once, and only if it is sound; returns what was decided on every file."""
    inputs = Inputs(spark, data_dir)
    return load_trusted(inputs.lines, inputs.landing_files, warehouse or new_warehouse(spark))


LOAD_TRUSTED_FILES_SQL = f"""WITH counted AS (
  SELECT file_name, count(*) AS data_rows,
         count(*) FILTER (WHERE location_region NOT IN ('Europe', 'South America', 'Asia', 'Africa', 'North America')) AS rows_with_errors
  FROM ({TYPED_ROWS_SQL}) AS typed GROUP BY file_name),
judged AS (
  SELECT f.file_name, coalesce(data_rows, 0) AS data_rows, coalesce(rows_with_errors, 0) AS rows_with_errors,
         row_number() OVER (PARTITION BY etag ORDER BY arrived_at, f.file_name) AS delivery
  FROM landing_files AS f LEFT JOIN counted AS c ON c.file_name = f.file_name)
SELECT file_name, data_rows, rows_with_errors,
       CASE WHEN delivery > 1 THEN 'repeat' WHEN rows_with_errors > data_rows * 0.05 THEN 'rejected' ELSE 'loaded' END AS decision
FROM judged"""
