"""The arrival-driven run: load raw CSV files as they land, and refresh all results after each load.

Files are streamed as lines, in blocks that many tasks share, so one huge file is no problem.
What a load adds is committed in one step (``txnscope.sources.ledger``): a run that stops at any
point, or is stopped, goes on where it was, and no file counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from txnscope.plans.inputs import new_warehouse
from txnscope.sources.landed import TEXT_OPTIONS, TYPED_ROWS_SQL, data_lines, fix_splits, name_within, numbered_lines, text_blocks, type_data_rows
from txnscope.sources.ledger import LoadLedger
from txnscope.sources.tables import ADDRESS_FILTERS, LOADED_ON_ARRIVAL, PROCESSED, QUALITY, QUALITY_ON_ARRIVAL, REGION_RESULTS, SALES_RESULTS, Warehouse
from txnscope.schema import LOADED_SCHEMA
from txnscope.streaming import results
from txnscope.streaming.checkpoints import resumable_checkpoint
from txnscope.streaming.ingest import run_until_done


def load_lines(ledger: LoadLedger, number: int, lines: DataFrame) -> None:
    """Write and commit what numbered lines add to the transactions, the quality report and the results."""
    spark, folder = ledger.spark, ledger.start(number)
    counted = Observation()
    rows = type_data_rows(data_lines(lines).observe(counted, F.count(F.lit(1)).alias("rows")))
    rows.write.options(**ADDRESS_FILTERS).parquet(f"{folder}/rows")
    loaded, merged = spark.read.schema(LOADED_SCHEMA).parquet(f"{folder}/rows"), ledger.merges_now()
    results.write_parts(ledger, folder, loaded, merged)
    counts = counted.get["rows"], *results.row_counts(loaded)
    results.quality_row(ledger, counts).write.parquet(f"{folder}/quality")
    ledger.commit(number, folder, merged, counts)


def publish(warehouse: Warehouse, ledger: LoadLedger) -> None:
    """Bring all tables up to date with the committed loads; doing so again changes nothing."""
    if not ledger.loads():
        return
    warehouse.attach_partitions(LOADED_ON_ARRIVAL, ledger.folders("rows"))
    warehouse.attach_partitions(QUALITY_ON_ARRIVAL, ledger.folders("quality"))
    warehouse.replace(results.region_risk(ledger), REGION_RESULTS)
    warehouse.replace(results.top_latest_sales(ledger), SALES_RESULTS)


def watch_csv_folder(
    spark: SparkSession, csv_folder: str, warehouse: Warehouse | None = None, files_per_load: int | None = None, keep_watching: bool = False
) -> DataFrame:
    """Load raw CSV files as they land in a folder and refresh all results after each load.

    After each load the quality report has one more row, and the region ranking and top latest
    sales are replaced.  Loads what is there and returns the regions with their rows and mean risk
    score; with ``keep_watching`` it goes on looking for new files every minute until stopped.
    The warehouse's folder remembers the files that were loaded, so it belongs to one watched folder.
    """
    wh = warehouse or new_warehouse(spark)
    ledger = LoadLedger(spark, f"{wh.root}/arrivals")
    for table, view in ((LOADED_ON_ARRIVAL, PROCESSED), (QUALITY_ON_ARRIVAL, QUALITY)):
        wh.declare(table)
        wh.declare_view(view, table)
    for spec in (REGION_RESULTS, SALES_RESULTS):
        wh.declare(spec)
    publish(wh, ledger)  # a new session's catalog does not know earlier loads

    def load(batch: DataFrame, number: int) -> None:
        if number not in ledger:
            load_lines(ledger, number, numbered_lines(batch).withColumn("file_name", name_within(spark, csv_folder)))
        publish(wh, ledger)

    fix_splits(spark)
    options = TEXT_OPTIONS | ({"maxFilesPerTrigger": str(files_per_load)} if files_per_load else {})
    stream = text_blocks(spark.readStream.options(**options).text(csv_folder)).writeStream.foreachBatch(load)
    stream = stream.option("checkpointLocation", resumable_checkpoint(spark, f"{wh.root}/arrivals/progress"))
    stream = stream.trigger(processingTime="1 minute") if keep_watching else stream.trigger(availableNow=True)
    run_until_done(stream.start())
    return results.regions(ledger)


WATCH_CSV_FOLDER_SQL = f"""SELECT location_region, count(*) AS loaded_rows, avg(risk_score) AS avg_risk_score
FROM ({TYPED_ROWS_SQL}) AS typed GROUP BY location_region"""
