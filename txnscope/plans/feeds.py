"""Publish only what a load changed, so that consumers need not reread whole results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.operators.history import arrival_day, latest_sale_changes
from txnscope.plans.inputs import Inputs, new_warehouse
from txnscope.session import stored
from txnscope.sources.landed import TYPED_ROWS_SQL, typed_rows
from txnscope.sources.ledger import LoadLedger
from txnscope.sources.tables import SALE_CHANGES, Warehouse

_CHANGES = "load_date date, receiving_address string, amount double, timestamp bigint"
_EPOCH = dt.date(1970, 1, 1)


def publish_sale_changes(lines: DataFrame, files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the changes of all daily loads after the last published one to the change table; return the table.

    A load takes the files that arrived on one UTC date, so give only files of dates that are over.
    Published loads never change, and a run that stops before its end publishes nothing.
    """
    ledger = LoadLedger(warehouse.spark, f"{warehouse.root}/sale-changes")
    warehouse.declare(SALE_CHANGES)
    published = max((load.number for load in ledger.loads()), default=None)
    dated = files.select("file_name", arrival_day(F.col("arrived_at")).alias("load_date"))
    if published is not None:
        dated = dated.where(F.col("load_date") > F.lit(_EPOCH + dt.timedelta(days=published)))
    dated = stored(dated, "new-files")
    last = dated.agg(F.max("load_date")).first()[0]
    if last is not None:
        number = (last - _EPOCH).days
        folder = ledger.start(number)
        rows = typed_rows(lines.join(dated, "file_name"), keep_position=False, carry=("load_date",))
        latest_sale_changes(rows, "load_date", ledger.rows("changes", _CHANGES)).write.parquet(f"{folder}/changes")
        ledger.commit(number, folder)
    warehouse.attach_partitions(SALE_CHANGES, ledger.folders("changes"))
    return warehouse.read(SALE_CHANGES).drop(SALE_CHANGES.partition)


def latest_sale_change_feed(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """After each day's load, the receivers whose most recent sale changed, with that sale."""
    inputs = Inputs(spark, data_dir)
    return publish_sale_changes(inputs.lines, inputs.landing_files, warehouse or new_warehouse(spark))


LATEST_SALE_CHANGE_FEED_SQL = f"""WITH sold AS (
  SELECT CAST(l.arrived_at AS DATE) AS load_date, receiving_address, amount, timestamp
  FROM ({TYPED_ROWS_SQL}) AS typed JOIN landing_files AS l ON l.file_name = typed.file_name
  WHERE transaction_type = 'sale'),
loads AS (SELECT DISTINCT receiving_address, load_date FROM sold),
standing AS (
  SELECT d.load_date, d.receiving_address, s.amount, s.timestamp,
         row_number() OVER (PARTITION BY d.load_date, d.receiving_address
                            ORDER BY s.timestamp DESC NULLS LAST, s.amount DESC NULLS LAST) AS rn
  FROM loads AS d JOIN sold AS s ON s.receiving_address IS NOT DISTINCT FROM d.receiving_address AND s.load_date <= d.load_date),
steps AS (
  SELECT load_date, receiving_address, amount, timestamp, row_number() OVER w AS step,
         lag(amount) OVER w AS old_amount, lag(timestamp) OVER w AS old_timestamp
  FROM standing WHERE rn = 1 WINDOW w AS (PARTITION BY receiving_address ORDER BY load_date))
SELECT load_date, receiving_address, amount, timestamp FROM steps
WHERE step = 1 OR amount IS DISTINCT FROM old_amount OR timestamp IS DISTINCT FROM old_timestamp"""
