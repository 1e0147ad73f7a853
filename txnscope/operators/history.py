"""Results as they stood after each monthly load.

Every input row is first reduced to its month of arrival.  A month's result then
combines the reduced rows of that month and all earlier ones, so no transaction
is read once per month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnscope.operators.ordering import sort_orders
from txnscope.operators.quality import region_error
from txnscope.operators.reports import BY_AMOUNT, sales

MONTH = "run_month"


def arrival_day(arrived_at: Column) -> Column:
    """UTC date of an arrival time, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(arrived_at.cast("timestamp")) / 86_400_000_000).cast("int"))


def arrival_month(arrived_at: Column) -> Column:
    """First day of the UTC month of an arrival time, whatever the session's time zone."""
    return F.trunc(arrival_day(arrived_at), "month")


def load_months(landing_files: DataFrame) -> DataFrame:
    """Each month in which a file arrived."""
    return landing_files.select(arrival_month(F.col("arrived_at")).alias(MONTH)).distinct()


def _until_next(changes: DataFrame, key: str, months: DataFrame, last: dt.date | None) -> DataFrame:
    """Repeat each row of ``changes`` for every load from its month to the key's next change."""
    following = F.lead(MONTH).over(Window.partitionBy(key).orderBy(MONTH))
    end = F.coalesce(F.add_months(following, -1), F.lit(last).cast("date"))
    spans = changes.select("*", end.alias("_end")).withColumn("_month", F.explode(F.sequence(MONTH, "_end", F.expr("interval 1 month"))))
    return spans.drop(MONTH, "_end").withColumnRenamed("_month", MONTH).join(months, MONTH, "left_semi")


def _so_far(key: str):
    return Window.partitionBy(key).orderBy(MONTH).rowsBetween(Window.unboundedPreceding, 0)


def top_latest_sales_by_month(rows: DataFrame, months: DataFrame, last: dt.date | None, k: int = 3) -> DataFrame:
    """For each load, the ``k`` largest amounts among the receivers' latest sales up to then."""
    newest = F.max(F.struct("timestamp", "amount"))  # NULL is lowest and NaN highest
    monthly = sales(rows).groupBy("receiving_address", MONTH).agg(newest.alias("sale"))
    latest = monthly.select("receiving_address", MONTH, F.max("sale").over(_so_far("receiving_address")).alias("sale"))
    standing = _until_next(latest, "receiving_address", months, last).select(MONTH, "receiving_address", "sale.amount", "sale.timestamp")
    rank = F.row_number().over(Window.partitionBy(MONTH).orderBy(*sort_orders(BY_AMOUNT)))
    return standing.withColumn("rank", rank).where(F.col("rank") <= k).select(MONTH, "rank", "receiving_address", "amount", "timestamp")


def region_risk_by_month(rows: DataFrame, months: DataFrame, last: dt.date | None) -> DataFrame:
    """For each load, the mean risk score of each region over all rows up to then."""
    monthly = rows.groupBy("location_region", MONTH).agg(F.sum("risk_score").alias("total"), F.count("risk_score").alias("n"))
    so_far = _so_far("location_region")
    means = monthly.select("location_region", MONTH, F.try_divide(F.sum("total").over(so_far), F.sum("n").over(so_far)).alias("avg_risk_score"))
    return _until_next(means, "location_region", months, last).select(MONTH, "location_region", "avg_risk_score")


def quality_by_month(rows: DataFrame, months: DataFrame) -> DataFrame:
    """For each load, the quality report over all rows up to then."""
    monthly = rows.groupBy(MONTH).agg(F.count(F.lit(1)).alias("n"), F.count_if(region_error(F.col("location_region"))).alias("errors"))
    # One row per month, so a window without partitions is small.
    so_far = Window.orderBy(MONTH).rowsBetween(Window.unboundedPreceding, 0)
    n, errors = (F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in ("n", "errors"))
    loaded = months.join(monthly, MONTH, "left").select(MONTH, n.alias("n"), errors.alias("rows_with_errors"))
    return loaded.select(
        MONTH, F.col("n").alias("source_table_row_count"), F.col("n").alias("destination_table_row"),
        F.try_divide("n", "n").alias("integrity"), "rows_with_errors",
    )


def latest_sale_changes(rows: DataFrame, day: str, known: DataFrame) -> DataFrame:
    """For each load and receiver, the latest sale if the load changed it: ``day``, receiving_address, amount, timestamp.

    ``day`` tells which load a row came with.  ``known`` has latest sales as of earlier loads (receiving_address,
    amount, timestamp); several rows of one receiver count as the newest of them.
    """
    newest = F.max(F.struct("timestamp", "amount")).alias("sale")  # NULL is lowest and NaN highest
    before = known.groupBy("receiving_address").agg(newest).select("receiving_address", F.lit(None).cast("date").alias(day), "sale")
    daily = sales(rows).groupBy("receiving_address", day).agg(newest)
    # A receiver has at most one row per load here, however many sales it had.
    loads = Window.partitionBy("receiving_address").orderBy(F.col(day).asc_nulls_first())
    then = F.max("sale").over(loads.rowsBetween(Window.unboundedPreceding, -1))
    now = F.max("sale").over(loads.rowsBetween(Window.unboundedPreceding, 0))
    standing = before.unionByName(daily).select(day, "receiving_address", now.alias("now"), then.alias("then"))
    changed = standing.where(F.col(day).isNotNull() & (F.col("then").isNull() | ~F.col("now").eqNullSafe(F.col("then"))))
    return changed.select(day, "receiving_address", "now.amount", "now.timestamp")
