"""How far each month's deliveries differ from those of the month before, column by column.

Rows are first reduced to one count per month, column and value.  Both distances are then
exact: half the summed difference of shares for text, and the largest gap between the two
cumulative distributions for numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscope.operators.ordering import asc
from txnscope.operators.sequences import running_totals
from txnscope.schema import NUMERIC_COLUMNS, TXN_COLUMNS
from txnscope.session import stored

#: Times and addresses differ in every delivery, so they say nothing about drift.
DRIFT_COLUMNS = [c for c in TXN_COLUMNS if c not in ("timestamp", "sending_address", "receiving_address")]


def monthly_drift(rows: DataFrame, month: str, columns: Sequence[str] = DRIFT_COLUMNS) -> DataFrame:
    """Per month with rows and column: month, column_name, null_share and drift, from 0 (alike) to 1.

    The month before is the latest earlier one that has rows.  Drift is NULL in the first month, and for
    numbers if either month has none; NULL counts as a text value, NaN as the greatest number.
    """
    def value(column: str):
        number = column in NUMERIC_COLUMNS
        return F.struct(
            F.lit(column).alias("column_name"), F.lit(number).alias("numeric"),
            F.lit(None).cast("string").alias("text") if number else F.col(column).alias("text"),
            F.col(column).cast("double").alias("number") if number else F.lit(None).cast("double").alias("number"),
        )

    keys = ["column_name", "numeric", "text", "number"]
    cells = rows.select(F.col(month).alias("month"), F.inline(F.array(*map(value, columns))))
    counts = stored(cells.groupBy("month", *keys).agg(F.count(F.lit(1)).alias("n")), "monthly-values")

    missing = F.col("text").isNull() & F.col("number").isNull()
    shares = counts.groupBy("month", "column_name").agg((F.sum(F.when(missing, F.col("n")).otherwise(0)) / F.sum("n")).alias("null_share"))

    # One row per month, so a window without partitions is small.
    following = F.lead("month").over(Window.orderBy("month"))
    months = counts.select("month").distinct().select("month", following.alias("next_month"))
    now = counts.select("month", *keys, F.col("n").alias("now"), F.lit(0).alias("before"))
    then = counts.join(months, "month").where("next_month IS NOT NULL").select(F.col("next_month").alias("month"), *keys, F.lit(0).alias("now"), F.col("n").alias("before"))
    both = stored(now.unionAll(then).groupBy("month", *keys).agg(F.sum("now").alias("now"), F.sum("before").alias("before")), "paired-months")

    counted = both.where("NOT numeric OR number IS NOT NULL")
    totals = counted.groupBy("month", "column_name").agg(F.sum("now").alias("all_now"), F.sum("before").alias("all_before"))
    gap = F.abs(F.try_divide("now", "all_now") - F.try_divide("before", "all_before"))
    texts = counted.where("NOT numeric").join(totals, ["month", "column_name"]).groupBy("month", "column_name").agg((F.sum(gap) / 2).alias("drift"))
    up_to = running_totals(
        counted.where("numeric").select("month", "column_name", "number", "now", "before"), ["month", "column_name"], [asc("number")], ["now", "before"]
    )
    numbers = up_to.join(totals, ["month", "column_name"]).groupBy("month", "column_name").agg(F.max(gap).alias("drift"))
    return shares.join(texts.unionAll(numbers), ["month", "column_name"], "left").select("month", "column_name", "null_share", "drift")
