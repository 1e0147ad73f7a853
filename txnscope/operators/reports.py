"""The result reports: region risk ranking and the latest-sale rankings.

Tie rules (the source order of the data is never used):

* latest sale of a receiver: greatest timestamp, NULL oldest; on a tie the
  greater amount, NULL lowest;
* ranking of latest sales: amount descending, NaN first and NULL last, then
  receiving_address ascending in code-point order, NULL last;
* region ranking: avg_risk_score descending (NaN first, NULL last), then
  location_region ascending, NULL last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscope.functions.predicates import is_sale
from txnscope.operators.ordering import asc, desc, first_in_order, sort_orders
from txnscope.operators.sequences import number_within
from txnscope.schema import SALE

LATEST = [desc("timestamp"), desc("amount")]
BY_AMOUNT = [desc("amount"), asc("receiving_address")]
BY_RISK = [desc("avg_risk_score"), asc("location_region")]


def sales(txn: DataFrame, sale_value: str = SALE) -> DataFrame:
    """Rows whose transaction_type is exactly the sale value (case and blanks matter)."""
    return txn.where(is_sale(F.col("transaction_type"), sale_value))


def latest_sale_per_receiver(txn: DataFrame) -> DataFrame:
    """Each receiving address's most recent sale: receiving_address, amount, timestamp."""
    picked = first_in_order(
        sales(txn).select("receiving_address", "amount", "timestamp"),
        ["receiving_address"],
        LATEST,
        ["amount", "timestamp"],
    )
    return picked.select("receiving_address", "amount", "timestamp")


def top_latest_sales(txn: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest amounts among each receiver's latest sale, in ranking order.

    Filter, then latest per receiver, then top-k: the order matters, so an
    older larger sale or a later transfer never counts.  Planned as a partial
    aggregate and a ``TakeOrderedAndProject``: no full sort.
    """
    return latest_sale_per_receiver(txn).orderBy(*sort_orders(BY_AMOUNT)).limit(k)


def region_risk(txn: DataFrame) -> DataFrame:
    """Mean risk_score per exact location_region value, highest first.

    Invalid regions are kept as their own groups; NULL values are skipped by
    the mean and a group with none gives NULL.
    """
    return (
        txn.groupBy("location_region")
        .agg(F.avg("risk_score").alias("avg_risk_score"))
        .orderBy(*sort_orders(BY_RISK))
    )


def sale_recency_rank(txn: DataFrame) -> DataFrame:
    """Number every sale within its receiver, newest first (timestamp, then amount, NULLs last).

    Balanced even when one receiver holds a large share of all sales (see
    ``txnscope.operators.sequences``).
    """
    s = sales(txn).select("receiving_address", "timestamp", "amount", "sending_address")
    # sending_address breaks the remaining ties, so equal rows are the only free choice.
    ranked = number_within(s, ["receiving_address"], [*LATEST, asc("sending_address")], "rn")
    return ranked.select("receiving_address", "rn", "timestamp", "amount", "sending_address")


def largest_sales(txn: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sales with the largest amounts, ranked 1..k.

    Ties by timestamp descending, then receiving_address ascending (NULLs last).
    """
    order = [desc("amount"), desc("timestamp"), asc("receiving_address")]
    top = sales(txn).select("receiving_address", "amount", "timestamp").orderBy(*sort_orders(order)).limit(k)
    # At most k rows remain, so a window without partitions is bounded.
    rank = F.row_number().over(Window.orderBy(*sort_orders(order)))
    return top.select(rank.cast("int").alias("rank"), "receiving_address", "amount", "timestamp")


def top_latest_sales_per_region(txn: DataFrame, k: int = 3) -> DataFrame:
    """Within each region, the ``k`` receivers whose latest sale there has the largest amount."""
    latest = first_in_order(
        sales(txn).select("location_region", "receiving_address", "amount", "timestamp"),
        ["location_region", "receiving_address"],
        LATEST,
        ["amount", "timestamp"],
    )
    w = Window.partitionBy("location_region").orderBy(*sort_orders(BY_AMOUNT))
    # rank <= k over a window is planned with a partial WindowGroupLimit before the shuffle.
    ranked = latest.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("location_region", F.col("rank").cast("int").alias("rank"), "receiving_address", "amount", "timestamp")


def latest_transaction_per_sender(txn: DataFrame) -> DataFrame:
    """Each sending address's most recent transaction of any type.

    Greatest timestamp (NULL oldest), then greatest amount (NULL lowest), then
    receiving_address ascending (NULL last), then transaction_type ascending.
    """
    order = [desc("timestamp"), desc("amount"), asc("receiving_address"), asc("transaction_type")]
    picked = first_in_order(
        txn.select("sending_address", "timestamp", "amount", "receiving_address", "transaction_type"),
        ["sending_address"],
        order,
        ["timestamp", "amount", "receiving_address", "transaction_type"],
    )
    return picked.select("sending_address", "timestamp", "amount", "receiving_address", "transaction_type")
