"""Features of each transaction from what its wallets had done before it.

Only rows with a strictly smaller timestamp count, so a model trained on these features
never sees the future, and later loads never change the features of earlier rows.

Every step shuffles addresses, so they are packed into half their length until the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscope.operators.sequences import totals_before
from txnscope.schema import TXN_COLUMNS


def packed_address(address: Column) -> Column:
    """The 20 bytes of an address in canonical form; any other text behind 21 zero bytes, so that no two texts are equal."""
    digits = F.when(address.rlike(r"^0x[0-9a-f]{40}\z"), F.unhex(F.substr(address, F.lit(3))))
    return F.coalesce(digits, F.concat(F.lit(bytes(21)), address.cast("binary")))


def unpacked_address(packed: Column) -> Column:
    """The text that ``packed_address`` was given."""
    digits = F.concat(F.lit("0x"), F.lower(F.hex(packed)))
    return F.when(F.length(packed) == 20, digits).otherwise(F.substr(packed, F.lit(22)).cast("string"))


def with_past(txn: DataFrame, illicit_types: Sequence[str] = ("phishing", "scam")) -> DataFrame:
    """Every transaction with six features of its sender's and receiver's earlier transactions.

    sender_count, receiver_count and pair_count are earlier rows with the same sender, receiver or both;
    sender_mean_amount leaves out NULL and NaN; receiver_illicit_share is the part of the receiver's rows
    with an illicit type.  Without earlier rows, or without a time or address, counts are 0 and the rest NULL.
    """
    addresses = ["sending_address", "receiving_address"]
    txn = txn.select(*TXN_COLUMNS).withColumns({c: packed_address(F.col(c)) for c in addresses})
    one, amount = F.lit(1), F.when(~F.isnan("amount"), F.col("amount"))
    rows = totals_before(
        txn.where("timestamp IS NOT NULL"), ["sending_address"], "timestamp",
        {"sender_count": one, "_amounts": amount.isNotNull().cast("int"), "_amount": amount}, latest="_last_sent", every_row=True,
    )
    rows = totals_before(
        rows, ["receiving_address"], "timestamp",
        {"receiver_count": one, "_illicit": F.col("transaction_type").isin(*illicit_types).cast("int")}, latest="_last_received", every_row=True,
    )
    rows = totals_before(rows, addresses, "timestamp", {"pair_count": one}, latest="_last_between", every_row=True)
    rows = rows.unionByName(txn.where("timestamp IS NULL"), allowMissingColumns=True)
    return rows.select(
        *(unpacked_address(F.col(c)).alias(c) if c in addresses else c for c in TXN_COLUMNS),
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("sender_count", "receiver_count", "pair_count")),
        F.try_divide("_amount", "_amounts").alias("sender_mean_amount"),
        F.try_divide("_illicit", "receiver_count").alias("receiver_illicit_share"),
        F.try_subtract("timestamp", "_last_sent").alias("seconds_since_sent"),
    )
