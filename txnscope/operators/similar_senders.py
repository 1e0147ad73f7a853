"""Pairs of senders that pay many of the same receivers.

Comparing all senders of each receiver would pair everyone who pays a busy receiver.
Instead, each sender is listed only under its least busy receivers, as many as are needed
so that no similar pair is missed:

1. a sender's receivers are numbered from the busiest on.  Two senders whose rarest common
   receiver has number k have at most k receivers in common;
2. so a sender is listed under a receiver only if that number reaches the least overlap its
   similar partners need, and two listed senders are compared only if both numbers reach
   what their set sizes need;
3. the common receivers of these candidates are counted on the full sets.

All steps work on wallet numbers, which take a fifth of an address; only the pairs found get addresses.
Until wallets have numbers, their addresses are packed into half their length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscope.operators.graph import numbered_moves, numbered_wallets
from txnscope.operators.ordering import asc, desc
from txnscope.operators.past import packed_address, unpacked_address
from txnscope.operators.sequences import running_totals
from txnscope.session import stored


def _at_least(number: Column) -> Column:
    """The least whole number that is not below ``number``, which may be off by rounding."""
    return F.ceil(number - 1e-9)


def linked_senders(txn: DataFrame, least_common: int = 3, least_similarity: float = 0.2) -> DataFrame:
    """Sender pairs by the Jaccard similarity of their receivers: address_a, address_b, common_receivers, similarity.

    Both limits are inclusive.  Addresses compare as exact text; rows without one of them are left out.
    """
    txn = txn.select(*(packed_address(F.col(c)).alias(c) for c in ("sending_address", "receiving_address")))
    wallets = numbered_wallets(txn)
    pays = stored(numbered_moves(txn, wallets).distinct(), "sender-receivers")
    sizes = pays.groupBy("sender").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= least_common)
    busy = pays.groupBy("receiver").agg(F.count(F.lit(1)).alias("senders")).where("senders > 1")
    # Receivers of a single sender link nobody.  They would come last in the numbering, so leaving them out changes no number.
    shared = stored(pays.join(sizes, "sender").join(busy, "receiver").select("sender", "receiver", "size", "senders"), "shared-receivers")
    numbered = running_totals(shared.withColumn("number", F.lit(1)), ["sender"], [desc("senders"), asc("receiver")], ["number"])
    needed = F.greatest(F.lit(least_common), _at_least(F.col("size") * least_similarity))
    listed = stored(numbered.where(F.col("number") >= needed).select("receiver", "sender", "size", "number"), "listed-senders")

    a, b = listed.alias("a"), listed.alias("b")
    overlap = F.greatest(F.lit(least_common), _at_least((F.col("a.size") + F.col("b.size")) * (least_similarity / (1 + least_similarity))))
    possible = (
        (F.col("a.receiver") == F.col("b.receiver")) & (F.col("a.sender") < F.col("b.sender"))
        & (F.least("a.number", "b.number") >= overlap) & (F.least("a.size", "b.size") >= overlap)
    )
    sides = [F.struct(F.col(f"{side}.size").alias("size"), F.col(f"{side}.sender").alias("sender")) for side in "ab"]
    pairs = a.join(b, possible).select(F.least(*sides).alias("_small"), F.greatest(*sides).alias("_large")).select(
        F.col("_small.sender").alias("small"), F.col("_small.size").alias("small_size"),
        F.col("_large.sender").alias("large"), F.col("_large.size").alias("large_size"),
    ).distinct()

    known = shared.select("sender", "receiver")
    of_small = pairs.join(known.withColumnRenamed("sender", "small"), "small")
    in_both = of_small.join(known.withColumnRenamed("sender", "large"), ["large", "receiver"], "left_semi")
    counted = in_both.groupBy(*pairs.columns).agg(F.count(F.lit(1)).alias("common_receivers"))
    similarity = F.col("common_receivers") / (F.col("small_size") + F.col("large_size") - F.col("common_receivers"))
    similar = counted.select("small", "large", "common_receivers", similarity.alias("similarity"))
    similar = similar.where((F.col("common_receivers") >= least_common) & (F.col("similarity") >= least_similarity))
    # Most often few pairs are left.  Once they are written, Spark knows, and does not shuffle all wallets to name them.
    similar = stored(similar, "similar-senders")
    named = similar.withColumn("id", F.explode(F.array("small", "large"))).join(wallets, "id").withColumn("address", unpacked_address(F.col("address")))
    return named.groupBy("small", "large", "common_receivers", "similarity").agg(
        F.min("address").alias("address_a"), F.max("address").alias("address_b")
    ).select("address_a", "address_b", "common_receivers", "similarity")
