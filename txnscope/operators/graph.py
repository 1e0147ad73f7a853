"""Wallet graphs built from transactions, and iterative graph jobs on DataFrames.

Nodes are non-NULL addresses (exact text).  Every iteration is a few joins
and aggregates; the state is written with ``checkpointed()`` to the shared
checkpoint folder each round, so the lineage stays short and a lost executor
re-reads the last round instead of replaying all of them.  Hub wallets (one
receiver may touch a large share of all rows) only feed partial aggregates
and skew-split joins; no step gathers a node's neighbours into one row.

Links, components and hops work on wallet numbers instead of addresses: each round shuffles
the links again, and a number takes a fifth of an address.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.operators.ordering import asc, desc, first_in_order
from txnscope.session import checkpointed, shuffles_dropped, stored, work_folder


def addresses(txn: DataFrame) -> DataFrame:
    """Every non-NULL sending or receiving address once, as ``address``."""
    s = txn.select(F.col("sending_address").alias("address"))
    r = txn.select(F.col("receiving_address").alias("address"))
    return s.unionByName(r).where(F.col("address").isNotNull()).distinct()


def numbered_wallets(txn: DataFrame) -> DataFrame:
    """Every address of ``addresses`` with a unique number ``id``, written once so that the numbers stay the same."""
    return stored(addresses(txn).withColumn("id", F.monotonically_increasing_id()), "wallets")


def numbered_moves(txn: DataFrame, wallets: DataFrame) -> DataFrame:
    """The numbers of ``sender`` and ``receiver`` of every row that has both addresses."""
    moves = txn.select("sending_address", "receiving_address").dropna()
    for role, column in (("sender", "sending_address"), ("receiver", "receiving_address")):
        moves = moves.join(wallets.select(F.col("address").alias(column), F.col("id").alias(role)), column).drop(column)
    return moves.select("sender", "receiver")


def undirected_edges(txn: DataFrame, wallets: DataFrame) -> DataFrame:
    """Distinct links (a, b), a < b, between the numbers of two different wallets of a row."""
    moves = numbered_moves(txn.where("sending_address <> receiving_address"), wallets)
    return moves.select(F.least("sender", "receiver").alias("a"), F.greatest("sender", "receiver").alias("b")).distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than u to the smallest node of u's neighbourhood."""
    both = _both_ways(edges)
    low = both.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("m"))
    out = both.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    return out.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    down = _both_ways(edges).where(F.col("v") < F.col("u"))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    linked = down.join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    centre = low.select(F.col("u").alias("a"), F.col("m").alias("b"))
    out = linked.unionByName(centre)
    return out.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every component is a star around its smallest node.

    That holds exactly when no node is linked to two smaller nodes and no
    centre is itself linked to a smaller node; it is the fixed point of the
    two star steps, so the loop can stop without running another round.
    """
    two_centres = edges.groupBy("b").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").limit(1).count()
    if two_centres:
        return False
    centres = edges.select("a").distinct()
    leaves = edges.select(F.col("b").alias("a"))
    return centres.join(leaves, "a", "left_semi").limit(1).count() == 0


def component_labels(edges: DataFrame) -> DataFrame:
    """node, component (smallest node of its component) of every node with a link.

    ``edges`` holds links (a, b), a < b.  Alternates the large-star and small-star
    steps of Kiveris et al. (2014, "Connected Components in MapReduce and Beyond")
    until every component is a star around its smallest node (O(log^2 n) rounds);
    the star centres are then the component labels.
    """
    edges = checkpointed(edges)
    with shuffles_dropped(edges.sparkSession):
        while not _is_star_forest(edges):
            edges = checkpointed(_small_star(_large_star(edges)))
    leaves = edges.groupBy("b").agg(F.min("a").alias("component")).withColumnRenamed("b", "node")
    return leaves.unionByName(edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())


def connected_components(txn: DataFrame) -> DataFrame:
    """address, component (smallest address of its component), component_size."""
    wallets = numbered_wallets(txn)
    labels = component_labels(undirected_edges(txn, wallets)).withColumnRenamed("node", "id")
    labelled = wallets.join(labels, "id", "left").select("address", F.coalesce("component", "id").alias("_label"))
    components = labelled.groupBy("_label").agg(F.min("address").alias("component"), F.count(F.lit(1)).alias("component_size"))
    return labelled.join(components, "_label").select("address", "component", "component_size")


def money_flow_edges(txn: DataFrame) -> DataFrame:
    """Directed weighted edges (src, dst, weight = rows from src to dst), self-loops included."""
    pairs = txn.where(F.col("sending_address").isNotNull() & F.col("receiving_address").isNotNull())
    return pairs.groupBy(F.col("sending_address").alias("src"), F.col("receiving_address").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )


def pagerank(
    txn: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    rounds_per_check: int = 5,
) -> DataFrame:
    """address, rank: the stationary vector of the damped random walk over money flows.

    With probability ``damping`` the walk follows an out-edge in proportion to
    its weight, otherwise (and always from a node without out-edges) it jumps
    to a uniformly chosen node.

    The jump mass of nodes without out-edges is the same for every node, so
    it only rescales the solution: iterating y <- (1 - d)/N + d * P'y and
    dividing the fixed point by its sum gives the exact stationary vector.
    Each round is then one join and one aggregate, with no per-round scalar.
    The iteration contracts by ``damping`` in L1; it stops when a round
    changes y by less than ``tolerance`` (checked every ``rounds_per_check``
    rounds, when the state is checkpointed).
    """
    edges = money_flow_edges(txn)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    transitions = checkpointed(
        edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_w")).alias("p"))
    )
    nodes = checkpointed(
        edges.select(F.col("src").alias("address")).unionByName(edges.select(F.col("dst").alias("address"))).distinct()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("address", F.lit(None).cast("double").alias("rank"))
    teleport = F.lit((1.0 - damping) / n)

    def step(y: DataFrame) -> DataFrame:
        flow = (
            transitions.join(y.select(F.col("address").alias("src"), "y"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("y") * F.col("p")).alias("_in"))
            .withColumnRenamed("dst", "address")
        )
        return y.join(flow, "address", "left").select(
            "address",
            (teleport + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("y"),
            F.col("y").alias("_previous"),
        )

    y = checkpointed(nodes.select("address", F.lit(1.0 / n).alias("y")))
    change, total = float("inf"), 1.0
    while change >= tolerance:
        current = y
        for _round in range(rounds_per_check):
            current = step(current.select("address", "y"))
        current = checkpointed(current)
        stats = current.agg(
            F.sum(F.abs(F.col("y") - F.col("_previous"))).alias("change"), F.sum("y").alias("total")
        ).first()
        y, change, total = current.select("address", "y"), stats["change"], stats["total"]
    return y.select("address", (F.col("y") / F.lit(total)).alias("rank"))


def busiest_receiver(txn: DataFrame) -> str | None:
    """The non-NULL receiving address with the most rows (ties: smallest); one value to the driver."""
    counts = txn.where(F.col("receiving_address").isNotNull()).groupBy("receiving_address").agg(
        F.count(F.lit(1)).alias("n")
    )
    top = first_in_order(counts, [], [desc("n"), asc("receiving_address")], ["receiving_address"]).first()
    return None if top is None else top["receiving_address"]


def hops_from(txn: DataFrame, source: str | None) -> DataFrame:
    """address, hops: breadth-first distance from ``source`` over undirected transaction links.

    Links go both ways, so a wallet next to a level lies in it, in the level before
    or in the new one.  Each level is written once and compared with only those two.
    """
    spark = txn.sparkSession
    if source is None:
        return spark.createDataFrame([], "address string, hops int")
    wallets = numbered_wallets(txn)
    start = wallets.where(F.col("address") == source).select("id")
    if start.isEmpty():
        return spark.createDataFrame([(source, 0)], "address string, hops int")
    both = checkpointed(_both_ways(undirected_edges(txn, wallets)))
    folder = work_folder(spark, "hops")

    def level(reached: DataFrame, hops: int) -> DataFrame:
        reached.write.parquet(f"{folder}/hops={hops}")
        return spark.read.schema("id bigint").parquet(f"{folder}/hops={hops}")

    previous = current = level(start, 0)
    for hops in count(1):
        near = current.select(F.col("id").alias("u")).join(both, "u").select(F.col("v").alias("id")).distinct()
        previous, current = current, level(near.join(current.unionByName(previous), "id", "left_anti"), hops)
        if current.isEmpty():
            break
    return spark.read.schema("id bigint, hops int").parquet(folder).join(wallets, "id").select("address", "hops")


def tainted_wallets(txn: DataFrame, illicit_types: Sequence[str] = ("phishing", "scam")) -> DataFrame:
    """address, first_tainted_at, direct: every wallet that illicit money may have reached, and when at the earliest.

    An illicit row taints its receiver at its timestamp; a tainted wallet taints
    the receivers of its strictly later rows.  Each round follows only wallets
    whose earliest time has just become earlier, until there are none.
    """
    rows = txn.where("timestamp is not null and sending_address is not null and receiving_address is not null")
    rows = rows.select("sending_address", F.col("receiving_address").alias("address"), "timestamp", F.coalesce(F.col("transaction_type").isin(*illicit_types), F.lit(False)).alias("illicit"))
    # Illicit rows have tainted their receiver already, and no wallet taints itself earlier.
    onward = checkpointed(rows.where("not illicit and sending_address <> address").select("sending_address", "address", "timestamp").distinct())
    seeds = rows.where("illicit").groupBy("address").agg(F.min("timestamp").alias("first_tainted_at"))
    tainted = checkpointed(seeds.select("address", "first_tainted_at", F.lit(True).alias("direct"), F.lit(True).alias("earlier")))
    while tainted.where("earlier").limit(1).count():
        changed = tainted.where("earlier").select(F.col("address").alias("sending_address"), "first_tainted_at")
        reached = onward.join(changed, "sending_address").where("timestamp > first_tainted_at").select("address", "timestamp")
        known = tainted.select("address", "first_tainted_at", "direct", F.col("first_tainted_at").alias("known_at"))
        both = known.unionByName(reached.select("address", F.col("timestamp").alias("first_tainted_at"), F.lit(False).alias("direct")), allowMissingColumns=True)
        both = both.groupBy("address").agg(F.min("first_tainted_at").alias("first_tainted_at"), F.max("direct").alias("direct"), F.min("known_at").alias("known_at"))
        tainted = checkpointed(both.select("address", "first_tainted_at", "direct", (F.col("known_at").isNull() | (F.col("first_tainted_at") < F.col("known_at"))).alias("earlier")))
    return tainted.drop("earlier")
