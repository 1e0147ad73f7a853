"""Graph jobs over the wallet network of the processed transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnscope.operators import graph
from txnscope.operators.similar_senders import linked_senders
from txnscope.plans.inputs import Inputs


def wallet_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every address with the smallest address of its connected component and the component's size."""
    return graph.connected_components(Inputs(spark, data_dir).txn)


def wallet_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every address over the weighted sender-to-receiver money-flow graph."""
    return graph.pagerank(Inputs(spark, data_dir).txn)


def hops_from_top_receiver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hop distance from the busiest receiving address to every address reachable from it."""
    txn = Inputs(spark, data_dir).txn
    return graph.hops_from(txn, graph.busiest_receiver(txn))


def illicit_fund_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every wallet that money from phishing and scam transactions may have reached, and when at the earliest."""
    return graph.tainted_wallets(Inputs(spark, data_dir).txn)


def linked_sender_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of senders that pay many of the same receivers, a sign that one owner runs both."""
    return linked_senders(Inputs(spark, data_dir).txn)


# What the graph jobs return, in plain SQL (DuckDB dialect, keyed recursive
# queries) over a view named txn.

_LINKS_SQL = """SELECT sending_address AS u, receiving_address AS v FROM txn
  WHERE sending_address IS NOT NULL AND receiving_address IS NOT NULL AND sending_address <> receiving_address
  UNION SELECT receiving_address AS u, sending_address AS v FROM txn
  WHERE sending_address IS NOT NULL AND receiving_address IS NOT NULL AND sending_address <> receiving_address"""

WALLET_CONNECTED_COMPONENTS_SQL = f"""WITH RECURSIVE links AS ({_LINKS_SQL}),
nodes AS (SELECT sending_address AS address FROM txn WHERE sending_address IS NOT NULL
          UNION SELECT receiving_address FROM txn WHERE receiving_address IS NOT NULL),
labels(address, component) USING KEY (address) AS (
  SELECT address, address FROM nodes
  UNION
  SELECT l.v, min(c.component) FROM labels AS c JOIN links AS l ON l.u = c.address
  GROUP BY l.v
  HAVING min(c.component) < (SELECT r.component FROM recurring.labels AS r WHERE r.address = l.v))
SELECT address, component, count(*) OVER (PARTITION BY component) AS component_size FROM labels"""

HOPS_FROM_TOP_RECEIVER_SQL = f"""WITH RECURSIVE links AS ({_LINKS_SQL}),
source AS (SELECT receiving_address AS address FROM txn WHERE receiving_address IS NOT NULL
           GROUP BY receiving_address ORDER BY count(*) DESC, receiving_address LIMIT 1),
reach(address, hops) USING KEY (address) AS (
  SELECT address, 0 FROM source
  UNION
  SELECT l.v, min(r.hops) + 1 FROM reach AS r JOIN links AS l ON l.u = r.address
  WHERE NOT EXISTS (SELECT 1 FROM recurring.reach AS seen WHERE seen.address = l.v)
  GROUP BY l.v)
SELECT address, CAST(hops AS INTEGER) AS hops FROM reach"""

ILLICIT_FUND_TRACING_SQL = """WITH RECURSIVE moves AS (
  SELECT DISTINCT sending_address, receiving_address, timestamp FROM txn
  WHERE sending_address IS NOT NULL AND receiving_address IS NOT NULL AND timestamp IS NOT NULL),
seeds AS (SELECT receiving_address AS address, min(timestamp) AS since FROM txn
          WHERE transaction_type IN ('phishing', 'scam') AND sending_address IS NOT NULL
            AND receiving_address IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL),
taint(address, since) USING KEY (address) AS (
  SELECT address, since FROM seeds
  UNION
  SELECT m.receiving_address, min(m.timestamp) FROM taint AS t
  JOIN moves AS m ON m.sending_address = t.address AND m.timestamp > t.since
  GROUP BY m.receiving_address
  HAVING min(m.timestamp) < coalesce((SELECT CAST(k.since AS HUGEINT) FROM recurring.taint AS k
                                      WHERE k.address = m.receiving_address), 9223372036854775808))
SELECT address, since AS first_tainted_at, address IN (SELECT address FROM seeds) AS direct FROM taint"""

LINKED_SENDER_WALLETS_SQL = """WITH pays AS (
  SELECT DISTINCT sending_address AS s, receiving_address AS r FROM txn
  WHERE sending_address IS NOT NULL AND receiving_address IS NOT NULL),
sizes AS (SELECT s, count(*) AS n FROM pays GROUP BY s),
pairs AS (SELECT a.s AS address_a, b.s AS address_b, count(*) AS common_receivers
          FROM pays AS a JOIN pays AS b ON a.r = b.r AND a.s < b.s GROUP BY ALL HAVING count(*) >= 3)
SELECT address_a, address_b, common_receivers, common_receivers / (x.n + y.n - common_receivers) AS similarity
FROM pairs JOIN sizes AS x ON x.s = address_a JOIN sizes AS y ON y.s = address_b
WHERE common_receivers / (x.n + y.n - common_receivers) >= 0.2"""
