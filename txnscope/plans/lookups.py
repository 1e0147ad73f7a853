"""Look up the transactions of single wallets.

Processed tables carry Bloom filters on both address columns (see ``sources.tables.PROCESSED``), so a
lookup reads only the row groups that may hold one of the wallets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.operators.reports import top_latest_sales
from txnscope.plans.inputs import Inputs
from txnscope.schema import TXN_COLUMNS

#: So many addresses are sent to the scan as one filter; more are looked up in further scans.
WALLETS_PER_SCAN = 10


def transactions_of(txn: DataFrame, wallets: list[str]) -> DataFrame:
    """A row per transaction, wallet and direction ('received', 'sent') for the given addresses, exact text."""
    wallets = sorted(set(wallets))
    found = []
    for at in range(0, max(len(wallets), 1), WALLETS_PER_SCAN):
        for direction, column in (("received", "receiving_address"), ("sent", "sending_address")):
            rows = txn.where(F.col(column).isin(wallets[at : at + WALLETS_PER_SCAN]))
            found.append(rows.select(F.col(column).alias("wallet"), F.lit(direction).alias("direction"), *TXN_COLUMNS))
    statement = found[0]
    for part in found[1:]:
        statement = statement.unionAll(part)
    return statement


def wallet_statement(spark: SparkSession, data_dir: str, wallets: list[str] | None = None) -> DataFrame:
    """Every transaction that given wallets received or sent; by default the wallets of the top latest sales."""
    txn = Inputs(spark, data_dir).txn
    if wallets is None:
        wallets = [r.receiving_address for r in top_latest_sales(txn).collect() if r.receiving_address is not None]
    return transactions_of(txn, wallets)


WALLET_STATEMENT_SQL = """WITH latest AS (
  SELECT receiving_address, amount,
         row_number() OVER (PARTITION BY receiving_address ORDER BY timestamp DESC NULLS LAST, amount DESC NULLS LAST) AS rn
  FROM txn WHERE transaction_type = 'sale'),
top AS (SELECT receiving_address AS wallet FROM latest WHERE rn = 1 ORDER BY amount DESC NULLS LAST, receiving_address ASC NULLS LAST LIMIT 3)
SELECT wallet, 'received' AS direction, txn.* FROM txn JOIN top ON receiving_address = wallet
UNION ALL
SELECT wallet, 'sent' AS direction, txn.* FROM txn JOIN top ON sending_address = wallet"""
