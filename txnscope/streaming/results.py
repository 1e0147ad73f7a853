"""Results over all transactions loaded so far, kept as small mergeable parts per load.

The region ranking needs a sum and a count per region, and the ranking of latest sales one
row per receiver.  A load adds these only for the regions and receivers that it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.operators.ordering import first_in_order, sort_orders
from txnscope.operators.quality import region_error
from txnscope.operators.reports import BY_AMOUNT, BY_RISK, LATEST, latest_sale_per_receiver
from txnscope.schema import QUALITY_SCHEMA
from txnscope.sources.ledger import LoadLedger

REGIONS = "location_region string, loaded_rows bigint, scores bigint, total double"
LATEST_SALES = "receiving_address string, amount double, timestamp bigint"


def region_part(txn: DataFrame) -> DataFrame:
    """Rows, scores and their sum per exact region value."""
    return txn.groupBy("location_region").agg(F.count(F.lit(1)).alias("loaded_rows"), F.count("risk_score").alias("scores"), F.sum("risk_score").alias("total"))


def merged_regions(parts: DataFrame) -> DataFrame:
    return parts.groupBy("location_region").agg(F.sum("loaded_rows").alias("loaded_rows"), F.sum("scores").alias("scores"), F.sum("total").alias("total"))


def merged_latest_sales(parts: DataFrame) -> DataFrame:
    """Each receiver's latest sale, from the latest ones of several loads."""
    return first_in_order(parts, ["receiving_address"], LATEST, ["amount", "timestamp"]).select("receiving_address", "amount", "timestamp")


def write_parts(ledger: LoadLedger, folder: str, txn: DataFrame, merged: bool) -> None:
    """Write what a load's transactions add to the results."""
    ledger.write_part(region_part(txn), folder, "regions", REGIONS, merged_regions, merged)
    ledger.write_part(latest_sale_per_receiver(txn), folder, "latest_sales", LATEST_SALES, merged_latest_sales, merged)


def regions(ledger: LoadLedger) -> DataFrame:
    """location_region, loaded_rows and avg_risk_score over all committed loads."""
    merged = merged_regions(ledger.parts("regions", REGIONS))
    return merged.select("location_region", "loaded_rows", F.try_divide("total", "scores").alias("avg_risk_score"))


def region_risk(ledger: LoadLedger) -> DataFrame:
    """The region ranking over all committed loads."""
    return regions(ledger).select("location_region", "avg_risk_score").orderBy(*sort_orders(BY_RISK))


def latest_sales(ledger: LoadLedger) -> DataFrame:
    """Every receiver's latest sale over all committed loads."""
    return merged_latest_sales(ledger.parts("latest_sales", LATEST_SALES))


def top_latest_sales(ledger: LoadLedger, k: int = 3) -> DataFrame:
    return latest_sales(ledger).orderBy(*sort_orders(BY_AMOUNT)).limit(k)


def row_counts(txn: DataFrame) -> tuple[int, int]:
    """The number of rows, and of those whose region is an error."""
    return tuple(txn.agg(F.count(F.lit(1)), F.count_if(region_error(F.col("location_region")))).first())


def quality_row(ledger: LoadLedger, counts: tuple[int, int, int]) -> DataFrame:
    """The quality report over all committed loads and one more with the given counts."""
    source, loaded, errors = (sum(c) for c in zip(counts, *(load[3:] for load in ledger.loads()), strict=True))
    return ledger.spark.createDataFrame([(source, loaded, loaded / source if source else None, errors)], QUALITY_SCHEMA)
