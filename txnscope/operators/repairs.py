"""Repair miswritten values of processed transactions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscope.functions.predicates import SECONDS_MAX, SECONDS_MIN
from txnscope.schema import TXN_COLUMNS

ADDRESSES = ("sending_address", "receiving_address")
CATEGORIES = ("transaction_type", "location_region", "ip_prefix", "purchase_pattern", "age_group", "anomaly")
#: Space, tab, no-break space and zero-width space.
BLANKS = " \t\u00a0\u200b"


def stripped(text: Column) -> Column:
    """The text without any blanks, A-Z in lower case."""
    return F.translate(text, ascii_uppercase + BLANKS, ascii_lowercase)


def repaired_values(txn: DataFrame, domain_values: DataFrame) -> DataFrame:
    """txn with miswritten categories, addresses and millisecond timestamps repaired, and ``repaired_columns``, their number per row.

    A category becomes the allowed value that differs from it only in blanks and
    case, if there is one.  An address that is canonical but for blanks and case
    becomes canonical.  Other values stay, so repairing twice changes nothing more.
    """
    allowed = domain_values.where("allowed_value is not null").groupBy("column_name", stripped(F.col("allowed_value")).alias("_stripped"))
    allowed = allowed.agg(F.min("allowed_value").alias("_first"), F.collect_set("allowed_value").alias("_exact"))
    rows = txn.select(*(F.col(c).alias(f"_old_{c}") for c in TXN_COLUMNS), *TXN_COLUMNS)
    for column in CATEGORIES:
        values = allowed.where(F.col("column_name") == column).drop("column_name")
        rows = rows.join(values, stripped(F.col(column)) == F.col("_stripped"), "left")
        repaired = F.when(F.array_contains("_exact", F.col(column)), F.col(column)).otherwise(F.coalesce("_first", column))
        rows = rows.withColumn(column, repaired).drop("_stripped", "_first", "_exact")
    for column in ADDRESSES:
        plain = stripped(F.col(column))
        rows = rows.withColumn(column, F.when(plain.rlike(r"^0x[0-9a-f]{40}\z"), plain).otherwise(F.col(column)))
    in_milliseconds = F.col("timestamp").between(SECONDS_MIN * 1000, SECONDS_MAX * 1000)
    rows = rows.withColumn("timestamp", F.when(in_milliseconds, F.expr("timestamp div 1000")).otherwise(F.col("timestamp")))
    changed = sum((~F.col(c).eqNullSafe(F.col(f"_old_{c}"))).cast("int") for c in ("timestamp", *ADDRESSES, *CATEGORIES))
    return rows.select(*TXN_COLUMNS, changed.alias("repaired_columns"))
