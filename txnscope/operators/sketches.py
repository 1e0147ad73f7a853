"""Estimates with stated error bounds, and reproducible sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.functions.predicates import is_sale
from txnscope.operators.analytics import in_calendar_range, utc_day


def distinct_estimate(df: DataFrame, group_by: list, value: str) -> DataFrame:
    """Per group: ``row_count`` (exact) and ``estimate`` of distinct non-NULL ``value``.

    One theta sketch per group, merged partially on every task, so distinct
    values are never shuffled.  It is exact up to 65,536 distinct values and
    has a relative standard deviation of 0.4% beyond.  Values get a prefix
    because the sketch skips empty strings.
    """
    marked = F.concat(F.lit("v"), F.col(value).cast("string"))
    sketch = F.theta_sketch_estimate(F.theta_sketch_agg(marked, 16))
    return df.groupBy(*group_by).agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(sketch, F.lit(0)).cast("double").alias("estimate"))


def distinct_receivers_by_region(txn: DataFrame) -> DataFrame:
    """Exact rows and estimated distinct receiving addresses per region (within 5%)."""
    out = distinct_estimate(txn, ["location_region"], "receiving_address")
    return out.select("location_region", "row_count", F.col("estimate").alias("est_receivers"))


def distinct_senders_per_day(txn: DataFrame) -> DataFrame:
    """Exact rows and estimated distinct sending addresses per UTC day (within 5%)."""
    rows = txn.where(in_calendar_range(F.col("timestamp")) & F.col("sending_address").isNotNull())
    rows = rows.withColumn("day", utc_day(F.col("timestamp")))
    out = distinct_estimate(rows, ["day"], "sending_address")
    return out.select("day", F.col("row_count").alias("txn_count"), F.col("estimate").alias("est_senders"))


def amount_quantiles_by_type(txn: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Rows and approximate 50th, 90th and 99th percentile amounts per transaction type.

    Spark's percentile sketch has rank error at most 1/``accuracy`` of the
    group size and returns values that occur in the group.
    """
    rows = txn.where(F.col("amount").isNotNull() & ~F.isnan("amount"))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("transaction_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "transaction_type",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def heavy_receivers(txn: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Receiving addresses (NULL excluded) taking at least ``min_share`` of all sales.

    Counting per receiver is a partial aggregate, so it is exact at no extra
    risk.  The sales total is computed first as a single number (one small
    job), then used as a literal threshold.  The shares returned are exact,
    which is within any stated error.
    """
    sold = txn.where(is_sale(F.col("transaction_type")))
    total = sold.count()
    per_receiver = sold.where(F.col("receiving_address").isNotNull()).groupBy("receiving_address").agg(
        F.count(F.lit(1)).alias("_n")
    )
    if total == 0:
        return per_receiver.select("receiving_address", F.lit(None).cast("double").alias("est_share")).limit(0)
    share = F.col("_n") / F.lit(float(total))
    return per_receiver.where(share >= min_share).select("receiving_address", share.alias("est_share"))


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each row of a table read from files with probability ``fraction`` (Bernoulli sampling).

    Every stratum (e.g. every region) is then sampled at the same rate.  The
    choice hangs on the row's file and place there, so the same seed and files
    give the same rows however Spark splits the files.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    columns = df.columns
    return df.select("*", F.pmod(place, F.lit(2**40)).alias("_place")).where(F.col("_place") < int(fraction * 2**40)).select(columns)
