"""Grouped analytics over processed transactions.

Every grouping compares text exactly, keeps NULL as one group and counts
repeated rows each time.  All of them are hash aggregates with a partial
(map-side) step, so a hot key costs one row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscope.functions.predicates import is_sale
from txnscope.operators.reports import sales
from txnscope.operators.sequences import previous_within, running_sum_within
from txnscope.schema import TXN_COLUMNS
from txnscope.session import stored

# Largest epoch second that is still a calendar date in year 9999.
MAX_EPOCH_SECOND = 253_402_300_799


def utc_day(epoch_seconds):
    """UTC calendar date of an epoch-second column, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / F.lit(86400)).cast("int"))


def in_calendar_range(ts):
    return ts.between(0, MAX_EPOCH_SECOND)


def region_risk_by_type(txn: DataFrame) -> DataFrame:
    """Row count and mean risk_score per (location_region, transaction_type)."""
    return txn.groupBy("location_region", "transaction_type").agg(
        F.count(F.lit(1)).alias("txn_count"), F.avg("risk_score").alias("avg_risk_score")
    )


def ip_prefix_risk(txn: DataFrame) -> DataFrame:
    """Row count and mean risk_score per ip_prefix, kept as text ('172.16' is not '172.160')."""
    return txn.groupBy("ip_prefix").agg(
        F.count(F.lit(1)).alias("txn_count"), F.avg("risk_score").alias("avg_risk_score")
    )


def anomaly_mix_by_region(txn: DataFrame) -> DataFrame:
    """Share of each anomaly label among the rows of each region."""
    counts = txn.groupBy("location_region", "anomaly").agg(F.count(F.lit(1)).alias("row_count"))
    # The window runs over the aggregated pairs, not the rows.
    total = F.sum("row_count").over(Window.partitionBy("location_region"))
    return counts.select("location_region", "anomaly", "row_count", (F.col("row_count") / total).alias("share"))


def receiver_activity_summary(txn: DataFrame) -> DataFrame:
    """Per receiving address: counts, amounts, first and last activity and distinct senders."""
    return txn.groupBy("receiving_address").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(is_sale(F.col("transaction_type"))).alias("sale_count"),
        F.sum("amount").alias("total_amount"),
        F.max("amount").alias("max_amount"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_distinct("sending_address").alias("distinct_senders"),
    ).select(
        "receiving_address",
        "txn_count",
        "sale_count",
        "total_amount",
        "max_amount",
        "first_ts",
        "last_ts",
        F.col("distinct_senders").cast("bigint").alias("distinct_senders"),
    )


def sender_receiver_pair_volume(txn: DataFrame) -> DataFrame:
    """Rows and amount moved per (sending_address, receiving_address), both present."""
    pairs = txn.where(F.col("sending_address").isNotNull() & F.col("receiving_address").isNotNull())
    return pairs.groupBy("sending_address", "receiving_address").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount")
    )


def daily_volume_by_type(txn: DataFrame) -> DataFrame:
    """Rows and amount per UTC day and transaction_type; timestamps outside years 1970-9999 are left out."""
    rows = txn.where(in_calendar_range(F.col("timestamp")))
    return rows.groupBy(utc_day(F.col("timestamp")).alias("day"), "transaction_type").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount")
    )


def risk_score_histogram(txn: DataFrame, width: int = 10) -> DataFrame:
    """Rows per anomaly label and risk_score bucket of ``width`` points (floor)."""
    rows = txn.where(F.col("risk_score").isNotNull() & ~F.isnan("risk_score"))
    bucket = (F.floor(F.col("risk_score") / F.lit(width)) * F.lit(width)).try_cast("int")
    return rows.groupBy("anomaly", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("row_count"))


def amount_outliers_by_type(txn: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Rows whose amount lies more than ``threshold`` population standard deviations from its type's mean.

    The per-type statistics are stored first: Spark then sees how small they are
    and broadcasts them instead of shuffling all rows by type.
    """
    valid = F.col("amount").isNotNull() & ~F.isnan("amount")
    stats = (
        txn.where(valid)
        .groupBy("transaction_type")
        .agg(F.avg("amount").alias("_mean"), F.stddev_pop("amount").alias("_std"))
        .withColumnRenamed("transaction_type", "_type")
    )
    joined = txn.where(valid).join(stored(stats, "amounts-by-type"), F.col("transaction_type").eqNullSafe(F.col("_type")), "inner")
    z = (F.col("amount") - F.col("_mean")) / F.col("_std")
    return joined.where((F.col("_std") > 0) & (F.abs(z) > threshold)).select(*TXN_COLUMNS, z.alias("z"))


def receiver_sale_velocity(txn: DataFrame, days: int = 7) -> DataFrame:
    """Sales per day of each receiver over ``days`` calendar days up to each day with a sale, and over the days before those.

    Days without sales count as 0.  Rows are counted per receiver and day
    before any window, so a busy receiver costs one row per day.
    """
    rows = sales(txn).where(F.col("receiving_address").isNotNull() & in_calendar_range(F.col("timestamp")))
    daily = rows.groupBy("receiving_address", utc_day(F.col("timestamp")).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    by_day = Window.partitionBy("receiving_address").orderBy(F.unix_date("day"))
    recent, before = by_day.rangeBetween(1 - days, 0), by_day.rangeBetween(1 - 2 * days, -days)
    return daily.select(
        "receiving_address",
        "day",
        (F.sum("n").over(recent) / days).alias("sales_per_day"),
        (F.coalesce(F.sum("n").over(before), F.lit(0)) / days).alias("previous_sales_per_day"),
    )


def sale_gap_per_receiver(txn: DataFrame) -> DataFrame:
    """Seconds since the same receiver's previous sale (NULL for the first; equal timestamps give 0)."""
    s = sales(txn).where(F.col("timestamp").isNotNull() & F.col("receiving_address").isNotNull())
    s = s.select("receiving_address", "timestamp")
    prev = previous_within(s, ["receiving_address"], "timestamp", "_prev")
    return prev.select(
        "receiving_address", "timestamp", F.try_subtract(F.col("timestamp"), F.col("_prev")).alias("gap_seconds")
    )


def running_amount_per_receiver(txn: DataFrame) -> DataFrame:
    """Cumulative amount received by each address up to and including each row's timestamp."""
    rows = txn.where(F.col("receiving_address").isNotNull() & F.col("timestamp").isNotNull())
    rows = rows.select("receiving_address", "timestamp", "amount")
    out = running_sum_within(rows, ["receiving_address"], "timestamp", "amount", "running_amount")
    return out.select("receiving_address", "timestamp", "running_amount")


__all__ = [
    "sales",
    "region_risk_by_type",
    "ip_prefix_risk",
    "anomaly_mix_by_region",
    "receiver_activity_summary",
    "sender_receiver_pair_volume",
    "daily_volume_by_type",
    "risk_score_histogram",
    "amount_outliers_by_type",
    "sale_gap_per_receiver",
    "running_amount_per_receiver",
]


def receiver_risk_profile(txn: DataFrame, labels: tuple[str, ...] = ("high_risk", "moderate_risk")) -> DataFrame:
    """Per receiving address (NULL excluded), over its sales: count, mean risk score and label shares.

    high_risk_share and moderate_risk_share are the shares of its sales with
    exactly that anomaly label; a receiver with many high-risk sales ranks
    above one with a single high score.
    """
    s = sales(txn).where(F.col("receiving_address").isNotNull())
    valid_risk = F.when(~F.isnan("risk_score"), F.col("risk_score"))
    return s.groupBy("receiving_address").agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.avg(valid_risk).alias("avg_risk_score"),
        *[(F.count_if(F.col("anomaly") == F.lit(label)) / F.count(F.lit(1))).alias(f"{label}_share") for label in labels],
    )


def wallet_risk_propagation(txn: DataFrame) -> DataFrame:
    """Per receiving address: the risk it inherits from the wallets that pay it.

    sender_risk is a sending address's mean non-NULL, non-NaN risk_score over
    the rows it sent.  inherited_risk is the mean of its senders' sender_risk,
    weighted by the number of transactions from each sender (transaction
    counts, not amounts, so NaN and outlier amounts cannot dominate).
    Senders without any score are left out; NULL when none is left.
    Pairs and senders are aggregated first, so a hub receiver only meets
    per-pair rows in the join and a partial aggregate afterwards.
    """
    pairs = txn.where(F.col("sending_address").isNotNull() & F.col("receiving_address").isNotNull())
    weights = pairs.groupBy("sending_address", "receiving_address").agg(F.count(F.lit(1)).alias("_w"))
    valid = F.when(~F.isnan("risk_score"), F.col("risk_score"))
    senders = (
        txn.where(F.col("sending_address").isNotNull())
        .groupBy("sending_address")
        .agg(F.avg(valid).alias("_risk"))
        .where(F.col("_risk").isNotNull())
    )
    joined = weights.join(senders, "sending_address", "left")
    scored_weight = F.when(F.col("_risk").isNotNull(), F.col("_w"))
    return joined.groupBy("receiving_address").agg(
        F.count(F.lit(1)).alias("senders"),
        F.sum("_w").alias("inflow_rows"),
        (F.sum(F.col("_w") * F.col("_risk")) / F.sum(scored_weight)).alias("inherited_risk"),
    )


def region_risk_trend(txn: DataFrame) -> DataFrame:
    """Rows and mean risk_score per region and UTC calendar month, to see drifts over time.

    month is the first day of the month of timestamp read as epoch seconds;
    rows whose timestamp is not a calendar date (NULL, negative, beyond year
    9999) are left out.  NaN scores are skipped.
    """
    rows = txn.where(in_calendar_range(F.col("timestamp")))
    month = F.trunc(utc_day(F.col("timestamp")), "month")
    valid = F.when(~F.isnan("risk_score"), F.col("risk_score"))
    return rows.groupBy("location_region", month.alias("month")).agg(
        F.count(F.lit(1)).alias("txn_count"), F.avg(valid).alias("avg_risk_score")
    )


def sender_burst_alerts(txn: DataFrame, min_count: int = 5, factor: float = 3.0) -> DataFrame:
    """Hours in which a sending address transacts far above its usual hourly rate.

    usual_rate is the sender's mean transactions per active UTC hour (hours
    with at least one row; timestamps read as epoch seconds, calendar range
    only).  An hour is flagged when it has at least ``min_count`` rows and at
    least ``factor`` times the usual rate, for senders active in more than
    one hour.  Counts per (sender, hour) are partial aggregates; the per-sender
    statistics are one row per sender.
    """
    rows = txn.where(F.col("sending_address").isNotNull() & in_calendar_range(F.col("timestamp")))
    hour = F.timestamp_seconds(F.floor(F.col("timestamp") / F.lit(3600)) * F.lit(3600))
    hourly = rows.groupBy("sending_address", hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("txn_count"))
    usual = hourly.groupBy("sending_address").agg(
        F.avg("txn_count").alias("usual_rate"), F.count(F.lit(1)).alias("active_hours")
    )
    joined = hourly.join(usual, "sending_address")
    burst = (F.col("txn_count") >= min_count) & (F.col("txn_count") >= F.lit(factor) * F.col("usual_rate"))
    return joined.where(burst & (F.col("active_hours") > 1)).select(
        "sending_address", "hour_start", "txn_count", "usual_rate", "active_hours"
    )


RISK_ATTRIBUTES = ("transaction_type", "location_region", "ip_prefix", "purchase_pattern", "age_group")


def high_risk_combinations(txn: DataFrame) -> DataFrame:
    """Rows, share of high-risk labels and lift over the overall share for every combination of one to five attribute values.

    NULL marks an attribute that a combination leaves free.  Rows are counted per
    full combination first, so only these counts are multiplied by the cube.
    """
    labelled = txn.where(F.col("anomaly").isin("low_risk", "moderate_risk", "high_risk"))
    counts = labelled.groupBy(*RISK_ATTRIBUTES).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("anomaly") == "high_risk").alias("high"))
    overall = counts.agg((F.sum("high") / F.sum("n")).alias("share")).scalar()
    free = [F.grouping(c).alias(f"_free_{c}") for c in RISK_ATTRIBUTES]
    cube = counts.cube(*RISK_ATTRIBUTES).agg(F.sum("n").alias("row_count"), F.sum("high").alias("high"), *free)
    for c in RISK_ATTRIBUTES:
        cube = cube.where((F.col(f"_free_{c}") == 1) | F.col(c).isNotNull())
    share = F.col("high") / F.col("row_count")
    fixed = cube.where(sum(F.col(f"_free_{c}").cast("int") for c in RISK_ATTRIBUTES) < len(RISK_ATTRIBUTES))
    return fixed.select(*RISK_ATTRIBUTES, "row_count", share.alias("high_risk_share"), F.try_divide(share, overall).alias("lift"))
