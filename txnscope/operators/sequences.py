"""Per-group sequence operators that stay balanced when one group is huge.

Row numbers, previous values and running sums within a group normally need
a window partitioned by the group, which puts every row of a group in one
task.  When one receiver holds a tenth or a third of all rows that task is
the whole job.  These operators cut each group into hours instead:

1. every row belongs to a bucket, the hour of its time, and buckets sort as rows do;
2. the window result is computed inside each (group, bucket);
3. one aggregated row per (group, bucket) gives the value carried over from the
   group's earlier buckets;
4. rows and carried values meet in a join on (group, bucket), the same keys as in
   step 2, so the rows are shuffled once.

``ordinal`` numbers a whole frame, which has no groups to cut: it range-partitions
the rows and writes them once with ``checkpoint()``, because a range partitioner samples its
input afresh each time it runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscope.operators.ordering import Key, sort_orders
from txnscope.session import shared_root

_SLICE = "_slice"


def _slices(spark_df: DataFrame, slices: int | None) -> int:
    if slices is not None:
        return slices
    return int(spark_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, group_by: Sequence[str], order: Sequence[Key], slices: int | None = None) -> DataFrame:
    """Range-partition by (group, order) and tag every row with its slice id."""
    n = _slices(df, slices)
    group_orders = [F.col(g).asc_nulls_last() for g in group_by]
    tagged = df.repartitionByRange(n, *group_orders, *sort_orders(order)).withColumn(
        _SLICE, F.spark_partition_id()
    )
    shared_root(df.sparkSession)
    return tagged.checkpoint(eager=True)


_KEYS = "_group", "_hour", "_rest"
_LAST = 2**62


def _with_buckets(df: DataFrame, group_by: Sequence[str], order: Sequence[Key]) -> DataFrame:
    """Add the keys of each row's group and bucket, none of them NULL; a group's buckets sort in ``order``.

    The first sort key must be a time in seconds.  Rows without one come last; if the second
    key is a double, they are parted by its whole part.
    """
    first = F.col(order[0].name)
    hour = F.expr(f"`{order[0].name}` div 3600")
    rest = F.lit(0)
    if len(order) > 1 and isinstance(df.schema[order[1].name].dataType, T.DoubleType):
        # NaN counts as the greatest number.
        whole = F.greatest(F.least(F.col(order[1].name), F.lit(4e18)), F.lit(-4e18)).cast("bigint")
        rest = F.when(first.isNull(), F.when(F.col(order[1].name).isNull(), _LAST).otherwise(-whole if order[1].descending else whole)).otherwise(0)
    group = F.concat(*(F.coalesce(F.concat(F.length(g), F.lit(":"), F.col(g)), F.lit("none")) for g in group_by))
    return df.withColumns({"_group": group, "_hour": F.coalesce(-hour if order[0].descending else hour, F.lit(_LAST)), "_rest": rest.cast("bigint")})


def _carried(bucketed: DataFrame, amounts: Sequence[Column], carries: Sequence[Column]) -> DataFrame:
    """Per group and bucket, aggregates over the group's earlier buckets; ``carries`` use the names in ``amounts``.

    A group has at most one row per hour here, however many rows it had.
    """
    earlier = Window.partitionBy("_group").orderBy("_hour", "_rest").rowsBetween(Window.unboundedPreceding, -1)
    return bucketed.groupBy(*_KEYS).agg(*amounts).select(*_KEYS, *(c.over(earlier).alias(f"_carry{i}") for i, c in enumerate(carries)))


def number_within(df: DataFrame, group_by: Sequence[str], order: Sequence[Key], name: str = "rn") -> DataFrame:
    """``row_number()`` within each group by ``order``, whose first key is a time in seconds; NULL is a group."""
    rows = _with_buckets(df, group_by, order)
    carried = _carried(rows, [F.count(F.lit(1)).alias("_n")], [F.sum("_n")])
    local = F.row_number().over(Window.partitionBy(*_KEYS).orderBy(*sort_orders(order)))
    joined = rows.withColumn("_local", local).join(carried, list(_KEYS))
    return joined.select(*df.columns, (F.col("_local") + F.coalesce("_carry0", F.lit(0))).cast("int").alias(name))


def previous_within(df: DataFrame, group_by: Sequence[str], time: str, name: str) -> DataFrame:
    """The previous row's ``time`` (in seconds) within each group, in ascending order."""
    rows = _with_buckets(df, group_by, [Key(time)])
    carried = _carried(rows, [F.max(time).alias("_last")], [F.max("_last")])
    local = F.lag(time).over(Window.partitionBy(*_KEYS).orderBy(F.col(time).asc_nulls_last()))
    return rows.withColumn("_local", local).join(carried, list(_KEYS)).select(*df.columns, F.coalesce("_local", "_carry0").alias(name))


def running_sum_within(df: DataFrame, group_by: Sequence[str], time: str, value: str, name: str) -> DataFrame:
    """Sum of ``value`` over the rows of the group whose ``time`` (in seconds) is at most the row's.

    Rows with equal times share one result (a RANGE frame).  NULL values
    are skipped; the result is NULL while no value has been seen; NaN spreads.
    """
    rows = _with_buckets(df, group_by, [Key(time)])
    carried = _carried(rows, [F.sum(value).alias("_sum")], [F.sum("_sum")])
    so_far = Window.partitionBy(*_KEYS).orderBy(F.col(time).asc_nulls_last()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    joined = rows.withColumn("_local", F.sum(value).over(so_far)).join(carried, list(_KEYS))
    both = F.coalesce(F.col("_local") + F.col("_carry0"), "_local", "_carry0")
    return joined.select(*df.columns, both.alias(name))


def _cut_largest(df: DataFrame, group_by: Sequence[str], time: str) -> DataFrame:
    """Add ``_hour``: the row's hour in the groups with the most rows, so that no task gets a large group, and NULL in others.

    Rows are counted by a hash of their group.  The list of the most frequent hashes has four for each
    shuffle partition, so every other group has less than a quarter of a partition's share of the rows.
    """
    group = F.pmod(F.hash(*group_by), F.lit(2**18))
    counts = df.groupBy(group.alias("_hash")).count().orderBy(F.desc("count"), "_hash")
    largest = counts.limit(4 * _slices(df, None)).select("_hash", F.lit(True).alias("_large"))
    hour = F.when(F.col("_large"), F.expr(f"`{time}` div 3600"))
    return df.withColumn("_hash", group).join(F.broadcast(largest), "_hash", "left").select(*df.columns, hour.alias("_hour"))


def _present(columns: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in columns))


def _openings(rows: DataFrame, group_by: Sequence[str], time: str, names: Sequence[str]) -> DataFrame:
    """For each group and hour with earlier hours, one row with their sums and their latest time."""
    hourly = rows.where(_present([*group_by, time, "_hour"])).groupBy(*group_by, "_hour").agg(*(F.sum(n).alias(n) for n in names), F.max(time).alias(time))
    hours = Window.partitionBy(*group_by).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hourly.select(*group_by, "_hour", *(F.sum(n).over(hours).alias(n) for n in names), F.max(time).over(hours).alias(time))
    return carried.where(_present([time])).withColumn("_opening", F.lit(True))


def _earlier(group_by: Sequence[str], order: str) -> WindowSpec:
    return Window.partitionBy(*group_by).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)


def totals_before(
    df: DataFrame, group_by: Sequence[str], time: str, sums: dict[str, Column], latest: str = "_latest",
    every_row: bool = False,
) -> DataFrame:
    """For each group and ``time`` (in seconds), sums over the group's rows with a strictly smaller time.

    ``sums`` maps names to the whole or decimal number that each row adds; NULL adds nothing.  ``latest``
    names a column for the greatest smaller time.  Times without an earlier row are left out, as are rows
    without a group or a time.

    With ``every_row``, the result is instead all rows of ``df`` with these columns, which are NULL where there is no
    earlier row.  The rows are shuffled and sorted once, by their group; large groups are cut into hours, and each hour
    starts with a row that has the sums of the hours before.
    """
    if not every_row:
        seconds = df.where(_present([*group_by, time])).groupBy(*group_by, time).agg(*(F.sum(value).alias(f"_{name}") for name, value in sums.items()))
        totals = totals_before(seconds, group_by, time, {name: F.col(f"_{name}") for name in sums}, latest, every_row=True)
        return totals.where(_present([latest])).select(*group_by, time, *sums, latest)
    present = _present([*group_by, time])
    rows = _cut_largest(df, group_by, time).withColumns({name: F.when(present, value) for name, value in sums.items()})
    both = rows.withColumn("_opening", F.lit(False)).unionByName(_openings(rows, group_by, time, list(sums)), allowMissingColumns=True)
    if not any(isinstance(rows.schema[name].dataType, T.DoubleType) for name in sums):
        # The frame ends at the time less 1, which the least bigint does not have.
        earlier = _earlier([*group_by, "_hour"], "_order")
        both = both.withColumn("_order", F.greatest(F.col(time), F.lit(1 - 2**63)))
        both = both.withColumns({latest: F.max(time).over(earlier)} | {name: F.sum(name).over(earlier) for name in sums}).where(~F.col("_opening"))
        last = F.when(present, F.col(latest))
        return both.select(*df.columns, *(F.when(last.isNotNull(), F.coalesce(name, F.lit(0))).alias(name) for name in sums), last.alias(latest))
    both = both.withColumns({"_at": F.expr(f"`{time}` div 3600"), "_second": F.expr(f"`{time}` % 3600")})
    # Rows are added up by hour first, so a sum of decimals is the same to the last digit whether its group is cut or not.
    # This first window has the order of all others, so there is one sort.
    group, hour = [*group_by, "_hour"], [*group_by, "_hour", "_at"]
    before = F.lag("_at").over(Window.partitionBy(*group).orderBy("_at", "_second"))
    both = both.withColumn("_first", ~before.eqNullSafe(F.col("_at")))
    totals = {latest: F.max(time), **{name: F.sum(name) for name in sums}}
    both = both.withColumns({f"_local_{name}": total.over(_earlier(hour, "_second")) for name, total in totals.items()} | {
        f"_whole_{name}": F.when(F.col("_first"), total.over(Window.partitionBy(*hour))) for name, total in totals.items()
    })
    both = both.withColumns({
        f"_carried_{name}": (F.max if name == latest else F.sum)(f"_whole_{name}").over(_earlier(group, "_at")) for name in totals
    }).where(~F.col("_opening"))
    last = F.when(present, F.coalesce(f"_local_{latest}", f"_carried_{latest}"))
    found = (F.when(last.isNotNull(), F.coalesce(f"_local_{name}", F.lit(0)) + F.coalesce(f"_carried_{name}", F.lit(0))).alias(name) for name in sums)
    return both.select(*df.columns, *found, last.alias(latest))


def running_totals(df: DataFrame, group_by: Sequence[str], order: Sequence[Key], values: Sequence[str], slices: int | None = None) -> DataFrame:
    """Replace each of ``values`` by its sum over the group's rows up to this one in ``order``.

    ``order`` must be unique within a group, and groups may not be NULL.  Needs no time to cut groups by:
    the rows are range-partitioned, and one row per group and slice carries the sums over.
    """
    s = spread(df, group_by, order, slices)
    so_far = Window.partitionBy(_SLICE, *group_by).orderBy(*sort_orders(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*group_by).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    totals = s.groupBy(_SLICE, *group_by).agg(*(F.sum(v).alias(f"_sum_{v}") for v in values))
    carried = totals.select(_SLICE, *group_by, *(F.coalesce(F.sum(f"_sum_{v}").over(earlier), F.lit(0)).alias(f"_carry_{v}") for v in values))
    joined = s.withColumns({v: F.sum(v).over(so_far) for v in values}).join(carried, [_SLICE, *group_by])
    return joined.select(*((F.col(c) + F.col(f"_carry_{c}")).alias(c) if c in values else F.col(c) for c in df.columns))


def ordinal(df: DataFrame, order: Sequence[Key], name: str, slices: int | None = None) -> DataFrame:
    """A 1-based position over the whole frame in ``order``, without a one-task sort.

    The frame is range-partitioned; each slice numbers its rows and adds the
    row count of all earlier slices (a table with one row per slice).
    """
    s = spread(df, [], order, slices)
    local = s.withColumn("_local", F.row_number().over(Window.partitionBy(_SLICE).orderBy(*sort_orders(order))))
    counts = s.groupBy(_SLICE).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        F.col(_SLICE).alias("_o_slice"),
        F.coalesce(
            F.sum("_n").over(Window.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    # One row per slice: bounded, so broadcast.
    joined = local.join(F.broadcast(offsets), F.col(_SLICE) == F.col("_o_slice"), "left")
    return joined.withColumn(name, (F.col("_local") + F.col("_offset")).cast("int")).drop(
        "_local", "_offset", "_o_slice", _SLICE
    )
