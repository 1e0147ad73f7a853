"""Order specifications and skew-safe "first row in order" aggregation.

Picking the first row of each group by an ordering is written here as a
``min`` over a struct whose fields sort the way the ordering asks.  ``min``
is an ordinary aggregate, so Spark runs it as a partial aggregate on every
task before the shuffle: a key that holds a third of all rows still sends one
row per task, where a window over that key would sort all of its rows in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Key:
    """One sort key: a column name, its direction and where NULLs go.

    Floating NaN follows Spark's ordering: above every number, so first when
    descending and last when ascending.
    """

    name: str
    descending: bool = False
    nulls_last: bool = True

    def sort_order(self) -> Column:
        c = F.col(self.name)
        if self.descending:
            return c.desc_nulls_last() if self.nulls_last else c.desc_nulls_first()
        return c.asc_nulls_last() if self.nulls_last else c.asc_nulls_first()


def desc(name: str, nulls_last: bool = True) -> Key:
    return Key(name, True, nulls_last)


def asc(name: str, nulls_last: bool = True) -> Key:
    return Key(name, False, nulls_last)


def sort_orders(keys: Sequence[Key]) -> list[Column]:
    return [k.sort_order() for k in keys]


def _ascending_components(df: DataFrame, key: Key) -> list[Column]:
    """Struct fields that sort ascending exactly as ``key`` orders the column."""
    c = F.col(key.name)
    dtype = df.schema[key.name].dataType
    parts = [c.isNull() if key.nulls_last else c.isNotNull()]
    if not key.descending:
        parts.append(c)
    elif isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        parts.append(F.bitwise_not(c))  # order-reversing and free of overflow
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        parts.append(~F.isnan(c))  # NaN first when descending
        parts.append(-c)
    elif isinstance(dtype, T.BooleanType):
        parts.append(~c)
    else:
        raise TypeError(f"descending first-in-order is not defined for {dtype.simpleString()}")
    return parts


def first_in_order(
    df: DataFrame,
    group_by: Sequence[str],
    order: Sequence[Key],
    columns: Sequence[str],
) -> DataFrame:
    """For each group, the values of ``columns`` on its first row in ``order``.

    Groups compare by exact value with NULL as one group.  Rows tied on the
    whole order give any one of them; add keys to make the choice unique.
    """
    components = []
    for i, key in enumerate(order):
        for j, part in enumerate(_ascending_components(df, key)):
            components.append(part.alias(f"k{i}_{j}"))
    payload = [F.col(c).alias(f"v_{c}") for c in columns]
    best = F.min(F.struct(*components, *payload)).alias("_best")
    return df.groupBy(*group_by).agg(best).select(
        *group_by, *[F.col(f"_best.v_{c}").alias(c) for c in columns]
    )


def top_k(df: DataFrame, order: Sequence[Key], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; ties at the cut are not kept.

    Planned as ``TakeOrderedAndProject``: each task keeps its own first k.
    """
    return df.orderBy(*sort_orders(order)).limit(k)
