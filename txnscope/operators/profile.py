"""Profiling: shape, per-column summaries, head samples and first-seen values.

The per-column counts of a profile come from one aggregate over the frame,
so the data is scanned once however many columns it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscope.functions.predicates import is_missing
from txnscope.operators.ordering import Key, first_in_order, sort_orders
from txnscope.operators.sequences import ordinal
from txnscope.schema import type_name


def _stack(wide: DataFrame, rows: list) -> DataFrame:
    """Turn the single row of ``wide`` into one row per struct in ``rows``, in list order."""
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def _counts(df: DataFrame) -> list[Column]:
    """The row count and each column's missing values, as aggregates."""
    missing = [F.count_if(is_missing(F.col(f.name), f.dataType)).alias(f"_m{i}") for i, f in enumerate(df.schema.fields)]
    return [F.count(F.lit(1)).alias("_rows"), *missing]


def _summary(counts: DataFrame, fields: list[T.StructField]) -> DataFrame:
    """One row per column from the single row of counts."""
    rows = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(type_name(f.dataType)).alias("data_type"),
            (F.col("_rows") - F.col(f"_m{i}")).cast("bigint").alias("present_count"),
            F.col(f"_m{i}").cast("bigint").alias("missing_count"),
            F.col("_rows").cast("bigint").alias("n_rows"),
        )
        for i, f in enumerate(fields)
    ]
    return _stack(counts, rows)


def column_summary(df: DataFrame) -> DataFrame:
    """Per column: position, name, type name, present and missing counts, and the row count.

    Present means neither NULL nor NaN; missing is the rest.
    """
    return _summary(df.agg(*_counts(df)), df.schema.fields)


def write_and_summarise(df: DataFrame, folder: str, columns: list[str]) -> DataFrame:
    """Write df as Parquet and return the summary of ``columns``, counted while the rows were written."""
    chosen, counted = df.select(columns), Observation()
    df.observe(counted, *_counts(chosen)).write.parquet(folder)
    counts = df.sparkSession.createDataFrame([Row(**counted.get)])
    return _summary(counts, chosen.schema.fields)


def null_counts(df: DataFrame) -> DataFrame:
    """Per column in schema order: rows where the value is NULL (or NaN for doubles)."""
    return column_summary(df).select("column_name", F.col("missing_count").alias("null_count"))


def column_info(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, name, type name and count of present values."""
    return column_summary(df).select(
        "position", "column_name", "data_type", F.col("present_count").alias("non_null_count")
    )


def shape(df: DataFrame) -> DataFrame:
    """One row: number of rows and number of columns."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def head(df: DataFrame, order: list[Key], n: int = 5, name: str = "row_number") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1..n (a top-n, not a sample).

    Planned as ``TakeOrderedAndProject``: each task keeps its own first n rows.
    """
    top = df.orderBy(*sort_orders(order)).limit(n)
    # At most n rows remain, so a window without partitions is bounded.
    number = F.row_number().over(Window.orderBy(*sort_orders(order))).cast("int").alias(name)
    return top.select(number, *df.columns)


def distinct_first_seen(df: DataFrame, column: str, order: list[Key], name: str = "first_seen") -> DataFrame:
    """Each distinct value of ``column`` (NULL included) with the rank of its first row in ``order``."""
    order_cols = [k.name for k in order]
    firsts = first_in_order(df.select(column, *order_cols), [column], order, order_cols)
    ranked = ordinal(firsts, order, name)
    return ranked.select(F.col(name), column).orderBy(name)

