"""Reports on arrays of text spans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spelled(spans: Column) -> Column:
    """The spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def span_report(found: DataFrame, column: str, base_kinds: tuple[str, ...]) -> DataFrame:
    """doc_id, n_<kind> for each base kind, base_sha256 (digest of the base spans) and spans (all of them, spelled out).

    ``column`` holds each row's spans, sorted, as (kind, start, end, ...).
    """
    spans = F.col(column)
    counts = [F.size(of_kinds(spans, kind)).cast("bigint").alias(f"n_{kind}") for kind in base_kinds]
    base = spelled(of_kinds(spans, *base_kinds))
    return found.select("doc_id", *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"), spelled(spans).alias("spans"))
