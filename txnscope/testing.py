"""Helpers to compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import math
from collections import Counter

TABLES = ("txn", "txn_lines", "landing_files", "domain_values")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each input table of ``data_dir`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return value
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def normalized(rows, digits: int = 9) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in row) for row in rows]


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return x == y or abs(x - y) <= rel * max(abs(x), abs(y))
    return _norm(x, 17) == _norm(y, 17)


def _surplus(rows, extra: Counter, digits: int) -> list:
    """The raw rows behind the rounded keys counted in ``extra``, as many of each as counted."""
    left_over = Counter(extra)
    out = []
    for row in rows:
        key = tuple(_norm(v, digits) for v in row)
        if left_over[key] > 0:
            left_over[key] -= 1
            out.append(row)
    return out


def same_bag(left, right, digits: int = 9, rel: float = 1e-9) -> tuple[bool, str]:
    """Equal as multisets, floats compared to ``rel`` relative difference.

    Rows are first matched after rounding floats to ``digits`` significant
    digits; rows left over (a value next to a rounding boundary) are matched
    pairwise with the relative tolerance.
    """
    a, b = Counter(normalized(left, digits)), Counter(normalized(right, digits))
    if a == b:
        return True, ""
    raw_a = _surplus(left, a - b, digits)
    raw_b = _surplus(right, b - a, digits)
    unmatched = list(raw_b)
    for row in raw_a:
        for i, other in enumerate(unmatched):
            if len(row) == len(other) and all(_close(x, y, rel) for x, y in zip(row, other)):
                del unmatched[i]
                break
        else:
            return False, f"only in first: {list((a - b).elements())[:5]}\nonly in second: {list((b - a).elements())[:5]}"
    if unmatched or sum((a - b).values()) != sum((b - a).values()):
        return False, f"only in first: {list((a - b).elements())[:5]}\nonly in second: {list((b - a).elements())[:5]}"
    return True, ""
