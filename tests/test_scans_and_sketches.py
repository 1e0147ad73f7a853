"""Scans and estimates without SQL: brute force in Python, and exact answers within the stated bounds."""

import csv
import math
import re
from collections import Counter, defaultdict

import duckdb
from pyspark.sql import functions as F
import pytest

from txnscope.plans import reports, scans
from txnscope.schema import TXN_FIELDS

_INT = re.compile(r"[+-]?[0-9]+")
_DEC = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_SPECIAL = re.compile(r"(?i)[+-]?inf(inity)?|nan")


def _parse(text, kind):
    if text is None:
        return None
    t = text.strip(" \t")
    if kind in ("bigint", "int"):
        if not _INT.fullmatch(t):
            return None
        value = int(t)
        bound = 2**63 if kind == "bigint" else 2**31
        return value if -bound <= value < bound else None
    if kind == "double":
        if _DEC.fullmatch(t) or _SPECIAL.fullmatch(t):
            return float(t)
        return None
    return text


def _data_rows(folder):
    rows = duckdb.sql(f"SELECT file_name, line_no, line FROM '{folder}/txn_lines.parquet'").fetchall()
    out = []
    for name, no, line in rows:
        if no == 1:
            continue
        if line.endswith("\r"):
            line = line[:-1]
        if line:
            out.append((name, no, line))
    return out


def _csv_fields(line):
    fields = next(csv.reader([line], delimiter=",", quotechar='"', doublequote=True, strict=False))
    # An empty unquoted field and \N are NULL; a quoted empty field stays ''.
    raw = []
    pos = 0
    for value in fields:
        quoted = line[pos:pos + 1] == '"'
        raw.append(None if (value == "" and not quoted) or value == "\\N" else value)
        pos = _next_field_start(line, pos)
    return raw


def _next_field_start(line, pos):
    if line[pos:pos + 1] == '"':
        i = pos + 1
        while i < len(line):
            if line[i] == '"':
                if line[i + 1:i + 2] == '"':
                    i += 2
                    continue
                break
            i += 1
        j = line.find(",", i + 1)
    else:
        j = line.find(",", pos)
    return len(line) + 1 if j < 0 else j + 1


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def test_csv_dialect_scan_matches_python_csv(spark, sf001):
    expected = Counter()
    for name, no, line in _data_rows(sf001):
        fields = _csv_fields(line)
        typed = []
        for i, (_, dtype, _) in enumerate(TXN_FIELDS):
            value = fields[i] if i < len(fields) else None
            typed.append(_norm(_parse(value, dtype.simpleString())))
        expected[(name, no, *typed)] += 1
    got = Counter(tuple(_norm(v) for v in r) for r in scans.csv_dialect_scan(spark, sf001).collect())
    assert got == expected


def test_inferred_types_match_brute_force(spark, sf001):
    files = duckdb.sql(
        f"SELECT l.line FROM '{sf001}/txn_lines.parquet' l JOIN '{sf001}/landing_files.parquet' f USING (file_name) "
        "WHERE l.line_no = 1 ORDER BY f.arrived_at, f.file_name LIMIT 1"
    ).fetchall()
    names = files[0][0].lstrip("\ufeff").split(",")
    columns = defaultdict(list)
    for _, _, line in _data_rows(sf001):
        fields = next(csv.reader([line], delimiter=",", quotechar='"', doublequote=True, strict=False))
        for i in range(len(names)):
            if i < len(fields) and fields[i] != "":
                columns[i].append(fields[i])

    def kind(values):
        if not values:
            return "string"
        for name in ("int", "bigint", "double"):
            if all(_parse(v, name) is not None for v in values):
                return name
        return "string"

    expected = [(i + 1, n, kind(columns[i])) for i, n in enumerate(names)]
    got = [tuple(r) for r in scans.inferred_schema_scan(spark, sf001).orderBy("position").collect()]
    assert got == expected
    assert dict((n, t) for _, n, t in got)["ip_prefix"] in ("double", "string")


def test_distinct_estimates_within_five_percent(spark, sf001):
    exact = dict(
        duckdb.sql(
            f"SELECT location_region, count(DISTINCT receiving_address) FROM '{sf001}/txn.parquet' GROUP BY 1"
        ).fetchall()
    )
    for r in reports.approx_distinct_receivers_by_region(spark, sf001).collect():
        assert abs(r["est_receivers"] - exact[r["location_region"]]) <= 0.05 * exact[r["location_region"]]
    daily = dict(
        duckdb.sql(
            f"SELECT DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER), count(DISTINCT sending_address) "
            f"FROM '{sf001}/txn.parquet' WHERE timestamp BETWEEN 0 AND 253402300799 AND sending_address IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = {r["day"]: r["est_senders"] for r in reports.approx_distinct_senders_per_day(spark, sf001).collect()}
    assert got.keys() == daily.keys()
    for day, value in got.items():
        assert abs(value - daily[day]) <= 0.05 * daily[day]


def test_quantiles_within_rank_error(spark, sf001):
    amounts = defaultdict(list)
    for t, a in duckdb.sql(
        f"SELECT transaction_type, amount FROM '{sf001}/txn.parquet' WHERE amount IS NOT NULL AND NOT isnan(amount)"
    ).fetchall():
        amounts[t].append(a)
    for r in reports.approx_amount_quantiles_by_type(spark, sf001).collect():
        values = amounts[r["transaction_type"]]
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            at_most = sum(1 for x in values if x <= v)
            below = sum(1 for x in values if x < v)
            assert at_most >= (q - 0.01) * n and below <= (q + 0.01) * n


def test_heavy_receivers_are_exactly_the_large_shares(spark, sf001):
    counts = Counter(
        r[0]
        for r in duckdb.sql(f"SELECT receiving_address FROM '{sf001}/txn.parquet' WHERE transaction_type = 'sale'").fetchall()
    )
    total = sum(counts.values())
    got = {r["receiving_address"]: r["est_share"] for r in reports.approx_heavy_receivers(spark, sf001).collect()}
    for address, n in counts.items():
        if address is not None and n / total >= 0.01:
            assert got[address] == pytest.approx(n / total, abs=0.001)
    assert all(share >= 0.009 for share in got.values())


def test_stratified_sample_is_reproducible_and_balanced(spark, sf001):
    first = reports.stratified_region_sample(spark, sf001)
    second = reports.stratified_region_sample(spark, sf001)
    assert Counter(map(tuple, first.collect())) == Counter(map(tuple, second.collect()))
    txn = spark.read.parquet(f"{sf001}/txn.parquet")
    sizes = {r[0]: r[1] for r in txn.groupBy("location_region").count().collect()}
    kept = {r[0]: r[1] for r in first.groupBy("location_region").count().collect()}
    for region, n in sizes.items():
        assert abs(kept.get(region, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
    assert not Counter(map(tuple, first.collect())) - Counter(map(tuple, txn.collect()))


def test_sketch_is_within_five_percent(spark, sf001):
    from txnscope.operators.sketches import distinct_estimate

    txn = spark.read.parquet(f"{sf001}/txn.parquet")
    exact = {r[0]: r[1] for r in txn.groupBy("location_region").agg(F.count_distinct("receiving_address")).collect()}
    est = distinct_estimate(txn, ["location_region"], "receiving_address").collect()
    for r in est:
        assert abs(r["estimate"] - exact[r["location_region"]]) <= 0.05 * exact[r["location_region"]]


def test_sample_does_not_depend_on_file_splits(spark, sf001):
    def rows(size):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            return sorted(map(str, reports.stratified_region_sample(spark, sf001).collect()))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")

    assert rows("128m") == rows("100k") != []


def test_inference_on_made_up_columns(spark, tmp_path):
    import datetime as dt

    from txnscope.operators.inference import infer_types
    from txnscope.testing import duckdb_rows

    # Made-up files: the earliest file's header (with a byte-order mark) names the columns.
    lines = [
        ("b.csv", 1, "\ufeffsmall,big,real,text,empty,padded"),
        ("b.csv", 2, '1,1,1.5,x,, 7'),
        ("b.csv", 3, '-2,9999999999,NaN,\\N,,8 '),
        ("b.csv", 4, '3,4,"2e3",y,""," 9"'),
        ("a.csv", 1, "other,header"),
        ("a.csv", 2, "5,6,7,8"),
    ]
    files = [("a.csv", dt.datetime(2024, 1, 2), 1, "e1"), ("b.csv", dt.datetime(2024, 1, 1), 1, "e2")]
    lines_df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    files_df = spark.createDataFrame(files, "file_name string, arrived_at timestamp, size_bytes bigint, etag string")
    got = [tuple(r) for r in infer_types(lines_df, files_df).orderBy("position").collect()]
    assert got == [
        (1, "small", "int"),
        (2, "big", "bigint"),
        (3, "real", "double"),
        (4, "text", "string"),
        (5, "empty", "string"),
        (6, "padded", "int"),
    ]
    lines_df.write.parquet(str(tmp_path / "txn_lines.parquet"))
    files_df.write.parquet(str(tmp_path / "landing_files.parquet"))
    for name in ("txn", "domain_values"):
        spark.createDataFrame([], "x int").write.parquet(str(tmp_path / f"{name}.parquet"))
    from txnscope.plans.scans import INFERRED_SCHEMA_SCAN_SQL

    _, expected = duckdb_rows(INFERRED_SCHEMA_SCAN_SQL, str(tmp_path))
    assert sorted(expected) == got
