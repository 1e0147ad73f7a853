"""Reading rules and reports on a small made-up landed file with one odd case per line."""

import math

import pytest
from pyspark.sql import functions as F

from txnscope.operators import profile, quality, reports
from txnscope.operators.ordering import asc
from txnscope.sources.landed import csv_dialect_rows, data_lines, processed_columns, read_landed_lines, typed_rows


@pytest.fixture()
def typed(edge_lines):
    return typed_rows(edge_lines)


def test_typed_scan_applies_schema_by_position(typed):
    rows = {r["receiving_address"] + str(r["line_no"]): r for r in typed.collect()}
    assert len(rows) == 12
    b = rows["B5"]
    assert b["risk_score"] is None and b["ip_prefix"] == "172.160"
    assert rows["B6"]["ip_prefix"] == "10.10"
    c = rows["C7"]
    assert c["amount"] is None and c["risk_score"] is None and c["location_region"] == "Atlantis"
    d = rows["D9"]
    assert d["timestamp"] is None and d["location_region"] is None
    assert rows["E10"]["location_region"] == ""
    assert rows["G12"]["anomaly"] is None and rows["G12"]["risk_score"] == 35.0
    assert rows["H13"]["anomaly"] == "low_risk"


def test_number_rules(spark):
    lines = spark.createDataFrame(
        [
            ("f", 1, "header"),
            ("f", 2, " 12 ,a,b,1.5e3,sale,Asia,1,\t7,8.7,p,g,NaN,x"),
            ("f", 3, "1.6e9,a,b,1d,sale,Asia,1,99999999999,+5,p,g,-Infinity,x\r"),
            ("f", 4, "\r"),
            ("f", 5, ""),
        ],
        "file_name string, line_no bigint, line string",
    )
    rows = typed_rows(lines).orderBy("line_no").collect()
    assert len(rows) == 2
    first, second = rows
    assert first["timestamp"] == 12 and first["amount"] == 1500.0 and first["login_frequency"] == 7
    assert first["session_duration"] is None and math.isnan(first["risk_score"])
    assert second["timestamp"] is None and second["amount"] is None
    assert second["login_frequency"] is None and second["session_duration"] == 5
    assert second["risk_score"] == float("-inf") and second["anomaly"] == "x"


def test_csv_dialect_quotes_and_empty_fields(spark):
    lines = spark.createDataFrame(
        [
            ("f", 1, "header"),
            ("f", 2, '1,a,b,2.5,sale,"Europe, West",1,2,3,p,"say ""hi""",4.0,'),
            ("f", 3, "1,,b,2.5,sale,\\N,1,2,3,p,g,4.0,x"),
        ],
        "file_name string, line_no bigint, line string",
    )
    rows = csv_dialect_rows(lines).orderBy("line_no").collect()
    assert rows[0]["location_region"] == "Europe, West" and rows[0]["age_group"] == 'say "hi"'
    assert rows[0]["anomaly"] is None and rows[0]["ip_prefix"] == "1"
    assert rows[1]["sending_address"] is None and rows[1]["location_region"] is None


def test_quality_report_counts_errors_exactly(edge_lines, typed):
    processed = processed_columns(typed)
    row = quality.quality_report(data_lines(edge_lines), processed).collect()[0]
    assert tuple(row) == (12, 12, 1.0, 3)
    twice = processed.unionByName(processed)
    assert tuple(quality.quality_report(data_lines(edge_lines), twice).collect()[0]) == (12, 24, 2.0, 6)
    empty = processed.limit(0)
    assert tuple(quality.quality_report(data_lines(edge_lines).limit(0), empty).collect()[0]) == (0, 0, None, 0)


def test_region_ranking_order(typed):
    got = [(r[0], r[1]) for r in reports.region_risk(processed_columns(typed)).collect()]
    assert got == [
        (None, 70.0),
        ("Africa", 60.0),
        ("South America", 45.0),
        ("Asia", 40.0),
        ("North America", 25.0),
        ("Europe", 20.0),
        ("", 15.0),
        ("europe", 5.0),
        ("Atlantis", None),
    ]


def test_latest_sale_and_top_three(typed):
    txn = processed_columns(typed)
    latest = sorted(tuple(r) for r in reports.latest_sale_per_receiver(txn).collect())
    assert latest == [
        ("A", 50.0, 200),
        ("B", 700.0, 150),
        ("C", None, 400),
        ("D", 500.0, None),
        ("E", 500.0, 500),
        ("G", 500.0, 700),
    ]
    top = [tuple(r) for r in reports.top_latest_sales(txn).collect()]
    assert top == [("B", 700.0, 150), ("D", 500.0, None), ("E", 500.0, 500)]


def test_first_seen_regions_and_null_counts(typed):
    order = [asc("file_name"), asc("line_no")]
    regions = [r["location_region"] for r in profile.distinct_first_seen(typed, "location_region", order).collect()]
    assert regions == ["Europe", "Asia", "Africa", "Atlantis", "europe", None, "", "North America", "South America"]
    nulls = {r[0]: r[1] for r in profile.null_counts(processed_columns(typed)).collect()}
    assert nulls["timestamp"] == 1 and nulls["amount"] == 1 and nulls["location_region"] == 1
    assert nulls["risk_score"] == 2 and nulls["anomaly"] == 1 and nulls["sending_address"] == 0


def test_quarantine_reasons(edge_lines):
    reasons = {r["line_no"]: r["reason"] for r in quality.quarantined_lines(edge_lines).collect()}
    assert reasons == {7: "bad_number", 12: "field_count", 13: "field_count"}


def test_files_split_into_numbered_lines(spark, tmp_path):
    for name, text in [("a.csv", b"h\nx,1\r\n\ny\n"), ("b.csv", b""), ("c.csv", b"h")]:
        (tmp_path / name).write_bytes(text)
    lines = read_landed_lines(spark, str(tmp_path)).withColumn("file_name", F.substring_index("file_name", "/", -1))
    got = sorted(tuple(r) for r in lines.collect())
    assert got == [("a.csv", 1, "h"), ("a.csv", 2, "x,1\r"), ("a.csv", 3, ""), ("a.csv", 4, "y"), ("c.csv", 1, "h")]
    assert typed_rows(lines).where(F.col("file_name") == "a.csv").count() == 2


def test_large_files_are_numbered_across_blocks(spark, tmp_path):
    for name, n in [("a.csv", 5000), ("b.csv", 3), ("c.csv", 2000)]:
        (tmp_path / name).write_text("".join(f"{i}{'x' * (i % 40)}\n" for i in range(1, n + 1)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = read_landed_lines(spark, str(tmp_path))
        assert lines.select(F.spark_partition_id()).distinct().count() > 3
        assert lines.count() == 7003
        assert lines.where(F.regexp_extract("line", "^[0-9]+", 0).cast("bigint") != F.col("line_no")).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_read_delimited_from_real_files(spark, tmp_path):
    from tests.conftest import EDGE_LINES
    from txnscope.sources.landed import read_delimited

    (tmp_path / "f1.csv").write_text("\n".join(EDGE_LINES) + "\n")
    plain = read_delimited(spark, str(tmp_path))
    assert plain.count() == 12
    assert plain.where(F.col("location_region") == "").count() == 1
    quoted = read_delimited(spark, str(tmp_path), dialect="csv")
    assert quoted.where(F.col("location_region").isNull()).count() == 2


def test_quarantine_reports_the_line_as_stored(spark):
    lines = spark.createDataFrame(
        [("f", 1, "header"), ("f", 2, "1,a,b\r"), ("f", 3, "1,a,b,x,sale,Asia,1,2,3,p,g,4.0,y\r")],
        "file_name string, line_no bigint, line string",
    )
    got = {r["line_no"]: (r["line"], r["reason"]) for r in quality.quarantined_lines(lines).collect()}
    assert got == {2: ("1,a,b\r", "field_count"), 3: ("1,a,b,x,sale,Asia,1,2,3,p,g,4.0,y\r", "bad_number")}


def test_header_only_and_empty_landing(spark):
    header_only = spark.createDataFrame([("h.csv", 1, "timestamp,x")], "file_name string, line_no bigint, line string")
    assert typed_rows(header_only).count() == 0
    report = quality.quality_report(data_lines(header_only), processed_columns(typed_rows(header_only))).collect()[0]
    assert tuple(report) == (0, 0, None, 0)
    files = spark.createDataFrame(
        [("h.csv", None, 11, "e1"), ("empty.csv", None, 0, "e0")], "file_name string, arrived_at timestamp, size_bytes bigint, etag string"
    )
    per_file = {r["file_name"]: tuple(r)[1:] for r in quality.quality_report_per_file(header_only, files).collect()}
    assert per_file == {"h.csv": (0, 0, 0), "empty.csv": (0, 0, 0)}
    status = {r["file_name"]: r["header_status"] for r in quality.header_check(header_only, files).collect()}
    assert status == {"h.csv": "mismatch", "empty.csv": "empty"}


def test_reconcile_flags_missing_files_gaps_and_sizes(spark):
    # Made-up landing log and lines: x.csv is complete, y.csv skips line 2, z.csv is not in the log.
    lines = spark.createDataFrame(
        [("x.csv", 1, "ab"), ("x.csv", 2, "ä"), ("y.csv", 1, "a"), ("y.csv", 3, "b"), ("z.csv", 1, "c")],
        "file_name string, line_no bigint, line string",
    )
    files = spark.createDataFrame(
        [("x.csv", None, 6, "e1"), ("y.csv", None, 99, "e2"), ("w.csv", None, 0, "e3")],
        "file_name string, arrived_at timestamp, size_bytes bigint, etag string",
    )
    got = {r["file_name"]: tuple(r)[1:] for r in quality.reconcile_files_to_lines(lines, files).collect()}
    assert got == {
        "x.csv": (2, 6, 6, "ok", True),
        "y.csv": (2, 4, 99, "size_mismatch", False),
        "z.csv": (1, 2, None, "missing_file", True),
        "w.csv": (0, 0, 0, "ok", True),
    }
