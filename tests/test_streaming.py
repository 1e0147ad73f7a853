"""Streaming loads and maintained reports on made-up landed files delivered in several batches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from txnscope.operators.reports import region_risk, top_latest_sales
from txnscope.plans.inputs import Inputs, new_warehouse
from txnscope.session import work_folder
from txnscope.sources.landed import typed_rows
from txnscope.schema import TXN_SCHEMA
from txnscope.sources.ledger import LoadLedger
from txnscope.sources.tables import PROCESSED, REGION_RESULTS
from txnscope.streaming import ingest, jobs
from txnscope.streaming.lines import LANDED_LINES, LANDING_LOG, read_lines_stream

HEADER = "timestamp,sending_address,receiving_address,amount,transaction_type,location_region,ip_prefix,login_frequency,session_duration,purchase_pattern,age_group,risk_score,anomaly"

# Made-up landed files for the tests.  f3 re-sends f1's bytes under another name; f4 is empty.
FILES = {
    "f1.csv": [HEADER, "300,s1,A,10.0,sale,Europe,1,1,1,p,g,10.0,low_risk", "100,s1,B,99.0,sale,Asia,1,1,1,p,g,20.0,low_risk"],
    "f2.csv": [HEADER, "200,s2,A,50.0,sale,europe,1,1,1,p,g,30.0,low_risk\r", "", "400,s2,B,5.0,transfer,,1,1,1,p,g,40.0,low_risk"],
    "f3.csv": [HEADER, "300,s1,A,10.0,sale,Europe,1,1,1,p,g,10.0,low_risk", "100,s1,B,99.0,sale,Asia,1,1,1,p,g,20.0,low_risk"],
    "f4.csv": [],
}


def _land(spark, folder, files, first_hour=0):
    """Deliver files, an hour apart, as new Parquet files under folder/lines and folder/log."""
    for hour, (name, lines) in enumerate(files.items(), first_hour):
        arrived = dt.datetime(2024, 1, 1, hour)
        etag = "same" if name in ("f1.csv", "f3.csv") else name
        log = [(name, arrived, len("".join(f"{line}\n" for line in lines).encode()), etag)]
        rows = [(name, n, line, arrived) for n, line in enumerate(lines, 1)]
        for table, data, schema in (("lines", rows, LANDED_LINES), ("log", log, LANDING_LOG)):
            spark.createDataFrame(data, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{table}")


def test_ingest_loads_each_file_once_across_restarts(spark):
    work = work_folder(spark, "stream-test")
    sink, checkpoint = f"{work}/processed", f"{work}/checkpoints"

    def load():
        ingest.run_until_done(ingest.start_ingest(read_lines_stream(spark, f"{work}/lines", 1), sink, checkpoint))
        return ingest.loaded_rows(spark, sink).count()

    _land(spark, work, {name: FILES[name] for name in ("f1.csv", "f2.csv")})
    assert [load(), load()] == [4, 4]
    _land(spark, work, {name: FILES[name] for name in ("f3.csv", "f4.csv")}, 2)
    load()
    ledger = {r["file_name"]: r["rows_loaded"] for r in ingest.per_file_ledger(spark, sink, spark.read.parquet(f"{work}/log")).collect()}
    assert ledger == {"f1.csv": 2, "f2.csv": 2, "f3.csv": 2, "f4.csv": 0}
    regions = sorted("<null>" if r["location_region"] is None else r["location_region"] for r in ingest.processed_rows(spark, sink).collect())
    assert regions == ["", "Asia", "Asia", "Europe", "Europe", "europe"]


def test_maintained_reports_over_batches(spark):
    work = work_folder(spark, "stream-test")
    _land(spark, work, FILES)
    wh = new_warehouse(spark)
    counts = jobs.maintain_quality_counts(spark, f"{work}/lines", f"{work}/log", work, wh, 1).collect()[0]
    assert tuple(counts) == (6, 2, 4)
    for _run in range(2):  # the second run finds no new files
        assert jobs.dedupe_landed_stream(spark, f"{work}/lines", work, wh, 1).count() == 4
    assert wh.read(PROCESSED).count() == 4
    arrivals = {r["hour_start"].hour: (r["files"], r["repeat_files"]) for r in jobs.file_arrivals(spark, f"{work}/log", work, 1).collect()}
    assert arrivals == {0: (1, 0), 1: (1, 0), 2: (1, 1), 3: (1, 0)}


def test_files_repeat_the_earliest_arrival_known_so_far(spark):
    folder = work_folder(spark, "arrivals-test")

    def arrive(*files):
        rows = [(name, dt.datetime(2024, 1, 1, hour), 10, etag) for name, hour, etag in files]
        spark.createDataFrame(rows, LANDING_LOG).coalesce(1).write.mode("append").parquet(f"{folder}/log")
        jobs.file_arrivals(spark, f"{folder}/log", folder)
        flagged = spark.read.parquet(f"{folder}/flagged").where("is_repeat").collect()
        return sorted(row.file_name for row in flagged)

    # Made-up content hashes; files of one hour are ordered by name.
    assert arrive(("b", 5, "x"), ("a", 5, "x"), ("c", 7, "x"), ("d", 1, "y"), ("n1", 2, None), ("n2", 3, None)) == ["b", "c", "n2"]
    # A late file that is older than all others repeats nothing, but later ones repeat it.
    assert arrive(("e", 2, "x"), ("f", 1, "y")) == ["b", "c", "f", "n2"]
    assert arrive(("g", 3, "x"), ("n0", 9, None)) == ["b", "c", "f", "g", "n0", "n2"]


def test_latest_sale_state_ignores_late_older_rows(spark):
    work = work_folder(spark, "stream-test")
    schema = "timestamp bigint, sending_address string, receiving_address string, amount double, transaction_type string, location_region string, ip_prefix string, login_frequency int, session_duration int, purchase_pattern string, age_group string, risk_score double, anomaly string"
    batches = [
        [(500, "s", "A", 1.0, "sale", "Asia", "1", 1, 1, "p", "g", 1.0, "x"), (100, "s", "B", 7.0, "sale", "Asia", "1", 1, 1, "p", "g", 1.0, "x")],
        [(100, "s", "A", 900.0, "sale", "Asia", "1", 1, 1, "p", "g", 1.0, "x"), (200, "s", "B", 3.0, "sale", "Asia", "1", 1, 1, "p", "g", 1.0, "x")],
    ]
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{work}/txn")
    latest = {r["receiving_address"]: (r["amount"], r["timestamp"]) for r in jobs.maintain_latest_sales(spark, f"{work}/txn", work, 1).collect()}
    assert latest == {"A": (1.0, 500), "B": (3.0, 200)}


def test_a_batch_writes_only_the_receivers_that_it_touches(spark):
    work = work_folder(spark, "stream-test")
    for receivers in ("ABCDEF", "A", "BX"):
        rows = spark.createDataFrame([(r, 5) for r in receivers], "receiving_address string, timestamp bigint")
        rows = rows.withColumns({f.name: F.lit("sale" if f.name == "transaction_type" else None).cast(f.dataType) for f in TXN_SCHEMA if f.name not in rows.columns})
        rows.select(*TXN_SCHEMA.names).coalesce(1).write.mode("append").parquet(f"{work}/txn")
        assert jobs.maintain_latest_sales(spark, f"{work}/txn", work).count() == (7 if receivers == "BX" else 6)
    written = [spark.read.parquet(f"{load.folder}/latest_sales").count() for load in LoadLedger(spark, f"{work}/latest").loads()]
    assert written == [6, 1, 2]


def _line(timestamp, receiver="A"):
    return f"{timestamp},s,{receiver},1.0,sale,Asia,1,1,1,p,g,1.0,x"


def test_watermark_closes_hours_and_drops_later_rows(spark):
    work = work_folder(spark, "stream-test")
    base = 1_700_000_000 - 1_700_000_000 % 3600
    # Made-up deliveries: hour 0 rows, rows three days later (hour 0 closes), then a late row for hour 0.
    batches = {"a.csv": [10, 20], "b.csv": [3 * 86400 + 5], "c.csv": [3 * 86400 + 100], "d.csv": [30, 3 * 86400 + 3700]}
    files = {name: [HEADER, *(_line(base + s) for s in seconds)] for name, seconds in batches.items()}
    files["c.csv"] += [_line(""), _line(4_102_444_800_000)]
    _land(spark, work, files)
    closed = jobs.hourly_volume_watermarked(spark, f"{work}/lines", work, 1, "1 day").collect()
    # Hour 0 is emitted once with its two on-time rows; the late row, arriving after
    # hour 0 was emitted, is dropped; the hours three days on stay open.
    assert [r["txn_count"] for r in closed] == [2]
    outside = spark.read.parquet(f"{work}/without_hour").collect()
    assert sorted((r.line_no, r.timestamp) for r in outside) == [(3, None), (4, 4_102_444_800_000)]


def test_bounded_dedupe_drops_copies_within_the_horizon(spark):
    from txnscope.streaming.reports import distinct_rows_stream

    work = work_folder(spark, "stream-test")
    # Made-up deliveries: the same row twice, then once more in a later file, plus a row without a timestamp twice.
    files = {"a.csv": [HEADER, _line(1700000000), _line(1700000000), _line("", "B")], "b.csv": [HEADER, _line(1700000000), _line("", "B")]}
    _land(spark, work, files)
    stream = distinct_rows_stream(read_lines_stream(spark, f"{work}/lines", 1), within="1 day")
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", f"{work}/ck")
        .trigger(availableNow=True)
        .start(f"{work}/out")
    )
    ingest.run_until_done(query)
    out = spark.read.parquet(f"{work}/out")
    assert out.where(F.col("receiving_address") == "A").count() == 1
    assert out.where(F.col("receiving_address") == "B").count() == 2


def test_results_are_refreshed_after_every_load(spark, sf001, tmp_path):
    inputs, warehouse = Inputs(spark, sf001), new_warehouse(spark)
    txn, landing, work = (str(tmp_path / name) for name in ("txn", "landing", "work"))
    inputs.txn.write.parquet(txn)
    lines = inputs.lines.withColumn("line_no", F.col("line_no").cast("bigint")).withColumn("arrived_at", F.lit(None).cast("timestamp"))
    half = F.abs(F.hash("file_name")) % 2
    for load in range(2):
        lines.where(half == load).select(*LANDED_LINES.names).write.mode("append").parquet(landing)
        got = jobs.refresh_results(spark, txn, landing, work, warehouse).collect()
        processed = inputs.txn.unionByName(typed_rows(lines.where(half <= load), keep_position=False))
        assert [tuple(r) for r in got] == [tuple(r) for r in top_latest_sales(processed, 3).collect()]
        regions = {r.location_region: r.avg_risk_score for r in warehouse.read(REGION_RESULTS).collect()}
        expected = {r.location_region: r.avg_risk_score for r in region_risk(processed).collect()}
        assert regions == pytest.approx(expected, nan_ok=True)
