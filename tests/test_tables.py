"""Table writes: appends, atomic replacement, per-window backfills and lossless CSV round trips."""

import datetime as dt
import math
import os
from collections import Counter

from pyspark.sql import functions as F

from txnscope.plans import loads, reports
from txnscope.plans.inputs import Inputs, new_warehouse
from txnscope.schema import TXN_SCHEMA
from txnscope.session import work_folder
from txnscope.sources.landed import typed_rows
from txnscope.sources.tables import PROCESSED, QUALITY, RAW_TEXT, REGION_RESULTS, SALES_RESULTS, export_csv, import_csv


def _bag(df):
    return Counter(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect())


def test_adjacent_backfill_windows_equal_one_load(spark, sf001):
    inputs = Inputs(spark, sf001)
    arrivals = sorted(r[0] for r in inputs.landing_files.select("arrived_at").collect())
    middle = arrivals[len(arrivals) // 2].replace(tzinfo=None)
    start, end = dt.datetime(2000, 1, 1), dt.datetime(2100, 1, 1)
    wh = new_warehouse(spark)
    loads.backfill_window(inputs.lines, inputs.landing_files, wh, start, middle)
    loads.backfill_window(inputs.lines, inputs.landing_files, wh, middle, end)
    loads.backfill_window(inputs.lines, inputs.landing_files, wh, start, middle)
    assert _bag(wh.read(PROCESSED)) == _bag(typed_rows(inputs.lines, keep_position=False))


def test_windows_within_one_second_stay_apart(spark, sf001):
    inputs = Inputs(spark, sf001)
    wh = new_warehouse(spark)
    start, second = dt.datetime(2000, 1, 1), dt.datetime(2100, 1, 1)
    whole = loads.backfill_window(inputs.lines, inputs.landing_files, wh, start, second).count()
    later = second + dt.timedelta(microseconds=5)
    assert loads.backfill_window(inputs.lines, inputs.landing_files, wh, second, later).count() == 0
    assert wh.read(PROCESSED).count() == whole > 0


def test_second_runs_return_their_own_rows(spark, sf001):
    wh = new_warehouse(spark)
    for job, stored in [(reports.top_latest_sales, SALES_RESULTS), (reports.region_risk_ranking, REGION_RESULTS), (reports.quality_report, QUALITY)]:
        first, second = job(spark, sf001, wh).collect(), job(spark, sf001, wh).collect()
        assert first == second
        assert wh.read(stored).count() == 2 * len(first)
    wh = new_warehouse(spark)
    first, second = (loads.end_to_end_run(spark, sf001, wh, overwrite=True).collect() for _run in range(2))
    assert first == second and len(first) == 3
    assert len(loads.ingest_and_report(spark, sf001, wh).collect()) == 1


def test_raw_folder_load_appends_or_replaces(spark, tmp_path):
    # Made-up transactions for the test.
    row = "1700000000,0xa,0xb,5.5,sale,Europe,10.1,1,2,focused,new,30.0,low_risk"
    (tmp_path / "2024").mkdir()
    for name in ("2024/a b.csv", "ü+%41.csv"):
        (tmp_path / name).write_text(f"header\n{row}\n\n{row}\r\n", encoding="utf-8")
    wh = new_warehouse(spark)
    for overwrite, copies in [(False, 1), (False, 2), (True, 1), (True, 1)]:
        rows = loads.rebuild_from_csv_folder(spark, str(tmp_path), wh, overwrite)
        assert sorted(tuple(r) for r in rows.select("file_name", "line_no").collect()) == sorted(
            (name, n) for name in ("2024/a b.csv", "ü+%41.csv") for n in (2, 4) for _copy in range(copies)
        )
        assert wh.read(PROCESSED).where("amount = 5.5 and anomaly = 'low_risk'").count() == 4 * copies
    assert [tuple(r) for r in wh.read(QUALITY).collect()] == [(4, 4, 1.0, 0)]
    assert wh.read(RAW_TEXT).count() == 8
    assert wh.read(SALES_RESULTS).count() == 1


def test_replace_is_a_new_version_and_keeps_old_files(spark, sf001):
    inputs = Inputs(spark, sf001)
    wh = new_warehouse(spark)
    wh.declare(PROCESSED)
    wh.append(inputs.txn.limit(10), PROCESSED)
    first = wh.read(PROCESSED).inputFiles()
    version = wh.replace(inputs.txn.limit(3), PROCESSED)
    assert wh.read(PROCESSED).count() == 3
    assert all(os.path.exists(f.replace("file:", "")) for f in first)
    assert all(version.split("/")[-1] in f for f in wh.read(PROCESSED).inputFiles())


def test_csv_round_trip_keeps_odd_values(spark):
    # Made-up rows for the test: every value here is chosen to trip a CSV writer or reader.
    rows = [
        (1, "a,b", ' "quoted" ', float("nan"), "", None, "172.160", 1, None, "line\nbreak", "tab\there", -0.5, " x​"),
        (None, None, "", -1e13, "sale", "Europe", "10.10", None, 2, "ä", "\\N", None, "NaN"),
        (3, "", None, 1.0, " sale ", "x" * 3000, "", 7, 8, None, "", float("inf"), None),
    ]
    df = spark.createDataFrame(rows, TXN_SCHEMA)
    folder = work_folder(spark, "csv-test")
    export_csv(df, folder)
    back = import_csv(spark, folder, TXN_SCHEMA)
    assert _bag(back) == _bag(df)
    assert back.where(F.col("timestamp") == 1).count() == 1


def test_csv_export_replaces_and_sample_has_no_index(spark, sf001, tmp_path):
    from txnscope.plans.profiling import head_sample
    from txnscope.schema import TXN_COLUMNS

    for _run in range(2):
        rows = head_sample(spark, sf001, str(tmp_path / "sample"))
    exported = spark.read.option("header", True).csv(str(tmp_path / "sample"))
    assert exported.columns == TXN_COLUMNS
    assert exported.count() == rows.count()
