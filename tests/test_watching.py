"""Loads of landed CSV files as they arrive: restarts, stops at any point, merged parts and the command line."""

import pytest

from txnscope.__main__ import main
from txnscope.operators.reports import region_risk, top_latest_sales
from txnscope.plans.watching import watch_csv_folder
from txnscope.session import work_folder
from txnscope.sources import ledger as ledgers
from txnscope.sources.landed import read_delimited
from txnscope.sources.ledger import LoadLedger
from txnscope.sources.tables import PROCESSED, QUALITY, REGION_RESULTS, SALES_RESULTS, Warehouse

HEADER = "timestamp,sending_address,receiving_address,amount,transaction_type,location_region,ip_prefix,login_frequency,session_duration,purchase_pattern,age_group,risk_score,anomaly"


def land(folder, number: int, rows: int = 3) -> None:
    """A made-up landed file; receivers and regions recur in other files."""
    regions = ["Europe", "Asia", "", "\\N", "Atlantis"]
    lines = [f"{number * 7 % 5 * 100 + r},s,R{(number + r) % 4},{number * 10 + r}.5,sale,{regions[(number + r) % 5]},1,1,1,p,g,{r}.25,low_risk" for r in range(rows)]
    folder.mkdir(exist_ok=True)
    (folder / f"f{number:02d}.csv").write_text("\n".join([HEADER, *lines]) + "\n")


def check_tables(spark, warehouse, folder) -> None:
    """The tables must equal the batch reports over all files that landed."""
    everything = read_delimited(spark, str(folder))
    columns = [c for c in everything.columns if c not in ("file_name", "line_no")]
    assert sorted(map(str, warehouse.read(PROCESSED).collect())) == sorted(map(str, everything.select(*columns).collect()))
    assert sorted(map(str, warehouse.read(REGION_RESULTS).collect())) == sorted(map(str, region_risk(everything).collect()))
    assert sorted(map(str, warehouse.read(SALES_RESULTS).collect())) == sorted(map(str, top_latest_sales(everything).collect()))


def test_new_files_are_loaded_once_and_sessions_can_change(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ledgers, "MERGE_EVERY", 3)
    landing, root = tmp_path / "landing", work_folder(spark, "watch-test")
    total = 0
    for run in range(3):
        for number in range(run * 3, run * 3 + 3):
            land(landing, number, rows=number)
            total += number
        # Another database each time: as in a new session, its catalog knows nothing of earlier runs.
        warehouse = Warehouse(spark, root, database=f"watch_{run}_{root[-12:]}")
        for _ in range(2):  # the second time there is nothing new
            found = watch_csv_folder(spark, str(landing), warehouse, files_per_load=2).collect()
            assert sum(r.loaded_rows for r in found) == total
            check_tables(spark, warehouse, landing)
    quality = sorted(map(tuple, warehouse.read(QUALITY).select("source_table_row_count", "destination_table_row", "integrity").collect()))
    assert len(quality) == 6 and quality[-1] == (total, total, 1.0)


@pytest.mark.parametrize("after", [False, True])
def test_a_stop_at_the_commit_changes_nothing(spark, tmp_path, monkeypatch, after):
    for number in range(4):
        land(tmp_path / "landing", number)
    root = work_folder(spark, "watch-stop")
    warehouse = Warehouse(spark, root, database=f"watch_{root[-12:]}")
    commit, stops = LoadLedger.commit, [1, 2]

    def stopping(self, number, *rest):
        stop = number in stops
        if after or not stop:
            commit(self, number, *rest)
        if stop:
            stops.remove(number)
            raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(LoadLedger, "commit", stopping)
    for _ in range(2):
        with pytest.raises(Exception, match="stopped on purpose"):
            watch_csv_folder(spark, str(tmp_path / "landing"), warehouse, files_per_load=1)
    assert sum(r.loaded_rows for r in watch_csv_folder(spark, str(tmp_path / "landing"), warehouse, files_per_load=1).collect()) == 12
    check_tables(spark, warehouse, tmp_path / "landing")
    assert warehouse.read(QUALITY).count() == 4


def test_one_large_file_is_read_by_many_tasks(spark, tmp_path):
    land(tmp_path / "landing", 1, rows=4000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        root = work_folder(spark, "watch-large")
        warehouse = Warehouse(spark, root, database=f"watch_{root[-12:]}")
        watch_csv_folder(spark, str(tmp_path / "landing"), warehouse)
        rows = spark.table(f"{warehouse.database}.loaded_fraud_credit_arrivals")
        assert sorted((r.line_no, r.file_name) for r in rows.collect()) == [(n, "f01.csv") for n in range(2, 4002)]
        assert len(rows.inputFiles()) > 4
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_runs_from_the_command_line(spark, tmp_path, capsys):
    land(tmp_path / "landing", 2)
    assert main(["run", "watch_csv_folder", str(tmp_path / "landing"), "--out", str(tmp_path / "out")]) == 0
    assert sum(r.loaded_rows for r in spark.read.parquet(str(tmp_path / "out")).collect()) == 3
