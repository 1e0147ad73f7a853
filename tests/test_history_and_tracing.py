"""Monthly history tables, money tracing and repairs."""

import pytest

from txnscope.operators.graph import tainted_wallets
from txnscope.plans import checks, loads
from txnscope.plans.inputs import new_warehouse
from txnscope.sources.tables import QUALITY_HISTORY, REGION_HISTORY
from txnscope.testing import duckdb_rows, same_bag


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_history_tables_match_sql_after_two_replays(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    warehouse = new_warehouse(spark)
    loads.results_history_by_load_month(spark, folder, warehouse)
    loads.results_history_by_load_month(spark, folder, warehouse)
    for spec, sql in ((QUALITY_HISTORY, loads.QUALITY_BY_LOAD_MONTH_SQL), (REGION_HISTORY, loads.REGION_RISK_BY_LOAD_MONTH_SQL)):
        columns, expected = duckdb_rows(sql, folder)
        table = warehouse.read(spec)
        assert table.columns == columns
        ok, diff = same_bag([tuple(r) for r in table.collect()], expected)
        assert ok, diff


def test_money_is_followed_forward_in_time_only(spark):
    # Made-up transfers: a chain, a cycle, a row at the same second and one before the money arrived.
    rows = [
        (10, "thief", "a", "scam"), (11, "a", "b", "sale"), (12, "b", "c", "transfer"), (13, "c", "a", "sale"),
        (10, "a", "same second", "sale"), (9, "a", "too early", "sale"), (20, "a", "late", "sale"), (15, "c", "late", None),
        (30, "x", "b", "phishing"), (None, "b", "no time", "sale"), (40, "b", None, "sale"), (11, "a", "b", "sale"),
    ]
    txn = spark.createDataFrame(rows, "timestamp bigint, sending_address string, receiving_address string, transaction_type string")
    found = {r.address: (r.first_tainted_at, r.direct) for r in tainted_wallets(txn).collect()}
    assert found == {"a": (10, True), "b": (11, True), "c": (12, False), "late": (15, False)}
    assert tainted_wallets(txn.limit(0)).count() == 0


def test_long_chains_are_followed_to_the_end(spark):
    rows = [(0, "thief", "w0", "scam")] + [(i + 1, f"w{i}", f"w{i + 1}", "sale") for i in range(25)]
    txn = spark.createDataFrame(rows, "timestamp bigint, sending_address string, receiving_address string, transaction_type string")
    assert {r.address: r.first_tainted_at for r in tainted_wallets(txn).collect()} == {f"w{i}": i for i in range(26)}


def test_repairing_again_changes_nothing(spark, odd):
    from txnscope.operators.repairs import repaired_values

    repaired = checks.repair_processed_values(spark, odd)
    again = repaired_values(repaired, spark.read.parquet(f"{odd}/domain_values.parquet"))
    assert repaired.where("repaired_columns > 0").count() > 0
    assert again.where("repaired_columns > 0").count() == 0
