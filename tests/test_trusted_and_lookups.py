"""Trusted loads over several runs, and lookups that skip row groups."""

from pyspark.sql import functions as F

from txnscope.operators.reports import region_risk, top_latest_sales
from txnscope.plans.inputs import Inputs, new_warehouse
from txnscope.plans.lookups import transactions_of
from txnscope.plans.trusted import load_trusted
from txnscope.schema import TXN_SCHEMA
from txnscope.sources.landed import typed_rows
from txnscope.sources.tables import PROCESSED, REGION_RESULTS, SALES_RESULTS


def test_runs_in_parts_decide_like_one_run(spark, sf001):
    inputs, whole, parts = Inputs(spark, sf001), new_warehouse(spark), new_warehouse(spark)
    expected = sorted(map(tuple, load_trusted(inputs.lines, inputs.landing_files, whole).collect()))
    half = inputs.landing_files.agg(F.percentile_approx("arrived_at", 0.5)).first()[0]
    load_trusted(inputs.lines, inputs.landing_files.where(F.col("arrived_at") <= F.lit(half)), parts)
    for _ in range(2):  # the second time adds nothing
        decisions = load_trusted(inputs.lines, inputs.landing_files, parts)
        assert sorted(map(tuple, decisions.collect())) == expected
        loaded = typed_rows(inputs.lines.join(decisions.where("decision = 'loaded'"), "file_name", "left_semi"), keep_position=False)
        assert parts.read(PROCESSED).exceptAll(loaded).isEmpty() and loaded.exceptAll(parts.read(PROCESSED)).isEmpty()
        assert sorted(map(str, parts.read(SALES_RESULTS).collect())) == sorted(map(str, top_latest_sales(loaded).collect()))
        assert parts.read(REGION_RESULTS).count() == region_risk(loaded).count()


def test_a_lookup_skips_files_without_the_wallet(spark):
    warehouse = new_warehouse(spark)
    warehouse.declare(PROCESSED)
    rows = spark.range(0, 40_000, 1, 8).select("id", F.md5(F.col("id").cast("string")).alias("receiving_address"))
    rows = rows.withColumns({f.name: F.lit(None).cast(f.dataType) for f in TXN_SCHEMA if f.name != "receiving_address"})
    wallet = rows.where("id = 12345").first().receiving_address
    for write in (warehouse.append, warehouse.replace):
        write(rows, PROCESSED)
        table = warehouse.read(PROCESSED).where(F.col("receiving_address") == wallet)
        plan = table._jdf.queryExecution().executedPlan()
        assert table._jdf.queryExecution().toRdd().count() == 1
        scanned = plan.collectLeaves().head().metrics().apply("numOutputRows").value()
        assert scanned == 5000
    assert [tuple(r)[:2] for r in transactions_of(warehouse.read(PROCESSED), [wallet, "unknown", wallet]).collect()] == [(wallet, "received")]
    assert transactions_of(warehouse.read(PROCESSED), []).count() == 0
