"""Physical plans: filters and column pruning reach the scan, top-k avoids a full sort, no Python in batch plans."""

from collections import Counter

import pytest

from txnscope.operators import analytics, quality, reports
from txnscope.sources.landed import data_lines, typed_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture()
def txn(spark, sf001):
    return spark.read.parquet(f"{sf001}/txn.parquet")


def test_top_latest_sales_pushes_the_sale_filter_and_takes_top_k(txn):
    text = _formatted(reports.top_latest_sales(txn))
    assert "EqualTo(transaction_type,sale)" in text
    assert "ReadSchema: struct<timestamp:bigint,receiving_address:string,amount:double,transaction_type:string>" in text
    assert "TakeOrderedAndProject" in text


def test_region_risk_reads_two_columns_with_partial_aggregation(txn):
    text = _formatted(reports.region_risk(txn))
    assert "ReadSchema: struct<location_region:string,risk_score:double>" in text
    assert text.count("HashAggregate") >= 2


def test_per_region_top_k_limits_before_the_shuffle(txn):
    assert "WindowGroupLimit" in _formatted(reports.top_latest_sales_per_region(txn))


def test_quality_report_has_no_join(spark, sf001, txn):
    lines = spark.read.parquet(f"{sf001}/txn_lines.parquet")
    text = _formatted(quality.quality_report(data_lines(lines), txn))
    assert "Join" not in text and "Union" in text


@pytest.mark.parametrize(
    "build",
    [
        lambda spark, sf, txn: reports.top_latest_sales(txn),
        lambda spark, sf, txn: reports.region_risk(txn),
        lambda spark, sf, txn: analytics.receiver_activity_summary(txn),
        lambda spark, sf, txn: typed_rows(spark.read.parquet(f"{sf}/txn_lines.parquet")),
    ],
)
def test_batch_plans_have_no_python_evaluation(spark, sf001, txn, build):
    text = _plan(build(spark, sf001, txn))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_results_do_not_depend_on_partitioning(txn):
    shuffled = txn.repartition(7)
    assert [tuple(r) for r in reports.top_latest_sales(shuffled).collect()] == [
        tuple(r) for r in reports.top_latest_sales(txn).collect()
    ]
    assert Counter(map(tuple, reports.sale_recency_rank(shuffled).collect())) == Counter(
        map(tuple, reports.sale_recency_rank(txn.coalesce(1)).collect())
    )
    assert Counter(map(tuple, reports.latest_sale_per_receiver(shuffled).collect())) == Counter(
        map(tuple, reports.latest_sale_per_receiver(txn).collect())
    )


def test_outliers_meet_their_statistics_without_a_shuffle(txn):
    text = _plan(analytics.amount_outliers_by_type(txn))
    assert "BroadcastHashJoin" in text
    assert "Exchange hashpartitioning" not in text


@pytest.mark.parametrize("job", [reports.sale_recency_rank, analytics.sale_gap_per_receiver, analytics.running_amount_per_receiver])
def test_sequences_shuffle_the_rows_once(spark, txn, job):
    """With large tables, one exchange has whole rows; three more have one row per receiver and hour."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = _plan(job(txn))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in text and "rangepartitioning" not in text and "Scan ExistingRDD" not in text
    assert text.count("Exchange hashpartitioning(_group") == 4
