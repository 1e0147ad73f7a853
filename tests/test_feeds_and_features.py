"""Change feed, links between senders, features of the past and delivery drift on small made-up rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from txnscope.operators.drift import monthly_drift
from txnscope.operators.past import packed_address, unpacked_address, with_past
from txnscope.operators.sequences import totals_before
from txnscope.operators.similar_senders import linked_senders
from txnscope.plans.feeds import publish_sale_changes
from txnscope.plans.inputs import Inputs, new_warehouse
from txnscope.schema import TXN_SCHEMA


def _txn(spark, rows, *columns):
    """Transactions with the given columns; the others are NULL."""
    names = [f.name for f in TXN_SCHEMA]
    return spark.createDataFrame([tuple(dict(zip(columns, row)).get(n) for n in names) for row in rows], TXN_SCHEMA)


def test_feed_in_several_runs_equals_one_run(spark, sf001):
    inputs = Inputs(spark, sf001)
    whole = sorted(map(tuple, publish_sale_changes(inputs.lines, inputs.landing_files, new_warehouse(spark)).collect()), key=str)
    warehouse = new_warehouse(spark)
    cut = dt.date(2022, 6, 1)
    first = publish_sale_changes(inputs.lines, inputs.landing_files.where(F.to_date("arrived_at") < F.lit(cut)), warehouse).collect()
    assert first and all(r.load_date < cut for r in first)
    for _ in range(2):  # the second run finds nothing new
        later = publish_sale_changes(inputs.lines, inputs.landing_files, warehouse)
        assert sorted(map(tuple, later.collect()), key=str) == whole


def test_feed_of_no_files_is_empty(spark, sf001):
    inputs = Inputs(spark, sf001)
    assert publish_sale_changes(inputs.lines, inputs.landing_files.limit(0), new_warehouse(spark)).count() == 0


def test_senders_that_share_only_busy_receivers_are_linked(spark):
    rows = [(f"s{i}", f"busy{j}") for i in range(60) for j in (i % 4, 4 + i % 3)]  # two receivers each: too few to link
    rows += [(s, f"busy{j}") for s in ("x", "y") for j in (0, 4, 5)] * 2
    rows += [("z", f"busy{j}") for j in (0, 4)] + [("z", f"own{i}") for i in range(12)] + [("x", None), (None, "busy0")]
    found = linked_senders(_txn(spark, rows, "sending_address", "receiving_address"))
    assert [tuple(r) for r in found.collect()] == [("x", "y", 3, 1.0)]


def test_links_at_the_exact_limit_count(spark):
    rows = [("a", f"r{i}") for i in range(9)] + [("b", f"r{i}") for i in range(6, 15)]  # 3 of 15
    rows += [("c", f"q{i}") for i in range(9)] + [("d", f"q{i}") for i in range(6, 16)]  # 3 of 16
    found = linked_senders(_txn(spark, rows, "sending_address", "receiving_address"))
    assert [tuple(r) for r in found.collect()] == [("a", "b", 3, 0.2)]
    assert linked_senders(_txn(spark, [], "sending_address")).count() == 0


def test_linked_senders_are_ordered_by_their_text(spark):
    # Made-up addresses: canonical, upper case, free text, empty.
    senders = ["0x" + "0f" * 20, "0x" + "0F" * 20, "wallet", ""]
    rows = [(s, f"r{i}") for s in senders for i in range(3)] * 2
    found = linked_senders(_txn(spark, rows, "sending_address", "receiving_address"))
    pairs = [(a, b, 3, 1.0) for a in senders for b in senders if a < b]
    assert sorted(map(tuple, found.collect())) == sorted(pairs)


def test_linked_senders_get_their_addresses_in_one_join(spark, sf001):
    found = linked_senders(Inputs(spark, sf001).txn)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_features_see_only_the_past(spark):
    rows = [
        (5000, "a", "b", 10.0, "scam"), (5000, "a", "b", 20.0, "sale"), (9000, "a", "b", float("nan"), "phishing"), (9001, "a", "c", None, "sale"),
        (9002, "a", "b", 1.0, None), (None, "a", "b", 1.0, "scam"), (9003, None, "b", 1.0, "sale"),
    ]
    got = with_past(_txn(spark, rows, "timestamp", "sending_address", "receiving_address", "amount", "transaction_type"))
    features = got.select("timestamp", "sender_count", "receiver_count", "pair_count", "sender_mean_amount", "receiver_illicit_share", "seconds_since_sent")
    nothing = (0, 0, 0, None, None, None)
    assert sorted(map(tuple, features.collect()), key=str) == sorted([
        (5000, *nothing), (5000, *nothing), (None, *nothing), (9000, 2, 2, 2, 15.0, 0.5, 4000), (9001, 3, 0, 0, 15.0, None, 1),
        (9002, 4, 3, 3, 15.0, 2 / 3, 1), (9003, 0, 4, 0, None, 0.5, None),
    ], key=str)


def test_features_of_large_and_small_groups_match_a_search_of_all_rows(spark):
    pick = random.Random(5)
    wallets = ["busy"] * 60 + [None] * 10 + [f"w{i}" for i in range(130)]
    times = [None, -(2**63), 2**63 - 1, -5000, -1, 0, 7200, *range(10_000, 50_000, 400)]
    rows = [(pick.choice(times), pick.choice(wallets), pick.choice(wallets), pick.choice([None, float("nan"), 1.0, 4.0]), pick.choice(["scam", "sale", None])) for _ in range(500)]

    def expected(row):
        time, sender, receiver = row[:3]
        past = [r for r in rows if None not in (time, r[0]) and r[0] < time]
        sent, received = [r for r in past if sender and r[1] == sender], [r for r in past if receiver and r[2] == receiver]
        amounts = [r[3] for r in sent if r[3] is not None and r[3] == r[3]]
        since = time - max(r[0] for r in sent) if sent else None
        return (
            *row[:3], len(sent), len(received), sum(r[1] == sender for r in received) if sender else 0, sum(amounts) / len(amounts) if amounts else None,
            sum(r[4] == "scam" for r in received) / len(received) if received else None, since if since is None or since < 2**63 else None,
        )

    got = with_past(_txn(spark, rows, "timestamp", "sending_address", "receiving_address", "amount", "transaction_type"))
    features = got.select("timestamp", "sending_address", "receiving_address", *got.columns[-6:])
    assert sorted(map(tuple, features.collect()), key=str) == sorted(map(expected, rows), key=str)


def test_rows_are_shuffled_once_for_each_wallet(spark, sf001):
    plan = with_past(Inputs(spark, sf001).txn)._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_only_times_with_earlier_rows_have_totals(spark):
    rows = spark.createDataFrame([("a", 10), ("a", 10), ("a", 20), ("a", 9000), ("b", 5), (None, 7), ("c", None)], "wallet string, time bigint")
    got = totals_before(rows, ["wallet"], "time", {"n": F.lit(1)}, latest="last")
    assert sorted(map(tuple, got.collect())) == [("a", 20, 2, 10), ("a", 9000, 3, 20)]


def test_packed_addresses_are_short_and_exact(spark):
    # Made-up addresses: canonical, upper case, a line break at the end, as long as packed ones, empty, free text.
    texts = ["0x" + "0a" * 20, "0x" + "0A" * 20, "0x" + "0a" * 20 + "\n", "x" * 20, "\n" * 20, "", " caf\u00e9", None]
    packed = packed_address(F.col("a"))
    rows = spark.createDataFrame([(t,) for t in texts], "a string").select("a", packed.alias("p"), unpacked_address(packed).alias("back")).collect()
    assert [r.back for r in rows] == texts
    assert len({r.p and bytes(r.p) for r in rows}) == len(texts) and len(rows[0].p) == 20


def test_drift_of_known_distributions(spark):
    rows = [("2024-01-01", "x", 1.0)] * 2 + [("2024-01-01", None, 2.0)] * 2 + [("2024-03-01", "x", 2.0)] * 3 + [("2024-03-01", "y", float("nan"))]
    rows += [("2024-04-01", "y", None)]
    months = spark.createDataFrame(rows, "month string, anomaly string, amount double").withColumn("month", F.to_date("month"))
    got = {(r.month.month, r.column_name): (r.null_share, r.drift) for r in monthly_drift(months, "month", ["anomaly", "amount"]).collect()}
    assert got == {
        (1, "anomaly"): (0.5, None), (1, "amount"): (0.0, None), (3, "anomaly"): (0.0, 0.5), (3, "amount"): (0.0, 0.5),
        (4, "anomaly"): (0.0, 0.75), (4, "amount"): (1.0, None),
    }
