"""The skew-safe per-group operators agree with a plain window on data with one hot group."""

import math
import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from txnscope.operators.ordering import asc, desc, first_in_order
from txnscope.operators.sequences import number_within, ordinal, previous_within, running_sum_within


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", "c", None, ""])
        second = rnd.randint(-3, 12) * 1800 + rnd.randint(0, 2)  # several hours, with ties
        ts = rnd.choice([None, second]) if rnd.random() < 0.05 else second
        amount = rnd.choice([None, float("nan"), rnd.randint(0, 9) * 0.5])
        rows.append((key, ts, amount, i))
    return rows


def _frame(spark):
    return spark.createDataFrame(_rows(), "k string, ts bigint, amount double, id bigint")


def test_number_within_matches_row_number(spark):
    df = _frame(spark)
    order = [desc("ts"), desc("amount"), asc("id")]
    got = number_within(df, ["k"], order, "rn")
    w = Window.partitionBy("k").orderBy(F.col("ts").desc_nulls_last(), F.col("amount").desc_nulls_last(), "id")
    expected = df.withColumn("rn", F.row_number().over(w))
    assert sorted(tuple(r) for r in got.select("id", "rn").collect()) == sorted(
        tuple(r) for r in expected.select("id", "rn").collect()
    )


def test_previous_and_running_sum_match_windows(spark):
    df = _frame(spark).where(F.col("ts").isNotNull())
    prev = previous_within(df, ["k"], "ts", "prev")
    w = Window.partitionBy("k").orderBy("ts")
    exp_prev = df.withColumn("prev", F.lag("ts").over(w))
    assert Counter((r["k"], r["ts"], r["prev"]) for r in prev.collect()) == Counter(
        (r["k"], r["ts"], r["prev"]) for r in exp_prev.collect()
    )
    clean = df.where(~F.isnan("amount") | F.col("amount").isNull())
    run = running_sum_within(clean, ["k"], "ts", "amount", "total")
    w_range = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    exp_run = clean.withColumn("total", F.sum("amount").over(w_range))
    got = {r["id"]: r["total"] for r in run.collect()}
    exp = {r["id"]: r["total"] for r in exp_run.collect()}
    assert got.keys() == exp.keys()
    for key, value in exp.items():
        assert (value is None and got[key] is None) or abs(got[key] - value) < 1e-9


def test_ordinal_and_first_in_order(spark):
    df = _frame(spark)
    got = ordinal(df, [asc("id")], "pos", slices=6)
    assert all(r["pos"] == r["id"] + 1 for r in got.collect())
    firsts = {r["k"]: r["id"] for r in first_in_order(df, ["k"], [desc("ts"), asc("id")], ["id"]).collect()}
    w = Window.partitionBy("k").orderBy(F.col("ts").desc_nulls_last(), "id")
    exp = {r["k"]: r["id"] for r in df.withColumn("r", F.row_number().over(w)).where("r = 1").collect()}
    assert firsts == exp


def test_nan_and_null_ordering_in_latest_and_largest(spark):
    from txnscope.operators import reports
    from txnscope.schema import TXN_SCHEMA

    def row(ts, receiver, amount):
        return (ts, "s", receiver, amount, "sale", "Asia", "1", 1, 1, "p", "g", 1.0, "x")

    nan = float("nan")
    txn = spark.createDataFrame(
        [row(5, "A", 3.0), row(5, "A", nan), row(5, "A", None), row(4, "A", 100.0),
         row(None, "B", 50.0), row(1, "B", None), row(9, None, 7.0), row(2, "C", -1.0)],
        TXN_SCHEMA,
    )
    latest = {r["receiving_address"]: (r["amount"], r["timestamp"]) for r in reports.latest_sale_per_receiver(txn).collect()}
    assert math.isnan(latest["A"][0]) and latest["A"][1] == 5
    assert latest["B"] == (None, 1) and latest[None] == (7.0, 9) and latest["C"] == (-1.0, 2)
    largest = [(r["rank"], r["amount"]) for r in reports.largest_sales(txn).collect()]
    assert largest[0][0] == 1 and math.isnan(largest[0][1])
    assert [a for _, a in largest[1:]] == [100.0, 50.0, 7.0, 3.0, -1.0, None, None]


def test_sender_burst_alerts_flag_only_the_burst_hour(spark):
    from txnscope.operators.analytics import sender_burst_alerts
    from txnscope.schema import TXN_SCHEMA

    def row(ts, sender):
        return (ts, sender, "r", 1.0, "sale", "Asia", "1", 1, 1, "p", "g", 1.0, "x")

    base = 1_700_000_000 - 1_700_000_000 % 3600
    # Made-up activity: 8 transactions in one hour, then one in each of four later hours; a steady sender.
    rows = [row(base + i, "bursty") for i in range(8)] + [row(base + 3600 * h, "bursty") for h in range(1, 5)]
    rows += [row(base + 3600 * h + i, "steady") for h in range(5) for i in range(6)]
    alerts = sender_burst_alerts(spark.createDataFrame(rows, TXN_SCHEMA)).collect()
    assert [(a["sending_address"], a["txn_count"], a["active_hours"]) for a in alerts] == [("bursty", 8, 5)]
    assert alerts[0]["usual_rate"] == 12 / 5
