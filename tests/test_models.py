"""Model jobs: held-out quality against constant baselines, complete scoring and clustering."""
from pyspark.sql import functions as F
from txnscope.plans import models


def test_risk_score_model_beats_the_mean(spark, sf001):
    row = models.risk_score_regressor(spark, sf001).collect()[0]
    assert row["n_test"] >= 1000
    assert row["rmse"] <= 0.85 * row["baseline_rmse"]


def test_every_receiver_gets_one_cluster(spark, sf001):
    clusters = models.wallet_behaviour_clusters(spark, sf001)
    txn = spark.read.parquet(f"{sf001}/txn.parquet")
    receivers = txn.where(F.col("receiving_address").isNotNull()).select("receiving_address").distinct().count()
    assert clusters.count() == receivers
    assert clusters.select("receiving_address").distinct().count() == receivers


def test_outlier_scores_cover_every_row(spark, sf001):
    scored = models.unsupervised_transaction_outliers(spark, sf001)
    txn = spark.read.parquet(f"{sf001}/txn.parquet")
    total = txn.count()
    assert scored.count() == total
    flagged = scored.where("is_outlier").count()
    assert 0 < flagged <= 0.03 * total
    assert scored.where(F.col("outlier_score").isNull()).count() == 0
