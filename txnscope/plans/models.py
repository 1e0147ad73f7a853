"""Model jobs: train, save, report held-out quality and score rows."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.operators import learn
from txnscope.operators.past import with_past
from txnscope.plans.inputs import Inputs
from txnscope.session import work_folder
from txnscope.sources.landed import typed_rows

SPLIT_SEED = 2024


def fit_tuned_label_model(train: DataFrame) -> PipelineModel:
    """The anomaly model, with class thresholds chosen on a part of the training rows."""
    # A split sorts its input on every pass, so both parts of it are kept, without the columns that the model never reads.
    train = train.select(*learn.FIT_COLUMNS).cache()
    fit_part, tune_part = learn.split(train, SPLIT_SEED + 1)
    fit_part = fit_part.cache()
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values()) or 1
    priors = [counts.get(float(i), 0) / total for i in range(len(learn.LABELS))]
    thresholds = learn.choose_thresholds(learn.fit_label_model(fit_part), tune_part, priors)
    fit_part.unpersist()
    model = learn.fit_label_model(train, thresholds)
    train.unpersist()
    return model


def anomaly_classifier(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Predict the anomaly label; save the model, score every labelled row, report held-out quality per label."""
    out = folder or work_folder(spark, "anomaly-model")
    rows = learn.labelled_rows(learn.dealt_to_tasks(Inputs(spark, data_dir).txn)).cache()
    train, test = learn.split(rows, SPLIT_SEED)
    model = fit_tuned_label_model(train)
    model.write().save(f"{out}/model")
    scored = model.transform(rows).select(*learn.TXN_COLUMNS, F.col("prediction").cast("int").alias("predicted_label"))
    scored.write.parquet(f"{out}/scored")
    report = learn.label_report(model, test)
    report.write.parquet(f"{out}/report")
    rows.unpersist()
    return spark.read.parquet(f"{out}/report")


def score_landed_rows(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Learn the anomaly label from processed transactions, save the model, and rate every landed row with it.

    Rows with equal features get equal ratings, re-sent copies included.
    """
    inputs = Inputs(spark, data_dir)
    out = folder or work_folder(spark, "landed-scores")
    known = learn.labelled_rows(learn.dealt_to_tasks(inputs.txn)).cache()
    model = fit_tuned_label_model(known)
    known.unpersist()
    model.write().save(f"{out}/model")
    return learn.rated_rows(model, typed_rows(inputs.lines), ["file_name", "line_no"])


def risk_score_regressor(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Predict risk_score; save the model and report held-out RMSE against the training mean."""
    out = folder or work_folder(spark, "risk-model")
    rows = learn.scored_rows(learn.dealt_to_tasks(Inputs(spark, data_dir).txn)).cache()
    train, test = learn.split(rows, SPLIT_SEED)
    model = learn.fit_score_model(train)
    model.write().save(f"{out}/model")
    learn.score_report(model, train, test).write.parquet(f"{out}/report")
    rows.unpersist()
    return spark.read.parquet(f"{out}/report")


def wallet_behaviour_clusters(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Cluster receiving addresses by activity profile; save the model and the assignments."""
    out = folder or work_folder(spark, "wallet-clusters")
    model, clusters = learn.wallet_clusters(Inputs(spark, data_dir).txn)
    model.write().save(f"{out}/model")
    clusters.write.parquet(f"{out}/clusters")
    return spark.read.parquet(f"{out}/clusters")


def unsupervised_transaction_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with its outlier score and a flag on about the top 1%."""
    return learn.transaction_outliers(Inputs(spark, data_dir).txn)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with features of what its wallets had done before it, for training risk models."""
    return with_past(Inputs(spark, data_dir).txn)


POINT_IN_TIME_FEATURES_SQL = """WITH rows AS (SELECT row_number() OVER () AS id, * FROM txn),
sent AS (
  SELECT a.id, count(*) AS n, avg(b.amount) FILTER (WHERE NOT isnan(b.amount)) AS mean, max(b.timestamp) AS last
  FROM rows AS a JOIN rows AS b ON b.sending_address = a.sending_address AND b.timestamp < a.timestamp GROUP BY a.id),
received AS (
  SELECT a.id, count(*) AS n, count(*) FILTER (WHERE b.transaction_type IN ('phishing', 'scam')) / count(*) AS illicit,
         count(*) FILTER (WHERE b.sending_address = a.sending_address) AS both
  FROM rows AS a JOIN rows AS b ON b.receiving_address = a.receiving_address AND b.timestamp < a.timestamp GROUP BY a.id)
SELECT rows.* EXCLUDE (id), coalesce(sent.n, 0) AS sender_count, coalesce(received.n, 0) AS receiver_count,
       coalesce(received.both, 0) AS pair_count, sent.mean AS sender_mean_amount, received.illicit AS receiver_illicit_share,
       rows.timestamp - sent.last AS seconds_since_sent
FROM rows LEFT JOIN sent ON sent.id = rows.id LEFT JOIN received ON received.id = rows.id"""
