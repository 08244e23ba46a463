"""Dispute risk: learn from past credit events which end up disputed, and score the recent ones.

Each event is taken in its latest state (``latest_event_snapshot``).  Events whose latest snapshot is
before ``SCORE_FROM`` train a logistic regression (Spark ML); the others are scored.  Features use
only what is known about an event without its final label: event code, bank, amount, age when
opened, and the event's own earlier records (how often it was flagged disputed before, and its
most recent earlier flag).  The label of a scored event is never read for its features; the
scored set's labels are used afterwards only to report the area under the ROC curve.
"""

from __future__ import annotations

import datetime
import logging

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans.credit_events import _lines, latest_events, typed_records
from quayside.session import cut_lineage, scratch_dir

log = logging.getLogger(__name__)

SCORE_FROM = datetime.date(2024, 3, 1)
NUMERIC_FEATURES = ["log_amount", "negative_amount", "days_open", "n_prior", "prior_dispute_share",
                    "last_prior_disputed", "has_prior"]


def event_features(typed: DataFrame) -> DataFrame:
    """Latest state per event with its label (``disputed``) and label-free features."""
    latest = latest_events(typed)
    # An event can have several records of one date: the last one is the last by file and line.
    place = F.struct("snapshot_date", "file_name", "line_no").alias("__place")
    prior = typed.select("event_id", F.col("snapshot_date").alias("__snap"), place, F.col("disputed").alias("__d"))
    history = (
        latest.select("event_id", "snapshot_date")
        .join(prior, "event_id")
        .where(F.col("__snap") < F.col("snapshot_date"))
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("n_prior"),
            F.avg(F.col("__d").cast("double")).alias("prior_dispute_share"),
            F.max_by(F.col("__d").cast("double"), "__place").alias("last_prior_disputed"),
        )
    )
    amount = F.col("amount").cast("double")
    return latest.join(history, "event_id", "left").select(
        "event_id", "event_code", "bank_code", "snapshot_date",
        F.col("disputed").cast("double").alias("label"),
        F.log1p(F.abs(F.coalesce(amount, F.lit(0.0)))).alias("log_amount"),
        (F.coalesce(amount, F.lit(0.0)) < 0).cast("double").alias("negative_amount"),
        F.coalesce(F.datediff("snapshot_date", "opened_date"), F.lit(0)).cast("double").alias("days_open"),
        F.coalesce(F.col("n_prior"), F.lit(0)).cast("double").alias("n_prior"),
        F.coalesce(F.col("prior_dispute_share"), F.lit(0.0)).alias("prior_dispute_share"),
        F.coalesce(F.col("last_prior_disputed"), F.lit(0.0)).alias("last_prior_disputed"),
        F.col("n_prior").isNotNull().cast("double").alias("has_prior"),
    )


def dispute_pipeline() -> Pipeline:
    """Categorical encoding of event code and bank, then a regularised logistic regression."""
    return Pipeline(stages=[
        StringIndexer(inputCols=["event_code", "bank_code"], outputCols=["code_ix", "bank_ix"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["code_ix", "bank_ix"], outputCols=["code_vec", "bank_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["code_vec", "bank_vec", *NUMERIC_FEATURES], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def train_and_score(features: DataFrame, model_path: str, score_from: datetime.date = SCORE_FROM):
    """Fit on events before ``score_from``, save the model to the new folder ``model_path``, score the rest.

    Returns (scores: event_id, p_dispute; auc or None when either class is missing among the scored).
    """
    features = cut_lineage(features.fillna({"event_code": "", "bank_code": ""}), "dispute_features")
    train = features.where(F.col("snapshot_date") < F.lit(score_from))
    scored_set = features.where(F.col("snapshot_date") >= F.lit(score_from))
    # The optimiser passes over the training rows once per iteration: keep them in executor memory
    # (spilling to disk) for the fit only.
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model: PipelineModel = dispute_pipeline().fit(train)
    finally:
        train.unpersist()
    model.save(model_path)
    scored = model.transform(scored_set)
    p = vector_to_array("probability")[1]
    counts = scored_set.groupBy("label").count().collect()
    auc = None
    if len(counts) == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(scored)
        log.info("dispute model: area under ROC on the scored events = %.4f", auc)
    return scored.select("event_id", p.alias("p_dispute")), auc


def dispute_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score recent credit events with a dispute probability learnt from earlier events.

    The area under the ROC curve on the scored events is stored beside the model, as ``<model>_evaluation``.
    """
    features = event_features(typed_records(_lines(spark, tables_dir)))
    model_path = scratch_dir(spark, "dispute_model")
    scores, auc = train_and_score(features, model_path)
    spark.createDataFrame([(auc,)], "area_under_roc double").write.json(f"{model_path}_evaluation")
    return scores
