"""A model of how likely a question is to get an accepted answer.

Logistic regression (Spark MLlib, trained with distributed gradient
aggregation) on post qualities: body and title length, tag count, edit flag,
comments, score and views. Counts are log-scaled and missing values become
zero with a flag, so every question is scored. Training and held-out rows are
split by a hash of the question id, which is stable across runs and needs no
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNT_FEATURES = ("body_length", "title_length", "comment_count", "view_count")
PLAIN_FEATURES = ("tag_count", "score")


def feature_frame(stg_latest: DataFrame, holdout_percent: int = 20) -> DataFrame:
    """One row per question: label, numeric features and the split."""
    cols = {}
    for c in COUNT_FEATURES:
        v = F.col(c).cast("double")
        cols[f"f_{c}"] = F.coalesce(F.log1p(F.greatest(v, F.lit(0.0))), F.lit(0.0))
        cols[f"m_{c}"] = F.col(c).isNull().cast("double")
    for c in PLAIN_FEATURES:
        cols[f"f_{c}"] = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        cols[f"m_{c}"] = F.col(c).isNull().cast("double")
    cols["f_has_been_edited"] = F.col("has_been_edited").cast("double")
    return stg_latest.select(
        "question_id",
        F.col("has_accepted_answer").cast("double").alias("label"),
        *[expr.alias(name) for name, expr in cols.items()],
        (F.pmod(F.xxhash64("question_id"), F.lit(100)) < holdout_percent).alias("held_out"))


def acceptance_propensity(stg_latest: DataFrame, holdout_percent: int = 20,
                          max_iter: int = 20, reg_param: float = 0.01) -> DataFrame:
    """Score every question with its estimated chance of an accepted answer.

    The model is fitted on the training split only; the held-out rows carry
    honest scores for evaluation.
    """
    frame = feature_frame(stg_latest, holdout_percent)
    features = [c for c in frame.columns if c.startswith(("f_", "m_"))]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        LogisticRegression(featuresCol="features", labelCol="label",
                           maxIter=max_iter, regParam=reg_param),
    ])
    # The optimiser passes over the training rows once per iteration; keeping
    # the narrow feature rows stored saves re-reading and re-deriving them.
    training = frame.where(~F.col("held_out")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = pipeline.fit(training)
    finally:
        training.unpersist()
    return frame.select(
        "question_id", F.col("label").cast("boolean").alias("has_accepted_answer"),
        probability(model, features).alias("acceptance_probability"), "held_out")


def probability(model: PipelineModel, features: Sequence[str]) -> Column:
    """What the fitted model gives a row, as a plain expression: it stays in
    generated code, and no task needs the model, which holds its session."""
    _, scaler, logistic = model.stages
    terms = [F.lit(float(weight)) * (F.col(name) - float(mean)) / float(spread)
             for name, weight, mean, spread in zip(features, logistic.coefficients, scaler.mean, scaler.std) if spread]
    return 1 / (1 + F.exp(-sum(terms, F.lit(float(logistic.intercept)))))
