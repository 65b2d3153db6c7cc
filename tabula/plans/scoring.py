"""Scoring arriving delivery records with the saved logistic model.

The model is the pipeline saved by the logistic experiment: an assembler over
the raw features and a logistic regression. Scoring compiles it to a column
expression (margin = intercept + sum of coefficient * feature), which keeps
the work inside generated code and lets a row with a missing feature score as
null instead of failing or scoring a placeholder. Re-sent copies of an intake
message are scored once.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula import schemas as S
from tabula.operators.models import linear_margin, linear_terms, sigmoid
from tabula.plans import experiments
from tabula.session import new_work_dir, read_table


def scoring_columns(model: PipelineModel) -> tuple[list[str], Column, Column]:
    """Feature names, probability and prediction expressions of a saved assembler + logistic pipeline."""
    features, intercept, coefficients = linear_terms(model)
    margin = linear_margin(intercept, coefficients, [F.col(c) for c in features])
    probability = sigmoid(margin)
    prediction = F.when(probability.isNull(), F.lit(None).cast("int")).when(probability > 0.5, 1).otherwise(0)
    return features, probability, prediction


def score_intake(model: PipelineModel, intake: DataFrame, key: str = S.INTAKE_KEY, keep: tuple[str, ...] = ("clinic_id", "event_at")) -> DataFrame:
    """One scored row per intake key: the key, ``keep`` columns, probability of class 1 and prediction.

    Copies of a message are identical, so any one of them stands for the key.
    Works on batch and streaming DataFrames alike.
    """
    _, probability, prediction = scoring_columns(model)
    return intake.dropDuplicates([key]).select(key, *keep, probability.alias("probability"), prediction.cast("int").alias("prediction"))


def train_delivery_model(spark: SparkSession, data_dir: str, model_dir: str) -> str:
    """Run the logistic experiment on the deliveries and save its refitted model under ``model_dir``."""
    result = experiments.run_logistic(experiments.delivery_split(spark, data_dir))
    path = os.path.join(model_dir, "logistic_model")
    experiments.save_model(result.model, path)
    return path


def delivery_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the delivery model, load it from where it was saved, score the intake and write the scores."""
    work = new_work_dir(spark, "delivery-scoring")
    model_path = train_delivery_model(spark, data_dir, work)
    model = PipelineModel.load(model_path)
    scored = score_intake(model, read_table(spark, data_dir, "delivery_intake"))
    out = os.path.join(work, "scored")
    scored.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
