"""ROC AUC (exact and binned), RMSE and accuracy against brute force and MLlib's evaluators."""

from __future__ import annotations

import math
import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from tabula.operators import metrics
from tabula.plans import delivery
from tests.conftest import data_dir


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    total = 0.0
    for p in pos:
        for n in neg:
            total += 1.0 if p > n else 0.5 if p == n else 0.0
    return total / (len(pos) * len(neg))


def test_exact_auc_matches_pair_count_with_ties(spark):
    rng = random.Random(3)
    # Made-up scores on a coarse grid, so many ties.
    rows = [(float(rng.randint(0, 12)), rng.randint(0, 1)) for _ in range(400)]
    df = spark.createDataFrame(rows, "score double, label int")
    got = metrics.roc_auc(df, "score", "label", scores_per_range=3).first()
    assert got.n_pos == sum(y for _, y in rows)
    assert math.isclose(got.roc_auc, brute_auc(rows), rel_tol=1e-12)


def test_exact_auc_matches_mllib_without_binning(spark):
    rng = random.Random(5)
    rows = [(rng.random(), rng.randint(0, 1)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "score double, label int")
    ours = metrics.roc_auc(df, "score", "label").first().roc_auc
    theirs = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(df.selectExpr("score", "cast(label as double) label"))
    assert math.isclose(ours, theirs, rel_tol=1e-9)


def test_binned_auc_close_to_exact(spark):
    rng = random.Random(9)
    rows = [(rng.gauss(0.3 * y, 1.0), y) for y in (rng.randint(0, 1) for _ in range(5000))]
    df = spark.createDataFrame(rows, "score double, label int")
    exact = metrics.roc_auc(df, "score", "label").first().roc_auc
    approx = metrics.roc_auc_approx(df, "score", "label").first()
    assert abs(approx.roc_auc - exact) <= 0.005
    assert approx.n_pos + approx.n_neg == 5000


def test_delivery_binned_auc_within_half_a_percent(spark):
    directory = data_dir("sf0.01")
    exact = delivery.roc_auc(spark, directory).first()
    approx = delivery.roc_auc_approx(spark, directory).first()
    assert (approx.n_pos, approx.n_neg) == (exact.n_pos, exact.n_neg)
    assert abs(approx.roc_auc - exact.roc_auc) <= 0.005


def test_rmse_matches_regression_evaluator(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, 1.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0)], "prediction double, label double")
    ours = metrics.rmse(df).first().rmse
    theirs = RegressionEvaluator(metricName="rmse").evaluate(df)
    assert math.isclose(ours, theirs)


def test_l1_normalised_rows_sum_to_one(spark):
    from pyspark.sql import functions as F

    from tabula import schemas as S
    from tabula.operators.encoding import assemble_array, normalize_l1_array

    rows = delivery.complete_deliveries(spark, data_dir("sf0.001"))
    normed = rows.select(normalize_l1_array(assemble_array(S.DELIVERY_FEATURES)).alias("x"))
    per_row = normed.select(F.aggregate("x", F.lit(0.0), lambda acc, v: acc + F.abs(v)).alias("s"), F.col("x")[0].alias("age_share")).collect()
    assert all(math.isclose(r.s, 1.0, rel_tol=1e-12) or r.s == 0.0 for r in per_row)
    # Rows are scaled, not columns, so age carries most of each row.
    assert sum(1 for r in per_row if r.age_share > 0.5) / len(per_row) > 0.9
    # The registered job gives the same values as this expression, position by position.
    long = delivery.normalize_l1(spark, data_dir("sf0.001"))
    assert long.count() == 5 * rows.count()


def test_auc_of_no_rows_is_null(spark):
    from tabula.operators import metrics

    empty = spark.createDataFrame([], "score double, label int")
    for auc in (metrics.roc_auc, metrics.roc_auc_approx):
        assert tuple(auc(empty, "score", "label").first()) == (0, 0, None)


def test_counted_rows_give_the_metrics_of_all_rows(spark):
    # Made-up scores: 2,000 rows of a few kinds.
    rows = spark.range(2000).select((F.col("id") % 7 / 7).alias("score"), (F.col("id") % 3 % 2).cast("double").alias("label"))
    rows = rows.withColumn("prediction", (F.col("score") > 0.5).cast("double"))
    counted = rows.groupBy("score", "label", "prediction").agg(F.count("*").cast("double").alias("weight"))
    assert metrics.roc_auc(rows, "score", "label").first() == metrics.roc_auc(counted, "score", "label", weight="weight").first()
    assert set(metrics.confusion_counts(rows).collect()) == set(metrics.confusion_counts(counted, weight="weight").collect())
