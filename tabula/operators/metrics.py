"""Evaluation metrics as one-row DataFrames.

Every metric is an aggregation, so it runs where the scored rows are and only
one row reaches the caller. The ROC AUC is computed without collecting scores:
rows are first reduced to one row per distinct score, and the running count of
negatives below each score is a prefix sum over score ranges.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabula.session import new_work_dir


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rmse(scored: DataFrame, prediction: Column | str = "prediction", label: Column | str = "label") -> DataFrame:
    """Rows scored ``n`` and the root mean squared difference of prediction and label."""
    diff = _col(prediction).cast("double") - _col(label).cast("double")
    return scored.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(diff * diff)).alias("rmse"))


def accuracy(scored: DataFrame, prediction: Column | str = "prediction", label: Column | str = "label") -> DataFrame:
    """Rows ``n``, correct rows ``n_correct`` and their share ``accuracy``."""
    hit = _col(prediction).cast("double") == _col(label).cast("double")
    return scored.agg(F.count(F.lit(1)).alias("n"), F.count_if(hit).alias("n_correct")).withColumn(
        "accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n").cast("double"))
    )


def test_error(scored: DataFrame, prediction: Column | str = "prediction", label: Column | str = "label") -> DataFrame:
    """Test rows, accuracy and test error = 1 - accuracy, in one aggregation."""
    acc = accuracy(scored, prediction, label)
    return acc.select(F.col("n").alias("n_test"), "accuracy", (F.lit(1.0) - F.col("accuracy")).alias("test_error"))


def confusion_counts(
    scored: DataFrame, label: Column | str = "label", prediction: Column | str = "prediction", weight: Column | str | None = None
) -> DataFrame:
    """Rows per (label, prediction) pair, keeping classes that are only predicted; a row may stand for ``weight`` equal ones."""
    n = F.count(F.lit(1)) if weight is None else F.sum(_col(weight).cast("long"))
    return scored.groupBy(_col(label).alias("label"), _col(prediction).alias("prediction")).agg(n.alias("n"))


def _score_counts(scored: DataFrame, score: Column | str, label: Column | str, weight: Column | str | None = None) -> DataFrame:
    lab = _col(label).cast("double")
    n = F.lit(1) if weight is None else _col(weight)

    def rows_of(value: float) -> Column:
        return F.sum(F.when(F.col("label") == value, F.col("n")).otherwise(0))

    return (
        scored.select(_col(score).cast("double").alias("score"), lab.alias("label"), n.cast("long").alias("n"))
        .where(F.col("label").isin(0.0, 1.0) & F.col("score").isNotNull())
        .groupBy("score")
        .agg(rows_of(1.0).alias("pos"), rows_of(0.0).alias("neg"))
    )


def _range_buckets(df: DataFrame, column: str, n_buckets: int, rel_error: float) -> tuple[DataFrame, list[float]]:
    """Add a ``bucket`` column that cuts ``column`` into about ``n_buckets`` ranges of similar size."""
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = sorted(set(df.approxQuantile(column, probs, rel_error))) if probs else []
    splits = [float("-inf"), *cuts, float("inf")]
    if not cuts:  # a Bucketizer needs two ranges; few or no rows are one
        return df.withColumn("bucket", F.lit(0.0)), cuts
    bucketed = Bucketizer(splits=splits, inputCol=column, outputCol="bucket").transform(df)
    return bucketed, cuts


def roc_auc(
    scored: DataFrame, score: Column | str, label: Column | str, scores_per_range: int = 100_000, weight: Column | str | None = None
) -> DataFrame:
    """Exact area under the ROC curve: the share of (positive, negative) pairs the score orders right, ties half.

    One row: n_pos, n_neg, roc_auc. Every distinct score is a threshold, and
    a row may stand for ``weight`` equal ones. The rows are reduced to (score, pos, neg); the distinct scores are cut into
    ranges by approximate quantiles, each range computes its own running sum
    of negatives, and each range's offset comes from the small table of range
    totals. No step sorts all scores in one task.
    """
    # The quantiles, the range totals and the ranking all read the table of distinct scores, so it is written once.
    spark, path = scored.sparkSession, new_work_dir(scored.sparkSession, "score-counts")
    _score_counts(scored, score, label, weight).write.parquet(path)
    counts = spark.read.schema("score double, pos bigint, neg bigint").parquet(path)
    n_buckets = max(8, -(-counts.count() // scores_per_range))
    bucketed, _ = _range_buckets(counts, "score", n_buckets, 0.1 / n_buckets)
    totals = bucketed.groupBy("bucket").agg(F.sum("neg").alias("bucket_neg"))
    # One row for each range: a window without partitions is fine here.
    offsets = totals.select(
        "bucket",
        F.coalesce(F.sum("bucket_neg").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
    )
    within = Window.partitionBy("bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.withColumn("below", F.coalesce(F.sum("neg").over(within), F.lit(0))).join(F.broadcast(offsets), "bucket")
    numerator = F.col("pos").cast("decimal(38,0)") * (F.lit(2) * (F.col("offset") + F.col("below")) + F.col("neg")).cast("decimal(38,0)")
    agg = ranked.agg(
        F.sum("pos").cast("bigint").alias("n_pos"),
        F.sum("neg").cast("bigint").alias("n_neg"),
        F.sum(numerator).alias("num"),
    )
    return agg.select(
        F.coalesce("n_pos", F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("bigint").alias("n_neg"),
        F.try_divide(F.col("num").cast("double"), (F.lit(2.0) * F.col("n_pos").cast("double") * F.col("n_neg").cast("double"))).alias("roc_auc"),
    )


def roc_auc_approx(scored: DataFrame, score: Column | str, label: Column | str, n_bins: int = 1000, rel_error: float = 1e-4) -> DataFrame:
    """Approximate ROC AUC from score bins, without any sort of the scores.

    Bin edges are approximate quantiles of the scores. A score equal to an
    edge gets a bin of its own, so heavily repeated scores are counted exactly;
    pairs inside the open range between two edges count one half. With
    ``n_bins`` bins the error is at most about 1/``n_bins``. Only the bin
    table, of at most 2 * ``n_bins`` rows, is ever ordered.
    """
    lab = _col(label).cast("double")
    rows = scored.select(_col(score).cast("double").alias("score"), lab.alias("label")).where(F.col("label").isin(0.0, 1.0) & F.col("score").isNotNull())
    probs = [i / n_bins for i in range(1, n_bins)]
    edges = sorted(set(rows.approxQuantile("score", probs, rel_error)))
    splits = [float("-inf"), *edges, float("inf")]
    bucketed = rows.withColumn("bucket", F.lit(0.0))
    if edges:
        bucketed = Bucketizer(splits=splits, inputCol="score", outputCol="bucket").transform(rows)
    edge_values = F.array(*[F.lit(float(e)) for e in edges]) if edges else F.array().cast("array<double>")
    # Bucket b >= 1 starts at edges[b-1]; a score equal to that edge is a point bin before the open range.
    at_edge = (F.col("bucket") >= 1) & (F.element_at(edge_values, F.col("bucket").cast("int")) == F.col("score"))
    bins = (
        bucketed.withColumn("bin", F.col("bucket") * 2 + F.when(at_edge, 0).otherwise(1))
        .groupBy("bin")
        .agg(F.count_if(F.col("label") == 1.0).alias("pos"), F.count_if(F.col("label") == 0.0).alias("neg"))
    )
    w = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    ranked = bins.withColumn("below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    agg = ranked.agg(
        F.sum("pos").cast("bigint").alias("n_pos"),
        F.sum("neg").cast("bigint").alias("n_neg"),
        F.sum(F.col("pos").cast("double") * (F.col("below").cast("double") + 0.5 * F.col("neg").cast("double"))).alias("num"),
    )
    return agg.select(
        F.coalesce("n_pos", F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("bigint").alias("n_neg"),
        F.try_divide(F.col("num"), F.col("n_pos").cast("double") * F.col("n_neg").cast("double")).alias("roc_auc"),
    )


def roc_auc_value(scored: DataFrame, score: Column | str, label: Column | str, weight: Column | str | None = None) -> float:
    """The exact ROC AUC as a number (0.5 when a class is absent)."""
    row = roc_auc(scored, score, label, weight=weight).first()
    return 0.5 if row is None or row["roc_auc"] is None else float(row["roc_auc"])
