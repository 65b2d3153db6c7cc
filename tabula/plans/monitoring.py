"""Watching a delivery model after it is built: drift of its inputs, trust in its probabilities, worth of retraining."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula import schemas as S
from tabula.operators.bootstrap import metric_intervals, resampled_metrics
from tabula.operators.dedupe import latest_per_key
from tabula.operators.metrics import roc_auc_value
from tabula.operators.models import compress_rows, probability_of
from tabula.operators.profiling import long_form
from tabula.plans import experiments
from tabula.plans.scoring import scoring_columns
from tabula.session import new_work_dir, read_table

#: Penalty of the models that the backtest trains.
BACKTEST_REG_PARAM = 0.01


# ---------------------------------------------------------------- drift of the inputs


def feature_drift(reference: DataFrame, arriving: DataFrame, features: list[str], period: str) -> DataFrame:
    """Per ``period`` of ``arriving`` and feature: rows, missing and never-seen values, and the stability index ``psi``.

    The index is the sum over values v of (q_v - p_v) * ln(q_v / p_v), q_v and
    p_v being v's shares in the period and in the reference. A value counts
    half a row more than it has on both sides, so one absent from a side keeps
    the index finite. Null is a value of its own. Only value counts are
    shuffled.
    """
    known = long_form(reference, features, name="feature").groupBy("feature", "value").agg(F.count("*").alias("b"))
    seen = long_form(arriving, features, [period], "feature").groupBy(period, "feature", "value").agg(F.count("*").alias("a"))
    # Every period is compared on the reference's values as well as on its own.
    expected = seen.select(period, "feature").distinct().join(known, "feature")
    counts = (
        seen.withColumn("b", F.lit(0).cast("long"))
        .unionByName(expected.withColumn("a", F.lit(0).cast("long")))
        .groupBy(period, "feature", "value")
        .agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    )
    a, b = F.col("a") + 0.5, F.col("b") + 0.5
    # ln(q / p) is ln(a / b) plus a constant, which drops out because both shares sum to one.
    ratio = F.ln(a / b)
    psi = F.sum(a * ratio) / F.sum(a) - F.sum(b * ratio) / F.sum(b)
    return counts.groupBy(period, "feature").agg(
        F.sum("a").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("a")).otherwise(0)).alias("n_missing"),
        F.sum(F.when(F.col("value").isNotNull() & (F.col("b") == 0), F.col("a")).otherwise(0)).alias("n_unseen"),
        F.greatest(psi, F.lit(0.0)).alias("psi"),
    )


def intake_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event month and feature, how far the arriving delivery records have moved from the recorded ones.

    The reference is the newest version of every recorded delivery; a re-sent
    message counts once.
    """
    recorded = read_table(spark, data_dir, "deliveries").select(S.DELIVERY_KEY, "recorded_at", *S.DELIVERY_FEATURES)
    messages = read_table(spark, data_dir, "delivery_intake").dropDuplicates([S.INTAKE_KEY])
    by_month = messages.withColumn("event_month", F.trunc(F.to_date("event_at"), "month"))
    return feature_drift(latest_per_key(recorded, S.DELIVERY_KEY, "recorded_at"), by_month, S.DELIVERY_FEATURES, "event_month")


# ---------------------------------------------------------------- trust in the probabilities


def calibration(rows: DataFrame, probability: Column, positive: Column, weight: Column, bins: int = 10) -> DataFrame:
    """Per equal-width bin of ``probability``: rows, positive rows, mean probability and share of positive rows.

    ``weight`` is the number of rows that each row stands for.
    """
    scored = rows.select(probability.alias("p"), positive.alias("positive"), weight.alias("w"))
    n, n_positive = F.sum("w"), F.sum(F.when(F.col("positive"), F.col("w")).otherwise(0))
    return scored.groupBy(F.least(F.floor(F.col("p") * bins), F.lit(bins - 1)).cast("int").alias("bin")).agg(
        n.cast("long").alias("n"),
        n_positive.cast("long").alias("n_positive"),
        (F.sum(F.col("p") * F.col("w")) / n).alias("mean_probability"),
        (n_positive / n).alias("positive_rate"),
    )


def delivery_probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against observed caesarean rate on the test rows of the tuned logistic experiment, by tenth of probability."""
    split = experiments.delivery_split(spark, data_dir)
    path = new_work_dir(spark, "calibration-rows")
    experiments.compressed_parts(split).write.parquet(path)
    parts = spark.read.parquet(path)
    _, probability, _ = scoring_columns(experiments.tune_logistic(split, parts=parts).model)
    return calibration(parts.where("part = 'test'"), probability, F.col(split.target) == 1, F.col("weight"))


def recalibrated(model: PipelineModel, rows: DataFrame, target: str, weight: str = "weight") -> PipelineModel:
    """``model`` followed by a correction of its probabilities, learned from rows that it was not fitted on.

    The correction is the non-decreasing function of the probability with the
    least squared error against the label; its result is the column ``recalibrated``.
    """
    correction = IsotonicRegression(
        featuresCol="probability", featureIndex=1, labelCol=target, weightCol=weight, predictionCol="recalibrated"
    )
    return PipelineModel(stages=[*model.stages, correction.fit(model.transform(rows))])


def probability_errors(rows: DataFrame, scores: dict[str, Column], positive: Column, weight: Column, bins: int = 10) -> DataFrame:
    """Per named score: rows, mean squared error, and the gap to the label summed over equal-width bins, a share of the rows."""
    named = F.array(*[F.struct(F.lit(name).alias("scores"), p.alias("p")) for name, p in scores.items()])
    y = F.when(F.col("y"), 1.0).otherwise(0.0)
    per_bin = (
        rows.select(positive.alias("y"), weight.alias("w"), F.inline(named))
        .groupBy("scores", F.least(F.floor(F.col("p") * bins), F.lit(bins - 1)).alias("bin"))
        .agg(
            F.sum("w").alias("n"),
            F.sum(F.col("w") * (F.col("p") - y) ** 2).alias("squares"),
            F.abs(F.sum(F.col("w") * (F.col("p") - y))).alias("gap"),
        )
    )
    n = F.sum("n")
    return per_bin.groupBy("scores").agg(
        n.cast("long").alias("n_test"), (F.sum("squares") / n).alias("brier_score"), (F.sum("gap") / n).alias("calibration_error")
    )


def delivery_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the tuned delivery model's probabilities on test rows, before and after a correction learned on held-out records.

    The model is fitted on the training rows outside the hold-out, with the
    penalty that the tuning chose. Model and correction are saved as one
    pipeline, which then scores the test rows.
    """
    split = experiments.delivery_split(spark, data_dir)
    work = new_work_dir(spark, "recalibration")
    experiments.compressed_parts(split).write.parquet(f"{work}/rows")
    parts = spark.read.parquet(f"{work}/rows").withColumn(split.target, F.col(split.target).cast("double"))
    search = experiments.tune_logistic(split, parts=parts)
    model = experiments.fit_weighted_logistic(parts.where("part = 'fit'"), split.features, split.target, search.params[search.best])
    experiments.save_model(recalibrated(model, parts.where("part = 'holdout'"), split.target), f"{work}/model")
    scored = PipelineModel.load(f"{work}/model").transform(parts.where("part = 'test'"))
    scores = {"model": probability_of("probability", 1), "recalibrated": F.col("recalibrated")}
    return probability_errors(scored, scores, F.col(split.target) == 1, F.col("weight"))


# ---------------------------------------------------------------- worth of retraining


def quarter_versions(table: DataFrame, key: str, version: str) -> DataFrame:
    """The newest version of each key in each quarter, with ``quarter``, ``next_quarter`` and ``is_new``.

    next_quarter is the key's next quarter with a version, null if there is
    none; is_new marks the key's first quarter. At the start of a quarter q
    the newest known versions are those with quarter < q <= next_quarter.
    """
    quarters = table.withColumn("quarter", F.trunc(F.to_date(version), "quarter"))
    in_time = Window.partitionBy(key).orderBy("quarter")
    return latest_per_key(quarters, [key, "quarter"], version).select(
        "*", F.lead("quarter").over(in_time).alias("next_quarter"), F.lag("quarter").over(in_time).isNull().alias("is_new")
    )


def backtest(spark: SparkSession, table: DataFrame, features: list[str], target: str, key: str, version: str) -> DataFrame:
    """Per quarter: a logistic model trained on what was known before it and tested on the records first written in it.

    stale_accuracy is that of the first returned quarter's model on the same
    test rows. The rows are read once and reduced to counts per quarter,
    features and label; every model is fitted and tested on those counts.
    """
    versions = quarter_versions(table.select(key, version, *features, target), key, version).dropna(subset=[*features, target])
    path = new_work_dir(spark, "backtest-rows")
    compress_rows(versions, ["quarter", "next_quarter", "is_new", *features, target]).write.parquet(path)
    counts = spark.read.parquet(path)

    def combined(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*features, target).agg(F.sum("weight").alias("weight"))

    def known_before(quarter) -> DataFrame:
        not_replaced = F.col("next_quarter").isNull() | (F.col("next_quarter") >= F.lit(quarter))
        return combined(counts.where((F.col("quarter") < F.lit(quarter)) & not_replaced))

    def first_written_in(quarter) -> DataFrame:
        return combined(counts.where(F.col("is_new") & (F.col("quarter") == F.lit(quarter))))

    def size(rows: DataFrame) -> int:
        return int(rows.agg(F.coalesce(F.sum("weight"), F.lit(0.0))).first()[0])

    def trained(quarter) -> tuple[int, int, PipelineModel | None]:
        train = known_before(quarter)
        n_train, n_test = size(train), size(first_written_in(quarter))
        if not n_train or not n_test or train.select(target).distinct().count() < 2:
            return n_train, n_test, None
        return n_train, n_test, experiments.fit_weighted_logistic(train, features, target, BACKTEST_REG_PARAM)

    def accuracy(model: PipelineModel | None, quarter) -> float | None:
        found = experiments.weighted_accuracy(model, first_written_in(quarter), target) if model else math.nan
        return None if math.isnan(found) else found

    quarters = [r[0] for r in counts.select("quarter").distinct().orderBy("quarter").collect()]
    with ThreadPoolExecutor(max_workers=4) as pool:
        found = [(q, *t) for q, t in zip(quarters, pool.map(trained, quarters)) if t[0] and t[1]]
        fresh = list(pool.map(lambda f: accuracy(f[3], f[0]), found))
        stale = list(pool.map(lambda f: accuracy(found[0][3], f[0]), found))
    return spark.createDataFrame(
        [(q, n_train, n_test, a, b) for (q, n_train, n_test, _), a, b in zip(found, fresh, stale)],
        "quarter_start date, n_train bigint, n_test bigint, test_accuracy double, stale_accuracy double",
    )


def delivery_quarterly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery model retrained every quarter, tested on that quarter's new records, next to the first model left as it was."""
    table = read_table(spark, data_dir, "deliveries")
    return backtest(spark, table, S.DELIVERY_FEATURES, S.DELIVERY_TARGET, S.DELIVERY_KEY, "recorded_at")


# ---------------------------------------------------------------- are two models really different


def delivery_model_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and ROC AUC of the tuned logistic model and perceptron on the same test records, with 95% intervals."""
    split = experiments.delivery_split(spark, data_dir)
    logistic = experiments.run_logistic(split).model
    perceptron = experiments.tune_mlp(split).model
    _, probability, prediction = scoring_columns(logistic)
    # The perceptron numbers the classes by frequency.
    positive = [float(label) for label in perceptron.stages[0].labels].index(1.0)
    y = F.col(split.target).cast("int")
    scored = perceptron.transform(split.test).select(
        split.key,
        y.alias("y"),
        probability.alias("p_logistic"),
        (prediction == y).alias("right_logistic"),
        probability_of("probability", positive).alias("p_perceptron"),
        ((F.col("prediction") == positive) == (y == 1)).alias("right_perceptron"),
    )
    path = new_work_dir(spark, "model-intervals")
    scored.write.parquet(f"{path}/scored")
    scored = spark.read.parquet(f"{path}/scored")
    names = ["logistic", "perceptron"]
    accuracy = scored.agg(*[F.avg(F.col(f"right_{m}").cast("double")).alias(m) for m in names]).first()
    estimates = [("accuracy", m, accuracy[m]) for m in names] + [("roc_auc", m, roc_auc_value(scored, f"p_{m}", "y")) for m in names]
    table = spark.createDataFrame(estimates, "metric string, model string, estimate double")
    # Both the models and their difference read the resamples, so these are written once.
    resampled_metrics(scored, split.key, names).write.parquet(f"{path}/resampled")
    return metric_intervals(spark.read.parquet(f"{path}/resampled"), table, *names)
