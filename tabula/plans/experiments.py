"""Delivery experiments: tuned logistic regression, one-hot logistic regression and a tuned perceptron.

All experiments share one cleaning step (drop rows with a missing feature or
label) and one keyed 70/30 split on record_id, so every row of a record, copies
and corrections alike, lands on the same side and the parts never overlap.
Tuning holds out part of the training rows by a second keyed hash. Fitted
models are saved under the shared working folder for the scoring jobs.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IndexToString, Normalizer, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula import schemas as S
from tabula.operators import cleaning, encoding, metrics, models
from tabula.operators.perceptron import prepared_rows
from tabula.operators.split import keyed_split
from tabula.functions.keyed import keyed_uniform
from tabula.operators.tuning import SearchResult, pick_best
from tabula.session import new_work_dir, read_table, spread

# Outer split: seed and weights of the keyed train/test split.
SPLIT_SEED = 12345
SPLIT_WEIGHTS = (0.7, 0.3)
# Seed of the keyed hold-out inside the training part; it must differ from the outer seed.
HOLDOUT_SEED = 54321
# Logistic tuning: penalties tried in grid order, and the hold-out share of the training rows.
LOGISTIC_GRID = [0.1, 0.01, 0.001, 0.0001]
LOGISTIC_HOLDOUT = 0.2
# One-hot logistic regression: fixed penalty.
ONEHOT_REG_PARAM = 0.01
# Perceptron: layers after the inputs, step sizes tried in grid order, and the hold-out share.
MLP_LAYERS = [4, 3, 2]
MLP_STEP_GRID = [0.01, 0.001, 0.0015]
MLP_HOLDOUT = 0.25
MLP_SEED = 1234
MLP_BLOCK_SIZE = 128
MLP_MAX_ITER = 100
# Solver tolerance of the logistic fits; tight, so results do not depend on the starting point.
LOGISTIC_TOL = 1e-9
LOGISTIC_MAX_ITER = 500


def check_columns(df: DataFrame, columns: list[str]) -> None:
    """Fail before any fit when a named column is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}; table has {df.columns}")


@dataclass
class Split:
    train: DataFrame
    test: DataFrame
    key: str
    features: list[str]
    target: str
    complete: DataFrame
    seed: int = SPLIT_SEED
    weights: tuple[float, float] = SPLIT_WEIGHTS


def prepare(df: DataFrame, features: list[str], target: str, key: str, seed: int = SPLIT_SEED, weights=SPLIT_WEIGHTS) -> Split:
    """Validate columns, drop rows with a missing feature or label, and split by key."""
    check_columns(df, [key, *features, target])
    complete = cleaning.drop_missing(df.select(key, *features, target), [*features, target])
    train, test = keyed_split(complete, key, seed, weights)
    return Split(train, test, key, list(features), target, complete, seed, tuple(weights))


def delivery_split(spark: SparkSession, data_dir: str) -> Split:
    return prepare(read_table(spark, data_dir, "deliveries"), S.DELIVERY_FEATURES, S.DELIVERY_TARGET, S.DELIVERY_KEY)


# ---------------------------------------------------------------- logistic regression


def fit_weighted_logistic(rows: DataFrame, features: list[str], target: str, reg_param: float) -> PipelineModel:
    """L2 logistic regression on raw numeric features over weighted rows (one row per distinct combination).

    The features are scaled by their sample deviations over the rows the
    weights stand for, so the penalty is the standardised one and the optimum
    is that of the uncompressed rows.
    """
    scales = models.weighted_sample_sd(rows, features)
    pipeline = models.scaled_logistic_pipeline(features, target, reg_param, scales, tol=LOGISTIC_TOL, max_iter=LOGISTIC_MAX_ITER)
    return pipeline.fit(rows)


def fit_raw_logistic(rows: DataFrame, features: list[str], target: str, reg_param: float) -> PipelineModel:
    """L2 logistic regression on raw numeric features: compress the rows to weighted combinations, then fit."""
    cached, compressed = persist_compact(models.compress_rows(rows, [*features, target]))
    try:
        return fit_weighted_logistic(compressed, features, target, reg_param)
    finally:
        cached.unpersist()


def weighted_rmse(model: PipelineModel, rows: DataFrame, target: str) -> float:
    """RMSE of 0/1 predictions over weighted rows."""
    diff = F.col("prediction") - F.col(target).cast("double")
    row = model.transform(rows).agg(F.sqrt(F.sum(F.col("weight") * diff * diff) / F.sum("weight")).alias("rmse")).first()
    return float(row["rmse"]) if row["rmse"] is not None else float("inf")


def weighted_accuracy(model: PipelineModel, rows: DataFrame, target: str) -> float:
    """Share of the rows the weighted rows stand for that are predicted right."""
    hit = (F.col("prediction") == F.col(target).cast("double")).cast("double")
    row = model.transform(rows).agg((F.sum(F.col("weight") * hit) / F.sum("weight")).alias("a")).first()
    return float(row["a"]) if row["a"] is not None else float("nan")


def compressed_parts(split: Split, holdout: float = LOGISTIC_HOLDOUT) -> DataFrame:
    """One pass over the complete rows: row counts per (part, features, label).

    The part is 'test' for the outer test keys, and inside the training keys
    'holdout' or 'fit' by the hold-out hash. Every later step of the tuning
    (candidate fits, hold-out scores, the refit, the test score) reads this
    small table instead of the rows.
    """
    train_share = split.weights[0] / sum(split.weights)
    part = (
        F.when(keyed_uniform(split.key, split.seed) >= F.lit(train_share), F.lit("test"))
        .when(keyed_uniform(split.key, HOLDOUT_SEED) >= F.lit(1.0 - holdout), F.lit("holdout"))
        .otherwise(F.lit("fit"))
    )
    return models.compress_rows(split.complete.withColumn("part", part), ["part", *split.features, split.target])


def persist_compact(df: DataFrame, rows_per_partition: int = 250_000) -> tuple[DataFrame, DataFrame]:
    """Persist a small table and view it packed into as few partitions as its size needs.

    Returns (persisted, packed); release the persisted one when done.
    Iterative fits run one job per iteration; over a table of a few thousand
    rows, a single task per job beats one task per shuffle partition.
    """
    cached = df.persist()
    n = cached.count()
    return cached, cached.coalesce(max(1, -(-n // rows_per_partition)))


def tune_logistic(split: Split, grid=LOGISTIC_GRID, parallelism: int = 4, parts: DataFrame | None = None) -> SearchResult:
    """Try each penalty on the keyed hold-out; the lowest hold-out RMSE wins (earliest on ties) and is refitted on all training rows.

    All fits read the compressed parts, so the whole search makes one pass
    over the rows however many candidates it tries.
    """
    own = parts is None
    cached = None
    if own:
        cached, parts = persist_compact(compressed_parts(split))
    try:
        fit_rows = parts.where(F.col("part") == "fit")
        holdout_rows = parts.where(F.col("part") == "holdout")

        def run(reg: float) -> float:
            return weighted_rmse(fit_weighted_logistic(fit_rows, split.features, split.target, reg), holdout_rows, split.target)

        if parallelism > 1:
            with ThreadPoolExecutor(max_workers=min(parallelism, len(grid))) as pool:
                scores = list(pool.map(run, grid))
        else:
            scores = [run(reg) for reg in grid]
        best = pick_best(scores, higher_is_better=False)
        model = fit_weighted_logistic(parts.where(F.col("part") != "test"), split.features, split.target, grid[best])
        return SearchResult(list(grid), scores, best, model)
    finally:
        if cached is not None:
            cached.unpersist()


@dataclass
class ExperimentResult:
    metrics: dict[str, float]
    model: PipelineModel
    search: SearchResult | None = None
    extra: dict = field(default_factory=dict)


def part_sizes(parts: DataFrame) -> tuple[int, int]:
    """Training and test rows that the compressed parts stand for."""
    sizes = {r["part"]: int(r["n"]) for r in parts.groupBy("part").agg(F.sum("weight").alias("n")).collect()}
    return sizes.get("fit", 0) + sizes.get("holdout", 0), sizes.get("test", 0)


def run_logistic(split: Split, parallelism: int = 4) -> ExperimentResult:
    """Tune the penalty, refit, and measure accuracy on the test part, all from one pass over the rows."""
    cached, parts = persist_compact(compressed_parts(split))
    try:
        search = tune_logistic(split, parallelism=parallelism, parts=parts)
        test_rows = parts.where(F.col("part") == "test")
        test_accuracy = weighted_accuracy(search.model, test_rows, split.target)
        n_train, n_test = part_sizes(parts)
    finally:
        cached.unpersist()
    return ExperimentResult(
        {
            "reg_param": float(search.params[search.best]),
            "n_train": n_train,
            "n_test": n_test,
            "test_accuracy": test_accuracy,
            "test_error": 1.0 - test_accuracy,
        },
        search.model,
        search,
    )


def save_model(model: PipelineModel, path: str) -> str:
    model.write().save(path)
    return path


def delivery_logistic_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned logistic regression on raw delivery features: chosen penalty, part sizes, test accuracy and error."""
    result = run_logistic(delivery_split(spark, data_dir))
    save_model(result.model, os.path.join(new_work_dir(spark, "delivery-logistic"), "model"))
    m = result.metrics
    return spark.createDataFrame(
        [(m["reg_param"], m["n_train"], m["n_test"], m["test_accuracy"], m["test_error"])],
        "reg_param double, n_train bigint, n_test bigint, test_accuracy double, test_error double",
    )


def delivery_tune_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE of each logistic penalty on the delivery training rows, and the chosen one."""
    search = tune_logistic(delivery_split(spark, data_dir))
    rows = [(float(p), i, float(m), i == search.best) for i, (p, m) in enumerate(zip(search.params, search.metrics))]
    return spark.createDataFrame(rows, "reg_param double, grid_order int, holdout_rmse double, is_best boolean")


def delivery_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the L2 logistic regression (penalty 0.01) fitted to the delivery training rows."""
    split = delivery_split(spark, data_dir)
    features, intercept, coefficients = models.linear_terms(fit_raw_logistic(split.train, split.features, split.target, 0.01))
    rows = [("intercept", intercept)] + list(zip(features, coefficients))
    return spark.createDataFrame(rows, "term string, coefficient double")


def indicator_slots(train: DataFrame, categorical: list[str]) -> dict[str, Column]:
    """A 0/1 column for each value that a coded column takes in ``train``; a value not seen there sets none.

    Slots follow the vocabulary's order: falling count of rows (``weight``), ties by ascending text.
    """
    slots = {}
    for c in categorical:
        counts = train.groupBy(F.col(c).cast("string").alias("value")).agg(F.sum("weight").alias("n"))
        for i, row in enumerate(counts.orderBy(F.desc("n"), "value").collect()):
            slots[f"{c}_{i}"] = (F.col(c).cast("string") == F.lit(row["value"])).cast("double")
    return slots


def delivery_logistic_onehot_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression with the four coded columns one-hot encoded on training values; fixed penalty."""
    split = delivery_split(spark, data_dir)
    cached, parts = persist_compact(compressed_parts(split))
    try:
        slots = indicator_slots(parts.where(F.col("part") != "test"), S.DELIVERY_CODED)
        numeric = [c for c in split.features if c not in S.DELIVERY_CODED]
        encoded = parts.select("part", "weight", split.target, *numeric, *[s.alias(name) for name, s in slots.items()])
        model = fit_weighted_logistic(encoded.where(F.col("part") != "test"), [*numeric, *slots], split.target, ONEHOT_REG_PARAM)
        a = weighted_accuracy(model, encoded.where(F.col("part") == "test"), split.target)
        n_train, n_test = part_sizes(parts)
    finally:
        cached.unpersist()
    return spark.createDataFrame([(n_train, n_test, a, 1.0 - a)], "n_train bigint, n_test bigint, test_accuracy double, test_error double")


# ---------------------------------------------------------------- perceptron


def mlp_pipeline(features: list[str], target: str, step_size: float, layers: list[int] | None = None, normalize: bool = True, categorical: list[str] | None = None) -> Pipeline:
    """Index the label by frequency, assemble (and L1-normalise) the features, and train a perceptron."""
    label_indexer = StringIndexer(inputCol=target, outputCol="label_index", stringOrderType="frequencyDesc")
    numeric = [c for c in features if c not in (categorical or [])]
    stages = [label_indexer, *encoding.feature_stages(numeric, categorical or [], one_hot_categories=False, output="raw_features")]
    feature_col = "raw_features"
    if normalize:
        stages.append(Normalizer(inputCol="raw_features", outputCol="features", p=1.0))
        feature_col = "features"
    mlp = models.perceptron(
        layers or [len(features), *MLP_LAYERS],
        step_size,
        features=feature_col,
        label="label_index",
        seed=MLP_SEED,
        block_size=MLP_BLOCK_SIZE,
        max_iter=MLP_MAX_ITER,
        solver="l-bfgs",
    )
    return Pipeline(stages=[*stages, mlp])


def holdout_auc(model: PipelineModel, rows: DataFrame) -> float:
    """ROC AUC of the class-1 probability over weighted rows, against the same indexed label the model was trained on."""
    scored = model.transform(rows).select(models.probability_of("probability", 1).alias("score"), "label_index", "weight")
    return metrics.roc_auc_value(scored, "score", "label_index", "weight")


def tune_mlp(
    split: Split,
    normalize: bool = True,
    categorical: list[str] | None = None,
    grid=MLP_STEP_GRID,
    parallelism: int = 3,
    parts: DataFrame | None = None,
) -> SearchResult:
    """Try each step size on the keyed hold-out; the highest hold-out AUC wins (earliest on ties) and is refitted.

    Fits and hold-out scores read the compressed parts (made with ``MLP_HOLDOUT``), as in the logistic search.
    """
    cached = None
    if parts is None:
        cached, parts = persist_compact(compressed_parts(split, MLP_HOLDOUT))

    def stages(step: float) -> list:
        return mlp_pipeline(split.features, split.target, step, None, normalize, categorical).getStages()

    def prepared(rows: DataFrame):
        return prepared_rows(stages(grid[0])[:-1], rows, "label_index", "features" if normalize else "raw_features", "weight")

    try:
        holdout_rows = parts.where(F.col("part") == "holdout")
        with prepared(parts.where(F.col("part") == "fit")) as fit, ThreadPoolExecutor(max_workers=min(parallelism, len(grid))) as pool:
            scores = list(pool.map(lambda step: holdout_auc(fit(stages(step)[-1]), holdout_rows), grid))
        best = pick_best(scores, higher_is_better=True)
        with prepared(parts.where(F.col("part") != "test")) as fit:
            model = fit(stages(grid[best])[-1])
        return SearchResult(list(grid), scores, best, model)
    finally:
        if cached is not None:
            cached.unpersist()


def label_confusion(model: PipelineModel, rows: DataFrame, target: str) -> DataFrame:
    """Confusion counts of weighted test rows with both classes written as the original label values."""
    labels = model.stages[0].labels
    scored = model.transform(rows)
    named = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels).transform(scored)
    return metrics.confusion_counts(named, F.col(target).cast("string"), F.col("predicted_label"), "weight")


def run_mlp(split: Split, parallelism: int = 3) -> ExperimentResult:
    """Tune the step size, refit, and count the test part's predictions, all from one pass over the rows."""
    cached, parts = persist_compact(compressed_parts(split, MLP_HOLDOUT))
    try:
        search = tune_mlp(split, parallelism=parallelism, parts=parts)
        rows = label_confusion(search.model, parts.where(F.col("part") == "test"), split.target).collect()
    finally:
        cached.unpersist()
    n = sum(r["n"] for r in rows)
    right = sum(r["n"] for r in rows if r["label"] == r["prediction"])
    return ExperimentResult(
        {"step_size": float(search.params[search.best]), "test_accuracy": right / n if n else float("nan"), "n_test": n},
        search.model,
        search,
        {"confusion": rows},
    )


def delivery_mlp_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the tuned perceptron on the delivery test part, labels as the original values."""
    split = delivery_split(spark, data_dir)
    result = run_mlp(split)
    save_model(result.model, os.path.join(new_work_dir(spark, "delivery-perceptron"), "model"))
    return spark.createDataFrame(result.extra["confusion"], "label string, prediction string, n bigint")


def delivery_tune_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out ROC AUC of each perceptron step size on the delivery training rows, and the chosen one."""
    search = tune_mlp(delivery_split(spark, data_dir))
    rows = [(float(p), i, float(m), i == search.best) for i, (p, m) in enumerate(zip(search.params, search.metrics))]
    return spark.createDataFrame(rows, "step_size double, grid_order int, holdout_auc double, is_best boolean")


def delivery_mlp_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 47 weights of the 5-4-3-2 perceptron trained on L1-normalised delivery training rows."""
    split = delivery_split(spark, data_dir)
    model = models.fit_on_prepared(mlp_pipeline(split.features, split.target, MLP_STEP_GRID[0]), spread(split.train), ["features", "label_index"])
    return models.weights_table(spark, model.stages[-1])


# ---------------------------------------------------------------- both experiments


def run_delivery_experiments(
    spark: SparkSession,
    table: DataFrame,
    features: list[str],
    target: str,
    key: str,
    out_dir: str,
) -> DataFrame:
    """Run both experiments on one cleaning and one split; write the report and save both models.

    Columns are validated before anything is fitted. The report has one row
    per (experiment, metric).
    """
    split = prepare(table, features, target, key)
    logistic = run_logistic(split)
    perceptron = run_mlp(split)
    save_model(logistic.model, os.path.join(out_dir, "logistic_model"))
    save_model(perceptron.model, os.path.join(out_dir, "perceptron_model"))
    rows = [
        ("logistic", "test_error", logistic.metrics["test_error"]),
        ("logistic", "test_accuracy", logistic.metrics["test_accuracy"]),
        ("logistic", "reg_param", logistic.metrics["reg_param"]),
        ("perceptron", "test_accuracy", perceptron.metrics["test_accuracy"]),
        ("perceptron", "step_size", perceptron.metrics["step_size"]),
    ]
    report = spark.createDataFrame(rows, "experiment string, metric string, value double")
    report.write.mode("errorifexists").parquet(os.path.join(out_dir, "report"))
    return spark.read.parquet(os.path.join(out_dir, "report"))


def delivery_experiments_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both delivery experiments from one call, reported as (experiment, metric, value)."""
    table = read_table(spark, data_dir, "deliveries")
    out = new_work_dir(spark, "delivery-experiments")
    return run_delivery_experiments(spark, table, S.DELIVERY_FEATURES, S.DELIVERY_TARGET, S.DELIVERY_KEY, out)

