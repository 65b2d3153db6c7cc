"""Model fits against an independent solver, fixed-weight scoring against MLlib, and experiment laws."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tabula import schemas as S
from tabula.operators import encoding
from tabula.operators.models import mlp_forward
from tabula.plans import delivery, experiments
from tests.conftest import data_dir


def newton_logistic(x: np.ndarray, y: np.ndarray, reg: float) -> np.ndarray:
    """Minimise mean log loss + reg/2 * sum((sd_j * b_j)^2) by Newton's method; returns [intercept, b...]."""
    n, d = x.shape
    sd = x.std(axis=0, ddof=1)
    design = np.hstack([np.ones((n, 1)), x])
    penalty = np.concatenate([[0.0], reg * sd**2])
    beta = np.zeros(d + 1)
    for _ in range(100):
        p = 1.0 / (1.0 + np.exp(-design @ beta))
        grad = design.T @ (p - y) / n + penalty * beta
        hess = (design * (p * (1 - p))[:, None]).T @ design / n + np.diag(penalty)
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return beta


def test_logistic_fit_reaches_the_unique_optimum(spark):
    directory = data_dir("sf0.001")
    got = {r.term: r.coefficient for r in experiments.delivery_logistic_fit(spark, directory).collect()}
    split = experiments.delivery_split(spark, directory)
    train = split.train.toPandas()
    beta = newton_logistic(train[S.DELIVERY_FEATURES].to_numpy(float), train[S.DELIVERY_TARGET].to_numpy(float), 0.01)
    expected = dict(zip(["intercept", *S.DELIVERY_FEATURES], beta))
    for term, value in expected.items():
        assert math.isclose(got[term], value, rel_tol=1e-5, abs_tol=1e-6), (term, got[term], value)


def test_fixed_weight_forward_pass_matches_mllib(spark):
    directory = data_dir("sf0.001")
    rows = delivery.complete_deliveries(spark, directory).withColumn("label", F.col(S.DELIVERY_TARGET).cast("double"))
    weights = delivery.fixed_mlp_weights(delivery.MLP_LAYERS)
    assembled = VectorAssembler(inputCols=S.DELIVERY_FEATURES, outputCol="raw").transform(rows)
    normalized = Normalizer(inputCol="raw", outputCol="features", p=1.0).transform(assembled)
    mlp = MultilayerPerceptronClassifier(layers=delivery.MLP_LAYERS, initialWeights=Vectors.dense(weights), maxIter=0, seed=1)
    model = mlp.fit(normalized)
    assert np.allclose(model.weights.toArray(), weights)
    theirs = {
        (r.record_id, r.recorded_at): r.p1
        for r in model.transform(normalized).select("record_id", "recorded_at", vector_to_array("probability")[1].alias("p1")).collect()
    }
    ours = delivery.mlp_forward_fixed(spark, directory).collect()
    assert len(ours) == rows.count()
    for r in ours:
        assert math.isclose(r.p1, theirs[(r.record_id, r.recorded_at)], rel_tol=1e-9)
        assert math.isclose(r.p0 + r.p1, 1.0)


def test_mlp_forward_shapes(spark):
    df = spark.createDataFrame([(0.5, 0.5)], "a double, b double")
    out = mlp_forward(df, [F.col("a"), F.col("b")], [2, 2], [0.0] * 6, []).first()
    assert out.p0 == out.p1 == 0.5


def test_logistic_experiment_laws(spark):
    directory = data_dir("sf0.01")
    row = experiments.delivery_logistic_experiment(spark, directory).first()
    complete = delivery.complete_deliveries(spark, directory).count()
    assert row.n_train + row.n_test == complete
    assert row.test_accuracy >= 0.72
    assert math.isclose(row.test_error, 1 - row.test_accuracy)
    assert row.reg_param in experiments.LOGISTIC_GRID


def test_onehot_experiment_floor(spark):
    row = experiments.delivery_logistic_onehot_experiment(spark, data_dir("sf0.01")).first()
    assert row.test_accuracy >= 0.84


def test_tuning_tables_have_one_best(spark):
    directory = data_dir("sf0.001")
    table = experiments.delivery_tune_logistic(spark, directory).orderBy("grid_order").collect()
    assert [r.reg_param for r in table] == experiments.LOGISTIC_GRID
    assert sum(r.is_best for r in table) == 1
    best = min(r.holdout_rmse for r in table)
    first_best = next(r for r in table if r.holdout_rmse == best)
    assert first_best.is_best and all(0 <= r.holdout_rmse <= 1 for r in table)


def test_mlp_experiment_laws(spark):
    directory = data_dir("sf0.01")
    rows = experiments.delivery_mlp_experiment(spark, directory).collect()
    split = experiments.delivery_split(spark, directory)
    n = sum(r.n for r in rows)
    assert n == split.test.count()
    assert sum(r.n for r in rows if r.label == r.prediction) / n >= 0.65


def test_vocabularies_come_from_training_rows(spark):
    directory = data_dir("sf0.001")
    split = experiments.delivery_split(spark, directory)
    model = encoding.indexer(S.DELIVERY_CODED, "keep").fit(split.train)
    train_values = {c: {str(r[0]) for r in split.train.select(c).distinct().collect()} for c in S.DELIVERY_CODED}
    for c, labels in zip(S.DELIVERY_CODED, model.labelsArray):
        assert set(labels) == train_values[c]


def test_unknown_columns_fail_before_any_fit(spark):
    from tabula.plans.experiments import run_delivery_experiments
    from tabula.plans.press import encode_runs

    table = spark.read.parquet(f"{data_dir('sf0.001')}/deliveries.parquet")
    try:
        run_delivery_experiments(spark, table, ["age", "no_such_column"], S.DELIVERY_TARGET, S.DELIVERY_KEY, "/nonexistent")
    except ValueError as err:
        assert "no_such_column" in str(err)
    else:
        raise AssertionError("expected a ValueError")
    runs = spark.read.parquet(f"{data_dir('sf0.001')}/press_runs.parquet")
    try:
        encode_runs(runs, [*S.PRESS_FEATURES[:-1], "_38"], S.PRESS_TARGET, S.PRESS_KEY)
    except ValueError as err:
        assert "_38" in str(err)
    else:
        raise AssertionError("expected a ValueError")


def test_run_encoding_takes_any_number_of_categories(spark):
    from pyspark.sql import functions as F
    from tabula.plans.press import encode_runs

    n = 120_000
    rows = spark.range(n).select(F.col("id").alias("run_id"), F.col("id").cast("string").alias("code"), F.lit("band").alias("label"))
    found = encode_runs(rows, ["code"], "label", "run_id")
    assert found.agg(F.count("*"), F.countDistinct("category_index"), F.min("n_categories")).first() == (n, n, n)


def test_constant_feature_encodes_with_zero_width(spark):
    from tabula.plans.press import encode_runs

    # Made-up runs: one constant feature and one with two values.
    df = spark.createDataFrame([(1, "KEY", "a", "band"), (2, "KEY", "b", "noband"), (3, "KEY", "a", "band")], "run_id bigint, ink string, grade string, band_type string")
    rows = {(r.run_id, r.feature): r for r in encode_runs(df, ["ink", "grade"], "band_type", "run_id").collect()}
    assert rows[(1, "ink")].n_categories == 1 and rows[(1, "ink")].category_index == 0
    assert rows[(2, "grade")].category_index == 1 and rows[(2, "grade")].label_index == 1


def test_command_line_runs_both_experiments(spark, tmp_path, capsys):
    from tabula import cli

    out = str(tmp_path / "run")
    code = cli.main([
        "experiments",
        "--input", f"{data_dir('sf0.001')}/deliveries.parquet",
        "--features", ",".join(S.DELIVERY_FEATURES),
        "--target", S.DELIVERY_TARGET,
        "--key", S.DELIVERY_KEY,
        "--out", out,
    ])
    assert code == 0
    printed = capsys.readouterr().out.strip().splitlines()
    metrics_seen = {tuple(line.split("\t")[:2]) for line in printed}
    assert ("logistic", "test_error") in metrics_seen and ("perceptron", "test_accuracy") in metrics_seen
    report = {(r.experiment, r.metric): r.value for r in spark.read.parquet(f"{out}/report").collect()}
    assert math.isclose(report[("logistic", "test_error")], 1 - report[("logistic", "test_accuracy")])


def test_both_experiments_follow_the_given_split_and_features(spark):
    from tabula.plans import experiments
    from tabula.session import read_table

    table = read_table(spark, data_dir("sf0.001"), "deliveries")
    features = ["age", "delivery_number", "delivery_time", "blood_pressure"]
    split = experiments.prepare(table, features, "caesarean", "record_id", seed=99, weights=(0.5, 0.5))
    perceptron = experiments.run_mlp(split)
    assert experiments.run_logistic(split).metrics["n_test"] == perceptron.metrics["n_test"] == split.test.count()
    assert perceptron.model.stages[-1].getLayers()[0] == len(features)


def test_tuned_perceptron_beats_its_floor(spark):
    from tabula.plans import experiments

    result = experiments.run_mlp(experiments.delivery_split(spark, data_dir("sf0.01")))
    assert len(result.search.metrics) == 3 and all(m > 0.65 for m in result.search.metrics)
    assert result.metrics["test_accuracy"] >= 0.65


def test_fitted_perceptron_weights_give_its_probabilities(spark):
    directory = data_dir("sf0.001")
    split = experiments.delivery_split(spark, directory)
    rows = experiments.delivery_mlp_fit(spark, directory).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(47))
    pipeline = experiments.mlp_pipeline(split.features, split.target, experiments.MLP_STEP_GRID[0])
    from tabula.operators.models import fit_on_prepared
    from tabula.session import spread

    scored = fit_on_prepared(pipeline, spread(split.train), ["features", "label_index"]).transform(split.test.distinct())
    inputs = [vector_to_array("features")[i] for i in range(5)]
    scored = scored.withColumn("theirs", vector_to_array("probability")[1])
    ours = mlp_forward(scored, inputs, [5, 4, 3, 2], [r.weight for r in rows], ["theirs"]).collect()
    assert ours and all(math.isclose(r.p1, r.theirs, rel_tol=1e-6) for r in ours)
