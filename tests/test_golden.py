"""Small made-up cases with known results for cleaning, encoding, normalisation and metrics."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tabula.operators import cleaning, encoding, metrics


def test_drop_missing_removes_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    assert [r.x for r in cleaning.drop_missing(df).collect()] == [1.0]


def test_vocabulary_by_frequency_then_text(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "v string")
    got = {r.value: r.category_index for r in encoding.frequency_vocabulary(df, ["v"]).collect()}
    assert got == {"c": 0, "a": 1, "b": 2}


def test_vocabulary_ties_sort_as_text(spark):
    df = spark.createDataFrame([(2,), (10,), (9,)], "v int")
    got = {r.value: r.category_index for r in encoding.frequency_vocabulary(df, ["v"]).collect()}
    assert got == {"10": 0, "2": 1, "9": 2}
    # The stock indexer agrees.
    model = encoding.indexer(["v"]).fit(df)
    assert model.labelsArray[0] == ["10", "2", "9"]


def _one_hot(spark, fit_rows, apply_rows, handle_invalid):
    fit_df = spark.createDataFrame([(v,) for v in fit_rows], "v string")
    apply_df = spark.createDataFrame([(v,) for v in apply_rows], "v string")
    model = Pipeline(stages=[encoding.indexer(["v"], handle_invalid), encoding.one_hot(["v"])]).fit(fit_df)
    return [r.a for r in model.transform(apply_df).select(vector_to_array("v_vec").alias("a")).collect()]


def test_one_hot_drops_last_category(spark):
    got = _one_hot(spark, ["b", "a", "c", "c"], ["c", "a", "b"], "error")
    assert got == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]


def test_one_hot_keep_maps_unseen_and_null_to_zeros(spark):
    got = _one_hot(spark, ["b", "a", "c", "c"], ["a", "b", "z", None], "keep")
    assert got == [[0.0, 1.0, 0.0], [0.0, 0.0, 1.0], [0.0, 0.0, 0.0], [0.0, 0.0, 0.0]]


def test_one_hot_single_category(spark):
    with pytest.raises(Exception):
        _one_hot(spark, ["k", "k"], ["k"], "error")
    assert _one_hot(spark, ["k", "k"], ["k"], "keep") == [[1.0]]


def test_normalize_l1(spark):
    df = spark.createDataFrame([([-1.0, 3.0],), ([0.0, 0.0],)], "x array<double>")
    got = [r.y for r in df.select(encoding.normalize_l1_array(F.col("x")).alias("y")).collect()]
    assert got == [[-0.25, 0.75], [0.0, 0.0]]


PAIRS = [(0, 0), (1, 0), (1, 0), (1, 1), (2, 1)]


def test_accuracy_and_confusion_keep_predicted_only_class(spark):
    df = spark.createDataFrame(PAIRS, "prediction int, label int")
    acc = metrics.accuracy(df).first()
    assert acc.n == 5 and acc.n_correct == 2 and math.isclose(acc.accuracy, 0.4)
    cells = {(r.label, r.prediction): r.n for r in metrics.confusion_counts(df).collect()}
    assert cells == {(0, 0): 1, (0, 1): 2, (1, 1): 1, (1, 2): 1}
    assert sum(cells.values()) == 5
    assert sum(n for (lab, pred), n in cells.items() if lab == pred) / 5 == acc.accuracy


def test_test_error_is_one_minus_accuracy(spark):
    df = spark.createDataFrame(PAIRS, "prediction int, label int")
    row = metrics.test_error(df).first()
    assert row.n_test == 5 and math.isclose(row.test_error, 1 - row.accuracy)
