"""Factorization machines over packed rows against MLlib's own fit."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.sql import functions as F

from tabula.operators import encoding
from tabula.operators.factorization import Inputs, packed_rows


def test_packed_rows_give_the_weights_of_the_estimator(spark):
    # Made-up rows: the label depends on both columns together.
    i = F.col("id")
    rows = spark.range(600).select(
        F.element_at(F.array(*map(F.lit, "abc")), (i * 7 % 3 + 1).cast("int")).alias("kind"), (i * 11 % 13).cast("double").alias("size")
    )
    rows = rows.withColumn("label", ((F.col("kind") == "a") == (F.col("size") > 6)).cast("double")).repartition(3)
    features = Pipeline(stages=encoding.feature_stages(["size"], ["kind"], one_hot_categories=True, output="raw")).fit(rows)
    # The assembler puts numbers first; slots come first here.
    ordered = encoding.assembler(["kind_vec", "size"], "ordered").transform(features.transform(rows))
    scaler = StandardScaler(inputCol="ordered", outputCol="features", withMean=True).fit(ordered)
    machine = FMClassifier(factorSize=2, regParam=1e-3, maxIter=40, stepSize=0.05, seed=3)
    expected = machine.fit(scaler.transform(ordered).drop("raw"))

    inputs = Inputs(["kind_idx"], [3], ["size"], scaler.mean.toArray(), 1 / scaler.std.toArray())
    with packed_rows(features, inputs, rows, "label") as fit:
        model = fit(machine)
    assert np.allclose(model.weights[:, 0], expected.linear.toArray(), atol=1e-5)
    assert np.allclose(model.weights[:, 1:], expected.factors.toArray(), atol=1e-5)
    by_estimator = expected.transform(scaler.transform(ordered)).groupBy("label", "prediction").count().collect()
    assert set(model.transform(rows).groupBy("label", "prediction").count().collect()) == set(by_estimator)
    # A value not seen before sets no slot.
    assert model.transform(spark.createDataFrame([("new", 1.0)], "kind string, size double")).first().prediction in (0.0, 1.0)
