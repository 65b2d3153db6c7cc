"""Models: builders for ``pyspark.ml`` estimators, model read-outs as tables, and fixed-weight scoring.

Training is MLlib's own (L-BFGS or gradient descent over partitions, with
tree aggregation of gradients); what this module adds is the wiring: column
roles, seeds, fitted weights as DataFrames, and scoring expressions that stay
inside generated code.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import ElementwiseProduct, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.operators.perceptron import prepared_rows


def logistic(
    reg_param: float = 0.0,
    features: str = "features",
    label: str = "label",
    max_iter: int = 100,
    tol: float = 1e-6,
    standardization: bool = True,
) -> LogisticRegression:
    """Binary logistic regression with an L2 penalty on standardised coefficients.

    The loss is mean log loss + reg_param / 2 * sum_j (sd_j * b_j)^2, sd_j
    being feature j's sample standard deviation; the intercept is not penalised.
    """
    return LogisticRegression(
        featuresCol=features,
        labelCol=label,
        regParam=reg_param,
        elasticNetParam=0.0,
        maxIter=max_iter,
        tol=tol,
        standardization=standardization,
        family="binomial",
    )


def perceptron(
    layers: list[int],
    step_size: float = 0.03,
    features: str = "features",
    label: str = "label",
    seed: int = 1234,
    block_size: int = 128,
    max_iter: int = 100,
    solver: str = "gd",
) -> MultilayerPerceptronClassifier:
    """Sigmoid hidden layers and a softmax output trained on cross-entropy.

    ``stepSize`` only acts under the ``gd`` solver; under ``l-bfgs`` every step
    size gives the same weights.
    """
    return MultilayerPerceptronClassifier(
        featuresCol=features,
        labelCol=label,
        layers=layers,
        blockSize=block_size,
        seed=seed,
        maxIter=max_iter,
        stepSize=step_size,
        solver=solver,
    )


def forest(
    features: str = "features",
    label: str = "label",
    num_trees: int = 50,
    max_depth: int = 8,
    max_bins: int = 32,
    seed: int = 1234,
) -> RandomForestClassifier:
    """A random forest; nominal features (from indexers) are split as categories.

    Statistics of a node take one slot for each category, so many-valued
    features need more than the default 256 MB to grow all trees of a level in one pass.
    """
    return RandomForestClassifier(
        featuresCol=features,
        labelCol=label,
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        maxMemoryInMB=1024,
        seed=seed,
    )


def coefficients_table(spark: SparkSession, model: LogisticRegressionModel, names: list[str]) -> DataFrame:
    """The fitted intercept and coefficients as rows (term, coefficient)."""
    coefs = model.coefficients.toArray().tolist()
    if len(coefs) != len(names):
        raise ValueError(f"model has {len(coefs)} coefficients for {len(names)} names")
    rows = [("intercept", float(model.intercept))] + [(n, float(c)) for n, c in zip(names, coefs)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def weights_table(spark: SparkSession, model: MultilayerPerceptronClassificationModel) -> DataFrame:
    """The perceptron's weights as rows, in MLlib's order, with the layer and role of each."""
    layers = list(model.getLayers())
    weights = model.weights.toArray().tolist()
    rows = []
    offset = 0
    for layer in range(len(layers) - 1):
        n_in, n_out = layers[layer], layers[layer + 1]
        for j in range(n_in):
            for o in range(n_out):
                i = offset + j * n_out + o
                rows.append((i, layer, "weight", o, j, float(weights[i])))
        offset += n_in * n_out
        for o in range(n_out):
            rows.append((offset + o, layer, "bias", o, None, float(weights[offset + o])))
        offset += n_out
    schema = "position int, layer int, kind string, output int, input int, weight double"
    return spark.createDataFrame(sorted(rows), schema)


def linear_margin(intercept: float, coefficients: list[float], columns: list[Column]) -> Column:
    """intercept + sum_j coefficient_j * column_j, in feature order; null when any input is null."""
    margin = F.lit(float(intercept))
    for w, c in zip(coefficients, columns):
        margin = margin + F.lit(float(w)) * c.cast("double")
    return margin


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def mlp_forward(df: DataFrame, inputs: list[Column], layers: list[int], weights: list[float], keep: list[str]) -> DataFrame:
    """Forward pass of a perceptron with known weights, as column expressions.

    Weights follow MLlib's layout: for each layer the out x in matrix in
    column-major order (element (o, j) at offset + j*out + o), then the out
    biases. Hidden layers apply a sigmoid, the output a softmax; the class
    probabilities come out as p0, p1, ... Each layer is its own projection,
    so no layer's expressions are copied into the next.
    """
    expected = sum(layers[i] * layers[i + 1] + layers[i + 1] for i in range(len(layers) - 1))
    if len(weights) != expected or len(inputs) != layers[0]:
        raise ValueError(f"layers {layers} need {expected} weights and {layers[0]} inputs")
    current = df.select(*keep, *[c.cast("double").alias(f"h0_{j}") for j, c in enumerate(inputs)])
    offset = 0
    last = len(layers) - 2
    for layer in range(len(layers) - 1):
        n_in, n_out = layers[layer], layers[layer + 1]
        h = [F.col(f"h{layer}_{j}") for j in range(n_in)]
        z = []
        for o in range(n_out):
            total = F.lit(float(weights[offset + n_in * n_out + o]))
            for j in range(n_in):
                total = total + F.lit(float(weights[offset + j * n_out + o])) * h[j]
            z.append(total)
        offset += n_in * n_out + n_out
        if layer < last:
            current = current.select(*keep, *[sigmoid(zo).alias(f"h{layer + 1}_{o}") for o, zo in enumerate(z)])
        else:
            current = current.select(*keep, *[zo.alias(f"z_{o}") for o, zo in enumerate(z)])
    zs = [F.col(f"z_{o}") for o in range(layers[-1])]
    top = F.greatest(*zs) if len(zs) > 1 else zs[0]
    current = current.select(*keep, *zs, top.alias("z_max"))
    exps = [F.exp(F.col(f"z_{o}") - F.col("z_max")) for o in range(layers[-1])]
    current = current.select(*keep, *[e.alias(f"e_{o}") for o, e in enumerate(exps)])
    denom = sum((F.col(f"e_{o}") for o in range(layers[-1])), F.lit(0.0))
    return current.select(*keep, *[(F.col(f"e_{o}") / denom).alias(f"p{o}") for o in range(layers[-1])])


def probability_of(probability: str, index: int) -> Column:
    """One class's probability out of a probability vector column."""
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(probability)[index]



def compress_rows(rows: DataFrame, columns: list[str], weight: str = "weight") -> DataFrame:
    """One row per distinct combination of ``columns`` with its row count as a double weight.

    Coded features and a 0/1 label take few distinct combinations, so a fit
    over the compressed rows touches thousands of rows per iteration however
    large the table is; the grouping itself is one pass with map-side combining.
    """
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).cast("double").alias(weight))


def weighted_sample_sd(compressed: DataFrame, columns: list[str], weight: str = "weight") -> list[float]:
    """Sample standard deviation of each column over the rows that ``compressed`` stands for."""
    means = compressed.agg(F.sum(weight).alias("_w"), *[(F.sum(F.col(c) * F.col(weight)) / F.sum(weight)).alias(c) for c in columns]).first()
    total = float(means["_w"] or 0.0)
    if total <= 1.0:
        return [0.0] * len(columns)
    squares = compressed.agg(*[F.sum(F.col(weight) * (F.col(c) - F.lit(float(means[c]))) ** 2).alias(c) for c in columns]).first()
    return [math.sqrt(float(squares[c]) / (total - 1.0)) for c in columns]


def scaled_logistic_pipeline(
    features: list[str],
    label: str,
    reg_param: float,
    scales: list[float],
    weight: str = "weight",
    max_iter: int = 100,
    tol: float = 1e-6,
) -> Pipeline:
    """Logistic regression over features divided by their sample standard deviations, with row weights.

    With the features pre-scaled and standardisation off, the penalty
    reg_param/2 * sum_j b'_j^2 on the scaled coefficients equals
    reg_param/2 * sum_j (sd_j * b_j)^2 on the original ones, with sd_j the
    plain sample deviation over the rows the weights count.
    """
    inverse = [1.0 / s if s > 0 else 1.0 for s in scales]
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="raw_features"),
            ElementwiseProduct(scalingVec=Vectors.dense(inverse), inputCol="raw_features", outputCol="features"),
            LogisticRegression(
                featuresCol="features",
                labelCol=label,
                weightCol=weight,
                regParam=reg_param,
                elasticNetParam=0.0,
                standardization=False,
                maxIter=max_iter,
                tol=tol,
                family="binomial",
            ),
        ]
    )


def linear_terms(model: PipelineModel) -> tuple[list[str], float, list[float]]:
    """Input columns, intercept and coefficients on the inputs' own scale of an assembler (+ scaling) + logistic pipeline."""
    features: list[str] = []
    scale: list[float] | None = None
    lr = None
    for stage in model.stages:
        if isinstance(stage, VectorAssembler):
            features = list(stage.getInputCols())
        elif isinstance(stage, ElementwiseProduct):
            scale = stage.getScalingVec().toArray().tolist()
        elif isinstance(stage, LogisticRegressionModel):
            lr = stage
    if lr is None or not features:
        raise ValueError("not an assembler + logistic regression pipeline")
    coefficients = lr.coefficients.toArray().tolist()
    if scale is not None:
        coefficients = [c * s for c, s in zip(coefficients, scale)]
    return features, float(lr.intercept), coefficients


def fit_on_prepared(pipeline: Pipeline, train: DataFrame, keep: list[str]) -> PipelineModel:
    """Fit a pipeline whose last stage is an iterative estimator on persisted, already prepared rows.

    The feature stages are fitted and applied once; their output columns
    ``keep`` are persisted, so each solver iteration reads prepared vectors
    instead of re-running the scan, filters and feature stages. The result is
    one ``PipelineModel`` of the fitted feature stages and the fitted model.
    """
    stages = pipeline.getStages()
    if isinstance(stages[-1], MultilayerPerceptronClassifier):
        with prepared_rows(stages[:-1], train, stages[-1].getLabelCol(), stages[-1].getFeaturesCol()) as fit:
            return fit(stages[-1])
    features = Pipeline(stages=stages[:-1]).fit(train)
    prepared = features.transform(train).select(*keep).persist()
    try:
        model = stages[-1].fit(prepared)
    finally:
        prepared.unpersist()
    return PipelineModel(stages=[*features.stages, model])
