"""Factorization machines fitted over packed blocks of categories and numbers.

``FMClassifier`` makes a gradient as long as the model for every row. With many
category values nearly all of it is zeros, which centred features hide. Here a
category stays the number of its slot, every task adds up the gradient of its
own blocks, and only these sums leave it. Start weights, steps and penalty are
those of the estimator.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows whose scores are worked out together; they then stay in the processor's cache.
ROWS_AT_ONCE = 1024


@dataclass
class Inputs:
    """Category numbers and numeric columns as one vector of centred and scaled features.

    A category number below its column's width sets one slot, any other none.
    Slots come first, in the order of ``categories``, then ``numbers``. ``mean``
    and ``scale`` (what a centred feature is multiplied by) follow that order.
    """

    categories: list[str]
    widths: list[int]
    numbers: list[str]
    mean: np.ndarray
    scale: np.ndarray

    def columns(self) -> list[Column]:
        """The slots that a row sets, one past the last feature where a category sets none, and its numbers."""
        starts = np.cumsum([0, *self.widths]).tolist()
        slots = [F.when(F.col(c) < w, F.col(c) + s).otherwise(len(self.mean)).cast("int") for c, w, s in zip(self.categories, self.widths, starts)]
        return [F.array(*slots).alias("slots"), F.array(*[F.col(c).cast("double") for c in self.numbers]).alias("numbers")]

    def vectors(self, slots: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """The centred and scaled features of some rows, whose ``numbers`` are centred and scaled already."""
        at = len(self.mean) - len(self.numbers)
        x = np.empty((len(slots), len(self.mean) + 1))
        x[:, :at] = (-self.mean * self.scale)[:at]
        x[:, at:-1] = numbers
        x[np.arange(len(slots))[:, None], slots] = np.append((1 - self.mean) * self.scale, 0)[slots]
        return x[:, :-1]

    def arrays(self, slots: pd.Series, numbers: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """Both ``columns`` as matrices, the numbers centred and scaled."""
        own = slice(len(self.mean) - len(self.numbers), None)
        return np.stack(slots.to_numpy()), (np.stack(numbers.to_numpy()) - self.mean[own]) * self.scale[own]


def scores(weights: np.ndarray, x: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's score without the intercept, and the sums of its features times each factor.

    ``weights`` has a row per feature: its linear weight, then its factors; ``squares`` is ``x`` squared.
    """
    total = x @ weights
    sums = total[:, 1:]
    return total[:, 0] + ((sums**2).sum(axis=1) - squares @ (weights[:, 1:] ** 2).sum(axis=1)) / 2, sums


def gradient(weights: np.ndarray, intercept: float, x: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Summed gradient of the log loss by ``weights`` and by the intercept."""
    squares = x * x
    score, sums = scores(weights, x, squares)
    # The logistic function by way of tanh, which can't overflow.
    off = (1 + np.tanh((score + intercept) / 2)) / 2 - labels
    slope = x.T @ np.column_stack([off, off[:, None] * sums])
    slope[:, 1:] -= weights[:, 1:] * (off @ squares)[:, None]
    return slope, float(off.sum())


@dataclass
class FactorizationModel:
    """Fitted feature stages and the machine's weights, applied like a ``PipelineModel``."""

    features: PipelineModel
    inputs: Inputs
    weights: np.ndarray
    intercept: float

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the outputs of the feature stages and a prediction of 0.0 or 1.0."""
        weights, intercept, inputs = self.weights, self.intercept, self.inputs

        @F.pandas_udf("double")
        def predicted(slots: pd.Series, numbers: pd.Series) -> pd.Series:
            if not len(slots):
                return pd.Series([], dtype=float)
            x = inputs.vectors(*inputs.arrays(slots, numbers))
            score, _ = scores(weights, x, x * x)
            return pd.Series((score + intercept > 0).astype(float))

        return self.features.transform(rows).withColumn("prediction", predicted(*inputs.columns()))


@contextmanager
def packed_rows(features: PipelineModel, inputs: Inputs, train: DataFrame, label: str):
    """Hold the prepared rows as blocks on the executors, and give a function that fits a machine to them, any number of times."""
    small = np.min_scalar_type(len(inputs.mean))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                slots, numbers = inputs.arrays(batch["slots"], batch["numbers"])
                parts = {"slots": slots.astype(small), "numbers": numbers.astype(np.float32), "labels": batch["label"].to_numpy(np.float32)}
                yield pd.DataFrame({name: [part.tobytes()] for name, part in parts.items()})

    rows = features.transform(train).select(*inputs.columns(), F.col(label).alias("label"))
    blocks = rows.mapInPandas(pack, "slots binary, numbers binary, labels binary").rdd.map(tuple).persist(StorageLevel.MEMORY_AND_DISK)

    def sums(weights: np.ndarray, intercept: float) -> Callable[[Iterator], Iterator]:
        def add(packed: Iterator[tuple[bytes, bytes, bytes]]) -> Iterator[tuple[int, np.ndarray, float]]:
            n, slope, shift = 0, np.zeros(weights.shape), 0.0
            for slots, numbers, labels in packed:
                labels = np.frombuffer(labels, np.float32)
                slots = np.frombuffer(slots, small).reshape(len(labels), -1)
                numbers = np.frombuffer(numbers, np.float32).reshape(len(labels), -1)
                for at in range(0, len(labels), ROWS_AT_ONCE):
                    part = slice(at, at + ROWS_AT_ONCE)
                    more, off = gradient(weights, intercept, inputs.vectors(slots[part], numbers[part]), labels[part])
                    slope += more
                    shift += off
                n += len(labels)
            yield n, slope, shift

        return add

    def fit(machine: FMClassifier) -> FactorizationModel:
        example = train.sparkSession.createDataFrame([(0.0, Vectors.sparse(len(inputs.mean), [], []))], ["label", "features"])
        start = machine.copy({machine.maxIter: 0, machine.labelCol: "label", machine.featuresCol: "features"}).fit(example)
        weights = np.column_stack([start.linear.toArray(), start.factors.toArray()])
        x = np.append(weights.ravel(), start.intercept)
        # Adam with decoupled weight decay, as the estimator steps.
        mean, square = np.zeros(len(x)), np.zeros(len(x))
        for step in range(1, machine.getMaxIter() + 1):
            found = blocks.mapPartitions(sums(x[:-1].reshape(weights.shape), float(x[-1]))).collect()
            n = sum(f[0] for f in found)
            if not n:
                raise ValueError("no rows to fit a factorization machine to")
            slope = np.append(sum(f[1] for f in found).ravel(), sum(f[2] for f in found)) / n
            mean = 0.9 * mean + 0.1 * slope
            square = 0.999 * square + 0.001 * slope**2
            move = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
            x = x - machine.getStepSize() * move - machine.getRegParam() * x
        return FactorizationModel(features, inputs, x[:-1].reshape(weights.shape), float(x[-1]))

    try:
        yield fit
    finally:
        blocks.unpersist()
