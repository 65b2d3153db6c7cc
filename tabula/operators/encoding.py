"""Category vocabularies, one-hot slots, feature vectors and their normalisation.

Vocabularies number each column's values by falling frequency, ties broken by
ascending text, which is how ``StringIndexer(stringOrderType="frequencyDesc")``
orders them. The report form here is a DataFrame (feature, value, n,
category_index) computed by one unpivot and one aggregation over all columns at
once, for any number of values. The model form is the fitted
``StringIndexerModel``, whose vocabulary travels to the driver and into every
task.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabula.operators.profiling import long_form


def frequency_vocabulary(df: DataFrame, columns: list[str], feature: str = "feature", value: str = "value", index: str = "category_index") -> DataFrame:
    """Number each column's non-null values, as text, from 0 by falling count, ties by ascending text.

    One row per (feature, value): feature, value, n, category_index. The
    window runs over the aggregated pairs only, one partition per feature.
    """
    counts = (
        long_form(df, columns, name=feature, value=value)
        .where(F.col(value).isNotNull())
        .groupBy(feature, value)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy(feature).orderBy(F.col("n").desc(), F.col(value).asc())
    return counts.withColumn(index, (F.row_number().over(w) - 1).cast("int"))


def index_columns(columns: list[str], suffix: str = "_idx") -> list[str]:
    return [f"{c}{suffix}" for c in columns]


def vector_columns(columns: list[str], suffix: str = "_vec") -> list[str]:
    return [f"{c}{suffix}" for c in columns]


def indexer(columns: list[str], handle_invalid: str = "error", suffix: str = "_idx") -> StringIndexer:
    """One multi-column indexer: a single pass fits every vocabulary."""
    return StringIndexer(
        inputCols=columns,
        outputCols=index_columns(columns, suffix),
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    )


def one_hot(columns: list[str], drop_last: bool = True, suffix: str = "_idx") -> OneHotEncoder:
    """Indicator vectors for indexed columns.

    With the indexer's ``handleInvalid="keep"`` and ``drop_last`` the encoder has
    one slot per training value and unseen values set none.
    """
    return OneHotEncoder(inputCols=index_columns(columns, suffix), outputCols=vector_columns(columns), dropLast=drop_last)


def assembler(columns: list[str], output: str = "features", handle_invalid: str = "error") -> VectorAssembler:
    return VectorAssembler(inputCols=columns, outputCol=output, handleInvalid=handle_invalid)


def feature_stages(numeric: list[str], categorical: list[str], one_hot_categories: bool, unseen: str = "keep", output: str = "features") -> list:
    """Stages that turn numeric and categorical columns into one feature vector.

    With ``one_hot_categories`` the categories enter as indicator slots (one
    per training value, none for an unseen value); without it they enter as
    their category numbers, an unseen value getting the number k.
    """
    stages: list = []
    inputs = list(numeric)
    if categorical:
        stages.append(indexer(categorical, handle_invalid=unseen))
        if one_hot_categories:
            stages.append(one_hot(categorical))
            inputs += vector_columns(categorical)
        else:
            inputs += index_columns(categorical)
    stages.append(assembler(inputs, output))
    return stages


def counted_indexers(stages: list, rows: DataFrame, weight: str) -> list:
    """``stages`` with each indexer fitted to ``rows``, every one of which stands for ``weight`` equal ones."""

    def values(column: str) -> list[str]:
        counts = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("value")).agg(F.sum(weight).alias("n"))
        return [r["value"] for r in counts.orderBy(F.desc("n"), "value").collect()]

    def fitted(indexer: StringIndexer) -> StringIndexerModel:
        invalid = indexer.getHandleInvalid()
        if indexer.isSet("inputCol"):
            return StringIndexerModel.from_labels(values(indexer.getInputCol()), indexer.getInputCol(), indexer.getOutputCol(), invalid)
        return StringIndexerModel.from_arrays_of_labels([values(c) for c in indexer.getInputCols()], indexer.getInputCols(), indexer.getOutputCols(), invalid)

    return [fitted(s) if isinstance(s, StringIndexer) else s for s in stages]


def fit_transform(stages: list, train: DataFrame, apply_to: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit ``stages`` in order on ``train`` and apply the fitted pipeline to ``apply_to``."""
    model = Pipeline(stages=stages).fit(train)
    return model, model.transform(apply_to)


def vector_long(df: DataFrame, vector: str, keep: list[str], position: str = "position", value: str = "value") -> DataFrame:
    """One row per (row, vector position) with the value as a double."""
    return df.select(*keep, F.posexplode(vector_to_array(vector)).alias(position, value)).withColumn(position, F.col(position).cast("int"))


def assemble_array(columns: list[str]) -> Column:
    """The columns as one array of doubles, in order."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def normalize_l1_array(values: Column) -> Column:
    """Each element over the sum of absolute values; a zero vector stays zero."""
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + F.abs(x))
    return F.transform(values, lambda x: F.when(total == 0, x).otherwise(x / total))


def hot_slot(index: str, width: int) -> Column:
    """The slot that a category number sets in a one-hot vector of ``width`` slots, null when it sets none."""
    return F.when(F.col(index) < width, F.col(index).cast("int"))
