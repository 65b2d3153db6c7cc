"""Selecting the model's columns and dropping incomplete rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_label(df: DataFrame, columns: list[str], target: str, label: str = "label") -> DataFrame:
    """Keep ``columns`` and the target, renamed ``label``; values are unchanged."""
    missing = [c for c in [*columns, target] if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.select(*[F.col(c) for c in columns], F.col(target).alias(label))


def all_present(columns: list[str]) -> Column:
    """True when none of ``columns`` is null."""
    checks = [F.col(c).isNotNull() for c in columns]
    return reduce(lambda a, b: a & b, checks, F.lit(True))


def any_marker(columns: list[str], marker: str) -> Column:
    """True when any of the text ``columns`` equals ``marker`` exactly."""
    checks = [F.coalesce(F.col(c) == F.lit(marker), F.lit(False)) for c in columns]
    return reduce(lambda a, b: a | b, checks, F.lit(False))


def drop_missing(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null, or a NaN in a floating column, in any column of ``subset`` (all by default).

    The same rows as ``df.na.drop(how="any")``, written as plain IS NOT NULL
    tests so that they reach the Parquet scan as pushed filters.
    """
    cols = subset or df.columns
    floating = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    checks = [F.col(c).isNotNull() & ~F.isnan(F.col(c)) if c in floating else F.col(c).isNotNull() for c in cols]
    return df.where(reduce(lambda a, b: a & b, checks)) if checks else df


def drop_missing_marked(df: DataFrame, marker: str = "?", subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null in any column or a text column equal to ``marker`` exactly."""
    cols = subset or df.columns
    text_cols = [f.name for f in df.schema.fields if f.name in cols and f.dataType.simpleString() == "string"]
    return drop_missing(df, subset).where(~any_marker(text_cols, marker))


def text_columns(df: DataFrame) -> list[str]:
    """Names of the string columns of ``df``, in table order."""
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
