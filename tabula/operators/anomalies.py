"""Removing anomalous measurements with Tukey fences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tukey_fences(df: DataFrame, columns: list[str], k: float = 1.5, accuracy: int = 10000) -> dict[str, tuple[float, float] | None]:
    """Per column, (Q1 - k*IQR, Q3 + k*IQR) from approximate quartiles, or None without values.

    All quartiles come from one aggregation; only two numbers per column reach
    the driver.
    """
    row = df.agg(*[F.percentile_approx(c, [0.25, 0.75], accuracy).alias(c) for c in columns]).first()
    fences: dict[str, tuple[float, float] | None] = {}
    for c in columns:
        q = row[c]
        if q is None or q[0] is None:
            fences[c] = None
            continue
        q1, q3 = float(q[0]), float(q[1])
        iqr = q3 - q1
        fences[c] = (q1 - k * iqr, q3 + k * iqr)
    return fences


def blank_outside_fences(df: DataFrame, columns: list[str], k: float = 1.5, accuracy: int = 10000) -> DataFrame:
    """Replace values outside each column's Tukey fences with null; other values are unchanged."""
    fences = tukey_fences(df, columns, k, accuracy)
    out = []
    for c in df.columns:
        bounds = fences.get(c)
        if c in columns and bounds is not None:
            low, high = bounds
            out.append(F.when((F.col(c) < F.lit(low)) | (F.col(c) > F.lit(high)), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)
