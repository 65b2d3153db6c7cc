"""Repeatable train/test splits.

With a key the split hashes the key (see ``tabula.functions.keyed``), so every
row of one key lands in the same part whatever the partitioning. It is a
narrow filter: no shuffle and no sort, unlike ``randomSplit``, which sorts each
partition. Tables without a key fall back to ``randomSplit``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabula.functions.keyed import keyed_part, keyed_uniform


def with_keyed_part(
    df: DataFrame,
    key: str,
    seed: int,
    weights: tuple[float, ...] = (0.7, 0.3),
    names: tuple[str, ...] = ("train", "test"),
    u_col: str = "u",
    part_col: str = "part",
) -> DataFrame:
    """Add the key's hash fraction ``u`` and its part name."""
    return df.withColumn(u_col, keyed_uniform(key, seed)).withColumn(part_col, keyed_part(key, seed, list(weights), list(names)))


def keyed_split(
    df: DataFrame,
    key: str | None,
    seed: int,
    weights: tuple[float, ...] = (0.7, 0.3),
) -> list[DataFrame]:
    """Split ``df`` into disjoint parts of the given relative weights.

    With ``key`` each part is a filter on the key's hash; without one, ``randomSplit``.
    """
    if key is None:
        return df.randomSplit(list(weights), seed)
    total = float(sum(weights))
    u = keyed_uniform(key, seed)
    parts = []
    low = 0.0
    for i, weight in enumerate(weights):
        high = low + weight / total
        cond = u >= F.lit(low) if i else F.lit(True)
        if i < len(weights) - 1:
            cond = cond & (u < F.lit(high))
        parts.append(df.where(cond))
        low = high
    return parts
