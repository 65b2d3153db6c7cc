"""Collapsing copies and keeping the newest version of each record.

Both are single aggregations with map-side partial aggregation, so a key or a
group of copies holding a large share of the rows is reduced inside each task
before the shuffle and never gathered whole in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collapse_copies(df: DataFrame, columns: list[str], key: str, count_name: str = "n_copies") -> DataFrame:
    """One row per group of rows equal in ``columns`` (nulls equal): the smallest key and the group size."""
    return df.groupBy(*columns).agg(F.min(key).alias(key), F.count(F.lit(1)).alias(count_name)).select(key, count_name, *columns)


def latest_per_key(df: DataFrame, keys: str | list[str], version: str) -> DataFrame:
    """For each key, the row with the greatest ``version``; rows tied on (keys, version) must be copies.

    Each column has an aggregate of its own: numbers and times then fit a hash
    aggregation, where one aggregate over whole rows would have to sort them.
    """
    keys = [keys] if isinstance(keys, str) else keys
    newest = [(F.max(c) if c == version else F.max_by(c, version)).alias(c) for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*newest).select(*df.columns)
