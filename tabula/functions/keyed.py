"""Repeatable, partition-independent assignment of rows to parts by a hash of their key.

``randomSplit`` draws each row at random within its partition, so the parts it
gives change with the partitioning. Hashing the key instead gives every row of
one key the same part on any cluster, in any engine that has MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_TO_32 = 4294967296.0


def keyed_uniform(key: Column | str, seed: int) -> Column:
    """A number in [0, 1) from the key: the first 8 hex digits of md5('<seed>:<key>') over 2^32."""
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint").cast("double") / F.lit(_TWO_TO_32)


def keyed_part(key: Column | str, seed: int, weights: list[float], names: list[str]) -> Column:
    """The name of the part a key falls in, for parts of the given relative weights."""
    if len(weights) != len(names) or not weights:
        raise ValueError("need one name per weight")
    total = float(sum(weights))
    u = keyed_uniform(key, seed)
    bound = 0.0
    expr = None
    for weight, name in zip(weights[:-1], names[:-1]):
        bound += weight / total
        expr = F.when(u < F.lit(bound), F.lit(name)) if expr is None else expr.when(u < F.lit(bound), F.lit(name))
    last = F.lit(names[-1])
    return last if expr is None else expr.otherwise(last)
