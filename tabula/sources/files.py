"""Reading delimited files with Spark's own CSV reader.

For files on storage whose layout is trusted enough for a permissive read:
header names or positional names (_c0, _c1, ...), inferred types or a given
schema, short lines padded with nulls and long ones truncated, blank lines
skipped. An optional missing marker (such as '?') is read as null, which the
default leaves as ordinary text. For exports that need a quarantine of bad
lines, load them as lines instead (``tabula.sources.lines`` and
``tabula.sources.delimited``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_delimited(
    spark: SparkSession,
    path: str,
    header: bool,
    schema: StructType | str | None = None,
    missing_marker: str | None = None,
    sep: str = ",",
) -> DataFrame:
    """Read CSV files permissively; types are inferred unless a schema is given (which skips the inference pass)."""
    reader = spark.read.option("header", str(header).lower()).option("sep", sep).option("mode", "PERMISSIVE")
    if missing_marker is not None:
        reader = reader.option("nullValue", missing_marker)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)
