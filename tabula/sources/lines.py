"""Reading text files as (file_name, line_no, line) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``, numbered from 1 within each file.

    Each file is read whole by one task, which is what numbering its lines
    needs; export files are bounded in size, and files spread over tasks. A
    final newline ends the last line rather than starting an empty one.
    """
    whole = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("file_name"), "value")
    body = F.regexp_replace(F.col("value"), "\\n$", "")
    return (
        whole.where(F.length("value") > 0)
        .select("file_name", F.posexplode(F.split(body, "\\n", -1)).alias("pos", "line"))
        .select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
    )
