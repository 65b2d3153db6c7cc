"""Exact duplicates by sorting content: equal texts end up next to each other and are compared in full."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabula.llm.support import ascii_lower

#: Characters of each text that the splitters compare.
SPLITTER_CHARS = 32

#: What :func:`exact_duplicates` returns for ``documents`` with keep="largest", as SQL.
EXACT_DUPLICATES_SQL = """
WITH texts AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS norm
  FROM documents
)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, sha256(norm) AS text_sha256
FROM texts WINDOW g AS (PARTITION BY norm)
"""


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    common_rows: int = 1000,
    common_share: float = 1 / 1024,
) -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept and text_sha256.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. Of equal texts the row with the smallest id is kept, or the largest
    with ``keep="largest"``. Rows without an id count towards their group but
    are kept only if no row of the group has one; a repeated id is kept in
    every row that carries it. Other columns are ignored.

    Splitters sampled by Spark range-partition the normalised texts by their
    beginning and hash, an external sort places equal ones next to each other,
    and a window compares neighbours in full. Texts with so many copies that one task could not hold
    them (over ``common_rows`` rows and ``common_share`` of the table) skip the
    sort: their copies are combined within each input partition first. There
    are at most 1/``common_share`` such texts, and since each fills its share of
    the table, together they are no longer than that many average texts.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    text = F.coalesce(F.col(text_col), F.lit(""))
    # lower() maps texts that are equal after A-Z lower-casing to equal texts, and is cheaper.
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(F.lower(text)).alias("h"))

    sizes = rows.groupBy("h").count()
    total = docs.count()
    common = [r.h for r in sizes.where(F.col("count") > max(common_rows, total * common_share)).select("h").collect()]

    normal = ascii_lower(F.col("text")).alias("norm")
    rare_rows = rows.where(~F.col("h").isin(common)) if common else rows
    # Splitters hold the beginning of a text and its hash, so they stay short and split texts that begin alike.
    equal = Window.partitionBy("start", "h", "norm")
    found = (
        rare_rows.select("id", "h", normal)
        .withColumn("start", F.substring("norm", 1, SPLITTER_CHARS))
        .repartitionByRange("start", "h")
        .select("id", best("id").over(equal).alias("keep_id"), F.count("*").over(equal).alias("group_size"), "norm")
    )
    if common:
        copies = rows.where(F.col("h").isin(common)).select("id", normal)
        groups = copies.groupBy("norm").agg(best("id").alias("keep_id"), F.count("*").alias("group_size"))
        found = found.unionByName(copies.join(F.broadcast(groups), "norm"))
    return found.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.sha2(F.col("norm").cast("binary"), 256).alias("text_sha256"),
    )
