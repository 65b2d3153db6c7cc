"""A curated delivery table holding the newest version of each record, maintained by merging batches.

Merging is "union the batch with the current table, keep the newest row per
key". That operation is associative, commutative and idempotent, so batches
may arrive in any order and replaying one changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula import schemas as S
from tabula.operators.dedupe import latest_per_key
from tabula.session import new_work_dir, read_table

#: Rows that one bucket of the delivery table is meant to hold.
ROWS_PER_BUCKET = 2_000_000
#: Rows that one task merges, about; their keys are held in memory.
ROWS_PER_TASK = 500_000


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The table that :func:`merge_latest` keeps at ``path``, with its bucket as last column; None before the first merge."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merge_latest(batch: DataFrame, path: str, key: str, version: str, buckets: int = 64) -> None:
    """Merge ``batch`` into the Parquet table at ``path``, which keeps the row with the greatest ``version`` of each ``key``.

    The table is partitioned by a hash of the key, and Spark replaces only the
    partitions that the batch touches, once all of their new rows are written.
    A merge that fails can be run again, like any other. ``buckets`` must stay
    the same for a table; another number raises an error. One writer at a time
    may merge.
    """
    bucket, part = f"bucket_of_{buckets}", f"part_of_{buckets}"
    rows = batch.withColumn(bucket, F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    # One pass over the batch tells both which buckets it touches and how many rows it has.
    touched = dict(rows.groupBy(bucket).count().collect())
    n_rows = sum(touched.values())
    stored = read_latest(batch.sparkSession, path)
    if stored is not None:
        stored = stored.where(F.col(bucket).isin(list(touched)))
        n_rows += stored.count()
        rows = rows.unionByName(stored)
    # Large buckets are merged by several tasks, each with its own keys, so that no task grows with the table.
    parts = max(1, -(-n_rows // (buckets * ROWS_PER_TASK)))
    rows = rows.withColumn(part, F.col(bucket) * parts + F.pmod(F.xxhash64(F.lit("part"), key), F.lit(parts)).cast("int"))
    rows = latest_per_key(rows.repartitionById(buckets * parts, F.col(part)), [bucket, part, key], version).drop(part)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(bucket).parquet(path)


def delivery_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of each delivery record, built by merging yearly batches of recorded_at, then replaying one."""
    table = read_table(spark, data_dir, "deliveries")
    n_rows, first, last = table.agg(F.count("*"), F.min(F.year("recorded_at")), F.max(F.year("recorded_at"))).first()
    buckets = max(8, -(-n_rows // ROWS_PER_BUCKET))
    path = new_work_dir(spark, "delivery-latest")
    years = range(first, last + 1) if first else []

    def recorded_in(year: int) -> DataFrame:
        # Compared as times, so that the scan skips files of other years.
        start, end = (F.lit(f"{y}-01-01").cast(table.schema["recorded_at"].dataType) for y in (year, year + 1))
        return table.where((F.col("recorded_at") >= start) & (F.col("recorded_at") < end))

    # Replaying the first batch must leave the table as it is.
    for year in [*years, *years[:1]]:
        merge_latest(recorded_in(year), path, S.DELIVERY_KEY, "recorded_at", buckets)
    result = read_latest(spark, path)
    return result.select(*table.columns) if result is not None else spark.createDataFrame([], table.schema)
