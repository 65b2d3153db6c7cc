"""Helpers shared by the corpus operators: normalised text, written tables, row numbers, samples."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabula.session import new_work_dir

#: Rows that one task numbers.
ROWS_PER_TASK = 20_000


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character untouched; null stays null.

    Text without multi-byte characters takes the much faster built-in ``lower``.
    """
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then start from files every executor can reach, so a lost
    executor costs a reread and not the work before it.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_rows(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    out: str,
    rows_per_task: int = ROWS_PER_TASK,
    ranges: Column | None = None,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: gapless numbers from 0 within each value of ``keys``, null being a value.

    No task sees a whole key. Rows are spread over buckets by a hash of the
    ``order`` columns; a bucket's first number comes from the counts of the
    buckets before it, the rest from a window inside the bucket. Rows equal in
    every ``order`` column are numbered in any order.

    The numbers follow ``order`` over a whole key only with ``ranges``: a whole
    number that never falls along ``order`` and has about ``rows_per_task`` rows
    per value, which then is the bucket. ``facts`` has one row for each value of
    ``keys``; its other columns are added to the rows of that value.
    """
    bucket = f"{out}__bucket"
    if ranges is None:
        buckets = max(1, -(-df.count() // rows_per_task))
        ranges = F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int")
    spread = df.withColumn(bucket, ranges)
    names = [f"{out}__key{i}" for i in range(len(keys))]
    sizes = spread.groupBy(*[F.col(k).alias(n) for k, n in zip(keys, names)], F.col(bucket).alias(f"{bucket}_at")).count()
    before = Window.partitionBy(*names).orderBy(f"{bucket}_at").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select(
        *names, f"{bucket}_at", F.coalesce(F.sum("count").over(before), F.lit(0)).alias(f"{out}__first")
    )
    if facts is not None:
        # Joined to the counts, since a join with the rows would bring all rows of a key together.
        told = facts.withColumnsRenamed({k: f"{out}__of{i}" for i, k in enumerate(keys)})
        match = [F.col(n).eqNullSafe(F.col(f"{out}__of{i}")) for i, n in enumerate(names)]
        first = first.join(told, match).drop(*[f"{out}__of{i}" for i in range(len(keys))])
    same = F.col(bucket) == F.col(f"{bucket}_at")
    for k, n in zip(keys, names):
        same = same & F.col(k).eqNullSafe(F.col(n))
    inside = Window.partitionBy(*keys, bucket).orderBy(*order)
    return (
        spread.join(first, same)
        .withColumn(out, F.col(f"{out}__first") + F.row_number().over(inside) - 1)
        .drop(bucket, f"{bucket}_at", f"{out}__first", *names)
    )


def bounded_sample(df: DataFrame, rows: int, key: str, by: str | None = None) -> DataFrame:
    """About ``rows`` rows of ``df`` chosen by a hash of ``key``; all of them if there are fewer.

    With ``by``, about ``rows`` of each of its values, so rare classes are kept whole.
    """
    chance = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) / F.lit(float(1 << 30))
    if by is None:
        return df.where(chance * df.count() < rows)
    sizes = {r[0]: r[1] for r in df.groupBy(by).count().collect()}
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, rows / n)]) if sizes else None
    return df.where(chance < share[F.col(by)]) if sizes else df


def in_fold(key: str, folds: int, fold: int) -> Column:
    """True where crc32 of ``key`` as text leaves the remainder ``fold``; a null key is in no fold."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, rows: int, id_col: str, text_col: str, learn: Column
) -> DataFrame:
    """(id, text, label) of about ``rows`` labelled documents among those where ``learn`` holds.

    Rows without an id or label are left out; an id labelled twice counts as labelled with the larger value.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull() & learn)
    known = known.groupBy(F.col(id_col).alias("id")).agg(F.max(label).cast("double").alias("label"))
    # ``rows`` bounds what is broadcast.
    chosen = F.broadcast(bounded_sample(known, rows, "id").withColumnRenamed("id", "known_id"))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.join(chosen, F.col("id") == F.col("known_id")).drop("known_id")
