"""Keyed split invariants: disjoint, complete, repeatable across partitionings, one part per key."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from tabula.functions.keyed import keyed_uniform
from tabula.operators.split import keyed_split, with_keyed_part


def _frame(spark):
    # Made-up keys with repeats, to check that copies share a part.
    rows = [(k % 700, i) for i, k in enumerate(range(0, 3000, 1))]
    return spark.createDataFrame(rows, "key bigint, row int")


def test_parts_are_disjoint_and_complete(spark):
    df = _frame(spark)
    train, test = keyed_split(df, "key", 12345, (0.7, 0.3))
    a = {r.row for r in train.collect()}
    b = {r.row for r in test.collect()}
    assert not (a & b)
    assert a | b == set(range(3000))
    assert 0.6 < len(a) / 3000 < 0.8


def test_split_ignores_partitioning(spark):
    df = _frame(spark)
    one = {r.row for r in keyed_split(df.coalesce(1), "key", 7, (0.5, 0.5))[0].collect()}
    many = {r.row for r in keyed_split(df.repartition(13), "key", 7, (0.5, 0.5))[0].collect()}
    assert one == many


def test_each_key_in_one_part(spark):
    parted = with_keyed_part(_frame(spark), "key", 12345)
    per_key = parted.groupBy("key").agg(F.countDistinct("part").alias("n")).where("n > 1")
    assert per_key.count() == 0


def test_hash_matches_duckdb(spark):
    keys = [0, 1, 42, 1100000000004, 9223372036854775807]
    df = spark.createDataFrame([(k,) for k in keys], "key bigint")
    got = {r.key: r.u for r in df.select("key", keyed_uniform("key", 12345).alias("u")).collect()}
    con = duckdb.connect()
    for k in keys:
        sql = f"SELECT CAST(CAST(('0x' || substr(md5('12345:' || CAST({k} AS BIGINT)::VARCHAR), 1, 8)) AS BIGINT) AS DOUBLE) / 4294967296.0"
        assert con.execute(sql).fetchall()[0][0] == got[k]


def test_three_way_split(spark):
    df = _frame(spark)
    parts = keyed_split(df, "key", 3, (0.5, 0.3, 0.2))
    sizes = [p.count() for p in parts]
    assert sum(sizes) == 3000
