"""Exact and near duplicates against brute force, on small tables with odd rows. All texts are made up."""

from __future__ import annotations

import random

import duckdb
import numpy as np

from tabula.llm.exact_dedup import EXACT_DUPLICATES_SQL, exact_duplicates
from tabula.llm.simhash import near_duplicates, near_links, one_of_each_group, simhash

ODD = [(1, "Same Text"), (2, "same text"), (3, None), (4, ""), (5, "É"), (6, "é"), (7, "same text"), (7, "same text"), (8, "x " * 50_000), (None, "É")]
SCHEMA = "doc_id long, text string"


def test_exact_duplicates_equal_the_sql(spark):
    rows = [(i, random.Random(i % 40).choice("abAB") * (i % 7)) for i in range(400)] + [r for r in ODD if r[0]]
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA), keep="largest").collect()
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", rows)
    assert sorted(map(tuple, got)) == sorted(con.execute(EXACT_DUPLICATES_SQL).fetchall())


def test_common_texts_give_the_same_groups_as_rare_ones(spark):
    rows = spark.createDataFrame([(i, "Copy" if i % 3 else f"text {i % 50}") for i in range(300)], SCHEMA)
    plain = exact_duplicates(rows)
    early = exact_duplicates(rows, common_rows=20)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, early.collect()))


def test_near_links_connect_what_brute_force_connects(spark):
    rng = random.Random(5)
    seeds = [rng.getrandbits(64) for _ in range(30)]
    prints = sorted({s ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for s in seeds for _ in range(12)})

    def components(links):
        parent = {p: p for p in prints}

        def top(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for a, b in links:
            parent[top(a)] = top(b)
        groups = {}
        for p in prints:
            groups.setdefault(top(p), set()).add(p)
        return sorted(map(sorted, groups.values()))

    want = components((a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 3)
    signed = [(int(np.uint64(p).astype(np.int64)),) for p in prints]
    table = spark.createDataFrame(signed, "fp long")
    for most in (1000, 3):  # 3: every larger set is compared in parts
        links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in near_links(table, 3, most).collect()]
        assert components(links) == want


def test_near_duplicates_of_odd_rows(spark):
    found = near_duplicates(spark.createDataFrame(ODD, SCHEMA)).collect()
    assert len(found) == len(ODD)
    by_id = {r.doc_id: r for r in found if r.doc_id}
    assert by_id[2].component_id == by_id[7].component_id == 1
    assert by_id[3].fingerprint == by_id[4].fingerprint == "0" * 16 and by_id[4].component_id == 3
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    assert simhash(b"One two") == simhash(b" one\ttwo\n")


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(*r, "s") for r in ODD], SCHEMA + ", component_id string")
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 5, 6, 8]
