"""Tokens, repeated stretches and repaired conversations against plain versions. All texts are made up."""

from __future__ import annotations

import hashlib
import random
from itertools import product

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tabula.llm.byte_pairs import BytePairs, read_ranks, stand_ins, token_bytes, token_ids, token_round_trip, unpack_text
from tabula.llm.corpus import repetition_report
from tabula.llm.dialogue import KINDS, audit_conversations, cheapest_repair, repair_report, repaired_turns
from tabula.llm.word_runs import search_texts, word_runs


@pytest.fixture(scope="module")
def ranks():
    return read_ranks("byte_bpe_50k.tiktoken")


#: The split pattern as published with the vocabulary.
PUBLISHED = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def library(pairs):
    return tiktoken.Encoding("test", pat_str=PUBLISHED, mergeable_ranks=pairs.ids, special_tokens={})


def test_tokens_equal_the_tokenizer_library(ranks):
    pairs, rng = BytePairs(ranks), random.Random(1)
    known = library(pairs)
    newer = [chr(c) for c in list(stand_ins())[:300]]
    alphabets = ["abcd ", "etaoinshrdlu", "a1 .'srvetlmd\n\t", "  \x1c\x85é漢字🙂", "".join(newer) + "a1 "]
    texts = ["".join(rng.choices(rng.choice(alphabets), k=rng.randint(0, 40))) for _ in range(4000)]
    texts += ["a" * 50_000, "abcabd" * 5_000, " " * 3_000, "<|endoftext|>"]
    for text in texts:
        packed = pairs.pack_text(text)
        assert np.frombuffer(packed, "<u4").tolist() == known.encode_ordinary(text), text[:80]
        assert unpack_text(packed, pairs.tokens) == text.encode()


def test_small_vocabulary_with_a_token_no_merge_reaches():
    import base64

    tokens = [bytes([i]) for i in range(256)] + [b"ab", b"bc", b"abc", b"xyz", b"aa", b"aaa"]
    pairs = BytePairs(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
    known = library(pairs)
    for text in ("".join(p) for n in range(1, 6) for p in product("abc", repeat=n)):
        assert pairs.encode(text.encode()) == known.encode_ordinary(text), text
    assert len(pairs.encode(b"xyz")) == 1 and len(pairs.encode(b"xyzx")) == 4


def test_token_columns_take_odd_rows(spark, ranks):
    rows = spark.createDataFrame([(None,), ("",), ("word " * 60_000,)], "text string")
    found = rows.select("text", token_ids(F.col("text"), ranks).alias("ids")).select("text", "ids", token_bytes(F.col("ids"), ranks).alias("back"))
    assert [(r.text or "").encode() for r in found.collect()] == [bytes(r.back) for r in found.collect()]
    both = rows.select(token_round_trip(F.col("text"), ranks).alias("both")).select("both.*").collect()
    assert [tuple(r) for r in both] == [(r.ids, r.back) for r in found.collect()]
    assert rows.limit(0).select(token_ids(F.col("text"), ranks)).count() == 0


def plain_runs(words, least_length, least_periods):
    found = {}
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least_length, least_periods * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_a_plain_search():
    rng = random.Random(3)
    for _ in range(800):
        texts = []
        for _ in range(rng.randint(1, 4)):
            letters, words = rng.choice("abc abcde a".split()), []
            while len(words) < rng.randint(0, 90):
                block = rng.choices(letters, k=rng.randint(1, 9))
                words += (block * 12)[: rng.randint(1, 60)] if rng.random() < 0.4 else block[:1]
            texts.append(words)
        least = rng.choice([(24, 3), (4, 2), (6, 3), (2, 2)])
        found, kept = search_texts([[w.encode() for w in t] for t in texts], *least)
        for words, runs, rest in zip(texts, found, kept):
            want = plain_runs(words, *least)
            assert [(r["start"], r["length"], r["period"]) for r in runs] == want
            gone = {i for s, n, p in want for i in range(s + p, s + n)}
            assert rest == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_of_odd_texts(spark):
    texts = [None, "", " \n", "one", "la " * 100_000, "x y z " * 9 + "end", "a " * 24 + "b " + "c d " * 30]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.f for r in rows.select("doc_id", word_runs(F.col("text")).alias("f")).collect()}
    assert [len(found[i].runs) for i in range(7)] == [0, 0, 0, 0, 1, 1, 2]
    assert found[4].collapsed == "la" and found[5].collapsed == "x y z end"
    report = {r.doc_id: r for r in repetition_report(rows).collect()}
    assert (report[6].start, report[6].length, report[6].period, report[6].exponent_milli) == (25, 60, 2, 30_000)
    assert report[0].n_runs == 0 and report[0].start is None and report[0].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert repetition_report(rows.limit(0)).count() == 0


def plain_repair(turns):
    """Cheapest cost and first edits over all rows of edits, tried one by one."""
    best = (10**6, "")

    def go(at, roles, cost, edits):
        nonlocal best
        if (cost, edits) > best and cost >= best[0] and not best[1].startswith(edits):
            return
        if at == len(turns) and (roles == "" or roles.removeprefix("s") and roles.removeprefix("s") == "ua" * (len(roles.removeprefix("s")) // 2)):
            best = min(best, (cost, edits))
        if len(roles) > len(turns) + 3 or cost > best[0]:
            return
        due = "a" if roles.endswith("u") else "u"
        go(at, roles + due, cost + 2, edits + "I")
        if at < len(turns):
            initial, must_go, broken = turns[at]
            go(at + 1, roles, cost + 3, edits + "D")
            if not must_go:
                if initial == due or initial == "s" and not roles:
                    go(at + 1, roles + initial, cost + broken, edits + "K")
                go(at + 1, roles + due, cost + 2 + broken, edits + "R")

    go(0, "", 0, "")
    return best


def test_repairs_equal_trying_all_edits():
    rng = random.Random(8)
    for _ in range(400):
        turns = [(rng.choice("ssuuuaaa?"), rng.random() < 0.15, rng.random() < 0.3) for _ in range(rng.randint(0, 6))]
        assert cheapest_repair("".join(KINDS[t] for t in turns)) == plain_repair(turns), turns


def test_long_conversations_are_repaired():
    turns = [("u", False, False), ("a", False, False)] * 20_000
    assert cheapest_repair("".join(KINDS[t] for t in turns)) == (0, "K" * 40_000)


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Hello"),
        (2, 5, "assistant", "Yes."), (3, None, None, None), (None, 1, "user", "No one."), (4, 2, "user", "A?"), (4, 3, "user", "B!"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", F.lit("x"))
    audits = audit_conversations(turns)
    found = {r.conv_id: r for r in audits.collect()}
    assert tuple(found[1])[1:] == (2, 0, 1, 1, 1, 4, "KKDK")
    assert (found[2].audit, found[3].audit, found[3].blank, found[4].audit) == ("IK", "D", 1, "KR")
    kept = [(r.conv_id, r.place, r.role, r.text) for r in repaired_turns(turns, audits).orderBy("conv_id", "place").collect()]
    assert kept[3:] == [(2, 0, "user", ""), (2, 1, "assistant", "Yes."), (4, 0, "user", "A?"), (4, 1, "assistant", "B!")]
    report = {r.conv_id: r for r in repair_report(turns, spark.range(1, 10).withColumnRenamed("id", "conv_id")).collect()}
    assert len(report) == 9 and report[9].audit == "" and report[9].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert report[1].repaired_sha256 == hashlib.sha256(b"system:Be kind.\nuser:Hi.\nassistant:Hello").hexdigest()
    assert repair_report(turns.limit(0), turns.limit(0)).count() == 0
