"""Mixing, sharding and benchmark windows against their laws. All rows are made up."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from tabula.llm.decontamination import benchmark_overlap, scan_for_items, without_benchmark_text
from tabula.llm.mixing import frame_quotas, mix_sources, schedule_frame
from tabula.llm.sharding import choose_cuts, shard_assignments, smallest_capacity, with_mixed_shards, with_shards


def test_every_source_stays_within_one_block_of_its_share():
    rng = random.Random(1)
    for _ in range(30):
        weights = {s: rng.random() + 0.01 for s in range(rng.randint(1, 9))}
        quotas = frame_quotas(weights, 100)
        assert sum(quotas.values()) == 100
        placed = Counter()
        for slot, source in enumerate(schedule_frame(quotas), 1):
            placed[source] += 1
            assert all(abs(placed[s] - slot * q / 100) < 1 for s, q in quotas.items())


def test_mixture_keeps_every_row_and_the_weights(spark):
    rows = [(i, "big" if i % 2 else None if i % 4 else "small", "x") for i in range(2000)] + [(7, "big", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, slot string")
    mixed = mix_sources(docs, {"big": 0.5, "small": 0.25, None: 0.25}, block_rows=4, frame=64).collect()
    assert Counter(r.doc_id for r in mixed) == Counter(r[0] for r in rows)
    assert len({r.position for r in mixed}) == len(rows)
    start = Counter(r.source for r in sorted(mixed, key=lambda r: r.position)[:400])
    assert abs(start["big"] - 200) <= 4 and abs(start["small"] - 100) <= 4
    assert mix_sources(docs.limit(0)).count() == 0


def stretch_errors(mixed, weights, rows):
    """For each source, how far it gets from its share of any of the first ``rows`` places."""
    total, placed, worst = sum(weights.values()), Counter(), Counter()
    for n, r in enumerate(sorted(mixed, key=lambda r: r.position)[:rows], 1):
        placed[r.source] += 1
        for s, w in weights.items():
            worst[s] = max(worst[s], abs(placed[s] - n * w / total))
    return worst


def test_mixture_lifts_each_of_many_small_sources(spark):
    sizes = {"big": 3600, "middle": 900, None: 400} | {f"small {i}": 25 if i % 2 else 16 for i in range(120)}
    rows = [(s,) for s, n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, source string")
    mixed = mix_sources(docs, block_rows=4, frame=512, most_sources=16).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(len(rows)))
    assert len({r.position for r in mixed}) == len(rows) and len({r.lane for r in mixed}) <= 16
    # No source runs out before a stretch of this length ends.
    worst = stretch_errors(mixed, {s: n**0.5 for s, n in sizes.items()}, 2400)
    assert max(worst.values()) < 4 + 2400 / 512


def test_weights_of_small_sources_count(spark):
    sizes = {f"large {i}": 90 for i in range(30)} | {"small": 60, "tiny": 20}
    rows = [(s,) for s, n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, source string")
    weights = {"small": 0.6, "tiny": 0.2, "large 3": 0.2}
    mixed = mix_sources(docs, weights, block_rows=4, frame=256, most_sources=8).collect()
    assert Counter(r.doc_id for r in mixed) == Counter(range(len(rows)))
    assert max(stretch_errors(mixed, weights, 90).values()) <= 5


def test_capacity_and_cuts_are_optimal():
    rng = random.Random(2)
    for _ in range(200):
        sizes = [rng.randint(1, 20) for _ in range(rng.randint(1, 9))]
        shards = rng.randint(1, 4)

        def largest(cuts):
            edges = [0, *cuts, len(sizes)]
            return max(sum(sizes[a:b]) for a, b in zip(edges, edges[1:]))

        best = min(largest(c) for k in range(shards) for c in combinations(range(1, len(sizes)), min(k, len(sizes) - 1)))
        assert smallest_capacity(sizes, shards) == best == largest(choose_cuts(sizes, shards))


def test_shards_hold_equal_texts_and_number_their_rows(spark):
    rows = [(i, "copy" * 20 if i % 3 == 0 else None if i % 50 == 1 else f"text {i}" * (i % 9)) for i in range(1500)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, shard int")
    found = shard_assignments(docs, 8).collect()
    assert len(found) == len(rows)
    slots, shards, size = {}, {}, Counter()
    text = dict(rows)
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
        shards.setdefault(text[r.doc_id] or "", set()).add(r.shard)
        size[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())
    others = sorted(size.values())[:-1]
    assert len(size) == 8 and others[-1] - others[0] < 0.2 * others[-1]
    assert with_shards(docs.limit(0), 8).count() == 0


def test_benchmark_windows(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    bench = spark.createDataFrame([(1, item), (2, "Short item"), (3, None), (4, "...")], "item_id int, text string")
    docs = spark.createDataFrame(
        [(1, f"So: {item.upper()}!"), (2, "one two three four five six seven eight nine"), (3, None), (4, "a short, item here"), (5, "")],
        "doc_id long, text string",
    )
    found = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in benchmark_overlap(docs, bench).collect()}
    assert found == {1: (13, 12, 1, True), 2: (9, 0, 0, False), 3: (0, 0, 0, False), 4: (4, 2, 1, True), 5: (0, 0, 0, False)}
    assert sorted(r.doc_id for r in without_benchmark_text(docs, bench).collect()) == [2, 3, 5]
    whole = scan_for_items(docs, bench).select("doc_id", "overlap.*")
    in_blocks = scan_for_items(docs, bench, block_bytes=30).select("doc_id", "overlap.*")
    assert sorted(map(str, whole.collect())) == sorted(map(str, in_blocks.collect()))
    assert benchmark_overlap(docs, bench.limit(0)).where("contaminated").count() == 0


def test_columns_named_like_those_of_the_mixture_pass_unchanged(spark):
    names = ["block", "blocks", "slots", "quota", "lane", "position", "weight", "rows"]
    rows = [(i, f"text {i}", "ab"[i % 2], *(f"{n}{i}" for n in names)) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    mixed = mix_sources(docs, prefix="mix_")
    assert sorted(map(tuple, mixed.select(*docs.columns).collect())) == rows
    assert sorted(r.mix_position for r in mixed.collect())[0] == 0
    assert sorted(map(tuple, with_mixed_shards(docs, 3).select(*docs.columns).collect())) == rows
