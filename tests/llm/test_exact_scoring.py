"""Language labels and benchmark windows against plain versions. All texts are made up."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from tabula.llm.decontamination import WindowSet, scan_for_items
from tabula.llm.language import HASH_SPACE, LanguageModel, WordScores, chain_marginals, label_texts


def test_word_probabilities_equal_summing_over_all_labellings():
    rng = np.random.default_rng(2)
    for lengths in ([5], [4, 2, 1, 1], [3, 3]):
        scores, moves = rng.normal(size=(sum(lengths), 3)), rng.normal(size=(3, 3))
        found, steps = chain_marginals(scores, np.array(lengths), moves)
        want, want_steps, start = np.zeros_like(scores), np.zeros_like(moves), 0
        for n in lengths:
            own, own_steps, total = np.zeros((n, 3)), np.zeros((3, 3)), 0.0
            for labels in itertools.product(range(3), repeat=n):
                pairs = list(zip(labels, labels[1:]))
                p = np.exp(sum(scores[start + i, s] for i, s in enumerate(labels)) + sum(moves[a, b] for a, b in pairs))
                total += p
                for i, s in enumerate(labels):
                    own[i, s] += p
                for a, b in pairs:
                    own_steps[a, b] += p
            want[start : start + n] = own / total
            want_steps += own_steps / total
            start += n
        assert np.allclose(found, want) and np.allclose(steps, want_steps)


def test_a_text_is_labelled_alike_alone_and_among_others():
    rng = np.random.default_rng(4)
    model = LanguageModel(["xa", "yo"], rng.normal(size=(HASH_SPACE, 2)).astype(np.float32), np.array([[1.0, -1.0], [-1.0, 1.0]]))
    texts = [" ".join(rng.choice(list("abcdefgh"), rng.integers(1, 300))) for _ in range(60)] + ["½ ²", "① Ⅷ", "", "12"]
    together = label_texts(texts, model, WordScores(model))
    assert together == [label_texts([t], model, WordScores(model))[0] for t in texts]
    assert [lang for lang, _ in together[-4:]] == ["und"] * 4


def plain_scan(text, items, length):
    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    words, hit, found = split(text), set(), set()
    for name, item in items:
        of_item = split(item)
        span = min(length, len(of_item))
        windows = {tuple(of_item[i : i + span]) for i in range(len(of_item) - span + 1)} if span else set()
        for i in range(len(words) - span + 1):
            if span and tuple(words[i : i + span]) in windows:
                hit |= set(range(i, i + span))
                found.add(name)
    return len(words), sorted(hit), sorted(found)


def made_up_texts(rng, n):
    return [None if rng.random() < 0.05 else rng.choice([" ", "-", ", "]).join(rng.choices(["A", "b", "é", "ab", "c1"], k=rng.randint(0, 25))) for _ in range(n)]


def test_windows_are_found_like_in_a_plain_scan():
    rng = random.Random(6)
    for _ in range(150):
        items = [(str(i), t or "") for i, t in enumerate(made_up_texts(rng, 5))]
        windows = WindowSet([(n, t.encode()) for n, t in items], 4)
        for text in made_up_texts(rng, 5):
            assert windows.scan(text.encode() if text else None) == plain_scan(text, items, 4), (text, items)


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_a_benchmark_in_blocks_gives_the_same_hits(spark, block_bytes):
    rng = random.Random(7)
    items, texts = list(enumerate(made_up_texts(rng, 8))), made_up_texts(rng, 30)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r.overlap for r in scan_for_items(docs, benchmark, window=4, block_bytes=block_bytes).collect()}
    for i, text in enumerate(texts):
        assert tuple(found[i]) == plain_scan(text, [(str(n), t) for n, t in items], 4)
