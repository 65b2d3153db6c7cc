"""Toxicity by a factorization machine over hashed terms and the pairs they form."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from heapq import nsmallest
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.classification import FMClassifier
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabula.llm.support import labelled_sample, materialize

WORD = re.compile(r"[^\W\d_]+")
HASH_SPACE = 1 << 20
#: Lengths of the word beginnings that are terms beside the whole word, so that inflected insults count too.
STEMS = range(4, 9)
#: Words remembered by each Python worker.
MOST_CACHED = 400_000


def hashed_terms(word: str) -> list[int]:
    """Even numbers for a word and its beginnings; the odd number above each stands for "in two words or more"."""
    terms = [word[:n] + "-" for n in STEMS if n < len(word)] + [word]
    return [crc32(t.encode()) % HASH_SPACE * 2 for t in terms]


class TermFinder:
    """Finds the terms of a text, all of them or those of a fitted model."""

    def __init__(self, wanted: set[int] | None = None) -> None:
        self.wanted = None if wanted is None else {t & ~1 for t in wanted}
        self.seen: dict[str, tuple[int, ...]] = {}

    def __call__(self, text: str) -> list[int]:
        counts: Counter[int] = Counter()
        for word in set(WORD.findall(text.lower())):
            terms = self.seen.get(word)
            if terms is None:
                if len(self.seen) >= MOST_CACHED:
                    self.seen.clear()
                terms = tuple(t for t in hashed_terms(word) if self.wanted is None or t in self.wanted)
                self.seen[word] = terms
            if terms:
                counts.update(terms)
        return [*counts, *(t + 1 for t, n in counts.items() if n > 1)]


def text_sketch(text: str) -> int:
    """A hash of the four smallest hashes of five words in a row: mostly equal for copies with small changes.

    One shared passage does not make two texts equal, since the smallest hashes come from all over a text.
    """
    words = text.lower().split()
    runs = {crc32(" ".join(words[i : i + 5]).encode()) for i in range(max(1, len(words) - 4))}
    return crc32(repr(nsmallest(4, runs)).encode())


class ToxicityModel(NamedTuple):
    """A fitted factorization machine: a weight and a factor vector for each selected term."""

    terms: dict[int, int]
    intercept: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, found: list[int]) -> float:
        """Probability that a text with these terms is toxic."""
        at = [self.terms[t] for t in found if t in self.terms]
        v = self.factors[at]
        pairs = 0.5 * float((v.sum(axis=0) ** 2).sum() - (v * v).sum())
        return 1.0 / (1.0 + np.exp(-np.clip(self.intercept + float(self.weights[at].sum()) + pairs, -30, 30)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learn: Column,
    label: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = 12_000,
    least_score: float = 5.0,
    least_documents: int = 6,
    factors: int = 4,
) -> ToxicityModel:
    """Fit on about ``sample_rows`` labelled documents where ``learn`` (a condition on ``labels``) holds.

    Copies count once. The terms are all whose share among toxic texts differs
    from that among others by ``least_score`` standard errors, among terms in at
    least ``least_documents`` texts. At five, chance alone selects none of the
    hundreds of thousands of terms; the sample bounds their number. Without labels of both kinds every
    text scores the share of toxic labels, or 0 without labels.
    """

    @F.pandas_udf("terms array<int>, sketch long")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        find = TermFinder()
        for texts in batches:
            yield pd.DataFrame({"terms": [find(t) for t in texts], "sketch": [text_sketch(t) for t in texts]})

    sample = labelled_sample(docs, labels, label, sample_rows, id_col, text_col, learn)
    sample = sample.select("label", features("text").alias("f")).groupBy("f.sketch").agg(
        F.max_by("f.terms", "label").alias("terms"), F.max("label").alias("label")
    )
    sample = materialize(sample, "toxicity-sample")
    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < toxic < n:
        base = float(np.clip(toxic / n if n else 0.0, 1e-9, 1 - 1e-9))
        return ToxicityModel({}, float(np.log(base / (1 - base))), np.zeros(0), np.zeros((0, factors)))

    among_toxic, among_rest = F.col("t") / toxic, (F.col("n") - F.col("t")) / (n - toxic)
    share = (F.col("n") + 1) / (n + 2)
    error = F.sqrt(share * (1 - share) * (1 / toxic + 1 / (n - toxic)))
    chosen = (
        sample.select("label", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n"), F.sum("label").alias("t"))
        .where((F.col("n") >= least_documents) & (F.abs(among_toxic - among_rest) >= least_score * error))
        .orderBy("term")
        .collect()
    )
    terms = {r.term: i for i, r in enumerate(chosen)}

    @F.udf(VectorUDT())
    def vector(found):
        return Vectors.sparse(max(len(terms), 1), {terms[t]: 1.0 for t in found if t in terms})

    rows = sample.select("label", vector("terms").alias("features")).persist()
    machine = FMClassifier(factorSize=factors, maxIter=150, stepSize=0.05, regParam=1e-3, initStd=0.01, seed=7).fit(rows)
    rows.unpersist()
    return ToxicityModel(terms, machine.intercept, machine.linear.toArray(), machine.factors.toArray())


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability of toxicity of a text column; null counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = TermFinder(set(model.terms))
        for texts in batches:
            yield pd.Series([model.score(find(t)) for t in texts], dtype="float64")

    return score(F.coalesce(text, F.lit("")))
