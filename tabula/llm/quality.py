"""Document quality by attention over passages, learned from labels of whole documents."""

from __future__ import annotations

import string
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabula.llm.support import labelled_sample

SYMBOLS = b"*#$%&|@~^=<>{}[]\\/_+"
STOPS = b".,;:"
SHOUTS = b"!?"
DIGITS = string.digits.encode()
PASSAGE_WORDS = 200
LOOKS = 9
#: Numbers that hashed words, and as many that hashed pairs of neighbouring words, are counted in.
TERMS = 64
FEATURES = LOOKS + 2 * TERMS


def passage_features(words: list[str]) -> np.ndarray:
    """What a passage looks like and says.

    First come length, repetition, word length, capitals, symbols, marks and
    digits, then the shares of hashed words and of hashed pairs of neighbours,
    which change with the order of the words.
    """
    n = len(words)
    if not n:
        return np.zeros(FEATURES, dtype=np.float32)
    data = " ".join(words).encode()
    kinds = [(len(data) - len(data.translate(None, chars))) / n for chars in (SYMBOLS, STOPS, SHOUTS, DIGITS)]
    same_as_last = sum(a == b for a, b in zip(words, words[1:])) / n
    looks = np.log1p(n), len(set(words)) / n, same_as_last, len(data) / n / 8, sum(map(str.isupper, words)) / n, *kinds
    # bytes.lower() changes A-Z only.
    hashes = np.fromiter(map(crc32, data.lower().split(b" ")), np.uint64, n)
    pairs = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)
    terms = np.concatenate([hashes % np.uint64(TERMS), pairs % np.uint64(TERMS) + np.uint64(TERMS)]).astype(np.int64)
    return np.concatenate([looks, np.bincount(terms, minlength=2 * TERMS) / n]).astype(np.float32)


def document_passages(text: str) -> list[np.ndarray]:
    """Features of every line of a text, lines over ``PASSAGE_WORDS`` words in parts; one empty passage if there is none."""
    lines = [line.split() for line in text.split("\n")]
    return [
        passage_features(words[i : i + PASSAGE_WORDS]) for words in lines for i in range(0, len(words), PASSAGE_WORDS)
    ] or [passage_features([])]


class QualityModel(NamedTuple):
    """An encoder of passages, gated attention over them, and a logistic output."""

    mean: np.ndarray
    scale: np.ndarray
    encoder: np.ndarray
    tanh_gate: np.ndarray
    sigmoid_gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray


def bag_scores(weights: list[np.ndarray], x: np.ndarray, words: np.ndarray, starts: np.ndarray, y: np.ndarray | None = None):
    """Scores of documents whose passages start at ``starts`` in ``x``; with labels ``y``, the loss gradients instead.

    A passage's attention is its number of words times the exponential of a
    learned gate, so an untrained model weighs all words alike.
    """
    encoder, tanh_gate, sigmoid_gate, attention, output = weights
    counts = np.diff(np.append(starts, len(x)))
    owner = np.repeat(np.arange(len(starts)), counts)
    h = np.tanh(x @ encoder)
    t, s = np.tanh(h @ tanh_gate), 0.5 + 0.5 * np.tanh(h @ sigmoid_gate / 2)
    a = words * np.exp(np.clip((t * s) @ attention, -20, 20))
    a /= np.add.reduceat(a, starts)[owner]
    pooled = np.add.reduceat(a[:, None] * h, starts)
    p = 1 / (1 + np.exp(-np.clip(pooled @ output[:-1] + output[-1], -30, 30)))
    if y is None:
        return p
    g = (p - y) / len(y)
    back = (g[:, None] * output[:-1])[owner]
    gain = (back * h).sum(axis=1)
    e = a * (gain - np.add.reduceat(a * gain, starts)[owner])
    dt = e[:, None] * attention * s * (1 - t * t)
    ds = e[:, None] * attention * t * s * (1 - s)
    dh = (a[:, None] * back + dt @ tanh_gate.T + ds @ sigmoid_gate.T) * (1 - h * h)
    return [x.T @ dh, h.T @ dt, h.T @ ds, (t * s).T @ e, np.append(pooled.T @ g, g.sum())]


def _inputs(bags: list[np.ndarray], mean=None, scale=None):
    raw = np.concatenate(bags)
    if mean is None:
        mean, scale = raw.mean(axis=0), raw.std(axis=0) + 1e-6
    x = np.clip((raw - mean) / scale, -6, 6)
    # All terms together weigh about as much as two of the looks, so that they do not drown them.
    x[:, LOOKS:] /= TERMS**0.5
    starts = np.cumsum([0, *map(len, bags[:-1])])
    return np.column_stack([x, np.ones(len(x), dtype=x.dtype)]), np.maximum(np.expm1(raw[:, 0]), 1.0), starts, mean, scale


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    learn: Column,
    label: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = 5000,
    width: int = 16,
    steps: int = 400,
) -> QualityModel:
    """Fit on about ``sample_rows`` labelled documents where ``learn`` (a condition on ``labels``) holds.

    Passages are encoded on the executors; the driver gets ``FEATURES`` numbers
    for each passage of the sample and runs Adam on them. Without labels every text
    scores one half.
    """

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.asarray(document_passages(t)).tobytes())

    sample = labelled_sample(docs, labels, label, sample_rows, id_col, text_col, learn)
    rows = sample.select("id", "label", encoded("text").alias("x")).toPandas().sort_values("id")
    rng = np.random.default_rng(7)
    gate = width // 2
    weights = [
        rng.normal(0, 0.3, shape).astype(np.float32)
        for shape in ((FEATURES + 1, width), (width, gate), (width, gate), (gate,), (width + 1,))
    ]
    if rows.empty:
        weights[-1][:] = 0
        return QualityModel(np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32), *weights)
    x, words, starts, mean, scale = _inputs([np.frombuffer(r, np.float32).reshape(-1, FEATURES) for r in rows["x"]])
    y = rows["label"].to_numpy(np.float32)
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        for w, g, m, v in zip(weights, bag_scores(weights, x, words, starts, y), first, second):
            m += 0.1 * (g + 1e-5 * w - m)
            v += 0.001 * (g * g - v)
            w -= 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, *weights)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability of label 1 for a text column; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        scores = []
        for i in range(0, len(texts), 500):
            bags = [np.asarray(document_passages(t)) for t in texts.iloc[i : i + 500]]
            x, words, starts, *_ = _inputs(bags, model.mean, model.scale)
            scores.append(bag_scores(list(model[2:]), x, words, starts))
        return pd.Series(np.concatenate(scores) if scores else np.zeros(0))

    return score(F.coalesce(text, F.lit("")))
