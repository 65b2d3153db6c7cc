"""Language identification word by word with a linear-chain conditional random field."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabula.llm.support import bounded_sample

WORD = re.compile(r"[^\W\d_]+")
HASH_SPACE = 1 << 15
#: Words in a row that the fit treats as one text.
CHAIN = 64
#: Words whose scores each Python worker remembers, and characters it labels at once.
MOST_CACHED, LETTERS_AT_ONCE = 300_000, 2_400_000


def word_features(word: str) -> list[int]:
    """Hashed features of a lower-case word: the word itself, its first and last letters, and all three-letter runs."""
    edged = f"<{word}>"
    names = [f"={word}", edged[:2], edged[-2:], *(edged[i : i + 3] for i in range(len(edged) - 2))]
    return [crc32(n.encode()) % HASH_SPACE for n in names]


class LanguageModel(NamedTuple):
    """Languages, a score for each feature and language, and a score for each pair of neighbouring languages."""

    languages: list[str]
    features: np.ndarray
    transitions: np.ndarray


def chain_marginals(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray, count_steps: bool = True):
    """Forward-backward over whole texts that lie one after the other, the longest first.

    ``scores`` holds a row for each word. All texts advance together, word by
    word; as they are sorted, those still going on are the first ones. Returns
    each word's probability for every language, and the expected number of
    steps between languages, unless ``count_steps`` is off.
    """
    starts = np.cumsum(lengths) - lengths
    going_on = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    move = np.exp(transitions)

    def shares(rows: np.ndarray) -> np.ndarray:
        return rows / rows.sum(axis=1, keepdims=True)

    ahead = np.empty_like(local)
    ahead[starts] = shares(local[starts])
    for t in range(1, len(going_on)):
        at = starts[: going_on[t]] + t
        ahead[at] = shares(ahead[at - 1] @ move * local[at])
    steps = np.zeros_like(move)
    back = np.ones((len(lengths), local.shape[1]))
    for t in range(len(going_on) - 1, 0, -1):
        n = going_on[t]
        at = starts[:n] + t
        onward = local[at] * back[:n]
        behind = onward @ move.T
        if count_steps:
            total = (ahead[at - 1] * behind).sum(axis=1, keepdims=True)
            steps += (ahead[at - 1] / total).T @ onward * move
        back[:n] = shares(behind)
        ahead[at - 1] *= back[:n]
    return shares(ahead), steps


def fit_language(
    docs: DataFrame,
    learn: Column,
    lang_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
    texts_per_language: int = 150,
    steps: int = 60,
) -> LanguageModel:
    """Fit on about ``texts_per_language`` texts of each language where ``learn`` holds.

    Every word of a text carries the text's language. The lines of all texts
    are shuffled into one sequence, so that languages change between lines and
    the transitions are learned from real switches.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), learn.alias("ok"))
    sample = bounded_sample(known.where("ok and text is not null and lang is not null"), texts_per_language, "id", "lang")
    rows = sample.select("id", "text", "lang").toPandas().sort_values(["id", "text"])
    languages = sorted(rows["lang"].unique())
    lines = [(WORD.findall(line), languages.index(lang)) for t, lang in zip(rows["text"], rows["lang"]) for line in t.lower().split("\n")]
    lines = [x for x in lines if x[0]]
    if not lines:
        return LanguageModel(languages, np.zeros((HASH_SPACE, len(languages))), np.zeros((len(languages),) * 2))
    order = np.random.default_rng(7).permutation(len(lines))
    words, label = zip(*((w, lines[i][1]) for i in order for w in lines[i][0]))
    vocabulary, word_at = np.unique(np.array(words, dtype=object), return_inverse=True)
    label = np.array(label)
    found = [word_features(w) for w in vocabulary]
    feature_word = np.repeat(np.arange(len(found)), [len(f) for f in found])
    feature_at = np.concatenate(found)

    k, n = len(languages), len(label)
    truth = np.eye(k)[label]
    moved = np.arange(1, n) % CHAIN != 0
    chains = np.full(-(-n // CHAIN), CHAIN)
    chains[-1] -= len(chains) * CHAIN - n
    true_steps = truth[:-1][moved].T @ truth[1:][moved]
    weights = [np.zeros((HASH_SPACE, k)), np.zeros((k, k))]
    size = [np.full_like(w, 1e-8) for w in weights]
    for _ in range(steps):
        by_word = np.column_stack([np.bincount(feature_word, weights[0][feature_at, j], len(vocabulary)) for j in range(k)])
        marginals, expected = chain_marginals(by_word[word_at], chains, weights[1])
        missed = truth - marginals
        by_word = np.column_stack([np.bincount(word_at, missed[:, j], len(vocabulary)) for j in range(k)])
        gradient = np.column_stack([np.bincount(feature_at, by_word[feature_word, j], HASH_SPACE) for j in range(k)])
        for w, g, s in zip(weights, (gradient / n - 1e-6 * weights[0], (true_steps - expected) / n), size):
            s += g * g
            w += 0.3 * g / np.sqrt(s)
    return LanguageModel(languages, weights[0].astype(np.float32), weights[1])


class WordScores(dict):
    """Row numbers of words in a table of their scores, filled as words are met."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.rows = np.zeros((1 << 12, len(model.languages)), dtype=np.float32)

    def __missing__(self, word: str) -> int:
        at = self[word] = len(self)
        if at == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[at] = self.model.features[word_features(word)].sum(axis=0)
        return at


def label_texts(texts: list[str], model: LanguageModel, scores: WordScores) -> list[tuple[str, float]]:
    """The language of each text and its share of the words; ``und`` and 0 for texts without a letter."""
    found = [WORD.findall(t.lower()) for t in texts]
    # Signs such as a half or a Roman numeral count as words but are no letters.
    lengths = np.array([len(f) if any(c.isalpha() for w in f for c in w) else 0 for f in found])
    result = [("und", 0.0)] * len(texts)
    if not lengths.any() or not model.languages:
        return result
    order = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    lengths = lengths[order]
    at = np.fromiter((scores[w] for i in order for w in found[i]), np.int64, lengths.sum())
    marginals, _ = chain_marginals(scores.rows[at], lengths, model.transitions, count_steps=False)
    shares = np.add.reduceat(marginals, np.cumsum(lengths) - lengths) / lengths[:, None]
    for i, share in zip(order, shares):
        best = int(share.argmax())
        # Rounded, since the last digits of a sum may depend on the texts beside it.
        result[i] = (model.languages[best], round(float(min(share[best], 1.0)), 6))
    return result


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of lang and score for a text column; null is ``und``."""

    @F.pandas_udf("lang string, score double")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = WordScores(model)
        for texts in batches:
            result: list[tuple[str, float]] = [("und", 0.0)] * len(texts)
            group: list[int] = []
            letters = 0
            # Texts of like length advance together best.
            by_length = np.argsort(texts.str.len().to_numpy(), kind="stable")
            for i in by_length:
                group.append(i)
                letters += len(texts.iat[i])
                if letters > LETTERS_AT_ONCE or i == by_length[-1]:
                    for place, label_of in zip(group, label_texts([texts.iat[j] for j in group], model, scores)):
                        result[place] = label_of
                    group, letters = [], 0
            if len(scores) > MOST_CACHED:
                scores = WordScores(model)
            yield pd.DataFrame(result, columns=["lang", "score"])

    return label(F.coalesce(text, F.lit("")))
