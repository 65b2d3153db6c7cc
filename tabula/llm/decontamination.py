"""Benchmark decontamination: finds passages of test items in training documents, word window by word window."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabula.llm.support import materialize

#: ASCII bytes other than letters and digits end a word; A-Z become a-z. Bytes of other characters belong to words.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)
MIX = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 22


def words_of(text: bytes | None) -> list[bytes]:
    """The normalised words of a UTF-8 text."""
    return text.translate(WORD_BYTES).split() if text else []


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A rolling hash of every run of ``length`` word hashes."""
    n = len(words) - length + 1
    with np.errstate(over="ignore"):
        total = words[:n].copy()
        for k in range(1, length):
            total *= MIX
            total += words[k : k + n]
        return total ^ (total >> np.uint64(31))


def hashes_of(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def slots_of(hashes: np.ndarray) -> np.ndarray:
    """Places of window hashes in the quick filter."""
    return (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


class WindowSet:
    """The word windows of test items, looked up by hash and then compared word by word.

    Takes about four times the memory of the items' texts.
    """

    def __init__(self, items: list[tuple[str, bytes]], length: int) -> None:
        self.names = [item for item, _ in items]
        parts: dict[int, list[tuple[np.ndarray, np.ndarray, int]]] = {}
        texts, at = [], 0
        for number, (_, text) in enumerate(items):
            words = words_of(text)
            if not words:
                continue
            sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
            span, starts = min(length, len(words)), np.cumsum(sizes) - sizes + at
            parts.setdefault(span, []).append((window_hashes(hashes_of(words), span), starts[: len(words) - span + 1], number))
            texts.append(b" ".join(words) + b" ")
            at += len(texts[-1])
        self.text = b"".join(texts)
        # For each length of windows: their hashes in order, where they start in the text, their items, and a quick filter.
        self.windows: dict[int, tuple[np.ndarray, ...]] = {}
        for span, found in parts.items():
            hashes = np.concatenate([h for h, _, _ in found])
            order = np.argsort(hashes, kind="stable")
            starts = np.concatenate([s for _, s, _ in found])[order]
            owners = np.repeat([n for _, _, n in found], [len(h) for h, _, _ in found])[order]
            seen = np.zeros(1 << FILTER_BITS, dtype=bool)
            seen[slots_of(hashes)] = True
            self.windows[span] = hashes[order], starts, owners, seen

    def items_with(self, window: bytes, value: np.uint64, span: int) -> set[str]:
        """The items that hold a window, given as its words with a space behind each."""
        hashes, starts, owners, _ = self.windows[span]
        first, last = np.searchsorted(hashes, value, "left"), np.searchsorted(hashes, value, "right")
        return {self.names[owners[i]] for i in range(first, last) if self.text.startswith(window, starts[i])}

    def scan(self, text: bytes | None) -> tuple[int, list[int], list[str]]:
        """The number of words in a text, the words inside any window, and the items those windows come from."""
        words = words_of(text)
        hashes = hashes_of(words)
        hit: set[int] = set()
        found: set[str] = set()
        for span, (_, _, _, seen) in self.windows.items():
            if len(words) < span:
                continue
            values = window_hashes(hashes, span)
            for i in np.flatnonzero(seen[slots_of(values)]).tolist():
                if items := self.items_with(b" ".join(words[i : i + span]) + b" ", values[i], span):
                    hit.update(range(i, i + span))
                    found |= items
        return len(words), sorted(hit), sorted(found)


def _item_blocks(benchmark: DataFrame, item_col: str, text_col: str, block_bytes: int) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark in lists of about ``block_bytes`` of text, so that what is broadcast has a bound."""
    items = benchmark.where(F.col(text_col).isNotNull()).select(
        F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(text_col).cast("binary").alias("text")
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    for i in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == i)
        yield [(r.item, bytes(r.text)) for r in part.collect()]


def _overlap_with(items: Broadcast, window: int, text: Column) -> Column:
    """What :meth:`WindowSet.scan` finds in a text column."""

    @F.pandas_udf("n_words long, hit array<int>, items array<string>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        windows = WindowSet(items.value, window)
        for texts in batches:
            yield pd.DataFrame([windows.scan(t) for t in texts], columns=["n_words", "hit", "items"])

    return scan(text)


def scan_for_items(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    block_bytes: int = 32 << 20,
    out: str = "overlap",
) -> DataFrame:
    """``docs`` with a struct ``out``: n_words, hit (numbers of the words inside a benchmark window), items (their ids).

    Words are runs of letters and digits with A-Z lower-cased; a window is
    ``window`` consecutive words of an item, or all words of a shorter one. The
    windows are broadcast to every worker. A benchmark of more than
    ``block_bytes`` is scanned in blocks, with the rows written in between. A
    null text has no words, and an item without words is never found.
    """
    spark = docs.sparkSession
    for i, items in enumerate(_item_blocks(benchmark, item_col, item_text_col, block_bytes)):
        found = _overlap_with(spark.sparkContext.broadcast(items), window, F.col(text_col).cast("binary"))
        if i == 0:
            docs = docs.withColumn(out, found)
            continue
        both = docs.withColumn("__more", found)
        merged = F.struct(
            F.col(f"{out}.n_words").alias("n_words"),
            *[F.sort_array(F.array_union(f"{out}.{c}", f"__more.{c}")).alias(c) for c in ("hit", "items")],
        )
        docs = materialize(both.withColumn(out, merged).drop("__more"), "overlap")
    return docs


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_words, n_hit, n_items, items_sha256 and contaminated.

    items_sha256 digests the ids of the items found, sorted as text and joined
    by commas. Other columns are ignored.
    """
    scanned = scan_for_items(docs.select(id_col, F.col(text_col).alias("text")), benchmark)
    hits = F.size("overlap.hit").cast("long")
    return scanned.select(
        id_col,
        "overlap.n_words",
        hits.alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "overlap.items").cast("binary"), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
    )


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, with their columns unchanged."""
    return scan_for_items(docs, benchmark, text_col, out="__overlap").where(F.size("__overlap.hit") == 0).drop("__overlap")
