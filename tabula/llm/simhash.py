"""Near duplicates by SimHash: fingerprints, pigeonhole blocks, and the groups their links form."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabula.llm.components import connected_components
from tabula.llm.support import materialize

BITS = 64


def simhash(text: bytes, words_per_shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, each counted as often as it occurs.

    Words are what ASCII white space separates, with A-Z lower-cased. A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    span = min(words_per_shingle, len(words))
    starts = [0, *(ends[: len(words) - span] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[span - 1 :].tolist())], dtype=">u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 14):
        part = hashes[i : i + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes)).view(">u8")[0])


def fingerprint(text: Column, words_per_shingle: int = 3) -> Column:
    """The SimHash of a text column as a signed 64-bit number; null counts as empty."""

    @F.pandas_udf("long")
    def of_batch(texts: pd.Series) -> pd.Series:
        found = np.fromiter((simhash(t, words_per_shingle) if t else 0 for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return of_batch(text.cast("binary"))


def block_masks(max_bits: int) -> list[int]:
    """Bit masks such that two fingerprints within ``max_bits`` agree under at least one of them.

    The fingerprint is cut into ``max_bits + 3`` blocks. Differing bits spoil
    at most ``max_bits`` of them, so three blocks always agree; each mask
    covers one choice of three.
    """
    edges = [round(i * BITS / (max_bits + 3)) for i in range(max_bits + 4)]
    blocks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    return [a | b | c for a, b, c in combinations(blocks, 3)]


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the same fingerprints as all pairs within ``max_bits`` do, at most one fewer than fingerprints."""
    bits = prints.astype(np.int64).view(np.uint64)  # numpy counts the bits of a negative number's absolute value
    group = np.arange(len(prints))
    links = []
    for i in range(len(prints) - 1):
        near = np.flatnonzero(np.bitwise_count(bits[i + 1 :] ^ bits[i]) <= max_bits) + i + 1
        for j in near[group[near] != group[i]]:
            if group[j] != group[i]:
                links.append((int(prints[i]), int(prints[j])))
                group[group == group[j]] = group[i]
    return links


def near_links(prints: DataFrame, max_bits: int = 3, most: int = 1000) -> DataFrame:
    """Links (a, b) between the distinct 64-bit numbers in column ``fp`` that connect all pairs within ``max_bits``.

    Fingerprints meet under the masks of :func:`block_masks`. A set that agrees
    under a mask is compared in one task if it has up to ``most`` members. A
    larger one is dealt into parts, and every two parts meet in a task of their
    own, so no task holds more than about ``2 * most`` fingerprints. Each task
    emits a spanning forest and not its pairs.
    """
    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in block_masks(max_bits)]
    keyed = prints.select("fp", F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("mask", "bits"))
    keyed = keyed.select("mask", F.col("fp").bitwiseAND(F.col("bits")).alias("block"), "fp")
    sizes = keyed.groupBy("mask", "block").count().where("count > 1")
    parts = F.ceil(F.col("count") / most).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    dealt = (
        keyed.join(sizes, ["mask", "block"])
        .withColumn("parts", parts)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy("mask", "block", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list("fp").alias("fps"))
        .where(F.size("fps") > 1)
    )

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def linked(groups: pd.Series) -> pd.Series:
        return groups.map(lambda g: [{"a": a, "b": b} for a, b in spanning_links(np.asarray(g), max_bits)])

    return dealt.select(F.inline(linked("fps"))).distinct()


def group_owners(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fp, component_id) for every distinct fingerprint of ``prints`` (id, fp): the smallest id reachable over links."""
    first = prints.groupBy("fp").agg(F.min("id").alias("first"))
    joined = connected_components(near_links(first.select("fp"), max_bits), "near-groups")
    groups = first.join(joined, F.col("fp") == F.col("node"))
    smallest = groups.groupBy("component").agg(F.min("first").alias("smallest"))
    linked = groups.join(smallest, "component").select(F.col("fp").alias("linked_fp"), "smallest")
    return first.join(linked, F.col("fp") == F.col("linked_fp"), "left").select(
        "fp", F.coalesce("smallest", "first").alias("component_id")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """One row per row of ``docs``: id, fingerprint in hex and the smallest id reachable over near links.

    Texts are linked when their fingerprints differ in at most ``max_bits``
    bits; equal texts share a fingerprint and need no link. Null counts as
    empty text, and empty texts have the fingerprint zero. Rows without an id
    get the component of their group, null if no row in it has an id. Other
    columns are ignored.
    """
    prints = materialize(
        docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), words_per_shingle).alias("fp")), "fingerprints"
    )
    return prints.join(group_owners(prints, max_bits), "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """``docs`` with only the document of the smallest id from each group of near copies.

    Rows that share an id are one document and leave one row. Rows without an
    id cannot stand for a group and stay.
    """
    prints = materialize(
        docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), words_per_shingle).alias("fp")), "fingerprints"
    )
    owners = group_owners(prints.where("id is not null"), max_bits).select(F.col("component_id").alias("__owner")).distinct()
    unnamed = F.when(F.col(id_col).isNull(), F.monotonically_increasing_id())
    kept = docs.where(F.col(id_col).isNull()).unionByName(
        docs.join(owners, F.col(id_col) == F.col("__owner"), "left_semi")
    )
    return kept.withColumn("__unnamed", unnamed).dropDuplicates([id_col, "__unnamed"]).drop("__unnamed")
