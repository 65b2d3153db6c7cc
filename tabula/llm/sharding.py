"""Balanced shards: the smallest capacity at which ordered groups of texts fit, and the cuts it gives."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabula.llm.mixing import mix_sources
from tabula.llm.support import ROWS_PER_TASK, number_rows

#: What each row adds to its shard beside its text, in bytes.
ROW_OVERHEAD = 16


def fits(ends: list[int], shards: int, capacity: int) -> bool:
    """Whether groups with these running totals need at most ``shards`` shards when each takes as many as it can hold."""
    filled = at = 0
    for _ in range(shards):
        at = bisect_right(ends, filled + capacity)
        if at == len(ends):
            return True
        filled = ends[at - 1] if at else 0
    return False


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The smallest shard capacity at which the ordered ``sizes`` fit into ``shards`` contiguous shards."""
    ends = list(accumulate(sizes))
    low, high = max(max(sizes), -(-ends[-1] // shards)), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if fits(ends, shards, middle):
            high = middle
        else:
            low = middle + 1
    return low


def choose_cuts(sizes: list[int], shards: int) -> list[int]:
    """The first group of every shard after the first, with no shard above the smallest capacity.

    Among such cuts each is as near as possible to an even share, so the last
    shards are not left short.
    """
    capacity = smallest_capacity(sizes, shards)
    ends = [0, *accumulate(sizes)]
    earliest = [len(sizes)]  # the first group from which 0, 1, 2 ... shards hold all that follows
    for _ in range(shards - 1):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - capacity))
    cuts, at = [], 0
    for k in range(1, shards):
        goal = ends[-1] * k / shards
        near = min(bisect_left(ends, goal), len(sizes))
        if near and goal - ends[near - 1] < ends[near] - goal:
            near -= 1
        furthest = bisect_right(ends, ends[at] + capacity) - 1
        at = min(max(near, earliest[shards - k], at), furthest)
        cuts.append(at)
    return cuts


def shard_of(group: Column, totals: dict[int, int], shards: int) -> Column:
    """The shard of each group number, given the total size of every group that has rows.

    A group above an even share of what is left gets a shard of its own, since
    it would leave later shards short; there are fewer of these than shards.
    """
    rest, alone = dict(totals), []
    for g in sorted(totals, key=lambda g: (-totals[g], g)):
        if len(alone) == shards - 1 or rest[g] * (shards - len(alone)) <= sum(rest.values()):
            break
        alone.append(g)
        del rest[g]
    order = sorted(rest)
    cuts = [c for c in choose_cuts([rest[g] for g in order], shards - len(alone)) if c < len(order)] if order else []
    # Each row counts the cuts at or before its group by halving the list of cuts.
    starts = [order[c] for c in cuts]

    def count_from(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(group < starts[middle], count_from(low, middle)).otherwise(count_from(middle + 1, high))

    shard = count_from(0, len(starts)) + len(alone)
    for i, g in enumerate(alone):
        shard = F.when(group == g, F.lit(i)).otherwise(shard)
    return shard.cast("int")


def deal_shards(
    docs: DataFrame, shards: int, text_col: str = "text", groups: int = 1 << 16
) -> DataFrame:
    """``docs`` with size, text_crc32 and shard: near equal bytes per shard, equal texts together.

    size is the UTF-8 length of the text plus 16; a null text counts as empty.
    Groups are ordered hash ranges of the text, at most ``groups`` of them
    whatever the table's size, so equal texts are always in one group and the
    driver sees a bounded list of totals. The smallest feasible capacity is
    found by binary search with a greedy check, and the groups are cut there.
    Existing columns with the new names are replaced, and slot is dropped. An
    empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = (
        docs.withColumn("__group", F.pmod(F.xxhash64(text), F.lit(groups)).cast("int"))
        .withColumn("__size", F.octet_length(text).cast("long") + ROW_OVERHEAD)
        .withColumn("__crc", F.crc32(text.cast("binary")))
        .drop("size", "text_crc32", "shard", "slot")
        .withColumnsRenamed({"__size": "size", "__crc": "text_crc32"})
    )
    totals = {r[0]: r[1] for r in sized.groupBy("__group").agg(F.sum("size")).collect()}
    return sized.withColumn("shard", shard_of(F.col("__group"), totals, shards) if totals else F.lit(0)).drop("__group")


def with_shards(docs: DataFrame, shards: int, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``deal_shards`` with slot, which numbers a shard's rows from 0 without gaps."""
    return number_rows(deal_shards(docs, shards, text_col), ["shard"], [id_col, "text_crc32"], "slot")


def with_mixed_shards(docs: DataFrame, shards: int, text_col: str = "text", **mixture) -> DataFrame:
    """``with_shards`` with each shard's slots in the order of the mixture that ``mix_sources`` gives with ``mixture``.

    Texts fall to shards by hash, so a shard gets an even sample of every stretch
    of the mixture, and a stretch of its slots holds the sources at their target
    weights.
    """
    mixed = mix_sources(docs, **mixture, prefix="__mix_").drop("__mix_lane", "__mix_block", "__mix_slot")
    return with_ordered_shards(mixed, shards, "__mix_position", text_col).drop("__mix_position")


def with_ordered_shards(docs: DataFrame, shards: int, position: str, text_col: str = "text") -> DataFrame:
    """``with_shards`` with each shard's slots in the order of ``position``, whole numbers from 0 that no two rows share."""
    ranges = F.floor(F.col(position) / ROWS_PER_TASK)
    return number_rows(deal_shards(docs, shards, text_col), ["shard"], [position], "slot", ranges=ranges)


def shard_assignments(docs: DataFrame, shards: int, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per row of ``docs`` with id, size, text_crc32, law, shard, slot and grown_shard.

    The law is ``bytes``: sizes per shard are near equal. grown_shard, which
    only a placement by key could state, is null. The texts are read twice:
    once for the totals, once for the rows.
    """
    placed = with_shards(docs.select(id_col, text_col), shards, text_col, id_col)
    return placed.select(
        id_col, "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
