"""Interleaving sources at target weights by earliest deadline first, as in Pfair scheduling."""

from __future__ import annotations

import heapq
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, StructField, StructType

from tabula.llm.support import ROWS_PER_TASK, materialize, number_rows


class Run(NamedTuple):
    """A source's part in one phase of the schedule, during which the set of sources does not change."""

    lane: int
    first_block: int
    blocks: int
    first_slot: int
    quota: int  # blocks in each frame
    slots: list[int]  # where in a frame they go


def frame_quotas(weights: dict[int, float], frame: int) -> dict[int, int]:
    """Whole blocks per lane in a frame: in proportion to ``weights``, one at least, ``frame`` in total."""
    rest, spare = dict(weights), frame
    while light := [s for total in [sum(rest.values())] for s, w in rest.items() if w * spare < total]:
        for s in light:
            del rest[s]
        spare -= len(light)
    total = sum(rest.values())
    exact = {s: spare * w / total for s, w in rest.items()}
    quotas = {s: max(1, int(exact.get(s, 1))) for s in weights}
    for s in sorted(rest, key=lambda s: (int(exact[s]) - exact[s], s))[: frame - sum(quotas.values())]:
        quotas[s] += 1
    return quotas


def schedule_frame(quotas: dict[int, int]) -> list[int]:
    """The source of every slot of a frame.

    Block j of a source with quota q in a frame of n slots is released at
    floor(j n / q) and due at ceil((j + 1) n / q). Serving the released block
    with the earliest deadline meets every deadline, so at any slot a source is
    less than one block away from its share.
    """
    n = sum(quotas.values())
    releases = sorted((j * n // q, -(-(j + 1) * n // q), s) for s, q in quotas.items() for j in range(q))
    ready: list[tuple[int, int]] = []
    order, at = [], 0
    for slot in range(n):
        while at < len(releases) and releases[at][0] <= slot:
            heapq.heappush(ready, releases[at][1:])
            at += 1
        order.append(heapq.heappop(ready)[1])
    return order


def schedule(blocks: dict[int, int], weights: dict[int, float], frame: int) -> list[Run]:
    """Runs that place all blocks of all sources.

    A phase repeats one frame until a source has no blocks left; the next phase
    shares the slots among the others. Within a phase every source keeps less
    than one block from its share. There are no more phases than sources.
    """
    used = {s: 0 for s, n in blocks.items() if n > 0}
    runs, slot = [], 0
    while used:
        quotas = frame_quotas({s: weights[s] for s in used}, frame)
        slots: dict[int, list[int]] = {s: [] for s in used}
        for i, s in enumerate(schedule_frame(quotas)):
            slots[s].append(i)
        # The slot at which each source would place its last block; the earliest ends the phase.
        last = {}
        for s, q in quotas.items():
            frames, more = divmod(blocks[s] - used[s] - 1, q)
            last[s] = frames * frame + slots[s][more]
        length = min(last.values()) + 1
        frames, more = divmod(length, frame)
        for s, q in quotas.items():
            placed = frames * q + sum(i < more for i in slots[s])
            if placed:
                runs.append(Run(s, used[s], placed, slot, q, slots[s]))
            used[s] += placed
        slot += length
        used = {s: n for s, n in used.items() if n < blocks[s]}
    return runs


def look_up(df: DataFrame, key: str, values: dict, out: str, kind: DataType) -> DataFrame:
    """``df`` with the entry of ``values`` for each ``key``, null being a key like any other; null where there is none."""
    names = StructType([StructField("__name", df.schema[key].dataType), StructField(out, kind)])
    table = df.sparkSession.createDataFrame(list(values.items()), names)
    # As large as the caller's dictionary.
    return df.join(F.broadcast(table), F.col(key).eqNullSafe(F.col("__name")), "left").drop("__name")


def weigh_sources(sizes: DataFrame, weights: dict[str | None, float] | None, exponent: float, frame: int) -> DataFrame:
    """``sizes`` (source, rows) with each source's target weight.

    Without ``weights`` it is the source's size to the power ``exponent``; below
    1 this lifts small sources. Sources that ``weights`` leaves out or gives
    nothing share 1/``frame`` of its total by that power.
    """
    power = F.pow(F.col("rows").cast("double"), F.lit(float(exponent)))
    if not weights:
        return sizes.withColumn("weight", power)
    given = {s: float(w) for s, w in weights.items() if w > 0}
    known = look_up(sizes, "source", given, "weight", DoubleType())
    others = known.where(F.col("weight").isNull()).agg(F.sum(power)).first()[0] or 1.0
    share = (sum(given.values()) or 1.0) / frame / others
    return known.withColumn("weight", F.coalesce("weight", power * share))


def group_classes(weights: dict[int, float], least: float) -> dict[int, int]:
    """Neighbouring classes joined until each group weighs at least ``least``; the last may weigh less."""
    groups, group, filled = {}, 0, 0.0
    for c in sorted(weights):
        groups[c] = group
        filled += weights[c]
        if filled >= least:
            group, filled = group + 1, 0.0
    return groups


def deal_lanes(weighed: DataFrame, frame: int, most_lanes: int) -> DataFrame:
    """``weighed`` (source, rows, weight) with the lane of each source.

    The heaviest sources have a lane each if they fill a slot of a frame. The
    others share lanes with sources that last about as long at their weights, so
    a lane keeps its members, and with them its weight, until near its end.
    """
    classes = max(1, most_lanes // 4)
    total = weighed.agg(F.sum("weight")).first()[0] or 0.0
    heavy = weighed.where(F.col("weight") * frame >= total).orderBy(F.desc("weight"), "source").limit(most_lanes - classes)
    own = {r.source: i for i, r in enumerate(heavy.collect())}
    dealt = look_up(weighed, "source", own, "lane", IntegerType())
    rest = F.col("lane").isNull()
    lasts = F.log(F.col("rows") / F.col("weight"))
    low, high = dealt.where(rest).agg(F.min(lasts), F.max(lasts)).first()
    if low is None:
        return dealt
    step = (high - low) / classes or 1.0
    dealt = dealt.withColumn("__class", F.least(F.floor((lasts - low) / step), F.lit(classes - 1)).cast("int"))
    sums = {r[0]: r[1] for r in dealt.where(rest).groupBy("__class").agg(F.sum("weight")).collect()}
    groups = group_classes(sums, total / frame)
    lane = F.create_map(*[F.lit(x) for c, g in groups.items() for x in (c, len(own) + g)])[F.col("__class")]
    return dealt.withColumn("lane", F.coalesce("lane", lane)).drop("__class")


def mix_sources(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    exponent: float = 0.5,
    source_col: str = "source",
    id_col: str = "doc_id",
    block_rows: int = 8,
    frame: int = 2048,
    most_sources: int = 256,
    prefix: str = "",
) -> DataFrame:
    """``docs`` with the columns lane, block, slot and position; ordering by position gives the mixture.

    Rows form blocks of ``block_rows`` in lanes, and blocks take slots so that
    at every point of the order each lane is less than one block from its target
    weight, rounded to 1/``frame``. No row is dropped or repeated: a source that
    has run out leaves its slots to the others. Without ``weights`` they follow
    the sources' sizes to the power ``exponent``.

    There are at most ``most_sources`` lanes, so the schedule stays small however
    many sources there are. Heavy sources have a lane each. Light ones share
    lanes that weigh the sum of their members; inside a lane, rows go by the time
    at which each is due at its source's weight. Null is a source like any other.
    The new names begin with ``prefix``; existing columns with the new names are replaced.
    """
    # Under names of their own, the caller's columns never meet those used here.
    caller, new = docs.columns, ["lane", "block", "slot", "position"]
    own = {c: f"__own{i}" for i, c in enumerate(caller)}
    source_col, id_col = own[source_col], own[id_col]
    docs = docs.withColumnsRenamed(own)
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("rows"))
    weighed = weigh_sources(materialize(sizes, "source-sizes"), weights, exponent, frame)
    sources = materialize(deal_lanes(weighed, frame, most_sources), "source-lanes")
    lanes = sources.groupBy("lane").agg(F.sum("rows").alias("rows"), F.sum("weight").alias("weight"), F.count("*").alias("n"))
    found = lanes.orderBy("lane").collect()

    facts = sources.join(F.broadcast(lanes.select("lane", F.col("weight").alias("__lane_weight"))), "lane").select(
        F.col("source").alias(source_col), "lane", F.col("weight").alias("__weight"), "__lane_weight"
    )
    numbered = number_rows(docs, [source_col], [id_col], "__row", facts=facts)
    if any(r.n > 1 for r in found):
        # Sources start at different points of their first interval, or all would be due at once.
        start = F.pmod(F.xxhash64(source_col), F.lit(1 << 20)) / float(1 << 20)
        numbered = number_rows(
            numbered.withColumn("__due", (F.col("__row") + start) / F.col("__weight")).drop("__row"),
            ["lane"],
            ["__due", source_col],
            "__row",
            ranges=F.floor(F.col("__due") * F.col("__lane_weight") / ROWS_PER_TASK),
        ).drop("__due")
    numbered = numbered.withColumn("block", F.floor(F.col("__row") / block_rows))
    runs = docs.sparkSession.createDataFrame(
        [
            tuple(r)
            for r in schedule({r.lane: -(-r.rows // block_rows) for r in found}, {r.lane: r.weight for r in found}, frame)
        ],
        "run_lane int, first_block long, blocks long, first_slot long, quota int, slots array<int>",
    )
    ahead = F.col("block") - F.col("first_block")
    # The schedule has at most most_sources**2 / 2 rows and most_sources * frame slots.
    return (
        numbered.join(F.broadcast(runs), (F.col("lane") == F.col("run_lane")) & (ahead >= 0) & (ahead < F.col("blocks")))
        .withColumn(
            "slot",
            F.col("first_slot")
            + F.floor(ahead / F.col("quota")) * frame
            + F.get("slots", (ahead % F.col("quota")).cast("int")),
        )
        .withColumn("position", F.col("slot") * block_rows + F.col("__row") % block_rows)
        .select(
            *[F.col(own[c]).alias(c) for c in caller if c not in {prefix + n for n in new}], *[F.col(n).alias(prefix + n) for n in new]
        )
    )
