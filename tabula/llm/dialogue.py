"""Repair of conversations: the cheapest edits after which user and assistant take turns.

A repaired conversation is empty or has an optional system turn followed by
pairs of a user and an assistant turn. Reading it, one is always in one of four
states: nothing read, after the system turn, after a user turn, after an
assistant turn. So four costs say all about the turns before a place, and four
about those behind it. Where they meet, they show through which state the
cheapest repair passes, and each half is solved in the same way. That takes
memory for one letter a turn, however long a conversation is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabula.llm.support import materialize

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The turn that may follow each state, other than a system turn, and the edits that complete a conversation there.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
LAST = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
#: Costs of deleting, inserting, giving another role, and keeping a turn that breaks off.
DELETE, INSERT, REROLE, BROKEN_OFF = 3, 2, 2, 1
#: Conversations of up to this many turns are often alike, and their edits are remembered.
OFTEN_ALIKE = 40
NEVER = 1 << 60


def edits_of(initial: str, deletable_only: bool, broken_off: bool) -> list[tuple[int, int, int, str]]:
    """(state before, state after, cost, edits) for all ways to treat one turn.

    D deletes it, K keeps it, R gives it the role that is due, and an I before K
    or R first inserts the turn that is due.
    """
    ways = [(s, s, DELETE, "D") for s in range(4)]
    if deletable_only:
        return ways
    kept = BROKEN_OFF if broken_off else 0
    if initial == "s":
        ways.append((NOTHING, SYSTEM, kept, "K"))
    for state, inserted in product(range(4), (False, True)):
        due = NEXT[NEXT[state]] if inserted else NEXT[state]
        cost, edits = (kept + INSERT, "I") if inserted else (kept, "")
        if initial == ROLES[due][0]:
            ways.append((state, due, cost, edits + "K"))
        ways.append((state, due, cost + REROLE, edits + "R"))
    return ways


#: All kinds of turns by one letter: initial of the role, whether it must go, whether it breaks off.
KINDS = {kind: chr(ord("a") + i) for i, kind in enumerate(product("sua?", (False, True), (False, True)))}
WAYS = {letter: edits_of(*kind) for kind, letter in KINDS.items()}


def costs_before(turns: str, start: int) -> tuple[list[int], list[int]]:
    """Cost of the cheapest edits from ``start`` to each state, and the alphabetic order of those edits.

    No way to treat a turn begins like another one goes on, so of two rows of
    edits the first difference decides, whatever follows.
    """
    costs, order = [NEVER] * 4, [0] * 4
    costs[start] = 0
    for turn in turns:
        best = [(NEVER, 0, "")] * 4
        for before, after, cost, edits in WAYS[turn]:
            best[after] = min(best[after], (costs[before] + cost, order[before], edits))
        costs = [min(b[0], NEVER) for b in best]
        ranked = sorted(b[1:] for b in best)
        order = [ranked.index(b[1:]) for b in best]
    return costs, order


def costs_behind(turns: str, ends: list[int]) -> list[int]:
    """Cost of the cheapest edits from each state through ``turns``, ``ends`` being the costs of each state behind them."""
    for turn in reversed(turns):
        costs = [NEVER] * 4
        for before, after, cost, _ in WAYS[turn]:
            costs[before] = min(costs[before], ends[after] + cost)
        ends = costs
    return ends


def edits_between(turns: str, start: int, end: int) -> Iterator[str]:
    """The cheapest edits that lead from one state to another, the alphabetically first of equally cheap ones."""
    if len(turns) == 1:
        yield min((cost, edits) for before, after, cost, edits in WAYS[turns] if (before, after) == (start, end))[1]
    elif turns:
        half = len(turns) // 2
        before, order = costs_before(turns[:half], start)
        behind = costs_behind(turns[half:], [0 if s == end else NEVER for s in range(4)])
        meet = min(range(4), key=lambda s: (before[s] + behind[s], order[s]))
        yield from edits_between(turns[:half], start, meet)
        yield from edits_between(turns[half:], meet, end)


def cheapest_repair(turns: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a conversation, its turns given by the letters of ``KINDS``."""
    costs, order = costs_before(turns, NOTHING)
    total = [c + INSERT * len(LAST[s]) for s, c in enumerate(costs)]
    end = min(range(4), key=lambda s: (total[s], order[s]))
    return total[end], "".join(edits_between(turns, NOTHING, end)) + LAST[end]


remembered_repair = lru_cache(maxsize=100_000)(cheapest_repair)


#: Turns come by number, those without one first; turns of one number by role and text.
ORDER = ["turn", "role", "opening", "digest"]


def with_text_keys(turns: DataFrame) -> DataFrame:
    """Turns with a short stand-in for their text: how it opens, and its digest."""
    return turns.withColumns({"opening": F.left("text", F.lit(40)), "digest": F.unhex(F.md5(F.col("text").cast("binary")))})


def complete(turns: DataFrame) -> DataFrame:
    """The four columns of conversations, with one space for a missing role or text."""
    filled = {c: F.coalesce(c, F.lit(" ")) for c in ("role", "text")}
    return turns.where("conv_id is not null").select("conv_id", "turn", *[v.alias(c) for c, v in filled.items()])


class Conversation:
    """Gathers the report of one conversation, turn by turn."""

    def __init__(self, conv_id: int) -> None:
        self.conv_id = conv_id
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.first = self.last = self.initial = None
        self.numbers = 0
        self.kinds: list[str] = []

    def add(self, turn: int, numbered: bool, initial: str, fault: str) -> None:
        if fault:
            self.counts[fault] += 1
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.initial = initial
        if numbered and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        known = initial if initial and initial in "sua" else "?"
        self.kinds.append(KINDS[known, fault in ("blank", "duplicate"), fault == "truncated"])

    def report(self) -> dict:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        repair = remembered_repair if len(self.kinds) <= OFTEN_ALIKE else cheapest_repair
        cost, audit = repair("".join(self.kinds))
        return {"conv_id": self.conv_id, "gaps": gaps, **self.counts, "cost": cost, "audit": audit}


REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def report_conversations(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One report for each conversation, whose turns come one after the other."""
    current = None
    for rows in batches:
        done = []
        for conv_id, *turn in rows.itertuples(index=False, name=None):
            if current is None or conv_id != current.conv_id:
                if current:
                    done.append(current.report())
                current = Conversation(conv_id)
            current.add(*turn)
        yield pd.DataFrame(done, columns=[c.split()[0] for c in REPORT.split(", ")])
    if current:
        yield pd.DataFrame([current.report()])


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``turns`` (conv_id, turn, role, text).

    gaps counts missing turn numbers. A turn counts as blank, as a duplicate of
    an earlier one (same role and text), or as truncated (no closing mark at its
    end), whichever comes first; illegal counts neighbours that do not take
    turns. audit has a letter for each edit, in order: D deletes a turn, K keeps
    it, R gives it the role that is due, I inserts an empty turn. Blank turns
    and duplicates must go. Of equally cheap repairs, the alphabetically first
    is taken. Texts stay out of it: the turns travel as short keys.
    """
    text = F.col("text")
    short = with_text_keys(complete(turns)).select(
        "conv_id",
        "turn",
        "role",
        "opening",
        "digest",
        (~text.rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~text.rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("broken_off"),
    )
    alike = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    fault = F.when(F.col("blank"), "blank").when(F.col("copy") > 1, "duplicate").when(F.col("broken_off"), "truncated").otherwise("")
    marked = short.repartition("conv_id").withColumn("copy", F.row_number().over(alike))
    return (
        marked.sortWithinPartitions("conv_id", *ORDER, "copy")
        .select("conv_id", F.coalesce("turn", F.lit(0)), F.col("turn").isNotNull(), F.left("role", F.lit(1)), fault)
        .mapInPandas(report_conversations, REPORT)
    )


def follow_audits(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The turns that stay, given each conversation's audit and then its turns in order."""
    conv_id, audit, at, state, place = None, "", 0, NOTHING, 0
    for rows in batches:
        kept = []

        def write(role: str, text: str) -> None:
            nonlocal place
            kept.append((conv_id, place, role, text))
            place += 1

        def insert_due() -> None:
            nonlocal at, state
            while at < len(audit) and audit[at] == "I":
                at, state = at + 1, NEXT[state]
                write(ROLES[state], "")

        for its_id, is_audit, role, text in rows.itertuples(index=False, name=None):
            if is_audit:
                conv_id, audit, at, state, place = its_id, text, 0, NOTHING, 0
            else:
                edit, at = audit[at], at + 1
                if edit == "K":
                    state = SYSTEM if role[:1] == "s" else NEXT[state]
                    write(role, text)
                elif edit == "R":
                    state = NEXT[state]
                    write(ROLES[state], text)
            insert_due()
        yield pd.DataFrame(kept, columns=["conv_id", "place", "role", "text"])


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, place, role, text) of the turns after the repairs that ``audits`` tells, as ``audit_conversations`` returns it.

    place counts from 0. The turns of a conversation come one after the other, in order.
    """
    texts = with_text_keys(complete(turns)).withColumn("is_audit", F.lit(False))
    first = audits.select("conv_id", F.col("audit").alias("text"), F.lit(True).alias("is_audit"))
    both = texts.unionByName(first, allowMissingColumns=True)
    return (
        both.repartition("conv_id")
        .sortWithinPartitions("conv_id", F.desc("is_audit"), *ORDER)
        .select("conv_id", "is_audit", "role", "text")
        .mapInPandas(follow_audits, "conv_id long, place long, role string, text string")
    )


def digest_conversations(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each conversation's ``role:text`` lines, which come one after the other."""
    current, digest = None, sha256()
    for rows in batches:
        done = []
        for conv_id, place, role, text in rows.itertuples(index=False, name=None):
            if place == 0:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
    if current is not None:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, repair and digest of the repaired lines for each conv_id of ``conversations``.

    One without turns has no faults and an empty repair.
    """
    audits = materialize(audit_conversations(turns), "conversation-audits")
    digests = repaired_turns(turns, audits).mapInPandas(digest_conversations, "conv_id long, repaired_sha256 string")
    found = conversations.select("conv_id").distinct().join(audits, "conv_id", "left").join(digests, "conv_id", "left")
    numbers = [c for c in audits.columns if c not in ("conv_id", "audit")]
    return found.select(
        "conv_id",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
