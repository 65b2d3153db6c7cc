"""Repetitions inside texts: stretches of words that repeat with a fixed period, found with a suffix array.

Two places ``d`` words apart whose common continuation is exactly ``d`` words
long begin a stretch repeated twice that no further word prolongs. Such pairs
lie in different parts of one interval of the suffix array with common prefix
``d``; looking up the partners of the smaller part finds all of them. Moving a
pair to the left as long as the words agree gives the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words of several texts that are searched together; a longer text is searched alone.
WORDS_AT_ONCE = 200_000
FOUND = "runs array<struct<start:long,length:long,period:long>>, collapsed string"


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Places in the order of the suffixes that begin there, and their ranks by the first 1, 2, 4, ... symbols.

    Equal ranks mean equal symbols. Every rank list ends with -1 for the place after the last.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    rank = np.full(n + 1, -1, dtype=np.int64)
    opens = np.ones(n, dtype=bool)
    opens[1:] = symbols[order[1:]] != symbols[order[:-1]]
    rank[order] = np.maximum.accumulate(np.where(opens, np.arange(n), 0))
    ranks, known = [rank.astype(np.int32)], 1
    while True:
        alone = opens & np.append(opens[1:], True)
        tied = np.flatnonzero(~alone)
        if not len(tied):
            return order, ranks
        places = order[tied]
        key = rank[places] * (n + 2) + rank[np.minimum(places + known, n)] + 1
        by_key = np.argsort(key, kind="stable")
        order[tied], key = places[by_key], key[by_key]
        opens[tied[1:]] = key[1:] != key[:-1]
        opens[tied[0]] = True
        rank[order[tied]] = np.maximum.accumulate(np.where(opens[tied], tied, 0))
        ranks.append(rank.astype(np.int32))
        known *= 2


def common_prefixes(order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """Length of the common prefix of each suffix and the one before it in ``order``; -1 for the first and after the last."""
    n = len(order)
    common = np.zeros(n + 1, dtype=np.int64)
    common[[0, n]] = -1
    at = np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]]) + 1
    first, second, length = order[at - 1], order[at], np.zeros(len(at), dtype=np.int64)
    for power in range(len(ranks) - 1, -1, -1):
        same = ranks[power][first + length] == ranks[power][second + length]
        length[same] += 1 << power
    common[at] = length
    return common


def nearest_lower(common: np.ndarray, at: np.ndarray, step: int, strict: bool) -> np.ndarray:
    """For each of ``at``, the nearest place in direction ``step`` with a lower value, or an equal one unless ``strict``."""
    nearest = np.arange(len(common)) + step
    nearest[[0, -1]] = [0, len(common) - 1]
    todo = at
    while len(todo):
        seen = common[nearest[todo]]
        todo = todo[seen >= common[todo]] if strict else todo[seen > common[todo]]
        nearest[todo] = nearest[nearest[todo]]
    return nearest[at]


def branching_squares(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every stretch repeated twice in a row that the word after it does not prolong."""
    order, ranks = suffix_order(symbols)
    common = common_prefixes(order, ranks)
    place_in_order = ranks[-1]
    cut = np.flatnonzero(common > 0)
    begin, end = nearest_lower(common, cut, -1, False), nearest_lower(common, cut, 1, True)
    left_smaller = cut - begin < end - cut
    size = np.where(left_smaller, cut - begin, end - cut)
    low, high = np.where(left_smaller, cut, begin), np.where(left_smaller, end, cut)
    member = np.repeat(np.where(left_smaller, begin, cut) - (np.cumsum(size) - size), size) + np.arange(size.sum())
    place, period = order[member], np.repeat(common[cut], size)
    low, high = np.repeat(low, size), np.repeat(high, size)
    starts, periods = [], []
    for direction in (1, -1):
        partner = place + direction * period
        inside = (partner >= 0) & (partner < len(symbols))
        found = place_in_order[np.where(inside, partner, 0)]
        inside &= (found >= low) & (found < high)
        starts.append(np.minimum(place, partner)[inside])
        periods.append(period[inside])
    return np.concatenate(starts), np.concatenate(periods)


def agreeing_before(symbols: np.ndarray, start: int, period: int) -> int:
    """How many words before ``start`` equal those ``period`` later, without a gap."""
    total, block = 0, 64
    while total < start:
        block = min(2 * block, start - total)
        upto = start - total
        differ = np.flatnonzero(symbols[upto - block : upto] != symbols[upto - block + period : upto + period])
        if len(differ):
            return total + block - 1 - int(differ[-1])
        total += block
    return total


def maximal_runs(symbols: np.ndarray, least_length: int, least_periods: int) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every run of at least that length and that many periods, by start, then period."""
    if len(symbols) < least_length:
        return []
    start, period = branching_squares(symbols)
    # Words that must still agree before the pair, looked up at both ends before counting them.
    missing = np.maximum(least_length, least_periods * period) - 2 * period
    fits = start >= missing
    start, period, missing = start[fits], period[fits], missing[fits]
    for most in (1, len(symbols)):
        back = np.minimum(missing, most)
        same = symbols[start - back] == symbols[start - back + period]
        start, period, missing = start[same], period[same], missing[same]
    runs, last_end, covered = [], -1, []
    for at in np.lexsort((period, start + 2 * period)):
        s, p = int(start[at]), int(period[at])
        if s + 2 * p != last_end:
            last_end, covered = s + 2 * p, []
        if any(s >= from_start and p % shorter == 0 for from_start, shorter in covered):
            continue  # the same run, seen with a multiple of its period
        s -= agreeing_before(symbols, s, p)
        covered.append((s, p))
        if last_end - s >= max(least_length, least_periods * p):
            runs.append((s, last_end - s, p))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def search_texts(texts: list[list[bytes]], least_length: int, least_periods: int) -> tuple[list[list[dict]], list[str]]:
    """The runs of each text, given as words, and its words without the repetitions."""
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths)
    found: list[list[dict]] = [[] for _ in texts]
    every = [w for t in texts for w in t]
    repeated = np.zeros(len(every), dtype=bool)
    if every:
        words = pd.factorize(np.array(every, dtype=object))[0]
        # A word has another number in every text, so no run leaves its text.
        symbols = np.repeat(np.arange(len(texts)), lengths) * (int(words.max()) + 1) + words
        for start, length, period in maximal_runs(symbols, least_length, least_periods):
            text = int(np.searchsorted(ends, start, side="right"))
            own = start - int(ends[text] - lengths[text])
            found[text].append({"start": own, "length": length, "period": period})
            repeated[start + period : start + length] = True
    kept = []
    for words_of, runs, end in zip(texts, found, ends):
        if runs:
            words_of = [w for w, r in zip(words_of, repeated[end - len(words_of) : end]) if not r]
        kept.append(b" ".join(words_of).decode())
    return found, kept


def word_runs(text: Column, least_length: int = 24, least_periods: int = 3) -> Column:
    """A struct of ``runs`` and ``collapsed`` for a text column; null has no words.

    A run is a stretch of consecutive words, parted by ASCII white space, in
    which every word equals the one ``period`` words on, and that no
    neighbouring word prolongs. ``period`` is the smallest such number. Runs
    have at least ``least_length`` words and ``least_periods`` periods; word
    numbers start at 0. ``collapsed`` holds the words of the text, joined by
    single spaces, without those that lie behind the first period of a run.
    """

    @F.pandas_udf(FOUND)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            runs: list[list[dict]] = []
            collapsed: list[str] = []
            group: list[list[bytes]] = []
            waiting = 0
            for words in (t.encode().split() for t in texts):
                if group and waiting + len(words) > WORDS_AT_ONCE:
                    for result, part in zip((runs, collapsed), search_texts(group, least_length, least_periods)):
                        result += part
                    group, waiting = [], 0
                group.append(words)
                waiting += len(words)
            for result, part in zip((runs, collapsed), search_texts(group, least_length, least_periods)):
                result += part
            yield pd.DataFrame({"runs": runs, "collapsed": collapsed})

    return search(F.coalesce(text, F.lit("")))
