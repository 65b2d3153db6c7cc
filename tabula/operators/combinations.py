"""Combinations of settings whose rows carry a yes/no label more often than those of any of their parts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabula.session import new_work_dir

#: Bytes of bit rows that a task combines at a time.
CHUNK_BYTES = 1 << 22


def exact_medians(values: DataFrame) -> DataFrame:
    """(feature, median) of ``values`` (feature, number): the smallest number that half of a feature's numbers don't exceed.

    Approximate quantiles around the middle narrow the search, so that only
    the distinct numbers between them are sorted. Nulls are left out.
    """
    values = values.where("number is not null")
    around = F.percentile_approx("number", F.array(F.lit(0.49), F.lit(0.51)), 10_000)
    middle = values.groupBy("feature").agg(around.alias("around"), F.count("*").alias("total"))
    # One row per feature.
    counts = (
        values.join(F.broadcast(middle), "feature")
        .where(F.col("number") <= F.col("around")[1])
        .groupBy("feature", "total", F.greatest("number", F.col("around")[0]).alias("number"))
        .count()
    )
    upto = F.sum("count").over(Window.partitionBy("feature").orderBy("number"))
    return counts.withColumn("upto", upto).where("2 * upto >= total").groupBy("feature").agg(F.min("number").alias("median"))


def bit_rows(rows: DataFrame, numbers: dict[str, int]) -> DataFrame:
    """``rows`` (positive, settings: an array of texts) as blocks of bits, one bit per row.

    Each block holds a row of bits for every setting in ``numbers``, in their order, and before them one for ``positive``.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            has = np.zeros((len(numbers) + 1, -(-len(batch) // 64) * 64), dtype=bool)
            has[0, : len(batch)] = batch["positive"]
            found = batch["settings"].reset_index(drop=True).explode().map(numbers).dropna().astype(int)
            has[found.to_numpy() + 1, found.index] = True
            yield pd.DataFrame({"bits": [np.packbits(has, axis=1).tobytes()]})

    return rows.mapInPandas(pack, "bits binary")


def count_combinations(blocks: DataFrame, combinations: np.ndarray, n_settings: int, least: float) -> pd.DataFrame:
    """(place, n, pos) for each row of ``combinations`` (numbers of settings) that at least ``least`` rows have in full.

    Every task adds up its own blocks, so what is shuffled does not grow with the rows.
    """
    shared = blocks.sparkSession.sparkContext.broadcast(combinations)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = shared.value
        found = np.zeros((2, len(wanted)), dtype=np.int64)
        for data in (b for batch in batches for b in batch["bits"]):
            bits = np.frombuffer(data, dtype=np.uint64).reshape(n_settings + 1, -1)
            step = max(1, CHUNK_BYTES // (8 * bits.shape[1]))
            for at in range(0, len(wanted), step):
                part = wanted[at : at + step]
                both = bits[part[:, -1] + 1]
                if part.shape[1] > 1:
                    # Neighbours mostly differ in their last setting only; what they share is combined once.
                    new = np.r_[True, (part[1:, :-1] != part[:-1, :-1]).any(axis=1)]
                    shared_bits = bits[part[new, 0] + 1]
                    for column in part[new, 1:-1].T:
                        shared_bits &= bits[column + 1]
                    both &= shared_bits[np.cumsum(new) - 1]
                found[0, at : at + step] += np.bitwise_count(both).sum(axis=1, dtype=np.int64)
                both &= bits[0]
                found[1, at : at + step] += np.bitwise_count(both).sum(axis=1, dtype=np.int64)
        places = np.flatnonzero(found[0])
        yield pd.DataFrame({"place": places, "n": found[0, places], "pos": found[1, places]})

    counts = blocks.mapInPandas(count, "place long, n long, pos long").groupBy("place").agg(F.sum("n").alias("n"), F.sum("pos").alias("pos"))
    kept = counts.where(F.col("n") >= least).toPandas().sort_values("place", ignore_index=True)
    shared.unpersist()
    return kept


def extend(frequent: np.ndarray, feature_of: np.ndarray) -> np.ndarray:
    """Combinations one setting longer, from pairs that differ only in their last setting and there in its feature."""
    starts = np.flatnonzero(np.r_[True, (frequent[1:, :-1] != frequent[:-1, :-1]).any(axis=1)])
    ends = np.r_[starts[1:], len(frequent)]
    # Each combination is joined with those after it that begin alike.
    partners = np.repeat(ends, ends - starts) - np.arange(len(frequent)) - 1
    left = np.repeat(np.arange(len(frequent)), partners)
    right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners)
    joined = np.column_stack([frequent[left], frequent[right, -1]])
    return joined[feature_of[joined[:, -2]] != feature_of[joined[:, -1]]]


def parts_of(settings: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The combinations left by dropping one setting."""
    return [settings[:i] + settings[i + 1 :] for i in range(len(settings))]


def may_gain(n: int, pos: int, part: tuple[int, int], least: float) -> float:
    """The most that one setting can add to the rate of any combination that holds a given one.

    The given combination has ``n`` rows, ``pos`` of them positive, and ``part``
    are these counts without the setting. In a longer combination of at least
    ``least`` rows the setting rules out no more negative rows than it does here.
    """
    ruled_out = (part[0] - part[1]) - (n - pos)
    return min(1.0, pos / least) * ruled_out / (least + ruled_out)


def telling_combinations(rows: DataFrame, features: list[str], least_share: float = 0.1, least_gain: float = 0.05) -> DataFrame:
    """Combinations of settings that go with the label: combination, n_settings, n_rows, n_positive and rate.

    ``rows`` has the boolean positive and settings, an array of (feature,
    value) with each feature at most once and no '=' in its name; a null value is
    no setting. A
    combination is returned if at least ``least_share`` of all rows have all of
    its settings and its rate of positives is at least ``least_gain`` above
    that of every combination with one setting fewer; without its only setting,
    these are all rows. Without rows nothing is returned.

    Combinations grow by one setting at a time, and only common ones grow on in
    which each setting can still make that difference; one that nearly all rows have can't.
    How many there are depends on the features and ``least_share``, not on the
    number of rows, so the driver may hold them; the rows stay on the executors
    as bits.
    """
    spark, path = rows.sparkSession, new_work_dir(rows.sparkSession, "settings")
    schema = "combination string, n_settings int, n_rows long, n_positive long, rate double"
    named = F.array_compact(F.transform("settings", lambda s: F.concat(s["feature"], F.lit("="), s["value"])))
    rows.select("positive", named.alias("settings")).write.parquet(f"{path}/rows")
    rows = spark.read.schema("positive boolean, settings array<string>").parquet(f"{path}/rows")

    total, positive = rows.agg(F.count("*"), F.count_if("positive")).first()
    least = least_share * total - 1e-6
    sizes = rows.select(F.explode("settings").alias("setting")).groupBy("setting").count()
    order = {f: i for i, f in enumerate(features)}
    common = [r.setting for r in sizes.where(F.col("count") >= least).collect()]
    common = sorted(common, key=lambda s: (order[s.split("=")[0]], s))
    if not common:
        return spark.createDataFrame([], schema)
    bit_rows(rows, {s: i for i, s in enumerate(common)}).write.parquet(f"{path}/bits")
    blocks = spark.read.schema("bits binary").parquet(f"{path}/bits")

    feature_of = np.array([order[s.split("=")[0]] for s in common])
    wanted = np.arange(len(common))[:, None]
    shorter, found = {(): (total, positive)}, []
    while len(wanted):
        counts = count_combinations(blocks, wanted, len(common), least)
        grown, growing = {}, []
        for place, n, pos in zip(counts["place"].tolist(), counts["n"].tolist(), counts["pos"].tolist()):
            settings = tuple(wanted[place].tolist())
            parts = [shorter[p] for p in parts_of(settings)]
            if all(may_gain(n, pos, p, max(least, 1.0)) >= least_gain - 2e-9 for p in parts):
                grown[settings] = (n, pos)
                growing.append(place)
            if all(pos / n >= p[1] / p[0] + least_gain - 1e-9 for p in parts):
                found.append((" & ".join(common[s] for s in settings), len(settings), n, pos, pos / n))
        shorter = grown
        wanted = extend(wanted[growing], feature_of) if growing else wanted[:0]
        wanted = wanted[np.array([all(p in shorter for p in parts_of(tuple(c))) for c in wanted.tolist()], dtype=bool)]
    return spark.createDataFrame(found, schema)
