"""Confidence intervals of classifiers' accuracy and ROC AUC by resampling, in one pass over the scored rows."""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How likely a record is drawn at most 0, 1, 2, ... times when as many are drawn with replacement.
DRAWN_AT_MOST = np.cumsum([exp(-1) / factorial(k) for k in range(12)])
#: Groups of records whose draws are worked out together.
ROWS_AT_ONCE = 4096


def draws(records: np.ndarray, replicates: int) -> np.ndarray:
    """How often each record (by a 64-bit hash) is drawn in each replicate; equal records get equal numbers."""
    with np.errstate(over="ignore"):
        x = records.astype(np.uint64)[:, None] + np.arange(1, replicates + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    chance = ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53
    return np.searchsorted(DRAWN_AT_MOST, chance, side="right").astype(np.float64)


def group_draws(groups: np.ndarray, sizes: np.ndarray, replicates: int) -> np.ndarray:
    """How often the records of each group (by a 64-bit hash) are drawn together in each replicate.

    The draws of single records add up to a Poisson number with the group's size as its mean.
    """
    drawn = draws(groups, replicates)
    for i in np.flatnonzero(sizes > 1):
        drawn[i] = np.random.default_rng([int(groups[i]) % 2**64, int(sizes[i])]).poisson(sizes[i], replicates)
    return drawn


def alike_records(coded: DataFrame, codes: list[str]) -> DataFrame:
    """Records of ``coded`` (record, ``codes``) whose rows have the same codes, counted.

    One row per group: ``alike`` (a hash), ``size`` in records, and an array for
    each code and for ``n``, how many of a record's rows have the codes at that place.
    """
    # Counted before they are gathered, so that a record's list is no longer than there are codes.
    rows = coded.groupBy("record", *codes).agg(F.count("*").alias("n"))
    records = rows.groupBy("record").agg(F.sort_array(F.collect_list(F.struct(*codes, "n"))).alias("rows"))
    groups = records.groupBy("rows").agg(F.count("*").alias("size"))
    return groups.select(F.xxhash64("rows").alias("alike"), "size", *[F.col(f"rows.{c}").alias(c) for c in [*codes, "n"]])


def resampled_metrics(scored: DataFrame, key: str, models: list[str], replicates: int = 500, bins: int = 200) -> DataFrame:
    """(replicate, metric, model, value): accuracy and ROC AUC of each model on ``replicates`` resamples of the records.

    ``scored`` has ``key``, a 0/1 label ``y``, and for each model m its
    probability ``p_m`` and whether it is right, ``right_m``. All rows of a
    record are drawn together, and all models see the same draws. Records whose
    rows have the same labels, bins of the probabilities and right predictions
    are alike for every metric, so they are counted first and drawn as a group.
    """
    cuts = scored.agg(*[F.percentile_approx(f"p_{m}", [i / bins for i in range(1, bins)], 10_000).alias(m) for m in models]).first()
    edges = {m: np.unique(cuts[m] or []) for m in models}

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            # Odd codes are right predictions, every second pair of codes is the positive label.
            codes = [np.searchsorted(edges[m], rows[f"p_{m}"], side="left") * 4 + rows["y"].to_numpy() * 2 + rows[f"right_{m}"].to_numpy() for m in models]
            yield pd.DataFrame({"record": rows["record"]} | {f"code_{m}": c for m, c in zip(models, codes)})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                groups = batch.iloc[start : start + ROWS_AT_ONCE]
                drawn = group_draws(groups["alike"].to_numpy(), groups["size"].to_numpy(), replicates)
                of_group = np.repeat(np.arange(len(groups)), groups["n"].map(len))
                times = np.concatenate(groups["n"].to_numpy())
                for m in models:
                    codes = np.concatenate(groups[f"code_{m}"].to_numpy())
                    order = np.argsort(codes, kind="stable")
                    found, first = np.unique(codes[order], return_index=True)
                    for c, rows in zip(found.tolist(), np.split(order, first[1:])):
                        totals[m, c] = totals.get((m, c), 0) + times[rows] @ drawn[of_group[rows]]
        yield pd.DataFrame([(m, c, t) for (m, c), t in totals.items()], columns=["model", "code", "weights"])

    columns = [F.col("y").cast("long")] + [c for m in models for c in (F.col(f"p_{m}"), F.col(f"right_{m}").cast("long").alias(f"right_{m}"))]
    names = [f"code_{m}" for m in models]
    coded = scored.select(F.xxhash64(key).alias("record"), *columns).mapInPandas(code, "record long, " + ", ".join(f"{c} long" for c in names))
    counted = alike_records(coded, names).mapInPandas(count, "model string, code long, weights array<double>")
    summed = (
        counted.select("model", "code", F.posexplode("weights").alias("replicate", "weight"))
        .groupBy("model", "replicate", "code")
        .agg(F.sum("weight").alias("weight"))
        .select("model", "replicate", F.floor(F.col("code") / 4).alias("bin"), (F.col("code") % 4 >= 2).alias("positive"), (F.col("code") % 2 == 1).alias("right"), "weight")
    )

    def weight_of(condition) -> F.Column:
        return F.sum(F.when(condition, F.col("weight")).otherwise(0.0))

    per_bin = summed.groupBy("model", "replicate", "bin").agg(
        weight_of(F.col("positive")).alias("pos"), weight_of(~F.col("positive")).alias("neg"), weight_of(F.col("right")).alias("right")
    )
    below = Window.partitionBy("model", "replicate").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_bin.withColumn("below", F.coalesce(F.sum("neg").over(below), F.lit(0.0)))
    auc = F.try_divide(F.sum(F.col("pos") * (F.col("below") + F.col("neg") / 2)), F.sum("pos") * F.sum("neg"))
    return (
        ranked.groupBy("model", "replicate")
        .agg(F.try_divide(F.sum("right"), F.sum(F.col("pos") + F.col("neg"))).alias("accuracy"), auc.alias("roc_auc"))
        .unpivot(["model", "replicate"], ["accuracy", "roc_auc"], "metric", "value")
    )


def metric_intervals(values: DataFrame, estimates: DataFrame, first: str, second: str, share: float = 0.95) -> DataFrame:
    """Intervals of each model's metrics, and of ``difference``, ``second`` minus ``first``, on the same draws.

    ``estimates`` (metric, model, estimate) are the values on the rows as they
    are. The quantiles are shifted by what the binning of probabilities costs,
    the distance from the resamples' mean to the estimate.
    """

    def with_difference(df: DataFrame, keys: list[str], value: str) -> DataFrame:
        sign = F.when(F.col("model") == second, F.col(value)).when(F.col("model") == first, -F.col(value))
        return df.unionByName(df.groupBy(*keys).agg(F.sum(sign).alias(value)).withColumn("model", F.lit("difference")))

    tail = (1 - share) / 2
    spread = (
        with_difference(values, ["metric", "replicate"], "value")
        .groupBy("metric", "model")
        .agg(F.avg("value").alias("mean"), F.percentile("value", tail).alias("low"), F.percentile("value", 1 - tail).alias("high"))
    )
    shift = F.col("estimate") - F.col("mean")
    return (
        with_difference(estimates, ["metric"], "estimate")
        .join(spread, ["metric", "model"])
        .select("metric", "model", "estimate", (F.col("low") + shift).alias("lower"), (F.col("high") + shift).alias("upper"))
    )
