"""The single condition on each feature that tells most about a yes/no label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabula.session import new_work_dir

#: Gains that differ by no more than this are equal; smaller ones are zero.
SAME_GAIN = 1e-9


def entropy(positive: Column, total: Column) -> Column:
    """Entropy in bits of a yes/no label with ``positive`` of ``total`` rows set."""
    p = positive / total
    return F.when((positive == 0) | (positive == total), F.lit(0.0)).otherwise(-p * F.log2(p) - (1 - p) * F.log2(1 - p))


def best_splits(values: DataFrame, features: list[str]) -> DataFrame:
    """One row per feature: its best condition, the rows inside it, the label's rate inside and outside, and the gain.

    ``values`` has feature, category or number, and the boolean positive; rows
    with neither value are left out. A condition is category = v, or
    number <= c for every c but the greatest. The gain is the label's entropy
    less that left inside and outside the condition; the smallest value wins a
    tie. A feature with fewer than two values has gain 0 and no condition.

    Rows are first reduced to counts per value. Running counts over the
    numbers are taken within sorted ranges and shifted by the totals of the
    ranges before, so a feature may have any number of values.
    """
    spark, path = values.sparkSession, new_work_dir(values.sparkSession, "split-counts")
    (
        values.where(F.col("category").isNotNull() | F.col("number").isNotNull())
        .groupBy("feature", "category", "number")
        .agg(F.count("*").alias("n"), F.count_if("positive").alias("pos"))
        .repartitionByRange("feature", "number", "category")
        .withColumn("part", F.spark_partition_id())
        .write.parquet(path)
    )
    counts = spark.read.schema("feature string, category string, number double, n long, pos long, part int").parquet(path)

    ranges = counts.groupBy("feature", "part").agg(F.sum("n").alias("part_n"), F.sum("pos").alias("part_pos"))
    feature = Window.partitionBy("feature")
    before = feature.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        "feature",
        "part",
        *[F.coalesce(F.sum(f"part_{c}").over(before), F.lit(0)).alias(f"{c}_before") for c in ("n", "pos")],
        *[F.sum(f"part_{c}").over(feature).alias(f"{c}_all") for c in ("n", "pos")],
    )
    upto = Window.partitionBy("feature", "part").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    inside = {c: F.when(F.col("number").isNull(), F.col(c)).otherwise(F.col(f"{c}_before") + F.sum(c).over(upto)) for c in ("n", "pos")}
    conditions = (
        counts.join(ranges, ["feature", "part"])
        .select("feature", "category", "number", "n_all", "pos_all", inside["n"].alias("n_in"), inside["pos"].alias("pos_in"))
        .where("n_in < n_all")  # leaves out the greatest number and an only value
    )
    n_out, pos_out = F.col("n_all") - F.col("n_in"), F.col("pos_all") - F.col("pos_in")
    left = (F.col("n_in") * entropy(F.col("pos_in"), F.col("n_in")) + n_out * entropy(pos_out, n_out)) / F.col("n_all")
    gained = conditions.select(
        "feature",
        "number",
        "category",
        F.col("n_in").alias("n_inside"),
        (F.col("pos_in") / F.col("n_in")).alias("rate_inside"),
        (pos_out / n_out).alias("rate_outside"),
        (entropy(F.col("pos_all"), F.col("n_all")) - left).alias("gain"),
    )
    highest = gained.groupBy("feature").agg((F.max("gain") - SAME_GAIN).alias("least"))
    chosen = gained.join(highest, "feature").where("gain >= least").drop("least")
    best = chosen.groupBy("feature").agg(F.min(F.struct(*[c for c in chosen.columns if c != "feature"])).alias("best"))

    listed = spark.createDataFrame([(f,) for f in features], "feature string")
    sizes = ranges.select("feature", "n_all").distinct()
    return listed.join(sizes, "feature", "left").join(best, "feature", "left").select(
        "feature",
        F.coalesce("n_all", F.lit(0)).cast("long").alias("n_rows"),
        "best.category",
        F.col("best.number").alias("cut"),
        "best.n_inside",
        "best.rate_inside",
        "best.rate_outside",
        F.when(F.col("best.gain") >= SAME_GAIN, F.col("best.gain")).otherwise(0.0).alias("gain"),
    )
