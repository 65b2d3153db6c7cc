"""What was known of a group at a given moment, from a table whose records are corrected later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def known_before(
    moments: DataFrame, at: str, versions: DataFrame, key: str, version: str, group: str, facts: dict[str, Column]
) -> DataFrame:
    """Add to each row of ``moments`` the sums of ``facts`` over the records of its ``group`` known before its time ``at``.

    A record is known by its newest version written before that time, and
    counts for the group that this version names. Rows of ``versions`` equal in
    ``key`` and ``version`` are copies.

    A version adds its facts when it is written and takes them back when the
    next one is, so the answer is a running sum over time. It runs inside one
    day of one group, whose first row is the sum of the days before, taken from
    a table of daily totals; a group with most of the rows is thus spread over
    its days.
    """
    known = versions.select(
        F.col(key).alias("_key"), F.col(group).alias("_group"), F.col(version).alias("written"), *[F.coalesce(v, F.lit(0)).cast("long").alias(name) for name, v in facts.items()]
    )
    # Should rows of one version differ after all, each but the last is replaced as it is written and so never counts.
    history = known.distinct().withColumn("replaced", F.lead("written").over(Window.partitionBy("_key").orderBy("written")))
    signs = F.array(F.struct(F.col("written").alias("_at"), F.lit(1).alias("sign")), F.struct(F.col("replaced").alias("_at"), F.lit(-1).alias("sign")))
    changes = history.select("*", F.inline(signs)).where("_at is not null")
    changes = changes.select("_group", "_at", *[(F.col(f) * F.col("sign")).alias(f) for f in facts], F.lit(True).alias("_change"))
    asked = moments.select(F.struct("*").alias("_row"), F.col(group).alias("_group"), F.col(at).alias("_at"), F.lit(False).alias("_change"))
    both = asked.unionByName(changes, allowMissingColumns=True).fillna(0, list(facts)).withColumn("_day", F.to_date("_at"))

    earlier = Window.partitionBy("_group").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    daily = both.groupBy("_group", "_day").agg(*[F.sum(f).alias(f) for f in facts])
    # Without a time of its own, this row sorts before all others of its day.
    start = daily.select("_group", "_day", F.lit(True).alias("_change"), *[F.coalesce(F.sum(f).over(earlier), F.lit(0)).alias(f) for f in facts])
    # At one moment the question comes before the changes: they are known only later.
    same_day = Window.partitionBy("_group", "_day").orderBy("_at", "_change").rowsBetween(Window.unboundedPreceding, 0)
    running = both.unionByName(start, allowMissingColumns=True).select("_row", "_change", *[F.sum(f).over(same_day).alias(f) for f in facts])
    return running.where("not _change").select("_row.*", *facts)
