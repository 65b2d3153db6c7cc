"""Connected components of a link table, computed with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabula.llm.support import materialize


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Reconnect each node's neighbours to the smallest node among them and the node itself.

    With ``larger_only`` a node moves its larger neighbours, otherwise itself
    and its smaller ones. Both keep the components as they are.
    """
    both = links if not larger_only else links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    small = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = both.join(small, "a")
    if larger_only:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
    return (
        moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
        .union(small.select("a", F.col("m").alias("b")))
        .where("a <> b")
        .distinct()
    )


def connected_components(links: DataFrame, purpose: str) -> DataFrame:
    """(node, component) for every node with a link; the component is its smallest node.

    ``links`` has columns a and b. Alternating large-star and small-star steps
    turn every component into a star around its smallest node, in a number of
    rounds that grows with the logarithm of the component, not its length.
    Each round is written to the shared folder. A link's direction does not
    matter, and links with a null end are ignored.
    """
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    stars = materialize(stars, purpose)
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            break
        before = state
        stars = materialize(_to_smallest(_to_smallest(stars, True), False), purpose)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
