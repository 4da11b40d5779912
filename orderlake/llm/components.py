"""Connected components of a link table, by alternating large and small stars.

Every round points nodes at the smallest node they know, first through larger
neighbours, then through smaller ones, until all links of a component lead to its
smallest node. Links stay distributed; only a count and a checksum reach the driver. Joins
sort both sides, since a broadcast would pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.storage import keep


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least.hint("merge"), "a").where("b > a and b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least.hint("merge"), "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link; ``root`` is the component's least node.

    ``links`` has two columns ``a`` and ``b`` of one sortable type. Links of a node to
    itself and repeated links make no difference; links with a null end are ignored.
    """
    now = keep(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        size = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(size) == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = tuple(size)
        if not size[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        now = keep(_small_star(_large_star(now)), "stars")
