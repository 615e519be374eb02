"""Connected components of an undirected graph, as Spark joins.

Alternating large-star and small-star steps (Kiveris et al., 2014) hang every
node onto the smallest node of its component in a logarithmic number of
rounds. No step gathers a component in one place: each is one minimum per
node, combined before the shuffle, and one join by sorting, which sends nothing
through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableside.session import work_dir

LINKS_PER_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node that reaches a smaller one.

    ``edges`` holds two comparable columns ``a`` and ``b``; direction, repeats
    and self-links don't matter. Returns ``node`` and ``root``. The roots
    themselves are absent, as are nodes without a link and null ends.
    """
    work_dir(edges.sparkSession)
    stars = edges.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct().checkpoint()
    tasks = 1 + stars.count() // LINKS_PER_TASK  # a small graph needs no shuffles
    stars = stars.coalesce(tasks)
    while True:
        stars = _small_star(_large_star(stars)).coalesce(tasks).checkpoint()
        # Done once every node hangs on one root only and no root hangs on another.
        places = stars.select("node").unionByName(stars.select(F.col("root").alias("node")).distinct())
        if places.groupBy("node").count().where("count > 1").isEmpty():
            return stars


def _large_star(stars: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
    return (both.join(least.hint("merge"), "node").where("root > node")
            .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())


def _small_star(stars: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = stars.groupBy("node").agg(F.min("root").alias("least"))
    moved = (stars.join(least.hint("merge"), "node").where("root <> least")
             .select(F.col("root").alias("node"), F.col("least").alias("root")))
    return moved.unionByName(least.withColumnRenamed("least", "root")).distinct()
