"""Connected components of a graph held as an edge table.

Alternating "star" steps hang every vertex under the smallest vertex it knows
of. No step gathers a component or a vertex's neighbours in one place: minima
are aggregated before they are shuffled, and the join that hands them back is
an ordinary equality join, whose large partitions Spark can split. It is always a
merge join: a broadcast in every step would pass these tables through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.common import cut


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a vertex under the vertex's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("least"))
    return (
        both.join(least.hint("merge"), "src")
        .where("dst > src")
        .select(F.col("dst").alias("src"), F.least("src", "least").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a vertex and its smaller neighbours under the smallest of them."""
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    moved = edges.join(least.hint("merge"), "src").where("dst <> least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return moved.unionByName(least.withColumnRenamed("least", "dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable vertex of every vertex that has an edge.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type. Direction,
    repeats, self-loops and null ends don't matter. Returns ``node`` and
    ``component``, one row per vertex; a vertex without an edge to another
    vertex has no row, so callers fall back to the vertex itself.
    """
    stars = cut(
        edges.where("src <> dst")
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
    )
    seen = None
    while True:
        # A fixed point has the same edges before and after both steps.
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return stars.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
                stars.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
            )
        seen = state
        stars = cut(_small_star(_large_star(stars)))
