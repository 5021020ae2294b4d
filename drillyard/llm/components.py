"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillyard.llm.storage import stored


ROWS_PER_TASK = 1_000_000


def _unsettled(stars: DataFrame) -> tuple[int, int]:
    """The number of nodes that keep ``stars`` from being one star around each component's
    smallest node: those with several smaller neighbours, or with both smaller and larger
    ones. Then the number of edges."""
    nodes = (stars.select(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger"))
             .union(stars.select("b", F.lit(0), F.lit(1)))
             .groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger")))
    found = nodes.agg(F.count_if(F.expr("smaller > 1 or smaller = 1 and larger = 1")), F.sum("smaller")).first()
    return found[0], found[1] or 0


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b, both long).

    The component is the smallest node reachable. Alternates the large-star and
    small-star steps: every node hands its neighbours to its smallest one, until
    all edges point at a component's smallest node. Each step aggregates before
    it shuffles, so a node with very many edges is no single task's work.
    """
    stars = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "edges")
    at_once = edges.sparkSession.sparkContext.defaultParallelism
    while True:
        unsettled, size = _unsettled(stars)
        if not unsettled:
            return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(stars.select("b", "b").distinct()))
        tasks = max(at_once, size // ROWS_PER_TASK)  # few edges need few tasks and files
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(large.where("a <> b").distinct().coalesce(tasks), "large-stars")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b"))
        stars = stored(small.union(least).where("a <> b").distinct().coalesce(tasks), "small-stars")
