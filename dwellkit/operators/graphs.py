"""Connected components of a graph of links, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellkit.sources.storage import durable


def _towards_minimum(edges: DataFrame, small: bool) -> DataFrame:
    """One star step: link the neighbours of each node to the node's smallest neighbour."""
    both = edges if small else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = (both.groupBy("a").agg(F.min("b").alias("least"))
             .select("a", F.least("a", "least").alias("least")))
    linked = both.join(least, "a")
    if small:
        moved = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    else:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node that has a link.

    ``edges`` has two columns of node ids; direction, repeats, self-links and
    NULL ends do not matter.  Returns ``(node, component)``.  Large-star and
    small-star steps alternate until every node points at its component's
    smallest node; the number of rounds grows with the logarithm of the longest
    chain.  A node with very many links is never gathered: its smallest
    neighbour is a partial aggregate, joined back to the links.
    """
    a, b = edges.columns[:2]
    now = (edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
           .where(F.col(a).isNotNull() & F.col(b).isNotNull()).where("a <> b").distinct())
    now = durable(now)
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        now = durable(_towards_minimum(_towards_minimum(now, small=False), small=True))
    roots = now.select(F.col("b").alias("node")).distinct()
    return (now.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))
