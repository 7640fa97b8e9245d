"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftoff.llm.common import cut


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): each linked node with the smallest node that it reaches.

    ``links`` has two columns of one orderable type, in any direction. Each
    step hangs every node's neighbours below its smallest neighbour, which
    halves paths; only edges and minima move, never a whole component.
    """
    a, b = links.columns
    edges = cut(
        links.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
        .distinct()
    )
    before = None
    while (now := _digest(edges)) != before:
        before = now
        edges = cut(_small_star(_large_star(edges)))
    return edges.select("node", F.col("low").alias("component"))


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Hangs every larger neighbour of a node below the smallest of the node and its neighbours."""
    both = edges.union(edges.select("low", "node"))
    lowest = both.groupBy("node").agg(F.min("low").alias("m")).select("node", F.least("node", "m").alias("m"))
    larger = edges.select(F.col("low").alias("node"), F.col("node").alias("above"))
    return larger.join(lowest, "node").select(F.col("above").alias("node"), F.col("m").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hangs a node and its smaller neighbours below the smallest of them."""
    lowest = edges.groupBy("node").agg(F.min("low").alias("m"))
    moved = edges.join(lowest, "node").filter("low != m").select(F.col("low").alias("node"), F.col("m").alias("low"))
    return moved.union(lowest).distinct()
