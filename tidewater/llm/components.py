"""Connected components of a graph given as links, by alternating star contractions.

Every round points the larger neighbours of a node at the smallest node it
knows (large star), then the smaller ones (small star), until each component
is one star around its smallest member.  A node with very many links is only
ever aggregated partially and joined, never gathered into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import Scratch


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
    smallest = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
    return both.filter("v > u").join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    smallest = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("u", "m"))


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.filter("a != b").distinct()


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node with a link; the component is its smallest node.

    ``edges`` has columns ``a`` and ``b``.  Loops and repeated edges are
    allowed; nodes without another node get no row.
    """
    now = scratch.keep(_tidy(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))))
    state = None
    while True:
        total = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if total == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = total
        after = scratch.keep(_tidy(_small_star(_tidy(_large_star(now)))))
        scratch.drop(now)
        now = after
