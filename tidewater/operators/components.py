"""Connected components of a graph given as a table of links.

Every step first hangs the larger neighbours of a node on the smallest node
it knows, then does the same with the smaller ones, until each component is a
star around its smallest node.  Links are only aggregated and joined, so a
node with very many of them never becomes one large row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.lineage import WrittenTables


def _hang(links: DataFrame, larger: bool) -> DataFrame:
    """The links (low, high) after every node's larger, or smaller, neighbours moved to its smallest one."""
    known = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if larger:
        known = known.union(links.select("low", "high"))
    least = known.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    moving = known.filter(F.col("other") > F.col("node")) if larger else known
    moved = moving.join(least, "node").select(F.col("least").alias("low"), F.col("other").alias("high"))
    if not larger:
        moved = moved.union(least.select("least", "node"))
    return moved.filter("low < high").distinct()


def components(links: DataFrame, tables: WrittenTables) -> DataFrame:
    """(node, component) for every node linked to another; a component is named by its smallest node.

    The first two columns of ``links`` hold the linked nodes, in any order;
    links may repeat.
    """
    a, b = (F.col(name) for name in links.columns[:2])
    stars = tables.keep(links.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).filter("low < high").distinct())
    before = None
    while (now := stars.agg(F.count("*"), F.expr("sum(cast(xxhash64(low, high) as decimal(38, 0)))")).first()) != before:
        before, last = now, stars
        stars = tables.keep(_hang(_hang(last, larger=True), larger=False))
        tables.drop(last)
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
