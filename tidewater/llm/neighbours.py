"""Nearest neighbours by inner product, with vantage-point trees.

The vectors are dealt into shards of bounded size, each with vectors of
similar length.  In each shard a tree splits them by their distance to a
vantage point: the nearer half inside, the others outside.  A search skips a
branch if the triangle inequality shows that all of it is farther away than
the neighbours found so far.  ``factor`` relaxes this: below one, a branch is
also skipped if it only comes near that distance.  Factor one, the default,
finds exactly the nearest.

Inner products become distances by one more coordinate, which gives all
vectors of a shard the same length; the largest product is then the least
distance.  Lengths within a shard differ by less than half, so this coordinate
never drowns the others.  Equal vectors are one entry of the tree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEIGHBOURS = 20
FACTOR = 1.0
SHARD_VECTORS = 8192
BLOCK_QUERIES = 4096
LEAF_VECTORS = 512
#: Rounding errors of products and squared distances, relative to the lengths, stay below this.
SLACK = 1e-12
#: Numbers that a task multiplies at once.
NUMBERS_AT_ONCE = 1 << 23


class VantageTree:
    """A vantage-point tree over the rows of ``points``, whose smallest ids are in rising order."""

    def __init__(self, points: np.ndarray):
        self.points = points
        longest = np.sqrt((points**2).sum(axis=1).max(initial=0)) or 1.0
        scaled = points / longest
        self.longest = longest
        self.places = np.column_stack([scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))])
        self.root = self._grow(np.arange(len(points)))

    def _grow(self, members: np.ndarray) -> tuple:
        """A leaf (members,), or (vantage point, [(least distance, largest distance, branch), ...])."""
        if len(members) <= LEAF_VECTORS:
            return (np.sort(members),)
        centre = self.places[members[0]]
        apart = np.linalg.norm(self.places[members] - centre, axis=1)
        order = np.argsort(apart, kind="stable")
        halves = np.array_split(order, 2)
        return centre, [(apart[half[0]], apart[half[-1]], self._grow(members[half])) for half in halves]

    def search(self, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of the ``k`` points with the largest products for every query (ties: the first), and the products.

        Where there are fewer points, the row number is -1.
        """
        found = np.full((len(queries), k), -1)
        score = np.full((len(queries), k), -np.inf)
        lengths = np.sqrt((queries**2).sum(axis=1))
        towards = queries / lengths[:, None]
        places = np.column_stack([towards, np.zeros(len(queries))])
        slack = SLACK * lengths * self.longest

        def scan(members: np.ndarray, asking: np.ndarray) -> None:
            at_once = max(1, NUMBERS_AT_ONCE // (len(members) * queries.shape[1]))
            for start in range(0, len(asking), at_once):
                own = asking[start : start + at_once]
                rough = queries[own] @ self.points[members].T
                bar = score[own, -1]
                if len(members) >= k:
                    bar = np.maximum(bar, np.partition(rough, len(members) - k, axis=1)[:, len(members) - k])
                row, column = np.nonzero(rough >= (bar - slack[own])[:, None])
                exact = (queries[own[row]] * self.points[members[column]]).sum(axis=1)
                # Each query's earlier finds and the new ones, best first.
                rows = np.concatenate([np.repeat(np.arange(len(own)), k), row])
                hits = np.concatenate([found[own].ravel(), members[column]])
                scores = np.concatenate([score[own].ravel(), exact])
                order = np.lexsort((hits, -scores, rows))
                sizes = np.bincount(rows, minlength=len(own))
                best = order[(np.cumsum(sizes) - sizes)[:, None] + np.arange(k)]
                found[own], score[own] = hits[best], scores[best]

        def visit(node: tuple, asking: np.ndarray) -> None:
            if len(node) == 1:
                scan(node[0], asking)
                return
            centre, (inside, outside) = node
            away = np.linalg.norm(places[asking] - centre, axis=1)
            near = away <= (inside[1] + outside[0]) / 2
            for (least, most, branch), first in ((inside, near), (outside, ~near)):
                if first.any():
                    visit(branch, asking[first])
            for (least, most, branch), first in ((inside, near), (outside, ~near)):
                gap = np.maximum(least - away, away - most)
                product = score[asking, -1] / (lengths[asking] * self.longest)
                reach = factor * np.sqrt(np.maximum(2 - 2 * product, 0))
                # Rounding moves a squared distance by SLACK, so a distance near zero by its root.
                left = ~first & (gap <= reach + np.sqrt(SLACK))
                if left.any():
                    visit(branch, asking[left])

        if len(self.points) and len(queries):
            visit(self.root, np.arange(len(queries)))
        return found, score


def _vectors(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64) + 0.0


def search_shard(queries: pd.DataFrame, shard: pd.DataFrame, k: int, factor: float) -> pd.DataFrame:
    """(query_id, vec_id, score): the nearest ``k`` rows of the shard for each query, without the query itself."""
    if queries.empty or shard.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    shard = shard.sort_values("vec_id", kind="stable")
    ids, vectors = shard["vec_id"].to_numpy(), _vectors(shard["embedding"])
    _, first, entry = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
    # Number the distinct vectors by their smallest id, so that ties go to it.
    entry = np.argsort(np.argsort(first))[entry.ravel()]
    by_entry = np.argsort(entry, kind="stable")
    sizes = np.bincount(entry)
    starts = np.cumsum(sizes) - sizes
    asked = _vectors(queries["embedding"])
    found, scores = VantageTree(vectors[np.sort(first)]).search(asked, k + 1, factor)
    query, slot = np.nonzero(found >= 0)
    hit = found[query, slot]
    copies = np.minimum(sizes[hit], k + 1)
    nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
    out = pd.DataFrame({
        "query_id": np.repeat(queries["vec_id"].to_numpy()[query], copies),
        "vec_id": ids[by_entry[np.repeat(starts[hit], copies) + nth]],
        "score": np.repeat(scores[query, slot], copies),
    })
    out = out[out["query_id"] != out["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return out.groupby("query_id").head(k)


def usable(embedding: str) -> Column:
    """Whether a vector takes part: it is not null or all zero, and every component is a finite number."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, factor: float = FACTOR
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest ``vectors`` of every row of ``queries``.

    Both have columns vec_id and embedding.  ``score`` is the inner product in
    double precision; ties go to the smaller vec_id, and a query does not find
    its own vec_id.  Null, zero and non-finite vectors take no part, and only
    vectors with as many components as the query are compared.  With fewer
    than ``k`` candidates all are returned; an empty table gives no rows.
    Every shard meets every block of queries, in a task of bounded size.
    """
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, c: total + c.cast("double") * c.cast("double")))
    point, asking = (
        # New names for the columns tell the two tables apart where one was made from the other.
        df.filter(usable("embedding")).select(*(F.col(c).alias(c) for c in ("vec_id", "embedding")), F.size("embedding").alias("width"))
        for df in (vectors, queries)
    )
    point = point.withColumn("band", F.floor(F.log2(length) * 2))
    # One row for every half power of two among the lengths: a few thousand at most.
    counted = point.groupBy("width", "band").agg((F.floor(F.count("*") / SHARD_VECTORS) + 1).alias("shards")).collect()
    bands = vectors.sparkSession.createDataFrame(counted, "width int, band long, shards long")
    # Both sides are dealt to tasks by a hash of the keys, which differs between int and long: shard and block are long.
    blocks = F.lit(queries.count() // BLOCK_QUERIES + 1).cast("long")
    dealt = (
        point.join(F.broadcast(bands), ["width", "band"])
        .withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.col("shards")))
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select("width", "band", "shard", "block", "vec_id", "embedding")
    )
    places = bands.select("width", "band", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("shard"))
    asked = asking.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks)).join(F.broadcast(places), "width")

    def search(queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        return search_shard(queries, shard, k, factor)

    keys = ["width", "band", "shard", "block"]
    found = asked.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
