"""Recommending items to users by what users with the same items have.

Every item of a user speaks for all items that were had together with it, so
there are far more (user, item, other item) triples than users or answers.
They never leave the task that makes them: a task gets the items of a block of
users, and the links to a part of the items to recommend.  It adds the triples
up and only passes on the best of every user.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of users' items, and links, that a task gets, roughly.
BLOCK_ROWS = 100_000
PART_LINKS = 500_000
#: Triples that a task adds up at once, roughly.
TRIPLES_AT_ONCE = 1 << 21


def _totals(keys: np.ndarray, amounts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys (below ``size``) whose amounts add up to more than zero, in order, and their totals."""
    if size <= 4 * len(keys):
        cells, total = np.arange(size), np.bincount(keys, amounts, size)
    else:
        cells, place = np.unique(keys, return_inverse=True)
        total = np.bincount(place, amounts, len(cells))
    return cells[total > 0], total[total > 0]


def best_of_block(held: pd.DataFrame, links: pd.DataFrame, k: int) -> pd.DataFrame:
    """(user, item, score): the ``k`` best items among the ``other`` of ``links`` for every user of ``held``."""
    user, users = pd.factorize(held["user"])
    order = np.argsort(user, kind="stable")
    user, had = user[order], held["item"].to_numpy()[order]
    other, others = pd.factorize(links["other"], sort=True)
    item, items = pd.factorize(links["item"])
    by_item = np.argsort(item, kind="stable")
    other, weight = other[by_item], links["weight"].to_numpy()[by_item]
    # An item without links is the last one, of size zero.
    sizes = np.append(np.bincount(item, minlength=len(items)), 0)
    starts = np.cumsum(sizes) - sizes
    row, taken = pd.Index(items).get_indexer(had), pd.Index(others).get_indexer(had)
    width = len(others)
    found = []
    # A user's items differ, so one user makes no more triples than there are links.
    begins = np.searchsorted(user, np.arange(len(users) + 1))
    triples = np.append(0, np.cumsum(sizes[row]))[begins]
    first = 0
    while first < len(users):
        end = max(first + 1, int(np.searchsorted(triples, triples[first] + TRIPLES_AT_ONCE, "right")) - 1)
        own = slice(begins[first], begins[end])
        n = sizes[row[own]]
        at = np.repeat(starts[row[own]] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        base = (user[own] - first) * width
        mine = taken[own] >= 0
        cells, total = _totals(
            np.concatenate([np.repeat(base, n) + other[at], base[mine] + taken[own][mine]]),
            np.concatenate([weight[at], np.full(mine.sum(), -np.inf)]),  # not what the user has
            (end - first) * width,
        )
        whose = cells // width
        best = np.lexsort((-total, whose))  # equal scores keep the order of the items
        counts = np.bincount(whose, minlength=end - first)
        best = best[np.arange(len(cells)) - np.repeat(np.cumsum(counts) - counts, counts) < k]
        found.append((whose[best] + first, cells[best] % width, total[best]))
        first = end
    who, what, score = (np.concatenate(column) for column in zip(*found))
    return pd.DataFrame({"user": users[who], "item": others[what], "score": score.astype(np.int64)})


def recommend(
    held: DataFrame, links: DataFrame, most_links: int, k: int, block_rows: int = BLOCK_ROWS, part_links: int = PART_LINKS
) -> DataFrame:
    """(user, rank, item, score): the ``k`` items that a user lacks and that the links from the user's items favour most.

    ``held`` (user, item) is a stored table without repeated rows, ``links``
    (item, other, weight) has every pair once, with a whole positive weight.
    An item's score is the sum of the weights that lead to it; equal scores are
    in the order of the items.  ``most_links`` is at least the number of links.
    """
    blocks, parts = (F.lit(rows // size + 1).cast("long") for rows, size in ((held.count(), block_rows), (most_links, part_links)))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    asking = held.select("user", "item", F.pmod(F.xxhash64("user"), blocks).alias("block"), every(parts).alias("part"))
    dealt = links.withColumn("part", F.pmod(F.xxhash64("other"), parts)).withColumn("block", every(blocks))

    def best(held: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
        if held.empty or links.empty:
            return pd.DataFrame({"user": [], "item": [], "score": []})
        return best_of_block(held, links, k)

    keys = ["block", "part"]
    found = asking.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInPandas(best, "user string, item string, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "item")))
    return ranked.filter(F.col("rank") <= k).select("user", "rank", "item", "score")
