"""All pairs of items within groups, generated across many tasks.

Some results are, by definition, every pair inside a group (copies of one
document, members of one similarity bucket).  A self-join on the group key
would make one task generate all n(n-1)/2 pairs of a large group.  Here a
group of more than ``slice_rows`` items is cut into slices by a hash of the
item, and every two slices meet on their own: no meeting makes more than about
``slice_rows`` squared pairs, however large the group.  Small groups keep a
single slice and are not repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_ROWS = 10_000


def pairs_within(
    df: DataFrame,
    group: str,
    item: str,
    size: str,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """(item_a, item_b) for every two distinct items of a group, item_a < item_b.

    ``size`` holds each row's group size (how many rows share its ``group``).
    """
    sized = df.filter(F.col(size) > 1).withColumn(
        "_slices", F.ceil(F.col(size) / F.lit(slice_rows)).cast("int")
    )
    cut = sized.select(group, item, "_slices", F.pmod(F.xxhash64(item), F.col("_slices")).cast("int").alias("_own"))
    # Slices a <= b meet once: an item is on the left for all b from its own on, on the right for all a up to its own.
    left = cut.select(group, item, F.col("_own").alias("_a"), F.explode(F.sequence("_own", F.col("_slices") - 1)).alias("_b"))
    right = cut.select(group, item, F.explode(F.sequence(F.lit(0), "_own")).alias("_a"), F.col("_own").alias("_b"))
    p, q = F.col(f"p.{item}"), F.col(f"q.{item}")
    return (
        left.alias("p")
        .join(right.alias("q"), [group, "_a", "_b"])
        .filter((F.col("_a") < F.col("_b")) | (p < q))
        .select(F.least(p, q).alias("item_a"), F.greatest(p, q).alias("item_b"))
    )
