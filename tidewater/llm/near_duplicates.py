"""Near duplicates by SimHash fingerprints, searched in Burkhard-Keller trees.

Every text becomes 64 bits: each bit is the majority vote of its word
shingles' hashes.  Documents whose fingerprints differ in few bits are
linked, and linked documents form groups.

Equal fingerprints are merged first, so a group of exact copies is one entry.
To compare fingerprints without comparing all with all, the 64 bits are cut
into ``distance + 2`` blocks: two fingerprints within the distance agree on at
least two whole blocks, so they meet in the shard of that pair of blocks.
Each shard is a BK-tree, whose children are keyed by their integer Hamming
distance to the parent; a search follows only the edges within the radius.
A shard's tree lives where its fingerprints are, so nothing is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.storage import Scratch

SHINGLE_WORDS = 4
DISTANCE = 4
HASH_SEED = 42
#: Shingle hashes whose bits are counted at once.
VOTES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of ``text``, as a signed integer; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(shingle_words))))
    total = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(64, np.int64)
    hashes = map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles)
    while len(some := np.fromiter(islice(hashes, VOTES_AT_ONCE), ">u8")):
        votes += np.unpackbits(some.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > total).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) with the fingerprint as a signed long."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [simhash(text.as_py(), shingle_words) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(marks, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of_batches, "doc_id long, fingerprint long")


def shard_keys(fingerprint: str, distance: int) -> Column:
    """One key per pair of bit blocks; fingerprints within ``distance`` bits share at least one key."""
    edges = [64 * k // (distance + 2) for k in range(distance + 3)]
    block = [
        F.shiftrightunsigned(fingerprint, low).bitwiseAND((1 << (high - low)) - 1)
        for low, high in zip(edges, edges[1:])
    ]
    pairs = combinations(range(distance + 2), 2)
    return F.array(*(F.xxhash64(F.lit(k), block[i], block[j]) for k, (i, j) in enumerate(pairs)))


def tree_links(values: list[int], distance: int) -> list[int]:
    """For each of the distinct ``values``, the position of the first value of its group.

    The values are added to a BK-tree one by one.  All values under an edge
    of at most ``distance`` are already linked to its parent, so a value that
    matches the parent need not visit them: a dense group costs few visits.
    """
    group = list(range(len(values)))

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    children: list[dict[int, int]] = [{} for _ in values]
    for new in range(1, len(values)):
        value, to_visit = values[new], [0]
        while to_visit:
            node = to_visit.pop()
            apart = (value ^ values[node]).bit_count()
            nearest = apart - distance
            if apart <= distance:
                first, other = sorted((find(node), find(new)))
                group[other] = first
                nearest = distance + 1
            to_visit += [child for edge, child in children[node].items() if nearest <= edge <= apart + distance]
        node = 0
        while (following := children[node].setdefault((value ^ values[node]).bit_count(), new)) != new:
            node = following
    return [find(i) for i in range(len(values))]


def _shard_links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) between the fingerprints of each shard; the rows arrive sorted by shard."""

    def links(rows: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.diff(rows[0], prepend=rows[0][0] - 1))
        ends = np.append(starts[1:], rows.shape[1])
        pairs = []
        for start, end in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
            nodes = rows[1, start:end].tolist()
            roots = tree_links(rows[1, start:end].view(np.uint64).tolist(), distance)
            pairs += [(nodes[i], nodes[root]) for i, root in enumerate(roots) if root != i]
        a, b = zip(*pairs) if pairs else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    waiting: list[np.ndarray] = []
    for batch in batches:
        rows = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])
        if not rows.shape[1]:
            continue
        if waiting and rows[0, -1] == waiting[0][0, -1]:
            waiting.append(rows)
            continue
        last = int(np.searchsorted(rows[0], rows[0, -1]))
        yield links(np.concatenate([*waiting, rows[:, :last]], axis=1)) if waiting or last else links(rows[:, :1])
        waiting = [rows[:, last:]]
    if waiting:
        yield links(np.concatenate(waiting, axis=1))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is a signed long.  ``component_id`` is the smallest doc_id
    that can be reached over links of at most ``distance`` differing bits.
    Null and empty texts, and those of blanks only, have fingerprint 0 and are
    linked like any other.  Rows that repeat a doc_id, or have none, are linked
    through their fingerprints; a group without any id has none either.  An
    empty table gives an empty result.  Other columns of ``docs`` are not read.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    marked = scratch.keep(fingerprints(docs, shingle_words))
    distinct = scratch.keep(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    shards = (
        distinct.select(F.explode(shard_keys("fingerprint", distance)).alias("shard"), "fingerprint")
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    linked = components(shards.mapInArrow(partial(_shard_links, distance=distance), "a long, b long"), scratch)
    grouped = distinct.join(linked, distinct["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("group")
    )
    named = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    groups = grouped.join(named, "group").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the one with the smallest doc_id.

    Of rows that repeat that id the first stored one stays; a row without an
    id stays only if its group has no id.
    """
    scratch = Scratch(docs.sparkSession, "one-of-each-group")
    row = max(docs.columns, key=len) + "_row"  # longer than every name in use, so it cannot clash
    rows = scratch.keep(docs.withColumn(row, F.monotonically_increasing_id()))
    groups = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), shingle_words, distance)
    ids = rows.select(F.col(row).alias("number"), F.col("doc_id").alias("id"))
    order = F.struct(F.col("id").isNull(), "id", "number")
    first = groups.join(ids, groups["doc_id"] == ids["number"]).groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select(F.col("first.number").alias(row)), row, "left_semi").select(*docs.columns)
