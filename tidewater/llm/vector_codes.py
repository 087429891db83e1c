"""Short codes for vectors: product quantization with exact ball k-means.

Vectors of whole numbers are cut into equal parts.  Each part position has a
codebook, and a part is coded as the number of its nearest entry.  Codebooks
are learned by alternating assignment and averaging over all vectors.

Every entry is the centre of a ball that holds the parts assigned to it so
far.  An entry can only win over parts of the ball if it lies within twice the
ball's radius, so most entries are no neighbours and are never compared.  A
part closer to its centre than half the way to the nearest neighbour is in the
stable core and keeps its entry.  Outside the core, neighbours are taken by
distance: each is compared only with the rings that it can reach.  This skips
work but never a nearest entry, so the result is that of comparing everything.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import Scratch
from tidewater.llm.vectors import finite, floored, matrix, summed, widest

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6


def nearest_entries(points: np.ndarray, entries: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every point (ties: the lowest number) and its squared distance.

    ``before`` holds each point's earlier entry; any numbers give the same
    result, good ones give it sooner.
    """
    between = ((entries[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)
    apart = ((points - entries[before]) ** 2).sum(axis=1)
    code, least = before.copy(), apart.copy()
    outward = np.lexsort((-apart, before))
    starts = np.searchsorted(before[outward], np.arange(len(entries) + 1))
    for centre in range(len(entries)):
        # The ball's members, the outermost first: a neighbour's rings are then a prefix.
        ball = outward[starts[centre] : starts[centre + 1]]
        if not len(ball):
            continue
        reach = -4 * apart[ball]
        for other in np.argsort(between[centre], kind="stable"):
            ring = ball[: np.searchsorted(reach, -between[centre, other], side="right")]
            if not len(ring):
                break
            if other == centre:
                continue
            away = ((points[ring] - entries[other]) ** 2).sum(axis=1)
            closer = (away < least[ring]) | ((away == least[ring]) & (other < code[ring]))
            code[ring[closer]], least[ring[closer]] = other, away[closer]
    return code, least


@dataclass
class VectorCodes:
    """``codes``: the kept columns, code (binary, one byte a part) and error; ``codebooks``: [part, entry, place]."""

    codes: DataFrame
    codebooks: np.ndarray


def compress(
    vectors: DataFrame,
    keep: list[str] | None = None,
    embedding: str = "embedding",
    order: str = "vec_id",
    scale: int = SCALE,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> VectorCodes:
    """Code every vector, with codebooks learned from all of them.

    Components are scaled and rounded down to whole numbers first.  Each
    codebook starts as that part of the first ``entries`` vectors by
    ``order`` (nulls last, equal ones by their components); with fewer vectors
    it has fewer entries.  An entry becomes the rounded-down mean of its
    parts; one without parts stays.  ``error`` is the squared distance
    between a vector and its entries.

    Vectors that are null or hold null or non-finite components are left out.
    Vectors shorter than the longest end in zeros.  Repeated rows count each
    time.  An empty table gives no codes and empty codebooks.  Components so
    large that squared distances would not fit a long are cut to the bound.
    """
    keep = [order] if keep is None else keep
    width = -(-widest(vectors, embedding) // parts) * parts
    size = width // parts
    bound = math.isqrt(2**62 // max(width, 4 * size, 1)) // 2
    bound = min(bound, 2**31 - 1)
    whole = F.transform(floored(embedding, scale, width), lambda c: F.greatest(F.least(c, F.lit(bound)), F.lit(-bound)).cast("int"))
    named = F.struct(*keep).alias("row")
    usable = vectors.filter(finite(embedding)).select(named, F.col(order).alias("rank"), whole.alias("parts"))
    first = usable.orderBy(F.asc_nulls_last("rank"), "parts").limit(entries).select("parts").collect()
    books = np.array([row["parts"] for row in first], np.int64).reshape(len(first), parts, size).transpose(1, 0, 2)
    scratch = Scratch(vectors.sparkSession, "vector-codes")
    coded = usable.select("row", "parts", F.lit(bytes(parts)).alias("code"), F.lit(0).cast("long").alias("error"))
    row_type = coded.schema["row"].dataType.simpleString()
    stored = None
    for turn in range(rounds + 1):

        def assign(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = matrix(batch["parts"], width).reshape(-1, parts, size).astype(np.int64)
                before = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(-1, parts).astype(np.int64)
                found = [nearest_entries(points[:, p], books[p], before[:, p]) for p in range(parts)]
                codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
                error = sum(least for _, least in found)
                code = pa.array([own.tobytes() for own in codes], pa.binary())
                yield pa.RecordBatch.from_arrays([batch["row"], batch["parts"], code, pa.array(error)], ["row", "parts", "code", "error"])

        def gather(batch: pa.RecordBatch, books: np.ndarray = books) -> np.ndarray:
            """For every part and entry: the sums of its parts' components, then their number."""
            points = matrix(batch["parts"], width).reshape(-1, parts, size).astype(np.int64)
            codes = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(-1, parts)
            total = np.zeros((parts, books.shape[1], size + 1), np.int64)
            for p in range(parts):
                np.add.at(total[p, :, :size], codes[:, p], points[:, p])
                total[p, :, size] = np.bincount(codes[:, p], minlength=books.shape[1])
            return total

        if not width or not len(first):
            break
        earlier = stored
        stored = scratch.keep(coded.mapInArrow(assign, f"row {row_type}, parts array<int>, code binary, error long"))
        coded = stored
        if earlier is not None:
            scratch.drop(earlier)
        if turn < rounds:
            total = summed(stored.select("parts", "code"), gather, (parts, books.shape[1], size + 1), "long")
            count = total[:, :, size:]
            books = np.where(count > 0, total[:, :, :size] // np.maximum(count, 1), books)
    return VectorCodes(coded.select("row.*", "code", "error"), books)
