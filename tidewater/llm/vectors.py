"""What the operators on embeddings share: whole-number vectors and sums over all tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(embedding: str) -> Column:
    """Whether a vector is there and every component is a finite number."""
    return F.coalesce(F.forall(embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))


def widest(vectors: DataFrame, embedding: str) -> int:
    """The number of components of the longest finite vector; 0 if there is none."""
    return vectors.filter(finite(embedding)).agg(F.max(F.size(embedding))).first()[0] or 0


def floored(embedding: str, scale: int, width: int) -> Column:
    """``floor(scale * component)`` for every component; zeros make shorter vectors ``width`` long."""
    whole = F.transform(embedding, lambda c: F.floor(c.cast("double") * F.lit(float(scale))))
    return F.concat(whole, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(embedding)))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of vectors of ``width`` numbers as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def summed(df: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...], kind: str = "double") -> np.ndarray:
    """The sum of ``measure`` over all batches of ``df``; every task adds up its own before they meet.

    ``kind`` is ``double`` or ``long``.  Only the sum itself reaches the driver.
    """
    number = np.float64 if kind == "double" else np.int64

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(shape, number)
        for batch in batches:
            own += measure(batch)
        places = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(own.ravel()[places])], ["place", "amount"])

    total = np.zeros(int(np.prod(shape)), number)
    table = df.mapInArrow(partial, f"place long, amount {kind}").groupBy("place").agg(F.sum("amount").alias("amount")).toPandas()
    total[table["place"].to_numpy()] = table["amount"].to_numpy()
    return total.reshape(shape)
