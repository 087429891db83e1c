"""Whitening of embeddings: the strongest principal components, each scaled to variance one.

The components are eigenvectors of the covariance matrix, which is never
formed.  A block of trial vectors Q is multiplied with it in one pass over the
data: every task adds up its centred rows' part of XᵀXQ.  A Chebyshev polynomial of
several such products damps the directions whose variance lies below that of
the block and raises the others.  QR makes the block orthonormal again, and
Rayleigh-Ritz finds the best components inside it.  This repeats until the
residuals certify them.  Only matrices as high as the vectors are long reach
the driver.

Components are learned from every distinct vector once, so copies do not turn
them, and apply to all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import Scratch
from tidewater.llm.vectors import finite, floored, matrix, summed, widest

SCALE = 256
COMPONENTS = 4
#: Trial vectors beside the wanted ones; more of them separate the wanted variances sooner.
SPARE = 12
#: Products with the covariance in each polynomial.
DEGREE = 10
#: Residuals, relative to the largest variance, that certify the components.
CERTIFIED = 1e-13
#: Residuals that rounding may leave; better ones are not insisted on.
ROUNDING = 1e-11
#: Variances below this share of the largest are rounding errors.
NO_VARIANCE = 1e-12


@dataclass
class Whitening:
    """What was learned from ``n`` distinct vectors: their sums, the components (columns) and variances."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    trace: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.n for total in self.sums])


def _eigenpairs(times, width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues and their eigenvectors; ``times`` multiplies a block with the matrix."""
    rng = np.random.default_rng(0)
    block = min(width, wanted + SPARE)
    q = np.linalg.qr(rng.standard_normal((width, block)))[0]
    worst = np.inf
    while True:
        product = times(q)
        ritz = q.T @ product
        values, turn = np.linalg.eigh((ritz + ritz.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, product = q @ turn, product @ turn
        top = max(values[0], 0.0)
        earlier, worst = worst, np.linalg.norm((product - q * values)[:, :wanted], axis=0).max()
        if worst <= CERTIFIED * top or block == width or (worst <= ROUNDING * top and worst > earlier / 2):
            return values[:wanted], q[:, :wanted]
        if worst > earlier / 2:
            # Too many variances lie close together: a larger block holds them all.
            q = np.linalg.qr(np.column_stack([q, rng.standard_normal((width, min(block, width - block)))]))[0]
            block, worst = q.shape[1], np.inf
            continue
        # The unwanted spectrum lies between zero and the block's least value.
        half = max(values[-1], NO_VARIANCE * top) / 2
        sigma = half / (top - half) if top > 2 * half else 1.0
        first = sigma
        before, now = q, (product - half * q) * (sigma / half)
        for _ in range(DEGREE - 1):
            following = 1 / (2 / first - sigma)
            before, now = now, (times(now) - half * now) * (2 * following / half) - sigma * following * before
            sigma = following
        q = np.linalg.qr(now)[0]


def fit(rows: DataFrame, width: int, wanted: int = COMPONENTS) -> Whitening | None:
    """Learn from the distinct vectors in column ``x`` (``width`` longs) of ``rows``; None if there are none."""
    scratch = Scratch(rows.sparkSession, "whitening")
    distinct = scratch.keep(rows.select("x").distinct())
    n = distinct.count()
    if not n or not width:
        scratch.drop(distinct)
        return None

    def halves(batch: pa.RecordBatch) -> np.ndarray:
        x = matrix(batch["x"], width)
        return np.stack([(x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)])

    high, low = summed(distinct, halves, (2, width), "long")
    sums = [(int(h) << 32) + int(l) for h, l in zip(high, low)]
    mean = np.array([total / n for total in sums])

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        return matrix(batch["x"], width) - mean

    def times(q: np.ndarray) -> np.ndarray:
        def product(batch: pa.RecordBatch) -> np.ndarray:
            x = centred(batch)
            return x.T @ (x @ q)

        return summed(distinct, product, q.shape) / n

    trace = float(summed(distinct, lambda batch: np.array([(centred(batch) ** 2).sum()]), (1,))[0]) / n
    values, components = _eigenpairs(times, width, min(wanted, width))
    real = values > NO_VARIANCE * max(values[0], 0.0)
    values, components = values[real], components[:, real]

    def covariance(batch: pa.RecordBatch) -> np.ndarray:
        white = centred(batch) @ components / np.sqrt(values)
        return white.T @ white

    error = 0.0
    if len(values):
        error = float(np.abs(summed(distinct, covariance, (len(values),) * 2) / n - np.eye(len(values))).max())
    scratch.drop(distinct)
    return Whitening(n, sums, components, values, trace, error)


def whiten(vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", scale: int = SCALE, wanted: int = COMPONENTS) -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error) for every usable vector and component.

    Vectors are scaled and rounded down to whole numbers x first.
    ``whitened`` is a vector's place along a component in standard deviations,
    ``explained`` the component's share of all variance, ``n`` the number of
    distinct vectors, ``deviation`` n² times the squared distance from their
    mean (null beyond the range of a long), and ``identity_error`` how far the
    covariance of the whitened vectors is from the identity at most.

    Vectors that are null or hold null or non-finite components are left out;
    those shorter than the longest end in zeros.  Repeated rows each get their
    results.  Components without variance do not exist, so equal vectors only,
    a single one or an empty table give no rows.
    """
    width = widest(vectors, embedding)
    rows = vectors.filter(finite(embedding)).select(F.col(key).alias("key"), floored(embedding, scale, width).alias("x"))
    learned = fit(rows, width, wanted)
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, component int, deviation long, whitened double"
    if learned is None:
        learned = Whitening(0, [], np.zeros((width, 0)), np.zeros(0), 1.0, 0.0)
    mean = learned.mean
    # Longs wrap around at 2^64, so the sum of squares is exact whenever it fits.
    wrapped = np.array([(total + 2**63) % 2**64 - 2**63 for total in learned.sums], np.int64)
    shown = len(learned.variances)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"], width)
            away = x - mean
            white = away @ learned.components / np.sqrt(learned.variances)
            deviation = ((np.int64(learned.n) * x - wrapped) ** 2).sum(axis=1)
            fits = (away**2).sum(axis=1) * float(learned.n) ** 2 < 2.0**63 * (1 - 1e-9)
            each = np.repeat(np.arange(len(x)), shown)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["key"].take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, shown + 1, dtype=np.int32), len(x))),
                    pa.array(deviation[each], mask=~fits[each]),
                    pa.array(white.ravel()),
                ],
                ["key", "component", "deviation", "whitened"],
            )

    placed = rows.mapInArrow(place, schema) if shown else rows.sparkSession.createDataFrame([], schema)
    explained = F.element_at(F.array(*map(F.lit, (learned.variances / learned.trace).tolist() or [0.0])), F.col("component"))
    return placed.select(
        F.col("key").alias(key), "component", F.lit(learned.n).cast("long").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(learned.identity_error).alias("identity_error"),
    )
