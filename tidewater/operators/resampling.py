"""How far chance can move a ranking measure: resampling in one pass over distributed rows.

Drawing rows with replacement gives every row a random number of copies, which
for all but tiny tables follows a Poisson distribution with mean one.  So each
task can draw its own rows' copies for all resamples at once, and only sums
leave it.  The draws depend on the score and the seed alone: a repeated task
draws the same, and so does a later run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.lineage import written_once

RESAMPLES = 1_000
#: Distinct scores whose draws are in memory together.
SCORES_AT_ONCE = 512
_SUMS = "first double, resample int, positives double, negatives double, wins double"


def _copies(scores: np.ndarray, counts: np.ndarray, resamples: int, seed: int) -> np.ndarray:
    """Copies drawn of each score's rows by label, for the original (first) and every resample."""
    drawn = np.empty((2, len(scores), resamples + 1))
    for i, key in enumerate(scores.view(np.uint64)):
        draw = np.random.Generator(np.random.Philox(key=np.array([key, seed], np.uint64)))
        for label in (0, 1):
            drawn[label, i, 0] = counts[label, i]
            drawn[label, i, 1:] = draw.poisson(counts[label, i], resamples)
    return drawn


def _sums(batches: Iterator[pa.RecordBatch], resamples: int, seed: int) -> Iterator[pa.RecordBatch]:
    """For rising scores: how many rows of each label every resample has, and how many pairs are in the right order."""
    first = None
    positives, negatives, wins = np.zeros((3, resamples + 1))
    for batch in batches:
        columns = [column.to_numpy() for column in batch.columns]
        for start in range(0, batch.num_rows, SCORES_AT_ONCE):
            score, positive, negative = (column[start : start + SCORES_AT_ONCE] for column in columns)
            first = score[0] if first is None else first
            neg, pos = _copies(score, np.stack([negative, positive]), resamples, seed)
            below = negatives + np.cumsum(neg, axis=0) - neg / 2
            wins += (pos * below).sum(axis=0)
            positives += pos.sum(axis=0)
            negatives += neg.sum(axis=0)
    if first is not None:
        number = np.arange(resamples + 1, dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(column) for column in (np.full(resamples + 1, first), number, positives, negatives, wins)],
            ["first", "resample", "positives", "negatives", "wins"],
        )


def auc_interval(scored: DataFrame, resamples: int = RESAMPLES, seed: int = 1, level: float = 0.95) -> DataFrame:
    """One row (rows, auc, low, high): the area under the ROC curve and the range that chance leaves it.

    ``scored`` has a ``score`` and a ``label`` of 0 or 1.  ``auc`` is exact,
    equal scores counting one half.  ``low`` and ``high`` bound the middle
    ``level`` of the areas of all resamples that have both labels.  All three
    are NULL if the rows lack a label.
    """
    count = lambda label: F.count(F.when(F.col("label") == label, 1)).alias(f"n{label}")
    # Adding 0.0 turns a negative zero into the zero that it equals.
    counts = scored.groupBy((F.col("score") + F.lit(0.0)).alias("score")).agg(count(1), count(0))
    with written_once(counts, "score-counts") as kept:
        rising = kept.repartitionByRange("score").sortWithinPartitions("score")
        sums = rising.mapInArrow(lambda batches: _sums(batches, resamples, seed), _SUMS)
        lower = Window.partitionBy("resample").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
        before = F.coalesce(F.sum("negatives").over(lower), F.lit(0.0))
        pairs = F.sum("positives") * F.sum("negatives")
        areas = (
            sums.withColumn("wins", F.col("wins") + F.col("positives") * before)
            .groupBy("resample")
            .agg((F.sum("positives") + F.sum("negatives")).cast("long").alias("rows"), F.when(pairs > 0, F.sum("wins") / pairs).alias("auc"))
        )
        original, drawn = F.col("resample") == 0, F.when(F.col("resample") > 0, F.col("auc"))
        edges = [F.percentile(drawn, F.lit(share)) for share in ((1 - level) / 2, (1 + level) / 2)]
        found = areas.agg(
            F.coalesce(F.max(F.when(original, F.col("rows"))), F.lit(0)).alias("rows"), F.max(F.when(original, F.col("auc"))).alias("auc"),
            edges[0].alias("low"), edges[1].alias("high"),
        )
        return scored.sparkSession.createDataFrame([found.first()], "rows long, auc double, low double, high double")
