"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated up to a
fixed number of passes.  A document's virtual finish time is the words its
source has sent up to and including it, divided by the source's target.  In
order of finish time the queues interleave by their weights at every point.
The targets add up to the mix's budget of words, so the budget is used up at
time one, and the mix ends there; a document across that point is in the mix
if at least half of it comes before.  So every source gets its target to
within half a document, however long single documents of other sources are.

Running totals over a source need no single sorted task: its documents are
dealt into spans of even size, each span is summed on its own, and the small
table of span sums gives every span its start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import Scratch

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: How often a document may appear in the mix.
PASSES = 3
#: About so many rows are sorted together.
RANGE_ROWS = 50_000

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of words between ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, passes: int = PASSES) -> DataFrame:
    """(source, source_no, source_size, target), one row per source.

    The sources share the sum of all sizes by weight.  No target exceeds
    ``passes`` times its source's size; what is above goes to the other
    sources by weight.  This table has one row per source and is small.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1)
    totals = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name))
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * passes)
    )
    # Water filling: the sources that reach their bound first, in that order, are those with the least bound per weight.
    rising = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    weight_left = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    shared = totals.withColumn("level", left / weight_left).withColumn("full", F.col("level") * F.col("weight") >= F.col("most"))
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), F.col("most").cast("double")).otherwise(level * F.col("weight"))
    return shared.select("source", "source_no", "source_size", target.alias("target"))


def _running_total(df: DataFrame, value: str, queue: str, span: str, order: list[str]) -> DataFrame:
    """``df`` with ``running``: the sum of ``value`` over its queue up to each row, by span and then ``order``."""
    earlier = Window.partitionBy(queue).orderBy(span).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(queue, span)
        .agg(F.sum(value).alias("_sum"))
        .select(queue, span, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(queue, span).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        df.withColumn("_inside", F.sum(value).over(inside))
        .join(starts, [queue, span])
        .withColumn("running", F.col("_start") + F.col("_inside"))
        .drop("_start", "_inside")
    )


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    passes: int = PASSES,
    seed: int = 17,
) -> DataFrame:
    """(doc_id, source, size, source_size, target, pass, finish, taken) for every pass of every document.

    ``taken`` tells whether the mix holds
    this pass; ``finish`` orders what it holds.  The shuffle depends on
    ``seed`` and doc_id only, so reruns agree.  Null and empty texts have size
    0 and cost nothing; a null source is a source, named last.  A source
    without words has target 0 and is taken once.  Rows that repeat a doc_id
    queue one after the other.  An empty table gives an empty mix.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    sizes = scratch.keep(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), word_count("text").alias("size")))
    rows = sizes.count()
    spans = rows // RANGE_ROWS + 1
    targets = scratch.keep(source_targets(sizes, weights, passes))
    shuffled = F.xxhash64(F.lit(seed), "doc_id")
    queued = (
        sizes.join(targets, sizes["source"].eqNullSafe(targets["source"]))
        .drop(targets["source"])
        .withColumn("shuffled", shuffled)
        .withColumn("span", F.pmod("shuffled", F.lit(spans)))
    )
    once = _running_total(queued, "size", "source_no", "span", ["shuffled", "doc_id", "size"]).drop("shuffled", "span")
    sent = F.col("pass") * F.col("source_size") + F.col("running")
    time = lambda words: F.when(F.col("target") > 0, words / F.col("target")).otherwise(F.col("pass") + 1.0)
    return once.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(passes - 1)))).select(
        "doc_id", "source", "size", "source_size", "target", "pass", time(sent).alias("finish"),
        (time(sent - F.col("size") / 2) <= 1).alias("taken"),
    )


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, passes: int = PASSES) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it is taken, sorted by finish time.

    Rows that share a doc_id, or have none, are taken equally often, each as a row of its own.
    """
    taken = mix(docs, weights, passes).filter("taken")
    times = taken.groupBy(F.col("doc_id").alias("_taken"), F.col("pass").alias("_pass")).agg(F.min("finish").alias("_finish"))
    return docs.join(times, docs["doc_id"].eqNullSafe(times["_taken"])).sort("_finish", "_taken").select(*(docs[c] for c in docs.columns))
