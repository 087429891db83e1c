"""Scoring text with a context-tree-weighted byte model, and with word frequencies for comparison.

Every byte is predicted from the bytes before it, bit by bit.  For each
context of 0 to ``DEPTH`` bytes and each beginning of the next byte, the
learned texts give a Krichevsky-Trofimov estimate of the next bit.  Context-
tree weighting mixes the estimates of all depths: a context counts for as much
as its own estimate explained the learned texts better than those of the
longer contexts below it.  The sum of the bits' logarithms is the text's code
length.

Nothing learned is cut off: the tree is a table, built level by level with
grouped sums and joins, and so is the table of word counts.  What a byte costs
depends only on itself and the ``DEPTH`` bytes before it, its gram.  The most
frequent grams and words, a fixed number, go to the executors with their
costs; the others, none of which is frequent, are joined with the full tables.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import Scratch

DEPTH = 5
FREQUENT_GRAMS = 1_000_000
FREQUENT_WORDS = 200_000
#: Bytes of text, and distinct words, that a task counts before it passes them on.
BYTES_AT_ONCE = 4_000_000
WORDS_AT_ONCE = 500_000
END = b"\n"


def tokens_of(text: str | None) -> list[bytes]:
    """Words between ASCII blanks, with A to Z in lower case, and one end."""
    return [*(text or "").encode().lower().split(), END]


def grams(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the ``DEPTH`` bytes before it as one integer, newest byte last, and the bytes in each text.

    A text reads as its tokens with a blank between them.
    """
    data = [b" " * DEPTH + b" ".join(tokens) for tokens in texts]
    lengths = np.fromiter(map(len, data), np.int64, len(data))
    # The eight bytes from every place on as one big-endian number; a gram is its first DEPTH + 1 bytes.
    flat = b"".join([*data, bytes(8)])
    windows = np.ndarray(lengths.sum(), ">i8", flat, strides=(1,))
    whole = np.ones(len(windows), bool)
    for back in range(1, DEPTH + 1):
        whole[np.cumsum(lengths) - back] = False
    return windows[whole].astype(np.int64) >> 8 * (7 - DEPTH) & (1 << 8 * (DEPTH + 1)) - 1, lengths - DEPTH


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """Batches cut where their texts reach BYTES_AT_ONCE, with the tokens of every text."""
    for batch in batches:
        start, size, tokens = 0, 0, []
        for i, text in enumerate(batch["text"], 1):
            tokens.append(tokens_of(text.as_py()))
            size += sum(map(len, tokens[-1]))
            if size >= BYTES_AT_ONCE or i == batch.num_rows:
                yield batch.slice(start, i - start), tokens
                start, size, tokens = i, 0, []


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of grams (all, and those to learn from) and of the words to learn from."""
    words: Counter[bytes] = Counter()

    def counted_words() -> pa.RecordBatch:
        times = pa.array(words.values(), pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.nulls(len(words), pa.int64()), pa.array(words, pa.binary()), times, times], ["gram", "word", "learned", "seen"]
        )

    for batch, texts in _portions(batches):
        learn = batch["learn"].to_numpy(zero_copy_only=False)
        packed, lengths = grams(texts)
        marked, times = np.unique(packed << 1 | np.repeat(learn, lengths), return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(marked >> 1), pa.nulls(len(marked), pa.binary()), pa.array(times * (marked & 1)), pa.array(times)],
            ["gram", "word", "learned", "seen"],
        )
        for i in np.flatnonzero(learn).tolist():
            words.update(texts[i])
        if len(words) >= WORDS_AT_ONCE:
            yield counted_words()
            words.clear()
    yield counted_words()


def log_gamma(x: Column) -> Column:
    """Natural logarithm of the gamma function for x >= 0.5, by Stirling's series at x + 4."""
    y = x + 4
    series = (y - 0.5) * F.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y * y * y)
    return series - F.log(x * (x + 1) * (x + 2) * (x + 3))


def _own() -> Column:
    """The log probability that the Krichevsky-Trofimov estimator gives to all bits learned at a node."""
    zeros = F.col("visits") - F.col("ones")
    own = log_gamma(F.col("ones") + 0.5) + log_gamma(zeros + 0.5) - log_gamma(F.col("visits") + 1.0) - 1.1447298858494002
    return F.when(F.col("visits") > 0, own).otherwise(0.0)


def _suffix(depth: int) -> Column:
    """The last ``depth`` bytes of a context."""
    return F.col("context").bitwiseAND((1 << 8 * depth) - 1)


def gram_costs(counted: DataFrame, scratch: Scratch) -> DataFrame:
    """(gram, seen, cost): the log10 probability of every gram's last byte after the bytes before it.

    ``counted`` (gram, learned, seen) tells how often each gram was learned,
    which may be never.  A node of the tree is a context and the beginning of
    the next byte, with a leading one.  Where a context was never learned, the
    deepest learned one predicts.
    """
    asked = counted.select("gram", "learned", "seen", F.shiftright("gram", 8).alias("context"), F.col("gram").bitwiseAND(255).alias("byte"))
    # A context has at most 256 grams, so their bits are spread out where the context is.
    bits = asked.select("context", "byte", "learned").repartition("context").select(
        "context", "byte", "learned", F.explode(F.sequence(F.lit(0), F.lit(7))).alias("place")
    )
    deepest = bits.groupBy("context", F.expr("shiftright(byte + 256, 8 - place)").alias("begun")).agg(
        F.sum("learned").alias("visits"), F.sum(F.expr("(shiftright(byte, 7 - place) & 1) * learned")).alias("ones")
    )
    # all = log((e^own + e^below) / 2), written so that nothing overflows; a node without longer contexts has its own only.
    own, below = F.col("own"), F.col("below")
    weighted = F.greatest(own, below) + F.log1p(F.exp(F.least(own, below) - F.greatest(own, below))) - 0.6931471805599453
    levels = [scratch.keep(deepest)]
    for depth in range(DEPTH - 1, -1, -1):
        everything = own if depth == DEPTH - 1 else weighted
        above = levels[-1].withColumn("own", _own()).groupBy(_suffix(depth).alias("context"), "begun").agg(
            F.sum("visits").alias("visits"), F.sum("ones").alias("ones"), F.sum(everything).alias("below")
        )
        levels.append(scratch.keep(above))
    # From the root down: what the shorter contexts add to the mix, and the weight left for the longer ones.
    estimate = (F.col("ones") + 0.5) / (F.col("visits") + 1)
    stay = 1 / (1 + F.exp(F.least(below - _own(), F.lit(700.0))))
    here = levels[-1].withColumn("mixed", F.lit(0.0)).withColumn("rest", F.lit(1.0)).withColumn("chance", estimate)
    for depth in range(1, DEPTH + 1):
        above = here.withColumn("stay", stay).select(
            F.col("context").alias("up"), "begun", (F.col("mixed") + F.col("rest") * F.col("stay") * estimate).alias("mixed"),
            (F.col("rest") * (1 - F.col("stay"))).alias("rest"), F.col("chance").alias("shorter"),
        )
        chance = F.when(F.col("visits") > 0, F.col("mixed") + F.col("rest") * estimate).otherwise(F.col("shorter"))
        here = levels[DEPTH - depth].withColumn("up", _suffix(depth - 1)).join(above, ["up", "begun"]).withColumn("chance", chance)
    chances = here.select("context", "begun", "chance").repartition("context").groupBy("context").agg(
        F.map_from_entries(F.collect_list(F.struct("begun", "chance"))).alias("chances")
    )
    cost = F.expr("""aggregate(sequence(0, 7), 0D, (total, place) -> total
        + log10(abs(1 - (shiftright(byte, 7 - place) & 1) - chances[shiftright(byte + 256, 8 - place)])))""")
    costs = scratch.keep(asked.join(chances, "context").select("gram", "seen", cost.alias("cost")))
    for level in levels:
        scratch.drop(level)
    return costs


def frequent_costs(costs: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The grams seen most often, at most ``most``, in order, and their costs."""
    step = F.floor(F.log2("seen") * 8)
    sizes = costs.groupBy(step.alias("step")).count().withColumn("grams", F.sum("count").over(Window.orderBy(F.desc("step"))))
    least = sizes.filter(F.col("grams") <= most).agg(F.min("step")).first()[0]
    chosen = costs.filter(step >= F.lit(least)).select("gram", "cost").toArrow()
    order = np.argsort(keys := chosen["gram"].to_numpy())
    return keys[order], chosen["cost"].to_numpy()[order]


SCORED = "doc_id long, n_tokens long, n_known long, logs double, score double, rare_words array<binary>, rare_grams array<long>"


def score_texts(
    docs: DataFrame, learn: Column, frequent_grams: int = FREQUENT_GRAMS, frequent_words: int = FREQUENT_WORDS
) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    The model learns from the rows for which ``learn`` is true.  The tokens of
    a text are its words and one end.  ``score`` is the byte model's log10
    probability of the text; divided by its bytes it is the code length per
    byte.  ``base_score`` is that of smoothed token frequencies, ``n_known``
    counts the learned tokens.  A null text is empty: its only token is the
    end.  Repeated rows are scored, and learned from, each on their own.  If
    nothing is learned every bit has probability one half, and nothing is
    known.  An empty table gives an empty result.  ``frequent_grams`` and
    ``frequent_words`` change the speed, not the scores.
    """
    scratch = Scratch(docs.sparkSession, "language-model")
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    counted = scratch.keep(
        texts.select("text", "learn").mapInArrow(_count, "gram long, word binary, learned long, seen long")
        .groupBy("gram", "word").agg(F.sum("learned").alias("learned"), F.sum("seen").alias("seen"))
    )
    costs = gram_costs(counted.filter("gram is not null").select("gram", "learned", "seen"), scratch)
    keys, known_costs = frequent_costs(costs, frequent_grams)
    words = counted.filter("word is not null").select("word", F.col("learned").alias("n"))
    distinct, total = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    base = float(np.log10(total + 0.5 * (distinct + 1)))
    top = words.orderBy(F.desc("n"), "word").limit(frequent_words).toArrow()
    frequent = dict(zip(top["word"].to_pylist(), np.log10(top["n"].to_numpy() + 0.5).tolist()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Looking a gram up by its hash takes a fraction of the time of a search in the sorted keys.
        places, padded_costs = pd.Index(keys), np.append(known_costs, 0.0)
        for batch, texts in _portions(batches):
            packed, lengths = grams(texts)
            ends = np.cumsum(lengths)
            at = places.get_indexer(packed)
            scores = np.add.reduceat(padded_costs[at], ends - lengths)
            rare = np.flatnonzero(at < 0)
            rare_ends = np.searchsorted(rare, np.append(0, ends)).astype(np.int32)
            rows = []
            for tokens in texts:
                logs = list(map(frequent.get, tokens))
                unknown = [token for token, value in zip(tokens, logs) if value is None] if None in logs else []
                rows.append((len(tokens), len(tokens) - len(unknown), sum(filter(None, logs)), unknown))
            n_tokens, n_known, logs, rare_words = zip(*rows)
            columns = [
                batch["doc_id"], pa.array(n_tokens), pa.array(n_known), pa.array(logs, pa.float64()), pa.array(scores),
                pa.array(rare_words, pa.list_(pa.binary())), pa.ListArray.from_arrays(pa.array(rare_ends), pa.array(packed[rare])),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "logs", "score", "rare_words", "rare_grams"])

    scored = scratch.keep(texts.select("doc_id", "text").mapInArrow(score, SCORED).withColumn("row", F.monotonically_increasing_id()))
    rare_words = scored.select("row", F.explode("rare_words").alias("word")).join(words, "word", "left").select(
        "row", F.col("n").isNotNull().cast("long").alias("more_known"),
        F.log10(F.coalesce("n", F.lit(0)) + 0.5).alias("more_logs"), F.lit(0.0).alias("more_score"),
    )
    rare_grams = scored.select("row", F.explode("rare_grams").alias("gram")).join(costs, "gram").select(
        "row", F.lit(0).cast("long"), F.lit(0.0), "cost"
    )
    more = ["more_known", "more_logs", "more_score"]
    looked_up = rare_words.union(rare_grams).groupBy("row").agg(*(F.sum(c).alias(c) for c in more))
    whole = scored.drop("rare_words", "rare_grams").join(looked_up, "row", "left").fillna(0, more)
    return whole.select(
        "doc_id", "n_tokens", (F.col("n_known") + F.col("more_known")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.col("more_logs") - F.col("n_tokens") * base).alias("base_score"),
        (F.col("score") + F.col("more_score")).alias("score"),
    )
