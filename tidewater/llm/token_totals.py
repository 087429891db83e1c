"""Token totals by source, language and tokenizer version, maintained by signed changes.

Totals are additive: an insert adds a document's tokens, a delete takes them
away, and a revision takes away the old text's and adds the new text's.  So a
batch of changes is reduced to its own small table of signed sums, and the
totals are the sum over all committed batches; no earlier text is read again.

A batch commits once.  Its sums are written to a new folder first, then one
line in the list of commits names that folder.  A batch that failed half-way
has no line and counts for nothing; a batch sent again is recognised by its id.
"""

from __future__ import annotations

import base64
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space too long for the lookahead of that pattern.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")
SUMS = "source string, lang string, tokenizer string, documents long, tokens long"
COMMITS = "batch_id string, folder string, committed_at timestamp"


@lru_cache(2)
def _encodings(path: str):
    """The vocabulary with its split pattern, and one that takes a whole text as a single piece."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tuple(tiktoken.Encoding(path, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}) for pattern in (PATTERN, "(?s).+"))


def count_tokens(text: str, ranks_path: str, long_blanks: re.Pattern = LONG_BLANKS) -> int:
    """The number of tokens of ``text``, however long its words and blanks are.

    The split pattern makes one piece of a run of white space, without its
    last character if a word follows; long runs are cut out here by that rule.
    """
    split, whole = _encodings(ranks_path)
    tokens = start = 0
    for run in long_blanks.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        tokens += len(split.encode_ordinary(text[start : run.start()])) + len(whole.encode_ordinary(text[run.start() : end]))
        start = end
    return tokens + len(split.encode_ordinary(text[start:]))


def signed_sums(changes: DataFrame, version: str, ranks_path: str) -> DataFrame:
    """The signed sums of ``changes`` (sign, source, lang, text), one row per source and language.

    ``sign`` is 1 for a text that is now there and -1 for one that no longer
    is.  A null text has no tokens but counts as a document; a null source or
    language is a group of its own; repeated rows count each time.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [sign * count_tokens(text.as_py() or "", ranks_path) for sign, text in zip(batch["sign"].to_pylist(), batch["text"])]
            columns = [batch["sign"], batch["source"], batch["lang"], pa.array(tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["sign", "source", "lang", "tokens"])

    counted = changes.select(F.col("sign").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"), "text").mapInArrow(
        count, "sign long, source string, lang string, tokens long"
    )
    return counted.groupBy("source", "lang").agg(F.sum("sign").alias("documents"), F.sum("tokens").alias("tokens")).select(
        "source", "lang", F.lit(version).alias("tokenizer"), "documents", "tokens"
    )


class TokenTotals:
    """The committed batches in ``folder``, which all executors and the driver share."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/commits")
        if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
            spark.createDataFrame([], COMMITS).write.mode("append").parquet(f"{self.folder}/commits")

    def commits(self) -> DataFrame:
        """(batch_id, folder): the first commit of every batch."""
        every = self.spark.read.schema(COMMITS).parquet(f"{self.folder}/commits")
        return every.groupBy("batch_id").agg(F.min_by("folder", F.struct("committed_at", "folder")).alias("folder"))

    def commit(self, batch_id: str, changes: DataFrame, version: str, ranks_path: str) -> bool:
        """Add a batch of changes; False, and nothing is done, if ``batch_id`` is already committed."""
        if self.commits().filter(F.col("batch_id") == batch_id).count():
            return False
        folder = f"{self.folder}/sums/{uuid.uuid4().hex}"
        signed_sums(changes, version, ranks_path).write.parquet(folder)
        line = self.spark.range(1).select(F.lit(batch_id).alias("batch_id"), F.lit(folder).alias("folder"), F.current_timestamp().alias("committed_at"))
        line.coalesce(1).write.mode("append").parquet(f"{self.folder}/commits")
        return True

    def totals(self) -> DataFrame:
        """(source, lang, tokenizer, documents, tokens) over all committed batches; groups that are empty again are left out."""
        folders = [row["folder"] for row in self.commits().collect()]
        sums = self.spark.read.schema(SUMS).parquet(*folders) if folders else self.spark.createDataFrame([], SUMS)
        total = sums.groupBy("source", "lang", "tokenizer").agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return total.filter("documents != 0 or tokens != 0")
