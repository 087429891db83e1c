"""From raw documents to packed training sequences.

``run`` applies the stages in order; each stage reads what the one before
wrote.  All but the last keep the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import language, mixing, packing, queries
from tidewater.llm.near_duplicates import without_near_duplicates
from tidewater.llm.storage import Scratch
from tidewater.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language stays unclear."""
    return language.in_known_language(docs, language.train(docs, queries.language_pieces()))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    return without_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents of each source up to its target, repeating those of small sources."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every piece of every document in a training sequence."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed pieces of the documents in ``data_dir``."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = scratch.keep(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
