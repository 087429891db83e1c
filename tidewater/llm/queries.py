"""The operators of this subpackage applied to the tables of an input folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import language, mixing, packing
from tidewater.llm.language_model import score_texts
from tidewater.llm.near_duplicates import near_duplicates
from tidewater.llm.neighbours import nearest
from tidewater.llm.page_text import main_text
from tidewater.llm.url_filter import Rule, judge_urls
from tidewater.llm.vector_codes import compress
from tidewater.llm.whitening import whiten
from tidewater.sources.tables import read_table


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept out of learning: the CRC-32 of its id leaves ``part`` when divided by ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def language_pieces() -> language.Pieces:
    """The multilingual piece vocabulary in the folder that TOKENIZER_DIR names."""
    return language.sentencepiece_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.filter(~held_out(4, 2)), language_pieces())
    return language.identify(docs, model).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of near duplicates it belongs to."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every tokenized document and its place in a sequence of 2,048 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"), packing.default_tokenizer())


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes in which the sources weigh 5, 2 and 1 in turn."""
    taken = F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0)).alias("taken")
    return mixing.mix(read_table(spark, data_dir, "documents")).groupBy("doc_id", "size", "source_size", "target").agg(taken)


#: Sections of sites to keep or leave out of a crawl.
URL_RULES = [
    Rule("allow", "org/"),
    Rule("block", "example.org/es/"),
    Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"),
    Rule("block", "com/de/"),
]


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl every page again, by rule or by what its URL looks like."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.filter("vec_id % 20 = 0"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document's text is to a byte model that learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_texts(docs, ~held_out(5, 1)).withColumn("held_out", held_out(5, 1))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its number of characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four strongest principal components, each scaled to variance one."""
    return whiten(read_table(spark, data_dir, "embeddings"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as an eight-byte code, with the error of coding it and that of all embeddings with its label."""
    coded = compress(read_table(spark, data_dir, "embeddings"), keep=["vec_id", "label"])
    numbers = ",".join(map(str, coded.codebooks.ravel().tolist()))
    by_label = coded.codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.codes.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )
