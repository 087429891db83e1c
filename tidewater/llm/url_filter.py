"""URL filtering by rules, and by gradient-boosted trees where no rule fits.

The URLs that a rule judges are the labelled ones; the trees learn from them
which lexical features blocked URLs have: length, depth, share of digits,
entropy, parameters, and what is known of other URLs with the same suffix.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import Scratch

#: The trees learn from about so many labelled URLs, chosen by a hash.
TRAINING_URLS = 20_000
FEATURES = ["length", "host_length", "labels", "depth", "digits", "hyphens", "parameters", "entropy", "suffix_pages", "suffix_blocked"]


class Rule(NamedTuple):
    """``pattern`` is a host, then a slash and the rest of a path prefix; it holds for all subdomains."""

    verdict: str
    pattern: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A to Z), and path; both empty for null and where ``://`` is missing."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(text, parts, 2)


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of pattern and verdict, or null."""
    fits = [F.lit(None)]
    for rule in sorted(rules, key=lambda rule: (-len(rule.pattern), rule.pattern)):
        site, slash, rest = rule.pattern.partition("/")
        here = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + rest)
        fits.append(F.when(here, F.struct(F.lit(rule.pattern).alias("rule"), F.lit(rule.verdict).alias("verdict"))))
    return F.coalesce(*fits[1:], fits[0])


def entropy(text: Column) -> Column:
    """Bits per character of ``text``; 0 if empty."""
    share = lambda c: (F.char_length(text) - F.char_length(F.replace(text, c, F.lit("")))) / F.char_length(text)
    letters = F.filter(F.array_distinct(F.split(text, "")), lambda c: c != "")
    return F.aggregate(F.transform(letters, share), F.lit(0.0), lambda total, p: total - p * F.log2(p))


def _count(text: Column, of: str) -> Column:
    return F.regexp_count(text, F.lit(of)).cast("double")


def judge_urls(pages: DataFrame, rules: list[Rule], training_urls: int = TRAINING_URLS) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    ``verdict`` is ``allow`` or ``block``: that of the longest fitting rule,
    else that of the trees.  Where the rules leave only one kind of labelled
    URL there is nothing to learn, and URLs without a rule are allowed.  Null
    and malformed URLs have an empty host and path and are judged like others;
    repeated rows get equal verdicts.  An empty table gives an empty result.
    """
    url = F.coalesce("url", F.lit(""))
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", url.alias("url"), host.alias("host"), path.alias("path"))
    ruled = parsed.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules)).select(
        "*", "found.rule", F.col("found.verdict").alias("ruled"), F.substring_index("host", ".", -1).alias("suffix")
    ).drop("found")
    blocked = F.when(F.col("ruled").isNotNull(), (F.col("ruled") == "block").cast("double"))
    lexical = ruled.select(
        "page_id", "host", "path", "rule", "ruled", "suffix", blocked.alias("label"), F.xxhash64("url").alias("place"),
        F.char_length("url").cast("double").alias("length"), F.char_length("host").cast("double").alias("host_length"),
        _count(F.col("host"), r"\.").alias("labels"), _count(F.col("path"), "/").alias("depth"),
        (_count(F.col("url"), "[0-9]") / F.greatest(F.char_length("url"), F.lit(1))).alias("digits"),
        _count(F.col("host"), "-").alias("hyphens"), _count(F.col("url"), "[?&][^&#]").alias("parameters"),
        entropy(F.col("url")).alias("entropy"),
    )
    described = Scratch(pages.sparkSession, "urls").keep(lexical)
    suffixes = described.groupBy("suffix").agg(
        F.log1p(F.count("*")).alias("suffix_pages"),
        ((F.coalesce(F.sum("label"), F.lit(0)) + 0.5) / (F.count("label") + 1)).alias("suffix_blocked"),
    )
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(described.join(suffixes, "suffix"))
    verdict = F.lit("allow")
    kinds = described.groupBy("label").count().filter("label is not null").collect()
    if len(kinds) == 2:
        share = min(1.0, training_urls / sum(kind["count"] for kind in kinds))
        chosen = (F.pmod("place", F.lit(1_000_000)) < share * 1_000_000) & F.col("label").isNotNull()
        trees = GBTClassifier(maxIter=10, maxDepth=4, seed=7).fit(vectors.filter(chosen).select("features", "label"))
        vectors = trees.transform(vectors)
        verdict = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return vectors.select("page_id", "host", "path", "rule", F.coalesce("ruled", verdict).alias("verdict"))
