"""Entity analysis and duplicate detection over news articles.

Entity mentions follow a dictionary (``entity_names``: a name and aliases per
entity).  Bodies are NFC-normalized, then one regular expression compiled
from the whole dictionary (see :mod:`tidewater.functions.dictionary`) finds
every mention left to right, longest first, never overlapping, with no
letter or digit touching either end.  Matching runs inside
``regexp_extract_all`` on the executors; only a dictionary whose size is
checked is collected to build the expression and broadcast for the join from
matched text to entities.  Larger dictionaries stay distributed: an index by
the longest word of each phrase gives every article the phrases it may hold,
and a small expression of its own.

Duplicates compare normalized bodies (NFC, lower case, single blanks):
exact copies group by a SHA-256 of the normalized body, near copies by
MinHash banding over 5-word shingles, confirmed with the exact Jaccard index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dictionary import anchor, phrase_pattern, phrases_pattern, words
from tidewater.functions.text import WHITESPACE_RUN, fold_case, nfc, normalized_body
from tidewater.operators.lineage import materialize
from tidewater.operators.pairs import pairs_within
from tidewater.operators.workspace import Workspace
from tidewater.sources.tables import read_table

# The largest dictionary compiled into one expression and broadcast to every task; larger ones are indexed.
MAX_DICTIONARY_PHRASES = 200_000

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
MINHASH_BANDS = 10
MINHASH_ROWS = 5
# Copy groups larger than this are split across tasks when their pairs are generated.
PAIR_SLICE_ROWS = 10_000


def articles_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_articles")


def dictionary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "entity_names")


def _phrase_key(text: F.Column) -> F.Column:
    """Without case, white-space runs as one blank, trimmed: how a phrase and a matched text are compared."""
    return F.trim(F.regexp_replace(fold_case(text), WHITESPACE_RUN, " "))


def phrase_entities(dictionary: DataFrame) -> DataFrame:
    """One row per (phrase key, entity): every name and alias of every entity."""
    forms = dictionary.select(
        "entity_id", F.explode(F.array_union(F.array("name"), F.coalesce("aliases", F.array()))).alias("form")
    )
    return (
        forms.select(_phrase_key(nfc(F.col("form"))).alias("phrase"), "entity_id")
        .filter(F.col("phrase") != "")
        .distinct()
    )


def matches(articles: DataFrame, phrases: DataFrame) -> DataFrame:
    """(article_id, text) for every mention, with one expression compiled from all ``phrases``."""
    pattern = phrase_pattern([row["phrase"] for row in phrases.select("phrase").distinct().collect()])
    return articles.select("article_id", F.explode(F.regexp_extract_all(nfc(F.col("body")), F.lit(pattern), 0)).alias("text"))


def indexed_matches(articles: DataFrame, phrases: DataFrame) -> DataFrame:
    """What :func:`matches` returns, for a dictionary of any size.

    An article is matched only against phrases whose longest word it contains.
    """
    index = phrases.select(anchor(F.col("phrase")).alias("word"), "phrase").distinct()
    held = articles.select("article_id", F.explode(words(fold_case(nfc(F.col("body"))))).alias("word"))
    patterns = held.join(index, "word").groupBy("article_id").agg(phrases_pattern(F.collect_set("phrase")).alias("pattern"))
    return articles.join(patterns, "article_id").select(
        "article_id", F.explode(F.regexp_extract_all(nfc(F.col("body")), F.col("pattern"), 0)).alias("text")
    )


def mention_counts(articles: DataFrame, dictionary: DataFrame, compiled_phrases: int = MAX_DICTIONARY_PHRASES) -> DataFrame:
    """(article_id, entity_id, mentions) for every entity an article mentions at least once.

    Dictionaries of more than ``compiled_phrases`` phrases are looked up through an index; the mentions are the same.
    """
    phrases = phrase_entities(dictionary)
    written = articles.filter(F.col("body").isNotNull() & (F.col("body") != ""))
    small = phrases.select("phrase").distinct().limit(compiled_phrases + 1).count() <= compiled_phrases
    matched = matches(written, phrases) if small else indexed_matches(written, phrases)
    per_phrase = matched.groupBy("article_id", _phrase_key(F.col("text")).alias("phrase")).agg(
        F.count(F.lit(1)).alias("mentions")
    )
    per_entity = per_phrase.join(F.broadcast(phrases) if small else phrases, "phrase")
    return per_entity.groupBy("article_id", "entity_id").agg(F.sum("mentions").alias("mentions"))


def entity_mentions(articles: DataFrame, dictionary: DataFrame) -> DataFrame:
    counts = mention_counts(articles, dictionary)
    names = dictionary.select("entity_id", "name", "entity_type")
    return counts.join(names, "entity_id").select("article_id", "entity_id", "name", "entity_type", "mentions")


def entity_mentions_daily(articles: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per calendar day of publication and entity: mentioning articles and total mentions."""
    counts = mention_counts(articles, dictionary)
    days = articles.select("article_id", F.to_date("published_at").alias("day"))
    return (
        counts.join(days, "article_id")
        .groupBy("day", "entity_id")
        .agg(F.count(F.lit(1)).alias("articles"), F.sum("mentions").alias("mentions"))
    )


def entity_cooccurrence(articles: DataFrame, dictionary: DataFrame, ws: Workspace | None = None) -> DataFrame:
    """Pairs of different entities mentioned in the same article, with how many articles mention both.

    With a workspace the mentions are found once and stored.  An article with
    very many entities is paired in slices, and the counts are pre-aggregated
    in every task before the shuffle.
    """
    mentions = mention_counts(articles, dictionary).select("article_id", "entity_id")
    if ws is not None:
        mentions = materialize(mentions, ws, "article_entities")
    sizes = mentions.groupBy("article_id").agg(F.count(F.lit(1)).alias("entities"))
    pairs = pairs_within(mentions.join(sizes, "article_id"), "article_id", "entity_id", "entities", PAIR_SLICE_ROWS)
    return pairs.groupBy(F.col("item_a").alias("entity_a"), F.col("item_b").alias("entity_b")).agg(
        F.count(F.lit(1)).alias("articles")
    )


def _normalized(articles: DataFrame) -> DataFrame:
    return articles.select("article_id", normalized_body(F.col("body")).alias("norm")).filter(
        F.col("norm").isNotNull() & (F.col("norm") != "")
    )


def article_duplicates(articles: DataFrame, ws: Workspace | None = None) -> DataFrame:
    """Every article whose normalized body repeats another's, mapped to the group's smallest article id.

    Bodies group by their SHA-256, so the shuffle carries 32 bytes per
    article instead of the body.  The group minimum and size come from a
    partial aggregation, which a hot group of syndicated copies cannot
    overload.  With a workspace the (article, hash) pairs and the groups are
    computed once and stored; the join that attaches the minimum to each copy
    then shuffles two stored tables, and adaptive execution splits the tasks
    of a hot group.
    """
    keyed = _normalized(articles).select("article_id", F.sha2("norm", 256).alias("body_hash"))
    if ws is not None:
        keyed = materialize(keyed, ws, "article_body_hashes")
    groups = (
        keyed.groupBy("body_hash")
        .agg(F.min("article_id").alias("duplicate_of"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )
    if ws is not None:
        groups = materialize(groups, ws, "article_body_groups")
    return (
        keyed.join(groups, "body_hash")
        .filter(F.col("article_id") != F.col("duplicate_of"))
        .select("article_id", "duplicate_of")
    )


def shingle_hashes(articles: DataFrame, k: int = SHINGLE_WORDS) -> DataFrame:
    """(article_id, hashes): the distinct 64-bit hashes of each normalized body's k-word shingles.

    The word array is materialized as a column first; referring to the split
    expression inside the lambda would split the body again for every shingle.
    """
    words = F.col("words")
    n = F.size(words)
    shingles = F.when(n < k, F.array(F.col("norm"))).otherwise(
        F.transform(F.sequence(F.lit(1), n - k + 1), lambda i: F.array_join(F.slice(words, i, k), " "))
    )
    with_words = _normalized(articles).withColumn("words", F.split(F.col("norm"), " "))
    return with_words.select(
        "article_id", F.array_distinct(F.transform(shingles, lambda s: F.xxhash64(s))).alias("hashes")
    )


def _seeded_min(seed: int) -> F.Column:
    """One MinHash value: the smallest re-hash of the set's members under ``seed``."""
    return F.array_min(F.transform("hashes", lambda h: F.xxhash64(h, F.lit(seed))))


def _minhash_bands(sets: DataFrame, bands: int, rows: int) -> DataFrame:
    sig = [_seeded_min(i) for i in range(bands * rows)]
    signed = sets.select("rep", F.array(*sig).alias("sig"))
    keys = [
        # The band number is hashed into the key, so a key alone names one bucket of one band.
        F.struct(F.lit(b).alias("band"), F.xxhash64(F.lit(b), F.slice("sig", b * rows + 1, rows)).alias("key"))
        for b in range(bands)
    ]
    return signed.select("rep", F.explode(F.array(*keys)).alias("bk")).select("rep", "bk.band", "bk.key")


def article_near_duplicates(
    articles: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    bands: int = MINHASH_BANDS,
    rows: int = MINHASH_ROWS,
    ws: Workspace | None = None,
) -> DataFrame:
    """Pairs of articles whose shingle sets have a Jaccard index of at least ``threshold``.

    Articles with identical shingle sets are collapsed to one representative
    first, so copies of one body never meet in a band bucket; their mutual
    pairs (similarity 1) are emitted from the collapsed groups.  Candidate
    pairs of representatives share at least one of ``bands`` MinHash bands of
    ``rows`` values each (for ``bands=10, rows=5`` a pair at 0.8 is found
    with probability 0.98) and are confirmed with the exact Jaccard index of
    their hash sets.  With a workspace the shingle sets, the representatives
    and the band buckets are each computed once and stored, since several
    later steps read each of them; joins between stored tables are also those
    whose hot keys adaptive execution can split.
    """
    def once(df: DataFrame, name: str) -> DataFrame:
        return df if ws is None else materialize(df, ws, name)

    hashed = shingle_hashes(articles).withColumn("set_id", F.xxhash64(F.array_sort("hashes")))
    hashed = once(hashed.withColumn("set_id2", F.xxhash64(F.lit(1), F.array_sort("hashes"))), "article_shingle_sets")
    members = hashed.select("article_id", "set_id", "set_id2")
    reps = once(
        hashed.groupBy("set_id", "set_id2").agg(
            F.min("article_id").alias("rep"), F.first("hashes").alias("hashes"), F.count(F.lit(1)).alias("copies")
        ),
        "article_shingle_representatives",
    )
    bucketed = once(_minhash_bands(reps.select("rep", "hashes"), bands, rows), "article_minhash_buckets")
    sizes = once(bucketed.groupBy("key").agg(F.count(F.lit(1)).alias("members")), "article_minhash_bucket_sizes")
    sized = bucketed.join(sizes.filter(F.col("members") > 1), "key")
    candidates = (
        pairs_within(sized, "key", "rep", "members")
        .select(F.col("item_a").alias("ra"), F.col("item_b").alias("rb"))
        .distinct()
    )
    sets = reps.select("rep", "hashes")
    scored = (
        candidates.join(sets.withColumnRenamed("rep", "ra").withColumnRenamed("hashes", "ha"), "ra")
        .join(sets.withColumnRenamed("rep", "rb").withColumnRenamed("hashes", "hb"), "rb")
        .withColumn("inter", F.size(F.array_intersect("ha", "hb")))
        .select("ra", "rb", (F.col("inter") / (F.size("ha") + F.size("hb") - F.col("inter"))).alias("similarity"))
        .filter(F.col("similarity") >= threshold)
    )
    rep_of = once(
        members.join(reps.select("set_id", "set_id2", "rep", "copies"), ["set_id", "set_id2"])
        .select("article_id", "rep", "copies"),
        "article_representatives",
    )
    across = (
        scored.join(rep_of.withColumnRenamed("rep", "ra").withColumnRenamed("article_id", "a"), "ra")
        .join(rep_of.withColumnRenamed("rep", "rb").withColumnRenamed("article_id", "b"), "rb")
        .select(F.least("a", "b").alias("article_a"), F.greatest("a", "b").alias("article_b"), "similarity")
    )
    return across.unionByName(copy_pairs(rep_of))


def copy_pairs(rep_of: DataFrame, slice_rows: int = PAIR_SLICE_ROWS) -> DataFrame:
    """All pairs of articles within each group of identical shingle sets, similarity 1.

    A group of n copies yields n(n-1)/2 pairs, which the result must hold;
    large groups are generated across sliced tasks (see
    :func:`tidewater.operators.pairs.pairs_within`).
    """
    pairs = pairs_within(rep_of, "rep", "article_id", "copies", slice_rows=slice_rows)
    return pairs.select(
        F.col("item_a").alias("article_a"), F.col("item_b").alias("article_b"), F.lit(1.0).alias("similarity")
    )


# ---------------------------------------------------------------- jobs of (spark, data_dir)

MENTION_SCHEMA = "article_id bigint, entity_id bigint, name string, entity_type string, mentions bigint"


def entity_mentions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mentions and write them as JSON records to the workspace folder ``entity_mentions``."""
    ws = Workspace.for_inputs(spark, data_dir)
    folder = ws.path("entity_mentions")
    entity_mentions(articles_table(spark, data_dir), dictionary_table(spark, data_dir)).write.mode("overwrite").json(folder)
    return spark.read.schema(MENTION_SCHEMA).json(folder)


def entity_mentions_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return entity_mentions_daily(articles_table(spark, data_dir), dictionary_table(spark, data_dir))


def entity_cooccurrence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.for_inputs(spark, data_dir)
    return entity_cooccurrence(articles_table(spark, data_dir), dictionary_table(spark, data_dir), ws)


def article_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.for_inputs(spark, data_dir)
    return article_duplicates(articles_table(spark, data_dir), ws=ws)


def article_near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.for_inputs(spark, data_dir)
    return article_near_duplicates(articles_table(spark, data_dir), ws=ws)
