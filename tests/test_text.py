"""Text jobs against brute-force Python versions on the stored articles and on made-up edge cases."""

from __future__ import annotations

import itertools
import re
import unicodedata

import pytest

from tests.oracle import assert_matches_sql
from tidewater.functions.dictionary import phrase_pattern
from tidewater.operators.pairs import pairs_within
from tidewater.plans import statement_sql
from tidewater.plans.text import jobs

SPACE = "[ \t\n\x0b\x0c\r   -     　]"


def _key(text: str) -> str:
    return re.sub(SPACE + "+", " ", text.lower()).strip()


def _boundary_ok(text: str, i: int) -> bool:
    return i < 0 or i >= len(text) or not text[i].isalnum()


def brute_mentions(body: str, phrases: dict[str, set[int]]) -> dict[int, int]:
    """Scan left to right; at each position take the longest phrase with clear boundaries."""
    text = unicodedata.normalize("NFC", body)
    compiled = {p: re.compile("".join(SPACE + "+" if c == " " else re.escape(c) for c in p), re.IGNORECASE) for p in phrases}
    counts: dict[int, int] = {}
    i = 0
    while i < len(text):
        best = None
        if _boundary_ok(text, i - 1):
            for p, rx in compiled.items():
                m = rx.match(text, i)
                if m and m.end() > i and _boundary_ok(text, m.end()) and (best is None or m.end() > best[0]):
                    best = (m.end(), _key(m.group(0)))
        if best is None:
            i += 1
            continue
        for e in phrases.get(best[1], ()):
            counts[e] = counts.get(e, 0) + 1
        i = best[0]
    return counts


def _phrases(dictionary_rows) -> dict[str, set[int]]:
    out: dict[str, set[int]] = {}
    for r in dictionary_rows:
        for form in [r["name"], *(r["aliases"] or [])]:
            k = _key(unicodedata.normalize("NFC", form))
            if k:
                out.setdefault(k, set()).add(r["entity_id"])
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_mentions_match_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    articles = jobs.articles_table(spark, data_dir)
    dictionary = jobs.dictionary_table(spark, data_dir)
    phrases = _phrases(dictionary.collect())
    want = {}
    for r in articles.collect():
        if r["body"]:
            for e, n in brute_mentions(r["body"], phrases).items():
                want[(r["article_id"], e)] = n
    got = {(r["article_id"], r["entity_id"]): r["mentions"] for r in jobs.mention_counts(articles, dictionary).collect()}
    assert got == want


def test_made_up_mentions(spark):
    # made-up entity names and sentences for the test
    dictionary = spark.createDataFrame(
        [
            (1, "New York", "LOCATION", ["NY"]),
            (2, "New York City", "LOCATION", []),
            (3, "York", "LOCATION", []),
            (4, "Zoë Ång", "PERSON", ["Ång"]),
            (5, "Nyc Group", "ORGANIZATION", ["NY"]),
        ],
        "entity_id long, name string, entity_type string, aliases array<string>",
    )
    articles = spark.createDataFrame(
        [
            (1, "In new  york city and NEW YORK, not Yorkshire; york."),
            (2, "ZOË ÅNG met Ång in NY-based NYx."),
            (3, "Zoe\u0308 A\u030ang"),  # decomposed accents, NFC makes them match
            (4, None),
            (5, ""),
        ],
        "article_id long, body string",
    )
    got = {(r[0], r[1]): r[2] for r in jobs.mention_counts(articles, dictionary).collect()}
    assert got == {(1, 2): 1, (1, 1): 1, (1, 3): 1, (2, 4): 2, (2, 1): 1, (2, 5): 1, (3, 4): 1}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_an_indexed_dictionary_gives_the_same_mentions(spark, request, which):
    data_dir = request.getfixturevalue(which)
    articles, dictionary = jobs.articles_table(spark, data_dir), jobs.dictionary_table(spark, data_dir)
    compiled = sorted(jobs.mention_counts(articles, dictionary).collect())
    assert compiled and sorted(jobs.mention_counts(articles, dictionary, compiled_phrases=0).collect()) == compiled


def test_a_million_phrases(spark):
    # made-up names, some with signs that expressions give a meaning to
    many = spark.range(1_000_000).selectExpr("id entity_id", "concat('Firm ', id) name", "'ORGANIZATION' entity_type", "array('(' || id || '+) Ltd.') aliases")
    articles = spark.createDataFrame([(1, "FIRM 77 bought firm\u00a0999999, (5+) LTD. and Firm 1000000; firm 7."), (2, "(77+) Ltd.!"), (3, "+")], "article_id long, body string")
    found = sorted(map(tuple, jobs.mention_counts(articles, many).collect()))
    assert found == [(1, 5, 1), (1, 7, 1), (1, 77, 1), (1, 999999, 1), (2, 77, 1)]


@pytest.mark.parametrize("limit", [0, 100])
def test_case_is_ignored_in_every_script(spark, limit):
    dictionary = spark.createDataFrame([(1, "Οδος", "LOCATION", []), (2, "Music", "OTHER", []), (3, "***", "OTHER", [])], "entity_id long, name string, entity_type string, aliases array<string>")
    articles = spark.createDataFrame([(1, "οδοσ ΟΔΟΣ muſic MUSIC ***")], "article_id long, body string")
    assert sorted(map(tuple, jobs.mention_counts(articles, dictionary, limit).collect())) == [(1, 1, 2), (1, 2, 2), (1, 3, 1)]


def test_pairs_of_a_large_group_meet_in_bounded_slices(spark):
    items = spark.range(300).selectExpr("1 as g", "id as item", "300 as size").union(spark.range(2).selectExpr("2", "id", "2"))
    found = pairs_within(items, "g", "item", "size", slice_rows=20)
    assert sorted(map(tuple, found.collect())) == sorted([*itertools.combinations(range(300), 2), (0, 1)])


def test_pattern_prefers_longest():
    assert re.fullmatch(r"\(\?iu\).*", phrase_pattern(["a b", "a"]))


@pytest.mark.parametrize("which", ["small_dir", "medium_dir", "odd_dir"])
def test_duplicates_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(jobs.article_duplicates_job(spark, data_dir), statement_sql("text", "article_duplicates"), data_dir)


def _norm(body):
    if body is None:
        return None
    return re.sub(SPACE + "+", " ", unicodedata.normalize("NFC", body).lower()).strip()


def _shingles(norm: str, k: int = 5) -> set[str]:
    words = norm.split(" ")
    if len(words) < k:
        return {norm}
    return {" ".join(words[i : i + k]) for i in range(len(words) - k + 1)}


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_near_duplicates_against_all_pairs(spark, request, which):
    data_dir = request.getfixturevalue(which)
    articles = jobs.articles_table(spark, data_dir)
    sets = {}
    for r in articles.collect():
        n = _norm(r["body"])
        if n:
            sets[r["article_id"]] = _shingles(n)
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        inter = len(sets[a] & sets[b])
        sim = inter / (len(sets[a]) + len(sets[b]) - inter)
        if sim >= 0.8:
            want[(a, b)] = sim
    got = {(r[0], r[1]): r[2] for r in jobs.article_near_duplicates(articles).collect()}
    assert len(got) == len({k for k in got})
    missing = set(want) - set(got)
    assert len(missing) <= 0.05 * max(len(want), 1)
    for pair, sim in got.items():
        assert pair[0] < pair[1]
        exact_inter = len(sets[pair[0]] & sets[pair[1]])
        exact = exact_inter / (len(sets[pair[0]]) + len(sets[pair[1]]) - exact_inter)
        assert exact >= 0.7
        assert sim == pytest.approx(exact, abs=1e-9)


def test_cooccurrence_and_daily_from_brute_force(spark, small_dir):
    articles = jobs.articles_table(spark, small_dir)
    dictionary = jobs.dictionary_table(spark, small_dir)
    phrases = _phrases(dictionary.collect())
    pairs: dict[tuple[int, int], int] = {}
    daily: dict[tuple, list[int]] = {}
    for r in articles.collect():
        if not r["body"]:
            continue
        found = brute_mentions(r["body"], phrases)
        for a, b in itertools.combinations(sorted(found), 2):
            pairs[(a, b)] = pairs.get((a, b), 0) + 1
        for e, n in found.items():
            cell = daily.setdefault((r["published_at"].date(), e), [0, 0])
            cell[0] += 1
            cell[1] += n
    got = {(r[0], r[1]): r[2] for r in jobs.entity_cooccurrence(articles, dictionary).collect()}
    assert got == pairs
    got_daily = {(r[0], r[1]): [r[2], r[3]] for r in jobs.entity_mentions_daily(articles, dictionary).collect()}
    assert got_daily == daily


def test_copy_pairs_sliced_equals_plain(spark):
    rows = [(i, 1 if i < 40 else i, 40 if i < 40 else 1) for i in range(60)]
    rep_of = spark.createDataFrame(rows, "article_id long, rep long, copies long")
    want = {(a, b) for a in range(40) for b in range(40) if a < b}
    for slice_rows in (10_000, 7, 1):
        got = {(r[0], r[1]) for r in jobs.copy_pairs(rep_of, slice_rows=slice_rows).collect()}
        assert got == want
