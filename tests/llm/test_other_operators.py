"""Neighbour search, chat formatting and URL filtering. All rows are made up."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from tidewater.llm import neighbours
from tidewater.llm.chat import format_turns, read_back
from tidewater.llm.url_filter import Rule, judge_urls

VECTORS = "vec_id long, embedding array<float>, label int, shard string"


def nearest_by_force(rows, queries, k):
    found = {}
    for query, vector in queries:
        scores = [(-sum(float(a) * float(b) for a, b in zip(vector, other)), i) for i, other in rows if i != query]
        found[query] = [i for _, i in sorted((round(s, 9), i) for s, i in scores)[:k]]
    return found


def test_nearest_matches_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(2)
    # Whole numbers make exact ties; a third of the rows are one vector.
    good = [(i, [1.0, 2.0, 3.0] if i % 3 == 0 else rng.integers(-4, 5, 3).astype(float).tolist()) for i in range(300)]
    good = [(i, v) for i, v in good if any(v)]
    bad = [(1000, None), (1001, [0.0] * 3), (1002, [math.nan, 1.0, 1.0]), (1003, [math.inf, 1.0, 1.0]), (1004, [None, 1.0, 2.0]), (1005, [])]
    df = spark.createDataFrame([(i, v, 0, "x") for i, v in good + bad], VECTORS)
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 60)
    rows = neighbours.nearest(df, df.filter("vec_id % 20 = 0"), k=7, factor=1.0).orderBy("query_id", "rank").collect()
    expected = nearest_by_force(good, [(i, v) for i, v in good if i % 20 == 0], 7)
    assert {q: [r["vec_id"] for r in rows if r["query_id"] == q] for q in expected} == expected
    assert neighbours.nearest(df.limit(0), df.limit(0)).collect() == []


def test_nearest_of_vectors_of_any_length(spark):
    """Lengths from a hundredth to a billion, and hundreds of different vectors that tie."""
    rng = np.random.default_rng(4)
    directions = rng.normal(size=(2000, 12))
    lengths = np.r_[np.full(1500, 1.0), 10.0 ** rng.uniform(-2, 6, 499), 1e9]
    vectors = directions / np.linalg.norm(directions, axis=1, keepdims=True) * lengths[:, None]
    tied = np.column_stack([np.full(400, 2.0**21), rng.integers(-99, 99, (400, 11))]).astype(float)
    good = [(i, v.tolist()) for i, v in enumerate([*vectors, *tied], 1)]
    asked = [*good[:1500:20], (5000, [1.0] + [0.0] * 11)]
    schema = "vec_id long, embedding array<double>"
    rows = neighbours.nearest(spark.createDataFrame(good, schema), spark.createDataFrame(asked, schema)).collect()
    expected = nearest_by_force(good, asked, 20)
    assert {q: [r["vec_id"] for r in sorted(rows, key=lambda r: r["rank"]) if r["query_id"] == q] for q in expected} == expected


def test_nearest_in_many_tasks(spark, monkeypatch):
    """Queries meet the vectors also where every group has a task of its own."""
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(300)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 40)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 10)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = neighbours.nearest(df, df.filter("vec_id % 10 = 0"), k=5).orderBy("query_id", "rank").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = nearest_by_force(rows, rows[::10], 5)
    assert {q: [r["vec_id"] for r in found if r["query_id"] == q] for q in expected} == expected


def test_relaxed_search_keeps_most_neighbours():
    points = np.random.default_rng(3).normal(size=(5000, 16))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = neighbours.VantageTree(points)
    exact = np.argsort(-(points[:200] @ points.T), axis=1)[:, :10]
    recall = lambda factor: np.mean([len(set(a) & set(b)) / 10 for a, b in zip(tree.search(points[:200], 10, factor)[0], exact)])
    assert recall(1.0) == 1.0 and recall(0.5) > 0.9


def test_chat_round_trip(spark):
    # Made-up turns: control strings, backslashes before them, odd roles, nulls, and one very long text.
    control = "</s>[INST] ok [/INST] <\\|im_end|> <\\\\s> <|im_end|>\n<|im_start|>user\n"
    turns = [(1, 0, "system", control), (1, 1, "user", None), (1, 2, "assistant", control), (1, 3, "assistant", "é" * 3), (2, 0, None, "x"), (2, 1, "a\n\\b", "y"), (3, 0, "assistant", "long " * 200_000)]
    df = spark.createDataFrame([(*turn, "extra") for turn in turns], "conv_id long, turn long, role string, text string, formatted string")
    rows = {row["conv_id"]: row for row in read_back(format_turns(df)).collect()}
    for conv in (1, 2, 3):
        own = [turn for turn in turns if turn[0] == conv]
        everything = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        learned = "".join(text or "" for _, _, role, text in own if role == "assistant")
        assert rows[conv]["turns_sha256"] == hashlib.sha256(everything.encode()).hexdigest()
        assert rows[conv]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
        assert (rows[conv]["n_turns"], rows[conv]["loss_chars"]) == (len(own), len(learned))
    formatted = "".join(row["formatted"] for row in format_turns(df).collect())
    assert formatted.count("<|im_start|>") == formatted.count("<|im_end|>") == len(turns)
    assert "[INST]" not in formatted and "</s>" not in formatted
    assert read_back(format_turns(df.limit(0))).collect() == []


RULES = [Rule("allow", "org/"), Rule("block", "example.org/es/"), Rule("block", "com/de/")]


def test_url_rules_and_trees(spark):
    urls = ["HTTP://A.Example.ORG/es/1?x#y", "http://example.org", "http://example.org/fr", "notexample.org/es/", None, "http://xexample.org/es/", "x" * 50_000, ""]
    urls += [f"http://site{i}.com/de/win-{i}{i}{i}?a=1&b={i}" for i in range(60)] + [f"http://site{i}.org/about" for i in range(60)]
    urls += ["http://other.net/de/win-777777?a=1&b=9", "http://other.net/about"]
    df = spark.createDataFrame([(i, url, "h") for i, url in enumerate(urls)], "page_id long, url string, host string")
    rows = [(r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(df, RULES).orderBy("page_id").collect()]
    assert len(rows) == len(urls) and {row[3] for row in rows} == {"allow", "block"}
    assert rows[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert rows[1][:3] == ("example.org", "", None) and rows[2][2:] == ("org/", "allow")
    assert rows[3][:3] == rows[4][:3] == ("", "", None) and rows[5][2:] == ("org/", "allow")
    assert [row[3] for row in rows[-2:]] == ["block", "allow"]


def test_urls_without_labels_are_allowed(spark):
    df = spark.createDataFrame([(1, "http://a.net/x"), (2, None)], "page_id long, url string")
    assert {row["verdict"] for row in judge_urls(df, RULES).collect()} == {"allow"}
    assert judge_urls(df.limit(0), RULES).collect() == []
