"""Operators on documents, against brute force, exact round trips and held-out texts. All rows are made up."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewater.llm import fingerprints, language, language_model, mixing, packing, token_totals
from tidewater.llm.near_duplicates import near_duplicates, simhash, tree_links, without_near_duplicates
from tidewater.llm.token_totals import TokenTotals

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"
WORDS = {"en": "the of and that with this from have they which would there".split(), "de": "der die und nicht auch eine über für werden können durch".split()}


@pytest.fixture(scope="module")
def docs(spark):
    """Texts in two languages with copies, a small edit, and null, empty, blank and very long texts."""
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(WORDS[lang], k=rng.randint(1, 300))), lang, f"s{i % 3}" if i % 7 else None, None, "x") for i, lang in enumerate(["en", "de"] * 40)]
    rows += [(100 + i, rows[0][1], "en", "s0", 1, None) for i in range(5)]
    rows += [(110, rows[1][1] + " und", None, "s1", 2, None), (111, None, "en", None, None, None), (112, "", None, "s2", 0, None), (113, " \n\t", "de", "s2", 3, None)]
    rows += [(114, "und die " * 20_000, "de", "s0", None, None), (115, "12 345 ,.", "en", "s1", None, None), (116, "Ünicode é́  x <|endoftext|> 's. A.B", "en", "s1", None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts(docs):
    return {row["doc_id"]: row["text"] for row in docs.collect()}


def test_tree_links_match_brute_force():
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(6)]
    values = list({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(60)})
    group = list(range(len(values)))
    for _ in values:
        group = [min(group[j] for j in range(len(values)) if (values[i] ^ values[j]).bit_count() <= 4) for i in range(len(values))]
    assert tree_links(values, 4) == group


def test_near_duplicates_match_brute_force(docs):
    marks = {i: simhash(text) for i, text in texts(docs).items()}
    group = {i: i for i in marks}
    for _ in range(5):
        group = {i: min(group[j] for j in marks if ((marks[i] ^ marks[j]) & (1 << 64) - 1).bit_count() <= 4) for i in marks}
    found = {row["doc_id"]: row for row in near_duplicates(docs).collect()}
    assert {i: row["component_id"] for i, row in found.items()} == group
    assert {i: row["fingerprint"] for i, row in found.items()} == marks
    assert marks[111] == marks[112] == marks[113] == 0
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == sorted(set(group.values()))


def test_repeated_rows_and_rows_without_id(spark, pieces):
    # made-up rows: copies that repeat an id, that share an id with another text, and that have none
    one, two, three = (" ".join(random.Random(i).choices(WORDS["en"], k=80)) for i in range(3))
    rows = [(5, one), (5, one), (5, one), (5, two), (3, two), (None, one), (None, three), (None, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(map(tuple, without_near_duplicates(docs).collect()), key=key) == [(3, two), (5, one), (None, three)]
    assert {tuple(row)[::2] for row in near_duplicates(docs).collect()} == {(5, 5), (5, 3), (3, 3), (None, 5), (None, None)}
    labelled = docs.withColumn("lang", F.lit("en"))
    kept = language.in_known_language(labelled.union(spark.createDataFrame([(5, "12", "en")], labelled.schema)), language.train(labelled, pieces))
    assert sorted((tuple(row)[:2] for row in kept.collect()), key=key) == sorted(rows, key=key)
    mixed = mixing.mixed_documents(docs.withColumn("source", F.lit("s")))
    assert {tuple(row)[:2] for row in mixed.collect()} == set(rows)


def test_near_duplicates_of_nothing(empty):
    assert near_duplicates(empty).collect() == []


def test_all_pieces_take_part(pieces):
    assert {" operating".encode(), " international".encode()} <= set(pieces.names)
    for word in ("operating", "international", "q"):
        data = b" " + word.encode()
        lattice = language.Lattice([word], pieces)
        found = {(end - size, end + 1): pieces.names[n[end] - 1] for size, n in enumerate(lattice.ends) for end in range(len(data)) if n[end]}
        known = set(pieces.names)
        assert found == {(i, j): data[i:j] for i in range(len(data)) for j in range(i + 1, len(data) + 1) if data[i:j] in known}


def test_number_signs_are_no_letters(spark, docs, pieces):
    signs = spark.createDataFrame([(1, "½"), (2, "² Ⅷ ③ 12"), (3, "一")], "doc_id long, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify(signs, language.train(docs, pieces)).collect()}
    assert found[1] == found[2] == "und" != found[3]


def test_tokens_of_very_long_runs():
    path = next(str(p) for p in Path(os.environ["TOKENIZER_DIR"]).glob("*.tiktoken"))
    plain = token_totals._encodings(path)[0]
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choice(["a", "b1", " ", "  ", "\n", "\t", "     ", "!", "'s", "\u2003"]) for _ in range(30))
        assert token_totals.count_tokens(text, path, re.compile(r"\s{3,}")) == len(plain.encode_ordinary(text))
    for sign in " \na!":
        assert 0 < token_totals.count_tokens("x" + sign * 1_000_000 + "y", path) <= 1_000_002


@pytest.fixture(scope="module")
def pieces():
    return language.sentencepiece_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_forward_sums_all_segmentations():
    pieces = language.Pieces({b" t", b"th", b"the", b"he", b" the"})
    chances = np.random.default_rng(0).random((len(pieces) + 1, 1))
    chances[0] = 0
    number = {name: i for i, name in enumerate(pieces.names, 1)}

    def every(rest: bytes) -> float:
        return 1.0 if not rest else sum(chances[number[rest[:k]], 0] * every(rest[k:]) for k in range(1, len(rest) + 1) if rest[:k] in number)

    words = ["the", "t", "thethe", "ether"]
    logs, _ = language.Lattice(words, pieces).forward(chances)
    assert logs[:, 0] == pytest.approx([math.log(every(b" " + word.encode())) for word in words])
    used = language.Lattice(words, pieces).expected(chances, np.ones((4, 1)))[:, 0]
    assert sum(used[i] * len(name) for name, i in number.items()) == pytest.approx(sum(len(word) + 1 for word in words))


def test_language_of_held_out_texts(docs, pieces):
    model = language.train(docs.filter("doc_id % 4 != 2"), pieces)
    found = {row["doc_id"]: row for row in language.identify(docs, model).collect()}
    assert all(found[i]["lang_pred"] == ("de" if i % 2 else "en") for i in range(80))
    assert all((found[i]["lang_pred"], found[i]["score"]) == ("und", 0.0) for i in (111, 112, 113, 115))
    kept = {row["doc_id"] for row in language.in_known_language(docs, model).collect()}
    assert kept == set(found) - {111, 112, 113, 115}


def test_language_without_labels(docs, empty, pieces):
    model = language.train(empty, pieces)
    assert {row["lang_pred"] for row in language.identify(docs, model).collect()} == {"und"}


@pytest.fixture(scope="module")
def many_words(pieces):
    """A batch of made-up texts with 50,000 different words, and a model of eight languages with random chances."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklmno", k=rng.randint(4, 14))) for _ in range(50_000)]
    batch = pa.RecordBatch.from_pydict({"text": [None, "", *(" ".join(words[i : i + 100]) for i in range(0, len(words), 100)), "1 2"]})
    chances = np.random.default_rng(8).random((len(pieces) + 1, 8))
    chances[0] = 0
    return batch, language.LanguageModel([f"l{k}" for k in range(8)], pieces, chances / chances.sum(axis=0))


def test_judging_many_words_takes_little_memory(many_words):
    batch, model = many_words
    tracemalloc.start()
    try:
        rows = sum(part.num_rows for part, _, _ in language._judged(iter([batch]), model))
        assert tracemalloc.get_traced_memory()[1] < 40_000_000
    finally:
        tracemalloc.stop()
    assert rows == batch.num_rows


def test_languages_do_not_depend_on_what_is_judged_together(many_words, monkeypatch):
    batch, model = many_words
    names, scores = language.Judge(model).judge(batch["text"].to_pylist())
    monkeypatch.setattr(language, "TEXT_AT_ONCE", 20_000)
    monkeypatch.setattr(language, "LOGS_AT_ONCE", 1000)
    monkeypatch.setattr(language, "LOGS_KEPT", 50_000)
    parts = list(language._judged(iter([batch.slice(0, 0), batch]), model))
    assert len(parts) > 10
    assert pa.Table.from_batches([part for part, _, _ in parts]).equals(pa.Table.from_batches([batch]))
    assert [name for _, some, _ in parts for name in some] == names
    assert np.concatenate([some for _, _, some in parts]).tolist() == scores.tolist()


def test_packing_keeps_every_token_once(docs):
    path = packing.default_tokenizer()
    tokenizer = packing.WordIds(path).tokenizer
    rows = packing.pack(docs, path, window=256).toPandas().sort_values(["doc_id", "start"])
    import zlib

    for doc_id, text in texts(docs).items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        own, at = rows[rows["doc_id"] == doc_id], 0
        for piece in own.itertuples():
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            assert piece.ids_crc32 == zlib.crc32(ids[at : at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all() and own["length"].sum() <= 256
    assert rows["length"].sum() / 256 / rows["sequence_id"].nunique() > 0.97


def test_packing_nothing(empty):
    assert packing.pack(empty, packing.default_tokenizer()).collect() == []


def test_balance_is_nearly_equal():
    rng = random.Random(3)
    lengths = [rng.randint(1, 512) for _ in range(800)]
    loads = np.bincount(packing.balance(lengths, 100), lengths)
    assert len(loads) == 100 and loads.max() - loads.min() < 0.05 * loads.mean()


def test_mix_meets_targets(docs):
    rows = mixing.mix(docs).toPandas()
    taken = rows[rows["taken"]].groupby(rows["source"].fillna("~"))["size"].sum()
    sizes = rows[rows["pass"] == 0].groupby(rows["source"].fillna("~"))["size"].sum()
    targets = rows.groupby(rows["source"].fillna("~"))["target"].first()
    assert targets.sum() == pytest.approx(sizes.sum())
    assert (targets <= 3 * sizes + 1e-6).all()
    longest = rows.groupby(rows["source"].fillna("~"))["size"].max()
    assert (abs(taken - targets) <= longest + 1).all()
    again = mixing.mix(docs.repartition(3)).filter("taken").select("doc_id", "pass").collect()
    assert {tuple(row) for row in again} == set(rows[rows["taken"]][["doc_id", "pass"]].itertuples(index=False, name=None))
    copies = Counter(row["doc_id"] for row in mixing.mixed_documents(docs).collect())
    assert copies == Counter(rows[rows["taken"]]["doc_id"].tolist())


def test_mix_of_nothing(empty):
    assert mixing.mix(empty).collect() == []


ANCHORS = "array<struct<position:int,hash:bigint>>"


def test_fingerprints(spark, docs):
    rows = docs.select("doc_id", "text", fingerprints.anchors(F.col("text")).alias("s")).collect()
    by_id = {row["doc_id"]: row for row in rows}
    assert by_id[0]["s"] == by_id[100]["s"] and by_id[111]["s"] == by_id[112]["s"] == []
    pairs = spark.createDataFrame([(by_id[1]["s"], by_id[110]["s"]), (by_id[0]["s"], by_id[1]["s"]), ([], []), ([], [(1, 1)])], f"a {ANCHORS}, b {ANCHORS}")
    near = [row[0] for row in pairs.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert near[0] > 0.9 and near[1] < 0.1 and near[2:] == [1.0, 0.0]
    # A passage has the same anchors wherever it stands, at shifted positions.
    words = " ".join(f"word{i}" for i in range(50))
    moved = spark.createDataFrame([(words,), ("zero nil " + words,)], "t string").select(fingerprints.anchors(F.col("t"))).collect()
    here, there = ({(a["position"], a["hash"]) for a in row[0]} for row in moved)
    assert len(here) > 2 and {(p + 2, h) for p, h in here} <= there


def test_anchors_are_closed_syncmers(spark):
    # made-up texts: common words that repeat, one long text without blanks, and one of few words
    draw = random.Random(4)
    spaced = " ".join(draw.choice("the of and to in a is that for it as was with be by on not he".split()) for _ in range(300))
    unspaced = "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(3000))
    few = "a short note about nothing in particular, that is all"
    cases = [(spaced, spaced.split(), fingerprints.WORDS), (unspaced, list(unspaced), fingerprints.CHARACTERS), (few, list(few.replace(" ", "")), fingerprints.CHARACTERS)]
    for text, units, (run, inner) in cases:
        parts = [units[i : i + inner] for i in range(len(units) - inner + 1)]
        hashed = spark.createDataFrame([(parts,)], "p array<array<string>>").select(
            F.transform("p", lambda part: F.xxhash64(F.transform(part, lambda unit: F.xxhash64(unit))) if inner > 1 else F.xxhash64(part[0]))
        ).first()[0]
        windows = [hashed[i : i + run - inner + 1] for i in range(len(units) - run + 1)]
        expected = [i for i, window in enumerate(windows, 1) if min(window) in (window[0], window[-1])]
        found = spark.createDataFrame([(text,)], "t string").select(fingerprints.anchors(F.col("t"))).first()[0]
        assert [a["position"] for a in found] == expected and expected
    near = spark.createDataFrame([(unspaced, "x" + unspaced), (few, few + "!")], "a string, b string").select(
        fingerprints.likeness(fingerprints.anchors(F.col("a")), fingerprints.anchors(F.col("b")))
    ).collect()
    assert near[0][0] > 0.95 and near[1][0] > 0.5


def test_long_texts_are_compared_in_full(spark):
    # made-up texts: 3,000 different words each, a changed word, a moved passage of 60 words, a repeated text
    own, other = ([f"{name}{i}" for i in range(3000)] for name in "ab")
    edited, sharing = own[:1500] + ["new"] + own[1501:], other[:2000] + own[100:160] + other[2000:]
    cases = [(own, edited), (own, sharing), (own, other), (own, own + own), (own[:1], own[:1]), (own[:4], other[:9] + own[:4])]
    left, right = (fingerprints.anchors(F.col(c)) for c in "ab")
    rows = spark.createDataFrame([(" ".join(a), " ".join(b)) for a, b in cases], "a string, b string").select(
        fingerprints.likeness(left, right).alias("near"), fingerprints.matches(left, right).alias("found"),
        fingerprints.fingerprint(left).alias("a"), fingerprints.fingerprint(right).alias("b"),
    ).collect()
    near = [row["near"] for row in rows]
    assert rows[0]["a"] != rows[0]["b"] and 0.99 < near[0] < 1
    assert 0.005 < near[1] < 0.02 and {m["moved"] for m in rows[1]["found"]} == {1900}
    assert near[2] == 0 and 0.49 < near[3] < 0.51 and near[4:] == [1.0, 0.0]


def test_byte_model_beats_word_frequencies(docs):
    learn = F.col("doc_id") % 5 != 1
    rows = {row["doc_id"]: row for row in language_model.score_texts(docs, learn, frequent_words=3, frequent_grams=50).collect()}
    split = {i: (text or "").encode().lower().split() + [None] for i, text in texts(docs).items()}
    counts = Counter(word for i, own in split.items() if i % 5 != 1 for word in own)
    total, distinct = sum(counts.values()), len(counts)
    for i, own in split.items():
        base = sum(math.log10((counts[word] + 0.5) / (total + 0.5 * (distinct + 1))) for word in own)
        assert rows[i]["base_score"] == pytest.approx(base)
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(own), sum(counts[word] > 0 for word in own))
        assert rows[i]["score"] < 0
    assert rows[0]["score"] > -3 * len(split[0]) and rows[111]["score"] == rows[112]["score"]
    # What goes to the executors decides where a score is looked up, not what it is.
    for row in language_model.score_texts(docs, learn).collect():
        assert row["score"] == pytest.approx(rows[row["doc_id"]]["score"])
        assert row["base_score"] == pytest.approx(rows[row["doc_id"]]["base_score"])


def test_byte_model_without_texts(docs, empty):
    assert language_model.score_texts(empty, F.lit(True)).collect() == []
    for row in language_model.score_texts(docs.filter("doc_id in (110, 111)"), F.lit(False)).collect():
        assert (row["n_known"], row["train_tokens"]) == (0, 0)
        if row["doc_id"] == 111:
            assert row["score"] == pytest.approx(8 * math.log10(0.5))


def weighted_by_force(learned, context, depth=language_model.DEPTH):
    """Chances of all 256 next bytes after ``context``, by the recursive definition; ``learned`` counts (context, byte)."""

    def bits(length, begun):
        counts = [0, 0]
        for (before, byte), n in learned.items():
            path = f"{byte:08b}"
            if before[depth - length :] == context[depth - length :] and path.startswith(begun):
                counts[int(path[len(begun)])] += n
        return counts

    def explained(suffix, length, begun):
        """Log of the weighted probability of everything learned below a context."""
        own = [(before, byte, n) for (before, byte), n in learned.items() if before[depth - length :] == suffix and f"{byte:08b}".startswith(begun)]
        if not own:
            return 0.0, 0.0, 0.0
        ones = sum(n for _, byte, n in own if f"{byte:08b}"[len(begun)] == "1")
        zeros = sum(n for *_, n in own) - ones
        estimate = math.lgamma(ones + 0.5) + math.lgamma(zeros + 0.5) - math.lgamma(ones + zeros + 1) - math.log(math.pi)
        if length == depth:
            return estimate, estimate, -math.inf
        below = sum(explained(longer, length + 1, begun)[0] for longer in {before[depth - length - 1 :] for before, *_ in own})
        return np.logaddexp(estimate, below) - math.log(2), estimate, below

    def chance(begun):
        mixed, rest, found = 0.0, 1.0, 0.5
        for length in range(depth + 1):
            zeros, ones = bits(length, begun)
            if zeros + ones == 0:
                break
            estimate = (ones + 0.5) / (zeros + ones + 1)
            _, own, below = explained(context[depth - length :], length, begun)
            stay = 1 / (1 + math.exp(min(below - own, 700)))
            found = mixed + rest * estimate
            mixed, rest = mixed + rest * stay * estimate, rest * (1 - stay)
        return found

    chances = {"": 1.0}
    for _ in range(8):
        chances = {begun + bit: p * (q if bit == "1" else 1 - q) for begun, p in chances.items() for q in [chance(begun)] for bit in "01"}
    return [chances[f"{byte:08b}"] for byte in range(256)]


def test_byte_model_matches_definition(spark, scratch):
    """Every next byte after learned and unknown contexts, against the recursive definition; the chances add up to one."""
    from tidewater.llm.storage import Scratch

    text = b"     the then ten thin the net"
    depth = language_model.DEPTH
    learned = Counter((text[i - depth : i], text[i]) for i in range(depth, len(text)))
    contexts = [b"  the"[-depth:], b"zzzzz", b"xx th"]
    asked = {int.from_bytes(context, "big") << 8 | byte: 0 for context in contexts for byte in range(256)}
    asked |= {int.from_bytes(context, "big") << 8 | byte: n for (context, byte), n in learned.items()}
    counted = spark.createDataFrame([(gram, n, n + 1) for gram, n in asked.items()], "gram long, learned long, seen long")
    costs = {row["gram"]: row["cost"] for row in language_model.gram_costs(counted, Scratch(spark, "test")).collect()}
    for context in contexts:
        found = [10 ** costs[int.from_bytes(context, "big") << 8 | byte] for byte in range(256)]
        assert sum(found) == pytest.approx(1)
        assert found == pytest.approx(weighted_by_force(learned, context), rel=1e-4)


def test_token_totals_are_additive_and_idempotent(docs, spark, scratch):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    totals = TokenTotals(spark, f"{scratch}/totals")
    assert totals.totals().collect() == []
    signed = lambda df, sign: df.select(F.lit(sign).alias("sign"), "source", "lang", "text")
    gone = docs.filter("doc_id % 2 = 0")
    assert totals.commit("a", signed(docs, 1), "v1", ranks)
    assert totals.commit("b", signed(gone, -1), "v1", ranks)
    assert not totals.commit("b", signed(gone, -1), "v1", ranks)
    direct = TokenTotals(spark, f"{scratch}/direct")
    direct.commit("only", signed(docs.filter("doc_id % 2 != 0"), 1), "v1", ranks)
    key = lambda row: tuple(map(str, row))
    assert sorted(totals.totals().collect(), key=key) == sorted(direct.totals().collect(), key=key)


def test_grams_hold_each_byte_and_those_before_it():
    texts = [language_model.tokens_of(text) for text in (None, "", "a", "É\xff\u4e2d x", "some longer  Text")]
    expected = []
    for tokens in texts:
        data = b" " * language_model.DEPTH + b" ".join(tokens)
        expected.append([int.from_bytes(data[i : i + language_model.DEPTH + 1], "big") for i in range(len(data) - language_model.DEPTH)])
    found, lengths = language_model.grams(texts)
    assert found.tolist() == sum(expected, []) and lengths.tolist() == list(map(len, expected))
