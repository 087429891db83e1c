"""Whitening and codes of vectors, against plain NumPy versions. All vectors are made up."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from tidewater.llm.queries import embedding_codes, whitened_embeddings
from tidewater.llm.vector_codes import compress, nearest_entries
from tidewater.llm.whitening import _eigenpairs, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, code string, x string, row int, key int"


def usable(rows):
    return [r for r in rows if r["embedding"] is not None and all(c is not None and math.isfinite(c) for c in r["embedding"])]


@pytest.fixture(scope="module")
def vectors(spark):
    """Copies, null, non-finite, short, empty and zero vectors, a repeated id and columns with clashing names."""
    rng = np.random.default_rng(3)
    rows = [(i, (rng.standard_normal(16) * np.linspace(3, 0.1, 16)).tolist(), i % 3 or None) for i in range(400)]
    rows += [(500 + i, rows[7][1], 1) for i in range(50)] + [(7, rows[7][1], 1), (600, [0.0] * 16, 2), (601, [-0.0] * 16, 2)]
    rows += [(602, None, 1), (603, [1.0] * 15 + [None], 1), (604, [math.nan] * 16, 1), (605, [math.inf] * 16, 1), (606, [2.0, -1.0], 0), (607, [], None)]
    return spark.createDataFrame([(*row, "c", "x", 1, 2) for row in rows], SCHEMA).repartition(5).cache()


def wholes(rows, scale, width):
    return np.array([[math.floor(scale * c) for c in r["embedding"]] + [0] * (width - len(r["embedding"])) for r in rows], np.int64)


def check_whitening(rows, found, width):
    rows = usable(rows)
    x = wholes(rows, 256, width)
    distinct = np.unique(x, axis=0).astype(float)
    n, mean = len(distinct), distinct.mean(axis=0)
    values, components = np.linalg.eigh((distinct - mean).T @ (distinct - mean) / n)
    values, components = values[::-1][:4], components[:, ::-1][:, :4]
    white = (x - mean) @ components / np.sqrt(values)
    deviation = ((n * x - np.unique(x, axis=0).sum(axis=0)) ** 2).sum(axis=1)
    assert len(found) == 4 * len(rows)
    assert {f["n"] for f in found} == {n}
    for component in range(4):
        own = sorted((f for f in found if f["component"] == component + 1), key=lambda f: (f["vec_id"], f["deviation"]))
        order = sorted(range(len(rows)), key=lambda i: (rows[i]["vec_id"], deviation[i]))
        assert [f["vec_id"] for f in own] == [rows[i]["vec_id"] for i in order]
        assert [f["deviation"] for f in own] == deviation[order].tolist()
        got, want = np.array([f["whitened"] for f in own]), white[order, component]
        assert min(np.abs(got - want).max(), np.abs(got + want).max()) < 1e-7
        assert own[0]["explained"] == pytest.approx(values[component] / distinct.var(axis=0).sum(), rel=1e-9)
        assert own[0]["identity_error"] < 1e-9


def test_whitening(vectors):
    check_whitening(vectors.collect(), whiten(vectors).collect(), 16)


def test_whitening_of_stored_embeddings(spark, small_dir):
    check_whitening(spark.read.parquet(f"{small_dir}/embeddings.parquet").collect(), whitened_embeddings(spark, small_dir).collect(), 64)


@pytest.mark.parametrize("values", [np.ones(60), np.r_[np.ones(30), np.zeros(30)], 1 + 1e-7 * np.arange(60), np.arange(60.0) ** 8, np.r_[5.0, np.zeros(59)]])
def test_eigenpairs_are_certified(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((60, 60)))[0]
    square = turn * values @ turn.T
    found, vectors = _eigenpairs(lambda q: square @ q, 60, 4)
    assert np.allclose(found, np.sort(values)[::-1][:4], rtol=1e-9, atol=1e-9 * values.max())
    assert np.abs(square @ vectors - vectors * found).max() <= 1e-10 * values.max()


def test_whitening_without_variance(vectors):
    assert whiten(vectors.limit(0)).collect() == []
    assert whiten(vectors.filter("vec_id in (7, 505, 602)")).collect() == []


def plain_codes(rows, width):
    """Assign by comparing every part with every entry."""
    rows = sorted(usable(rows), key=lambda r: (r["vec_id"], wholes([r], 4096, width)[0].tolist()))
    points = wholes(rows, 4096, width).reshape(len(rows), 8, width // 8)
    books = points[:16].transpose(1, 0, 2).copy()
    for turn in range(7):
        apart = ((points[:, :, None, :] - books[None]) ** 2).sum(axis=3)
        code = apart.argmin(axis=2)
        if turn < 6:
            for p in range(8):
                for entry in set(code[:, p].tolist()):
                    own = points[code[:, p] == entry, p]
                    books[p, entry] = own.sum(axis=0) // len(own)
    return [(r["vec_id"], bytes(c.astype(np.uint8).tolist()), int(e), r["label"]) for r, c, e in zip(rows, code, apart.min(axis=2).sum(axis=1))], books


def test_codes(vectors):
    want, books = plain_codes(vectors.collect(), 16)
    found = compress(vectors, keep=["vec_id", "label"])
    assert (found.codebooks == books).all()
    assert sorted((r["vec_id"], bytes(r["code"]), r["error"]) for r in found.codes.collect()) == sorted(w[:3] for w in want)


def test_codes_of_stored_embeddings(spark, small_dir):
    want, books = plain_codes(spark.read.parquet(f"{small_dir}/embeddings.parquet").collect(), 64)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = {}
    for _, _, error, label in want:
        by_label[label] = by_label.get(label, 0) + error
    found = embedding_codes(spark, small_dir).collect()
    assert sorted(map(tuple, found)) == sorted((i, code.hex(), error, by_label[label], digest) for i, code, error, label in want)


def test_codes_of_few_vectors(vectors):
    assert compress(vectors.limit(0)).codes.collect() == []
    few = compress(vectors.filter("vec_id in (1, 2, 602)"))
    assert few.codebooks.shape == (8, 2, 2)
    assert [(r["vec_id"], r["error"]) for r in few.codes.orderBy("vec_id").collect()] == [(1, 0), (2, 0)]


def test_nearest_entries_from_any_start():
    rng = np.random.default_rng(2)
    for _ in range(50):
        points, entries = rng.integers(-3, 4, (200, 2)), rng.integers(-3, 4, (9, 2))
        apart = ((points[:, None] - entries) ** 2).sum(axis=2)
        code, least = nearest_entries(points, entries, rng.integers(0, 9, 200))
        assert (code == apart.argmin(axis=1)).all() and (least == apart.min(axis=1)).all()
