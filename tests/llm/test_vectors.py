"""Whitening and vector codes against plain versions, on vectors made up for the tests."""

import math

import numpy as np
import pytest

from skyloom.llm import bidiagonal, vector_codes, whitening
from skyloom.llm.vectors import whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, x string, code string"


def table(spark, vectors, labels=None):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], labels[i] if labels else i % 3, "mine", "own")
            for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    made = (rng.standard_normal((400, 12)) @ np.diag(np.linspace(1, 0.1, 12))).astype(np.float32).tolist()
    return [*made, None, [None] * 12, [math.nan] * 12, [math.inf, *[0.0] * 11], [], [1.0] * 5, made[0], made[0], made[1]]


def usable(vectors):
    return {i: v for i, v in enumerate(vectors) if v is not None and len(v) == 12 and all(c is not None and math.isfinite(c) for c in v)}


def test_only_usable_vectors_are_kept(spark, vectors):
    found, length = whole_vectors(table(spark, vectors), 1024)
    want = {i: [math.floor(1024 * c) for c in v] for i, v in usable(vectors).items()}
    assert length == 12 and {r.vec_id: r.x for r in found.collect()} == want


def test_whitened_vectors_equal_those_of_the_covariance(spark, vectors):
    got = {r.vec_id: r for r in whitening.whiten(table(spark, vectors), 1024, 100_000).collect()}
    kept = usable(vectors)
    x = np.floor(1024 * np.array(list(kept.values()), float)) + 100_000
    apart = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(apart.T @ apart / len(x))
    want = apart @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    white = np.array([got[i].whitened for i in kept])
    assert sorted(got) == sorted(kept)
    assert np.allclose(np.abs(white), np.abs(want), atol=1e-10)
    assert np.allclose(got[0].explained, values[::-1][:8] / values.sum(), rtol=1e-10) and got[0].identity_error < 1e-12
    whole = [[int(c) for c in row] for row in x]
    sums = [sum(c) for c in zip(*whole, strict=True)]
    for i, row in zip(kept, whole, strict=True):
        assert got[i].deviation == sum((len(x) * c - s) ** 2 for c, s in zip(row, sums, strict=True))


def test_directions_without_variance_are_left_out(spark):
    flat = [[i % 5, i % 5, 7, 0] for i in range(20)]
    got = whitening.whiten(table(spark, flat)).collect()
    assert len(got) == 20 and all(len(r.whitened) == len(r.explained) == 1 for r in got)
    assert all(r.whitened == [] for r in whitening.whiten(table(spark, [[1, 2]] * 4)).collect())
    assert whitening.whiten(table(spark, [None, []])).count() == 0


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [3, 3, 3, 1, 1], [2, 2, 2, 2, 2], [1, 1e-4, 1e-8, 0, 0], [1, 1 - 1e-9, 1 - 2e-9, 0.5, 0]])
def test_singular_vectors_of_close_and_zero_values(values):
    rng = np.random.default_rng(5)
    left, right = (np.linalg.qr(rng.standard_normal((5, 5)))[0] for _ in range(2))
    matrix = left @ np.diag(values) @ right
    found, v, total = bidiagonal.singular_pairs(matrix, 4)
    want = [x for x in values[:4] if x > 0]
    assert np.allclose(found, want, atol=1e-15 * 50) and math.isclose(total, sum(x * x for x in values), rel_tol=1e-13)
    assert np.abs(v.T @ v - np.eye(len(want))).max() < 1e-13
    assert np.abs(matrix.T @ (matrix @ v) - v * found ** 2).max() < 1e-14 * values[0] ** 2


def test_nearest_entries_equal_a_full_search():
    rng = np.random.default_rng(7)
    for width, spread in ((1, 3), (3, 4), (16, 300)):
        parts, book = rng.integers(-spread, spread, (700, width)), rng.integers(-spread, spread, (97, width))
        far = ((parts[:, None] - book[None]) ** 2).sum(axis=2)
        code, best = vector_codes.nearest_entries(parts, book)
        assert (code == far.argmin(axis=1)).all() and (best == far.min(axis=1)).all()


def plain_codes(x, parts, entries, rounds):
    books = [b.copy() for b in np.array_split(x[:entries], parts, axis=1)]
    each = np.array_split(x, parts, axis=1)
    search = lambda i: ((each[i][:, None] - books[i][None]) ** 2).sum(axis=2)
    for _ in range(rounds):
        for i in range(parts):
            code = search(i).argmin(axis=1)
            for k in np.unique(code):
                books[i][k] = each[i][code == k].sum(axis=0) // (code == k).sum()
    far = [search(i) for i in range(parts)]
    codes = ["".join(f"{f[r].argmin():02x}" for f in far) for r in range(len(x))]
    return codes, sum(f.min(axis=1) for f in far), books


@pytest.mark.parametrize("parts,entries", [(4, 32), (5, 256)])
def test_codes_equal_a_plain_training(spark, vectors, parts, entries):
    kept = usable(vectors)
    x = np.floor(1024 * np.array(list(kept.values()), float)).astype(int)
    codes, errors, books = plain_codes(x, parts, entries, 3)
    got, found = vector_codes.compress_vectors(table(spark, vectors), parts, entries, 3, keep=("label",))
    assert vector_codes.codebook_digest(found) == vector_codes.codebook_digest(books)
    assert {r.vec_id: (r.code, r.error) for r in got.collect()} == {i: (c, e) for i, c, e in zip(kept, codes, errors, strict=True)}


def test_few_and_no_vectors(spark):
    got, books = vector_codes.compress_vectors(table(spark, [[1, 2, 3, 4]] * 3))
    assert {(r.code, r.error) for r in got.collect()} == {("00000000", 0)} and len(books[0]) == 3
    assert vector_codes.compress_vectors(table(spark, [None]))[0].count() == 0


def test_errors_of_missing_labels_are_added_up(spark, tmp_path, vectors):
    table(spark, vectors, [None if i % 4 else 1 for i in range(len(vectors))]).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = vector_codes.embedding_codes(spark, str(tmp_path)).collect()
    want = {}
    for r in got:
        want[r.vec_id % 4 == 0] = want.get(r.vec_id % 4 == 0, 0) + r.error
    assert len(got) == len(usable(vectors)) and all(r.label_error == want[r.vec_id % 4 == 0] for r in got)
