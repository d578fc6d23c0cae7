"""Vector codes and hard negatives against plain NumPy versions over all pairs, with odd rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelflow.llm.hard_negatives import mine_hard_negatives
from parcelflow.llm.part_codes import compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, place string, error string, vector int"


def _rows(n: int = 700) -> list[tuple]:
    """Random unit vectors with ties: whole groups of equal ones, and unusable rows between them."""
    rng = np.random.default_rng(3)
    made = rng.normal(size=(n, 32)).astype(np.float32)
    made[n // 2 :: 3] = made[5]
    made /= np.linalg.norm(made, axis=1, keepdims=True)
    rows = [(i, v.tolist(), int(i % 4) if i % 11 else None, "x", None, 7) for i, v in enumerate(made)]
    odd = [None, [None] * 32, [float("nan")] * 32, [float("inf")] + [0.0] * 31]
    return rows + [(5000 + 100 * i, v, 1, None, "y", None) for i, v in enumerate(odd)]


ROWS = _rows()


@pytest.fixture(scope="module")
def embeddings(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def _usable() -> tuple[np.ndarray, list, np.ndarray]:
    kept = [r for r in ROWS if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    vectors = np.floor(256 * np.array([r[1] for r in kept], np.float32).astype(float)).astype(np.int64)
    return np.array([r[0] for r in kept]), [r[2] for r in kept], vectors


def test_codes_equal_plain_comparison_of_all_entries(embeddings):
    ids, labels, vectors = _usable()
    parts = vectors.reshape(len(vectors), 16, -1)
    books = parts[:64].transpose(1, 0, 2).copy()

    def assign():
        gaps = np.stack([((parts[:, j, None] - books[j]) ** 2).sum(axis=2) for j in range(16)], axis=1)
        return gaps.argmin(axis=2), gaps.min(axis=2).sum(axis=1)

    for _ in range(2):
        codes, _errors = assign()
        for j in range(16):
            for k in set(codes[:, j]):
                mine = parts[codes[:, j] == k, j]
                books[j, k] = mine.sum(axis=0) // len(mine)
    codes, errors = assign()
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    by_label = {v: sum(int(e) for e, w in zip(errors, labels) if w == v) for v in set(labels)}
    want = {int(i): ("".join(f"{c:02x}" for c in code), int(e), by_label[v], digest) for i, code, e, v in zip(ids, codes, errors, labels)}
    assert {r[0]: tuple(r[1:]) for r in compress_vectors(embeddings).collect()} == want


def test_negatives_equal_plain_ranking_of_all_rows(embeddings):
    ids, labels, vectors = _usable()
    known = np.array([v is not None for v in labels])
    ids, vectors, labels = ids[known], vectors[known], np.array([v for v in labels if v is not None])
    want = []
    for i in np.flatnonzero(ids % 50 == 0):
        score = vectors @ vectors[i]
        order = np.lexsort([ids, -score])
        positives = [j for j in order if labels[j] == labels[i] and j != i][:5]
        for p in positives:
            fits = [j for j in order if labels[j] != labels[i] and 30 * score[p] <= 100 * score[j] <= 90 * score[p]][:10]
            want += [(ids[i], ids[p], n, ids[j], score[p], score[j]) for n, j in enumerate(fits, 1)]
    got = mine_hard_negatives(embeddings, F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(tuple(map(int, w)) for w in want)


def test_tables_without_usable_vectors_give_no_rows(spark, embeddings):
    for rows in (embeddings.where("vec_id >= 5000"), spark.createDataFrame([], SCHEMA)):
        assert compress_vectors(rows).collect() == []
        assert mine_hard_negatives(rows, F.col("vec_id") % 50 == 0).collect() == []


def test_few_vectors_of_unequal_length(spark):
    rows = spark.createDataFrame([(1, [0.5, 0.25], 1), (2, [0.5], 1), (2, [0.5], 1), (None, [], None)], "vec_id long, embedding array<double>, label int")
    assert sorted((r.vec_id or 0, r.error) for r in compress_vectors(rows).collect()) == [(0, 0), (1, 0), (2, 0), (2, 0)]
