"""Vector codes against plain clustering that measures every entry."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from salesflow.llm import queries, vector_codes

FIELDS = "vec_id long, embedding array<float>, code string, label int"


def plain_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int) -> tuple[np.ndarray, list[str], list[int]]:
    """Codebooks, codes and errors; `vectors` stand in order of their ids."""
    points = np.floor(vectors * 256).astype(int).reshape(len(vectors), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()

    def distances() -> np.ndarray:
        return ((points[:, :, None] - books) ** 2).sum(axis=3)

    for _ in range(rounds):
        nearest = distances().argmin(axis=2)
        for part, entry in np.ndindex(*books.shape[:2]):
            if (mine := nearest[:, part] == entry).any():
                books[part, entry] = points[mine, part].sum(axis=0) // mine.sum()
    found = distances()
    codes = ["".join(f"{entry:02x}" for entry in row) for row in found.argmin(axis=2)]
    return books, codes, found.min(axis=2).sum(axis=1).tolist()


def test_codes_equal_plain_clustering_with_unusable_and_repeated_rows(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(0, 0.3, (300, 12)).astype(np.float32)
    vectors[40:80] = vectors[3]
    rows = [(k, row.tolist(), "old", 1) for k, row in enumerate(vectors)]
    odd = [(400, None, "", 1), (401, [], "", 1), (402, [float("nan")] * 12, "", 1), (403, [None] * 12, "", 1), (404, [float("inf")] * 12, "", 1)]
    table = spark.createDataFrame([*reversed(rows), *odd, rows[7]], FIELDS)
    want_books, codes, errors = plain_codes(np.concatenate([vectors[:8], vectors[7:]]), 4, 20, 2)
    books = vector_codes.fit_codebooks(table, parts=4, entries=20, rounds=2)
    assert (books == want_books).all()
    found = vector_codes.encode_vectors(table, books)
    assert found.columns == ["vec_id", "label", "code", "error"]
    ids = [*range(8), *range(7, 300)]
    assert sorted((row.vec_id, row.code, row.error) for row in found.collect()) == sorted(zip(ids, codes, errors, strict=True))


def test_a_cell_keeps_every_entry_that_can_be_nearest():
    random = np.random.default_rng(6)
    cache = vector_codes.CellCache(random.integers(-40, 40, (30, 3)))
    points = random.integers(-90, 90, (5000, 3))
    whole = ((points[:, None] - cache.book) ** 2).sum(axis=2)
    for _ in range(2):  # the second time from memory
        nearest, distance = cache.nearest(points)
        assert (nearest == whole.argmin(axis=1)).all() and (distance == whole.min(axis=1)).all()
    assert cache.possible[: len(cache.known)].mean() < 0.5


def test_empty_tables_have_no_codes_and_lengths_must_fit(spark):
    empty = spark.createDataFrame([], FIELDS)
    assert vector_codes.encode_vectors(empty, vector_codes.fit_codebooks(empty)).count() == 0
    uneven = spark.createDataFrame([(1, [0.5] * 7, "", 1)], FIELDS)
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.fit_codebooks(uneven, parts=4)


def test_the_query_adds_up_errors_by_label(spark, odd):
    rows = [row for row in spark.read.parquet(f"{odd}/embeddings.parquet").collect() if row.embedding is not None]
    rows.sort(key=lambda row: row.vec_id)
    books, codes, errors = plain_codes(np.array([row.embedding for row in rows], float), 16, 64, 2)
    by_label = Counter()
    for row, error in zip(rows, errors, strict=True):
        by_label[row.label] += error
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    want = [(row.vec_id, code, error, by_label[row.label], digest) for row, code, error in zip(rows, codes, errors, strict=True)]
    assert sorted(map(tuple, queries.embedding_codes(spark, odd).collect())) == want
