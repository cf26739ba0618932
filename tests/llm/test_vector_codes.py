"""Vector codes against a plain computation over all entries."""

from __future__ import annotations

import hashlib
import math
import os
from collections import defaultdict

import numpy as np
import pytest

from shelfscope.llm import jobs
from shelfscope.llm.vector_codes import Codebook, compress_vectors
from tests.conftest import data_root


def _nearest(part, book):
    return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))


def _expected(rows):
    """(vec_id, code, error, label error, digest) for rows (vec_id, vector, label)."""
    kept = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    cut = {i: [v[p * len(v) // 16:(p + 1) * len(v) // 16] for p in range(16)] for i, v, _ in kept}
    books = [[cut[i][p] for i, *_ in kept[:64]] for p in range(16)]
    for _ in range(2):
        for p, book in enumerate(books):
            groups = defaultdict(list)
            for parts in cut.values():
                groups[_nearest(parts[p], book)[1]].append(parts[p])
            books[p] = [[sum(c) // len(c) for c in zip(*groups[e])] if groups[e] else old for e, old in enumerate(book)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    found = {i: [_nearest(part, book) for part, book in zip(parts, books)] for i, parts in cut.items()}
    errors, labels = {i: sum(d for d, _ in f) for i, f in found.items()}, defaultdict(int)
    for i, _, label in kept:
        labels[label] += errors[i]
    return [(i, "".join(f"{e:02x}" for _, e in found[i]), errors[i], labels[label], digest) for i, _, label in kept]


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_whole_tables(spark, name):
    folder = os.path.join(data_root(), name)
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    assert sorted(tuple(r) for r in jobs.vector_codes(spark, folder).collect()) == _expected(map(tuple, rows))


def test_few_and_odd_vectors(spark, tmp_path):
    numbers = np.random.default_rng(3)
    rows = [(i, numbers.normal(size=16).round(1).tolist(), i % 3 or None) for i in range(70, 0, -1)]
    rows += [(i, rows[0][1], 1) for i in (200, 201)]  # copies
    rows += [(-1, None, 1), (-2, [], 1), (-3, [None] * 16, 1), (-4, [float("nan")] * 16, None), (-5, [1e400] * 16, 2)]
    for n, part in enumerate([rows, rows[:9], rows[-5:]]):
        root = str(tmp_path / str(n))
        spark.createDataFrame(part, "vec_id long, embedding array<double>, label int").write.parquet(
            f"{root}/embeddings.parquet")
        assert sorted(tuple(r) for r in jobs.vector_codes(spark, root).collect()) == _expected(part)


def test_other_columns_stay(spark):
    made = spark.createDataFrame([(1, [0.5] * 32, "x", 7)], "vec_id long, embedding array<float>, code string, error int")
    coded, _ = compress_vectors(made)
    assert coded.columns == ["vec_id", "code", "error", "code_", "error_"]
    assert tuple(coded.first()) == (1, "x", 7, "00" * 16, 0)


def test_masks_leave_few_candidates_and_lose_none():
    numbers = np.random.default_rng(4)
    book = Codebook(numbers.integers(-500, 500, (64, 4)))
    x = numbers.integers(-600, 600, (500, 4))
    squares = np.square(x[:, None] - book.entries).sum(axis=2)
    found, best = book.nearest(x)
    assert (found == squares.argmin(axis=1)).all() and (best == squares.min(axis=1)).all()
    assert sum(int(m).bit_count() for m in book.candidates(x)) < x.shape[0] * 16
