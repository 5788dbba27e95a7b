"""Vector codes against plain rounds over all vectors and entries."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from eventide.llm.vector_codes import CoverTrees, code_vectors, vector_codes


def plain_rounds(vectors: np.ndarray, n_parts=8, n_entries=16, rounds=6):
    """Codebooks, codes and errors of vectors in the order of their ids."""
    books, codes, errors = [], [], 0
    for part in np.split(np.floor(vectors.astype(float) * 4096).astype(np.int64), n_parts, axis=1):
        book = part[:n_entries].copy()
        for step in range(rounds + 1):
            apart = ((part[:, None] - book[None]) ** 2).sum(2)
            code = apart.argmin(1)
            for entry in set(code) if step < rounds else ():
                book[entry] = part[code == entry].sum(0) // (code == entry).sum()
        books.append(book)
        codes.append(code)
        errors = errors + apart.min(1)
    return books, ["".join(f"{c:02x}" for c in row) for row in zip(*codes)], errors


def clustered(n: int, seed: int = 0) -> np.ndarray:
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(9, 16))
    vectors = centres[draw.integers(0, 9, n)] + draw.normal(size=(n, 16)) * draw.choice([0.01, 0.3], (n, 1))
    vectors[n // 3 : n // 2] = vectors[0]  # one vector holds a sixth of the rows
    return vectors.astype(np.float32)


@pytest.mark.parametrize("n", [1, 9, 700, 3000])
def test_codes_match_plain_rounds(spark, n):
    vectors = clustered(n)
    rows = [(i * 3, [float(x) for x in v], None if i % 5 == 0 else i % 3) for i, v in enumerate(vectors)]
    odd = [(-1, None, 1), (-2, [None] * 16, 1), (-3, [float("nan")] * 16, 1), (-4, [0.5] * 15 + [float("-inf")], 1), (-5, [], 1)]
    order = np.random.default_rng(1).permutation(len(rows))
    df = spark.createDataFrame([*[rows[i] for i in order], *odd], "vec_id long, embedding array<float>, label int")
    found = code_vectors(df.repartition(3))
    books, codes, errors = plain_rounds(vectors)
    got = {r.vec_id: (r.label, r.code, r.error) for r in found.rows.collect()}
    assert got == {i: (label, code, error) for (i, _, label), code, error in zip(rows, codes, errors)}
    assert all((a == b).all() for a, b in zip(found.books, books))


def test_table_adds_errors_by_label(spark, tmp_path):
    vectors = clustered(400, seed=3)
    labels = [None if i % 7 == 0 else i % 4 for i in range(400)]
    rows = [(i, [float(x) for x in v], label) for i, (v, label) in enumerate(zip(vectors, labels))]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    books, codes, errors = plain_rounds(vectors)
    digest = sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    totals = {label: sum(e for e, other in zip(errors, labels) if other == label) for label in set(labels)}
    want = {(i, c, e, totals[label], digest) for i, (c, e, label) in enumerate(zip(codes, errors, labels))}
    assert {tuple(r) for r in vector_codes(spark, str(tmp_path)).collect()} == want


def test_empty_table_and_clashing_columns(spark):
    schema = "vec_id long, embedding array<float>, code string, error int, row int, trees int"
    assert code_vectors(spark.createDataFrame([], schema)).rows.collect() == []
    rows = [(i % 2, [float(i % 2)] * 8, "own", 1, 2, 3) for i in range(20)]
    found = code_vectors(spark.createDataFrame(rows, schema)).rows
    assert sorted(found.columns) == ["code", "error", "row", "trees", "vec_id"]
    assert {(r.row, r.trees, r.error) for r in found.collect()} == {(2, 3, 0)} and found.count() == 20


def test_trees_settle_whole_runs():
    points = np.floor(clustered(2000)[:, :4] * 4096).astype(float)
    trees = CoverTrees.plant(points)
    start, end, _ = trees.assign(points[[0, 5, 9]])
    assert sorted(np.concatenate([np.arange(a, b) for a, b in zip(start, end)])) == list(range(2000))
    assert len(start) < 1000


def test_lengths_that_do_not_fit_are_refused(spark):
    df = spark.createDataFrame([(1, [0.5] * 9)], "vec_id long, embedding array<float>")
    with pytest.raises(ValueError, match="equal parts"):
        code_vectors(df)
