"""Exact copies against a dictionary, with forced hash collisions and splitting buckets."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from eventide.llm.exact_copies import directory, find_copies

TEXTS = [None, "", " ", "a", "A", "é", "é", "x" * 5000] + [f"text {i % 37}" for i in range(300)] + ["hot"] * 200


@pytest.mark.parametrize("key", [None, "7L", "CAST(length(coalesce(text, '')) AS LONG)"])
@pytest.mark.parametrize("bucket_bytes", [40, 1 << 20])
def test_copies_match_a_dictionary(spark, key, bucket_bytes):
    rows = [(i * 7 % 997, t) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, copies string").repartition(4)
    groups: dict[str, list[int]] = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    got = {r.doc_id: tuple(r.copies) for r in find_copies(docs, key=key and F.expr(key), bucket_bytes=bucket_bytes).collect()}
    want = {
        i: (max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]), sha256((t or "").encode()).hexdigest())
        for i, t in rows
    }
    assert got == want


def test_directory_splits_only_full_buckets(spark):
    keys = [(i << 60, 10) for i in range(8)] + [((8 << 60) - 2**64 + (i << 52), 10) for i in range(100)]
    cells = directory(spark.createDataFrame(keys, "key long, bytes long"), bucket_bytes=200).collect()
    held: dict[tuple, int] = {}
    for c in cells:
        held[tuple(c.bucket)] = held.get(tuple(c.bucket), 0) + sum(b for k, b in keys if (k % 2**64) >> (64 - c.bits) == c.cell)
    assert sum(held.values()) == 1080 and len({c.bucket.depth for c in cells}) > 1
    assert all(n <= 200 or depth == cells[0].bits for (depth, _), n in held.items())


def test_repeated_rows_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.copies.keep_id), r.copies.group_size, r.copies.kept) for r in find_copies(docs).collect())
    assert got == [("1", "1", 3, True), ("1", "1", 3, True), ("None", "1", 3, False), ("None", "None", 1, True)]
    assert find_copies(docs.limit(0)).count() == 0
