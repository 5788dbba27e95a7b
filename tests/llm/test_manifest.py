"""Manifest proofs against a tree built by hand, one level after another."""

from __future__ import annotations

import random
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from eventide.llm.manifest import add_proofs, document_proofs, fold, row_digest


def h(*parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a list of digests, and each one's siblings on its way there."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            start = place // 16 * 16
            run = nodes[start : start + 16]
            paths[i].append(("".join(run[: place - start]), "".join(run[place - start + 1 :])))
        nodes = [h(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        at = [place // 16 for place in at]
    return nodes[0] if nodes else "", paths


def manifest(rows: list[tuple]) -> dict[tuple, tuple]:
    """Brute force: (group, place, digest) to subroot, root and siblings."""
    groups = {}
    for group, place, digest in rows:
        groups.setdefault(group, []).append((place is not None, place, digest))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    inner = {g: climb([d for *_, d in sorted(groups[g])]) for g in names}
    root, outer = climb([inner[g][0] for g in names])
    out = {}
    for g, above in zip(names, outer):
        for (_, place, digest), path in zip(sorted(groups[g]), inner[g][1]):
            out.setdefault((g, place, digest), []).append((inner[g][0], root, path + above))
    return out


@pytest.mark.parametrize("sizes", [[1], [16], [17, 1], [300, 5, 16, 1], [1] * 40, []])
def test_proofs_match_a_tree_built_by_hand(spark, sizes):
    draw = random.Random(7)
    names = [None, "", "ä", "z", *[f"s{i}" for i in range(60)]]
    rows = [(g, draw.randrange(10**6), h(str(draw.random()))) for g, n in zip(names, sizes) for _ in range(n)]
    rows += rows[:2]  # repeated rows are leaves of their own
    draw.shuffle(rows)
    df = spark.createDataFrame(rows, "grp string, place long, d string")
    got = add_proofs(df, F.col("d"), F.col("grp"), F.col("place")).withColumn("top", fold(F.col("d"), F.col("proof.siblings")))
    found = {}
    for r in got.collect():
        found.setdefault((r.grp, r.place, r.d), []).append((r.proof.subroot, r.proof.root, [tuple(s) for s in r.proof.siblings]))
        assert r.top == r.proof.root
    want = manifest(rows)
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in want.items()}


def test_row_digest_separates_values(spark):
    rows = [(1, "ab", "c"), (1, "a", "bc"), (None, None, ""), (None, "", None)]
    df = spark.createDataFrame(rows, "a long, b string, c string")
    got = [r[0] for r in df.select(row_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [leaf(*row) for row in rows]
    assert len(set(got)) == len(rows)


def test_changed_documents_are_found(spark, tmp_path):
    # Made-up documents for the test.
    rows = [(i, None if i % 40 == 3 else f"Text {i}" if i % 3 else f"text {i}", "en", f"s{i % 3}", i) for i in range(200)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    want = manifest([(s, i, leaf(i, s, lang, n, t)) for i, t, lang, s, n in rows])
    n_changed = 0
    for r in document_proofs(spark, str(tmp_path)).collect():
        i, text, lang, source, n = rows[r.doc_id]
        original = leaf(i, source, lang, n, text)
        [(subroot, root, path)] = want[source, i, original]
        assert (r.leaf, r.subroot, r.root) == (original, subroot, root)
        assert r.proof_sha256 == h(*[left + right for left, right in path])
        top = leaf(i, source, lang, n, text and text.lower()) if zlib.crc32(str(i).encode()) % 5 == 0 else original
        for left, right in path:
            top = h(left, top, right)
        assert r.folded_root == top
        assert r.verified == (top == root)
        n_changed += not r.verified
    assert n_changed > 10
