"""Near-copy groups against all pairs, with planted edits, crowds and odd rows."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from eventide.llm import near_copies
from eventide.llm.components import connected_components
from eventide.llm.near_copies import group_near_copies


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_groups(texts: dict[int, str | None], size: int) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t, size) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(x):
        return x if root[x] == x else find(root[x])

    for a, b in combinations(sorted(texts), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in texts}


def made_up_texts(n_family: int) -> dict[int, str | None]:
    draw = random.Random(5)
    words = [f"w{i}" for i in range(4000)]
    texts: list[str | None] = [None, "", " \t\n", "one", "ONE", "one two", "Éa é", "éa É", "a b c", "a b c"]
    for length in (12, 60, 300):
        base = draw.choices(words, k=length)
        for i in range(n_family):
            copy = list(base)
            for _ in range(draw.randrange(0, length // 8 + 1)):
                copy[draw.randrange(length)] = draw.choice(words)
            texts.append(" ".join(copy))
    # A crowd that shares half of its text, with a few near copies inside.
    shared = draw.choices(words, k=80)
    for i in range(n_family):
        own = draw.choices(words, k=50)
        texts += [" ".join(shared + own)] + [" ".join(shared + own[:-1])] * (i % 9 == 0)
    texts += [" ".join(draw.choices(words, k=40)) for _ in range(60)] + ["long " * 20000, "long " * 19000]
    draw.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("size", [2, 5])
def test_groups_match_all_pairs(spark, size, monkeypatch):
    monkeypatch.setattr(near_copies, "HUBS", 8)
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 3000)
    texts = made_up_texts(70)
    docs = spark.createDataFrame([(i, t, "own") for i, t in texts.items()], "doc_id long, text string, near string")
    got = {r.doc_id: (r.near.n_shingles, r.near.component_id) for r in group_near_copies(docs, shingle_words=size).collect()}
    assert got == brute_groups(texts, size)


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = "the same few words again and again in one line"
    rows = [(1, text), (1, text), (None, text), (2, text + " x"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.near.component_id), r.near.kept) for r in group_near_copies(docs, shingle_words=2).collect())
    assert got == [("1", "1", True), ("1", "1", True), ("2", "1", False), ("3", "3", True), ("None", "None", True)]
    assert group_near_copies(docs.limit(0)).count() == 0


def test_components_of_chains_hubs_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 700)] + [(699, 7), (3, 3), (9, 8), (8, 9)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(500, 700)]} | {8: 8, 9: 8}
    assert got == want
