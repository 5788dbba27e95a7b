"""The reports over a folder's documents, column by column against plain Python; and the whole pipeline."""

from __future__ import annotations

import collections
import hashlib
import os
import re
from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from eventide.llm import exact_copies, mixing, near_copies, repeated_passages, sharding
from tests.llm.test_near_copies import shingles

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def docs(spark, folder):
    rows = spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()
    return {r.doc_id: r for r in sorted(rows, key=lambda r: r.doc_id)}


def by_id(df, docs):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(found) and found.keys() == docs.keys()
    return found


def test_copies(spark, folder, docs):
    groups = collections.defaultdict(list)
    for i, r in docs.items():
        groups[r.text or ""].append(i)
    for i, r in by_id(exact_copies.document_copies(spark, folder), docs).items():
        text = docs[i].text or ""
        same = groups[text]
        digest = hashlib.sha256(text.encode()).hexdigest()
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (max(same), len(same), i == max(same), digest)


def test_near_copies(spark, folder, docs):
    sets = {i: shingles(r.text, 2) for i, r in docs.items()}
    holders = collections.defaultdict(list)
    root = {i: i for i in docs}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, own in sets.items():
        common = collections.Counter(j for s in own for j in holders[s])
        for j, n in common.items():
            if 100 * n >= 80 * (len(own) + len(sets[j]) - n):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
        for s in own:
            holders[s].append(i)
    for i, r in by_id(near_copies.document_groups(spark, folder), docs).items():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[i]), find(i), find(i) == i), i


def test_shards(spark, folder, docs):
    shards = collections.defaultdict(list)
    for i, r in by_id(sharding.document_shards(spark, folder), docs).items():
        text = (docs[i].text or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(text) + 8, crc32(text), "rows", None)
        shards[r.shard].append(r.slot)
    assert sorted(shards) == list(range(24))
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1


def test_mix(spark, folder, docs):
    sizes = {i: len(WORD.findall(r.text or "")) for i, r in docs.items()}
    sources = sorted({r.source for r in docs.values()}, key=lambda s: (s is None, s or ""))
    total = {s: sum(sizes[i] for i, r in docs.items() if r.source == s) for s in sources}
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(sources)}
    target, rest = {}, dict(weight)
    while rest:
        share = (1.5 * sum(total.values()) - sum(target.values())) / sum(rest.values())
        full = [s for s in rest if share * rest[s] > 2 * total[s]]
        target |= {s: 2 * total[s] for s in full} if full else {s: share * w for s, w in rest.items()}
        rest = {s: w for s, w in rest.items() if full and s not in full}
    taken, largest = collections.Counter(), collections.Counter()
    for i, r in by_id(mixing.document_mix(spark, folder), docs).items():
        source = docs[i].source
        assert (r["size"], r.source_size) == (sizes[i], total[source])
        assert r.target == pytest.approx(target[source])
        assert r.taken <= 2 * sizes[i] and (r.taken % sizes[i] == 0 if sizes[i] else r.taken == 0)
        taken[source] += r.taken
        largest[source] = max(largest[source], sizes[i])
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in sources)


def test_repeated_passages(spark, folder, docs):
    seen: set[tuple[str, ...]] = set()
    want = {}
    for i, r in docs.items():
        words = WORD.findall(r.text or "")
        gone = np.zeros(len(words), bool)
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            if window in seen:
                gone[start : start + 20] = True
            seen.add(window)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        want[i] = (len(words), int(gone.sum()), hashlib.sha256(kept.encode()).hexdigest())
    found = by_id(repeated_passages.documents_without_repeats(spark, folder), docs)
    assert {i: (r.n_words, r.n_removed, r.kept_sha256) for i, r in found.items()} == want
    assert any(n for _, n, _ in want.values())


def test_pipeline(spark, folder, docs, encoding):
    mixed = corpus_pipeline.run(spark, folder).collect()
    assert 0 < len({r.doc_id for r in mixed}) < len(docs)
    texts = {}
    for r in mixed:
        text = texts.setdefault(r.doc_id, encoding.decode(r.token_ids))
        assert encoding.encode_ordinary(text) == r.token_ids and r.source == docs[r.doc_id].source
        # Stages only remove lines.
        left = iter(docs[r.doc_id].text.split("\n"))
        assert all(line in left for line in text.split("\n"))
    # One document of each group of near copies stays.
    holders = collections.defaultdict(set)
    for i, text in texts.items():
        own = shingles(text, 5)
        common = collections.Counter(j for s in own for j in holders[s])
        assert all(100 * n < 80 * (len(own) + len(shingles(texts[j], 5)) - n) for j, n in common.items())
        for s in own:
            holders[s].add(i)
