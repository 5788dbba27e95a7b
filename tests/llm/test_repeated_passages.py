"""Removal of repeated passages against a dictionary of all windows."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from eventide.llm import repeated_passages
from eventide.llm.repeated_passages import cut_repeated_passages
from eventide.llm.words import word_blocks


def brute_cut(texts: dict[int, str | None], size: int) -> dict[int, tuple[int, int, str]]:
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    seen, out = set(), {}
    for i in sorted(words):
        gone = set()
        for start in range(len(words[i]) - size + 1):
            window = tuple(words[i][start : start + size])
            if window in seen:
                gone.update(range(start, start + size))
            seen.add(window)
        kept = [w for at, w in enumerate(words[i]) if at not in gone]
        out[i] = (len(words[i]), len(gone), " ".join(kept))
    return out


def made_up_texts() -> dict[int, str | None]:
    draw = random.Random(3)
    words = ["de", "la", "É", "水"] + [f"w{i}" for i in range(300)]
    passages = [draw.choices(words, k=k) for k in (19, 20, 21, 55, 140)]
    texts: list[str | None] = [None, "", "  \n", "de " * 500, "de la " * 90, "x"]
    for i in range(260):
        parts = [draw.choices(words, k=draw.randrange(0, 60)) for _ in range(3)]
        parts.insert(1, draw.choice(passages) if i % 2 else [])
        texts.append(draw.choice([" ", "\n", "\t "]).join(sum(parts, [])))
    texts += texts[10:40] + [" ".join(passages[0] + passages[3] + passages[0])]
    return dict(enumerate(texts, start=-5))


@pytest.mark.parametrize("size, block_windows", [(20, 50_000), (3, 50_000), (20, 0), (3, 0)])
def test_cut_matches_all_windows(spark, size, block_windows, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CHUNK_WINDOWS", 500)
    monkeypatch.setattr(repeated_passages, "BLOCK_WINDOWS", block_windows)
    texts = made_up_texts()
    rows = list(texts.items())
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(t, i, 0) for i, t in rows], "text string, doc_id long, cut int").repartition(5)
    got = {r.doc_id: tuple(r.cut) for r in cut_repeated_passages(docs, min_words=size).collect()}
    assert got == brute_cut(texts, size)


def test_repeated_rows_are_one_document(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "a"), (2, text)], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.cut.n_removed) for r in cut_repeated_passages(docs).collect())
    assert got == [("1", 0), ("1", 0), ("2", 30), ("None", 0)]
    assert cut_repeated_passages(docs.limit(0)).count() == 0


def test_text_around_a_common_phrase_spreads_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK_WINDOWS", 1000)
    phrase = " ".join(f"p{i}" for i in range(15))
    texts = [" ".join([*(f"a{i}x{k}" for k in range(9)), phrase, *(f"b{i}x{k}" for k in range(9))]) for i in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    batch = pa.record_batch([pa.array(range(3000)), pa.array(texts)], ["id", "text"])
    split = repeated_passages.large_anchors(docs, 20)
    (sent,) = repeated_passages.send_windows(iter([batch]), 20, split)
    assert len(split) and np.unique(sent.column(0).to_numpy(), return_counts=True)[1].max() < 10


def test_windows_of_split_anchors_are_compared_by_their_whole_hash(monkeypatch):
    monkeypatch.setattr(repeated_passages, "HASH_BYTES", 1)
    words = [f"w{i}" for i in range(3000)]
    batch = pa.record_batch([pa.array([1, 2]), pa.array([" ".join(words), " ".join(words[::-1])])], ["id", "text"])
    split = np.unique(np.concatenate([repeated_passages.anchors(b.hashes, 20) for b in word_blocks(batch.column(1))]))
    for known, anchors in [(True, split[:0]), (False, split)]:
        (sent,) = repeated_passages.send_windows(iter([batch]), 20, anchors)
        rows = pa.Table.from_batches([sent]).sort_by([("anchor", "ascending"), ("id", "ascending"), ("start", "ascending")])
        assert (len(repeated_passages.parse_block(rows)) > 0) == known
