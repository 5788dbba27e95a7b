"""Packing against the best possible packing, and its token ids against the tokenizer's."""

from __future__ import annotations

import os
import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm.packing import (
    LATIN_END,
    TOKENIZER_FILE,
    Lengths,
    WordEncoder,
    cut_documents,
    document_sequences,
    fix_dominating_sets,
    join_sequences,
    pack_pieces,
    plan_sequences,
)


def fewest(lengths: tuple[int, ...], capacity: int) -> int:
    """The least number of sequences, by trying every way to fill each."""

    @cache
    def solve(left: tuple[int, ...]) -> int:
        if not left:
            return 0
        first, rest = left[0], left[1:]
        best = len(left)
        for chosen in range(1 << len(rest)):
            picked = [x for i, x in enumerate(rest) if chosen >> i & 1]
            if first + sum(picked) <= capacity:
                best = min(best, 1 + solve(tuple(x for i, x in enumerate(rest) if not chosen >> i & 1)))
        return best

    return solve(tuple(sorted(lengths, reverse=True)))


def test_fixed_sets_leave_the_optimum():
    draw, n_fixed = random.Random(5), 0
    for _ in range(150):
        capacity = draw.choice([10, 17, 30])
        lengths = [draw.randint(1, capacity) for _ in range(draw.randint(1, 8))]
        left = Lengths(Counter(lengths))
        fixed = fix_dominating_sets(left, capacity)
        assert all(sum(length * n for length, n in filling) <= capacity for filling in fixed)
        assert sum(fixed.values()) + fewest(tuple(left.left.elements()), capacity) == fewest(tuple(lengths), capacity)
        n_fixed += sum(fixed.values())
    assert n_fixed > 300


@pytest.mark.parametrize("highest", [4096, 900, 20])
def test_plan_holds_every_piece_and_wastes_little(highest):
    draw = np.random.default_rng(2)
    counts = Counter(np.minimum(np.exp(draw.normal(5, 1.5, 50_000)).astype(int) + 1, highest).tolist())
    plan, found = plan_sequences(counts), Counter()
    for filling, times in plan.items():
        assert sum(length * n for length, n in filling) <= 4096
        for length, n in filling:
            found[length] += n * times
    assert found == counts
    assert sum(plan.values()) <= 1.002 * sum(length * n for length, n in counts.items()) / 4096 + 1


# Made-up texts with characters that normalisation, lower case and white space treat in special ways.
TEXTS = [
    "It's a Test, isn't it? 1234 ΟΔΟΣ ΣΑΣ.",
    "é Å ́x café au lait \x1cfile\x1d sep\x0bvt\x0cff\r\n",
    "Don't. İ. Σ. ΑΣ, é! …! 12. x'. x'! 's. it's?! a)b). (c)# J\u030c. \"Quoted.\"",
    "<|endoftext|> and <|startoftext|>x",
    "漢字かな交じり文 " * 30 + "🙂🏽 İstanbul ǅ",
    "",
    None,
    "one two three " * 3000,
]


def test_ids_are_the_tokenizers(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {}
    for r in cut_documents(docs, capacity=1000).orderBy("doc_id", "piece.piece").collect():
        ids = found.setdefault(r.doc_id, [])
        assert (r.piece.start, r.piece.piece) == (len(ids), len(ids) // 1000)
        ids += np.frombuffer(r.piece.ids, "<u4").tolist()
        assert len(ids) == r.piece.start + r.piece.length
    want = [tokenizer.encode(text or "", add_special_tokens=False).ids + [1] for text in TEXTS]
    assert [found[i] for i in range(len(TEXTS))] == want


def test_latin_letters_go_straight_to_the_model():
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    encoder, tokenizer = WordEncoder(path), Tokenizer.from_file(path)
    letters = list(filter(str.isalpha, map(chr, range(LATIN_END))))
    words = [word for x in letters for word in (x, f"Caf{x}", f"{x}t{x}é.", f"{x}Σ", f"{x}\u0301a", f"{x}1")]
    for word in words:
        assert np.frombuffer(encoder[word.encode()], "<u4").tolist() == tokenizer.encode(word, add_special_tokens=False).ids, word

    class Unused:
        def encode(self, *_, **__):
            raise AssertionError("the slow way")

    encoder.parts.tokenizer = Unused()
    assert encoder.encode_batch(["Élèves ÆØÅ straße"]) == [b"".join(encoder[w.encode()] for w in ("élèves", "æøå", "straße"))]


def test_sequences_hold_every_piece_without_gaps(spark):
    draw = random.Random(4)
    rows = [(i % 90, " ".join("word" for _ in range(draw.choice([3, 3, draw.randrange(300)]))), "own") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)
    pieces = cut_documents(docs, capacity=100)
    packed = pack_pieces(pieces, F.col("piece.length"), capacity=100).checkpoint()
    assert packed.columns == ["doc_id", "text", "length", "piece", "place"]
    by_sequence = {}
    for r in packed.collect():
        by_sequence.setdefault(r.place.sequence_id, []).append((r.place.offset, r.piece.length, bytes(r.piece.ids)))
    for parts in by_sequence.values():
        ends = np.cumsum([length for _, length, _ in sorted(parts)])
        assert [offset for offset, *_ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 100
    joined = {r.sequence_id: bytes(r.ids) for r in join_sequences(packed).collect()}
    assert joined == {i: b"".join(ids for *_, ids in sorted(parts)) for i, parts in by_sequence.items()}
    total = sum(len(text.split()) + 1 for _, text, _ in rows)
    assert sum(map(len, joined.values())) == 4 * total and len(joined) <= total / 100 * 1.05 + 1


def test_documents_of_a_table(spark, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = document_sequences(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} == set(range(len(TEXTS)))
    assert [(r.piece, r.start, r.length) for r in sorted(rows) if r.doc_id == 7] == [(0, 0, 4096), (1, 4096, 4096), (2, 8192, 809)]
    assert pack_pieces(cut_documents(docs.limit(0)), F.col("piece.length")).count() == 0
