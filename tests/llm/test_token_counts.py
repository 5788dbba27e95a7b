"""Token counts per section against a token-by-token count with another tokenizer library."""

from __future__ import annotations

import os

import pytest

from eventide.llm.token_counts import count_tokens, line_tokens

TEXTS = ["One line.\n\n\nAnother, longer line\twith  spaces.\n", "", None, "水 is water, 水水.\nnaïve 🙂🙂\n\n", "a" * 3000 + "\n b"]


def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, sections string")


def char_spans(encoding, text):
    """Character bounds of the tokens; a character belongs to the token with its first byte."""
    spans, at = [], 0
    starts = [len(text[:i].encode()) for i in range(len(text) + 1)]
    for token in encoding.encode_ordinary(text):
        size = len(encoding.decode_single_token_bytes(token))
        spans.append((sum(s < at for s in starts), sum(s < at + size for s in starts)))
        at += size
    return spans


def expected(spans, low, high, rule):
    total = 0.0
    for a, b in spans:
        inside = max(0, min(b, high) - max(a, low))
        if rule == "split" and b > a:
            total += inside / (b - a)
        elif rule == "most" and b > a:
            total += 2 * inside > b - a or (2 * inside == b - a and low <= a)
        else:
            total += low <= a < high
    return total


@pytest.mark.parametrize("rule", ["start", "most", "split"])
def test_lines_match_a_token_by_token_count(spark, encoding, rule):
    rows = count_tokens(docs(spark), rule=rule).collect()
    assert [len(r.sections) for r in rows] == [4, 0, 0, 3, 2]
    for row in rows:
        spans = char_spans(encoding, row.text or "") if row.doc_id != 4 else None
        for s in row.sections:
            if spans is not None:
                assert s.n_tokens == pytest.approx(expected(spans, s.start, s.end, rule)), (row.doc_id, s)
        assert sum(s.n_tokens for s in row.sections) == pytest.approx(len(encoding.encode_ordinary(row.text or "")))


def test_given_sections_may_overlap_and_leave_gaps(spark, encoding):
    text = "Title here\n\nBody of the text, 水水 and more."
    given = [(0, 10), (5, 20), (30, 30), (11, 60)]
    df = spark.createDataFrame([(1, text, given), (2, None, given), (3, text, None)], "id int, text string, s array<struct<a:int,b:int>>")
    for rule in ("start", "most", "split"):
        one, null_text, no_sections = count_tokens(df, sections_col="s", counts_col="s", rule=rule).orderBy("id").collect()
        spans = char_spans(encoding, text)
        assert [x.n_tokens for x in one.s] == pytest.approx([expected(spans, a, b, rule) for a, b in given])
        assert [x.n_tokens for x in null_text.s] == [0, 0, 0, 0] and no_sections.s == []


def test_rule_and_empty_table(spark):
    with pytest.raises(ValueError):
        count_tokens(docs(spark), rule="none")
    assert count_tokens(docs(spark).limit(0)).count() == 0


def test_every_line_of_the_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    texts = [r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("text").collect()]
    assert line_tokens(spark, folder).count() == sum((t or "").removesuffix("\n").count("\n") + bool(t) for t in texts)


def test_texts_are_encoded_once(spark, tmp_path):
    spark.createDataFrame([(1, "a b\nc")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    plan = line_tokens(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
