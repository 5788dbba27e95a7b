"""Tokenising and word counting, against hand-made lines and a brute-force count."""

from __future__ import annotations

import collections
import os
import re

from pyspark.sql import functions as F

from eventide.functions.tokens import split_whitespace
from eventide.plans import words

TOKEN_CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a ", ["a"]),
    ("a\n", ["a"]),
    ("  ", []),
    ("", [""]),
    ("a\x0bb", ["a", "b"]),
    ("a\xa0b", ["a\xa0b"]),
    ("a\t\r", ["a"]),
    ("\fa\f\fb", ["", "a", "", "b"]),
]


def java_split(line: str) -> list[str]:
    """Brute-force model: split at each ASCII white-space character, drop trailing empties."""
    if line == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\f\r]", line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_token_cases(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(TOKEN_CASES)], "line_id long, line string")
    got = {r.line_id: r.tokens for r in df.select("line_id", split_whitespace(F.col("line")).alias("tokens")).collect()}
    for i, (s, want) in enumerate(TOKEN_CASES):
        assert got[i] == want, repr(s)
        assert java_split(s) == want


def _lines(spark, data_dir, name="sf0.01"):
    return words.text_lines(spark, os.path.join(data_dir, name))


def _brute_counts(rows):
    c = collections.Counter()
    for r in rows:
        c.update(java_split(r.line))
    return c


def test_word_count_matches_brute_force(spark, data_dir):
    for sf in ("odd", "sf0.01"):
        lines = _lines(spark, data_dir, sf)
        want = _brute_counts(lines.collect())
        got = {r.word: r["count"] for r in words.word_count(lines).collect()}
        assert got == dict(want)
        lines_out = {r.line for r in words.word_count(lines).collect()}
        assert lines_out == {f"{w},{n}" for w, n in want.items()}


def test_token_reports(spark, data_dir):
    lines = _lines(spark, data_dir, "odd")
    rows = lines.collect()
    toks = {r.line_id: java_split(r.line) for r in rows}
    tr = words.token_rows(lines).collect()
    assert len(tr) == sum(len(v) for v in toks.values())
    assert all(toks[r.line_id][r.pos] == r.token for r in tr)
    ltc = {r.line_id: r for r in words.line_token_counts(lines).collect()}
    for r in rows:
        t = toks[r.line_id]
        assert (ltc[r.line_id].tokens, ltc[r.line_id].empty_tokens, ltc[r.line_id].chars) == (
            len(t),
            t.count(""),
            len(r.line),
        )
    counts = _brute_counts(rows)
    by_len = collections.defaultdict(lambda: [0, 0])
    for w, n in counts.items():
        by_len[len(w)][0] += n
        by_len[len(w)][1] += 1
    got = {r.length: [r.occurrences, r.distinct_tokens] for r in words.token_length_counts(lines).collect()}
    assert got == dict(by_len)
    top = words.top_words(lines, 25).collect()
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:25]
    assert [(r["rank"], r.word, r["count"]) for r in top] == [(i + 1, w, n) for i, (w, n) in enumerate(ranked)]
    bands = {r.band: (r.occurrences, r.distinct_words) for r in words.distinct_words(lines).collect()}
    assert bands["all"] == (sum(counts.values()), len(counts))
    for band, lo, hi in (("1-3", 1, 3), ("4-7", 4, 7), ("8+", 8, 10**9)):
        sel = {w: n for w, n in counts.items() if lo <= len(w) <= hi}
        assert bands.get(band, (0, 0)) == (sum(sel.values()), len(sel))
