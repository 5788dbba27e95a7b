"""Common lines by site against a count in Python."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

from corpus_pipeline import line_dedup
from eventide.llm.site_lines import drop_common_lines, page_lines


def test_lines_match_a_count_by_site(spark):
    draw = random.Random(4)
    rows: list[tuple] = [(0, "big", None), (1, "big", ""), (2, None, "menu\nown text")]
    for i in range(3, 400):
        site = draw.choice(["big", "big", "small", None, "tiny" if i < 40 else "big"])
        lines = ["menu", " menu "] * (draw.random() < 0.5) + [f"line {draw.randrange(60)}" for _ in range(5)] + ["", "footer " + str(site)]
        rows.append((i, site, "\n".join(lines)))
    pages = spark.createDataFrame([(*r, "x") for r in rows], "id int, host string, text string, site string")
    got = {r.id: r.text for r in drop_common_lines(pages, F.col("host"), max_ratio=0.2, min_pages=5).collect()}
    for i, site, text in rows:
        own = [set(x.strip() for x in (t or "").split("\n")) for _, s, t in rows if s == site]
        kept = [
            x for x in (text or "").split("\n")
            if not x.strip() or (n := sum(x.strip() in o for o in own)) < 5 or n <= 0.2 * len(own)
        ]
        assert got[i] == (None if text is None else "\n".join(kept)), i
    assert drop_common_lines(pages.limit(0), F.col("host")).count() == 0


def test_pipeline_stage_removes_lines_spread_over_sources(spark):
    rows = [(i, f"src{i % 20}", f"own {i}" + "\nrepeated" * (i // 20 % 10 == 0)) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: r.text for r in line_dedup(spark, docs, "").collect()}
    assert got == {i: f"own {i}" for i in range(2000)}


def test_page_lines(spark):
    html = "<html><style>p{}</style><body><nav><ul><li><a href='/'>Home</a></li><li>News</li></ul></nav><!-- x --><p>One <b>two</b><br/>three</p></body></html>"
    text = spark.createDataFrame([(html,)], "html string").select(page_lines(F.col("html"))).first()[0]
    assert text.strip().split("\n") == ["Home", "News", "One two", "three"]


def test_long_odd_pages_take_little_time(spark):
    # Made-up pages that would take a pattern with backtracking hours.
    n = 300_000
    pages = ["a" + " " * n + "b", "<" * n, "<div " * n, "<script>" * n, "x<!--" * n, " \t\n" * n + " end "]
    start = time.monotonic()
    df = spark.createDataFrame([(p,) for p in pages], "html string").select(page_lines(F.col("html")).alias("t"))
    sizes = df.select(F.length("t")).collect()
    assert [r[0] for r in sizes] == [n + 2, n, 5 * n - 1, 0, 1, 3]
    assert time.monotonic() - start < 60
