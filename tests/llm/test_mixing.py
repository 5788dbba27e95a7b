"""Source targets by repeated resharing, and copies that keep each source's words."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventide.llm import mixing
from eventide.llm.mixing import mix_sources, source_targets


def brute_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, full, left = {}, set(), 1.5 * sum(sizes.values())
    while len(full) < len(names):
        share = left / sum(weights[s] for s in names if s not in full)
        over = [s for s in names if s not in full and share * weights[s] > 2 * sizes[s]]
        if not over:
            return target | {s: share * weights[s] for s in names if s not in full}
        for s in over:
            full.add(s)
            target[s] = 2.0 * sizes[s]
            left -= 2 * sizes[s]
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets_match_repeated_resharing(spark, seed):
    draw = random.Random(seed)
    sizes = {s: draw.choice([0, 5, 40, 900, 12345]) for s in ["a", "B", "é", "z", "", "水", "🙂", None][: 4 + seed]}
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in got} == pytest.approx(brute_targets(sizes))


def test_copies_keep_the_words_of_each_source(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 8)
    draw = random.Random(6)
    rows = [(i, draw.choice(["a", "a", "a", "b", "c", None]), "w " * draw.choice([1, 3, 10, 80])) for i in range(900)]
    rows += [(1000, "b", None), (1001, "b", " \n"), (1002, "d", ""), (1003, "a", "x y"), (1003, "a", "x y"), (None, None, "q")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, mix int")
    got = mix_sources(docs.repartition(3)).collect()
    assert len(got) == len(rows)
    for source in ("a", "b", "c", "d", None):
        own = [r.mix for r in got if r.source == source]
        taken = sum(m.copies * m["size"] for m in own)
        assert abs(taken - own[0].target) <= max(m["size"] for m in own)
        assert all(0 <= m.copies <= 2 for m in own)
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    assert mix_sources(docs.limit(0)).count() == 0


def test_rounding_is_fair(spark):
    units = spark.range(4000).select(
        F.lit("s").alias("source"), "id", F.lit(10).cast("long").alias("size"), F.lit(10.0).alias("weight"), F.lit(0.3).alias("p"), F.lit(4000).alias("n_units")
    )
    ups = {r.id: r.up for r in mixing.round_copies(units, 4000, seed=1).collect()}
    assert len(ups) == 4000 and sum(ups.values()) == 1200
    assert 250 < sum(up for i, up in ups.items() if i < 1000) < 350
