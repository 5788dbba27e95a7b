"""Writers: table overwrite, strict failure, quarantine text and sharded round trips."""

from __future__ import annotations

import os

import pytest

from eventide.plans import logs, words
from eventide.sources.generated import random_strings, random_strings_range


def _lines(spark, texts):
    return spark.createDataFrame([(i, f"f{i % 2}", t) for i, t in enumerate(texts)], "line_id long, file_name string, line string")


# Made-up log lines: two good, one cut short, one blank.
GOOD = ['{"user_id":"a","num_bytes":5,"timestamp":"2024-03-01T00:00:01Z"}', '{"user_id":"b","num_bytes":7}']
BAD = ['{"user_id":"c","num_bytes":', "   "]


def test_strict_etl_writes_nothing(spark):
    with pytest.raises(logs.MalformedInputError):
        logs.run_log_etl(_lines(spark, GOOD + BAD), "etl_strict")
    assert not spark.catalog.tableExists("etl_strict")
    logs.run_log_etl(_lines(spark, GOOD), "etl_strict")
    assert spark.table("etl_strict").count() == 2


def test_quarantine_and_overwrite(spark, scratch):
    q = os.path.join(scratch, "quarantine")
    logs.run_log_etl(_lines(spark, GOOD + BAD), "etl_q", q, quarantine=True)
    assert sorted(r.user_id for r in spark.table("etl_q").collect()) == ["a", "b"]
    assert sorted(r.value for r in spark.read.text(q).collect()) == sorted(BAD)
    logs.run_log_etl(_lines(spark, GOOD[:1]), "etl_q", os.path.join(scratch, "q2"), quarantine=True)
    assert spark.table("etl_q").count() == 1
    logs.run_user_traffic(_lines(spark, GOOD + BAD), "ut", os.path.join(scratch, "q3"))
    assert {r.user_id: r.total_bytes for r in spark.table("ut").collect()} == {"a": 5, "b": 7}


def test_split_writes_ten_shards(spark, data_dir, scratch):
    lines = logs.log_lines(spark, os.path.join(data_dir, "sf0.01"))
    out = os.path.join(scratch, "malformed")
    logs.run_split_malformed_logs(lines, "split_ok", out, shards=10)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert 0 < len(parts) <= 10
    bad = sorted(r.raw for r in logs.split_log_lines(lines).where("is_malformed").collect())
    assert sorted(r.value for r in spark.read.text(out).collect()) == bad
    assert spark.table("split_ok").count() + len(bad) == lines.count()


def test_text_file_source(spark, scratch):
    folder = os.path.join(scratch, "logs")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w") as fh:
        fh.write("\n".join(GOOD) + "\n")
    lines = logs.read_log_files(spark, folder)
    got = lines.collect()
    assert sorted(r.line for r in got) == sorted(GOOD) and all(r.file_name.endswith("a.json") for r in got)
    assert len({r.line_id for r in got}) == 2


def test_exports_round_trip(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    text = words.text_lines(spark, folder)
    path = os.path.join(scratch, "wc")
    words.run_word_count(text, path, shards=4)
    back = sorted(r.value for r in spark.read.text(path).collect())
    assert back == sorted(r.line for r in words.word_count_lines(text).collect())
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) <= 4
    acc = logs.accepted_logs(spark, folder)
    path2 = os.path.join(scratch, "mt")
    logs.run_minute_traffic_export(acc, path2, shards=1)
    assert sorted(r.value for r in spark.read.text(path2).collect()) == sorted(
        r.line for r in logs.minute_traffic_lines(acc).collect()
    )
    assert len([f for f in os.listdir(path2) if f.startswith("part-")]) == 1


def test_random_strings(spark):
    a = random_strings(spark, 100, seed=3, partitions=1).collect()
    b = random_strings(spark, 100, seed=3, partitions=7).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert len(a) == 100 and all(len(r.value) == 5 and all(32 <= ord(c) <= 126 for c in r.value) for r in a)
    c = random_strings_range(spark, 40, 60, seed=3).collect()
    assert {r.id: r.value for r in c} == {r.id: r.value for r in a if 40 <= r.id < 60}
