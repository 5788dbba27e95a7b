"""The accept/reject rule for JSON payloads, on small hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.functions.json_records import MALFORMED, decode_json_records, fail_on_malformed, whole_number
from eventide.schemas import LOG_FIELDS

FIELDS = [("s", "string"), ("n", "bigint"), ("d", "double")]

# Made-up payloads covering each side of the rule.
CASES = [
    ('{"s":"x","n":5,"d":1.5}', False, ("x", 5, 1.5)),
    ("{}", False, (None, None, None)),
    ('{"s":"x","extra":1}', False, ("x", None, None)),
    ('{"s":null,"n":null}', False, (None, None, None)),
    ('{s:"x",n:3}', False, ("x", 3, None)),
    ('{"s":"x","n":1} trailing', False, ("x", 1, None)),
    ('{"n":"12"}', False, (None, 12, None)),
    ('{"n":" 7"}', False, (None, 7, None)),
    ('{"s":"x","n":"7 ","d":1}', False, ("x", 7, 1.0)),
    ('{"n":1e-40}', True, None),
    ('{"n":0,"s":"e-mail"}', False, ("e-mail", 0, None)),
    ('{"n":" 7.5 "}', True, None),
    ('{"n":" "}', True, None),
    ('{"n":12.0}', False, (None, 12, None)),
    ('{"n":1e3}', False, (None, 1000, None)),
    ('{"d":"2.5"}', False, (None, None, 2.5)),
    ("{'s':'y'}", False, ("y", None, None)),
    ('{"n":1.5}', True, None),
    ('{"n":"x"}', True, None),
    ('{"n":true}', True, None),
    ('{"n":9223372036854775808}', True, None),
    ('{"d":"abc"}', True, None),
    ('{"s":x}', True, None),
    ('{"s":"x","n":', True, None),
    ('[{"s":"x"}]', True, None),
    ("", True, None),
    ("   ", True, None),
    ("null", True, None),
    ("123", True, None),
]


def test_rule(spark):
    df = spark.createDataFrame([(i, c) for i, (c, _, _) in enumerate(CASES)], "id int, text string")
    out = {r.id: r for r in decode_json_records(df, "text", FIELDS, keep=["id"]).collect()}
    for i, (text, bad, values) in enumerate(CASES):
        row = out[i]
        assert row[MALFORMED] is bad, text
        if bad:
            assert (row.s, row.n, row.d) == (None, None, None), text
        else:
            assert (row.s, row.n, row.d) == values, text


def test_rows_are_never_dropped(spark):
    df = spark.createDataFrame([(i, c) for i, (c, _, _) in enumerate(CASES)], "id int, text string")
    assert decode_json_records(df, "text", FIELDS).count() == len(CASES)


def test_whole_number(spark):
    vals = ["7", "-7", "7.0", "7.5", "x", None, "1e2", " 8"]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r[0] for r in df.select(whole_number(F.col("t"))).collect()]
    assert got == [7, -7, 7, None, None, None, 100, 8]


def test_strict_mode_fails(spark):
    df = spark.createDataFrame([(1, '{"user_id":"a"}'), (2, '{"user_id":')], "line_id long, line string")
    decoded = fail_on_malformed(decode_json_records(df, "line", LOG_FIELDS), "line")
    with pytest.raises(Exception, match="malformed record"):
        decoded.collect()
    ok = spark.createDataFrame([(1, '{"user_id":"a"}')], "line_id long, line string")
    assert fail_on_malformed(decode_json_records(ok, "line", LOG_FIELDS), "line").count() == 1


def test_fields_left_out_still_decide(spark):
    """Asking for fewer fields changes neither what is accepted nor the fields that remain."""
    df = spark.createDataFrame([(i, c) for i, (c, _, _) in enumerate(CASES)], "id int, text string")
    whole = decode_json_records(df, "text", FIELDS, keep=["id"])
    for columns in ([], ["d"], ["s", "n"]):
        some = decode_json_records(df, "text", FIELDS, keep=["id"], columns=columns)
        assert some.columns == ["id", *columns, MALFORMED]
        assert sorted(some.collect()) == sorted(whole.select(some.columns).collect())
    plan = decode_json_records(df, "text", FIELDS, keep=["id"], columns=["n"])._jdf.queryExecution().toString()
    assert "StructField(s," not in plan
