"""Generated inputs: the JSON rule and the tokenizer against their brute-force models."""

from __future__ import annotations

import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.functions.json_records import MALFORMED, decode_json_records
from eventide.functions.tokens import split_whitespace
from tests import models
from tests.test_words import java_split

FIELDS = [("s", "string"), ("n", "bigint"), ("d", "double")]
NUMBER = re.compile(r"-?\d+(\.\d+)?([eE][+-]?\d+)?")

scalar = st.one_of(
    st.integers(-(10**20), 10**20).map(str),
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(repr),
    st.sampled_from(['"12"', '"1.0"', '"1.5"', '"x"', '" 7"', "true", "false", "null", '"a b"', '""']),
)
key = st.sampled_from(["s", "n", "d", "other"])
quoted = st.booleans()


@st.composite
def payload(draw):
    """A made-up payload: an object of random fields, maybe cut short or with trailing text."""
    items = draw(st.lists(st.tuples(key, scalar, quoted), max_size=4, unique_by=lambda t: t[0]))
    body = ",".join((f'"{k}"' if q else k) + ":" + v for k, v, q in items)
    text = "{" + body + "}"
    shape = draw(st.sampled_from(["plain", "cut", "trailing", "array", "blank"]))
    if shape == "cut" and len(text) > 1:
        text = text[: draw(st.integers(1, len(text) - 1))]
    elif shape == "trailing":
        text += " tail"
    elif shape == "array":
        text = "[" + text + "]"
    elif shape == "blank":
        text = draw(st.sampled_from(["", " ", "\t", "null", "1"]))
    return text


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payload(), min_size=1, max_size=60))
def test_json_rule_matches_model(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = {r.id: r for r in decode_json_records(df, "text", FIELDS, keep=["id"]).collect()}
    for i, text in enumerate(texts):
        want = models.decode(text, FIELDS)
        row = got[i]
        assert row[MALFORMED] == (want is None), text
        if want is not None:
            assert row.n == want["n"], text
            assert (row.d is None and want["d"] is None) or abs(row.d - want["d"]) <= 1e-6 * max(1, abs(want["d"])), text
            if want["s"] is None or not NUMBER.fullmatch(want["s"]):
                assert row.s == want["s"], text
            else:
                # A number read into a text field keeps its value, not its spelling (1e3 -> 1000.0).
                assert float(row.s) == float(want["s"]), text


alphabet = st.sampled_from(list("ab é") + ["\t", "\n", "\x0b", "\f", "\r", "\xa0", " ", ",", "."])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet, max_size=12), min_size=1, max_size=80))
def test_tokens_match_model(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "id int, line string")
    got = {r.id: r.t for r in df.select("id", split_whitespace(F.col("line")).alias("t")).collect()}
    for i, s in enumerate(lines):
        assert got[i] == java_split(s), json.dumps(s)


T0 = __import__("datetime").datetime(2024, 1, 1)


@st.composite
def message_stream(draw):
    """Made-up deliveries: arrival hour, event second, and whether the payload is broken."""
    n = draw(st.integers(1, 40))
    return [
        (draw(st.integers(0, 5)), draw(st.integers(0, 6 * 3600)), draw(st.booleans()) and draw(st.booleans()))
        for _ in range(n)
    ]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(message_stream(), st.sampled_from([60, 600]), st.sampled_from([0, 300, 3600]))
def test_panes_match_model(spark, stream, window_seconds, lateness_seconds):
    import collections
    import datetime as dt

    from eventide.plans import messages
    from eventide.schemas import LOG_MESSAGE_SCHEMA

    rows, model_rows = [], []
    for i, (hour, second, broken) in enumerate(stream):
        arrival = T0 + dt.timedelta(hours=hour, seconds=i)
        event = T0 + dt.timedelta(seconds=second)
        ms = int((event - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
        rows.append((i, arrival, "{" if broken else "{}", (str(ms), None)))
        model_rows.append({"message_id": i, "arrival": arrival, "event": event, "counts": not broken, "moves": not broken})
    df = spark.createDataFrame(rows, LOG_MESSAGE_SCHEMA)
    classified, panes = models.replay(model_rows, window_seconds, lateness_seconds)
    got = collections.Counter(
        tuple(r) for r in messages.late_row_classification(df, window_seconds, lateness_seconds).collect()
    )
    want = collections.Counter(
        (r["message_id"], r["arrival"], r["window_end"], r["watermark"], r["status"]) for r in classified
    )
    assert got == want
    got_panes = collections.defaultdict(list)
    for r in messages.traffic_panes(df, window_seconds, lateness_seconds).collect():
        got_panes[r.window_end].append((r.pane_index, r.timing, r.pageviews, r.delta))
    want_panes = {k: [(i, t, v, d) for i, (t, v, d) in enumerate(p)] for k, p in panes.items()}
    assert {k: sorted(v) for k, v in got_panes.items()} == want_panes


@st.composite
def ride_stream(draw):
    """Made-up ride deliveries: arrival hour, event second, status, and whether the payload is broken."""
    n = draw(st.integers(1, 40))
    statuses = st.sampled_from(["pickup", "enroute", "dropoff", "Pickup"])
    return [
        (draw(st.integers(0, 5)), draw(st.integers(0, 6 * 3600)), draw(statuses), draw(st.booleans()) and draw(st.booleans()))
        for _ in range(n)
    ]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ride_stream(), st.sampled_from([0, 60, 900]))
def test_taxi_counts_match_model(spark, stream, lateness_seconds):
    import collections
    import datetime as dt

    from eventide.plans import rides
    from eventide.schemas import RIDE_MESSAGE_SCHEMA

    rows, model_rows = [], []
    for i, (hour, second, status, broken) in enumerate(stream):
        arrival = T0 + dt.timedelta(hours=hour, seconds=i)
        event = T0 + dt.timedelta(seconds=second)
        payload = '{"ride_status":"' + status + '","passenger_count":2' + ("" if broken else "}")
        rows.append((i, arrival, event, payload))
        pickup = not broken and status == "pickup"
        model_rows.append({"message_id": i, "arrival": arrival, "event": event, "counts": pickup, "moves": True})
    df = spark.createDataFrame(rows, RIDE_MESSAGE_SCHEMA)
    classified, panes = models.replay(model_rows, 60, lateness_seconds)
    want = collections.defaultdict(lambda: [0, 0])
    for r in classified:
        if r["status"] != "dropped":
            want[r["window_start"]][1] += 1
            want[r["window_start"]][0] += r["status"] == "on_time"
    got = {r.window_start: (r.on_time_pickups, r.final_pickups) for r in rides.taxi_pickup_counts(df, lateness_seconds).collect()}
    assert got == {k: tuple(v) for k, v in want.items()}
    got_p = sorted((r.window_start, r.pane_index, r.timing, r.pickups) for r in rides.taxi_pickup_panes(df, lateness_seconds).collect())
    want_p = sorted(
        (k - dt.timedelta(seconds=60), i, t, v) for k, p in panes.items() for i, (t, v, _) in enumerate(p)
    )
    assert got_p == want_p
    dropped = sorted(r.message_id for r in rides.taxi_late_pickups(df, lateness_seconds).collect())
    assert dropped == sorted(r["message_id"] for r in classified if r["status"] == "dropped")
