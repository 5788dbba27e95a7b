"""Broker-message and taxi jobs against a batch-by-batch replay model and scripted streams."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventide.operators.panes import fire_after_delay
from eventide.plans import messages, rides
from eventide.schemas import LOG_FIELDS, RIDE_FIELDS, RIDE_MESSAGE_SCHEMA
from tests import models

DAY = 86400


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def msgs(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    df = messages.log_messages(spark, folder)
    rows = []
    for r in df.collect():
        d = models.decode(r.payload, LOG_FIELDS)
        rows.append(
            {
                "message_id": r.message_id,
                "arrival": r.publish_time,
                "payload": r.payload,
                "decoded": d,
                "attr": models.parse_attr(r.attributes.timestamp if r.attributes else None),
                "origin": r.attributes.origin if r.attributes else None,
            }
        )
    return df, rows


def _stream_rows(rows, event="attribute", any_moves=False):
    out = []
    for r in rows:
        ev = r["attr"] if event == "attribute" else (models.parse_iso(r["decoded"]["timestamp"]) if r["decoded"] else None)
        counts = r["decoded"] is not None and ev is not None
        out.append({**r, "event": ev, "counts": counts, "moves": (ev is not None) if any_moves else counts})
    return out


def test_decode_and_audits(spark, msgs):
    df, rows = msgs
    got = collections.Counter(
        (r.message_id, r.event_time, r.origin, r.user_id, r.num_bytes) for r in messages.decode_log_messages(df).collect()
    )
    want = collections.Counter(
        (r["message_id"], r["attr"], r["origin"], r["decoded"]["user_id"], r["decoded"]["num_bytes"])
        for r in rows
        if r["decoded"] is not None
    )
    assert got == want
    dead = collections.Counter((r.message_id, r.value) for r in messages.dead_letters(df).collect())
    assert dead == collections.Counter((r["message_id"], r["payload"]) for r in rows if r["decoded"] is None)
    times = collections.Counter(tuple(r) for r in messages.message_event_times(df).collect())
    want_t = collections.Counter()
    for r in rows:
        pt = models.parse_iso(r["decoded"]["timestamp"]) if r["decoded"] else None
        lag = None
        if r["attr"] is not None:
            lag = (r["arrival"] - r["attr"]) // dt.timedelta(milliseconds=1)
        want_t[(r["message_id"], r["arrival"], r["attr"], pt, lag)] += 1
    assert times == want_t
    red = {r.message_id: tuple(r)[1:] for r in messages.message_redeliveries(df).collect()}
    g = collections.defaultdict(list)
    for r in rows:
        g[r["message_id"]].append(r)
    want_r = {
        k: (len(v), min(x["arrival"] for x in v), max(x["arrival"] for x in v), len({x["payload"] for x in v}) == 1)
        for k, v in g.items()
        if len(v) >= 2
    }
    assert red == want_r


def test_lateness_and_panes(spark, msgs):
    df, rows = msgs
    classified, panes = models.replay(_stream_rows(rows), 60, DAY)
    got = collections.Counter(tuple(r) for r in messages.late_row_classification(df).collect())
    want = collections.Counter(
        (r["message_id"], r["arrival"], r["window_end"], r["watermark"], r["status"]) for r in classified
    )
    assert got == want
    summary = {r.window_end: (r.on_time, r.late, r.dropped) for r in messages.late_message_summary(df).collect()}
    by_end = collections.defaultdict(lambda: [0, 0, 0])
    for r in classified:
        by_end[r["window_end"]][["on_time", "late", "dropped"].index(r["status"])] += 1
    assert summary == {k: tuple(v) for k, v in by_end.items()}
    got_p = collections.defaultdict(list)
    for r in messages.stream_traffic_late(df).collect():
        got_p[r.window_end].append((r.pane_index, r.timing, r.pageviews))
    want_p = {k: [(i, t, v) for i, (t, v, _) in enumerate(p)] for k, p in panes.items()}
    assert {k: sorted(v) for k, v in got_p.items()} == want_p
    deltas = {(r.window_end, r.pane_index): r.delta for r in messages.discarding_pane_counts(df).collect()}
    assert deltas == {(k, i): d for k, p in panes.items() for i, (_, _, d) in enumerate(p)}
    sel = {r.window_end: (r.on_time_pageviews, r.final_pageviews, r.panes) for r in messages.select_panes(df).collect()}
    assert sel == {
        k: (next((v for t, v, _ in p if t == "ON_TIME"), None), p[-1][1], len(p)) for k, p in panes.items()
    }
    # Law: on time + late equals the last pane of each window.
    for k, (on, late, _) in summary.items():
        if on + late:
            assert sel[k][1] == on + late


def test_stream_traffic_variants(spark, msgs):
    df, rows = msgs
    classified, _ = models.replay(_stream_rows(rows), 60, 0)
    on = [r for r in classified if r["status"] == "on_time"]
    want = collections.Counter(r["window_start"] for r in on)
    assert {r.minute: r.pageviews for r in messages.stream_traffic(df).collect()} == dict(want)
    status = collections.Counter((r["window_start"], r["decoded"]["http_response"]) for r in on)
    assert {(r.minute, r.http_response): r.pageviews for r in messages.stream_status_traffic(df).collect()} == dict(status)
    users = collections.defaultdict(set)
    for r in on:
        if r["decoded"]["user_id"] is not None:
            users[r["window_start"]].add(r["decoded"]["user_id"])
    got_u = {r.minute: (r.pageviews, r.users) for r in messages.stream_distinct_users_per_window(df).collect()}
    assert got_u == {k: (n, len(users[k])) for k, n in want.items()}
    sql_class, _ = models.replay(_stream_rows(rows, event="payload"), 60, 0)
    want_sql = collections.Counter(r["window_start"] for r in sql_class if r["status"] == "on_time")
    assert {r.minute: r.pageviews for r in messages.sql_stream_traffic(spark, df).collect()} == dict(want_sql)


def test_archive_and_branches(spark, msgs):
    df, rows = msgs
    classified, _ = models.replay(_stream_rows(rows, any_moves=True), 1, 2)
    # The archive keeps malformed payloads too: every delivery with an event time takes part.
    arch_rows = [{**r, "counts": r["event"] is not None} for r in _stream_rows(rows, any_moves=True)]
    classified, _ = models.replay(arch_rows, 1, 2)
    want = collections.Counter(
        (r["window_start"], r["message_id"], r["payload"]) for r in classified if r["status"] != "dropped"
    )
    assert collections.Counter(tuple(r) for r in messages.windowed_event_archive(df).collect()) == want
    raw = messages.stream_raw_events(df)
    assert raw.where(F.col("processing_timestamp").isNull()).count() == 0
    got = collections.Counter((r.message_id, r.user_id, r.event_timestamp) for r in raw.collect())
    assert got == collections.Counter(
        (r["message_id"], r["decoded"]["user_id"], models.parse_iso(r["decoded"]["timestamp"]))
        for r in rows
        if r["decoded"] is not None
    )


def test_early_and_processing_time_panes(spark, msgs):
    df, _ = msgs
    panes = messages.stream_traffic_late(df)
    early = messages.early_firing_panes(df)
    # The early-firing table ends with the same panes as the late-data table.
    last_early = {r.window_end: r.pageviews for r in early.where("is_final").collect()}
    last_late = {
        r.window_end: r.pageviews
        for r in panes.groupBy("window_end").agg(F.max_by("pageviews", "pane_index").alias("pageviews")).collect()
    }
    assert last_early == last_late
    per_window = collections.defaultdict(list)
    for r in early.collect():
        per_window[r.window_end].append((r.pane_index, r.pageviews, r.timing))
    for v in per_window.values():
        v.sort()
        assert [i for i, _, _ in v] == list(range(len(v)))
        assert all(a[1] <= b[1] for a, b in zip(v, v[1:]))
    pt = processing_time_rows = messages.processing_time_firings(df, delay_seconds=60).collect()
    assert processing_time_rows
    w = collections.defaultdict(list)
    for r in pt:
        w[r.window_end].append((r.pane_index, r.pageviews, r.fire_time))
    for v in w.values():
        v.sort()
        assert all(a[1] < b[1] and a[2] < b[2] for a, b in zip(v, v[1:]))
    assert {end: v[-1][1] for end, v in w.items()} == last_late


def test_panes_fire_after_their_first_message(spark):
    t0 = dt.datetime(2024, 1, 1)
    ends = [t0 + dt.timedelta(minutes=m) for m in (1, 2)]
    start = int((t0 - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    # Made-up arrivals in seconds: the one at 60 comes as the first pane fires and opens the next.
    arrivals = [(0, 0, "on_time"), (0, 59, "on_time"), (0, 60, "on_time"), (0, 130, "dropped"), (0, 200, "late"), (1, 7, "on_time")]
    cells = [(ends[w], start + 1000 * s, status, 2) for w, s, status in arrivals] + [(ends[1], None, "on_time", 5)]
    cells = spark.createDataFrame(cells, "window_end timestamp, arrival_ms long, status string, n long")
    got = sorted(
        (r.window_end, r.pane_index, (r.fire_time - t0).total_seconds(), r.timing, r.value)
        for r in fire_after_delay(cells, 60).collect()
    )
    assert got == [
        (ends[0], 0, 60, "EARLY", 4),
        (ends[0], 1, 120, "EARLY", 6),
        (ends[0], 2, 260, "LATE", 8),
        (ends[1], 0, 67, "EARLY", 2),
    ]


# ----------------------------------------------------------------------------
# Taxi rides
# ----------------------------------------------------------------------------

T0 = dt.datetime(2024, 1, 1)


def _ride(mid, batch, seconds, status):
    """A made-up ride point whose event time is ``seconds`` after T0, arriving in ``batch``."""
    payload = (
        '{"ride_id":"x","point_idx":1,"latitude":0.0,"longitude":0.0,"timestamp":"00:00:00",'
        f'"meter_reading":1.0,"meter_increment":0.1,"ride_status":"{status}","passenger_count":1}}'
    )
    return (mid, T0 + dt.timedelta(hours=batch), T0 + dt.timedelta(seconds=seconds), payload)


def test_taxi_windowing_script(spark):
    # Heartbeats are enroute points: they move the watermark but are not pickups.
    script = [
        _ride(1, 0, 0, "enroute"),
        _ride(2, 1, 0, "pickup"),
        _ride(3, 1, 0, "enroute"),
        _ride(4, 1, 0, "pickup"),
        _ride(5, 2, 60, "pickup"),
        _ride(6, 3, 60, "enroute"),
        _ride(7, 4, 120, "pickup"),
        _ride(8, 5, 10**6, "enroute"),
    ]
    df = spark.createDataFrame(script, RIDE_MESSAGE_SCHEMA)
    got = {(r.window_start - T0).seconds: r.final_pickups for r in rides.taxi_pickup_counts(df, 60).collect()}
    assert got == {0: 2, 60: 1, 120: 1}


def test_taxi_late_data_script(spark):
    script = [
        _ride(1, 0, 0, "enroute"),
        _ride(2, 1, 0, "pickup"),
        _ride(3, 1, 0, "pickup"),
        _ride(4, 2, 60, "enroute"),
        _ride(5, 3, 0, "pickup"),
        _ride(6, 4, 120, "enroute"),
        _ride(7, 5, 0, "pickup"),
        _ride(8, 6, 10**6, "enroute"),
    ]
    df = spark.createDataFrame(script, RIDE_MESSAGE_SCHEMA)
    counts = {r.window_start: (r.on_time_pickups, r.final_pickups) for r in rides.taxi_pickup_counts(df, 60).collect()}
    assert counts == {T0: (2, 3)}
    panes = sorted(tuple(r)[1:] for r in rides.taxi_pickup_panes(df, 60).collect())
    assert panes == [(0, "ON_TIME", False, 2), (1, "LATE", True, 3)]
    late = rides.taxi_late_pickups(df, 60).collect()
    assert [(r.message_id, r.watermark) for r in late] == [(7, T0 + dt.timedelta(seconds=120))]


def test_taxi_tables_match_replay(spark, data_dir):
    for sf in ("odd", "sf0.01"):
        df = rides.ride_messages(spark, os.path.join(data_dir, sf))
        raw = df.collect()
        rows = []
        for r in raw:
            d = models.decode(r.payload, RIDE_FIELDS)
            pickup = d is not None and d["ride_status"] == "pickup"
            rows.append(
                {"message_id": r.message_id, "arrival": r.publish_time, "event": r.event_time, "decoded": d,
                 "moves": True, "counts": pickup}
            )
        classified, panes = models.replay(rows, 60, 60)
        got = {r.window_start: (r.on_time_pickups, r.final_pickups) for r in rides.taxi_pickup_counts(df).collect()}
        want = collections.defaultdict(lambda: [0, 0])
        for r in classified:
            if r["status"] != "dropped":
                want[r["window_start"]][1] += 1
                want[r["window_start"]][0] += r["status"] == "on_time"
        assert got == {k: tuple(v) for k, v in want.items()}
        got_p = sorted((r.window_start, r.pane_index, r.timing, r.pickups) for r in rides.taxi_pickup_panes(df).collect())
        want_p = sorted(
            (k - dt.timedelta(seconds=60), i, t, v) for k, p in panes.items() for i, (t, v, _) in enumerate(p)
        )
        assert got_p == want_p
        dropped = sorted(r.message_id for r in rides.taxi_late_pickups(df).collect())
        assert dropped == sorted(r["message_id"] for r in classified if r["status"] == "dropped")
        batch = {r.window_start: r.pickups for r in rides.taxi_pickups_batch(df).collect()}
        assert batch == dict(collections.Counter(models.floor_to(r["event"], 60) for r in rows if r["counts"]))
        accepted = [r for r in rows if r["decoded"] is not None]
        assert rides.ride_records(df).count() == len(accepted)
        assert rides.ride_bad_messages(df).count() == len(rows) - len(accepted)
        summary = {r.ride_id: r for r in rides.ride_summary(df).collect()}
        g = collections.defaultdict(list)
        for r in accepted:
            if r["decoded"]["ride_id"] is not None:
                g[r["decoded"]["ride_id"]].append(r)
        assert set(summary) == set(g)
        for k, v in g.items():
            s = summary[k]
            assert s.points == len(v)
            assert s.distinct_points == len({x["decoded"]["point_idx"] for x in v if x["decoded"]["point_idx"] is not None})
            assert (s.first_event, s.last_event) == (min(x["event"] for x in v), max(x["event"] for x in v))
            assert s.has_pickup == any(x["decoded"]["ride_status"] == "pickup" for x in v)
            assert s.has_dropoff == any(x["decoded"]["ride_status"] == "dropoff" for x in v)
        status = {(r.window_start, r.ride_status): r.points for r in rides.ride_status_minute_counts(df).collect()}
        assert status == dict(
            collections.Counter((models.floor_to(r["event"], 60), r["decoded"]["ride_status"]) for r in accepted)
        )


def test_added_audits(spark, msgs, data_dir):
    df, rows = msgs
    got = {r.hour: (r.deliveries, r.malformed) for r in messages.malformed_messages_per_hour(df).collect()}
    want = collections.defaultdict(lambda: [0, 0])
    for r in rows:
        w = want[models.floor_to(r["arrival"], 3600)]
        w[0] += 1
        w[1] += r["decoded"] is None
    assert got == {k: tuple(v) for k, v in want.items()}
    rdf = rides.ride_messages(spark, os.path.join(data_dir, "sf0.01"))
    raw = []
    for r in rdf.collect():
        d = models.decode(r.payload, RIDE_FIELDS)
        raw.append({"message_id": r.message_id, "arrival": r.publish_time, "event": r.event_time, "decoded": d,
                    "moves": True, "counts": d is not None and d["ride_status"] == "pickup"})
    classified, _ = models.replay(raw, 60, 60)
    summary = collections.defaultdict(lambda: [0, 0, 0])
    for r in classified:
        summary[r["window_start"]][["on_time", "late", "dropped"].index(r["status"])] += 1
    got_s = {r.window_start: (r.on_time, r.late, r.dropped) for r in rides.late_ride_summary(rdf).collect()}
    assert got_s == {k: tuple(v) for k, v in summary.items()}


def _message(mid, batch, seconds, value):
    """A made-up broker message: attribute time ``seconds`` after T0, arriving in ``batch``."""
    ms = int((T0 + dt.timedelta(seconds=seconds) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    return (mid, T0 + dt.timedelta(hours=batch), f'{{"user_id":"{value}"}}', (str(ms), None))


def _archive(spark, script):
    from eventide.schemas import LOG_MESSAGE_SCHEMA

    df = spark.createDataFrame(script, LOG_MESSAGE_SCHEMA)
    out = collections.defaultdict(list)
    for r in messages.windowed_event_archive(df).collect():
        if r.message_id < 100:
            out[(r.window_start - T0).seconds].append(r.payload.split('"')[3])
    return {k: sorted(v) for k, v in out.items()}


def test_digit_script_archive(spark):
    # 1 s windows, 2 s lateness: the second '1' arrives when its window has expired.
    script = [
        _message(1, 0, 1, "1"), _message(2, 0, 2, "2"), _message(3, 0, 3, "3"),
        _message(100, 1, 4, "heartbeat"),
        _message(4, 2, 1, "1"), _message(5, 2, 2, "2"),
        _message(6, 2, 4, "4"), _message(7, 2, 5, "5"), _message(8, 2, 6, "6"),
    ]
    assert _archive(spark, script) == {1: ["1"], 2: ["2", "2"], 3: ["3"], 4: ["4"], 5: ["5"], 6: ["6"]}


def test_letter_script_archive(spark):
    script = [
        _message(1, 0, 0, "a"), _message(2, 0, 0, "b"), _message(3, 0, 0, "c"),
        _message(100, 1, 2, "heartbeat"),
        _message(4, 2, 0, "e"), _message(5, 2, 0, "f"), _message(6, 2, 0, "g"),
    ]
    assert _archive(spark, script) == {0: ["a", "b", "c", "e", "f", "g"]}


def test_pane_laws_and_partitioning(spark, msgs):
    df, _ = msgs
    panes = messages.traffic_panes(df).collect()
    last, total = {}, collections.Counter()
    for r in panes:
        total[r.window_end] += r.delta
        if r.is_final:
            last[r.window_end] = r.pageviews
    assert dict(total) == last
    again = {tuple(r) for r in messages.stream_traffic_late(df.repartition(5, "payload")).collect()}
    assert again == {tuple(r) for r in messages.stream_traffic_late(df).collect()}


@pytest.mark.parametrize("late_count, window_seconds", [(1, 3600), (2, 3600), (3, 60)])
def test_revisions_wait_for_late_messages(spark, msgs, late_count, window_seconds):
    df, rows = msgs
    _, panes = models.replay(_stream_rows(rows), window_seconds, DAY)
    want = collections.Counter()
    for end, fired in panes.items():
        kept, waiting = [], 0
        for timing, value, delta in fired:
            waiting += delta if timing == "LATE" else 0
            if timing == "ON_TIME" or waiting >= late_count:
                kept.append((timing, value))
                waiting = 0
        if waiting:
            kept.append(("LATE", fired[-1][1]))
        want.update((end, i, *pane) for i, pane in enumerate(kept))
    got = messages.late_traffic_revisions(df, window_seconds, late_count=late_count)
    assert collections.Counter(tuple(r) for r in got.collect()) == want
    if late_count == 1:
        plain = messages.stream_traffic_late(df, window_seconds)
        assert collections.Counter(tuple(r) for r in plain.collect()) == want


def test_archive_panes_repeat_what_came_before(spark, msgs, tmp_path):
    df, rows = msgs
    labelled, _ = models.replay([{**r, "counts": r["event"] is not None} for r in _stream_rows(rows, any_moves=True)], 1, 2)
    windows = collections.defaultdict(list)
    for r in labelled:
        if r["status"] != "dropped":
            windows[r["window_start"]].append((r["arrival"], r["message_id"], r["payload"]))
    want, second = collections.Counter(), dt.timedelta(seconds=1)
    for start, found in windows.items():
        fires = []
        for arrival in sorted(a for a, *_ in found):
            if not fires or arrival >= fires[-1]:
                fires.append(arrival + second)
        want.update((start, i, fire, m, p) for i, fire in enumerate(fires) for a, m, p in found if a < fire)
    panes = messages.archive_pane_files(df).cache()
    got = collections.Counter(tuple(r) for r in panes.collect())
    assert got == want
    last = {start: max(i for s, i, *_ in got if s == start) for start in list(windows)[:200]}
    final = collections.Counter(tuple(r) for r in messages.windowed_event_archive(df).collect() if r.window_start in last)
    assert final == collections.Counter({(s, m, p): n for (s, i, _, m, p), n in got.items() if last.get(s) == i})
    some = panes.where("message_id % 50 = 0")
    messages.write_pane_files(some, str(tmp_path / "panes"))
    lines = spark.read.text(str(tmp_path / "panes")).groupBy("window_start_ms", "pane_index").count()
    breaks = F.sum(F.size(F.split("payload", "\r\n|\r|\n")))
    sizes = some.groupBy(F.unix_millis("window_start"), "pane_index").agg(breaks)
    assert {tuple(r) for r in lines.collect()} == {tuple(r) for r in sizes.collect()}
