"""Fleet load and silence alerts against plain walks over each ride's points."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os

import pytest

from eventide.plans import rides
from eventide.schemas import RIDE_MESSAGE_SCHEMA

MINUTE = dt.timedelta(minutes=1)
START = dt.datetime(2024, 3, 1, 23, 50)


def by_ride(messages):
    found = collections.defaultdict(list)
    for r in rides.ride_records(messages).collect():
        if r.ride_id is not None:
            found[r.ride_id].append(r)
    return found


def made_up(spark, points):
    """Messages of made-up points: ride, minutes to publishing, minutes to the event, and other fields."""
    rows = [
        (i, START + MINUTE * published, START + MINUTE * event, json.dumps({"ride_id": ride, **fields}))
        for i, (ride, published, event, fields) in enumerate(points)
    ]
    columns = ["message_id", "publish_time", "event_time", "payload"]
    return spark.createDataFrame([dict(zip(columns, r)) for r in rows], RIDE_MESSAGE_SCHEMA)


def fleet_load(found):
    spans = []
    for rows in found.values():
        times = [r.event_time for r in rows]
        spans.append((min(times), max(times), max((r.passenger_count for r in rows if r.passenger_count is not None), default=None)))
    minutes = collections.defaultdict(list)
    for span in spans:
        at = span[0].replace(second=0, microsecond=0)
        while at <= span[1]:
            minutes[at].append(span)
            at += MINUTE
    for at, inside in minutes.items():
        moments = [at, *(s for s, *_ in inside if s >= at)]
        peak = max(sum(s <= m <= e for s, e, _ in inside) for m in moments)
        known = [p for *_, p in inside if p is not None]
        yield at, len(inside), peak, sum(known) if known else None, sum(s >= at for s, *_ in inside), sum(e < at + MINUTE for _, e, _ in inside)


def check_load(messages):
    got = [tuple(r) for r in rides.taxi_fleet_load(messages).collect()]
    assert sorted(got, key=str) == sorted(fleet_load(by_ride(messages)), key=str)
    return got


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_fleet_load(spark, data_dir, name):
    messages = rides.ride_messages(spark, os.path.join(data_dir, name))
    got = check_load(messages)
    assert sum(r[4] for r in got) == sum(r[5] for r in got) == len(by_ride(messages))


def test_fleet_load_over_days_and_meeting_rides(spark):
    one, none = {"passenger_count": 2}, {}
    points = [("a", 0, 0, one), ("a", 0, 3000, none), ("b", 0, 3, none), ("b", 0, 3.5, none), ("c", 0, 3.5, one)]
    points += [("d", 0, 9000, none), ("d", 0, 9002.25, none), ("e", 0, 9002.5, none), ("f", 0, 9002.75, none)]
    got = {r[0]: r[1:] for r in check_load(made_up(spark, points))}
    assert got[START + 3 * MINUTE] == (3, 3, 4, 2, 2)
    assert got[START + 2000 * MINUTE] == (1, 1, 2, 0, 0)
    assert got[START + 9002 * MINUTE] == (3, 1, None, 2, 3)
    assert len(got) == 3001 + 3


def silence_alerts(found, silence):
    for ride, rows in found.items():
        rows.sort(key=lambda r: r.publish_time)
        for i, r in enumerate(rows):
            after = rows[i + 1].publish_time if i + 1 < len(rows) else dt.datetime.max
            so_far = rows[: i + 1]
            if after - r.publish_time < silence or any(x.ride_status == "dropoff" for x in so_far):
                continue
            placed = [x for x in so_far if x.latitude is not None and x.longitude is not None]
            latest = max((x.event_time for x in placed), default=None)
            place = min(((x.latitude, x.longitude) for x in placed if x.event_time == latest), default=(None, None))
            yield ride, r.publish_time, r.publish_time + silence, i + 1, *place


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
@pytest.mark.parametrize("minutes", [10, 600])
def test_silence_alerts(spark, data_dir, name, minutes):
    messages = rides.ride_messages(spark, os.path.join(data_dir, name))
    got = [tuple(r) for r in rides.ride_silence_alerts(messages, minutes).collect()]
    want = list(silence_alerts(by_ride(messages), dt.timedelta(minutes=minutes)))
    assert want and sorted(got, key=str) == sorted(want, key=str)


def test_silence_edges(spark):
    here, there = {"latitude": 1.5, "longitude": 2.5}, {"latitude": 0.5, "longitude": 9.0}
    points = [("a", 0, 5, here), ("a", 9.99, 5, there), ("a", 19.99, 4, here), ("a", 25, 6, {"ride_status": "dropoff"})]
    points += [("b", 0, 0, {"latitude": 1.0}), ("b", 9, 1, {}), ("b", 18, 2, {})]
    got = {(r.ride_id, r.last_heard): tuple(r)[3:] for r in rides.ride_silence_alerts(made_up(spark, points)).collect()}
    assert got == {("a", START + 9.99 * MINUTE): (2, 0.5, 9.0), ("b", START + 18 * MINUTE): (3, None, None)}
