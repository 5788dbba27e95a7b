"""Trip flows and weekly rain against plain loops over the decoded rows."""

from __future__ import annotations

import collections
import datetime as dt
import os
from decimal import ROUND_FLOOR, Decimal

import pytest
from pyspark.sql import functions as F

from eventide.plans import rides, weather


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_trip_flows(spark, data_dir, name):
    messages = rides.ride_messages(spark, os.path.join(data_dir, name))
    by_ride = collections.defaultdict(list)
    for r in rides.ride_records(messages).collect():
        if None not in (r.ride_id, r.latitude, r.longitude) and abs(r.latitude) <= 90 and abs(r.longitude) <= 180:
            by_ride[r.ride_id].append(r)
    flows = collections.defaultdict(list)
    for rows in by_ride.values():
        pickups = [r for r in rows if r.ride_status == "pickup"]
        dropoffs = [r for r in rows if r.ride_status == "dropoff"]
        if not pickups or not dropoffs:
            continue
        start = min(pickups, key=lambda r: (r.event_time, r.latitude, r.longitude))
        last = max(r.event_time for r in dropoffs)
        end = min((r for r in dropoffs if r.event_time == last), key=lambda r: (r.latitude, r.longitude))
        if last < start.event_time:
            continue
        places = [start.latitude, start.longitude, end.latitude, end.longitude]
        area = tuple(int((Decimal(repr(x)) * 100).to_integral_value(ROUND_FLOOR)) for x in places)
        most = [max((v for v in values if v is not None), default=None) for values in zip(*[(r.passenger_count, r.meter_reading) for r in rows])]
        flows[area].append(((last - start.event_time).total_seconds(), *most))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in rides.taxi_trip_flows(messages).collect()}
    assert got.keys() == flows.keys() and flows
    for area, trips in flows.items():
        passengers = [p for _, p, _ in trips if p is not None]
        meters = [m for *_, m in trips if m is not None]
        want = [len(trips), sum(passengers) if passengers else None, sum(s for s, *_ in trips) / len(trips)]
        assert got[area][:3] == pytest.approx(want)
        assert got[area][3] == (pytest.approx(sum(meters) / len(meters)) if meters else None)


def test_hundredths_round_down_the_written_number(spark):
    values = [40.61, -73.9, -73.905, 0.29, 1.0, -0.001, 8.2]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [r[0] for r in df.select(rides.hundredths(F.col("v"))).collect()] == [4061, -7390, -7391, 29, 100, -1, 820]


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_rain_week(spark, data_dir, name):
    lines = weather.weather_lines(spark, os.path.join(data_dir, name))
    days = collections.defaultdict(Decimal)
    for r in weather.weather_records(lines).collect():
        for form in ("%m/%d/%y", "%Y-%m-%d"):
            try:
                day = dt.datetime.strptime(r.date, form).date()
            except ValueError:
                continue
            days[r.loc_id, day] += Decimal(repr(r.precip))
    want = {}
    for (loc, day), precip in days.items():
        week = [days[loc, d] for d in (day - dt.timedelta(days=i) for i in range(7)) if (loc, d) in days]
        want[loc, day] = (float(precip), float(sum(week)), len(week))
    got = weather.weather_rain_week(lines).collect()
    assert {(r.loc_id, r.day): tuple(r)[2:] for r in got} == want and len(got) == len(want)
    assert max(r.days_reported for r in got) > 1


def test_calendar_days(spark):
    texts = ["3/5/24", "03/05/24", "2024-03-05", "2/30/24", "2024-02-30", "3/5/2024", "13/1/24", "", None, "3/5/24 "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(weather.calendar_day(F.col("t"))).collect()]
    assert got == [dt.date(2024, 3, 5)] * 3 + [None] * 7
