"""Alerts for rides that fall silent, in Structured Streaming.

The watermark follows ``publish_time``, so time passes for a silent ride as others
report.  It lags by the length of the silence, so Spark's late-row filter drops
no point that could still end one.

A ride's state is one small row: when it was last heard, its points so far, its last
position, and whether its dropoff or an alert came.  Points of a micro-batch
are first combined in blocks as long as the silence, which can't hold one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

ALERT_TYPE = "ride_id string, last_us long, rows_seen long, latitude double, longitude double"
STATE_TYPE = "last_us long, points long, settled boolean, dropoff boolean, before long, latitude double, longitude double"
NOWHERE = (None, None, None)


def _first_place(a: tuple, b: tuple) -> tuple:
    return min((p for p in (a, b) if p[0] is not None), default=NOWHERE)


def _combine(batches: Iterator[pd.DataFrame], silence_us: int) -> list[tuple]:
    """Points of one ride as blocks in order: first and last time, number, dropoff seen, latest place."""
    blocks: dict[int, tuple] = {}
    for rows in batches:
        for block, part in rows.groupby(rows["heard_us"] // silence_us):
            placed = part.dropna(subset=["before", "latitude", "longitude"])
            place = NOWHERE
            if len(placed):
                row = placed.sort_values(["before", "latitude", "longitude"]).iloc[0]
                place = (int(row["before"]), float(row["latitude"]), float(row["longitude"]))
            heard = part["heard_us"]
            found = (int(heard.min()), int(heard.max()), len(part), bool(part["dropoff"].any()), place)
            if block in blocks:
                a = blocks[block]
                found = (min(a[0], found[0]), max(a[1], found[1]), a[2] + found[2], a[3] or found[3], _first_place(a[4], place))
            blocks[block] = found
    return [blocks[b] for b in sorted(blocks)]


def _silence_handler(silence_us: int, forget_us: int):
    def handle(key, batches: Iterator[pd.DataFrame], state):
        ride = key[0]
        if ride is None:
            return
        last, points, settled, dropoff, place = None, 0, True, False, NOWHERE
        if state.exists:
            last, points, settled, dropoff, *place = state.get
            place = tuple(place)
        alerts = []
        if state.hasTimedOut:
            if settled:
                state.remove()
                return
            alerts.append((ride, last, points, *place[1:]))
            settled = True
        else:
            for first, end, n, dropped, where in _combine(batches, silence_us):
                if not settled and first - last >= silence_us:
                    alerts.append((ride, last, points, *place[1:]))
                last, points = max(end, last or end), points + n
                dropoff = dropoff or dropped
                settled, place = dropoff, _first_place(place, where)
        state.update((last, points, settled, dropoff, *place))
        # The watermark lags by the silence; it has to pass the time given here.
        due = -(-(last + (forget_us if settled else silence_us)) // 1000) - silence_us // 1000 - 1
        state.setTimeoutTimestamp(max(due, int(state.getCurrentWatermarkMs()) + 1))
        if alerts:
            yield pd.DataFrame(alerts, columns=["ride_id", "last_us", "rows_seen", "latitude", "longitude"])

    return handle


def silent_rides(points: DataFrame, silence_minutes: float, forget_days: float) -> DataFrame:
    """One row for each silence of a ride whose dropoff isn't known, once it has lasted ``silence_minutes``.

    ``points`` is a stream of ``publish_time``, ``event_time``, ``ride_id``, ``ride_status``,
    ``latitude`` and ``longitude``; rows without a ride only let time pass.  A ride
    that is settled (dropoff or alert) is forgotten when ``forget_days`` pass without a point.
    """
    silence_us = int(round(silence_minutes * 60_000)) * 1000
    forget_us = max(int(forget_days * 86_400_000_000), silence_us)
    rows = points.withWatermark("publish_time", f"{silence_us // 1000} milliseconds").select(
        "publish_time",
        "ride_id",
        F.unix_micros("publish_time").alias("heard_us"),
        (-F.unix_micros("event_time")).alias("before"),
        "latitude",
        "longitude",
        F.coalesce(F.col("ride_status") == "dropoff", F.lit(False)).alias("dropoff"),
    )
    alerts = rows.groupBy("ride_id").applyInPandasWithState(
        _silence_handler(silence_us, forget_us), ALERT_TYPE, STATE_TYPE, "append", GroupStateTimeout.EventTimeTimeout
    )
    return alerts.select(
        "ride_id",
        F.timestamp_micros("last_us").alias("last_heard"),
        F.timestamp_micros(F.col("last_us") + silence_us).alias("alerted_at"),
        "rows_seen",
        "latitude",
        "longitude",
    )
