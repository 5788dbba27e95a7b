"""Sessions, page flows, peak rates and retention against plain walks over each user's lines."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest

from eventide.plans import visits
from eventide.plans.logs import log_lines, log_records
from eventide.schemas import LOG_FIELDS
from tests import models

GAP = dt.timedelta(minutes=30)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def lines(request, spark, data_dir):
    """Accepted lines by user as ``(time, line_id, record)``, and the same as a DataFrame."""
    df = log_lines(spark, os.path.join(data_dir, request.param))
    users = collections.defaultdict(list)
    for r in df.collect():
        record = models.decode(r.line, LOG_FIELDS)
        time = record and models.parse_iso(record["timestamp"])
        if time and record["user_id"] is not None:
            users[record["user_id"]].append((time, r.line_id, record))
    return log_records(df), {user: sorted(found, key=lambda x: x[:2]) for user, found in users.items()}


def sessions(users, gap=GAP):
    for user, rows in users.items():
        cuts = [i for i in range(len(rows)) if i == 0 or rows[i][0] - rows[i - 1][0] >= gap]
        for start, end in zip(cuts, [*cuts[1:], len(rows)]):
            part = rows[start:end]
            sizes = [r["num_bytes"] for *_, r in part if r["num_bytes"] is not None]
            first, last = part[0], part[-1]
            total = sum(sizes) if sizes else None
            yield user, first[0], last[0], len(part), total, first[2]["http_request"], last[2]["http_request"]


def test_sessions_match_a_walk(lines):
    df, users = lines
    got = [tuple(r) for r in visits.user_sessions(df).collect()]
    assert collections.Counter(got) == collections.Counter(sessions(users))
    assert sum(r[3] for r in got) == sum(map(len, users.values()))


def test_gap_edges(spark):
    # Made-up lines of one user: pauses just below, at and above the gap, some across block edges.
    seconds = [0, 1799, 3598, 5398, 7197.999, 8997.999, 9000, 86399, 86401]
    rows = [
        (i, "u", "2024-03-01T00:00:00.000Z" if not s else (dt.datetime(2024, 3, 1) + dt.timedelta(seconds=s)).isoformat() + "Z", str(i), None)
        for i, s in enumerate(seconds)
    ]
    df = spark.createDataFrame(rows, "line_id long, user_id string, timestamp string, http_request string, num_bytes long")
    got = {(r.entry_request, r.exit_request, r.pageviews, r.total_bytes) for r in visits.user_sessions(df).collect()}
    assert got == {("0", "2", 3, None), ("3", "4", 2, None), ("5", "6", 2, None), ("7", "8", 2, None)}


def test_retention_matches_sets_of_users(lines):
    df, users = lines
    cohorts = collections.defaultdict(lambda: collections.defaultdict(set))
    for user, rows in users.items():
        days = sorted({time.date() for time, *_ in rows})
        for day in days:
            cohorts[days[0]][(day - days[0]).days].add(user)
    want = {(first, later, len(by_day[0]), len(found)) for first, by_day in cohorts.items() for later, found in by_day.items()}
    got = [tuple(r) for r in visits.user_retention(df).collect()]
    assert set(got) == want and len(got) == len(want)


def page_of(request):
    parts = (request or "").split(" ")
    return parts[1].split("?")[0] or None if len(parts) > 1 else None


def test_page_flows_match_a_walk(lines):
    df, users = lines
    moves, movers = collections.Counter(), collections.defaultdict(set)
    for user, rows in users.items():
        cuts = [i for i in range(len(rows)) if i == 0 or rows[i][0] - rows[i - 1][0] >= GAP]
        for start, end in zip(cuts, [*cuts[1:], len(rows)]):
            pages = [p for *_, r in rows[start:end] if (p := page_of(r["http_request"]))]
            for move in zip([None, *pages], [*pages, None]) if pages else ():
                moves[move] += 1
                movers[move].add(user)
    got = [tuple(r) for r in visits.page_flows(df).collect()]
    assert len(got) == len(moves)
    assert {(a, b): (n, users) for a, b, n, users in got} == {m: (n, len(movers[m])) for m, n in moves.items()}


def test_page_flows_across_blocks(spark):
    # Made-up lines of one user, by minute: the visit lasts over a block that has no page.
    requests = {0: "GET /a HTTP/1.1", 1: "GET /b?x=1?y HTTP/1.1", 29: "GET", 58: "GET  /c", 87: "GET /b", 117: "POST /b", 118: "GET ?q"}
    start = dt.datetime(2024, 3, 1)
    rows = [(i, "u", (start + dt.timedelta(minutes=m)).isoformat() + "Z", r) for i, (m, r) in enumerate(requests.items())]
    df = spark.createDataFrame(rows, "line_id long, user_id string, timestamp string, http_request string")
    got = {tuple(r) for r in visits.page_flows(df).collect()}
    assert got == {(None, "/a", 1, 1), ("/a", "/b", 1, 1), ("/b", "/b", 1, 1), ("/b", None, 2, 1), (None, "/b", 1, 1)}


@pytest.mark.parametrize("seconds", [60, 7200])
def test_peak_rates_match_a_walk(lines, seconds):
    df, users = lines
    want, period = {}, dt.timedelta(seconds=seconds)
    for user, rows in users.items():
        times, end, best = [t for t, *_ in rows], 0, (0, None)
        for i, t in enumerate(times):
            while end < len(times) and times[end] < t + period:
                end += 1
            if end - i > best[0]:
                best = (end - i, t)
        want[user] = best
    got = visits.user_peak_rates(df, seconds).collect()
    assert {r.user_id: (r.peak_pageviews, r.peak_start) for r in got} == want and len(got) == len(want)


def test_peak_rate_edges(spark):
    # Made-up lines around the end of an hour, where blocks of time meet.
    seconds = [0, 3590, 3599.999, 3600, 3649.999, 3650, 7300]
    rows = [("u", (dt.datetime(2024, 3, 1) + dt.timedelta(seconds=s)).isoformat(timespec="milliseconds") + "Z") for s in seconds]
    df = spark.createDataFrame(rows, "user_id string, timestamp string")
    (got,) = visits.user_peak_rates(df).collect()
    assert tuple(got) == ("u", 4, dt.datetime(2024, 3, 1, 0, 59, 50))
