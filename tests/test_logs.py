"""Log jobs against a brute-force model of the decoding rule, on the odd and sf0.01 tables."""

from __future__ import annotations

import collections
import math
import os

import pytest

from eventide.plans import logs, sql_traffic
from eventide.schemas import LOG_FIELDS
from tests import models


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    lines = logs.log_lines(spark, folder)
    raw = lines.collect()
    decoded = {r.line_id: models.decode(r.line, LOG_FIELDS) for r in raw}
    return folder, lines, raw, decoded


def _accepted(case):
    _, _, raw, decoded = case
    return [dict(line_id=r.line_id, **decoded[r.line_id]) for r in raw if decoded[r.line_id] is not None]


def _timed(rows):
    out = []
    for r in rows:
        t = models.parse_iso(r["timestamp"])
        if t is not None:
            out.append({**r, "event_time": t, "minute": models.floor_to(t, 60)})
    return out


def _stats(rows):
    b = [r["num_bytes"] for r in rows if r["num_bytes"] is not None]
    return (len(rows), sum(b) if b else None, max(b) if b else None, min(b) if b else None)


def _group(rows, key):
    g = collections.defaultdict(list)
    for r in rows:
        g[key(r)].append(r)
    return g


def test_log_etl(spark, case):
    folder, lines, raw, decoded = case
    got = {r.line_id: r.asDict() for r in logs.log_records(lines).collect()}
    want = {r["line_id"]: r for r in _accepted(case)}
    assert got == want
    split = logs.split_log_lines(lines).collect()
    assert len(split) == len(raw)
    by_id = {r.line_id: r for r in raw}
    for r in split:
        assert r.raw == by_id[r.line_id].line
        assert r.is_malformed == (decoded[r.line_id] is None)
        if not r.is_malformed:
            assert r.num_bytes == decoded[r.line_id]["num_bytes"]
        else:
            assert (r.user_id, r.timestamp, r.http_response, r.num_bytes) == (None, None, None, None)


def test_user_traffic(spark, case):
    folder, lines, _, _ = case
    acc = logs.log_records(lines)
    want = {k: _stats(v) for k, v in _group(_accepted(case), lambda r: r["user_id"]).items()}
    got = {r.user_id: tuple(r)[1:] for r in logs.user_traffic(acc).collect()}
    assert got == want
    nested = {r.key.user_id: tuple(r.value) for r in logs.user_traffic_nested(acc).collect()}
    assert nested == want
    via_sql = {r.user_id: tuple(r)[1:] for r in sql_traffic.sql_user_traffic(spark, acc).collect()}
    assert via_sql == want


def test_minute_reports(spark, case):
    folder, lines, _, _ = case
    acc = logs.log_records(lines)
    timed = _timed(_accepted(case))
    by_min = _group(timed, lambda r: r["minute"])
    assert {r.minute: r.pageviews for r in logs.minute_traffic(acc).collect()} == {k: len(v) for k, v in by_min.items()}
    assert {r.minute: r.pageviews for r in sql_traffic.sql_minute_traffic(spark, acc).collect()} == {
        k: len(v) for k, v in by_min.items()
    }
    hourly = {r.window_start: r.pageviews for r in logs.window_traffic(acc, 3600).collect()}
    assert hourly == {k: len(v) for k, v in _group(timed, lambda r: models.floor_to(r["event_time"], 3600)).items()}
    lines_out = {r.line for r in logs.minute_traffic_lines(acc).collect()}
    assert lines_out == {f"{k.strftime('%Y-%m-%dT%H:%M:%S')}.000Z,{len(v)}" for k, v in by_min.items()}
    status = {(r.minute, r.http_response): (r.pageviews, r.total_bytes) for r in logs.status_minute_traffic(acc).collect()}
    want = {k: _stats(v)[:2] for k, v in _group(timed, lambda r: (r["minute"], r["http_response"])).items()}
    assert status == want
    um = {(r.user_id, r.minute): tuple(r)[2:] for r in logs.user_minute_traffic(acc).collect()}
    assert um == {k: _stats(v) for k, v in _group(timed, lambda r: (r["user_id"], r["minute"])).items()}
    daily = {(r.user_id, r.day): tuple(r)[2:] for r in logs.daily_user_traffic(acc).collect()}
    assert daily == {k: _stats(v) for k, v in _group(timed, lambda r: (r["user_id"], r["event_time"].date())).items()}
    errs = {r.minute: (r.pageviews, r.errors, r.error_share) for r in logs.error_traffic_per_minute(acc).collect()}
    for k, v in by_min.items():
        e = sum(1 for r in v if r["http_response"] is not None and 500 <= r["http_response"] <= 599)
        assert errs[k] == (len(v), e, e / len(v))
    users = {r.minute: (r.pageviews, r.users) for r in logs.distinct_users_per_minute(acc).collect()}
    assert users == {k: (len(v), len({r["user_id"] for r in v if r["user_id"] is not None})) for k, v in by_min.items()}


def test_key_reports(spark, case):
    folder, lines, _, _ = case
    acc = logs.log_records(lines)
    rows = _accepted(case)

    def users(v):
        return len({r["user_id"] for r in v if r["user_id"] is not None})

    req = {r.http_request: tuple(r)[1:] for r in logs.request_traffic(acc).collect()}
    want = {}
    for k, v in _group(rows, lambda r: r["http_request"]).items():
        n, tot, mx, mn = _stats(v)
        want[k] = (n, users(v), tot, mx, mn)
    assert req == want
    agent = {r.user_agent: tuple(r)[1:] for r in logs.agent_traffic(acc).collect()}
    assert agent == {k: (len(v), users(v), _stats(v)[1]) for k, v in _group(rows, lambda r: r["user_agent"]).items()}
    ip = {r.ip: tuple(r)[1:] for r in logs.ip_traffic(acc).collect()}
    assert ip == {k: (len(v), users(v), _stats(v)[1]) for k, v in _group(rows, lambda r: r["ip"]).items()}
    ips = {r.user_id: (r.pageviews, r.ips) for r in logs.distinct_ips_per_user(acc).collect()}
    known = _group([r for r in rows if r["user_id"] is not None], lambda r: r["user_id"])
    assert ips == {k: (len(v), len({r["ip"] for r in v if r["ip"] is not None})) for k, v in known.items()}


def test_audits(spark, case):
    folder, lines, raw, decoded = case
    val = {r.file_name: tuple(r)[1:] for r in logs.log_file_validation(lines).collect()}
    want = {}
    for r in raw:
        blank = r.line.strip(" \t\n\r\x0b\f") == ""
        d = decoded[r.line_id]
        no_time = d is not None and models.parse_iso(d["timestamp"]) is None
        w = want.setdefault(r.file_name, [0, 0, 0, 0, 0])
        w[0] += 1
        w[1] += d is not None
        w[2] += d is None and not blank
        w[3] += blank
        w[4] += no_time
    assert val == {k: tuple(v) for k, v in want.items()}
    rep = {r.line: (r.occurrences, r.first_line_id) for r in logs.repeated_log_lines(lines).collect()}
    g = _group([{"line": r.line, "id": r.line_id} for r in raw], lambda r: r["line"])
    assert rep == {k: (len(v), min(x["id"] for x in v)) for k, v in g.items() if len(v) >= 2}


def test_quantiles_and_heavy_users(spark, case):
    folder, lines, _, _ = case
    acc = logs.log_records(lines)
    timed = [r for r in _timed(_accepted(case)) if r["num_bytes"] is not None]
    by_min = _group(timed, lambda r: r["minute"])
    got = {r.minute: r for r in logs.bytes_quantiles_per_minute(acc).collect()}
    assert set(got) == set(by_min)
    for k, v in by_min.items():
        vals = sorted(r["num_bytes"] for r in v)
        n = len(vals)
        assert got[k].n == n
        for q, p in ((0.5, got[k].p50), (0.95, got[k].p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == p]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n
    rows = _accepted(case)
    total = len(rows)
    counts = collections.Counter(r["user_id"] for r in rows if r["user_id"] is not None)
    heavy = {r.user_id: r.pageviews for r in logs.heavy_users(acc, 0.01).collect()}
    assert heavy == {u: c for u, c in counts.items() if c >= 0.01 * total}


def test_sample_is_seeded_and_sized(spark, case):
    folder, lines, _, _ = case
    acc = logs.log_records(lines)
    a = sorted(r.line_id for r in logs.sample_log_lines(acc, 0.1, seed=7).collect())
    b = sorted(r.line_id for r in logs.sample_log_lines(acc.repartition(3), 0.1, seed=7).collect())
    assert a == b and len(set(a)) == len(a)
    n = acc.count()
    assert abs(len(a) - 0.1 * n) <= 4 * math.sqrt(n * 0.1)
    c = sorted(r.line_id for r in logs.sample_log_lines(acc, 0.1, seed=8).collect())
    assert c != a


def test_sampling_before_decoding_keeps_the_same_lines(spark, case):
    folder, lines, _, _ = case
    after = sorted(r.line_id for r in logs.sample_log_lines(logs.log_records(lines), 0.2, seed=11).collect())
    before = sorted(r.line_id for r in logs.sample_lines_then_decode(lines, 0.2, seed=11).collect())
    assert after == before


def test_sketch_estimates_stay_within_bounds(spark, case):
    folder, lines, _, _ = case
    acc = logs.log_records(lines)
    exact = {r.minute: r.users for r in logs.distinct_users_per_minute(acc).collect()}
    approx = {r.minute: r.users for r in logs.distinct_users_per_minute(acc, rsd=0.01).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - v) <= max(1, 0.05 * v) for k, v in exact.items())
    ips = {r.user_id: r.ips for r in logs.distinct_ips_per_user(acc).collect()}
    ips_approx = {r.user_id: r.ips for r in logs.distinct_ips_per_user(acc, rsd=0.01).collect()}
    assert all(abs(ips_approx[k] - v) <= max(1, 0.05 * v) for k, v in ips.items())
