"""Weather decoding and statistics: the asserted cases and the dirty-line rules."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from eventide.plans import weather


def _lines(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id long, line string")


def test_decode_one_line(spark):
    rows = weather.weather_records(_lines(spark, ["x,31.4,-39.2,2/2/21,4.0,7.5,0.1"])).collect()
    assert [tuple(r)[1:] for r in rows] == [("x", 31.4, -39.2, "2/2/21", 4.0, 7.5, 0.1)]


def test_convert_units(spark):
    r = weather.to_fahrenheit(weather.weather_records(_lines(spark, ["x,31.4,-39.2,2/2/21,4.0,7.5,0.1"]))).first()
    assert r.low_temp == pytest.approx(39.2) and r.high_temp == pytest.approx(45.5)
    assert (r.loc_id, r.lat, r.lng, r.date, r.precip) == ("x", 31.4, -39.2, "2/2/21", 0.1)


def test_statistics_without_conversion(spark):
    lines = _lines(
        spark,
        ["x,31.4,-39.2,2/2/21,39.2,45.5,0.1", "x,31.4,-39.2,2/2/21,34.2,39.5,0.3", "y,33.4,-49.2,2/2/21,72.5,82.5,0.5"],
    )
    got = {r.loc_id: json.loads(r.json) for r in weather.weather_location_statistics(lines).collect()}
    assert got["x"][0] == "x" and got["x"][1:] == pytest.approx([34.2, 45.5, 0.4])
    assert got["y"] == ["y", 72.5, 82.5, 0.5]


def test_statistics_end_to_end(spark):
    lines = _lines(
        spark,
        ["x,31.4,-39.2,2/2/21,4.0,7.5,0.1", "x,31.4,-39.2,2/2/21,3.5,6.0,0.3", "y,33.4,-49.2,2/2/21,12.5,17.5,0.5"],
    )
    got = {r.loc_id: json.loads(r.json) for r in weather.weather_statistics(lines).collect()}
    assert got["x"][0] == "x" and got["x"][1:] == pytest.approx([38.3, 45.5, 0.4])
    assert got["y"][1:] == pytest.approx([54.5, 63.5, 0.5])


# Made-up dirty lines, one per rule.
DIRTY = [
    ("", "blank"),
    ("   \r", "blank"),
    ("loc_id,lat,lng,date,low_temp,high_temp,precip", "number"),
    ("WX1,1.0,2.0,3/1/24,NA,5.0,0.0", "number"),
    ("WX1,1.0,2.0,3/1/24,4.0,5.0", "field_count"),
    ("WX1,1.0,2.0,3/1/24,4.0,5.0,0.0,extra", "field_count"),
    ('"WX2", 1.5, 2.5, 3/1/24, 4.0, 5.0, 0.5\r', None),
    ("Stätion-Öst-3,1.0,2.0,2024-03-01,-4.5,5.0,.5", None),
]


def test_dirty_lines(spark):
    lines = _lines(spark, [t for t, _ in DIRTY])
    bad = {r.line_id: r for r in weather.weather_bad_lines(lines).collect()}
    good = {r.line_id: r for r in weather.weather_records(lines).collect()}
    for i, (text, reason) in enumerate(DIRTY):
        if reason is None:
            assert i in good and i not in bad, text
        else:
            assert bad[i].reason == reason and bad[i].raw == text and i not in good, text
    assert good[6].loc_id == "WX2" and good[6].precip == 0.5 and good[6].date == "3/1/24"
    assert good[7].low_temp == -4.5 and good[7].precip == 0.5


def _brute_decode(line):
    """Brute-force model of the CSV rule."""
    if line.strip(" \t\n\x0b\f\r") == "":
        return None, "blank"
    body = line[:-1] if line.endswith("\r") else line
    parts = body.split(",")
    if len(parts) != 7:
        return None, "field_count"
    vals = []
    for p in parts:
        p = p.strip(" \t\n\x0b\f\r")
        if len(p) >= 2 and p[0] == '"' and p[-1] == '"':
            p = p[1:-1]
        vals.append(p)
    import re

    out = [vals[0]]
    for i in (1, 2, 4, 5, 6):
        if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", vals[i]):
            return None, "number"
    return (vals[0], float(vals[1]), float(vals[2]), vals[3], float(vals[4]), float(vals[5]), float(vals[6])), None


def test_tables_match_brute_force(spark, data_dir):
    for sf in ("odd", "sf0.01"):
        lines = weather.weather_lines(spark, os.path.join(data_dir, sf))
        rows = lines.collect()
        want_good, want_bad, stats = {}, {}, {}
        for r in rows:
            rec, reason = _brute_decode(r.line)
            if rec is None:
                want_bad[r.line_id] = reason
            else:
                want_good[r.line_id] = rec
                lo, hi = rec[4] * 1.8 + 32, rec[5] * 1.8 + 32
                s = stats.setdefault(rec[0], [lo, hi, 0.0])
                s[0], s[1], s[2] = min(s[0], lo), max(s[1], hi), s[2] + rec[6]
        got_good = {r.line_id: tuple(r)[1:] for r in weather.weather_records(lines).collect()}
        got_bad = {r.line_id: r.reason for r in weather.weather_bad_lines(lines).collect()}
        assert got_good == want_good
        assert got_bad == want_bad
        got_stats = {r.loc_id: r for r in weather.weather_statistics(lines).collect()}
        assert set(got_stats) == set(stats)
        for k, (lo, hi, p) in stats.items():
            g = got_stats[k]
            assert (g.low_f, g.high_f, g.precip) == pytest.approx((lo, hi, p))
            arr = json.loads(g.json)
            assert arr[0] == k and arr[1:] == pytest.approx([lo, hi, p])


def test_export_lines_round_trip(spark, data_dir, scratch):
    lines = weather.weather_lines(spark, os.path.join(data_dir, "sf0.01"))
    path = os.path.join(scratch, "weather_export")
    weather.run_weather_statistics_export(lines, path, shards=3)
    back = sorted(r.value for r in spark.read.text(path).collect())
    assert back == sorted(r.line for r in weather.weather_statistics_lines(lines).collect())
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) <= 3
    assert weather.weather_statistics_lines(lines).where(F.col("line").isNull()).count() == 0


def test_json_array_escapes_and_keeps_non_ascii(spark):
    from eventide.functions.formats import format_json_array

    # Made-up station name with a quote, a backslash and non-ASCII letters.
    df = spark.createDataFrame([('Stätion "Öst" \\\\ 3', 1.5, None)], "s string, x double, y double")
    text = df.select(format_json_array((F.col("s"), "string"), (F.col("x"), "number"), (F.col("y"), "number"))).first()[0]
    assert json.loads(text) == ['Stätion "Öst" \\\\ 3', 1.5, None]
    assert "ä" in text and "Ö" in text
