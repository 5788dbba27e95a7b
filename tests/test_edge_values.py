"""Values at the edges of the decoders' rules, and the table writers."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from eventide.functions.formats import format_json_array
from eventide.functions.json_records import MALFORMED, decode_json_records
from eventide.functions.times import parse_attribute_time, parse_iso_timestamp
from eventide.functions.tokens import split_whitespace
from eventide.operators.panes import assign_batches, classify_lateness, with_watermarks
from eventide.plans import logs, rides, sql_traffic, weather


def column(spark, values, expr):
    rows = spark.createDataFrame(list(enumerate(values)), "i int, v string").select("i", expr(F.col("v")).alias("x")).collect()
    return [r.x for r in sorted(rows)]


@pytest.mark.parametrize(
    ("number", "value"),
    [
        ("9007199254740993.0", 9007199254740993),
        ("9223372036854775807.0", 2**63 - 1),
        ('"-9223372036854775808"', -(2**63)),
        ("9223372036854775808", None),
        ('"12d"', None),
        ('"0x10p0"', None),
        ("1.5", None),
        ("1e3", 1000),
    ],
)
def test_longs_are_exact(spark, number, value):
    df = spark.createDataFrame([('{"n":%s}' % number,)], "text string")
    row = decode_json_records(df, "text", [("n", "bigint")]).first()
    assert (row.n, row[MALFORMED]) == (value, value is None)


def test_attribute_times_out_of_range_are_null(spark):
    values = ["1709294400000", "9223372036854775", "9223372036854776", "999999999999999999", "-9223372036854776", "1709294400000\n"]
    got = column(spark, values, lambda v: parse_attribute_time(v).isNotNull())
    assert got == [True, True, False, False, False, False]
    assert column(spark, ["2024-03-01T12:00:00Z\n", "2024-03-01T12:00:00Z"], parse_iso_timestamp) == [None, dt.datetime(2024, 3, 1, 12)]


def test_unicode_line_ends_are_ordinary_characters(spark):
    assert column(spark, ["a \u2028", "a \x85", "a b \n"], split_whitespace) == [["a", "\u2028"], ["a", "\x85"], ["a", "b"]]
    names = ["x\u2028y", "x\x85y", 'q"\n', None, ""]
    got = column(spark, names, lambda v: format_json_array((v, "string"), (F.lit(1.5), "number")))
    assert [json.loads(x) for x in got] == [[n, 1.5] for n in names]


def test_watermark_join_does_not_shuffle_rows(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    try:
        rows = spark.range(5000).select("id", F.timestamp_seconds(F.col("id") * 60).alias("t"), F.repeat(F.lit("x"), 500).alias("payload"))
        marked = with_watermarks(assign_batches(rows, "t"), "batch", "t")
        plan = classify_lateness(marked, "t", "watermark", 60, 60)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning(batch" not in plan


def test_table_writers(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    lines = logs.log_lines(spark, folder)
    records = logs.log_records(lines)
    sql_traffic.run_sql_user_traffic(spark, lines, "edge_users", "edge_raw")
    assert spark.table("edge_raw").exceptAll(records).isEmpty() and spark.table("edge_raw").count() == records.count()
    users = logs.user_traffic(records)
    assert spark.table("edge_users").exceptAll(users).isEmpty() and spark.table("edge_users").count() == users.count()
    sql_traffic.run_sql_minute_traffic(spark, lines, "edge_minutes")
    minutes = sql_traffic.sql_minute_traffic(spark, records)
    assert spark.table("edge_minutes").exceptAll(minutes).isEmpty() and spark.table("edge_minutes").count() == minutes.count()

    readings = weather.weather_lines(spark, folder)
    weather.run_weather_quarantine(readings, "edge_weather")
    assert spark.table("edge_weather").exceptAll(weather.weather_bad_lines(readings)).isEmpty()
    assert spark.table("edge_weather").count() == weather.weather_bad_lines(readings).count() > 0

    bad = rides.ride_bad_messages(rides.ride_messages(spark, folder))
    rides.run_ride_bad_messages(rides.ride_messages(spark, folder), f"{scratch}/bad")
    written = [r.value for r in spark.read.text(f"{scratch}/bad").collect()]
    assert sorted(written) == sorted(r.value or "" for r in bad.collect())


def test_strict_report_writes_nothing_on_malformed_input(spark):
    lines = spark.createDataFrame([(1, "f", "{}"), (2, "f", "{")], "line_id long, file_name string, line string")
    with pytest.raises(logs.MalformedInputError):
        logs.run_log_report(lines, "edge_strict")
    assert not spark.catalog.tableExists("edge_strict")
