"""Record operators: projection, fields, flattening, routing, composition and Python functions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from eventide.operators import aggregates, records
from eventide.sources.generated import values_source


def test_record_helpers(spark):
    df = values_source(spark, [(1, "a b", 3), (2, "", 4), (3, None, 5)], "id long, text string, n long")
    nested = aggregates.group_aggregate(df, ["id"], [F.sum("n").alias("total")], nested=True)
    assert sorted(tuple(r) for r in records.select_nested_fields(nested, "key.id", "value.total").collect()) == [
        (1, 3),
        (2, 4),
        (3, 5),
    ]
    assert records.add_field(df, "extra", "timestamp").schema["extra"].dataType.typeName() == "timestamp"
    flat = records.flatten_list(df.withColumn("parts", F.split("text", " ")), "parts", "part", "pos")
    assert sorted((r.id, r.pos, r.part) for r in flat.collect()) == [(1, 0, "a"), (1, 1, "b"), (2, 0, "")]
    routes = records.route_by_tag(df, F.when(F.col("n") >= 4, "big").otherwise("small"), ["big", "small"])
    assert routes["big"].count() == 2 and routes["small"].count() == 1
    chain = records.compose(lambda d: d.where("n > 3"), lambda d: d.select("id"))
    assert sorted(r.id for r in df.transform(chain).collect()) == [2, 3]
    assert records.select_fields(df, "id", "n").columns == ["id", "n"]


def test_python_functions(spark):
    df = values_source(spark, [(1, 2.0), (2, 3.5)], "id long, x double")

    def double(x: pd.Series) -> pd.Series:
        return x * 2

    got = records.map_rows(df, double, "double", ["x"], "y")
    assert sorted((r.id, r.y) for r in got.collect()) == [(1, 4.0), (2, 7.0)]

    def explode(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"id": pdf["id"].repeat(2).values, "k": [0, 1] * len(pdf)})

    out = records.process_rows(df, explode, "id long, k long")
    assert sorted(tuple(r) for r in out.collect()) == [(1, 0), (1, 1), (2, 0), (2, 1)]
    counts = aggregates.count_per_element(values_source(spark, [("a",), ("a",), (None,)], "w string"), "w")
    assert {r.w: r["count"] for r in counts.collect()} == {"a": 2, None: 1}


def test_filter_clock_and_generated_text(spark, scratch):
    import datetime as dt
    import os

    from eventide.functions.times import add_processing_time
    from eventide.plans.words import generate_text_dataset

    df = values_source(spark, [("pickup",), ("enroute",), ("Pickup",)], "ride_status string")
    assert [r.ride_status for r in records.filter_rows(df, F.col("ride_status") == "pickup").collect()] == ["pickup"]
    fixed = dt.datetime(2024, 1, 1, 12, 0)
    assert {r.processing_timestamp for r in add_processing_time(df, clock=fixed).collect()} == {fixed}
    assert add_processing_time(df).where("processing_timestamp IS NULL").count() == 0
    path = os.path.join(scratch, "generated")
    generate_text_dataset(spark, path, size=100, shards=1, seed=5)
    lines = [r.value for r in spark.read.text(path).collect()]
    assert len(lines) == 100 and all(len(v) == 5 for v in lines)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 1


def test_command_line(spark, data_dir, scratch, capsys):
    import os

    from eventide.__main__ import jobs, main

    assert {"user_traffic", "stream_traffic_late", "word_count", "weather_statistics"} <= set(jobs())
    assert main(["list"]) == 0 and "taxi_pickup_counts" in capsys.readouterr().out
    out = os.path.join(scratch, "cli")
    assert main(["run", "word_count_export", "--tables", os.path.join(data_dir, "sf0.001"), "--out", out, "--format", "text"]) == 0
    assert spark.read.text(out).count() > 0


def test_messages_from_kafka(spark):
    import datetime as dt

    from eventide.plans import messages
    from eventide.sources.messages import messages_from_kafka

    schema = (
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
        "timestampType int, headers array<struct<key:string,value:binary>>"
    )
    t = dt.datetime(2024, 3, 1, 12, 0, 1)
    # Made-up broker records: one with attribute headers, one without.
    rows = [
        (None, b'{"user_id":"u1","num_bytes":5}', "logs", 2, 7, t, 0,
         [("timestamp", b"1709294400000"), ("origin", b"edge-a"), ("message_id", b"42")]),
        (None, b'{"user_id":', "logs", 0, 9, t, 0, []),
    ]
    msgs = messages_from_kafka(spark.createDataFrame(rows, schema))
    got = sorted(msgs.collect(), key=lambda r: r.message_id)
    assert [r.message_id for r in got] == [9, 42]
    assert got[1].attributes.timestamp == "1709294400000" and got[1].attributes.origin == "edge-a"
    assert got[0].attributes.timestamp is None and got[0].publish_time == t
    decoded = messages.decode_log_messages(msgs).collect()
    assert [(r.message_id, r.user_id, r.event_time) for r in decoded] == [(42, "u1", dt.datetime(2024, 3, 1, 12, 0))]
