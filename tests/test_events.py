"""The event table against a plain choice of each message's first delivery."""

from __future__ import annotations

import collections
import os

import pytest
from pyspark.sql import functions as F

from eventide.plans import events
from eventide.plans.messages import log_messages
from eventide.schemas import LOG_FIELDS
from tests import models


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def deliveries(request, spark, data_dir):
    df = log_messages(spark, os.path.join(data_dir, request.param))
    first = {}
    for r in df.collect():
        record = models.decode(r.payload, LOG_FIELDS)
        if record is None:
            continue
        time, origin = (r.attributes.timestamp, r.attributes.origin) if r.attributes else (None, None)
        order = (r.publish_time, r.payload, (time is not None, time or ""), (origin is not None, origin or ""))
        if r.message_id not in first or order < first[r.message_id][0]:
            event = models.parse_attr(time)
            row = (r.message_id, event and event.date(), r.publish_time, event, origin, *record.values())
            first[r.message_id] = (order, row)
    return df, collections.Counter(row for _, row in first.values())


def test_first_deliveries_stay(deliveries):
    df, want = deliveries
    got = events.unique_events(df)
    assert got.columns == events.EVENT_COLUMNS
    assert collections.Counter(tuple(r) for r in got.collect()) == want


def test_loads_in_any_order_end_alike(spark, deliveries, request):
    df, want = deliveries
    table = f"unique_{abs(hash(request.node.name))}"
    parts = df.withColumn("part", F.pmod(F.xxhash64("publish_time", "payload"), F.lit(3))).checkpoint()
    for part in (2, 0, 1, 0):  # in no order of arrival, and one of them twice
        events.load_unique_events(spark, parts.where(F.col("part") == part).drop("part"), table)
    stored = spark.table(table).select(*events.EVENT_COLUMNS)
    assert collections.Counter(tuple(r) for r in stored.collect()) == want


def test_an_earlier_delivery_moves_a_message_to_its_day(spark):
    # Made-up deliveries of two messages: the later ones are loaded first.
    schema = "message_id long, publish_time timestamp, payload string, attributes struct<timestamp:string,origin:string>"

    def load(rows):
        df = spark.createDataFrame([(i, None, "{}", (t, o)) for i, _, t, o in rows], schema)
        times = F.create_map(*[F.lit(x) for i, p, *_ in rows for x in (i, p)])
        events.load_unique_events(spark, df.withColumn("publish_time", times[F.col("message_id")].cast("timestamp")), "unique_moves")
        return {(r.message_id, str(r.event_day), r.origin) for r in spark.table("unique_moves").collect()}

    late = [(1, "2024-03-09 00:00:00", None, "late"), (2, "2024-03-09 00:00:00", "2024-03-08T00:00:00Z", "late")]
    early = [(1, "2024-03-02 00:00:00", "2024-03-01T00:00:00Z", "early"), (2, "2024-03-02 00:00:00", None, "early")]
    assert load(late) == {(1, "None", "late"), (2, "2024-03-08", "late")}
    for rows in (early, late, early):
        assert load(rows) == {(1, "2024-03-01", "early"), (2, "None", "early")}
