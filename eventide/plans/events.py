"""An event table that holds each broker message once, stored by event day.

Of the deliveries of a message, the first to arrive stays.  The table can be loaded
from any part of the stream, in any order and again, and always ends up the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.json_records import MALFORMED, decode_json_records
from eventide.functions.times import utc_date
from eventide.plans.messages import LOG_COLUMNS, decode_log_messages, log_messages
from eventide.schemas import LOG_FIELDS
from eventide.session import cut_lineage

EVENT_COLUMNS = ["message_id", "event_day", "publish_time", "event_time", "origin", *LOG_COLUMNS]


def first_deliveries(messages: DataFrame) -> DataFrame:
    """The accepted delivery of each message that arrived first.

    Equal times are decided by the smaller payload, then attribute time, then origin.
    Only the accepted deliveries' raw columns move; they are combined on every task.
    """
    keep = ["message_id", "publish_time", "payload", "attributes"]
    accepted = decode_json_records(messages, "payload", LOG_FIELDS, keep=keep, columns=[]).where(~F.col(MALFORMED))
    order = F.struct("publish_time", "payload", "attributes.timestamp", "attributes.origin")
    first = accepted.groupBy("message_id").agg(F.min(order).alias("first"))
    return first.select(
        "message_id", "first.publish_time", "first.payload", F.struct("first.timestamp", "first.origin").alias("attributes")
    )


def unique_events(messages: DataFrame) -> DataFrame:
    """One decoded row per accepted message, with its ``event_day`` (UTC; null without an event time)."""
    events = decode_log_messages(first_deliveries(messages))
    return events.withColumn("event_day", utc_date(F.col("event_time"))).select(*EVENT_COLUMNS)


def load_unique_events(spark: SparkSession, messages: DataFrame, table: str) -> None:
    """Add messages to ``table``, which is created if absent, so that it holds each of them once.

    Late messages go to their own day.  Loading the same messages again changes nothing.
    If an earlier delivery of a stored message turns up, it takes the stored one's place;
    only then are stored days rewritten.  A load that failed midway is repeated as a whole.
    """
    first = first_deliveries(messages)
    decoded = decode_log_messages(first).drop("publish_time", "origin")
    delivery = F.struct("publish_time", "payload", "attributes.timestamp", "attributes.origin").alias("delivery")
    new = first.select("message_id", "publish_time", "attributes.origin", delivery).join(decoded, "message_id")
    new = new.withColumn("event_day", utc_date(F.col("event_time")))
    columns = [c for c in EVENT_COLUMNS if c != "event_day"] + ["delivery", "event_day"]
    new = cut_lineage(new.select(*columns))
    if not spark.catalog.tableExists(table):
        new.write.partitionBy("event_day").saveAsTable(table)
        return
    stored = spark.table(table).select("message_id", F.col("event_day").alias("stored_day"), F.col("delivery").alias("stored"))
    known = cut_lineage(new.select("message_id", "delivery").join(stored, "message_id"))
    replaced = known.where(F.col("delivery") < F.col("stored"))
    added = cut_lineage(new.join(known.where(F.col("delivery") >= F.col("stored")), "message_id", "left_anti"))
    # One row for each calendar day that lost a message.
    for (day,) in replaced.select("stored_day").distinct().collect():
        rows = spark.table(table).where(F.col("event_day").eqNullSafe(F.lit(day)))
        # Written first: Spark doesn't overwrite a table that it is reading.
        rest = rows.join(replaced.select("message_id"), "message_id", "left_anti").select(*columns[:-1]).checkpoint()
        value = "NULL" if day is None else f"DATE'{day}'"
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (event_day = {value}) SELECT * FROM {{rest}}", rest=rest)
    added.select(*columns).write.insertInto(table)


def unique_events_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return unique_events(log_messages(spark, folder))
