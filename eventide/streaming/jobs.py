"""Structured Streaming jobs over broker messages, ride points and weather files.

Every job takes a streaming DataFrame (see :mod:`eventide.sources.messages`),
decodes it with the same column expressions as the batch jobs, and starts one
or more checkpointed queries.  Checkpoints make restarts exactly-once: file
and table sinks commit each micro-batch once, and ``foreachBatch`` sinks
either overwrite with the complete result or replace their own batch's
partition, so a replayed batch writes the same rows again, not twice.

Event-time rules: a micro-batch's watermark is the largest event time of
earlier batches.  The windowed aggregations run with
``spark.sql.streaming.statefulOperator.allowMultiple`` off, which makes
Spark's late-row filter use that same watermark (with it on, the filter lags
one batch behind and lets some too-late rows in).  Jobs that append one row
per firing use :func:`eventide.streaming.panes.fire_stream_panes`.

A finite replay ends with a far-future heartbeat message so that every
window closes; live streams close windows as time moves on.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.csv_records import decode_csv_records
from eventide.functions.formats import format_json_array
from eventide.functions.json_records import MALFORMED, decode_json_records, fail_on_malformed
from eventide.functions.times import (
    add_seconds,
    parse_attribute_time,
    parse_iso_timestamp,
    utc_instants,
    window_start,
)
from eventide.operators.aggregates import byte_statistics
from eventide.plans.weather import daily_statistics, to_fahrenheit
from eventide.schemas import LOG_FIELDS, RIDE_FIELDS, WEATHER_FIELDS
from eventide.sinks.tables import write_table_append_stream
from eventide.sinks.text import write_dead_letters_stream
from eventide.session import job_checkpoint
from eventide.streaming.archive import accumulated_panes
from eventide.streaming.panes import fire_stream_after_delay, fire_stream_panes, window_row_counts
from eventide.streaming.silences import silent_rides

LOG_COLUMNS = [n for n, _ in LOG_FIELDS]
RIDE_COLUMNS = [n for n, _ in RIDE_FIELDS]


def exact_watermarks(start: Callable) -> Callable:
    """Make the late-row filter of the queries that ``start`` starts use the current batch's watermark.

    Allows one stateful operator per query.  A query copies the session's
    settings when it starts, so the session gets its own back afterwards.
    """

    @wraps(start)
    def run(spark: SparkSession, *args, **kwargs):
        name = "spark.sql.streaming.statefulOperator.allowMultiple"
        before = spark.conf.get(name)
        spark.conf.set(name, "false")
        try:
            return start(spark, *args, **kwargs)
        finally:
            spark.conf.set(name, before)

    return run


def _ck(checkpoint_dir: str, name: str) -> str:
    return os.path.join(checkpoint_dir, name)


def _start(df: DataFrame, table: str, checkpoint: str, available_now: bool, processing_time: str | None, mode="append"):
    return write_table_append_stream(
        df, table, checkpoint, processing_time=processing_time, available_now=available_now, output_mode=mode
    )


def replace_batch_partition(table: str, columns: list[str]):
    """A ``foreachBatch`` writer that keeps each micro-batch in its own ``batch_id`` partition.

    A batch re-run after a failure replaces its own partition instead of
    adding its rows twice, so the sink is idempotent on the batch id.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if not session.catalog.tableExists(table):
            out = batch.select(*columns).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            out.write.partitionBy("batch_id").saveAsTable(table)
            return
        select = ", ".join(f"`{c}`" for c in columns)
        session.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION (batch_id = {int(batch_id)}) SELECT {select} FROM {{rows}}",
            rows=batch,
        )

    return write


# ----------------------------------------------------------------------------
# Log messages
# ----------------------------------------------------------------------------


def decode_message_stream(
    messages: DataFrame, quarantine: bool = True, columns: list[str] | None = None
) -> DataFrame:
    """Decoded messages with ``event_time`` from the attribute and ``is_malformed``.

    ``columns`` names the payload fields to return, all by default.
    Without quarantine the first malformed payload stops the query.
    """
    keep = ["message_id", "publish_time", "payload", "attributes"]
    messages = utc_instants(messages, "publish_time")
    columns = LOG_COLUMNS if columns is None else columns
    decoded = decode_json_records(messages, "payload", LOG_FIELDS, keep=keep, columns=columns)
    decoded = decoded.select(
        "message_id",
        "publish_time",
        parse_attribute_time(F.col("attributes.timestamp")).alias("event_time"),
        F.col("attributes.origin").alias("origin"),
        "payload",
        *columns,
        MALFORMED,
    )
    if not quarantine:
        decoded = fail_on_malformed(decoded, "payload")
    return decoded


def counted_messages(decoded: DataFrame, event: str = "attribute") -> DataFrame:
    """Well-formed messages with an event time (attribute or payload), which alone move the watermark."""
    if event == "payload":
        decoded = decoded.withColumn("event_time", parse_iso_timestamp(F.col("timestamp")))
    return decoded.where(~F.col(MALFORMED) & F.col("event_time").isNotNull())


def window_counts(counted: DataFrame, window_seconds: float = 60, extra_keys: list[str] | None = None) -> DataFrame:
    """Page views per event-time window, appended once when the window closes."""
    keys = [F.window("event_time", f"{window_seconds} seconds").alias("window")] + [F.col(k) for k in extra_keys or []]
    agg = counted.withWatermark("event_time", "0 seconds").groupBy(*keys).agg(F.count(F.lit(1)).alias("pageviews"))
    return agg.select("pageviews", F.col("window.start").alias("minute"), *(extra_keys or []))


def raw_events(decoded: DataFrame) -> DataFrame:
    """The raw branch: user, payload event time and processing time of each accepted message."""
    return decoded.where(~F.col(MALFORMED)).select(
        "message_id",
        "user_id",
        parse_iso_timestamp(F.col("timestamp")).alias("event_timestamp"),
        F.current_timestamp().alias("processing_timestamp"),
    )


def traffic_writer(minute_table: str, raw_table: str, window_seconds: float) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that keeps a raw table and a table of closed windows from one decoding.

    Every table keeps each micro-batch in its own partition.  What a batch writes depends
    only on its rows and on the partition of the batch before, so a batch that stopped
    between two writes is repeated without losing or repeating rows.  As a window
    closes once a later event was seen, only the latest one is open after a batch: the
    table ``<minute_table>_open`` holds that window and the watermark.
    """
    open_table = f"{minute_table}_open"

    def write(batch: DataFrame, batch_id: int) -> None:
        session, rows = batch.sparkSession, batch.persist()
        try:
            raw = raw_events(rows)
            replace_batch_partition(raw_table, raw.columns)(raw, batch_id)
            ev = F.when(~F.col(MALFORMED), F.col("event_time"))
            counts = rows.where(ev.isNotNull()).groupBy(window_start(ev, window_seconds).alias("minute")).agg(
                F.count(F.lit(1)).alias("pageviews"), F.max("event_time").alias("latest")
            )
            end = F.unix_micros(add_seconds(F.col("minute"), window_seconds))
            latest = F.max(F.unix_micros("latest"))
            if batch_id and session.catalog.tableExists(open_table):
                before = session.table(open_table).where(F.col("batch_id") == batch_id - 1).drop("batch_id")
                before = session.createDataFrame(before.toArrow())  # one row, none before the first event
                watermark = before.agg(latest).first()[0]
                on_time = F.lit(True) if watermark is None else end > watermark
                counts = counts.where(on_time).unionByName(before)
            counts = counts.groupBy("minute").agg(F.sum("pageviews").alias("pageviews"), F.max("latest").alias("latest"))
            is_open = end > F.lit(counts.agg(latest).first()[0])
            replace_batch_partition(minute_table, ["pageviews", "minute"])(counts.where(~is_open), batch_id)
            replace_batch_partition(open_table, ["minute", "pageviews", "latest"])(counts.where(is_open), batch_id)
        finally:
            rows.unpersist()

    return write


def start_stream_traffic(
    spark: SparkSession,
    messages: DataFrame,
    aggregate_table: str,
    raw_table: str,
    checkpoint_dir: str | None = None,
    window_seconds: float = 60,
    quarantine: bool = False,
    available_now: bool = False,
    processing_time: str | None = None,
) -> list[StreamingQuery]:
    """Per-window page views appended when each window closes, plus the raw branch.

    One query reads and decodes the messages for both tables (see :func:`traffic_writer`).
    With ``quarantine`` malformed payloads are in neither table.
    """
    checkpoint_dir = job_checkpoint(spark, "stream_traffic", checkpoint_dir)
    decoded = decode_message_stream(messages, quarantine, ["user_id", "timestamp"])
    writer = decoded.writeStream.option("checkpointLocation", _ck(checkpoint_dir, "tables"))
    writer = writer.foreachBatch(traffic_writer(aggregate_table, raw_table, window_seconds))
    return [_trigger(writer, available_now, processing_time).start()]


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time) if processing_time else writer


# Page views per one-minute window of a watermarked stream of decoded messages.
STREAM_WINDOW_COUNT_SQL = """
SELECT COUNT(*) AS pageviews, window.start AS minute
FROM {rows}
GROUP BY window(event_time, '1 minute')
"""


@exact_watermarks
def start_sql_stream_traffic(
    spark: SparkSession,
    messages: DataFrame,
    table: str,
    checkpoint_dir: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """The window count as a SQL statement; window and watermark use the payload's time."""
    checkpoint_dir = job_checkpoint(spark, "sql_stream_traffic", checkpoint_dir)
    rows = counted_messages(decode_message_stream(messages, columns=["timestamp"]), event="payload")
    watermarked = rows.select("event_time").withWatermark("event_time", "0 seconds")
    out = spark.sql(STREAM_WINDOW_COUNT_SQL, rows=watermarked)
    return _start(out, table, _ck(checkpoint_dir, "sql"), available_now, processing_time)


@exact_watermarks
def start_stream_status_traffic(
    spark: SparkSession,
    messages: DataFrame,
    table: str,
    checkpoint_dir: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Page views per minute and response code, appended when each window closes."""
    checkpoint_dir = job_checkpoint(spark, "stream_status_traffic", checkpoint_dir)
    agg = window_counts(
        counted_messages(decode_message_stream(messages, columns=["http_response"])), 60, ["http_response"]
    )
    out = agg.select("minute", "http_response", "pageviews")
    return _start(out, table, _ck(checkpoint_dir, "status"), available_now, processing_time)


@exact_watermarks
def start_stream_distinct_users(
    spark: SparkSession,
    messages: DataFrame,
    table: str,
    checkpoint_dir: str | None = None,
    rsd: float = 0.01,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Page views and approximate distinct users per minute (HyperLogLog++ state per window)."""
    checkpoint_dir = job_checkpoint(spark, "stream_distinct_users", checkpoint_dir)
    counted = counted_messages(decode_message_stream(messages, columns=["user_id"]))
    agg = (
        counted.withWatermark("event_time", "0 seconds")
        .groupBy(F.window("event_time", "60 seconds").alias("window"))
        .agg(F.count(F.lit(1)).alias("pageviews"), F.approx_count_distinct("user_id", rsd).alias("users"))
    )
    out = agg.select(F.col("window.start").alias("minute"), "pageviews", "users")
    return _start(out, table, _ck(checkpoint_dir, "users"), available_now, processing_time)


def start_stream_traffic_late(
    spark: SparkSession,
    messages: DataFrame,
    pane_table: str,
    dead_letter_dir: str,
    checkpoint_dir: str | None = None,
    window_seconds: float = 60,
    lateness_days: float = 1,
    salt_buckets: int = 8,
    available_now: bool = False,
    processing_time: str | None = None,
) -> list[StreamingQuery]:
    """Cumulative per-window page views appended once per firing, and the dead letters.

    The pane table holds ``window_end, pane_index, timing, pageviews, delta``;
    readers take the latest pane of a window (never sum cumulative panes) or
    sum ``delta``.  With ``salt_buckets > 1`` read it through
    :func:`eventide.streaming.panes.merge_salted_panes`.
    """
    checkpoint_dir = job_checkpoint(spark, "stream_traffic_late", checkpoint_dir)
    decoded = decode_message_stream(messages, columns=[])
    counted = counted_messages(decoded).select("event_time", "message_id")
    panes = fire_stream_panes(
        counted, "event_time", window_seconds, lateness_days * 86400, salt_buckets=salt_buckets, salt_by="message_id"
    )
    out = panes.select(
        "window_end",
        "pane_index",
        "timing",
        F.col("value").cast("bigint").alias("pageviews"),
        F.col("delta").cast("bigint").alias("delta"),
        "salt",
        "fire_watermark",
        "fire_time",
    )
    bad = decoded.where(F.col(MALFORMED)).select("message_id", F.col("payload").alias("value"))
    return [
        _start(out, pane_table, _ck(checkpoint_dir, "panes"), available_now, processing_time),
        write_dead_letters_stream(bad, dead_letter_dir, _ck(checkpoint_dir, "dead"), available_now=available_now),
    ]


def start_late_traffic_revisions(
    spark: SparkSession,
    messages: DataFrame,
    pane_table: str,
    checkpoint_dir: str | None = None,
    window_seconds: float = 3600,
    lateness_days: float = 1,
    late_count: int = 2,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Cumulative page views per window, revised once ``late_count`` late messages wait.

    Messages are counted per task before they move, so a busy hour is a few rows.
    """
    checkpoint_dir = job_checkpoint(spark, "late_traffic_revisions", checkpoint_dir)
    counted = counted_messages(decode_message_stream(messages, columns=[]))
    counts = window_row_counts(counted, "event_time", window_seconds)
    panes = fire_stream_panes(
        counts, "event_time", window_seconds, lateness_days * 86400, measure="n", late_count=late_count
    )
    out = panes.select("window_end", "pane_index", "timing", F.col("value").cast("bigint").alias("pageviews"))
    return _start(out, pane_table, _ck(checkpoint_dir, "revisions"), available_now, processing_time)


def start_early_firing_panes(
    spark: SparkSession,
    messages: DataFrame,
    pane_table: str,
    checkpoint_dir: str | None = None,
    window_seconds: float = 60,
    lateness_days: float = 1,
    salt_buckets: int = 8,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Window counts with early firings: a cumulative ``EARLY`` pane after each micro-batch
    that adds on-time messages, then the ``ON_TIME`` and ``LATE`` panes.

    With ``salt_buckets > 1`` read the table through
    :func:`eventide.streaming.panes.merge_salted_panes`.
    """
    checkpoint_dir = job_checkpoint(spark, "early_firing_panes", checkpoint_dir)
    counted = counted_messages(decode_message_stream(messages, columns=[])).select("event_time", "message_id")
    panes = fire_stream_panes(
        counted,
        "event_time",
        window_seconds,
        lateness_days * 86400,
        salt_buckets=salt_buckets,
        salt_by="message_id",
        emit_early=True,
    )
    out = panes.select(
        "window_end",
        "pane_index",
        "timing",
        F.col("value").cast("bigint").alias("pageviews"),
        F.col("delta").cast("bigint").alias("delta"),
        "salt",
        "fire_watermark",
        "fire_time",
    )
    return _start(out, pane_table, _ck(checkpoint_dir, "early"), available_now, processing_time)


def start_processing_time_firings(
    spark: SparkSession,
    messages: DataFrame,
    table: str,
    checkpoint_dir: str | None = None,
    delay_seconds: float = 60,
    window_seconds: float = 60,
    lateness_days: float = 1,
    processing_time: str = "1 second",
) -> StreamingQuery:
    """Cumulative window counts, each fired ``delay_seconds`` after its pane's first message arrived.

    ``processing_time`` is how often the clock is looked at, so a pane may fire that
    much later.  A pane still open when the stream stops fires after its restart.
    """
    checkpoint_dir = job_checkpoint(spark, "processing_time_firings", checkpoint_dir)
    counted = counted_messages(decode_message_stream(messages, quarantine=True, columns=[]))
    panes = fire_stream_after_delay(counted, "event_time", window_seconds, lateness_days * 86400, delay_seconds)
    out = panes.withColumnRenamed("value", "pageviews")
    return _start(out, table, _ck(checkpoint_dir, "firings"), False, processing_time)


def start_stream_log_ingest(
    spark: SparkSession,
    messages: DataFrame,
    table: str,
    dead_letter_dir: str,
    checkpoint_dir: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> list[StreamingQuery]:
    """Append every accepted message as a typed record; set malformed payloads aside."""
    checkpoint_dir = job_checkpoint(spark, "stream_log_ingest", checkpoint_dir)
    decoded = decode_message_stream(messages, quarantine=True)
    good = decoded.where(~F.col(MALFORMED)).select("message_id", "publish_time", "event_time", "origin", *LOG_COLUMNS)
    bad = decoded.where(F.col(MALFORMED)).select("message_id", F.col("payload").alias("value"))
    return [
        _start(good, table, _ck(checkpoint_dir, "ingest"), available_now, processing_time),
        write_dead_letters_stream(bad, dead_letter_dir, _ck(checkpoint_dir, "dead"), available_now=available_now),
    ]


def start_stream_user_traffic(
    spark: SparkSession,
    messages: DataFrame,
    table: str,
    checkpoint_dir: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Running per-user page views and bytes.

    Each micro-batch adds a row for every user it changed; :func:`latest_user_traffic`
    reads the current ones.
    """
    checkpoint_dir = job_checkpoint(spark, "stream_user_traffic", checkpoint_dir)
    decoded = decode_message_stream(messages, columns=["user_id", "num_bytes"]).where(~F.col(MALFORMED))
    agg = decoded.groupBy("user_id").agg(*byte_statistics())
    writer = agg.writeStream.outputMode("update").option("checkpointLocation", _ck(checkpoint_dir, "users"))
    writer = writer.foreachBatch(replace_batch_partition(table, agg.columns))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def latest_rows(table: DataFrame, keys: list[str]) -> DataFrame:
    """The current row of each key: the one from the last micro-batch that changed it."""
    values = [c for c in table.columns if c not in (*keys, "batch_id")]
    latest = table.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("latest"))
    return latest.select(*keys, "latest.*")


def latest_user_traffic(table: DataFrame) -> DataFrame:
    """The current row of each user."""
    return latest_rows(table, ["user_id"])


def start_windowed_event_archive(
    spark: SparkSession,
    messages: DataFrame,
    path: str,
    checkpoint_dir: str | None = None,
    window_seconds: float = 1,
    lateness_seconds: float = 2,
    fire_every: str = "1 second",
    salt_buckets: int = 8,
    available_now: bool = False,
) -> StreamingQuery:
    """Archive accepted messages under their event-time window, one folder per window and pane.

    A pane fires in each micro-batch (about ``fire_every`` apart) that brings its
    window messages, and holds everything the window accepted so far; see
    :func:`eventide.streaming.archive.read_final_panes`.  Messages are JSON lines
    (``message_id``, ``payload``), so payloads with line breaks stay one record.
    Malformed payloads are archived too.
    """
    checkpoint_dir = job_checkpoint(spark, "windowed_event_archive", checkpoint_dir)
    rows = messages.select(
        "message_id", "payload", parse_attribute_time(F.col("attributes.timestamp")).alias("event_time")
    ).where(F.col("event_time").isNotNull())
    out = accumulated_panes(rows, window_seconds, lateness_seconds, salt_buckets)
    writer = (
        out.writeStream.format("text")
        .partitionBy("window_start_ms", "pane_ms")
        .option("path", path)
        .option("checkpointLocation", _ck(checkpoint_dir, "archive"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=fire_every)
    return writer.start()


# ----------------------------------------------------------------------------
# Ride points
# ----------------------------------------------------------------------------


def decode_ride_stream(messages: DataFrame) -> DataFrame:
    """Decoded ride points with ``is_malformed``; zone-less times are read as UTC."""
    keep = ["message_id", "publish_time", "event_time", "payload"]
    messages = utc_instants(messages, "publish_time", "event_time")
    return decode_json_records(messages, "payload", RIDE_FIELDS, keep=keep)


def start_stream_ride_ingest(
    spark: SparkSession,
    messages: DataFrame,
    table: str,
    bad_dir: str,
    checkpoint_dir: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> list[StreamingQuery]:
    """Append accepted ride points to a table; write malformed payloads, unchanged, as text."""
    checkpoint_dir = job_checkpoint(spark, "stream_ride_ingest", checkpoint_dir)
    decoded = decode_ride_stream(messages)
    good = decoded.where(~F.col(MALFORMED)).select("message_id", "publish_time", "event_time", *RIDE_COLUMNS)
    bad = decoded.where(F.col(MALFORMED)).select("message_id", "publish_time", F.col("payload").alias("value"))
    return [
        _start(good, table, _ck(checkpoint_dir, "rides"), available_now, processing_time),
        write_dead_letters_stream(bad, bad_dir, _ck(checkpoint_dir, "bad"), available_now=available_now),
    ]


def start_taxi_pickup_panes(
    spark: SparkSession,
    messages: DataFrame,
    table: str,
    checkpoint_dir: str | None = None,
    lateness_seconds: float = 60,
    salt_buckets: int = 8,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Pickups per minute as panes; every ride point (pickup or not, malformed or not) moves the watermark.

    With ``salt_buckets > 1`` a hot minute is split over that many keys; read
    the table through :func:`eventide.streaming.panes.merge_salted_panes`.
    """
    checkpoint_dir = job_checkpoint(spark, "taxi_pickup_panes", checkpoint_dir)
    decoded = decode_ride_stream(messages)
    rows = decoded.select(
        "event_time", "message_id", (~F.col(MALFORMED) & (F.col("ride_status") == "pickup")).alias("is_pickup")
    )
    panes = fire_stream_panes(
        rows, "event_time", 60, lateness_seconds, counted="is_pickup", salt_buckets=salt_buckets, salt_by="message_id"
    )
    out = panes.select(
        (F.col("window_end") - F.expr("INTERVAL 60 SECONDS")).alias("window_start"),
        "pane_index",
        "timing",
        F.col("value").cast("bigint").alias("pickups"),
        F.col("delta").cast("bigint").alias("delta"),
        "salt",
        "fire_watermark",
        "fire_time",
    )
    return _start(out, table, _ck(checkpoint_dir, "taxi"), available_now, processing_time)


@exact_watermarks
def start_taxi_passengers(
    spark: SparkSession,
    messages: DataFrame,
    table: str,
    checkpoint_dir: str | None = None,
    lateness_seconds: float = 60,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Final pickups and passengers per minute, appended once the lateness has run out.

    Non-pickups stay in the stream (counted as zero) so that they keep moving
    the watermark; a filter would be pushed below it.
    """
    checkpoint_dir = job_checkpoint(spark, "taxi_passengers", checkpoint_dir)
    decoded = decode_ride_stream(messages)
    pickup = ~F.col(MALFORMED) & (F.col("ride_status") == "pickup")
    agg = (
        decoded.withWatermark("event_time", f"{lateness_seconds} seconds")
        .groupBy(F.window("event_time", "60 seconds").alias("window"))
        .agg(
            F.count(F.when(pickup, 1)).alias("pickups"),
            F.sum(F.when(pickup, F.col("passenger_count"))).alias("passengers"),
        )
    )
    out = agg.where(F.col("pickups") > 0).select(F.col("window.start").alias("window_start"), "pickups", "passengers")
    return _start(out, table, _ck(checkpoint_dir, "passengers"), available_now, processing_time)


def start_ride_silence_alerts(
    spark: SparkSession,
    messages: DataFrame,
    table: str,
    checkpoint_dir: str | None = None,
    silence_minutes: float = 10,
    forget_days: float = 7,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append an alert when a ride isn't heard for ``silence_minutes`` before its dropoff is known.

    Messages are expected in order of ``publish_time``; see :func:`eventide.streaming.silences.silent_rides`.
    """
    checkpoint_dir = job_checkpoint(spark, "ride_silence_alerts", checkpoint_dir)
    decoded = decode_ride_stream(messages)
    ride = F.when(~F.col(MALFORMED), F.col("ride_id")).alias("ride_id")
    points = decoded.select("publish_time", "event_time", ride, "ride_status", "latitude", "longitude")
    out = silent_rides(points, silence_minutes, forget_days)
    return _start(out, table, _ck(checkpoint_dir, "alerts"), available_now, processing_time)


# ----------------------------------------------------------------------------
# Weather files
# ----------------------------------------------------------------------------


def start_stream_weather_statistics(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    checkpoint_dir: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Per-station Fahrenheit statistics kept current as CSV files land in a folder.

    ``lines`` is a text stream (column ``line``).  State is one row per
    station; each batch replaces the table with the complete result.
    """
    checkpoint_dir = job_checkpoint(spark, "stream_weather_statistics", checkpoint_dir)
    decoded = decode_csv_records(lines.withColumn("line_id", F.lit(None).cast("bigint")), "line", WEATHER_FIELDS)
    records = to_fahrenheit(decoded.where(F.col("reason").isNull()))
    stats = records.groupBy("loc_id").agg(
        F.min("low_temp").alias("low_f"), F.max("high_temp").alias("high_f"), F.sum("precip").alias("precip")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        json = format_json_array(
            (F.col("loc_id"), "string"),
            (F.col("low_f"), "number"),
            (F.col("high_f"), "number"),
            (F.col("precip"), "number"),
        )
        batch.withColumn("json", json).write.mode("overwrite").saveAsTable(table)

    writer = stats.writeStream.outputMode("complete").option("checkpointLocation", _ck(checkpoint_dir, "weather"))
    writer = writer.foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_stream_weather_daily_statistics(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    checkpoint_dir: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Statistics per station and date text, kept current as CSV files land in a folder.

    Each micro-batch adds a row for every station and date that it changed;
    :func:`latest_rows` reads the current ones by ``loc_id`` and ``date``.  Sums are
    exact, so they don't depend on how lines are divided into files.
    """
    checkpoint_dir = job_checkpoint(spark, "stream_weather_daily_statistics", checkpoint_dir)
    decoded = decode_csv_records(lines, "line", WEATHER_FIELDS, keep=[])
    stats = daily_statistics(to_fahrenheit(decoded.where(F.col("reason").isNull())))
    writer = stats.writeStream.outputMode("update").option("checkpointLocation", _ck(checkpoint_dir, "days"))
    writer = writer.foreachBatch(replace_batch_partition(table, stats.columns))
    return _trigger(writer, available_now, processing_time).start()
