"""Broker log messages: decoding, delivery audits and the streaming traffic jobs' results.

A message row is ``message_id, publish_time, payload, attributes``.  Payloads
are judged like log lines (:mod:`eventide.functions.json_records`).  Event
time comes from ``attributes.timestamp`` (epoch milliseconds or ISO-8601),
or, for the SQL job, from the payload's ``timestamp`` field.

The streaming jobs in :mod:`eventide.streaming.jobs` read messages in
arrival order in micro-batches.  The functions here compute, as one batch job
over the archived messages, exactly what those jobs append when the stream is
cut into micro-batches by arrival hour (``batch_seconds``).  Watermarks,
lateness and panes follow :mod:`eventide.operators.panes`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.json_records import MALFORMED, decode_json_records
from eventide.functions.times import parse_attribute_time, parse_iso_timestamp, utc_instants, window_start
from eventide.operators.aggregates import byte_statistics, group_aggregate
from eventide.operators.panes import (
    ON_TIME,
    assign_batches,
    batch_watermarks,
    classify_cells,
    classify_lateness,
    fire_after_count,
    fire_after_delay,
    fire_panes,
    mark_openings,
    window_cells,
)
from eventide.schemas import LOG_FIELDS
from eventide.session import cut_lineage
from eventide.sources.tables import read_table

LOG_COLUMNS = [name for name, _ in LOG_FIELDS]
HOUR = 3600
DAY = 86400


# ----------------------------------------------------------------------------
# Decoding and delivery audits
# ----------------------------------------------------------------------------


def decode_messages(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every delivery with decoded payload fields (or those in ``columns``), ``event_time``
    from the attribute, ``origin`` and ``is_malformed``."""
    columns = LOG_COLUMNS if columns is None else columns
    keep = ["message_id", "publish_time", "payload", "attributes"]
    decoded = decode_json_records(messages, "payload", LOG_FIELDS, keep=keep, columns=columns)
    return decoded.select(
        "message_id",
        "publish_time",
        parse_attribute_time(F.col("attributes.timestamp")).alias("event_time"),
        F.col("attributes.origin").alias("origin"),
        "payload",
        *columns,
        MALFORMED,
    )


def decode_log_messages(messages: DataFrame) -> DataFrame:
    """Accepted deliveries (redeliveries included) as typed records."""
    return decode_messages(messages).where(~F.col(MALFORMED)).select(
        "message_id", "publish_time", "event_time", "origin", *LOG_COLUMNS
    )


def dead_letters(messages: DataFrame) -> DataFrame:
    """Malformed deliveries, payload unchanged, as ``message_id, value``."""
    return decode_messages(messages, []).where(F.col(MALFORMED)).select("message_id", F.col("payload").alias("value"))


def message_event_times(messages: DataFrame) -> DataFrame:
    """Per delivery: attribute time, payload time and the arrival lag in milliseconds."""
    decoded = decode_messages(messages, ["timestamp"])
    attr = F.col("event_time")
    payload_time = F.when(~F.col(MALFORMED), parse_iso_timestamp(F.col("timestamp")))
    lag = F.floor((F.unix_micros("publish_time") - F.unix_micros(attr)) / F.lit(1000)).cast("bigint")
    return decoded.select(
        "message_id",
        "publish_time",
        attr.alias("attr_time"),
        payload_time.alias("payload_time"),
        F.when(attr.isNotNull(), lag).alias("arrival_lag_ms"),
    )


def message_redeliveries(messages: DataFrame) -> DataFrame:
    """Message ids delivered more than once: deliveries, first and last arrival, identical payloads.

    Payloads are compared by two independent 64-bit digests, which the partial
    aggregate keeps as least and greatest value; no payload is shuffled.
    """
    digests = [F.xxhash64("payload"), F.xxhash64(F.lit("again"), "payload")]
    same = F.count("payload") == F.count(F.lit(1))
    for digest in digests:
        same = same & (F.min(digest) == F.max(digest))
    per_id = messages.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("publish_time").alias("first_publish"),
        F.max("publish_time").alias("last_publish"),
        same.alias("same_payload"),
    )
    return per_id.where(F.col("deliveries") >= 2)


# ----------------------------------------------------------------------------
# Stream replay: watermarks, lateness and panes
# ----------------------------------------------------------------------------


def counted_rows(
    messages: DataFrame, event: str = "attribute", batch_seconds: float = HOUR, columns: list[str] | None = None
) -> DataFrame:
    """Decoded deliveries that take part in windows, with their ``batch``.

    ``event`` picks the event time: ``attribute`` or ``payload``.  A delivery
    takes part (and moves the watermark) when its payload is well formed and
    it has an event time.  ``columns`` names payload fields to return besides.
    """
    timestamp = ["timestamp"] if event == "payload" else []
    decoded = decode_messages(messages, timestamp + (columns or []))
    if event == "payload":
        decoded = decoded.withColumn("event_time", F.when(~F.col(MALFORMED), parse_iso_timestamp(F.col("timestamp"))))
    elif event != "attribute":
        raise ValueError("event must be 'attribute' or 'payload'")
    rows = decoded.where(~F.col(MALFORMED) & F.col("event_time").isNotNull())
    return assign_batches(rows, "publish_time", batch_seconds)


def classified_cells(
    messages: DataFrame,
    window_seconds: float = 60,
    lateness_seconds: float = DAY,
    event: str = "attribute",
    batch_seconds: float = HOUR,
    keys: list[str] | None = None,
) -> DataFrame:
    """Counted deliveries pre-aggregated per ``(batch, window, *keys)`` with their lateness status.

    Payloads are decoded once; watermarks, statuses and panes are computed on
    the cells (see :func:`eventide.operators.panes.window_cells`).
    """
    cells = window_cells(
        counted_rows(messages, event, batch_seconds, keys), "batch", "event_time", window_seconds, keys
    )
    return classify_cells(cut_lineage(cells), window_seconds, lateness_seconds)


def classified_messages(
    messages: DataFrame,
    window_seconds: float = 60,
    lateness_seconds: float = DAY,
    event: str = "attribute",
    batch_seconds: float = HOUR,
) -> DataFrame:
    """Every counted delivery with ``window_start``, ``window_end``, ``watermark`` and ``status``.

    The decoded rows feed both the watermarks and the labels, so their four
    narrow columns are checkpointed first (when the cluster names a
    checkpoint folder) and payloads are parsed once.  Aggregate reports use
    the smaller :func:`classified_cells`.
    """
    rows = counted_rows(messages, event, batch_seconds).select("message_id", "publish_time", "event_time", "batch")
    rows = cut_lineage(rows)
    marks = batch_watermarks(rows, "batch", "event_time")
    joined = rows.join(marks, on="batch", how="left")
    return classify_lateness(joined, "event_time", "watermark", window_seconds, lateness_seconds)


def late_row_classification(
    messages: DataFrame, window_seconds: float = 60, lateness_seconds: float = DAY
) -> DataFrame:
    """Every counted delivery labelled ``on_time``, ``late`` or ``dropped``."""
    c = classified_messages(messages, window_seconds, lateness_seconds)
    return c.select("message_id", "publish_time", "window_end", "watermark", "status")


def late_message_summary(messages: DataFrame, window_seconds: float = 60, lateness_seconds: float = DAY) -> DataFrame:
    """Per window end: deliveries on time, late within the allowance, and dropped."""
    c = classified_cells(messages, window_seconds, lateness_seconds)
    s = F.col("status")

    def total(status: str):
        return F.coalesce(F.sum(F.when(s == status, F.col("n"))), F.lit(0)).cast("bigint")

    return c.groupBy("window_end").agg(
        total("on_time").alias("on_time"), total("late").alias("late"), total("dropped").alias("dropped")
    )


def _on_time_counts(cells: DataFrame, keys: list[str]) -> DataFrame:
    on = cells.where(F.col("status") == "on_time")
    return on.groupBy(F.col("window_start").alias("minute"), *keys).agg(F.sum("n").cast("bigint").alias("pageviews"))


def stream_traffic(
    messages: DataFrame, window_seconds: float = 60, event: str = "attribute", batch_seconds: float = HOUR
) -> DataFrame:
    """Final per-window page views of the streaming traffic job (no lateness allowed).

    A delivery counts when its batch's watermark is below its window's end.
    """
    cells = classified_cells(messages, window_seconds, 0, event, batch_seconds)
    return _on_time_counts(cells, []).select("pageviews", "minute")


def stream_traffic_tables(messages: DataFrame, batch_seconds: float = HOUR) -> DataFrame:
    """Per minute: rows of the streaming job's raw table, and page views in its minute table.

    Shows what the counts miss.  The two take event time from different fields, so
    either number can be the larger; raw events without a payload time share the null
    minute.  Payloads are decoded once for both.
    """
    decoded = decode_messages(messages, ["timestamp"]).where(~F.col(MALFORMED))
    rows = assign_batches(decoded, "publish_time", batch_seconds)
    minute = window_start(parse_iso_timestamp(F.col("timestamp")), 60).alias("minute")
    cells = rows.groupBy("batch", minute, window_start(F.col("event_time"), 60).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), F.max("event_time").alias("_mover_max")
    )
    cells = cut_lineage(cells)
    counted = classify_cells(cells.where(F.col("window_start").isNotNull()).drop("minute"), 60, 0)
    none = F.lit(0).cast("bigint")
    raw = cells.select("minute", F.col("n").alias("raw_events"), none.alias("pageviews"))
    both = raw.unionByName(_on_time_counts(counted, []).withColumn("raw_events", none))
    return both.groupBy("minute").agg(F.sum("raw_events").alias("raw_events"), F.sum("pageviews").alias("pageviews"))


# Page views per one-minute window: the sum of the on-time cell counts of
# each window, as the SQL form of the streaming job reports them.
STREAM_MINUTE_TRAFFIC_SQL = """
SELECT CAST(SUM(n) AS BIGINT) AS pageviews, window_start AS minute
FROM {cells}
WHERE status = 'on_time'
GROUP BY window_start
"""


def sql_stream_traffic(spark: SparkSession, messages: DataFrame, batch_seconds: float = HOUR) -> DataFrame:
    """Final result of the SQL streaming job: event time and watermark from the payload."""
    cells = classified_cells(messages, 60, 0, "payload", batch_seconds)
    return spark.sql(STREAM_MINUTE_TRAFFIC_SQL, cells=cells)


def stream_status_traffic(messages: DataFrame, batch_seconds: float = HOUR) -> DataFrame:
    """Final per-minute, per-response-code page views of the streaming job."""
    cells = classified_cells(messages, 60, 0, batch_seconds=batch_seconds, keys=["http_response"])
    return _on_time_counts(cells, ["http_response"]).select("minute", "http_response", "pageviews")


def stream_distinct_users_per_window(messages: DataFrame, batch_seconds: float = HOUR) -> DataFrame:
    """Final per-minute page views and distinct users of the streaming job (exact count).

    Cells keyed by user give per-(window, user) counts; a second aggregation
    counts users per window, so no window's users are gathered in one place.
    """
    cells = classified_cells(messages, 60, 0, batch_seconds=batch_seconds, keys=["user_id"])
    per_user = _on_time_counts(cells, ["user_id"])
    return per_user.groupBy("minute").agg(
        F.sum("pageviews").cast("bigint").alias("pageviews"), F.count("user_id").alias("users")
    )


def traffic_panes(
    messages: DataFrame, window_seconds: float = 60, lateness_seconds: float = DAY, batch_seconds: float = HOUR
) -> DataFrame:
    """All panes of the late-data traffic job, with cumulative ``pageviews`` and ``delta``."""
    cells = classified_cells(messages, window_seconds, lateness_seconds, batch_seconds=batch_seconds)
    panes = fire_panes(cells, ["window_end"], measure="n")
    return panes.select(
        "window_end",
        "pane_index",
        "timing",
        F.col("value").cast("bigint").alias("pageviews"),
        F.col("delta").cast("bigint").alias("delta"),
        "is_final",
    )


def stream_traffic_late(
    messages: DataFrame, window_seconds: float = 60, lateness_days: float = 1, batch_seconds: float = HOUR
) -> DataFrame:
    """Panes appended by the late-data traffic job: on time at the watermark, then late ones."""
    p = traffic_panes(messages, window_seconds, lateness_days * DAY, batch_seconds)
    return p.select("window_end", "pane_index", "timing", "pageviews")


def late_traffic_revisions(
    messages: DataFrame,
    window_seconds: float = HOUR,
    lateness_days: float = 1,
    late_count: int = 2,
    batch_seconds: float = HOUR,
) -> DataFrame:
    """Page views per window, revised only when ``late_count`` late messages have gathered.

    Readers of the table see few corrections, and the last one always holds everything
    that was accepted.  With a ``late_count`` of 1 the panes are those of :func:`stream_traffic_late`.
    """
    cells = classified_cells(messages, window_seconds, lateness_days * DAY, batch_seconds=batch_seconds)
    return fire_after_count(cells, late_count).withColumnRenamed("value", "pageviews")


def discarding_pane_counts(messages: DataFrame, window_seconds: float = 60, lateness_days: float = 1) -> DataFrame:
    """Per pane, the page views added since the window's previous pane."""
    p = traffic_panes(messages, window_seconds, lateness_days * DAY)
    return p.select("window_end", "pane_index", "delta")


def select_panes(messages: DataFrame, window_seconds: float = 60, lateness_days: float = 1) -> DataFrame:
    """Per window: the on-time pane's page views, the last pane's, and the number of panes."""
    p = traffic_panes(messages, window_seconds, lateness_days * DAY)
    return p.groupBy("window_end").agg(
        F.max(F.when(F.col("timing") == ON_TIME, F.col("pageviews"))).alias("on_time_pageviews"),
        F.max_by("pageviews", "pane_index").alias("final_pageviews"),
        F.count(F.lit(1)).alias("panes"),
    )


def early_firing_panes(
    messages: DataFrame,
    window_seconds: float = 60,
    lateness_seconds: float = DAY,
    batch_seconds: float = HOUR,
) -> DataFrame:
    """Panes with early firings: a cumulative ``EARLY`` pane after every batch that adds
    on-time messages while the watermark is still below the window end, then the
    ``ON_TIME`` pane when the watermark passes it (or at end of input), then ``LATE`` panes.

    Returns ``window_end, pane_index, timing, pageviews, is_final``.
    """
    cells = classified_cells(messages, window_seconds, lateness_seconds, batch_seconds=batch_seconds)
    panes = fire_panes(cells, ["window_end"], measure="n", early=True)
    pageviews = F.col("value").cast("bigint").alias("pageviews")
    return panes.select("window_end", "pane_index", "timing", pageviews, "is_final")


def processing_time_firings(
    messages: DataFrame,
    delay_seconds: float = 60,
    window_seconds: float = 60,
    lateness_seconds: float = DAY,
    batch_seconds: float = HOUR,
) -> DataFrame:
    """Cumulative window counts, each fired ``delay_seconds`` after its pane's first message arrived.

    The first accepted message to arrive after a firing opens the window's next
    pane.  Watermark and lateness are those of the late-data job, so a window's last
    pane holds the same count as there.
    Returns ``window_end, pane_index, fire_time, timing, pageviews``.
    """
    rows = counted_rows(messages, batch_seconds=batch_seconds).withColumn("arrival_ms", F.unix_millis("publish_time"))
    cells = cut_lineage(window_cells(rows, "batch", "event_time", window_seconds, ["arrival_ms"]))
    panes = fire_after_delay(classify_cells(cells, window_seconds, lateness_seconds), delay_seconds)
    return panes.withColumnRenamed("value", "pageviews")


def archived_messages(
    messages: DataFrame, window_seconds: float = 1, lateness_seconds: float = 2, batch_seconds: float = HOUR
) -> DataFrame:
    """Every delivery that the archive job accepts, with its ``window_start``.

    Payloads are archived as they are, malformed or not, so nothing is
    decoded: every delivery with an attribute event time moves the watermark
    and is accepted while the watermark is below its window end plus the
    lateness.
    """
    rows = messages.select(
        "message_id", "publish_time", "payload", parse_attribute_time(F.col("attributes.timestamp")).alias("event_time")
    ).where(F.col("event_time").isNotNull())
    rows = assign_batches(rows, "publish_time", batch_seconds)
    marks = batch_watermarks(rows.select("batch", "event_time"), "batch", "event_time")
    joined = rows.join(marks, "batch", "left")
    c = classify_lateness(joined, "event_time", "watermark", window_seconds, lateness_seconds)
    return c.where(F.col("status") != "dropped").select("window_start", "publish_time", "message_id", "payload")


def windowed_event_archive(
    messages: DataFrame, window_seconds: float = 1, lateness_seconds: float = 2, batch_seconds: float = HOUR
) -> DataFrame:
    """Final pane contents of the archive job: every accepted delivery under its window start."""
    return archived_messages(messages, window_seconds, lateness_seconds, batch_seconds).drop("publish_time")


def archive_pane_files(
    messages: DataFrame,
    delay_seconds: float = 1,
    window_seconds: float = 1,
    lateness_seconds: float = 2,
    batch_seconds: float = HOUR,
) -> DataFrame:
    """Contents of every pane of the archive, when each fires ``delay_seconds`` after its first message.

    A pane holds all that its window accepted before it fired, so earlier messages come
    again.  The next accepted message opens the next pane.  Returns ``window_start,
    pane_index, fired_at, message_id, payload``; :func:`write_pane_files` stores them.
    """
    accepted = archived_messages(messages, window_seconds, lateness_seconds, batch_seconds)
    accepted = accepted.where(F.col("publish_time").isNotNull())
    arrivals = accepted.select(
        F.unix_micros("window_start").alias("window"), F.unix_micros("publish_time").alias("arrival")
    ).distinct()
    delay = int(round(delay_seconds * 1_000_000))
    marked = mark_openings(arrivals.select("*", F.lit(1).alias("n"), F.lit(False).alias("late")), delay)
    panes = marked.select("window", "opened").distinct()
    in_order = Window.partitionBy("window").orderBy("opened")
    panes = panes.select(
        F.timestamp_micros("window").alias("window_start"),
        (F.row_number().over(in_order) - 1).cast("bigint").alias("pane_index"),
        F.timestamp_micros(F.col("opened") + delay).alias("fired_at"),
    )
    held = accepted.join(panes, "window_start").where(F.col("publish_time") < F.col("fired_at"))
    return held.select("window_start", "pane_index", "fired_at", "message_id", "payload")


def write_pane_files(panes: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the payloads of each window and pane, as lines, into text files of their own.

    The folders are ``window_start_ms=.../pane_index=...``.
    """
    rows = panes.select(F.unix_millis("window_start").alias("window_start_ms"), "pane_index", F.col("payload").alias("value"))
    rows.repartition("window_start_ms", "pane_index").write.partitionBy("window_start_ms", "pane_index").mode(mode).text(path)


def stream_raw_events(messages: DataFrame) -> DataFrame:
    """The raw branch: user, payload event time and processing time of each accepted delivery."""
    return (
        decode_messages(messages, ["user_id", "timestamp"])
        .where(~F.col(MALFORMED))
        .select(
            "message_id",
            "user_id",
            parse_iso_timestamp(F.col("timestamp")).alias("event_timestamp"),
            F.current_timestamp().alias("processing_timestamp"),
        )
    )


def stream_user_traffic(messages: DataFrame) -> DataFrame:
    """Per-user page views and bytes over every accepted delivery."""
    accepted = decode_messages(messages, ["user_id", "num_bytes"]).where(~F.col(MALFORMED))
    return group_aggregate(accepted, ["user_id"], byte_statistics())


def malformed_messages_per_hour(messages: DataFrame) -> DataFrame:
    """Per hour of arrival: deliveries, malformed payloads and their share.

    Watches the dead-letter flow of the streaming jobs: a rising share points
    at a broken producer before the dead-letter folder fills up.
    """
    decoded = assign_batches(decode_messages(messages, []), "publish_time", HOUR, batch_col="hour")
    counts = decoded.groupBy("hour").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count(F.when(F.col(MALFORMED), 1)).alias("malformed")
    )
    return counts.withColumn("malformed_share", F.col("malformed") / F.col("deliveries"))


# ----------------------------------------------------------------------------
# Entry points over the archived tables
# ----------------------------------------------------------------------------


def log_messages(spark: SparkSession, folder: str) -> DataFrame:
    return utc_instants(read_table(spark, folder, "log_messages"), "publish_time")


def decode_log_messages_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return decode_log_messages(log_messages(spark, folder))


def message_event_times_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return message_event_times(log_messages(spark, folder))


def message_redeliveries_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return message_redeliveries(log_messages(spark, folder))


def late_row_classification_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return late_row_classification(log_messages(spark, folder))


def late_message_summary_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return late_message_summary(log_messages(spark, folder))


def stream_traffic_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return stream_traffic(log_messages(spark, folder))


def stream_traffic_tables_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return stream_traffic_tables(log_messages(spark, folder))


def sql_stream_traffic_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return sql_stream_traffic(spark, log_messages(spark, folder))


def stream_status_traffic_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return stream_status_traffic(log_messages(spark, folder))


def stream_distinct_users_per_window_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return stream_distinct_users_per_window(log_messages(spark, folder))


def stream_traffic_late_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return stream_traffic_late(log_messages(spark, folder))


def late_traffic_revisions_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return late_traffic_revisions(log_messages(spark, folder))


def discarding_pane_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return discarding_pane_counts(log_messages(spark, folder))


def select_panes_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return select_panes(log_messages(spark, folder))


def early_firing_panes_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return early_firing_panes(log_messages(spark, folder))


def processing_time_firings_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return processing_time_firings(log_messages(spark, folder))


def windowed_event_archive_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return windowed_event_archive(log_messages(spark, folder))


def archive_pane_files_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return archive_pane_files(log_messages(spark, folder))


def stream_dead_letters_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return dead_letters(log_messages(spark, folder))


def stream_log_ingest_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return decode_log_messages(log_messages(spark, folder))


def stream_raw_events_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return stream_raw_events(log_messages(spark, folder))


def stream_user_traffic_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return stream_user_traffic(log_messages(spark, folder))


def malformed_messages_per_hour_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return malformed_messages_per_hour(log_messages(spark, folder))
