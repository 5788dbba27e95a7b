"""Web-log jobs: decode JSON log lines, then report traffic by user, window and more.

Every report starts from :func:`log_records`: the accepted, decoded lines.
A line is accepted or malformed by the rule in
:mod:`eventide.functions.json_records`.  By default a malformed line fails
the job; with ``quarantine=True`` malformed lines are set aside instead (see
:func:`split_log_lines` and :func:`run_log_etl`).

Event time is the payload's ``timestamp`` read as an ISO-8601 instant with a
zone and cut to milliseconds; lines without one are not counted in windowed
reports.  Windows are epoch-aligned and half-open.

Functions named ``*_from_tables`` take ``(spark, folder)`` and read the
``log_lines`` table stored in ``folder``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.json_records import MALFORMED, decode_json_records, fail_on_malformed
from eventide.functions.times import iso_millis_text, parse_iso_timestamp, utc_date, window_start
from eventide.operators.aggregates import byte_statistics, group_aggregate, with_distinct_count
from eventide.schemas import LOG_FIELDS
from eventide.session import cut_lineage
from eventide.sinks.tables import write_table_overwrite
from eventide.sinks.text import write_text_sharded
from eventide.sources.tables import read_table
from eventide.sources.text_files import read_text_lines

LOG_COLUMNS = [name for name, _ in LOG_FIELDS]
BLANK_PATTERN = r"^\s*\z"


# ----------------------------------------------------------------------------
# Decoding
# ----------------------------------------------------------------------------


def decode_log_lines(
    lines: DataFrame, keep: list[str] | None = None, columns: list[str] | None = None
) -> DataFrame:
    """Every line with its decoded fields (or those in ``columns``) and ``is_malformed`` (no row dropped)."""
    keep = ["line_id", "file_name", "line"] if keep is None else keep
    return decode_json_records(lines, "line", LOG_FIELDS, keep=keep, columns=columns)


def log_records(lines: DataFrame, quarantine: bool = True, columns: list[str] | None = None) -> DataFrame:
    """Accepted lines as ``line_id`` plus the nine log fields, or those in ``columns``.

    With ``quarantine=False`` the first malformed line fails the job.
    Repeated lines are kept as often as they occur.
    """
    decoded = decode_log_lines(lines, keep=["line_id", "line"], columns=columns)
    if not quarantine:
        decoded = fail_on_malformed(decoded, "line")
    return decoded.where(~F.col(MALFORMED)).select("line_id", *(LOG_COLUMNS if columns is None else columns))


def with_event_time(logs: DataFrame, col: str = "event_time") -> DataFrame:
    """Add the payload's event time (null when its timestamp does not read)."""
    return logs.withColumn(col, parse_iso_timestamp(F.col("timestamp")))


def timed_records(logs: DataFrame) -> DataFrame:
    """Accepted records that carry an event time."""
    return with_event_time(logs).where(F.col("event_time").isNotNull())


def split_log_lines(lines: DataFrame) -> DataFrame:
    """One row per input line: decoded fields for accepted lines, the raw line for all."""
    fields = ["user_id", "timestamp", "http_response", "num_bytes"]
    decoded = decode_log_lines(lines, keep=["line_id", "line"], columns=fields)
    return decoded.select(
        "line_id",
        F.col(MALFORMED).alias("is_malformed"),
        F.col("line").alias("raw"),
        *fields,
    )


# ----------------------------------------------------------------------------
# Reports over accepted records
# ----------------------------------------------------------------------------


def user_traffic(logs: DataFrame) -> DataFrame:
    """Per user id (exact; null is a group): page views and byte sum, max, min."""
    return group_aggregate(logs, ["user_id"], byte_statistics())


def user_traffic_nested(logs: DataFrame) -> DataFrame:
    """:func:`user_traffic` as ``key`` and ``value`` structs."""
    return group_aggregate(logs, ["user_id"], byte_statistics(), nested=True)


def window_traffic(logs: DataFrame, seconds: float) -> DataFrame:
    """Page views per tumbling event-time window of ``seconds``."""
    timed = timed_records(logs).withColumn("window_start", window_start(F.col("event_time"), seconds))
    counts = timed.groupBy("window_start").agg(F.count(F.lit(1)).alias("pageviews"))
    return counts.select(
        "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(int(seconds * 1_000_000))).alias("window_end"),
        "pageviews",
    )


def minute_traffic(logs: DataFrame) -> DataFrame:
    """Page views per one-minute window; ``minute`` is the window start."""
    timed = timed_records(logs).withColumn("minute", window_start(F.col("event_time"), 60))
    return timed.groupBy("minute").agg(F.count(F.lit(1)).alias("pageviews"))


def minute_traffic_lines(logs: DataFrame) -> DataFrame:
    """:func:`minute_traffic` as ``minute,pageviews`` text lines (ISO-8601 UTC with milliseconds)."""
    counts = minute_traffic(logs)
    line = F.concat(iso_millis_text(F.col("minute")), F.lit(","), F.col("pageviews").cast("string"))
    return counts.select(line.alias("line"))


def status_minute_traffic(logs: DataFrame) -> DataFrame:
    """Page views and bytes per one-minute window and response code (null code is a group)."""
    timed = timed_records(logs).withColumn("minute", window_start(F.col("event_time"), 60))
    return timed.groupBy("minute", "http_response").agg(
        F.count(F.lit(1)).alias("pageviews"), F.sum("num_bytes").alias("total_bytes")
    )


def user_minute_traffic(logs: DataFrame) -> DataFrame:
    """Page views and byte statistics per user and one-minute window."""
    timed = timed_records(logs).withColumn("minute", window_start(F.col("event_time"), 60))
    return group_aggregate(timed, ["user_id", "minute"], byte_statistics())


def daily_user_traffic(logs: DataFrame) -> DataFrame:
    """Page views and byte statistics per user and UTC day of the event time."""
    timed = timed_records(logs).withColumn("day", utc_date(F.col("event_time")))
    return group_aggregate(timed, ["user_id", "day"], byte_statistics())


def error_traffic_per_minute(logs: DataFrame) -> DataFrame:
    """Per minute: all page views, server errors (5xx) and their share."""
    timed = timed_records(logs).withColumn("minute", window_start(F.col("event_time"), 60))
    code = F.col("http_response")
    counts = timed.groupBy("minute").agg(
        F.count(F.lit(1)).alias("pageviews"),
        F.count(F.when((code >= 500) & (code <= 599), 1)).alias("errors"),
    )
    return counts.withColumn("error_share", F.col("errors") / F.col("pageviews"))


def request_traffic(logs: DataFrame) -> DataFrame:
    """Per request line: page views, distinct users and byte statistics."""
    out = with_distinct_count(logs, ["http_request"], "user_id", "users", byte_statistics())
    return out.select("http_request", "pageviews", "users", "total_bytes", "max_num_bytes", "min_num_bytes")


def agent_traffic(logs: DataFrame) -> DataFrame:
    """Per user agent: page views, distinct users and total bytes."""
    aggs = [F.count(F.lit(1)).alias("pageviews"), F.sum("num_bytes").alias("total_bytes")]
    out = with_distinct_count(logs, ["user_agent"], "user_id", "users", aggs)
    return out.select("user_agent", "pageviews", "users", "total_bytes")


def ip_traffic(logs: DataFrame) -> DataFrame:
    """Per client address text: page views, distinct users and total bytes."""
    aggs = [F.count(F.lit(1)).alias("pageviews"), F.sum("num_bytes").alias("total_bytes")]
    out = with_distinct_count(logs, ["ip"], "user_id", "users", aggs)
    return out.select("ip", "pageviews", "users", "total_bytes")


def distinct_users_per_minute(logs: DataFrame, rsd: float | None = None) -> DataFrame:
    """Per minute: page views and the number of distinct non-null user ids.

    By default the count is exact, in two aggregation steps: page views per
    (minute, user) with map-side combining, then per minute the sum of views
    and the number of non-null users.  No minute's users are gathered in one
    place, and the result meets any error bound an estimate would be held to.
    With ``rsd`` the users are estimated by HyperLogLog++ with that relative
    standard deviation instead: one pass and a fixed-size sketch per minute.
    """
    timed = timed_records(logs).withColumn("minute", window_start(F.col("event_time"), 60))
    if rsd is not None:
        return timed.groupBy("minute").agg(
            F.count(F.lit(1)).alias("pageviews"), F.approx_count_distinct("user_id", rsd).alias("users")
        )
    per_user = timed.groupBy("minute", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("minute").agg(
        F.sum("n").cast("bigint").alias("pageviews"), F.count("user_id").alias("users")
    )


def distinct_ips_per_user(logs: DataFrame, rsd: float | None = None) -> DataFrame:
    """Per non-null user id: page views and the number of distinct non-null ip texts.

    Exact in two steps by default; with ``rsd`` estimated by HyperLogLog++.
    """
    known = logs.where(F.col("user_id").isNotNull())
    if rsd is not None:
        return known.groupBy("user_id").agg(
            F.count(F.lit(1)).alias("pageviews"), F.approx_count_distinct("ip", rsd).alias("ips")
        )
    per_ip = known.groupBy("user_id", "ip").agg(F.count(F.lit(1)).alias("n"))
    return per_ip.groupBy("user_id").agg(F.sum("n").cast("bigint").alias("pageviews"), F.count("ip").alias("ips"))


def bytes_quantiles_per_minute(logs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per minute: count of non-null byte values and their approximate median and 95th percentile.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    ``n / accuracy``), so a busy minute never gathers its values in one place.
    """
    timed = timed_records(logs).where(F.col("num_bytes").isNotNull())
    timed = timed.withColumn("minute", window_start(F.col("event_time"), 60))
    q = timed.groupBy("minute").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("num_bytes", [0.5, 0.95], accuracy).alias("q"),
    )
    return q.select("minute", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def heavy_users(logs: DataFrame, share: float = 0.01) -> DataFrame:
    """Users holding at least ``share`` of all accepted page views (null user never reported).

    Counts are exact: one per-user count with map-side combining; the total
    is the sum of those counts, taken as a scalar subquery.  The per-user
    counts (one row per user) are checkpointed when the cluster names a
    checkpoint folder, so the records are decoded once for both uses.
    """
    counts = cut_lineage(logs.groupBy("user_id").agg(F.count(F.lit(1)).alias("pageviews")))
    total = counts.agg(F.sum("pageviews")).scalar()
    return counts.where(F.col("user_id").isNotNull() & (F.col("pageviews") >= F.lit(float(share)) * total))


def sample_draw(seed: int) -> Column:
    """A uniform number in [0, 1) drawn from a hash of the seed and ``line_id``."""
    bits = F.lit(1 << 53)
    return F.pmod(F.xxhash64(F.lit(int(seed)), F.col("line_id")), bits) / bits


def sample_log_lines(logs: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Keep each accepted line independently with probability ``fraction``.

    The draw for a line is a hash of the seed and its ``line_id``, so the same
    seed and input give the same sample whatever the partitioning or retries.
    """
    return logs.where(sample_draw(seed) < F.lit(float(fraction)))


def sample_lines_then_decode(lines: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """:func:`sample_log_lines` drawing on the raw lines first, so only the sample is decoded.

    The draw depends on ``line_id`` alone, so sampling before decoding keeps
    exactly the same accepted lines while parsing about ``fraction`` of them.
    """
    return log_records(lines.where(sample_draw(seed) < F.lit(float(fraction))), quarantine=True)


# ----------------------------------------------------------------------------
# Line-level audits
# ----------------------------------------------------------------------------


def log_file_validation(lines: DataFrame) -> DataFrame:
    """Per input file: lines, accepted, malformed, blank, and accepted lines without an event time."""
    decoded = decode_log_lines(lines, keep=["file_name", "line"], columns=["timestamp"])
    blank = F.col("line").rlike(BLANK_PATTERN)
    bad = F.col(MALFORMED)
    no_time = ~bad & parse_iso_timestamp(F.col("timestamp")).isNull()
    return decoded.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~bad, 1)).alias("accepted"),
        F.count(F.when(bad & ~blank, 1)).alias("malformed"),
        F.count(F.when(blank, 1)).alias("blank"),
        F.count(F.when(no_time, 1)).alias("no_event_time"),
    )


def repeated_log_lines(lines: DataFrame) -> DataFrame:
    """Lines occurring more than once (byte for byte), with their count and first line id.

    Lines are counted by digest first; only those met twice are then grouped by their text.
    """
    digested = lines.withColumn("digest", F.xxhash64("line"))
    repeated = digested.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest")
    lines = digested.join(repeated, "digest", "left_semi")
    counts = lines.groupBy("line").agg(F.count(F.lit(1)).alias("occurrences"), F.min("line_id").alias("first_line_id"))
    return counts.where(F.col("occurrences") >= 2)


# ----------------------------------------------------------------------------
# Entry points over the archived tables
# ----------------------------------------------------------------------------


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_lines")


def accepted_logs(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Accepted lines with the named fields, all by default."""
    return log_records(log_lines(spark, folder), quarantine=True, columns=list(columns) or None)


def log_etl_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return accepted_logs(spark, folder)


def user_traffic_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return user_traffic(accepted_logs(spark, folder, "user_id", "num_bytes"))


def user_traffic_nested_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return user_traffic_nested(accepted_logs(spark, folder, "user_id", "num_bytes"))


def minute_traffic_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return minute_traffic(accepted_logs(spark, folder, "timestamp"))


def minute_traffic_export_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return minute_traffic_lines(accepted_logs(spark, folder, "timestamp"))


def window_traffic_from_tables(spark: SparkSession, folder: str, seconds: float = 3600) -> DataFrame:
    return window_traffic(accepted_logs(spark, folder, "timestamp"), seconds)


def split_malformed_logs_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return split_log_lines(log_lines(spark, folder))


def log_file_validation_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return log_file_validation(log_lines(spark, folder))


def repeated_log_lines_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_log_lines(log_lines(spark, folder).select("line_id", "line"))


def status_minute_traffic_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return status_minute_traffic(accepted_logs(spark, folder, "timestamp", "http_response", "num_bytes"))


def user_minute_traffic_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return user_minute_traffic(accepted_logs(spark, folder, "timestamp", "user_id", "num_bytes"))


def daily_user_traffic_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return daily_user_traffic(accepted_logs(spark, folder, "timestamp", "user_id", "num_bytes"))


def error_traffic_per_minute_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return error_traffic_per_minute(accepted_logs(spark, folder, "timestamp", "http_response"))


def request_traffic_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return request_traffic(accepted_logs(spark, folder, "http_request", "user_id", "num_bytes"))


def agent_traffic_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return agent_traffic(accepted_logs(spark, folder, "user_agent", "user_id", "num_bytes"))


def ip_traffic_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return ip_traffic(accepted_logs(spark, folder, "ip", "user_id", "num_bytes"))


def distinct_users_per_minute_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_users_per_minute(accepted_logs(spark, folder, "timestamp", "user_id"))


def distinct_ips_per_user_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_ips_per_user(accepted_logs(spark, folder, "user_id", "ip"))


def bytes_quantiles_per_minute_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return bytes_quantiles_per_minute(accepted_logs(spark, folder, "timestamp", "num_bytes"))


def heavy_users_from_tables(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    return heavy_users(accepted_logs(spark, folder, "user_id"), share)


def sample_log_lines_from_tables(
    spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 0
) -> DataFrame:
    return sample_lines_then_decode(log_lines(spark, folder), fraction, seed)


# ----------------------------------------------------------------------------
# Writers
# ----------------------------------------------------------------------------


class MalformedInputError(ValueError):
    """Raised by a strict job when its input holds a malformed line."""


def read_log_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Log lines from text files: ``line_id`` (unique within the read), ``file_name`` and ``line``."""
    return read_text_lines(spark, path).select(
        F.monotonically_increasing_id().alias("line_id"), "file_name", "line"
    )


def run_log_report(
    lines: DataFrame,
    table: str,
    report=None,
    quarantine_path: str | None = None,
    quarantine: bool = False,
    shards: int = 10,
    mode: str = "errorifexists",
) -> None:
    """Decode ``lines`` once, then overwrite ``table`` with ``report(records)``.

    ``report`` defaults to the decoded records themselves (the log table).
    Strict (``quarantine=False``): a malformed line raises
    :class:`MalformedInputError` before anything is written.  With quarantine
    on, malformed lines are written unchanged as text in ``shards`` files under
    ``quarantine_path``.  The decoded rows are kept in the shared checkpoint folder
    meanwhile, so that a lost executor's share is read back.
    """
    decoded = cut_lineage(decode_log_lines(lines, keep=["line_id", "line"]))
    bad = decoded.where(F.col(MALFORMED))
    if not quarantine and not bad.isEmpty():
        raise MalformedInputError("input holds malformed log lines; nothing was written")
    records = decoded.where(~F.col(MALFORMED)).select("line_id", *LOG_COLUMNS)
    write_table_overwrite(report(records) if report else records, table)
    if quarantine and quarantine_path:
        write_text_sharded(bad.select("line"), quarantine_path, shards, col="line", mode=mode)


def run_log_etl(lines: DataFrame, table: str, quarantine_path: str | None = None, quarantine: bool = False) -> None:
    """Decode log lines into the nine-column log table, replacing its rows."""
    run_log_report(lines, table, None, quarantine_path, quarantine)


def run_user_traffic(lines: DataFrame, table: str, quarantine_path: str | None = None, quarantine: bool = True) -> None:
    """Overwrite the per-user traffic table."""
    run_log_report(lines, table, user_traffic, quarantine_path, quarantine)


def run_minute_traffic(
    lines: DataFrame, table: str, quarantine_path: str | None = None, quarantine: bool = True
) -> None:
    """Overwrite the per-minute traffic table."""
    run_log_report(lines, table, minute_traffic, quarantine_path, quarantine)


def run_split_malformed_logs(
    lines: DataFrame, table: str, malformed_path: str, shards: int = 10, mode: str = "errorifexists"
) -> None:
    """Write accepted records to ``table`` and malformed lines, unchanged, as text in ``shards`` files."""
    run_log_report(lines, table, None, malformed_path, quarantine=True, shards=shards, mode=mode)


def run_minute_traffic_export(logs: DataFrame, path: str, shards: int = 1, mode: str = "errorifexists") -> None:
    """Write ``minute,pageviews`` lines into at most ``shards`` text files."""
    write_text_sharded(minute_traffic_lines(logs), path, shards, col="line", mode=mode)
