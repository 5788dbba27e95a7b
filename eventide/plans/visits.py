"""Visits of web users: sessions cut by pauses, paths between pages, peak rates, and who comes back.

The reports reduce or cut the log lines by user and block of time, so the lines of a user
who holds a large share of all of them never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.times import utc_date, window_start
from eventide.plans.logs import log_lines, log_records, timed_records
from eventide.session import cut_lineage

GAP_MINUTES = 30


def number_visits(blocks: DataFrame, seconds: float) -> DataFrame:
    """Add ``visit``, a number per user, to blocks of lines with their ``session_start`` and ``session_end``.

    A block starts a new visit if it begins ``seconds`` or more after the user's block before ends.
    """
    by_time = Window.partitionBy("user_id").orderBy("block")
    pause = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(by_time))
    starts = F.when(pause < int(round(seconds * 1_000_000)), 0).otherwise(1)
    return blocks.withColumn("starts", starts).withColumn("visit", F.sum("starts").over(by_time)).drop("starts")


def user_sessions(logs: DataFrame, gap_minutes: float = GAP_MINUTES) -> DataFrame:
    """One row per visit: a line starts a new one if it comes ``gap_minutes`` or more after the user's last.

    ``logs`` are accepted records; those without a user or an event time are left out.
    Entry and exit are the requests of the first and last line; lines of the same time
    are ordered by ``line_id``.

    Lines are first combined in blocks as long as the gap.  Two lines of one block are
    always in the same visit, so only the edges of blocks are compared.
    """
    lines = timed_records(logs).where(F.col("user_id").isNotNull())
    seconds = gap_minutes * 60
    place = F.struct("event_time", "line_id")
    blocks = lines.groupBy("user_id", window_start(F.col("event_time"), seconds).alias("block")).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("pageviews"),
        F.sum("num_bytes").alias("total_bytes"),
        F.min_by("http_request", place).alias("entry_request"),
        F.max_by("http_request", place).alias("exit_request"),
    )
    sessions = number_visits(blocks, seconds).groupBy("user_id", "visit").agg(
        F.min_by("entry_request", "block").alias("entry_request"),
        F.max_by("exit_request", "block").alias("exit_request"),
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("pageviews").alias("pageviews"),
        F.sum("total_bytes").alias("total_bytes"),
    )
    return sessions.select(
        "user_id", "session_start", "session_end", "pageviews", "total_bytes", "entry_request", "exit_request"
    )


def requested_page(request: Column) -> Column:
    """The path of a request line without its query: ``/search`` of ``GET /search?q=x HTTP/1.1``; null if empty."""
    path = F.substring_index(F.get(F.split(request, " "), F.lit(1)), "?", 1)
    return F.when(path != "", path)


def page_flows(logs: DataFrame, gap_minutes: float = GAP_MINUTES) -> DataFrame:
    """How often one page comes directly after another in a visit, and for how many users.

    Visits are those of :func:`user_sessions`.  The first page of a visit comes after null, and
    null comes after the last one.  Lines without a page extend a visit but are no step in it.

    Steps within a block of time are read off its lines; those between blocks need only each
    block's first and last page.
    """
    seconds = gap_minutes * 60
    lines = timed_records(logs).where(F.col("user_id").isNotNull()).select(
        "user_id",
        window_start(F.col("event_time"), seconds).alias("block"),
        "event_time",
        "line_id",
        requested_page(F.col("http_request")).alias("page"),
    )
    lines = cut_lineage(lines)
    in_block = Window.partitionBy("user_id", "block").orderBy("event_time", "line_id")
    inner = lines.where(F.col("page").isNotNull()).select(
        "user_id", F.col("page").alias("from_page"), F.lead("page").over(in_block).alias("to_page")
    )
    place = F.when(F.col("page").isNotNull(), F.struct("event_time", "line_id"))
    blocks = lines.groupBy("user_id", "block").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.min_by("page", place).alias("first_page"),
        F.max_by("page", place).alias("last_page"),
    )
    in_visit = Window.partitionBy("user_id", "visit").orderBy("block")
    edges = number_visits(blocks, seconds).where(F.col("first_page").isNotNull())
    edges = edges.withColumn("before", F.lag("last_page").over(in_visit)).withColumn("after", F.lead("first_page").over(in_visit))
    entry = F.struct(F.col("before").alias("from_page"), F.col("first_page").alias("to_page"))
    leaving = F.struct(F.col("last_page").alias("from_page"), F.lit(None).cast("string").alias("to_page"))
    steps = F.when(F.col("after").isNull(), F.array(entry, leaving)).otherwise(F.array(entry))
    between = edges.select("user_id", F.inline(steps))
    by_user = inner.where(F.col("to_page").isNotNull()).unionByName(between).groupBy("from_page", "to_page", "user_id").agg(
        F.count(F.lit(1)).alias("moves")
    )
    return by_user.groupBy("from_page", "to_page").agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("users"))


def user_peak_rates(logs: DataFrame, period_seconds: float = 60) -> DataFrame:
    """Per user: the most lines within any ``period_seconds``, and the earliest line at which such a span begins.

    Spans are half-open and may begin at any time.  Lines are first counted per user and
    time, then cut into blocks of 60 periods; a block also gets the first period of the next.
    """
    period = int(round(period_seconds * 1_000_000))
    lines = timed_records(logs).where(F.col("user_id").isNotNull())
    times = lines.groupBy("user_id", F.unix_micros("event_time").alias("at")).agg(F.count(F.lit(1)).alias("n"))

    def block(at: Column) -> Column:
        return F.floor((at - F.pmod(at, F.lit(60 * period))) / (60 * period)).cast("bigint")

    at = F.col("at")
    shared = times.withColumn("block", F.explode(F.array_distinct(F.array(block(at), block(at - period + 1)))))
    ahead = Window.partitionBy("user_id", "block").orderBy("at").rangeBetween(0, period - 1)
    spans = shared.withColumn("pageviews", F.sum("n").over(ahead)).where(F.col("block") == block(at))
    best = spans.groupBy("user_id").agg(F.max(F.struct("pageviews", (-at).alias("before"))).alias("best"))
    return best.select(
        "user_id",
        F.col("best.pageviews").alias("peak_pageviews"),
        F.timestamp_micros(-F.col("best.before")).alias("peak_start"),
    )


def user_retention(logs: DataFrame) -> DataFrame:
    """Per day on which users were first seen, and days since: how many of them have a line on that day.

    ``new_users`` is the number of users of that first day.  Days are UTC; lines without a
    user or an event time are left out.
    """
    lines = timed_records(logs).where(F.col("user_id").isNotNull())
    days = lines.select("user_id", utc_date(F.col("event_time")).alias("day")).distinct()
    first = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    counts = first.groupBy("first_day", F.datediff("day", "first_day").cast("bigint").alias("days_later")).agg(
        F.count(F.lit(1)).alias("users")
    )
    new_users = F.max(F.when(F.col("days_later") == 0, F.col("users"))).over(Window.partitionBy("first_day"))
    return counts.select("first_day", "days_later", new_users.alias("new_users"), "users")


def user_sessions_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    columns = ["user_id", "timestamp", "http_request", "num_bytes"]
    return user_sessions(log_records(log_lines(spark, folder), columns=columns))


def user_retention_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return user_retention(log_records(log_lines(spark, folder), columns=["user_id", "timestamp"]))


def page_flows_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return page_flows(log_records(log_lines(spark, folder), columns=["user_id", "timestamp", "http_request"]))


def user_peak_rates_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return user_peak_rates(log_records(log_lines(spark, folder), columns=["user_id", "timestamp"]))
