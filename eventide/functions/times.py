"""Event-time parsing and window bounds as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ISO-8601 date and time with a 'T', optional fraction and a required zone:
# 'Z' or a numeric offset (+hh:mm, +hhmm or +hh).
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)\z"
# Epoch milliseconds written as decimal digits.
EPOCH_MILLIS_PATTERN = r"^-?\d{1,18}\z"
# Timestamps count microseconds in a long.
MAX_EPOCH_MILLIS = (2**63 - 1) // 1000


def to_millis(ts: Column) -> Column:
    """Cut a timestamp to whole milliseconds."""
    return F.date_trunc("millisecond", ts)


def parse_iso_timestamp(text: Column) -> Column:
    """ISO-8601 instant text to a UTC timestamp cut to milliseconds.

    Text without a date, without a zone, with a space for 'T', empty or
    null gives null; so does an impossible date such as 30 February.
    """
    return F.when(text.rlike(ISO_INSTANT_PATTERN), to_millis(F.try_to_timestamp(text)))


def parse_epoch_millis(text: Column) -> Column:
    """Epoch-millisecond digits to a timestamp; null for other text and for times out of range."""
    millis = F.when(text.rlike(EPOCH_MILLIS_PATTERN), text.try_cast("bigint"))
    return F.timestamp_millis(F.when(F.abs(millis) <= MAX_EPOCH_MILLIS, millis))


def parse_attribute_time(text: Column) -> Column:
    """A message's event-time attribute: epoch milliseconds or ISO-8601 text."""
    return F.coalesce(parse_epoch_millis(text), parse_iso_timestamp(text))


def window_start(ts: Column, seconds: float) -> Column:
    """Start of the epoch-aligned, half-open tumbling window of ``seconds`` holding ``ts``.

    Plain arithmetic on epoch microseconds, so it can sit in any projection,
    filter or grouping key and stays inside generated code.
    """
    size = F.lit(int(round(seconds * 1_000_000)))
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, size))


def window_end(ts: Column, seconds: float) -> Column:
    """Exclusive end of the epoch-aligned tumbling window holding ``ts``."""
    return add_seconds(window_start(ts, seconds), seconds)


def add_seconds(ts: Column, seconds: float) -> Column:
    """``ts`` shifted by a number of seconds (whole microseconds)."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(int(round(seconds * 1_000_000))))


def utc_wall_clock(ts: Column) -> Column:
    """``ts`` shifted so that formatting it in the session time zone shows its UTC wall clock."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.to_date(utc_wall_clock(ts))


def iso_millis_text(ts: Column) -> Column:
    """A timestamp as ISO-8601 UTC text with milliseconds and 'Z'."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def utc_instants(df: DataFrame, *cols: str) -> DataFrame:
    """Read zone-less timestamp columns as UTC instants (``timestamp``).

    Archived times are stored as UTC wall-clock values without a zone.  The
    instant is rebuilt from the wall-clock fields in UTC, so the result does
    not depend on the session time zone (a plain cast would read the value in
    that zone, and shifting it back breaks around daylight-saving changes).
    """
    for c in cols:
        if isinstance(df.schema[c].dataType, T.TimestampNTZType):
            v = F.col(c)
            instant = F.make_timestamp(
                F.year(v), F.month(v), F.dayofmonth(v), F.hour(v), F.minute(v), F.extract(F.lit("SECOND"), v), F.lit("UTC")
            )
            df = df.withColumn(c, instant)
    return df


def add_processing_time(df: DataFrame, col: str = "processing_timestamp", clock=None) -> DataFrame:
    """Stamp rows with the processing time: the query's (micro-batch's) current timestamp.

    ``clock`` fixes the value (a ``datetime``), for reproducible runs and tests.
    """
    value = F.current_timestamp() if clock is None else F.lit(clock).cast("timestamp")
    return df.withColumn(col, value)
