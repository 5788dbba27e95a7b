"""Declared record schemas.  Nothing is ever inferred from the data.

Each record schema is a list of ``(name, type)`` pairs in output order.  The
JSON decoder reads every field as text first and then applies these types, so
that the accept/reject rule is the library's own rather than the parser's.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One web-log object: the nine fields of a log line or broker payload.
LOG_FIELDS: list[tuple[str, str]] = [
    ("user_id", "string"),
    ("ip", "string"),
    ("lat", "double"),
    ("lng", "double"),
    ("timestamp", "string"),
    ("http_request", "string"),
    ("user_agent", "string"),
    ("http_response", "bigint"),
    ("num_bytes", "bigint"),
]

# One taxi ride point carried in a broker payload.
RIDE_FIELDS: list[tuple[str, str]] = [
    ("ride_id", "string"),
    ("point_idx", "bigint"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("timestamp", "string"),
    ("meter_reading", "double"),
    ("meter_increment", "double"),
    ("ride_status", "string"),
    ("passenger_count", "bigint"),
]

# One daily weather reading, in the column order of the headerless CSV.
WEATHER_FIELDS: list[tuple[str, str]] = [
    ("loc_id", "string"),
    ("lat", "double"),
    ("lng", "double"),
    ("date", "string"),
    ("low_temp", "double"),
    ("high_temp", "double"),
    ("precip", "double"),
]

_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
}


def struct_of(fields: list[tuple[str, str]]) -> T.StructType:
    """The Spark ``StructType`` of a field list."""
    return T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in fields])


LOG_SCHEMA = struct_of(LOG_FIELDS)
RIDE_SCHEMA = struct_of(RIDE_FIELDS)
WEATHER_SCHEMA = struct_of(WEATHER_FIELDS)

# Broker message as archived: payload text plus string attributes.
MESSAGE_ATTRIBUTES = T.StructType(
    [T.StructField("timestamp", T.StringType(), True), T.StructField("origin", T.StringType(), True)]
)
LOG_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType(), True),
        T.StructField("publish_time", T.TimestampType(), True),
        T.StructField("payload", T.StringType(), True),
        T.StructField("attributes", MESSAGE_ATTRIBUTES, True),
    ]
)
RIDE_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType(), True),
        T.StructField("publish_time", T.TimestampType(), True),
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)
TEXT_LINE_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType(), True), T.StructField("line", T.StringType(), True)]
)
LOG_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)
