"""Unbounded message sources for the streaming jobs.

Brokers differ by deployment; the jobs only need a streaming DataFrame whose
rows carry the message columns.  The default is Spark's file source over a
landing folder where a connector (or an archive replay) drops Parquet or
JSON-lines files.  Any other Structured Streaming source with the same
columns can be passed to the jobs instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_message_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of messages landing as files under ``path``.

    The schema is declared, never inferred.  ``max_files_per_trigger`` bounds
    the size of a micro-batch.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path)


def read_text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of text lines (column ``line``) from files landing in ``path``."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path).withColumnRenamed("value", "line")


def _header(name: str):
    """The first header value named ``name`` as UTF-8 text (Kafka headers are binary)."""
    match = F.filter(F.col("headers"), lambda h: h["key"] == F.lit(name))
    return F.when(F.size(match) > 0, match[0]["value"].cast("string"))


def messages_from_kafka(records: DataFrame) -> DataFrame:
    """Map Spark's Kafka source rows to the message columns the jobs read.

    ``payload`` is the record value as text, ``publish_time`` the broker
    timestamp, ``attributes`` the ``timestamp`` and ``origin`` headers, and
    ``message_id`` the ``message_id`` header when present, else a number made
    from partition and offset (stable across redelivery of the same record).
    Read the topic with ``includeHeaders`` set to ``true``.
    """
    from_offset = F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")
    return records.select(
        F.coalesce(_header("message_id").try_cast("bigint"), from_offset).alias("message_id"),
        F.col("timestamp").alias("publish_time"),
        F.col("value").cast("string").alias("payload"),
        F.struct(_header("timestamp").alias("timestamp"), _header("origin").alias("origin")).alias("attributes"),
    )
