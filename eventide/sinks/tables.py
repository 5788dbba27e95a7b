"""Table sinks: overwrite for batch jobs, append for streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def write_table_overwrite(df: DataFrame, table: str, fmt: str = "parquet", path: str | None = None) -> None:
    """Create ``table`` if absent and replace its rows with ``df``.

    The schema follows the data.  Files are committed only when every task
    succeeds, so a failed job leaves no partial files; replacing an existing
    table may drop it first, which is why the strict jobs check their input
    for malformed records before they write.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def write_table_append_stream(
    df: DataFrame,
    table: str,
    checkpoint: str,
    query_name: str | None = None,
    processing_time: str | None = None,
    available_now: bool = False,
    output_mode: str = "append",
) -> StreamingQuery:
    """Append a stream to ``table`` (created if absent) with a checkpoint for exactly-once restarts.

    ``processing_time`` loads on a fixed cadence such as ``"1 minute"``;
    ``available_now`` processes what has landed and stops.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.toTable(table)
