"""Text sinks: sharded line files and streaming dead letters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_text_sharded(
    df: DataFrame, path: str, shards: int, col: str | None = None, mode: str = "errorifexists"
) -> None:
    """Write one line per row into at most ``shards`` text files under ``path``.

    ``mode`` is Spark's save mode: by default existing output at ``path`` is
    an error; ``"overwrite"`` replaces it.

    ``repartition(shards)`` (a round-robin shuffle) fixes the file count
    without pulling the upstream stage into fewer tasks, as ``coalesce``
    would; empty partitions write no file.
    """
    col = col or df.columns[0]
    df.select(F.col(col).cast("string").alias("value")).repartition(int(shards)).write.mode(mode).text(path)


def write_dead_letters_stream(
    bad: DataFrame,
    path: str,
    checkpoint: str,
    shards: int = 10,
    flush: str = "10 seconds",
    as_json_lines: bool = True,
    available_now: bool = False,
) -> StreamingQuery:
    """Write rejected payloads, unchanged, every ``flush`` in ``shards`` files per micro-batch.

    With ``as_json_lines`` each record is one JSON object per line (columns
    ``message_id`` and ``value``), so a payload holding a line break stays
    one readable record; otherwise the raw ``value`` is written as text.
    """
    if as_json_lines:
        out = bad.repartition(int(shards))
        fmt = "json"
    else:
        out = bad.select("value").repartition(int(shards))
        fmt = "text"
    writer = out.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=flush)
    return writer.start()
