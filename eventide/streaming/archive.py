"""Accumulating panes of whole messages, for the message archive.

Spark's windowed aggregations return aggregates; the archive writes the messages
themselves, and each pane holds all that its window accepted so far.  A message is
accepted while the watermark is below its window end plus the lateness.

Messages are grouped by ``(window, share)`` with ``applyInPandasWithState``.  The
state holds a share's messages until the window closes, a few seconds later, so it
is as large as the open windows; more shares spread a busy window over more tasks.
Every micro-batch that brings a window messages also wakes its other shares, as
they all write their part of the new pane.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout


def _share_waker(shares: int):
    def wake(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Add a row without a message for every share of the windows in a batch."""
        for rows in batches:
            windows = rows.groupby("window_end_ms", as_index=False)["event_ms"].max()
            calls = windows.loc[windows.index.repeat(shares)]
            yield rows
            yield calls.assign(share=np.tile(np.arange(shares), len(windows)), value=None)

    return wake


def _pane_writer(window_ms: int, lateness_ms: int):
    delay = window_ms + lateness_ms

    def write(key, batches: Iterator[pd.DataFrame], state):
        end = int(key[0])
        if int(state.getCurrentWatermarkMs()) + delay >= end + lateness_ms:
            if state.exists:
                state.remove()
            return
        held = list(state.get[0]) if state.exists else []
        for rows in batches:
            held += rows["value"].dropna().tolist()
        if held:
            state.update((held,))
            state.setTimeoutTimestamp(end + lateness_ms - delay - 1)
            pane = int(state.getCurrentProcessingTimeMs())
            yield pd.DataFrame({"window_end_ms": end, "pane_ms": pane, "value": held})

    return write


def accumulated_panes(
    rows: DataFrame, window_seconds: float, lateness_seconds: float, shares: int = 8
) -> DataFrame:
    """Panes of a stream's messages: ``window_start_ms``, ``pane_ms`` (time of the micro-batch) and ``value``.

    ``rows`` is a streaming DataFrame of ``message_id``, ``payload`` and ``event_time``;
    every row moves the watermark.  ``value`` is a message as JSON text.
    """
    window_ms = int(round(window_seconds * 1000))
    lateness_ms = int(round(lateness_seconds * 1000))
    ev = F.unix_millis("event_time")
    keyed = rows.select(
        (ev - F.pmod(ev, F.lit(window_ms)) + window_ms).alias("window_end_ms"),
        ev.alias("event_ms"),
        F.pmod(F.xxhash64("message_id", "payload"), F.lit(int(shares))).cast("int").alias("share"),
        F.to_json(F.struct("message_id", "payload")).alias("value"),
    )

    called = keyed.mapInPandas(_share_waker(shares), keyed.schema).withColumn("event_time", F.timestamp_millis("event_ms"))
    panes = (
        called.withWatermark("event_time", f"{(window_ms + lateness_ms) / 1000.0} seconds")
        .groupBy("window_end_ms", "share")
        .applyInPandasWithState(
            _pane_writer(window_ms, lateness_ms),
            "window_end_ms long, pane_ms long, value string",
            "held array<string>",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return panes.select((F.col("window_end_ms") - window_ms).alias("window_start_ms"), "pane_ms", "value")


def read_final_panes(spark: SparkSession, path: str) -> DataFrame:
    """The archived messages in the last pane of each window, which holds all that it accepted."""
    archive = spark.read.schema(
        "message_id long, payload string, window_start_ms long, pane_ms long"
    ).json(path)
    last = archive.groupBy("window_start_ms").agg(F.max("pane_ms").alias("pane_ms"))
    return archive.join(last, ["window_start_ms", "pane_ms"], "left_semi")
