"""The pane operator: exact on-time and late firings in Structured Streaming.

Spark's built-in windowed aggregation emits a window once (append mode) or
on every change (update mode).  Jobs that must append one row per *firing*
(an ``ON_TIME`` pane when the watermark passes the window end, then one
cumulative ``LATE`` pane for each micro-batch that adds late rows, until the
allowed lateness runs out) use this operator.

How it works, for window size ``S`` and lateness ``L``:

1. ``withWatermark(event_time, S + L)``: Spark's own late-row filter can then
   never drop a row whose window still accepts data.  Adding that delay back
   to Spark's watermark gives ``W``, the largest event time of earlier batches.
2. Rows are grouped by window end (plain arithmetic, so Spark attaches no
   watermark filter to the key) and, optionally, a salt, and handed to
   ``applyInPandasWithState`` with event-time timeouts.
3. The handler keeps only counters per key.  When ``W >= end`` for the first
   time it emits ``ON_TIME`` from the counters, before adding the batch's rows;
   rows are on time while ``W < end``, late while ``W < end + L`` and dropped
   after.  A batch that adds late rows emits a cumulative ``LATE`` pane, or
   does so once enough of them wait (``late_count``).  The state is removed once ``W >= end + L``.  Timeouts wake a key at each
   threshold even when no rows arrive.

Rows of one key arrive as an iterator of Arrow batches, so the handler's
memory does not grow with a window's size.  With ``salt_buckets > 1`` a hot
window is split over that many keys (and tasks); each emits its share as
deltas tagged with the time of the micro-batch, and :func:`merge_salted_panes` adds
the shares up when the pane table is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

ON_TIME = "ON_TIME"
LATE = "LATE"
EARLY = "EARLY"

PANE_SCHEMA = T.StructType(
    [
        T.StructField("window_end_ms", T.LongType()),
        T.StructField("salt", T.IntegerType()),
        T.StructField("fire_watermark_ms", T.LongType()),
        T.StructField("fire_time_ms", T.LongType()),
        T.StructField("pane_index", T.LongType()),
        T.StructField("timing", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("delta", T.DoubleType()),
    ]
)
STATE_SCHEMA = T.StructType(
    [
        T.StructField("on_time", T.DoubleType()),
        T.StructField("late", T.DoubleType()),
        T.StructField("fired", T.BooleanType()),
        T.StructField("next_index", T.LongType()),
        T.StructField("seen", T.BooleanType()),
        T.StructField("waiting", T.DoubleType()),
    ]
)


def _pane_handler(window_ms: int, lateness_ms: int, emit_early: bool, late_count: int):
    delay = window_ms + lateness_ms

    def handle(key, batches: Iterator[pd.DataFrame], state):
        end = int(key[0])
        salt = int(key[1])
        wm = int(state.getCurrentWatermarkMs()) + delay
        # The same for all keys of a micro-batch, and for the batch when it is replayed.
        now = int(state.getCurrentProcessingTimeMs())
        if state.exists:
            on, late, fired, nxt, seen, waiting = state.get
            on, late, nxt, waiting = float(on), float(late), int(nxt), float(waiting)
        else:
            on, late, fired, nxt, seen, waiting = 0.0, 0.0, False, 0, False, 0.0
        out = []
        if wm >= end and not fired:
            if seen and on > 0:
                # With early firings every on-time row was already reported
                # by an EARLY pane, so the ON_TIME pane adds nothing new.
                out.append((end, salt, wm, now, nxt, ON_TIME, on, 0.0 if emit_early else on))
                nxt += 1
            fired = True
        add = 0.0
        added_rows = False
        if not state.hasTimedOut:
            for pdf in batches:
                if pdf.empty:
                    continue
                counted = pdf["_counted"].astype(bool)
                if not counted.any():
                    continue
                added_rows = True
                add += float(pdf.loc[counted, "_measure"].fillna(0).sum())
        if added_rows:
            if wm < end:
                on += add
                seen = True
                if emit_early:
                    out.append((end, salt, wm, now, nxt, EARLY, on, add))
                    nxt += 1
            elif wm < end + lateness_ms:
                late += add
                waiting += add
                seen = True
                if late_count <= 1 or waiting >= late_count:
                    out.append((end, salt, wm, now, nxt, LATE, on + late, waiting))
                    nxt, waiting = nxt + 1, 0.0
        if wm >= end + lateness_ms:
            if waiting:
                out.append((end, salt, wm, now, nxt, LATE, on + late, waiting))
            if state.exists:
                state.remove()
        else:
            state.update((on, late, fired, nxt, seen, waiting))
            threshold = end if not fired else end + lateness_ms
            state.setTimeoutTimestamp(int(threshold - delay - 1))
        if out:
            yield pd.DataFrame(out, columns=[f.name for f in PANE_SCHEMA.fields])

    return handle


def fire_stream_panes(
    rows: DataFrame,
    event_col: str,
    window_seconds: float,
    lateness_seconds: float,
    counted: str | None = None,
    measure: str | None = None,
    salt_buckets: int = 1,
    salt_by: str | None = None,
    emit_early: bool = False,
    late_count: int = 1,
) -> DataFrame:
    """Pane rows of a stream, appended once per firing.

    ``rows`` must be a streaming DataFrame without a watermark; every row
    with an event time moves the watermark.  Rows where ``counted`` is false
    only move it.  ``measure`` sums a column instead of counting rows.  Late rows
    wait until there are ``late_count`` of them in a window (or that much of the
    measure); those left when its lateness ends fire one last pane.  That count
    needs a whole window, so it doesn't go with salting.
    Returns ``window_end``, ``salt``, ``fire_watermark``, ``fire_time`` (of the
    micro-batch), ``pane_index``, ``timing``, ``value`` and ``delta``.
    """
    if late_count > 1 and salt_buckets > 1:
        raise ValueError("late_count counts whole windows: use one salt bucket")
    window_ms = int(round(window_seconds * 1000))
    lateness_ms = int(round(lateness_seconds * 1000))
    delay_seconds = (window_ms + lateness_ms) / 1000.0
    ev_ms = F.unix_millis(F.col(event_col))
    keyed = rows.withWatermark(event_col, f"{delay_seconds} seconds").select(
        F.col(event_col),
        ((F.floor(ev_ms / F.lit(window_ms)) + 1) * F.lit(window_ms)).cast("bigint").alias("window_end_ms"),
        (F.pmod(F.xxhash64(F.col(salt_by)), F.lit(int(salt_buckets))) if salt_buckets > 1 and salt_by else F.lit(0))
        .cast("int")
        .alias("salt"),
        (F.col(counted) if counted else F.lit(True)).alias("_counted"),
        (F.col(measure).cast("double") if measure else F.lit(1.0)).alias("_measure"),
    )
    keyed = keyed.where(F.col("window_end_ms").isNotNull())
    panes = keyed.groupBy("window_end_ms", "salt").applyInPandasWithState(
        _pane_handler(window_ms, lateness_ms, emit_early, late_count),
        PANE_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return panes.select(
        F.timestamp_millis("window_end_ms").alias("window_end"),
        "salt",
        F.timestamp_millis("fire_watermark_ms").alias("fire_watermark"),
        F.timestamp_millis("fire_time_ms").alias("fire_time"),
        "pane_index",
        "timing",
        "value",
        "delta",
    )


def _window_counter():
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Count rows per window before they move, so a busy window is a few rows a task."""
        for rows in batches:
            yield rows.groupby("window_end_ms", as_index=False).agg(event_ms=("event_ms", "max"), n=("event_ms", "size"))

    return count


def window_row_counts(rows: DataFrame, event_col: str, window_seconds: float) -> DataFrame:
    """Rows of a stream counted per task and window: ``event_time`` (the latest), ``window_end_ms`` and ``n``."""
    window_ms = int(round(window_seconds * 1000))
    ev = F.unix_millis(F.col(event_col))
    keyed = rows.select((ev - F.pmod(ev, F.lit(window_ms)) + window_ms).alias("window_end_ms"), ev.alias("event_ms"))
    counts = keyed.where(ev.isNotNull()).mapInPandas(_window_counter(), "window_end_ms long, event_ms long, n long")
    return counts.withColumn("event_time", F.timestamp_millis("event_ms"))


def _delay_handler(window_ms: int, lateness_ms: int, delay_ms: int):
    closing = window_ms + lateness_ms

    def handle(key, batches: Iterator[pd.DataFrame], state):
        end, now = int(key[0]), int(state.getCurrentProcessingTimeMs())
        total, index, due = map(int, state.get) if state.exists else (0, 0, 0)
        if due and now >= due:
            yield pd.DataFrame({"window_end_ms": [end], "pane_index": [index], "fire_time_ms": [now], "value": [total]})
            index, due = index + 1, 0
        closed = int(state.getCurrentWatermarkMs()) + closing >= end + lateness_ms
        if not closed and not state.hasTimedOut:
            added = sum(int(rows["n"].sum()) for rows in batches)
            if added:
                total, due = total + added, due or now + delay_ms
        if not closed or due:
            state.update((total, index, due))
            state.setTimeoutDuration(due - now if due else closing)
        elif state.exists:
            state.remove()

    return handle


def fire_stream_after_delay(
    rows: DataFrame, event_col: str, window_seconds: float, lateness_seconds: float, delay_seconds: float
) -> DataFrame:
    """Cumulative row counts per window, each fired ``delay_seconds`` after its pane's first row arrived.

    The first row to arrive after a firing opens the next pane.  Rows are accepted
    while the watermark is below their window end plus the lateness.  Returns
    ``window_end``, ``pane_index``, ``fire_time`` and ``value``.
    """
    window_ms = int(round(window_seconds * 1000))
    lateness_ms = int(round(lateness_seconds * 1000))
    panes = (
        window_row_counts(rows, event_col, window_seconds)
        .withWatermark("event_time", f"{(window_ms + lateness_ms) / 1000.0} seconds")
        .groupBy("window_end_ms")
        .applyInPandasWithState(
            _delay_handler(window_ms, lateness_ms, int(round(delay_seconds * 1000))),
            "window_end_ms long, pane_index long, fire_time_ms long, value long",
            "total long, next_index long, due_ms long",
            "append",
            GroupStateTimeout.ProcessingTimeTimeout,
        )
    )
    return panes.select(
        F.timestamp_millis("window_end_ms").alias("window_end"),
        "pane_index",
        F.timestamp_millis("fire_time_ms").alias("fire_time"),
        "value",
    )


def merge_salted_panes(panes: DataFrame, window_col: str = "window_end") -> DataFrame:
    """Add up the shares of salted keys into one pane sequence per window (batch read).

    Shares fired by the same micro-batch with the same timing form one pane;
    ``value`` is the cumulative sum of deltas, ``pane_index`` the position.
    """
    shares = panes.groupBy(window_col, "fire_time", "fire_watermark", "timing").agg(F.sum("delta").alias("delta"))
    order = F.when(F.col("timing") == EARLY, 0).when(F.col("timing") == ON_TIME, 1).otherwise(2)
    w = Window.partitionBy(window_col).orderBy("fire_time", order)
    return shares.select(
        window_col,
        (F.row_number().over(w) - 1).cast("bigint").alias("pane_index"),
        "timing",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("value"),
        "delta",
        "fire_watermark",
    )


def mark_final_panes(panes: DataFrame, window_cols: list[str]) -> DataFrame:
    """Add ``is_final`` to an appended pane table (batch read): the highest ``pane_index`` of each window.

    An append-only stream cannot flag a pane as final when it fires, because
    a later batch may still add late rows; once the lateness has passed, the
    last pane written is final.
    """
    last = F.max("pane_index").over(Window.partitionBy(*window_cols))
    return panes.withColumn("is_final", F.col("pane_index") == last)
