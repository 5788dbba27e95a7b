"""Event-time panes of a micro-batched stream, computed from its archived input.

A streaming job reads messages in arrival order, cut into micro-batches.  The
watermark of batch ``b``, ``W(b)``, is the largest event time seen in earlier
batches (none for the first).  For a tumbling window ending at ``E`` and an
allowed lateness ``L``, a message of batch ``b`` is

* ``on_time`` if ``W(b)`` is null or ``W(b) < E``,
* ``late``    if ``E <= W(b) < E + L``,
* ``dropped`` otherwise.

The window fires an ``ON_TIME`` pane holding all on-time messages, then one
``LATE`` pane for every later batch that adds late messages, each pane
cumulative.  A window whose messages were all late starts with a ``LATE`` pane.

These functions compute exactly what such a stream appends, as one batch job
over the archive: for audits, back-fills, lateness tuning and for checking a
live job.  The plan is

1. ``window_cells``: rows pre-aggregated per ``(batch, window, *keys)`` with
   map-side combining.  Every row of a cell shares its batch's watermark and
   its window, hence its status, so later steps handle one row per cell and a
   hot window shrinks to one row per batch before any shuffle.
2. ``batch_watermarks``: the maximum event time per batch, then a running
   maximum over batches.  That table has one row per batch (per hour of
   arrival), so its size is bounded by the time span, not by the data;
   it is computed first, counted, and broadcast if it is small; otherwise the
   join shuffles.
3. ``classify_cells`` / ``classify_lateness``: a join on the batch key and
   column arithmetic give each cell (or row) its status.
4. ``fire_panes``: window functions over each window's few batch rows turn
   statuses into cumulative panes and deltas.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.times import add_seconds, window_start
from eventide.session import broadcast_if_small

EARLY = "EARLY"
ON_TIME = "ON_TIME"
LATE = "LATE"


def assign_batches(df: DataFrame, arrival_col: str, batch_seconds: float = 3600, batch_col: str = "batch") -> DataFrame:
    """Add the micro-batch of each row: the start of its arrival-time bucket."""
    return df.withColumn(batch_col, window_start(F.col(arrival_col), batch_seconds))


def batch_watermarks(
    df: DataFrame,
    batch_col: str,
    event_col: str,
    contributes: str | None = None,
    watermark_col: str = "watermark",
) -> DataFrame:
    """``(batch, watermark)``: the largest event time of contributing rows in earlier batches.

    Every batch present in ``df`` gets a row, including batches whose rows do
    not contribute.  ``contributes`` names a boolean column; rows where it is
    false (or the event time is null) do not move the watermark.
    """
    ev = F.col(event_col)
    if contributes is not None:
        ev = F.when(F.col(contributes), ev)
    per_batch = df.groupBy(batch_col).agg(F.max(ev).alias("_batch_max"))
    earlier = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    return broadcast_if_small(per_batch.select(batch_col, F.max("_batch_max").over(earlier).alias(watermark_col)))


def with_watermarks(
    df: DataFrame,
    batch_col: str,
    event_col: str,
    contributes: str | None = None,
    watermark_col: str = "watermark",
) -> DataFrame:
    """``df`` with the watermark of each row's batch attached."""
    marks = batch_watermarks(df, batch_col, event_col, contributes, watermark_col)
    return df.join(marks, on=batch_col, how="left")


def classify_windows(
    df: DataFrame,
    watermark_col: str,
    window_seconds: float,
    lateness_seconds: float,
    start_col: str = "window_start",
) -> DataFrame:
    """Add ``window_end`` and ``status`` (on_time / late / dropped) for rows that carry a window start."""
    df = df.withColumn("window_end", add_seconds(F.col(start_col), window_seconds))
    w = F.col(watermark_col)
    end = F.col("window_end")
    status = (
        F.when(end.isNull(), F.lit(None).cast("string"))
        .when(w.isNull() | (w < end), F.lit("on_time"))
        .when(w < add_seconds(end, lateness_seconds), F.lit("late"))
        .otherwise(F.lit("dropped"))
    )
    return df.withColumn("status", status)


def classify_lateness(
    df: DataFrame,
    event_col: str,
    watermark_col: str,
    window_seconds: float,
    lateness_seconds: float,
) -> DataFrame:
    """Add ``window_start``, ``window_end`` and ``status`` (on_time / late / dropped) to rows.

    Rows with a null event time get null window columns and a null status.
    """
    df = df.withColumn("window_start", window_start(F.col(event_col), window_seconds))
    return classify_windows(df, watermark_col, window_seconds, lateness_seconds)


def window_cells(
    rows: DataFrame,
    batch_col: str,
    event_col: str,
    window_seconds: float,
    keys: list[str] | None = None,
    counted: str | None = None,
    sums: list[str] | None = None,
    mover: str | None = None,
) -> DataFrame:
    """Pre-aggregate rows into one cell per ``(batch, window_start, *keys)``.

    All rows of a cell share their batch's watermark and their window, so
    they share a lateness status: counting cells instead of rows gives the
    same panes while each later step handles one row per cell.  Columns:
    ``n`` (counted rows), one sum per ``sums`` column (over counted rows;
    null when all are null) and ``_mover_max`` (largest event time of the
    rows that move the watermark, all rows by default).
    """
    is_counted = F.col(counted) if counted else F.lit(True)
    ev = F.col(event_col)
    moves = F.col(mover) if mover else F.lit(True)
    with_window = rows.where(ev.isNotNull()).withColumn("window_start", window_start(ev, window_seconds))
    return with_window.groupBy(batch_col, "window_start", *(keys or [])).agg(
        F.count(F.when(is_counted, 1)).alias("n"),
        *[F.sum(F.when(is_counted, F.col(c))).alias(c) for c in sums or []],
        F.max(F.when(moves, ev)).alias("_mover_max"),
    )


def classify_cells(
    cells: DataFrame,
    window_seconds: float,
    lateness_seconds: float,
    batch_col: str = "batch",
    marks: DataFrame | None = None,
) -> DataFrame:
    """Cells with counted rows, their batch ``watermark``, ``window_end`` and ``status``.

    ``marks`` (``batch, watermark``) defaults to the watermarks implied by the
    cells' own ``_mover_max``.
    """
    if marks is None:
        marks = batch_watermarks(cells, batch_col, "_mover_max")
    joined = cells.where(F.col("n") > 0).join(marks, on=batch_col, how="left")
    return classify_windows(joined, "watermark", window_seconds, lateness_seconds)


def fire_panes(
    classified: DataFrame,
    window_cols: list[str],
    batch_col: str = "batch",
    status_col: str = "status",
    measure: str | None = None,
    early: bool = False,
) -> DataFrame:
    """The panes each window fires, from classified rows.

    Returns ``window_cols`` plus ``pane_index`` (bigint, from 0), ``timing``
    (``ON_TIME`` / ``LATE``), ``value`` (cumulative), ``delta`` (added since
    the window's previous pane) and ``is_final`` (the window's last pane).
    ``value`` counts accepted rows, or sums ``measure`` when given (null when
    every summed value so far is null).

    With ``early``, every batch that adds on-time rows first fires a cumulative
    ``EARLY`` pane; the ``ON_TIME`` pane then adds nothing.
    """
    st = F.col(status_col)
    one = F.lit(1) if measure is None else F.col(measure)
    acc = classified.where(st.isin("on_time", "late"))
    per_batch = acc.groupBy(*window_cols, batch_col).agg(
        F.sum(F.when(st == "on_time", one)).alias("_on"),
        F.sum(F.when(st == "late", one)).alias("_late"),
        F.max(F.when(st == "on_time", 1)).alias("_has_on"),
        F.max(F.when(st == "late", 1)).alias("_has_late"),
    )
    whole = Window.partitionBy(*window_cols)
    ordered = Window.partitionBy(*window_cols).orderBy(batch_col)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_late_batch = F.col("_has_late").isNotNull()
    staged = per_batch.select(
        *window_cols,
        F.count("_has_on").over(whole).alias("_on_batches"),
        F.count("_has_on").over(running).alias("_on_rank"),
        F.sum("_on").over(running).alias("_on_cum"),
        F.col("_on"),
        F.col("_has_on").isNotNull().alias("_is_on_batch"),
        F.sum("_on").over(whole).alias("_on_total"),
        F.max("_has_on").over(whole).isNotNull().alias("_window_has_on"),
        F.sum(F.when(is_late_batch, 1).otherwise(0)).over(whole).alias("_late_batches"),
        F.row_number().over(ordered).alias("_rn"),
        F.sum(F.when(is_late_batch, 1).otherwise(0)).over(running).alias("_late_rank"),
        F.sum("_late").over(running).alias("_late_cum"),
        is_late_batch.alias("_is_late_batch"),
        F.col("_late"),
    )
    n_early = F.col("_on_batches") if early else F.lit(0).cast("bigint")
    offset = n_early + F.when(F.col("_window_has_on"), 1).otherwise(0)
    n_panes = offset + F.col("_late_batches")
    early_pane = F.struct(
        (F.col("_on_rank") - 1).alias("pane_index"),
        F.lit(EARLY).alias("timing"),
        F.col("_on_cum").alias("value"),
        F.col("_on").alias("delta"),
    )
    on_pane = F.struct(
        n_early.alias("pane_index"),
        F.lit(ON_TIME).alias("timing"),
        F.col("_on_total").alias("value"),
        (F.col("_on_total") - F.col("_on_total") if early else F.col("_on_total")).alias("delta"),
    )
    late_index = (F.col("_late_rank") - 1 + offset).cast("bigint")
    cumulative = (
        F.when(F.col("_on_total").isNull(), F.col("_late_cum"))
        .when(F.col("_late_cum").isNull(), F.col("_on_total"))
        .otherwise(F.col("_on_total") + F.col("_late_cum"))
    )
    late_pane = F.struct(
        late_index.alias("pane_index"),
        F.lit(LATE).alias("timing"),
        cumulative.alias("value"),
        F.col("_late").alias("delta"),
    )
    # A batch row yields the window's ON_TIME pane if it is the window's first,
    # and an EARLY or LATE pane for the rows that the batch added.
    panes = [
        F.when((F.col("_rn") == 1) & F.col("_window_has_on"), on_pane),
        F.when(F.col("_is_late_batch"), late_pane),
    ]
    if early:
        panes.append(F.when(F.col("_is_on_batch"), early_pane))
    panes = F.array_compact(F.array(*panes))
    exploded = staged.select(*window_cols, n_panes.alias("_n_panes"), F.explode(panes).alias("p"))
    return exploded.select(
        *window_cols,
        F.col("p.pane_index").alias("pane_index"),
        F.col("p.timing").alias("timing"),
        F.col("p.value").alias("value"),
        F.col("p.delta").alias("delta"),
        (F.col("p.pane_index") == F.col("_n_panes") - 1).alias("is_final"),
    )


def fire_after_count(classified: DataFrame, late_count: int, batch_col: str = "batch") -> DataFrame:
    """Cumulative panes whose late rows wait until a window has ``late_count`` of them in no pane.

    The ``ON_TIME`` pane is that of :func:`fire_panes`.  A batch that brings the number of
    waiting late rows to ``late_count`` fires one ``LATE`` pane with all of them, and
    those left when the lateness ends fire a last one.  ``classified`` has
    ``window_end``, ``status`` and the row count ``n``.  Returns ``window_end,
    pane_index, timing, value``.

    A window's late batches are walked in order, as one array: one number for each
    batch within the allowed lateness, however many rows there are.
    """
    on_time, late = F.col("status") == "on_time", F.col("status") == "late"
    per_batch = classified.where(on_time | late).groupBy("window_end", batch_col).agg(
        F.sum(F.when(on_time, F.col("n"))).alias("on_time"), F.sum(F.when(late, F.col("n"))).alias("late")
    )
    late_batch = F.when(F.col("late").isNotNull(), F.struct(batch_col, F.col("late").alias("n")))
    windows = per_batch.groupBy("window_end").agg(
        F.sum("on_time").alias("on_time"), F.array_sort(F.collect_list(late_batch)).alias("batches")
    )

    def pane(timing: str, value: Column) -> Column:
        return F.array(F.struct(F.lit(timing).alias("timing"), value.alias("value")))

    def add(state: Column, arrived: Column) -> Column:
        total, waiting = state["total"] + arrived["n"], state["waiting"] + arrived["n"]
        fires = waiting >= late_count
        return F.struct(
            total.alias("total"),
            F.when(fires, F.lit(0).cast("bigint")).otherwise(waiting).alias("waiting"),
            F.when(fires, F.concat(state["panes"], pane(LATE, total))).otherwise(state["panes"]).alias("panes"),
        )

    first = pane(ON_TIME, F.col("on_time"))
    start = F.struct(
        F.coalesce("on_time", F.lit(0).cast("bigint")).alias("total"),
        F.lit(0).cast("bigint").alias("waiting"),
        F.when(F.col("on_time").isNotNull(), first).otherwise(F.slice(first, 1, 0)).alias("panes"),
    )
    fired = F.aggregate(
        "batches", start, add, lambda s: F.when(s["waiting"] > 0, F.concat(s["panes"], pane(LATE, s["total"]))).otherwise(s["panes"])
    )
    panes = windows.select("window_end", F.posexplode(fired).alias("pane_index", "pane"))
    return panes.select("window_end", F.col("pane_index").cast("bigint").alias("pane_index"), "pane.timing", "pane.value")


def _opening_marker(delay: int):
    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Set ``opened`` in rows that come sorted by window and arrival."""
        window, opened = None, 0
        for rows in batches:
            windows, arrivals = rows["window"].to_numpy(), rows["arrival"].to_numpy()
            marks, at = np.zeros(len(rows), np.int64), 0
            for stop in [*np.flatnonzero(np.diff(windows)) + 1, len(rows)]:
                while at < stop:
                    if windows[at] != window or arrivals[at] >= opened + delay:
                        window, opened = windows[at], arrivals[at]
                    after = at + np.searchsorted(arrivals[at:stop], opened + delay)
                    marks[at:after], at = opened, after
            yield rows.assign(opened=marks)

    return mark


def mark_openings(arrivals: DataFrame, delay: int) -> DataFrame:
    """Add when the pane of each arrival ``opened``, if panes fire ``delay`` after they opened.

    ``arrivals`` has ``window``, ``arrival`` (in the unit of the delay), the row count ``n``
    and ``late``.  Where a pane opens depends on where the one before did, so each
    window's arrivals are walked in order.  They stream through in Arrow batches.
    """
    ordered = arrivals.select("window", "arrival", "n", "late").repartition("window")
    ordered = ordered.sortWithinPartitions("window", "arrival")
    return ordered.mapInPandas(_opening_marker(delay), "window long, arrival long, n long, late boolean, opened long")


def fire_after_delay(classified: DataFrame, delay_seconds: float) -> DataFrame:
    """Panes that fire ``delay_seconds`` after the first message they hold.

    ``classified`` has ``window_end``, ``arrival_ms``, ``status`` and the row count
    ``n``.  The first message to arrive after a firing opens the window's next
    pane.  Returns ``window_end, pane_index, fire_time, timing, value``; ``value``
    is cumulative and ``timing`` is ``LATE`` once a pane adds late messages.
    Messages without an arrival time fire nothing and are left out.
    """
    delay_ms = int(round(delay_seconds * 1000))
    rows = classified.where(F.col("status").isin("on_time", "late") & F.col("arrival_ms").isNotNull()).select(
        F.unix_millis("window_end").alias("window"), F.col("arrival_ms").alias("arrival"), "n", (F.col("status") == "late").alias("late")
    )
    marked = mark_openings(rows, delay_ms)
    panes = marked.groupBy("window", "opened").agg(F.sum("n").alias("n"), F.max("late").alias("late"))
    order = Window.partitionBy("window").orderBy("opened")
    return panes.select(
        F.timestamp_millis("window").alias("window_end"),
        (F.row_number().over(order) - 1).cast("bigint").alias("pane_index"),
        F.timestamp_millis(F.col("opened") + delay_ms).alias("fire_time"),
        F.when(F.col("late"), LATE).otherwise(EARLY).alias("timing"),
        F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("value"),
    )
