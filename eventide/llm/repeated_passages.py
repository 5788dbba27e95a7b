"""Substring deduplication by parsing documents relative to the text before them.

A relative Lempel-Ziv parse writes a document as factors: stretches that occur in
reference text, here in any document with a smaller id or earlier in the same one.
Factors shorter than ``MIN_WORDS`` are left as plain text; the words of the others go.

The reference is indexed in blocks.  Every stretch of ``MIN_WORDS`` words (a window)
has an anchor, the least hash of the short word runs inside, and the anchor names
the block that indexes the window.  So equal windows meet in one block wherever
they are, and neighbouring windows mostly travel together.  Each block parses what
it receives in document order and extends a factor while window after window is
known.  Factors may end where the next anchor takes over; as a window is looked up at
every word, those edges are checked too, and the parts are joined in the document.

Text around a common phrase can send millions of different windows to one anchor.
Such anchors are found beforehand, and each of their windows gets a block of its own,
named by its whole hash: equal windows still meet, and the others spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.words import mix, window_hashes, windows_inside, word_blocks
from eventide.sources import read_table

MIN_WORDS = 20
ANCHOR_WORDS = 4
HASH_BYTES = 6  # of a window, beside the 8 of its anchor
CHUNK_WINDOWS = 500_000
BLOCK_WINDOWS = 50_000  # anchors with more windows are split
COUNTED = 64  # one window in so many is counted to find them

WINDOWS_TYPE = "anchor long, id long, start int, n int, hashes binary"
FACTORS_TYPE = "id long, start int, n int"


def anchors(hashes: np.ndarray, size: int) -> np.ndarray:
    """For each window of ``size`` words, the least hash of the ``ANCHOR_WORDS``-word runs in it."""
    least = window_hashes(hashes, min(ANCHOR_WORDS, size))
    width, reach = 1, size - min(ANCHOR_WORDS, size) + 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


def _runs(*changes: np.ndarray) -> np.ndarray:
    """Where runs start, given for each element after the first whether it starts one."""
    return np.flatnonzero(np.concatenate([[True], np.logical_or.reduce(changes)]))


def count_anchors(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Count the windows of each anchor, over one window in ``COUNTED``."""
    for batch in batches:
        for block in word_blocks(batch.column(0)):
            if len(block.hashes) >= size:
                windows = window_hashes(block.hashes, size)
                at = windows_inside(block.first, size) & (windows % np.uint64(COUNTED) == 0)
                _, first = np.unique(windows[at], return_index=True)
                anchor, n = np.unique(anchors(block.hashes, size)[at][first], return_counts=True)
                yield pa.record_batch([pa.array(anchor.view(np.int64)), pa.array(n)], ["anchor", "n"])


def send_windows(batches: Iterator[pa.RecordBatch], size: int, split: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Send each window of the texts to the block of its anchor, neighbours in one row.

    Windows of the anchors in ``split`` (sorted) go to blocks named by their own hash.

    Of windows repeated within a megabyte of text, only the first is sent.  The
    others are factors already and travel as rows without hashes, so a
    passage found in every document doesn't flood its block.
    """
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for block in word_blocks(batch.column(1)):
            at = np.flatnonzero(windows_inside(block.first, size)) if len(block.hashes) >= size else []
            if not len(at):
                continue
            windows, anchor = window_hashes(block.hashes, size)[at], anchors(block.hashes, size)[at]
            if len(split):
                large = split[np.minimum(np.searchsorted(split, anchor), len(split) - 1)] == anchor
                anchor = np.where(large, windows, anchor)
            owner = block.owner()[at]
            doc, start = ids[block.row + owner], at - block.first[owner]
            order = np.lexsort((start, doc, windows))
            first = order[np.maximum.accumulate(np.where(np.r_[True, np.diff(windows[order]) != 0], np.arange(len(order)), 0))]
            known = np.zeros(len(at), bool)
            known[order] = (doc[first] != doc[order]) | (start[first] != start[order])
            anchor[known] = mix(doc[known].view(np.uint64))  # any block will do
            edge = _runs(np.diff(at) != 1, np.diff(owner) != 0, np.diff(known), (np.diff(anchor) != 0) & ~known[1:])
            n = np.diff(np.append(edge, len(at)))
            sent = np.where(known[edge], 0, n)
            data = np.ascontiguousarray(windows[~known].view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES])
            offsets = np.concatenate([[0], np.cumsum(sent) * HASH_BYTES]).astype(np.int32)
            hashes = pa.Array.from_buffers(pa.binary(), len(edge), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            columns = [anchor[edge].view(np.int64), doc[edge], start[edge].astype(np.int32), n.astype(np.int32)]
            yield pa.record_batch([*map(pa.array, columns), hashes], ["anchor", "id", "start", "n", "hashes"])


def parse_block(rows: pa.Table) -> pa.RecordBatch:
    """Factors among windows that come sorted by anchor, document and start."""
    anchor, doc, start, n = [rows.column(i).to_numpy() for i in range(4)]
    hashes = rows.column(4).combine_chunks()
    lengths = np.diff(np.frombuffer(hashes.buffers()[1], np.int32)[hashes.offset : hashes.offset + len(hashes) + 1])
    lengths = lengths // HASH_BYTES
    done = lengths == 0
    row = np.repeat(np.arange(len(n)), lengths)
    step = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    keys = np.zeros((len(row), 8), np.uint8)
    keys[:, 8 - HASH_BYTES :] = np.frombuffer(b"".join(hashes.to_pylist()), np.uint8).reshape(-1, HASH_BYTES)
    keys = keys.view(np.uint64).ravel() ^ mix(anchor.view(np.uint64))[row]
    begin = start[row] + step
    order = np.argsort(keys, kind="stable")
    new = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])[: len(order)]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    known = np.zeros(len(row), bool)
    known[order] = (doc[row[first]] != doc[row[order]]) | (begin[first] != begin[order])
    found = np.flatnonzero(known)
    edge = _runs(np.diff(found) != 1, np.diff(row[found]) != 0) if len(found) else found
    length = np.diff(np.append(edge, len(found)))
    columns = [
        np.concatenate([doc[done], doc[row[found[edge]]]]),
        np.concatenate([start[done], begin[found[edge]]]).astype(np.int32),
        np.concatenate([n[done], length]).astype(np.int32),
    ]
    return pa.record_batch([pa.array(c) for c in columns], ["id", "start", "n"])


def parse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse a task's index blocks a few anchors at a time."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.column(4).nbytes // HASH_BYTES
        if size < CHUNK_WINDOWS:
            continue
        rows = pa.Table.from_batches(held)
        anchor = rows.column(0).to_numpy()
        cut = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
        if cut:
            yield parse_block(rows.slice(0, cut))
            held = rows.slice(cut).to_batches()
            size = sum(b.column(4).nbytes for b in held) // HASH_BYTES
    if held:
        yield parse_block(pa.Table.from_batches(held))


def cut_factors(texts: pa.Array, factors: pa.Array, size: int) -> pa.Array:
    """Remove the words of each text's factors: word counts, and the words that stay, joined by spaces."""
    total, removed, kept = [], [], []
    for block in word_blocks(texts):
        gone = np.zeros(len(block.hashes) + 1, np.int64)
        for i in range(len(block)):
            first, end = block.first[i], block.first[i + 1]
            own = factors[block.row + i]
            if own.is_valid and len(own.values):
                start = first + own.values.field(0).to_numpy()
                np.add.at(gone, np.minimum(start, end), 1)
                np.add.at(gone, np.minimum(start + own.values.field(1).to_numpy() + size - 1, end), -1)
        stays = np.cumsum(gone)[:-1] == 0
        whole = block.data.tobytes()
        starts, ends = block.starts[stays].tolist(), block.ends[stays].tolist()
        upto = np.concatenate([[0], np.cumsum(stays)])[block.first].tolist()
        for a, b in zip(upto[:-1], upto[1:]):
            kept.append(b" ".join([whole[x:y] for x, y in zip(starts[a:b], ends[a:b])]))
        total += np.diff(block.first).tolist()
        removed += (np.diff(block.first) - np.diff(upto)).tolist()
    columns = [pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
    return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "text"])


def large_anchors(texts: DataFrame, size: int) -> np.ndarray:
    """Anchors of more than about ``BLOCK_WINDOWS`` different windows, sorted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_anchors(batches, size)

    counts = texts.select("text").mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    large = counts.where(F.col("n") > BLOCK_WINDOWS // COUNTED).select("anchor").toArrow()
    return np.sort(large.column(0).to_numpy().view(np.uint64))


def find_factors(texts: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Factors of each text: runs of ``n`` windows from word ``start`` that all occur earlier.

    ``texts`` has ``id`` and ``text``.  A factor spans ``n + min_words - 1`` words.
    """

    split = large_anchors(texts, min_words)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return send_windows(batches, min_words, split)

    windows = texts.select("id", "text").mapInArrow(send, WINDOWS_TYPE)
    blocks = windows.repartition("anchor").sortWithinPartitions("anchor", "id", "start")
    return blocks.mapInArrow(parse_blocks, FACTORS_TYPE)


def cut_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", cut_col: str = "cut", min_words: int = MIN_WORDS
) -> DataFrame:
    """Add each text without the passages that occur earlier.

    ``cut_col`` is a struct of ``n_words``, ``n_removed`` and ``text`` (the words that
    stay, joined by one space) and replaces a column of the same name.  A word goes
    if a run of ``min_words`` words around it occurs in a document with a smaller id, or
    earlier in its own; all runs are judged on the texts as given.  Null counts
    as an empty text.  Rows that share an id are one document, and a missing id
    comes before all others.
    """
    doc_id = F.coalesce(F.col(f"`{id_col}`").cast("bigint"), F.lit(-(2**63)))
    text = F.col(f"`{text_col}`").cast("string")
    factors = find_factors(docs.select(doc_id.alias("id"), text.alias("text")), min_words)
    factors = factors.groupBy(F.col("id").alias("__id")).agg(F.collect_list(F.struct("start", "n")).alias("__factors"))
    joined = docs.join(factors, doc_id == F.col("__id"), "left")

    def cut(texts: pa.Array, factors: pa.Array) -> pa.Array:
        return cut_factors(texts, factors, min_words)

    result = F.arrow_udf(cut, "struct<n_words:bigint,n_removed:bigint,text:string>")(text, F.col("__factors"))
    return joined.withColumn(cut_col, result).select(*[f"`{c}`" for c in docs.columns if c != cut_col], cut_col)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier passages, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cut = cut_repeated_passages(docs)
    return cut.select("doc_id", "cut.n_words", "cut.n_removed", F.sha2(F.col("cut.text").cast("binary"), 256).alias("kept_sha256"))
