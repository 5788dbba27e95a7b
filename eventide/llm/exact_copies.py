"""Exact deduplication with an extendible-hash index kept in shared files.

Texts are indexed by a 64-bit hash.  A directory maps the leading bits of the hash
to buckets; it doubles (uses one bit more) wherever a bucket would exceed its size,
so bucket sizes stay even.  Each bucket has one owner task, which reads its texts in
the order of their hashes, chains texts that share a hash, and compares bytes to
tell copies from collisions.  The index is written to the shared checkpoint folder,
and every document then finds its entry there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import broadcast_if_small, cut_lineage
from eventide.sources import read_table

BUCKET_BYTES = 32 << 20
SPARE_BITS = 4  # how far a bucket can split beyond the even case

INDEX_TYPE = "key long, chain long, sha256 string, keep_id long, group_size long"


def directory(texts: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Map leading hash bits (``cell``) to buckets (``depth`` and ``prefix``).

    ``texts`` has ``key`` and ``bytes``.  A cell belongs to the widest bucket
    around it that isn't overfull.  Copies of one text count once, as the
    index holds them once; a single text may exceed a bucket by itself.
    """
    sizes = cut_lineage(texts.groupBy("key").agg(F.max("bytes").alias("bytes")))
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    bits = max(1, math.ceil(math.log2(max(1, total / bucket_bytes))) + SPARE_BITS)
    cells = sizes.groupBy(F.shiftrightunsigned("key", 64 - bits).alias("cell")).agg(F.sum("bytes").alias("bytes"))
    depths = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    depths = depths.withColumn("prefix", F.expr(f"shiftright(cell, {bits} - depth)"))
    fits = depths.groupBy("depth", "prefix").agg(F.sum("bytes").alias("held"))
    fits = fits.where((F.col("held") <= bucket_bytes) | (F.col("depth") == bits))
    found = depths.join(fits, ["depth", "prefix"]).groupBy("cell").agg(F.min(F.struct("depth", "prefix")).alias("bucket"))
    return found.withColumn("bits", F.lit(bits))


def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send each text of a batch to its owner once, however many copies there are."""
    for batch in batches:
        groups = pa.Table.from_batches([batch]).group_by(["key", "text"])
        found = groups.aggregate([("id", "max"), ("id", "count", pc.CountOptions(mode="all"))])
        found = found.select(["key", "text", "id_max", "id_count"]).rename_columns(["key", "text", "keep_id", "n"])
        yield from found.to_batches()


def own_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build the index entries of a task's buckets from rows in the order of their keys."""
    key, chain = None, {}

    def entries() -> list[tuple]:
        return [(key, i, sha256(text).hexdigest(), *found) for i, (text, found) in enumerate(chain.items())]

    for batch in batches:
        out = []
        for k, text, keep_id, n in zip(*[batch.column(c).to_pylist() for c in ("key", "text", "keep_id", "n")]):
            if k != key:
                out += entries()
                key, chain = k, {}
            best, total = chain.get(text, (None, 0))
            ids = [i for i in (best, keep_id) if i is not None]
            chain[text] = (max(ids, default=None), total + n)
        yield _index_rows(out)
    yield _index_rows(entries())


def _index_rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    columns = list(zip(*rows)) if rows else [[]] * 5
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in INDEX_TYPE.split(", ")])


def build_index(keyed: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The index over rows of ``id``, ``key`` and ``text`` (bytes): an entry for each different text."""
    buckets = cut_lineage(directory(keyed.select("key", F.octet_length("text").alias("bytes")), bucket_bytes))
    n_buckets, bits = buckets.agg(F.count_distinct("bucket"), F.max("bits")).first()
    entries = keyed.mapInArrow(collapse, "key long, text binary, keep_id long, n long")
    cell = F.shiftrightunsigned("key", 64 - (bits or 1))
    owned = entries.withColumn("cell", cell).join(broadcast_if_small(buckets.select("cell", "bucket")), "cell")
    owned = owned.repartition(max(1, n_buckets), "bucket").sortWithinPartitions("key")
    return cut_lineage(owned.select("key", "text", "keep_id", "n").mapInArrow(own_buckets, INDEX_TYPE))


def find_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    copies_col: str = "copies",
    key: Column | None = None,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Add which of the documents with the same text stays: the one with the largest id.

    ``copies_col`` is a struct of ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` and replaces a column of the same name.  Texts are equal if
    their bytes are; null counts as empty.  Rows that share id and text are
    all marked as kept if their id is.  ``key`` is the 64-bit hash to index by.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    key = F.xxhash64(text) if key is None else key
    keyed = docs.select(F.col(id_col).cast("bigint").alias("id"), key.alias("key"), text.cast("binary").alias("text"))
    index = build_index(keyed, bucket_bytes).select(F.struct("*").alias("__entry"))
    found = docs.withColumn("__key", key).withColumn("__sha256", F.sha2(text.cast("binary"), 256)).join(
        index, (F.col("__key") == F.col("__entry.key")) & (F.col("__sha256") == F.col("__entry.sha256"))
    )
    copies = F.struct(
        "__entry.keep_id",
        "__entry.group_size",
        F.col(id_col).eqNullSafe(F.col("__entry.keep_id")).alias("kept"),
        F.col("__sha256").alias("text_sha256"),
    )
    return found.withColumn(copies_col, copies).select(*[f"`{c}`" for c in docs.columns if c != copies_col], copies_col)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of those with the same text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_copies(docs).select("doc_id", "copies.*")
