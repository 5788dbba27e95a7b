"""Shuffle a collection that doesn't fit in memory into shards, in two passes.

The first pass scatters the rows into buckets by a seeded hash, as many as it
takes for each to fit in memory.  The second shuffles each bucket with
Fisher-Yates (Spark's ``shuffle``).  The buckets, one after another, are a random
order of all rows, which is cut into shards whose row counts differ by one at
most.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import broadcast_if_small
from eventide.sources import read_table

BUCKET_BYTES = 32 << 20
N_SHARDS = 24


def shuffle_into_shards(
    docs: DataFrame, n_shards: int = N_SHARDS, seed: int = 0, bucket_bytes: int = BUCKET_BYTES, text_col: str = "text"
) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the row's place in its shard, from 0).

    Every row gets one place; repeated rows get one each.  Rows that are equal
    in every column share a bucket, which must hold them all.  The same rows,
    seed and bucket size give the same places.  Columns named ``shard`` or
    ``slot`` are replaced.
    """
    docs = docs.drop("shard", "slot")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    n_rows, n_bytes = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()
    n_buckets = max(1, math.ceil(n_bytes / bucket_bytes))
    hashed = docs.select(row.alias("row")).withColumn("key", F.xxhash64(F.lit(seed), "row"))
    scattered = hashed.withColumn("bucket", F.pmod("key", F.lit(n_buckets)).cast("int"))

    # One row a bucket: a short running sum.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = scattered.groupBy("bucket").agg(F.count("*").alias("n"))
    starts = starts.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))

    # Sorted first: the shuffle then draws alike when a lost task runs again.
    packed = (
        scattered.repartition(n_buckets, "bucket")
        .sortWithinPartitions("bucket", "key")
        .groupBy("bucket")
        .agg(F.collect_list("row").alias("rows"))
    )
    shuffled = packed.select("bucket", F.shuffle("rows", seed).alias("rows"))
    placed = shuffled.join(broadcast_if_small(starts, 1_000_000), "bucket").select(
        "start", F.posexplode("rows").alias("at", "row")
    )
    place = F.col("start") + F.col("at")
    shard = F.expr(f"CAST((start + at) * {n_shards} DIV {max(1, n_rows)} AS INT)")
    first = F.expr(f"(shard * {n_rows}L + {n_shards - 1}) DIV {n_shards}")
    return placed.select("row", place.alias("place"), shard.alias("shard")).select(
        "row.*", "shard", (F.col("place") - first).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str, mode: str = "error") -> None:
    """Write a folder for each shard, its rows in the order of their slots within each file."""
    sharded.sortWithinPartitions("shard", "slot").write.mode(mode).partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, with the size and checksum of its text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    text = F.coalesce(F.col("text"), F.lit(""))
    return shuffle_into_shards(docs).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
