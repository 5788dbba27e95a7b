"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

1. Every document gets ``N_HASHES`` minima over its word shingles.  Groups of
   them (bands) become lookup keys; of each minimum one bit is kept, packed in a
   signature.
2. Documents that share a band key are compared with the least document there by
   the share of equal bits, corrected for chance.  What is similar enough forms
   loose clusters.
3. Within clusters, documents are compared on their full sets: first with some
   hubs of the cluster, then those still outside the cluster's main group with
   everybody.  Both steps work in blocks of bounded size, and emit only links that
   join what isn't joined yet.

Documents with the same set are represented by one of them throughout.  Two
documents at the threshold share no band with a chance of about 3 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.words import mix, window_hashes, word_blocks
from eventide.session import broadcast_if_small, cut_lineage
from eventide.sources import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 80
N_HASHES = 256
BAND_ROWS = 6
N_BANDS = N_HASHES // BAND_ROWS
# Near copies may meet in a band whose least document is only loosely like them.
# Unrelated documents stay well below this.
LOOSE_SIMILARITY = 0.3
HUBS = 64
BLOCK_SHINGLES = 1_000_000

_RANDOM = np.random.default_rng(1997)
_FACTORS = (_RANDOM.integers(0, 2**32, N_HASHES, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)
_BAND_FACTORS = _RANDOM.integers(1, 2**63, (N_BANDS, BAND_ROWS), dtype=np.uint64) | np.uint64(1)

SIGNATURE_TYPE = "struct<n:bigint,set1:bigint,set2:bigint,bits:array<bigint>,bands:array<bigint>>"


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z read as a-z.

    A text with fewer words than ``size`` has one shingle, all its words; a text
    without words has none.
    """
    for block in word_blocks(texts, lower=True):
        windows = window_hashes(block.hashes, size)
        for first, end in zip(block.first[:-1].tolist(), block.first[1:].tolist()):
            if end - first >= size:
                yield np.unique(windows[first : end - size + 1])
            else:
                yield mix(window_hashes(block.hashes[first:end], max(1, end - first)))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of a set under each hash function."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(N_HASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(low), 256):
        np.minimum(out, (low[start : start + 256, None] * _FACTORS).min(axis=0), out=out)
    return out


def sign(texts: pa.Array, size: int) -> pa.Array:
    """A struct of ``SIGNATURE_TYPE`` for each text: set size, set identity, packed bits and band keys."""
    sets = list(shingle_sets(texts, size))
    low = np.array([minima(s) for s in sets], np.uint32).reshape(-1, N_HASHES)
    bits = np.packbits((low & 1).astype(np.uint8), axis=1).view(np.int64)
    grouped = low[:, : N_BANDS * BAND_ROWS].reshape(-1, N_BANDS, BAND_ROWS).astype(np.uint64)
    bands = mix((grouped * _BAND_FACTORS).sum(axis=2) + np.arange(N_BANDS, dtype=np.uint64)).view(np.int64)
    set1 = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
    set2 = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)

    def rows(table: np.ndarray) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(pa.array(table.ravel()), table.shape[1]).cast(pa.list_(pa.int64()))

    columns = [pa.array([len(s) for s in sets], pa.int64()), pa.array(set1), pa.array(set2), rows(bits), rows(bands)]
    return pa.StructArray.from_arrays(columns, ["n", "set1", "set2", "bits", "bands"])


def loose_links(sets: DataFrame, min_similarity: float = LOOSE_SIMILARITY) -> DataFrame:
    """Link documents (``id``, ``bits``, ``bands``) to the least one that shares a band, if the bits agree enough."""
    banded = sets.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("b"), F.max("id").alias("a"), F.count("*").alias("n"))
    shared = cut_lineage(shared.where("n > 1"))
    # Most shared bands hold two documents, which the summary names; only the others look up their members.
    crowded = broadcast_if_small(shared.where("n > 2").select("band", "b"), 1_000_000)
    links = shared.where("n = 2").select("a", "b").unionByName(banded.join(crowded, "band").select(F.col("id").alias("a"), "b"))
    links = links.where("a > b").distinct()
    words = range(N_HASHES // 64)
    for end in ("a", "b"):
        bits = sets.select(F.col("id").alias(end), *[F.col("bits")[i].alias(f"{end}{i}") for i in words])
        links = links.join(bits, end)
    differing = sum((F.bit_count(F.col(f"a{i}").bitwiseXOR(F.col(f"b{i}"))) for i in words), F.lit(0))
    # Unequal minima still agree in their last bit half of the time.
    return links.where(1 - 2 * differing / N_HASHES >= min_similarity).select("a", "b")


class _Joined:
    """Which documents of a block are linked already."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        while self.parent.setdefault(x, x) != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        self.parent[max(a, b)] = min(a, b)
        return a != b


def compare_block(asked: list[tuple[int, np.ndarray]], members: list[tuple[int, np.ndarray]], min_percent: int) -> list[tuple[int, int]]:
    """Links between asked documents and members whose sets are similar enough, without needless ones."""
    if not asked or not members:
        return []
    ids = np.array([i for i, _ in members])
    sizes = np.array([len(s) for _, s in members])
    shingles = np.concatenate([s for _, s in members])
    owners = np.repeat(np.arange(len(members)), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, owners = shingles[order], owners[order]
    joined, links = _Joined(), []
    for i, wanted in asked:
        first, end = np.searchsorted(shingles, wanted, "left"), np.searchsorted(shingles, wanted, "right")
        counts = end - first
        at = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
        common = np.bincount(owners[at], minlength=len(members))
        similar = 100 * common >= min_percent * (sizes + len(wanted) - common)
        links += [(i, j) for j in ids[similar].tolist() if i != j and joined.join(i, j)]
    return links


def compare_clusters(asked: DataFrame, members: DataFrame, size: int, min_percent: int) -> DataFrame:
    """Confirmed links (``a``, ``b``) between asked documents and the members of their clusters.

    Both have ``cluster``, ``n_blocks``, ``id`` and ``text``; ``asked`` also has ``part``, which
    keeps the number of documents asked at once bounded, and ``n_parts``.
    """
    parts = asked.groupBy("cluster").agg(F.max("n_parts").alias("n_parts"))
    spread = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block")
    questions = asked.select("cluster", "part", spread, F.lit(1).alias("asked"), "id", "text")
    block = F.pmod(F.xxhash64("id"), F.col("n_blocks")).alias("block")
    answers = members.join(parts, "cluster").select(
        "cluster", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)).alias("part"), block, F.lit(0).alias("asked"), "id", "text"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, both = None, ([], [])
        for batch in batches:
            links = []
            keys = zip(*[batch.column(i).to_pylist() for i in range(3)])
            rows = zip(keys, batch.column(3).to_pylist(), batch.column(4).to_pylist(), shingle_sets(batch.column(5), size))
            for k, is_asked, i, shingles in rows:
                if k != key:
                    links += compare_block(both[1], both[0], min_percent)
                    key, both = k, ([], [])
                both[is_asked].append((i, shingles))
            yield _links(links)
        yield _links(compare_block(both[1], both[0], min_percent))

    rows = questions.unionByName(answers).repartition("cluster", "part", "block")
    return rows.sortWithinPartitions("cluster", "part", "block").mapInArrow(compare, "a long, b long")


def _links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    table = np.array(pairs, np.int64).reshape(-1, 2)
    return pa.record_batch([pa.array(table[:, 0]), pa.array(table[:, 1])], ["a", "b"])


def _blocks(shingles: str) -> Column:
    """Into how many blocks a group with so many shingles is cut."""
    return F.ceil(F.sum(shingles) / BLOCK_SHINGLES).cast("int")


def confirmed_links(texts: DataFrame, clusters: DataFrame, size: int, min_percent: int) -> DataFrame:
    """Links on full sets that connect each cluster's documents as all links would.

    ``texts`` has ``id`` and ``text``; ``clusters`` has ``id``, ``n_shingles`` and ``cluster``.
    """
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("n"), _blocks("n_shingles").alias("n_blocks"))
    clusters = broadcast_if_small(clusters.join(sizes, "cluster"), 1_000_000)
    members = cut_lineage(texts.join(clusters, "id"))
    # About HUBS documents of each cluster, all of a small one.
    hub = (F.col("n") <= HUBS) | (F.pmod(F.xxhash64(F.lit("hub"), "id"), F.col("n")) < HUBS)
    hubs = members.where(hub).withColumns({"part": F.lit(0), "n_parts": F.lit(1)})
    links = cut_lineage(compare_clusters(hubs, members, size, min_percent))

    groups = connected_components(links).withColumnRenamed("component", "group")
    large = members.where(F.col("n") > HUBS).drop("text").join(groups, "id", "left")
    large = cut_lineage(large.withColumn("group", F.coalesce("group", "id")))
    main = large.groupBy("cluster", "group").agg(F.count("*").alias("m"))
    main = main.groupBy("cluster").agg(F.max(F.struct("m", "group")).alias("main"))
    outside = large.join(main, "cluster").where(F.col("group") != F.col("main.group"))
    parts = outside.groupBy("cluster").agg(_blocks("n_shingles").alias("n_parts"))
    outside = broadcast_if_small(outside.select("cluster", "id").join(parts, "cluster").select("id", "n_parts"), 1_000_000)
    if outside.isEmpty():
        return links
    asked = members.join(outside, "id").withColumn("part", F.pmod(F.xxhash64("id"), F.col("n_parts")).cast("int"))
    return links.unionByName(cut_lineage(compare_clusters(asked, members, size, min_percent)))


def group_near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_col: str = "near",
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Add the group of near copies that each document belongs to.

    ``group_col`` is a struct of ``n_shingles``, ``component_id`` (the least id
    reachable over links) and ``kept`` (the document has that id); it replaces
    a column of the same name.  Two documents are linked if their shingle sets
    share ``min_percent`` of their union.  Null or empty texts have no
    shingles and are linked to nothing.  Rows that share an id get the same
    group, the least of theirs; rows without an id are left alone and kept.
    """

    def sign_texts(texts: pa.Array) -> pa.Array:
        return sign(texts, shingle_words)

    doc_id = F.col(f"`{id_col}`").cast("bigint")
    texts = docs.select(doc_id.alias("id"), F.col(f"`{text_col}`").cast("string").alias("text")).where("id IS NOT NULL")
    signed = cut_lineage(texts.select("id", F.arrow_udf(sign_texts, SIGNATURE_TYPE)("text").alias("s")).select("id", "s.*"))
    same_set = ["n", "set1", "set2"]
    sets = signed.where("n > 0").groupBy(*same_set).agg(F.min(F.struct("id", "bits", "bands")).alias("least"))
    sets = cut_lineage(sets.select(*same_set, "least.*"))

    clusters = connected_components(loose_links(sets)).withColumnRenamed("component", "cluster")
    clusters = clusters.join(sets.groupBy("id").agg(F.max("n").alias("n_shingles")), "id")
    groups = connected_components(confirmed_links(texts, clusters, shingle_words, min_percent))
    found = sets.select(*same_set, "id").join(groups, "id", "left")
    found = found.select(*same_set, F.coalesce("component", "id").alias("component"))
    near = signed.select("id", *same_set).join(found, same_set, "left")
    near = near.groupBy("id").agg(F.min(F.struct(F.coalesce("component", "id").alias("component"), "n")).alias("near"))
    joined = docs.join(near.withColumnsRenamed({"id": "__id", "near": "__near"}), doc_id == F.col("__id"), "left")
    result = F.struct(
        F.col("__near.n").alias("n_shingles"),
        F.col("__near.component").alias("component_id"),
        F.coalesce(F.col("__id") == F.col("__near.component"), F.lit(True)).alias("kept"),
    )
    return joined.withColumn(group_col, result).select(*[f"`{c}`" for c in docs.columns if c != group_col], group_col)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy group of every document, on shingles of two words."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return group_near_copies(docs, shingle_words=2).select("doc_id", "near.*")
