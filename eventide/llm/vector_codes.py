"""Short codes for vectors: a product quantizer, fitted by Lloyd's rounds over cover trees.

A vector becomes whole numbers and is cut into parts, and each part is coded as the
nearest entry of its position's codebook.  Every task keeps its vectors' parts in cover
trees: a node covers a run of parts that lie within its radius of its centre, and its
children do so within half of it.  If the triangle inequality shows that a node's
nearest entry is nearest for all it covers, the whole run is assigned at once and its sum
comes from running sums.  Only the other nodes are opened, down to single parts, which are
compared exactly.  A round sends no more than one sum per task and codebook entry.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import broadcast_if_small, cut_lineage
from eventide.sources import read_table

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
TREE_SIZE = 512  # vectors of one tree
LEAF_SIZE = 8


def spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of all half-open ranges, one range after another."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Between all points and entries; exact for the whole numbers that :func:`whole_numbers` lets through."""
    return (points**2).sum(1)[:, None] + (entries**2).sum(1) - 2 * (points @ entries.T)


@dataclass
class CoverTrees:
    """Cover trees over one part of many vectors, each node's points side by side."""

    order: np.ndarray  # the vectors' numbers, in the order of the trees
    points: np.ndarray  # their parts, in the same order
    roots: np.ndarray
    centre: np.ndarray  # of each node: a point's place, the radius, and the bounds of its points and children
    radius: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first_child: np.ndarray
    last_child: np.ndarray

    @classmethod
    def plant(cls, points: np.ndarray) -> CoverTrees:
        """One tree for every ``TREE_SIZE`` points."""
        trees, n_nodes = [], 0
        for first in range(0, len(points), TREE_SIZE):
            tree = cover_tree(points[first : first + TREE_SIZE])
            for name in ("order", "centre", "start", "end"):
                setattr(tree, name, getattr(tree, name) + first)
            for name in ("roots", "first_child", "last_child"):
                setattr(tree, name, getattr(tree, name) + n_nodes)
            n_nodes += len(tree.centre)
            trees.append(tree)
        return cls(*[np.concatenate([getattr(t, f.name) for t in trees]) for f in fields(cls)])

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of points with the same nearest entry: their bounds and that entry (of equal ones, the first)."""
        found, at = [], self.roots
        while len(at):
            squares = squared_distances(self.points[self.centre[at]], entries)
            nearest, radius = squares.argmin(1), self.radius[at]
            closest = np.sqrt(np.sort(squares, axis=1)[:, :2])
            sure = (radius == 0) | (closest[:, 0] + 2 * radius < closest[:, -1] * (1 - 1e-9)) | (len(entries) == 1)
            found.append((self.start[at[sure]], self.end[at[sure]], nearest[sure]))
            at = at[~sure]
            leaf = self.first_child[at] == self.last_child[at]
            alone = spans(self.start[at[leaf]], self.end[at[leaf]])
            found.append((alone, alone + 1, squared_distances(self.points[alone], entries).argmin(1)))
            at = spans(self.first_child[at[~leaf]], self.last_child[at[~leaf]])
        return tuple(map(np.concatenate, zip(*found)))

    def sums(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and sum of the points nearest to each entry."""
        start, end, nearest = self.assign(entries)
        upto = np.zeros((len(self.points) + 1, self.points.shape[1]), np.int64)
        np.cumsum(self.points.astype(np.int64), axis=0, out=upto[1:])
        count, total = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
        np.add.at(count, nearest, end - start)
        np.add.at(total, nearest, upto[end] - upto[start])
        return count, total

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest entry and its squared distance, in the vectors' own order."""
        start, end, nearest = self.assign(entries)
        by_place = np.argsort(start)
        nearest = np.repeat(nearest[by_place], (end - start)[by_place])
        code, error = np.empty(len(nearest), np.int64), np.empty(len(nearest), np.int64)
        code[self.order] = nearest
        error[self.order] = ((self.points - entries[nearest]) ** 2).sum(1)
        return code, error


def cover_tree(points: np.ndarray) -> CoverTrees:
    """A tree over a few points: children are greedy centres that cover a node within half its radius."""
    apart = np.sqrt(squared_distances(points, points))
    order = np.arange(len(points))
    nodes, children, radii = [(0, 0, len(points))], [], []
    for centre, start, end in nodes:
        rest = order[start:end].copy()
        radius = apart[centre, rest].max()
        first = len(nodes)
        if len(rest) <= LEAF_SIZE or radius == 0:
            rest = rest[:0]
        while len(rest):
            near = apart[centre, rest] <= radius / 2
            end = start + np.count_nonzero(near)
            order[start:end], rest = rest[near], rest[~near]
            nodes.append((centre, start, end))
            start, centre = end, rest[0] if len(rest) else centre
        radii.append(radius)
        children.append((first, len(nodes)))
    centre, start, end = np.array(nodes).T
    place = np.argsort(order)
    return CoverTrees(order, points[order], np.zeros(1, np.int64), place[centre], np.array(radii), start, end, *np.array(children).T)


def whole_numbers(vectors: np.ndarray, n_parts: int, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down; fails if distances between them wouldn't be exact."""
    numbers = np.floor(vectors.astype(np.float64) * scale)
    if len(numbers) and 4 * numbers.shape[1] / n_parts * np.abs(numbers).max() ** 2 >= 2**53:
        raise ValueError(f"vector components are too large for exact distances at scale {scale}")
    return numbers


def plant_trees(vector_col: str, n_parts: int, scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn each batch of vectors into one row: its trees, and its other columns as a list."""

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column(vector_col).flatten().to_numpy().reshape(batch.num_rows, -1)
            numbers = whole_numbers(vectors, n_parts, scale)
            trees = [CoverTrees.plant(part) for part in np.split(numbers, n_parts, axis=1)]
            rows = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("row"))
            yield pa.record_batch([pa.array([pickle.dumps(trees)], pa.binary()), rows], ["trees", "rows"])

    return plant


def sum_parts(books: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add up a task's parts by their nearest entry."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros((len(books), len(books[0])), np.int64)
        total = np.zeros((*count.shape, books[0].shape[1]), np.int64)
        for batch in batches:
            for trees in map(pickle.loads, batch.column(0).to_pylist()):
                for i, (tree, book) in enumerate(zip(trees, books)):
                    n, s = tree.sums(book)
                    count[i] += n
                    total[i] += s
        part, entry = np.nonzero(count)
        at, values = np.indices((len(part), total.shape[2])), total[part, entry]
        columns = [part[at[0]], entry[at[0]], at[1], count[part, entry][at[0]], values]
        yield pa.record_batch([pa.array(c.ravel()) for c in columns], ["part", "entry", "place", "n", "total"])

    return add


def write_codes(books: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Give every vector's row its code and error."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, trees in enumerate(map(pickle.loads, batch.column(0).to_pylist())):
                codes, errors = zip(*[tree.codes(book) for tree, book in zip(trees, books)])
                digits = np.stack(codes, axis=1).astype(np.uint8).tobytes().hex()
                width = 2 * len(books)
                texts = [digits[at : at + width] for at in range(0, len(digits), width)]
                rows = batch.column(1)[i].values
                yield pa.record_batch([rows, pa.array(texts), pa.array(sum(errors))], ["row", "code", "error"])

    return write


@dataclass
class VectorCodes:
    """Coded rows, and the codebooks: for each part, an array of entries."""

    rows: DataFrame
    books: list[np.ndarray]

    def digest(self) -> str:
        """SHA-256 of all entries' components, as decimals with commas between them."""
        return sha256(",".join(str(int(x)) for book in self.books for x in book.ravel()).encode()).hexdigest()


def code_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    n_parts: int = PARTS,
    n_entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
    code_col: str = "code",
    error_col: str = "error",
) -> VectorCodes:
    """Fit codebooks to all vectors and code each: two hex digits a part, and the squared distance.

    Rows whose vector is null, empty or holds a null or non-finite component are left
    out.  The others must have the same length, a multiple of ``n_parts``.  The
    codebooks start as the vectors of the ``n_entries`` smallest ids (of repeated ids, the
    smaller vector first; fewer, if there are fewer rows) and are moved ``rounds`` times.
    Repeated rows are coded alike.  Columns named like the new ones are replaced.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    kept = vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & usable)
    first = kept.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).orderBy("id", "v").limit(n_entries).collect()
    others = [c for c in vectors.columns if c not in (vector_col, code_col, error_col)]
    row_type = T.StructType([vectors.schema[c] for c in others])
    out_type = T.StructType([T.StructField("row", row_type), T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    names = ["row.*", F.col("code").alias(code_col), F.col("error").alias(error_col)]
    if not first:
        return VectorCodes(vectors.sparkSession.createDataFrame([], out_type).select(*names), [])
    if len(first[0].v) % n_parts:
        raise ValueError(f"vectors of {len(first[0].v)} components can't be cut into {n_parts} equal parts")
    books = np.split(whole_numbers(np.array([r.v for r in first]), n_parts, scale), n_parts, axis=1)

    planted_type = T.StructType([T.StructField("trees", T.BinaryType()), T.StructField("rows", T.ArrayType(row_type))])
    rows = kept.select(vector_col, F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"))
    planted = cut_lineage(rows.mapInArrow(plant_trees(vector_col, n_parts, scale), planted_type))
    for _ in range(rounds):
        sums = planted.select("trees").mapInArrow(sum_parts(books), "part long, entry long, place long, n long, total long")
        # At most one row for each component of the codebooks.
        for r in sums.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
            books[r.part][r.entry, r.place] = r.total // r.n
    return VectorCodes(planted.mapInArrow(write_codes(books), out_type).select(*names), books)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every vector, with its error and that of all vectors of its label."""
    found = code_vectors(read_table(spark, folder, "embeddings"))
    rows = cut_lineage(found.rows)
    totals = broadcast_if_small(rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    joined = rows.join(totals, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(found.digest()).alias("codebooks_sha256"))
