"""A Merkle manifest of a dataset: one root digest for all rows, and a proof for each.

The rows of each group, in order, are the leaves of a tree.  Every node carries the
half-open interval of leaf ranks that it covers, and ``FANOUT`` neighbours make one
node of the level above.  Intervals nest, so a node's parent is found by a join on the
rank interval of the next level, and its siblings are what is left of the parent's
interval beside its own.  The groups' roots are in turn the leaves of one last tree.

A level has a sixteenth of the rows of the one below, and a parent has sixteen
children at most, so no join or group has a hot key, however large a source is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import broadcast_if_small, cut_lineage
from eventide.sources import read_table

FANOUT = 16


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its byte count, a colon and its text; null as ``-``."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def number_leaves(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``lo``, a row's rank in its ``tree``, ``hi`` (one more) and ``size``, the tree's number of rows.

    Rows are sorted in ranges over all tasks.  A rank is the row's position in its
    range plus the tree's rows in earlier ranges, so no tree passes through one task.
    """
    by = ["tree", *order]
    # Range bounds are drawn from a sample: positions hold only once they are written.
    placed = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id())
    placed = placed.checkpoint().withColumn("range", F.shiftright("at", 33))
    runs = placed.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")
    runs = runs.select("tree", "range", shift.alias("shift"), F.sum("n").over(tree).alias("size"))
    ranked = placed.join(broadcast_if_small(runs), ["tree", "range"]).withColumn("lo", F.col("at") + F.col("shift"))
    return ranked.withColumn("hi", F.col("lo") + 1).drop("at", "range", "shift")


@dataclass
class Level:
    """The nodes of one level, each with its children in ``run``."""

    nodes: DataFrame
    width: int  # leaves under a full node


def grow(leaves: DataFrame) -> list[Level]:
    """The levels above numbered leaves, lowest first; trees end at the level where one node is left."""
    levels, below, width = [], leaves, 1
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while width < largest:
        children = below.where(F.col("size") > width)
        width *= FANOUT
        keep = [c for c in ("lo", "hi", "digest", "row") if c in below.columns]
        run = F.array_sort(F.collect_list(F.struct(*keep)), lambda a, b: (a["lo"] - b["lo"]).cast("int"))
        nodes = children.groupBy("tree", "size", F.expr(f"lo div {width}").alias("bucket")).agg(run.alias("run"))
        below = nodes.select(
            "tree",
            "size",
            F.element_at("run", 1)["lo"].alias("lo"),
            F.element_at("run", -1)["hi"].alias("hi"),
            F.sha2(F.array_join("run.digest", ""), 256).alias("digest"),
            "run",
        )
        below = cut_lineage(below)
        levels.append(Level(below, width))
        below = below.drop("run")
    return levels


def tree_tops(leaves: DataFrame, levels: list[Level]) -> DataFrame:
    """``tree`` and ``digest`` of the one node that is left of each tree."""
    tops = leaves.where("size = 1").select("tree", "digest")
    for level in levels:
        below = level.width // FANOUT
        top = level.nodes.where((F.col("size") <= level.width) & (F.col("size") > below))
        tops = tops.unionByName(top.select("tree", "digest"))
    return tops


def hand_down(leaves: DataFrame, levels: list[Level], tops: DataFrame) -> DataFrame:
    """The leaves with what ``tops`` says of their tree (``above``) and their ``path``.

    ``tops`` has ``tree``, ``above`` and the ``path`` from the top upwards.  A path
    lists, level by level, the digests of the siblings to the left and to the right.
    """
    child = F.col("child")

    def beside(inside: Column) -> Column:
        return F.array_join(F.transform(F.filter("run", lambda n: inside(n)), lambda n: n["digest"]), "")

    handed = None
    for level in reversed(levels):
        found = level.nodes.where(F.col("size") <= level.width).join(tops, "tree")
        if handed is not None:
            lower = level.nodes.where(F.col("size") > level.width)
            found = found.unionByName(lower.join(handed.drop("digest"), ["tree", "lo", "hi"]))
        pairs = found.select("tree", "above", "path", "run", F.explode("run").alias("child"))
        siblings = F.struct(
            beside(lambda n: n["hi"] <= child["lo"]).alias("left"), beside(lambda n: n["lo"] >= child["hi"]).alias("right")
        )
        handed = pairs.select("tree", "above", F.concat(F.array(siblings), "path").alias("path"), "child.*")
    columns = ["above", "path", "digest", "row"] if "row" in leaves.columns else ["tree", "above", "path", "digest"]
    alone = leaves.where("size = 1").join(tops, "tree").select(*columns)
    return alone if handed is None else alone.unionByName(handed.select(*columns))


def fold(digest: Column, siblings: Column) -> Column:
    """The root that a row's digest leads to along its proof."""
    return F.aggregate(siblings, digest, lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))


def add_proofs(rows: DataFrame, digest: Column, group: Column, order: Column, proof_col: str = "proof") -> DataFrame:
    """Add the proof of every row: ``subroot``, ``root`` and ``siblings``.

    ``digest`` is the row's own digest (see :func:`row_digest`), ``group`` the text that
    says which tree it belongs to (null is a group, and the first), and ``order`` its place
    there.  Rows of the same place are ordered by digest, so repeated rows are leaves of
    their own and the root doesn't depend on the input's order.  A column named like
    ``proof_col`` is replaced.  :func:`fold` leads from a row's digest to the root, if
    neither the row nor its place has changed.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c != proof_col]).alias("row")
    tree = F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree")
    leaves = number_leaves(rows.select(tree, order.alias("place"), digest.alias("digest"), row), ["place", "digest"])
    levels = grow(leaves)
    subroots = tree_tops(leaves, levels).select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    subroots = number_leaves(subroots, ["group"]).withColumn("row", F.struct("group"))
    upper = grow(subroots)
    no_path = F.expr("CAST(array() AS array<struct<left:string,right:string>>)")
    root = tree_tops(subroots, upper).select("tree", F.col("digest").alias("above"), no_path.alias("path"))
    tops = hand_down(subroots, upper, root)
    above = F.struct(F.col("digest").alias("subroot"), F.col("above").alias("root"))
    tops = cut_lineage(tops.select(F.col("row.group").alias("tree"), above.alias("above"), "path"))
    proved = hand_down(leaves, levels, tops)
    proof = F.struct("above.subroot", "above.root", F.col("path").alias("siblings"))
    return proved.select("row.*", proof.alias(proof_col))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, and whether each still leads to its root.

    For one document in five, picked by its id, the text is put in lower case after
    the manifest was made, as a change that the check has to find.
    """
    docs = read_table(spark, folder, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    rows = docs.select(
        "doc_id",
        "source",
        row_digest(*fields, F.col("text")).alias("leaf"),
        F.when(changed, row_digest(*fields, lower)).alias("changed_leaf"),
    )
    proved = add_proofs(rows, F.col("leaf"), F.col("source"), F.col("doc_id"))
    siblings = F.transform("proof.siblings", lambda s: F.concat(s["left"], s["right"]))
    folded = fold(F.coalesce("changed_leaf", "leaf"), F.col("proof.siblings"))
    return proved.select(
        "doc_id",
        "leaf",
        "proof.subroot",
        "proof.root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
