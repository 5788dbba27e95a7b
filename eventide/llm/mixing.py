"""Mix sources to target weights by copying or dropping whole documents.

A source's documents are wanted ``target / size`` times each, mostly a fraction.
Pivotal rounding makes these fractions whole: it takes two documents and moves
words from one to the other, at random but fair to both, until one of them is
wanted a whole number of times.  The other goes on to the next pair.  The words
of the source stay as they are in every step, so that it ends within one
document of its target.  Blocks of documents are folded in parallel; what is
left over from each block meets in the next level of a reduction tree.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.words import WORD_PATTERN
from eventide.session import broadcast_if_small, cut_lineage
from eventide.sources import read_table

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_REPEATS = 2
BLOCK = 256
_EPS = 1e-9

_UNIT = "struct<weight:double,id:bigint,size:bigint,p:double>"
_STATE = f"struct<open:{_UNIT},done:array<struct<id:bigint,size:bigint,up:int>>>"


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """Words wanted of each source: add ``target`` to ``source``, ``source_size``.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all words.  No target exceeds ``max_repeats`` times its
    source; what is cut there is shared out among the others by weight.  One row
    a source is sorted in one task.
    """
    everything = Window.partitionBy(F.lit(0))
    nth = F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))) - 1
    sizes = sizes.withColumn("w", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), nth % len(weights) + 1))
    sizes = sizes.withColumn("cap", F.col("source_size") * float(max_repeats))
    # Sources fill up in the order of cap / weight; the rest shares evenly what the full ones leave.
    order = everything.orderBy(F.col("cap") / F.col("w"), F.asc_nulls_last("source"))
    full = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("w").over(order.rowsBetween(0, Window.unboundedFollowing))
    wanted = F.sum("source_size").over(everything) * float(share)
    sizes = sizes.withColumn("level", (wanted - full) / rest)
    level = F.first(F.when(F.col("level") * F.col("w") <= F.col("cap"), F.col("level")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    target = F.least(F.col("cap"), F.coalesce(level * F.col("w"), F.col("cap")))
    return sizes.withColumn("target", target).drop("w", "cap", "level")


def _pair(state: Column, x: Column, seed: int) -> Column:
    """Settle one of the open document and ``x``; the other stays open."""
    i = state["open"]
    more = F.least(i["weight"] * (1 - i["p"]), x["weight"] * x["p"])  # words that can move from x to i
    less = F.least(i["weight"] * i["p"], x["weight"] * (1 - x["p"]))  # and from i to x
    draw = F.pmod(F.xxhash64(F.lit(seed), i["id"], i["size"], x["id"], x["size"]), F.lit(1 << 30)) / (1 << 30)
    moved = F.when(draw * (more + less) < less, more).otherwise(-less)
    p_i, p_x = i["p"] + moved / i["weight"], x["p"] - moved / x["weight"]
    whole = (p_i < _EPS) | (p_i > 1 - _EPS)

    def settled(unit: Column, p: Column) -> Column:
        return F.struct(unit["id"].alias("id"), unit["size"].alias("size"), F.round(p).cast("int").alias("up"))

    def opened(unit: Column, p: Column) -> Column:
        return F.struct(unit["weight"].alias("weight"), unit["id"].alias("id"), unit["size"].alias("size"), p.alias("p"))

    done = F.array_append(state["done"], F.when(whole, settled(i, p_i)).otherwise(settled(x, p_x)))
    nxt = F.struct(F.when(whole, opened(x, p_x)).otherwise(opened(i, p_i)).alias("open"), done.alias("done"))
    first = F.struct(opened(x, x["p"]).alias("open"), state["done"].alias("done"))
    return F.when(i.isNull(), first.cast(_STATE)).otherwise(nxt.cast(_STATE))


def round_copies(units: DataFrame, largest: int, seed: int = 0) -> DataFrame:
    """Round the fraction ``p`` of each unit to ``up`` (0 or 1), keeping each source's words.

    ``units``: ``source``, ``id``, ``size``, ``weight`` (words of all its rows),
    ``p`` and ``n_units`` (of the source); ``largest`` is the largest of these.
    """
    start = F.struct(F.lit(None).alias("open"), F.array().alias("done")).cast(_STATE)
    settled = []
    level = 0
    while True:
        last = largest <= BLOCK
        largest = math.ceil(largest / BLOCK)
        blocks = F.ceil(F.col("n_units") / float(BLOCK) ** (level + 1))
        key = F.pmod(F.xxhash64(F.lit(seed), F.lit(level), "id", "size"), blocks)
        folded = (
            units.groupBy("source", "n_units", key.alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("weight", "id", "size", "p"))).alias("units"))
            .select("source", "n_units", F.aggregate("units", start, lambda s, x: _pair(s, x, seed + level)).alias("state"))
        )
        folded = cut_lineage(folded)
        settled.append(folded.select("source", F.explode("state.done").alias("d")).select("source", "d.*"))
        units = folded.select("source", "n_units", "state.open.*")
        level += 1
        if last:
            # One document a source is left; the nearer number keeps its words nearest to the target.
            settled.append(units.select("source", "id", "size", F.round("p").cast("int").alias("up")))
            break
    out = settled[0]
    for more in settled[1:]:
        out = out.union(more)
    return out


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    mix_col: str = "mix",
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_repeats: float = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Add how often the mix takes each document.

    ``mix_col`` is a struct of ``size`` (words), ``source_size``, ``target`` and
    ``copies``; it replaces a column of the same name.  Rows with the same id,
    source and size are taken alike.  A text without words (or null) adds
    nothing and is taken once.  The draws depend on ids, sizes and ``seed``
    alone, so reruns agree.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")
    named = [F.col(f"`{source_col}`").cast("string").alias("source"), F.col(f"`{id_col}`").cast("bigint").alias("id")]
    units = docs.select(*named, size.alias("size")).groupBy("source", "id", "size").agg(F.count("*").alias("n"))
    units = cut_lineage(units)
    sizes = units.groupBy("source").agg(
        F.sum(F.col("n") * F.col("size")).alias("source_size"), F.sum(F.when(F.col("size") > 0, 1).otherwise(0)).alias("n_units")
    )
    targets = cut_lineage(source_targets(sizes, weights, share, max_repeats))
    largest = targets.agg(F.max("n_units")).first()[0] or 0
    rate = F.col("target") / F.col("source_size")
    targets = targets.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(rate + _EPS)).otherwise(1))
    targets = targets.withColumn("p", F.when(F.col("source_size") > 0, F.greatest(rate - F.col("whole"), F.lit(0.0))))
    targets = broadcast_if_small(targets.withColumnRenamed("source", "target_source"))

    wanted = (
        units.where("size > 0")
        .join(targets, F.col("source").eqNullSafe(F.col("target_source")))
        .select("source", "id", "size", (F.col("n") * F.col("size")).cast("double").alias("weight"), "p", "n_units")
    )
    ups = round_copies(wanted, largest, seed).select(F.struct("source", "id", "size", "up").alias("__up"))
    keyed = docs.withColumn("__key", F.struct(*named, size.alias("size")))
    joined = keyed.join(targets.select(F.struct("*").alias("__target")), F.col("__key.source").eqNullSafe(F.col("__target.target_source")))
    joined = joined.join(
        ups,
        F.col("__key.id").eqNullSafe(F.col("__up.id"))
        & F.col("__key.source").eqNullSafe(F.col("__up.source"))
        & (F.col("__key.size") == F.col("__up.size")),
        "left",
    )
    copies = F.when(F.col("__key.size") == 0, 1).otherwise(F.col("__target.whole") + F.coalesce("__up.up", F.lit(0)))
    mix = F.struct("__key.size", "__target.source_size", "__target.target", copies.cast("int").alias("copies"))
    return joined.withColumn(mix_col, mix).select(*[f"`{c}`" for c in docs.columns if c != mix_col], mix_col)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the mix takes from every document, with its source's size and target."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    taken = F.col("mix.copies") * F.col("mix.size")
    return mix_sources(docs).select("doc_id", "mix.size", "mix.source_size", "mix.target", taken.alias("taken"), "mix.copies")
