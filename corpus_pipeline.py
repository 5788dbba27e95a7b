"""From raw documents to token ids of a training mix, in five stages.

Each stage takes (spark, docs, folder) and returns the documents that the next one
reads; ``folder`` holds the source tables.  ``run`` applies all of them to the table
``documents`` and keeps each result as Parquet below the shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.byte_pairs import encode_documents
from eventide.llm.mixing import mix_sources
from eventide.llm.near_copies import group_near_copies
from eventide.llm.quality_rules import keep_good_documents, with_text
from eventide.llm.site_lines import drop_common_lines
from eventide.session import checkpoint_root
from eventide.sources import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Clean the lines of each document and drop documents that fail."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that stand in a large share of their source's documents."""
    return with_text(drop_common_lines(docs, F.col("source")), F.col("text"))


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return group_near_copies(docs, group_col="__near").where("__near.kept").drop("__near")


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that the sources have their target shares."""
    mixed = mix_sources(docs, mix_col="__mix").where("__mix.copies > 0")
    copies = F.explode(F.sequence(F.lit(1), F.col("__mix.copies")))
    return mixed.withColumn("__copy", copies).drop("__copy", "__mix")


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts."""
    return encode_documents(docs).select("doc_id", "source", "token_ids")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("MinHash near-dedup", near_dedup),
    ("mixing to target weights", mixing),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the token ids."""
    docs = read_table(spark, folder, "documents")
    out = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES, start=1):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
