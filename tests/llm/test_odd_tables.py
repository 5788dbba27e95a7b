"""Every operator on tables with missing values, repeated rows, no rows, and columns named like its own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventide.llm.byte_pairs import digest_documents, encode_documents
from eventide.llm.exact_copies import find_copies
from eventide.llm.manifest import add_proofs, row_digest
from eventide.llm.mixing import mix_sources
from eventide.llm.near_copies import group_near_copies
from eventide.llm.packing import cut_documents, pack_pieces
from eventide.llm.pitman_yor import is_held_out, score_documents
from eventide.llm.quality_rules import judge_documents
from eventide.llm.repeated_passages import cut_repeated_passages
from eventide.llm.sharding import shuffle_into_shards
from eventide.llm.site_lines import drop_common_lines
from eventide.llm.token_counts import count_tokens

PROSE = " ".join(f"Word{i} runs well." for i in range(60))
ROWS = [
    (1, "s", PROSE),
    (1, "s", PROSE),
    (2, "s", PROSE + " More of it."),
    (3, None, None),
    (None, None, None),
    (None, "t", PROSE),
    (4, "t", ""),
    (5, "t", " \n\t"),
    (6, "u", "é" * 5000),
]
# Names that the operators use for columns of their own, and one that needs quotes.
EXTRA = "a b n id up key row cell line near site size text.x word block cluster component copies quality slot".split()

OPERATORS = {
    "near copies": group_near_copies,
    "exact copies": find_copies,
    "mixing": mix_sources,
    "sharding": shuffle_into_shards,
    "common lines": lambda docs: drop_common_lines(docs, F.col("source")),
    "quality": judge_documents,
    "passages": cut_repeated_passages,
    "encoding": encode_documents,
    "digests": digest_documents,
    "proofs": lambda docs: add_proofs(docs, row_digest(F.col("doc_id"), F.col("text")), F.col("source"), F.col("doc_id")),
    "packing": lambda docs: pack_pieces(cut_documents(docs, capacity=20_000), F.col("piece.length"), 20_000),
    "token counts": count_tokens,
    "scores": lambda docs: score_documents(docs, is_held_out(F.col("doc_id"))),
}


def documents(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    return docs.select("*", *[F.lit("own").alias(name) for name in EXTRA])


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_every_row(spark, name):
    assert OPERATORS[name](documents(spark, ROWS)).toArrow().num_rows == len(ROWS)
    assert OPERATORS[name](documents(spark, [])).toArrow().num_rows == 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_keeps_columns(spark, name, stage):
    docs = documents(spark, ROWS)
    out = stage(spark, docs, "")
    assert out.columns == docs.columns
    assert {row["text.x"] for row in out.collect()} == {"own"}
    assert stage(spark, documents(spark, []), "").toArrow().num_rows == 0
