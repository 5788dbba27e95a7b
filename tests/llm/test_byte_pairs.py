"""Byte-level BPE against another tokenizer library, with exact round trips."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import numpy as np

from eventide.llm.byte_pairs import decode_documents, document_tokens, encode_documents


def made_up_texts() -> list[str | None]:
    draw = random.Random(8)
    alphabets = ["ab", "the and of", "é水aA!🙂", "  \n\t a", "0123 .,'s", "\x00\x85\u2028\x1f x"]
    texts = ["".join(draw.choices(a, k=k)) for a in alphabets for k in (1, 2, 7, 80, 700, 5000)]
    return [None, "", "<|endoftext|>", "the" * 4000, *texts]


def test_ids_and_round_trip(spark, encoding):
    docs = spark.createDataFrame([(t, i, "x") for i, t in enumerate(made_up_texts())], "text string, id int, token_ids string")
    rows = decode_documents(encode_documents(docs), text_col="decoded").collect()
    assert len(rows) == len(made_up_texts())
    for row in rows:
        assert row.token_ids == encoding.encode_ordinary(row.text or ""), row.id
        assert row.decoded == (row.text or "")
    assert encode_documents(docs.limit(0)).count() == 0


def test_digests_of_the_table(spark, data_dir, encoding):
    folder = os.path.join(data_dir, "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = document_tokens(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = np.array(encoding.encode_ordinary(texts[row.doc_id]), "<u4")
        want = (len(ids), sha256(ids.tobytes()).hexdigest(), sha256(texts[row.doc_id].encode()).hexdigest())
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == want
