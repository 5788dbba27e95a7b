"""The tokenizer vocabulary, read by another library for comparison."""

from __future__ import annotations

import base64
import os

import pytest
import tiktoken

from eventide.llm.byte_pairs import RANK_FILE, SPLIT_PATTERN


@pytest.fixture(scope="session")
def encoding():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
