"""Token counts per section of a document, from one encoding of the whole text.

The text is encoded once.  Each token's character span comes from the running
sum of token lengths, and the spans are joined to the sections as intervals.  A
token that crosses a section's edge is allocated by one of these rules:

* ``start``: to the section that holds its first character,
* ``most``: to the section that holds more than half of it, or half and its start,
* ``split``: to every section it touches, in proportion to the characters there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec, shared_codec, ship_ranks, text_groups
from eventide.sources import read_table

RULES = ("start", "most", "split")
COUNTS_TYPE = "array<struct<start:bigint,end:bigint,n_tokens:double,n_crossing:bigint>>"
_STRUCT = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("n_tokens", pa.float64()), ("n_crossing", pa.int64())]
)


def token_spans(codec: BytePairCodec, text: str, ids: np.ndarray) -> np.ndarray:
    """Character bounds of the tokens: token ``i`` spans ``[b[i], b[i + 1])``.

    A character whose bytes are spread over several tokens counts for the
    first of them.
    """
    leads = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
    upto = np.concatenate([[0], np.cumsum(leads)])
    return upto[np.concatenate([[0], np.cumsum(codec.lengths[ids])])]


def line_sections(text: str) -> np.ndarray:
    """Bounds of the lines of a text, each with the line feed that ends it."""
    ends = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 10) + 1
    edges = np.unique(np.concatenate([[0], ends, [len(text)]]))
    return np.stack([edges[:-1], edges[1:]], axis=1)


def allocate(bounds: np.ndarray, sections: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens allocated to each section, and how many tokens cross its edges.

    ``bounds`` are rising token bounds; sections are any half-open character
    intervals, which may leave gaps or overlap.
    """
    starts, ends = bounds[:-1], bounds[1:]
    low, high = sections[:, 0], np.maximum(sections[:, 0], sections[:, 1])
    first = np.searchsorted(starts, low)
    last = np.searchsorted(starts, high)
    counts = (last - first).astype(float)
    crossing = np.zeros(len(sections), np.int64)
    # Only the token over each edge is shared: the one before `first`, and the last one inside.
    for at, own in ((first - 1, 0), (last - 1, 1)):
        real = (at >= 0) & (at < len(starts)) & (high > low)
        at = np.where(real, at, 0)
        if not len(starts):
            continue
        a, b = starts[at], ends[at]
        edge = low if own == 0 else high
        over = real & (a < edge) & (b > edge) & ((own == 0) | (a >= low))
        inside = np.minimum(b, high) - np.maximum(a, low)
        crossing += over
        if rule == "split":
            share = inside / np.maximum(b - a, 1)
        elif rule == "most":
            share = (2 * inside > b - a) | ((2 * inside == b - a) & (own == 1))
        else:
            share = np.full(len(at), own)
        counts += np.where(over, share - own, 0)
    return counts, crossing


def count_tokens(
    docs: DataFrame,
    text_col: str = "text",
    sections_col: str | None = None,
    counts_col: str = "sections",
    rule: str = "most",
    rank_file: str | None = None,
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add an array with the token count of every section of the text.

    ``sections_col`` is an array of structs whose first two fields are the
    character bounds (half-open) of a section; without it, every line is one.
    Null or empty texts have no lines; given sections of them count 0, and
    null sections are no sections.  The result keeps their order.  No rows move
    between tasks, and a text is encoded once however many sections it has.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    name = ship_ranks(docs.sparkSession, rank_file)

    def count(texts: pa.Array, given: pa.Array | None = None) -> pa.Array:
        codec, row, sizes, parts = shared_codec(name, pattern), 0, [], []
        for group in text_groups(texts):
            for text, ids in zip(group, codec.encode_batch(group)):
                if given is None:
                    sections = line_sections(text)
                else:
                    pairs = [list(s.values())[:2] for s in given[row].as_py() or [] if s]
                    sections = np.array(pairs, np.int64).reshape(-1, 2)
                counts, crossing = allocate(token_spans(codec, text, ids), sections, rule)
                parts.append(np.column_stack([sections, counts, crossing]))
                sizes.append(len(sections))
                row += 1
        table = np.concatenate(parts) if parts else np.zeros((0, 4))
        fields = [pa.array(table[:, i].astype(f.type.to_pandas_dtype())) for i, f in enumerate(_STRUCT)]
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
        return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, fields=list(_STRUCT)))

    # Nondeterministic functions below: the optimizer would otherwise repeat them to filter on their result.
    columns = [F.col(text_col).cast("string")]
    if sections_col:
        columns.append(F.col(sections_col))

        def count_given(texts: pa.Array, given: pa.Array) -> pa.Array:
            return count(texts, given)

        return docs.withColumn(counts_col, F.arrow_udf(count_given, COUNTS_TYPE).asNondeterministic()(*columns))

    def count_lines(texts: pa.Array) -> pa.Array:
        return count(texts)

    return docs.withColumn(counts_col, F.arrow_udf(count_lines, COUNTS_TYPE).asNondeterministic()(*columns))


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document: ``doc_id``, line number, character bounds and counts."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    lines = count_tokens(docs).select("doc_id", F.posexplode("sections").alias("line_no", "line"))
    return lines.select("doc_id", "line_no", "line.*")
