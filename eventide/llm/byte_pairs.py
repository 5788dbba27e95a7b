"""Byte-level BPE encoding and decoding in padded numpy matrices.

Texts are split by the tokenizer's pattern.  New pieces are put into matrices by
length, one row of byte tokens each, and in every round all rows merge their
leftmost pair of lowest rank.  Pair ranks come from a hash table held in arrays.
Pieces met before are looked up.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

NO_RANK = np.int32(2**31 - 1)
PAD = -1
# Longer pieces take a heap: a matrix costs the square of its width.
MAX_WIDTH = 512
MAX_KNOWN_PIECES = 200_000
_EMPTY = np.uint64(2**64 - 1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """Ranks of token pairs in an open-addressing hash table of numpy arrays."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray):
        bits = max(4, int(4 * len(ranks) + 1).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, _EMPTY)
        self.ranks = np.full(1 << bits, NO_RANK, np.int32)
        keys = self._key(left, right)
        slots = self._slot(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slots] == _EMPTY)
            _, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self.keys[slots[placed]], self.ranks[slots[placed]] = keys[placed], ranks[placed]
            rest = np.ones(len(keys), bool)
            rest[placed] = False
            keys, ranks, slots = keys[rest], ranks[rest], (slots[rest] + 1) & self.mask

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _SPREAD) >> self.shift).astype(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, ``NO_RANK`` where the pair doesn't merge or holds padding."""
        keys = self._key(left, right)
        out = np.full(len(keys), NO_RANK, np.int32)
        pending = np.flatnonzero((left >= 0) & (right >= 0))
        slots = self._slot(keys[pending])
        while len(pending):
            found = self.keys[slots]
            hit = found == keys[pending]
            out[pending[hit]] = self.ranks[slots[hit]]
            on = ~hit & (found != _EMPTY)
            pending, slots = pending[on], (slots[on] + 1) & self.mask
        return out


class BytePairCodec:
    """Encodes texts to token ids and back, given the ranks of a byte-level vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.split = regex.compile(pattern).findall
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (ranks[token[:cut]], ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        self.pairs = PairTable(*np.array(pairs, np.int32).reshape(-1, 3).T)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.known: dict[str, bytes] = {}

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}, pattern)

    def merge_rows(self, rows: np.ndarray) -> np.ndarray:
        """Merge each row of byte tokens (padded on the right with -1) as far as it goes."""
        out = np.full(rows.shape, PAD, np.int32)
        number = np.arange(len(rows))
        ranks = self.pairs.lookup(rows[:, :-1].ravel(), rows[:, 1:].ravel()).reshape(len(rows), -1)
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NO_RANK)
            done = best == NO_RANK
            out[number[done], : rows.shape[1]] = rows[done]
            on = ~done
            rows, ranks, number, at, best = rows[on], ranks[on], number[on], at[on], best[on]
            if not len(rows):
                break
            # Close the gap behind each merged pair: every row gets one token shorter.
            each, width = np.arange(len(rows)), rows.shape[1]
            rows[each, at] = best
            keep = np.arange(width) != (at + 1)[:, None]
            rows = rows[keep].reshape(len(rows), width - 1)
            ranks = ranks[keep[:, 1:]].reshape(len(rows), width - 2)
            before, after = np.flatnonzero(at > 0), np.flatnonzero(at < width - 2)
            ranks[before, at[before] - 1] = self.pairs.lookup(rows[before, at[before] - 1], rows[before, at[before]])
            ranks[after, at[after]] = self.pairs.lookup(rows[after, at[after]], rows[after, at[after] + 1])
        return out

    def merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, in the order a heap gives."""
        tokens = self.byte_ids[np.frombuffer(piece, np.uint8)]
        ranks = self.pairs.lookup(tokens[:-1], tokens[1:])
        heap = [(int(ranks[i]), int(i), int(i) + 1) for i in np.flatnonzero(ranks != NO_RANK)]
        heapq.heapify(heap)
        ids, n = tokens.tolist(), len(tokens)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        current = {i: rank for rank, i, _ in heap}

        @cache
        def rank_of(left: int, right: int) -> int:
            return int(self.pairs.lookup(np.array([left]), np.array([right]))[0])

        def renew(left: int, right: int) -> None:
            rank = rank_of(ids[left], ids[right])
            current[left] = rank
            if rank != NO_RANK:
                heapq.heappush(heap, (rank, left, right))

        while heap:
            rank, left, right = heapq.heappop(heap)
            if ids[left] == PAD or after[left] != right or current.get(left) != rank:
                continue
            ids[left], ids[right] = rank, PAD
            after[left] = after[right]
            current.pop(left, None)
            if after[right] < n:
                before[after[right]] = left
                renew(left, after[right])
            if before[left] >= 0:
                renew(before[left], left)
        return np.array([i for i in ids if i != PAD], np.int32)

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode pieces not met before, those of like length together."""
        by_width: dict[int, list[str]] = {}
        for piece in pieces:
            by_width.setdefault((len(piece.encode()) - 1).bit_length(), []).append(piece)
        for bits, group in by_width.items():
            width = max(2, 1 << bits)
            if width > MAX_WIDTH:
                self.known.update((piece, self.merge_long(piece.encode()).astype("<u4").tobytes()) for piece in group)
                continue
            raw = [piece.encode() for piece in group]
            padded = np.frombuffer(b"".join([r.ljust(width, b"\0") for r in raw]), np.uint8)
            rows = self.byte_ids[padded].reshape(-1, width)
            rows[np.arange(width) >= np.fromiter(map(len, raw), np.int64, len(raw))[:, None]] = PAD
            merged = self.merge_rows(rows)
            ends = (np.arange(len(raw)) * width + (merged != PAD).sum(axis=1)) * 4
            ids = merged.astype("<u4").tobytes()
            starts = range(0, len(ids), 4 * width)
            self.known.update(zip(group, [ids[a:b] for a, b in zip(starts, ends.tolist())]))

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if len(self.known) > MAX_KNOWN_PIECES:
            self.known.clear()
        split = [self.split(text) for text in texts]
        self.learn(set().union(*split) - self.known.keys())
        return [np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), "<u4") for pieces in split]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        lengths = self.lengths[ids]
        shift = self.offsets[ids] - (np.cumsum(lengths) - lengths)
        return self.token_bytes[np.arange(int(lengths.sum())) + np.repeat(shift, lengths)].tobytes()


_CODECS: dict[tuple[str, str], BytePairCodec] = {}


def shared_codec(name: str, pattern: str) -> BytePairCodec:
    """One codec per Python worker, read from the file that Spark sent with the job."""
    if (name, pattern) not in _CODECS:
        _CODECS[name, pattern] = BytePairCodec.from_file(SparkFiles.get(name), pattern)
    return _CODECS[name, pattern]


def ship_ranks(spark: SparkSession, rank_file: str | None) -> str:
    """Send the vocabulary to the executors; by default the one in the folder TOKENIZER_DIR."""
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def text_groups(texts: pa.Array, size: int = 1 << 20) -> Iterable[list[str]]:
    """Texts of a batch, null as empty, in lists of about ``size`` characters."""
    group, total = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        total += len(group[-1])
        if total >= size:
            yield group
            group, total = [], 0
    if group:
        yield group


DIGEST_TYPE = "struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>"


def encode_documents(
    docs: DataFrame,
    text_col: str = "text",
    ids_col: str = "token_ids",
    rank_file: str | None = None,
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add the token ids of every whole text as an array; null and empty texts have none.

    The column replaces an input column of the same name.
    """
    name = ship_ranks(docs.sparkSession, rank_file)

    def encode(texts: pa.Array) -> pa.Array:
        codec = shared_codec(name, pattern)
        ids = [i for group in text_groups(texts) for i in codec.encode_batch(group)]
        offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*ids, []]).astype(np.int32)))

    return docs.withColumn(ids_col, F.arrow_udf(encode, "array<int>")(F.col(f"`{text_col}`").cast("string")))


def decode_documents(
    docs: DataFrame,
    ids_col: str = "token_ids",
    text_col: str = "text",
    rank_file: str | None = None,
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add the text that token ids stand for; null ids give an empty text.

    Bytes that aren't UTF-8, as when a character was cut in two, become U+FFFD.
    """
    name = ship_ranks(docs.sparkSession, rank_file)

    def decode(ids: pa.Array) -> pa.Array:
        codec = shared_codec(name, pattern)
        rows = (np.array(row.as_py() or [], np.int64) for row in ids)
        return pa.array([codec.decode(row).decode(errors="replace") for row in rows], pa.string())

    return docs.withColumn(text_col, F.arrow_udf(decode, "string")(F.col(f"`{ids_col}`")))


def digest_documents(
    docs: DataFrame,
    text_col: str = "text",
    digest_col: str = "digest",
    rank_file: str | None = None,
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Encode every whole text, decode it again, and add sums of both instead of the long results.

    ``digest_col`` is a struct of ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian 32-bit integers) and ``decoded_sha256`` (of the decoded bytes).
    """
    name = ship_ranks(docs.sparkSession, rank_file)

    def digest(texts: pa.Array) -> pa.Array:
        codec, found = shared_codec(name, pattern), []
        for group in text_groups(texts):
            for ids in codec.encode_batch(group):
                found.append((len(ids), sha256(ids.tobytes()).hexdigest(), sha256(codec.decode(ids)).hexdigest()))
        columns = zip(*found) if found else ([], [], [])
        arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()))]
        return pa.StructArray.from_arrays(arrays, ["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.withColumn(digest_col, F.arrow_udf(digest, DIGEST_TYPE)(F.col(f"`{text_col}`").cast("string")))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return digest_documents(docs).select("doc_id", "digest.*")
