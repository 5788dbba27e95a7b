"""Words of whole batches of texts as arrays of 64-bit hashes.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  Texts are hashed with one polynomial
running sum per block, so that a batch costs a few numpy passes over its bytes
however many words it holds.  Two different words share a hash with a chance of
about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BASE = np.uint64(0x9E3779B97F4A7C1B)
_BLOCK_BYTES = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES = np.random.default_rng(20240301).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the base and of its inverse, grown when a longer block arrives."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up = _powers(int(_BASE), n)
            cls.down = _powers(pow(int(_BASE), -1, 2**64), n)
        return cls.up, cls.down


@dataclass
class WordBlock:
    """Words of consecutive texts: those of text ``i`` are ``first[i]`` to ``first[i + 1]``."""

    row: int  # number of the block's first text in its batch
    data: np.ndarray  # the texts' bytes
    bounds: np.ndarray  # byte bounds of each text in data
    hashes: np.ndarray
    starts: np.ndarray  # byte bounds of each word in data
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def owner(self) -> np.ndarray:
        """The number, within the block, of each word's text."""
        return np.repeat(np.arange(len(self)), np.diff(self.first))


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def word_blocks(texts: pa.Array, lower: bool = False) -> Iterator[WordBlock]:
    """Cut a batch of texts into blocks of about a megabyte and hash their words.

    Null counts as an empty text.  A longer text gets a block of its own, so
    texts are never cut.  ``lower`` reads A-Z as a-z and leaves other letters.
    """
    if not len(texts):
        return
    data, offsets = _bytes_of(texts)
    codes = _LOWER_CODES if lower else _BYTE_CODES
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _BLOCK_BYTES, "right")) - 1)
        part = data[offsets[row] : offsets[end]]
        bounds = offsets[row : end + 1] - offsets[row]
        space = np.ones(len(part) + 2, bool)
        space[1:-1] = _SPACE[part]
        inside = ~space
        new_text = np.zeros(len(part) + 1, bool)
        new_text[bounds] = True
        starts = np.flatnonzero(inside[1:-1] & (space[:-2] | new_text[:-1]))
        ends = np.flatnonzero(inside[1:-1] & (space[2:] | new_text[1:])) + 1
        up, down = _Powers.upto(len(part) + 1)
        running = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes[part] * up[: len(part)], out=running[1:])
        hashes = mix((running[ends] - running[starts]) * down[starts])
        yield WordBlock(row, part, bounds, hashes, starts, ends, np.searchsorted(starts, bounds))
        row = end


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words, in order."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = _Powers.upto(len(hashes) + 1)
    running = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=running[1:])
    return mix((running[size:] - running[:-size]) * down[:n])


def windows_inside(first: np.ndarray, size: int) -> np.ndarray:
    """Which runs of ``size`` words lie within one text, for texts with these word bounds."""
    total = int(first[-1])
    keep = np.ones(max(0, total - size + 1), bool)
    for back in range(1, size):
        at = first[1:-1] - back
        keep[at[(at >= 0) & (at < len(keep))]] = False
    return keep
