"""Whole numbers packed into a few bytes each, for messages between tasks.

The bytes of an array are regrouped by their place value and compressed, so small
numbers cost little whatever the largest one is.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

_HEAD = struct.Struct("<qB")


def pack(values: np.ndarray) -> bytes:
    """Pack an array of whole numbers; negative ones take eight bytes."""
    bits = np.ascontiguousarray(values).astype("<i8" if values.dtype.kind == "i" else "<u8").view("<u8")
    width = max(1, (int(bits.max(initial=0)).bit_length() + 7) // 8)
    planes = bits.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return _HEAD.pack(len(bits), width) + (pa.compress(planes, "zstd", asbytes=True) if planes else b"")


def unpack(data: bytes) -> np.ndarray:
    """The array that ``pack`` was given, as 64-bit integers."""
    n, width = _HEAD.unpack_from(data)
    out = np.zeros((n, 8), np.uint8)
    if n:
        planes = pa.decompress(memoryview(data)[_HEAD.size :], n * width, "zstd", asbytes=True)
        out[:, :width] = np.frombuffer(planes, np.uint8).reshape(width, n).T
    return out.reshape(-1).view("<i8")


def pack_rising(values: np.ndarray) -> bytes:
    """Pack numbers in ascending order by their differences."""
    return pack(np.diff(values.astype(np.uint64), prepend=np.uint64(0)))


def unpack_rising(data: bytes) -> np.ndarray:
    """The array that ``pack_rising`` was given, as unsigned 64-bit integers."""
    return np.cumsum(unpack(data).view(np.uint64), dtype=np.uint64)


def deal(part: np.ndarray, parts: int) -> list[np.ndarray]:
    """The places in ``part`` that hold 0, 1 and so on, each in ascending order."""
    part = part.astype(np.min_scalar_type(parts))  # short numbers sort faster
    return np.split(np.argsort(part, kind="stable"), np.cumsum(np.bincount(part, minlength=parts))[:-1])
