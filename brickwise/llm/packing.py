"""Compact byte forms of integer arrays, for arrays that travel or are stored as one value."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(values: np.ndarray) -> bytes:
    """Compress integers byte place by byte place, without the leading places that are zero in all of them."""
    values = np.ascontiguousarray(values).astype(np.uint64)
    digits, width = values.view(np.uint8).reshape(-1, 8), (int(values.max(initial=0)).bit_length() + 7) // 8
    planes = np.empty((width, len(digits)), np.uint8)
    for place in range(width):
        planes[place] = digits[:, place]
    return len(digits).to_bytes(8, "little") + bytes([width]) + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), data[8]
    values = np.zeros(size, np.uint64)
    planes = np.frombuffer(pa.decompress(data[9:], size * width, codec="zstd"), np.uint8).reshape(width, size)
    for place in range(width):
        values.view(np.uint8).reshape(-1, 8)[:, place] = planes[place]
    return values


def pack_sorted(values: np.ndarray) -> bytes:
    """Compress ascending integers by their gaps."""
    values = values.astype(np.uint64)
    return pack(np.diff(values, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)
