"""Compressed columns of whole numbers inside a binary value."""

from __future__ import annotations

import numpy as np
import zstandard


def pack_numbers(values: np.ndarray) -> bytes:
    """64-bit ``values`` compressed, all first bytes before all second ones, so that small numbers take little room."""
    planes = np.ascontiguousarray(values).reshape(-1).view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(planes).tobytes())


def unpack_numbers(packed: bytes, kind: type = np.int64) -> np.ndarray:
    """What ``pack_numbers`` stored, as one row."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), dtype=np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)
