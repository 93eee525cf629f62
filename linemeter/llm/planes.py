"""Byte-plane and bit-plane compression for unsigned integers.

A plane holds the same byte, or bit, of every value. The high-order planes of small values are
nearly constant, so zstandard compresses them far better separately than when they are interleaved
with the noisy low-order planes.
"""

from collections.abc import Sequence

import numpy as np
import zstandard


def compress(values: np.ndarray, plane_bits: int = 8, level: int = 3) -> list[bytes]:
    """Return one zstandard frame per plane, lowest first, omitting all-zero high-order bytes."""
    n_bytes = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = [(values >> (8 * byte)).astype(np.uint8) for byte in range(n_bytes)]
    if plane_bits == 1:
        planes = [np.packbits(plane >> bit & 1) for plane in planes for bit in range(8)]
    compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
    return [compressor.compress(plane) for plane in planes]


def decompress(
    frames: Sequence[bytes], count: int, plane_bits: int = 8, dtype: str = "<u4"
) -> np.ndarray:
    """Decode ``count`` values from the output of ``compress``. A corrupt frame raises an error."""
    values = np.zeros(count, dtype)
    decompressor = zstandard.ZstdDecompressor()
    for plane_idx, frame in enumerate(frames):
        plane = np.frombuffer(decompressor.decompress(frame), np.uint8)
        if plane_bits == 1:
            plane = np.unpackbits(plane, count=count)
        values |= plane.astype(dtype) << (plane_idx * plane_bits)
    return values
