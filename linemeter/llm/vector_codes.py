"""4-bit scalar quantization of unit vectors, with a bound on each vector's angular error.

Angles satisfy the triangle inequality, so the angle between two vectors differs from the angle
between their quantized forms by at most the sum of the two error bounds.
"""

import numpy as np
import pyarrow as pa

from linemeter.llm import arrays

_QUANTIZATION_LEVELS = 7
# Step size of the one-byte error bound. The bound includes one extra step to cover rounding error.
_ANGLE_STEP = np.pi / 500


def encode(vectors: np.ndarray) -> pa.BinaryArray:
    """Quantize each row into a one-byte error bound followed by two components per byte."""
    vectors = np.pad(vectors, ((0, 0), (0, vectors.shape[1] % 2)))
    levels = np.rint(
        _QUANTIZATION_LEVELS * vectors / np.abs(vectors).max(axis=1, keepdims=True)
    )
    cosines = (levels * vectors).sum(axis=1) / np.linalg.norm(levels, axis=1)
    error_bounds = np.ceil(np.arccos(np.minimum(cosines, 1)) / _ANGLE_STEP) + 1
    nibbles = (levels + _QUANTIZATION_LEVELS).astype(np.uint8)
    codes = np.column_stack(
        [error_bounds.astype(np.uint8), nibbles[:, ::2] << 4 | nibbles[:, 1::2]]
    )
    return arrays.to_binary(codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1])


def decode(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode equal-length codes into unit vectors and their error bounds in radians."""
    codes = arrays.from_binary(column)[0].reshape(len(column), -1)
    nibbles = np.stack([codes[:, 1:] >> 4, codes[:, 1:] & 15], axis=2).reshape(
        len(codes), -1
    )
    levels = nibbles - float(_QUANTIZATION_LEVELS)
    return (
        levels / np.linalg.norm(levels, axis=1, keepdims=True),
        codes[:, 0] * _ANGLE_STEP,
    )
