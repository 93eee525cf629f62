"""Ragged arrays as flat values plus row offsets: row i is ``values[bounds[i]:bounds[i + 1]]``."""

import numpy as np
import pyarrow as pa


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to row bounds."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def window_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Return the start index of every sliding window of ``size`` values that fits in one row."""
    row_ends = np.repeat(bounds[1:], np.diff(bounds))
    return np.flatnonzero(np.arange(len(row_ends)) + size <= row_ends)


def steps(values: np.ndarray, row_starts: np.ndarray) -> np.ndarray:
    """Delta-encode each row, leaving the values at ``row_starts`` unchanged."""
    previous = np.roll(values, 1)
    previous[row_starts] = 0
    return values - previous


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row of integers or booleans. An empty row sums to 0."""
    sums = np.zeros(len(bounds) - 1, np.int64)
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=np.int64)
    return sums


def run_starts(*key_arrays: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys across the equal-length arrays."""
    is_run_start = np.ones(len(key_arrays[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in key_arrays]
    )
    return np.flatnonzero(is_run_start)


def to_contiguous(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of a string or binary column, viewed as ``dtype``."""
    if len(column) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    column = to_contiguous(column).cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build a binary column from the raw bytes of each row."""
    data = np.ascontiguousarray(values).view(np.uint8)
    offsets = np.ascontiguousarray(bounds, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def from_list(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of a numeric list column."""
    column = to_contiguous(column)
    return column.flatten().to_numpy(), sizes_to_bounds(
        column.value_lengths().to_numpy()
    )


def to_list(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build a list column from values and bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
