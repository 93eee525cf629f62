"""Vectorized word operations on batches of texts, backed by flat arrays."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from linemeter.llm import arrays

# Base of the polynomial hash modulo 2**64. Any large odd number works.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch. Text i's words are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.StringArray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array | pa.ChunkedArray) -> Self:
        """Split texts into words on ASCII whitespace (space and U+0009 to U+000D)."""
        return cls.of_lists(pc.ascii_split_whitespace(arrays.to_contiguous(texts)))

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> Self:
        """Build from one list of strings per text, dropping empty strings."""
        bounds = arrays.sizes_to_bounds(lists.value_lengths().to_numpy())
        unfiltered = cls(lists.flatten(), bounds)
        return unfiltered.where(unfiltered.lengths > 0)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each word."""
        return pc.binary_length(self.values).to_numpy()

    def where(self, mask: np.ndarray) -> Self:
        """Filter the words by a boolean mask."""
        return type(self)(
            self.values.filter(mask), arrays.sizes_to_bounds(mask)[self.bounds]
        )

    def refined(self, transform: Callable[[pa.StringArray], "Words"]) -> Self:
        """Flat-map each word to zero or more words, applying ``transform`` to distinct words only."""
        dict_encoded = self.values.dictionary_encode()
        transformed = transform(dict_encoded.dictionary)
        replacements = arrays.to_list(transformed.values, transformed.bounds).take(
            dict_encoded.indices
        )
        replacement_bounds = arrays.sizes_to_bounds(
            replacements.value_lengths().to_numpy()
        )
        return type(self)(replacements.flatten(), replacement_bounds[self.bounds])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        dict_encoded = self.values.dictionary_encode()
        return hash_strings(dict_encoded.dictionary)[dict_encoded.indices.to_numpy()]

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` words that fits within one text."""
        return arrays.window_starts(self.bounds, size)

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Yield the words of each range, joined by single spaces. Ranges must be non-empty."""
        spaced, byte_bounds = arrays.from_binary(
            pc.binary_join_element_wise(self.values, "", " ")
        )
        content = spaced.tobytes()
        return (
            content[a:b]
            for a, b in zip(byte_bounds[starts].data, (byte_bounds[stops] - 1).data)
        )

    def windows(self, starts: np.ndarray, size: int) -> pa.StringArray:
        """Return the window of ``size`` words at each start index, joined by single spaces."""
        columns = (self.values.take(starts + offset) for offset in range(size))
        return pc.binary_join_element_wise(*columns, " ")

    def joined(self) -> pa.StringArray:
        """Join each text's words with single spaces."""
        return pc.binary_join(arrays.to_list(self.values, self.bounds), " ")


def translate_ascii(
    strings: pa.Array | pa.ChunkedArray, table: bytes
) -> pa.StringArray:
    """Translate the strings' ASCII characters using a table from ``bytes.maketrans``."""
    content, bounds = arrays.from_binary(strings)
    translated = np.frombuffer(content.tobytes().translate(table), np.uint8)
    return arrays.to_binary(translated, bounds).view(pa.string())


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    contents = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, contents), np.uint64, len(strings))


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a polynomial hash of every full window ``hashes[i:i + size]``."""
    n_windows = max(len(hashes) - size + 1, 0)
    window_hashes = hashes[:n_windows].copy()
    for offset in range(1, size):
        window_hashes *= _HASH_BASE
        window_hashes += hashes[offset : offset + n_windows]
    return window_hashes


def window_coverage_mask(starts: np.ndarray, size: int, n_positions: int) -> np.ndarray:
    """Return a mask of the positions covered by a window of ``size`` at any of ``starts``."""
    coverage = np.cumsum(np.bincount(starts, minlength=n_positions))
    coverage[size:] -= coverage[:-size].copy()
    return coverage > 0
