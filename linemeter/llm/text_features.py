"""Language-independent text features for separating prose from low-quality text.

Most features are structural. The surprisal features measure content: how rare a text's byte
trigrams, words and word bigrams are in high-quality text, based on hashed counts. Texts are split
into two folds and each is scored against the counts of the other fold, so a text's own n-grams
never leak into its score.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from linemeter.llm import arrays
from linemeter.llm.words import Words, hash_strings, rolling_hashes

# The counts array is indexed by (fold, n-gram type, hash bucket).
NGRAM_HASH_BITS = 20
NGRAM_COUNTS_SHAPE = (2, 3, 1 << NGRAM_HASH_BITS)

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops_and_commas": b".,",
    "exclamations": b"!?",
    "symbols": bytes(set(string.punctuation.encode()) - set(b".,!?")),
    "line_breaks": b"\n",
}
FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "log_words",
    "word_length",
    "short_words",
    "long_words",
    "one_byte_words",
    "repeated_words",
    "commonest_word",
    "doubled_words",
    "repeated_phrases",
    "repeated_lines",
    "compressed_size",
    "letter_surprisal",
    "word_surprisal",
    "pair_surprisal",
)


def count_ngrams(texts: pa.StringArray, counts: np.ndarray) -> None:
    """Add the texts' n-gram counts in place to ``counts``, of shape ``NGRAM_COUNTS_SHAPE``."""
    words = Words.split(texts)
    folds = _assign_folds(texts)
    for ngram_type, (buckets, bounds) in enumerate(
        _hash_ngrams(texts, words, words.hashes())
    ):
        fold_buckets = np.repeat(folds << NGRAM_HASH_BITS, np.diff(bounds)) + buckets
        counts[:, ngram_type] += np.bincount(
            fold_buckets, minlength=2 << NGRAM_HASH_BITS
        ).reshape(2, -1)


def compute_surprisals(counts: np.ndarray) -> np.ndarray:
    """Return each n-gram's surprisal in units of 1/8 bit, with add-0.5 smoothing."""
    surprisals = np.empty(NGRAM_COUNTS_SHAPE, np.uint8)
    for table_idx in np.ndindex(NGRAM_COUNTS_SHAPE[:2]):
        bits = np.log2((counts[table_idx].sum() + 1) / (counts[table_idx] + 0.5))
        surprisals[table_idx] = np.minimum(8 * bits, 255)
    return surprisals


def compute_features(texts: pa.StringArray, surprisals: np.ndarray) -> np.ndarray:
    """Return one feature vector per full text, in ``FEATURE_NAMES`` order. Most are ratios."""
    content, bounds = arrays.from_binary(texts)
    n_bytes = np.maximum(np.diff(bounds), 1)
    class_lookup = np.zeros(256, np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES.values(), 1):
        class_lookup[list(members)] = class_id
    class_ids = class_lookup[content]
    features = [
        arrays.row_sums(class_ids == n, bounds) / n_bytes
        for n in range(1, class_lookup.max() + 1)
    ]

    words = Words.split(texts)
    n_words = np.maximum(words.counts, 1)
    lengths = words.lengths
    hashes = words.hashes()
    row_ids = arrays.owners(words.bounds)
    features.append(np.log1p(words.counts))
    for values in (np.minimum(lengths, 40), lengths <= 3, lengths >= 16, lengths == 1):
        features.append(arrays.row_sums(values, words.bounds) / n_words)
    n_repeats, max_counts = _count_repeats(row_ids, hashes, len(texts))
    bigrams = words.window_starts(2)
    trigrams = words.window_starts(3)
    n_doubled = np.bincount(
        row_ids[bigrams[hashes[bigrams] == hashes[bigrams + 1]]], minlength=len(texts)
    )
    n_trigram_repeats, _ = _count_repeats(
        row_ids[trigrams], rolling_hashes(hashes, 3)[trigrams], len(texts)
    )
    features += [
        n_repeats / n_words,
        np.maximum(max_counts - 1, 0) / n_words,
        n_doubled / n_words,
    ]
    features.append(n_trigram_repeats / n_words)

    lines = Words.of_lists(pc.split_pattern(texts, "\n"))
    n_repeats, _ = _count_repeats(
        arrays.owners(lines.bounds), lines.hashes(), len(texts)
    )
    features.append(n_repeats / np.maximum(lines.counts, 1))
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed_sizes = [
        len(compress(content[start:stop]))
        for start, stop in zip(bounds[:-1], bounds[1:])
    ]
    features.append(np.minimum(compressed_sizes / n_bytes, 1))

    other_folds = 1 - _assign_folds(texts)
    for ngram_type, (buckets, ngram_bounds) in enumerate(
        _hash_ngrams(texts, words, hashes)
    ):
        buckets += np.repeat(other_folds << NGRAM_HASH_BITS, np.diff(ngram_bounds))
        bits = (
            arrays.row_sums(surprisals[:, ngram_type].take(buckets), ngram_bounds) / 8
        )
        features.append(bits / np.maximum(np.diff(ngram_bounds), 1))
    return np.column_stack(features).astype(np.float32)


def _assign_folds(texts: pa.StringArray) -> np.ndarray:
    return (hash_strings(texts) & 1).astype(np.uint32)


def _hash_ngrams(
    texts: pa.StringArray, words: Words, hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hash buckets and text bounds per n-gram type. One n-gram ends at each byte or word."""
    word_units = (hashes, words.bounds)
    for ngram_size, (units, bounds) in (
        (3, arrays.from_binary(texts)),
        (1, word_units),
        (2, word_units),
    ):
        units = units.astype(np.uint32)
        ngram_hashes = units * _HASH_MULTIPLIER
        text_starts = bounds[bounds < len(units)]
        for _ in range(ngram_size - 1):
            ngram_hashes = np.roll(ngram_hashes, 1)
            ngram_hashes[text_starts] = 0
            ngram_hashes += units
            ngram_hashes *= _HASH_MULTIPLIER
        yield ngram_hashes >> 32 - NGRAM_HASH_BITS, bounds


def _count_repeats(
    row_ids: np.ndarray, hashes: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's number of duplicate hashes and the count of its most frequent hash."""
    keys, counts = np.unique(
        row_ids << 40 | (hashes >> 24).view(np.int64), return_counts=True
    )
    max_counts = np.zeros(n_rows, np.int64)
    np.maximum.at(max_counts, keys >> 40, counts)
    return np.bincount(keys >> 40, counts - 1, n_rows), max_counts
