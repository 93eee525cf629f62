"""Detect benchmark items in training text using BM25 retrieval and overlap verification.

Test items are stored in an inverted index of word trigrams, so scores reflect word order rather
than shared vocabulary. Each document is split into overlapping passages, and each passage is used
as a query: block-max WAND returns all items that score above their threshold, and their question
and answer are then compared with the passage.

Whether an item has leaked is independent of the other items. Its own length determines the passage
length, and its threshold is the lowest score a leak of it can have, so retrieval has no false
negatives.

The corpus is scanned once with a compact bitmap filter of all terms, and only the few words that
pass are stored as excerpts. A benchmark too large to broadcast at once is split into shards, and
the excerpts are searched for each shard in turn.

Word matching ignores case, punctuation and Unicode normalization form. In scripts written without
spaces, each character is treated as a word.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemeter.llm import arrays, tasks
from linemeter.llm.corpus import select_texts, sanitize_text
from linemeter.llm.selection import build_batch_filters
from linemeter.llm.wand import BlockMaxIndex
from linemeter.llm.words import (
    Words,
    window_coverage_mask,
    rolling_hashes,
    translate_ascii,
)
from linemeter.storage.workspace import write_scratch_table

# Standard BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75

_LEAK_SCHEMA = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_UNSPACED_SCRIPTS = (
    "Han",
    "Hiragana",
    "Katakana",
    "Thai",
    "Lao",
    "Khmer",
    "Myanmar",
    "Tibetan",
)
_UNSPACED_PATTERN = "|".join(rf"\p{{{script}}}" for script in _UNSPACED_SCRIPTS)
# The filter uses about 1,000 bits per term, up to 16 MB. A fuller filter has more false positives.
_MAX_FILTER_BITS = 27


@dataclass(frozen=True)
class DecontaminationConfig:
    """Leak detection thresholds and the size of each benchmark index shard.

    A question or answer word is matched if it lies in a run of ``run_words`` consecutive words that
    also appears in the passage; a shorter question or answer must match in full. An item has leaked
    if at least ``min_overlap`` of its question and ``min_words`` of its words (or all, if it has
    fewer) are matched, or if the answer alone meets both thresholds. An item's stride starts at
    ``min_stride`` and doubles until it is at least the item's length. Its passages are two strides
    long and start one stride apart.
    """

    term_words: int = 3
    run_words: int = 5
    min_overlap: float = 0.5
    min_words: int = 8
    min_stride: int = 64
    words_per_scan: int = 1_000_000

    def __post_init__(self):
        if min(astuple(self)) <= 0 or self.term_words > self.run_words:
            raise ValueError(
                "all settings must be positive, and a term must fit in a run"
            )


def split_items(
    benchmark_df: DataFrame, id_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """Split each item's text into a question and an answer.

    Returns ``item_id``, ``question`` and ``answer``. The last third of the words is used as the
    answer, as in a completion task. Each input row produces one output row regardless of its ID,
    and an empty input returns no rows. A null or empty text produces an empty question and answer.
    Other columns are ignored.
    """
    words = F.regexp_extract_all(sanitize_text(text_col), F.lit(r"\S+"), 0)
    items_df = benchmark_df.select(F.col(id_col).alias("item_id"), words.alias("words"))
    num_words = F.size("words")
    question_length = F.ceil(num_words * 2 / 3).cast("int")
    return items_df.select(
        "item_id",
        F.array_join(F.slice("words", 1, question_length), " ").alias("question"),
        F.array_join(F.slice("words", question_length + 1, num_words), " ").alias(
            "answer"
        ),
    )


def find_leaks(
    documents: DataFrame,
    items_df: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document and leaked item, with ``doc_id``, ``item_id`` and the best
    passage's ``score``, ``question_overlap`` and ``answer_overlap`` (null if there is no answer).

    ``items_df`` has ``item_id``, ``question`` and ``answer``. Null texts are treated as empty. An
    item with no words matches nothing, but single-word items are searched for. If an item has no
    question, its answer is used as the question. Items with identical words are deduplicated,
    keeping the smallest ID. Otherwise, null and duplicate IDs on either side are passed through,
    with one row each. The result is empty if either input is empty. Texts are never truncated, and
    other columns are ignored.
    """
    spark = documents.sparkSession
    parsed_df = _deduplicate_items(items_df, settings)
    num_items, num_terms, term_sizes = parsed_df.agg(
        F.count("*"), F.sum(F.size("terms")), F.flatten(F.collect_set("term_sizes"))
    ).first()
    if not num_items:
        return spark.createDataFrame([], _LEAK_SCHEMA)
    postings_df = write_scratch_table(
        _build_bm25_postings(parsed_df, num_items, num_terms), "postings"
    )
    term_sizes = set(term_sizes) - {0}
    texts_df = select_texts(documents, id_col, text_col)
    excerpts_df = _extract_excerpts(texts_df, postings_df, num_terms, term_sizes)
    leak_dfs = []
    for shard_filter in build_batch_filters(
        parsed_df, "item", F.size("words"), settings.words_per_scan
    ):
        shard_items = parsed_df.where(shard_filter).drop("terms").toArrow()
        shard_postings_df = postings_df.where(shard_filter)
        indexes = _BenchmarkIndex.by_stride(
            shard_items, shard_postings_df.toArrow(), settings
        )
        broadcast_indexes = spark.sparkContext.broadcast(indexes)
        shard_leaks_df = tasks.map_batches(
            excerpts_df,
            partial(_find_batch_leaks, broadcast_indexes, term_sizes),
            _LEAK_SCHEMA,
        )
        leak_dfs.append(write_scratch_table(shard_leaks_df, "leaks"))
        broadcast_indexes.unpersist()
    return reduce(DataFrame.unionByName, leak_dfs)


def build_contamination_report(
    documents: DataFrame, leaks_df: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Return each document's ``contaminated`` flag, leaked ``item_ids`` and maximum leak metrics.

    There is one row per input row. Rows with the same ID, including null, get the same results.
    """
    leak_summary_df = leaks_df.groupBy(F.col("doc_id").alias("leaked")).agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        *(
            F.max(name).alias(name)
            for name in ("score", "question_overlap", "answer_overlap")
        ),
    )
    doc_ids_df = documents.select(F.col(id_col).cast("long").alias("doc_id"))
    return doc_ids_df.join(
        leak_summary_df, F.col("doc_id").eqNullSafe(F.col("leaked")), "left"
    ).select(
        "doc_id",
        F.col("score").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"),
        *(
            F.coalesce(name, F.lit(0.0)).alias(name)
            for name in ("score", "question_overlap", "answer_overlap")
        ),
    )


def _deduplicate_items(
    items_df: DataFrame, settings: DecontaminationConfig
) -> DataFrame:
    """Parse the items, drop empty and duplicate ones, and add the surrogate key ``item``."""
    text_cols = (sanitize_text(name).alias(name) for name in ("question", "answer"))
    parsed_df = tasks.map_batches(
        items_df.select(F.col("item_id").cast("long"), *text_cols),
        partial(_parse_items, settings),
        "item_id long, words array<long>, n_question long, terms array<long>, "
        "term_sizes array<long>, needed long",
    )
    deduplicated_df = (
        parsed_df.where(F.size("words") > 0)
        .groupBy(*parsed_df.drop("item_id").columns)
        .agg(F.min("item_id").alias("item_id"))
    )
    return write_scratch_table(
        deduplicated_df.withColumn("item", F.monotonically_increasing_id()),
        "test-items",
    )


def _build_bm25_postings(
    parsed_df: DataFrame, num_items: int, num_terms: int
) -> DataFrame:
    """Build the postings table, with columns ``term``, ``item``, ``share`` and ``threshold``.

    ``share`` is the term's fraction of the item's BM25 score against itself. A leak contains at
    least ``needed`` of the item's term occurrences, so the sum of the ``needed`` lowest-weighted
    ones is a lower bound on its score and is used as the item's ``threshold``.
    """
    item_length = F.size("terms").alias("size")
    terms_df = parsed_df.select(
        "item", "needed", item_length, F.explode("terms").alias("term")
    )
    term_freqs_df = terms_df.groupBy(*terms_df.columns).agg(F.count("*").alias("tf"))
    doc_freqs_df = term_freqs_df.groupBy("term").agg(F.count("*").alias("df"))
    tf = F.col("tf")
    doc_freq = F.col("df")
    share = F.col("share")
    item_window = Window.partitionBy("item")
    idf = F.log1p((num_items - doc_freq + 0.5) / (doc_freq + 0.5))
    weight = (
        idf
        * tf
        * (K1 + 1)
        / (tf + K1 * (1 - B + B * F.col("size") * num_items / num_terms))
    )
    preceding_tf = F.sum(tf).over(item_window.orderBy(share / tf, "term")) - tf
    threshold_tf = F.greatest(F.least(F.col("needed") - preceding_tf, tf), F.lit(0))
    return (
        term_freqs_df.join(doc_freqs_df, "term")
        .withColumn("share", weight / F.sum(weight).over(item_window))
        .withColumn("least", threshold_tf * share / tf)
        .select(
            "term", "item", "share", F.sum("least").over(item_window).alias("threshold")
        )
    )


def _extract_excerpts(
    texts_df: DataFrame, postings_df: DataFrame, num_terms: int, sizes: set[int]
) -> DataFrame:
    """Return the ``positions`` and hashes of each document's ``words`` that may be in a term."""
    hash_bits = min(num_terms.bit_length() + 10, _MAX_FILTER_BITS)
    bit_index = F.shiftrightunsigned("term", 64 - hash_bits)
    bitmap_blocks = (
        postings_df.groupBy(F.shiftright(bit_index, 6))
        .agg(F.bit_or(_bit_mask(bit_index)))
        .toArrow()
    )
    bitmap = np.zeros(1 << hash_bits - 6, np.uint64)
    bitmap[bitmap_blocks[0].to_numpy()] = bitmap_blocks[1].to_numpy().view(np.uint64)
    broadcast_bitmap = texts_df.sparkSession.sparkContext.broadcast(bitmap)

    def filter_words(batch: pa.RecordBatch) -> tasks.Columns:
        words = _split_normalized_words(batch["text"])
        hashes = words.hashes()
        in_term = np.zeros(len(words.values), bool)
        for size in sizes:
            starts = words.window_starts(size)
            bit_indices = rolling_hashes(hashes, size)[starts] >> 64 - hash_bits
            passes_filter = (
                broadcast_bitmap.value[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1
            )
            for offset in range(size):
                in_term[starts[passes_filter] + offset] = True
        # Keep the word after each span as a zeroed separator, so that matches cannot cross a gap.
        kept_indices = np.flatnonzero(in_term | np.roll(in_term, 1))
        row_indices = np.searchsorted(words.bounds, kept_indices, "right") - 1
        row_starts = arrays.run_starts(row_indices)
        bounds = np.append(row_starts, len(kept_indices))
        return {
            "doc_id": batch["doc_id"].take(row_indices[row_starts]),
            "positions": arrays.to_binary(
                (kept_indices - words.bounds[row_indices]).astype(np.int32), bounds
            ),
            "words": arrays.to_binary(
                hashes[kept_indices] * in_term[kept_indices], bounds
            ),
        }

    filtered_df = tasks.map_batches(
        texts_df, filter_words, "doc_id long, positions binary, words binary"
    )
    excerpts_df = write_scratch_table(filtered_df, "excerpts")
    broadcast_bitmap.unpersist()
    return excerpts_df


def _bit_mask(bit_index: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit_index.bitwiseAND(63).cast("int")
    )


class _BenchmarkIndex:
    """Inverted index of items with the same stride, plus their words for overlap verification."""

    def __init__(
        self,
        items: pa.Table,
        postings: pa.Table,
        stride: int,
        settings: DecontaminationConfig,
    ):
        items = items.sort_by("item")
        self.stride = stride
        self.settings = settings
        self.ids = items["item_id"].to_pylist()
        self.n_question = items["n_question"].to_numpy()
        words, self.bounds = arrays.from_list(items["words"])
        self.words = words.view(np.uint64)
        postings = postings.filter(pc.is_in(postings["item"], items["item"]))
        item_indices = np.searchsorted(
            items["item"].to_numpy(), postings["item"].to_numpy()
        )
        # Normalize weights by the item's threshold, lowered slightly to allow for rounding error.
        self.thresholds = np.empty(items.num_rows)
        self.thresholds[item_indices] = postings["threshold"].to_numpy() * (1 - 1e-9)
        weights = postings["share"].to_numpy() / self.thresholds[item_indices]
        self.index = BlockMaxIndex(
            postings["term"].to_numpy().view(np.uint64), item_indices, weights
        )

    @classmethod
    def by_stride(
        cls, items: pa.Table, postings: pa.Table, settings: DecontaminationConfig
    ) -> list[Self]:
        """Build one index for each distinct item stride."""
        min_multiples = -(
            -pc.list_value_length(items["words"]).to_numpy() // settings.min_stride
        )
        strides = settings.min_stride << np.ceil(np.log2(min_multiples)).astype(
            np.int64
        )
        return [
            cls(items.filter(strides == stride), postings, stride, settings)
            for stride in np.unique(strides)
        ]

    def queries(
        self, positions: np.ndarray, terms: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the start position and indexed term IDs of each passage that has a WAND pivot."""
        index = self.index
        term_ids = np.minimum(np.searchsorted(index.terms, terms), len(index.terms) - 1)
        is_indexed = index.terms[term_ids] == terms
        positions = positions[is_indexed]
        term_ids = term_ids[is_indexed]
        # Passages start at every stride and are two strides long, so each term falls in two.
        doc_starts = positions >> 32 << 32
        stride_starts = positions - (positions - doc_starts) % self.stride
        candidate_starts = np.concatenate(
            [stride_starts, np.maximum(stride_starts - self.stride, doc_starts)]
        )
        passage_starts, passage_ids = np.unique(candidate_starts, return_inverse=True)
        passage_term_keys = np.unique(passage_ids << 32 | np.tile(term_ids, 2))
        term_ids = passage_term_keys & 0xFFFFFFFF
        starts = arrays.run_starts(passage_term_keys >> 32)
        stops = np.append(starts[1:], len(passage_term_keys))
        for i in np.flatnonzero(np.add.reduceat(index.maxima[term_ids], starts) >= 1):
            yield passage_starts[i], term_ids[starts[i] : stops[i]]

    def verify(
        self, item_index: int, passage: np.ndarray
    ) -> tuple[float, float | None] | None:
        """Return the question and answer overlap if the passage leaks the item, otherwise None."""
        settings = self.settings
        words = self.words[self.bounds[item_index] : self.bounds[item_index + 1]]
        question, answer = np.split(words, [self.n_question[item_index]])
        question_matches = _count_matched_words(question, passage, settings.run_words)
        answer_matches = _count_matched_words(answer, passage, settings.run_words)
        meets_min_words = question_matches + answer_matches >= min(
            settings.min_words, len(words)
        )
        if (
            meets_min_words and question_matches >= settings.min_overlap * len(question)
        ) or (
            answer_matches
            >= max(settings.min_overlap * len(answer), settings.min_words)
        ):
            return question_matches / len(question), (
                answer_matches / len(answer) if len(answer) else None
            )
        return None


def _find_batch_leaks(
    shared: Broadcast, sizes: set[int], batch: pa.RecordBatch
) -> tasks.Columns:
    """Find leaks in a batch of excerpts. Word positions are packed as ``row * 2**32 + offset``."""
    words, bounds = arrays.from_binary(batch["words"], np.uint64)
    positions = (
        arrays.owners(bounds) << 32
        | arrays.from_binary(batch["positions"], np.int32)[0]
    )
    starts_by_size = {size: arrays.window_starts(bounds, size) for size in sizes}
    terms = np.concatenate(
        [rolling_hashes(words, size)[starts] for size, starts in starts_by_size.items()]
    )
    term_positions = positions[np.concatenate(list(starts_by_size.values()))]
    best_matches = {}
    for benchmark in shared.value:
        for passage_start, term_ids in benchmark.queries(term_positions, terms):
            passage = words[
                slice(
                    *np.searchsorted(
                        positions, [passage_start, passage_start + 2 * benchmark.stride]
                    )
                )
            ]
            for item_index, score in benchmark.index.search(term_ids, 1):
                if overlaps := benchmark.verify(item_index, passage):
                    metrics = (
                        *overlaps,
                        round(score * benchmark.thresholds[item_index], 9),
                    )
                    match_key = (passage_start >> 32, benchmark, item_index)
                    best_matches[match_key] = max(
                        best_matches.get(match_key, metrics), metrics
                    )
    question_overlaps, answer_overlaps, scores = (
        zip(*best_matches.values()) if best_matches else ((), (), ())
    )
    return {
        "doc_id": batch["doc_id"].take(
            pa.array([row for row, *_ in best_matches], pa.int64())
        ),
        "item_id": [
            benchmark.ids[item_index] for _, benchmark, item_index in best_matches
        ],
        "score": scores,
        "question_overlap": question_overlaps,
        "answer_overlap": answer_overlaps,
    }


def _count_matched_words(words: np.ndarray, passage: np.ndarray, run_words: int) -> int:
    """Count the ``words`` covered by a run of consecutive words that is also in the passage."""
    if not len(words):
        return 0
    window_size = min(run_words, len(words))
    in_passage = np.isin(
        rolling_hashes(words, window_size), rolling_hashes(passage, window_size)
    )
    return int(
        window_coverage_mask(np.flatnonzero(in_passage), window_size, len(words)).sum()
    )


def _parse_items(
    settings: DecontaminationConfig, batch: pa.RecordBatch
) -> tasks.Columns:
    def hash_words(col_name: str) -> list[np.ndarray]:
        words = _split_normalized_words(batch[col_name])
        return np.split(words.hashes(), words.bounds[1:-1])

    def parse_item(*parts: np.ndarray) -> dict[str, object]:
        question, answer = parts = parts if len(parts[0]) else parts[::-1]
        term_sizes = [min(len(part), settings.term_words) for part in parts]
        return {
            "words": np.concatenate(parts).view(np.int64),
            "n_question": len(question),
            "terms": np.concatenate(list(map(rolling_hashes, parts, term_sizes))).view(
                np.int64
            ),
            "term_sizes": term_sizes,
            "needed": _min_required_terms(len(question), len(answer), settings),
        }

    rows = list(map(parse_item, hash_words("question"), hash_words("answer")))
    return {
        "item_id": batch["item_id"],
        **{name: [row[name] for row in rows] for name in rows[0]},
    }


def _min_required_terms(
    question_length: int, answer_length: int, settings: DecontaminationConfig
) -> int:
    """Return the minimum number of terms in a leak, given the question and answer word counts."""

    def count_min_terms(matched_words: float, part_length: int) -> int:
        run_size = min(settings.run_words, part_length)
        term_size = min(settings.term_words, part_length)
        covered_words = max(math.ceil(matched_words), run_size)
        return (
            math.ceil(covered_words * (run_size - term_size + 1) / run_size)
            if matched_words > 0
            else 0
        )

    min_total_matches = min(settings.min_words, question_length + answer_length)
    min_question_matches = max(
        settings.min_overlap * question_length, min_total_matches - answer_length
    )
    question_rule_terms = count_min_terms(
        min_question_matches, question_length
    ) + count_min_terms(min_total_matches - question_length, answer_length)
    min_answer_matches = max(settings.min_overlap * answer_length, settings.min_words)
    return (
        min(question_rule_terms, count_min_terms(min_answer_matches, answer_length))
        if min_answer_matches <= answer_length
        else question_rule_terms
    )


def _split_normalized_words(strings: pa.StringArray) -> Words:
    """Tokenize into lowercase alphanumeric words, splitting on punctuation and whitespace."""

    def normalize_tokens(distinct_tokens: pa.StringArray) -> Words:
        normalized = pc.utf8_lower(pc.utf8_normalize(distinct_tokens, "NFKC"))
        pattern = rf"[^\pL\pN\pM]+|({_UNSPACED_PATTERN})"
        return Words.split(pc.replace_substring_regex(normalized, pattern, r" \1 "))

    return Words.split(translate_ascii(strings, _PUNCTUATION_TO_SPACES)).refined(
        normalize_tokens
    )
