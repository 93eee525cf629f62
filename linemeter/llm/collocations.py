"""Collocation mining: find phrases whose words occur together far more often than apart.

1. Build a compacted, weighted de Bruijn graph for each text block. Its edge weights and node flows
   give the block's phrase counts. The graphs are additive, so these counts only need to be summed.
2. Shuffle the counts by phrase hash and sum them. They are packed into compressed messages
   (parcels), since nearly all are 1 and one row per phrase would be several times larger. Each
   group sends to at most ``FAN_OUT`` groups, over as many shuffle steps as the corpus needs. This
   keeps messages full and limits skew: even the most frequent phrase reaches a task only once per
   message. Phrases are compared by text, never by hash.
3. Score and rank the frequent phrases, a small table, in Spark SQL.
"""

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemeter.llm import arrays, tasks
from linemeter.llm.corpus import estimate_text_bytes, sanitize_text
from linemeter.llm.de_bruijn import DeBruijnGraph
from linemeter.llm.selection import top_n_per_group
from linemeter.llm.words import Words, hash_strings, translate_ascii
from linemeter.operators.skew import salted_lookup_join
from linemeter.storage.workspace import write_scratch_table

BLOCK_BYTES = 8 << 20
# Bytes of input text whose phrase counts are aggregated in memory at a time.
GROUP_BYTES = 4 << 20
FAN_OUT = 1 << 14
SCORE_SCALE = 1_000_000
UNKNOWN_LANGUAGE = "und"
# Phrases never span these characters.
SEGMENT_DELIMITERS = ".,;:!?\n\x0b\x0c\r"

_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + SEGMENT_DELIMITERS).encode(),
    (string.ascii_lowercase + "\n" * len(SEGMENT_DELIMITERS)).encode(),
)
_MESSAGE_SCHEMA = "group long, lang string, phrases binary, counts binary"


def count_phrases(
    documents: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Count the phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    Returns ``lang``, ``phrase`` and ``count``. ASCII letters are lowercased, and each text is split
    into segments on ``SEGMENT_DELIMITERS``, then into words on spaces and tabs. Overlapping
    occurrences are all counted. Each language also has a row for the empty phrase, which holds its
    total word count.

    Null or empty texts have no words, and a null language becomes ``und``. IDs are not used, so
    duplicate rows are counted again. Texts are never truncated, other columns are ignored, and an
    empty input returns no rows.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("a phrase has at least two words and occurs at least once")
    lang = F.coalesce(
        F.make_valid_utf8(F.col(lang_col).cast("string")), F.lit(UNKNOWN_LANGUAGE)
    )
    texts_df = documents.select(
        sanitize_text(text_col).alias("text"), lang.alias("lang")
    )
    text_bytes = estimate_text_bytes(texts_df)
    routes = _ShuffleRouter.for_groups(math.ceil(text_bytes / GROUP_BYTES))
    # Even when compressed, the phrases are several times larger than the source text.
    num_partitions = tasks.partition_count(
        texts_df.sparkSession, max_words * text_bytes
    )

    def partition_by_group(parcels: DataFrame) -> DataFrame:
        return tasks.dealt(parcels, "group", num_partitions)

    messages_df = tasks.map_partitions(
        texts_df,
        partial(_count_block_phrases, max_words, routes),
        _MESSAGE_SCHEMA,
        BLOCK_BYTES,
    )
    for step in range(1, routes.steps):
        merge_fn = partial(_merge_and_forward, routes, step)
        messages_df = tasks.map_groups(
            partition_by_group(messages_df),
            ["group", "lang"],
            merge_fn,
            _MESSAGE_SCHEMA,
        )
    schema = "lang string, phrase string, count long"
    filter_fn = partial(_filter_frequent_phrases, min_count)
    return write_scratch_table(
        tasks.map_groups(
            partition_by_group(messages_df), ["group", "lang"], filter_fn, schema
        ),
        "phrases",
    )


def rank_collocations(
    counts: DataFrame, top_n: int = 2000, nested_percent: int = 80
) -> DataFrame:
    """Return the ``top_n`` phrases per language, ranked by the Dice score of their weakest split.

    ``counts`` is the output of ``count_phrases``. Splitting a phrase that occurs ``a`` times into
    two parts that occur ``l`` and ``r`` times gives a ``score`` of ``2a / (l + r)``, in integer
    millionths. If splits tie, the first is used. A phrase is dropped if a longer phrase containing
    it accounts for at least ``nested_percent`` percent of its occurrences. Ranking ties are broken
    by ``a`` descending, then by the phrase's bytes. Returns ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, the language's total word count ``n``, and ``score``.
    """
    num_words = F.size(F.split("phrase", " "))
    phrases = counts.select(
        "lang", "phrase", F.col("count").alias("a"), num_words.alias("size")
    )
    candidates_df = write_scratch_table(
        _drop_nested_phrases(phrases.where("size > 1"), nested_percent), "candidates"
    )
    sort_order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked_df = top_n_per_group(
        _score_weakest_splits(candidates_df, counts),
        "lang",
        sort_order,
        top_n,
        "phrase",
    )
    word_totals_df = counts.where(F.col("phrase") == "").select(
        "lang", F.col("count").alias("n")
    )
    return ranked_df.join(word_totals_df, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def _slice_phrase(count: Column) -> Column:
    """Return the first ``count`` words of the phrase, or the last ``-count`` if it is negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), count)


def _as_decimal(name: str) -> Column:
    return F.col(name).cast("decimal(19, 0)")


def _drop_nested_phrases(phrases: DataFrame, nested_percent: int) -> DataFrame:
    """Drop phrases with at least ``nested_percent`` percent of occurrences in one longer phrase.

    Checking one-word extensions is enough, because a phrase is at least as frequent as any phrase
    that contains it.
    """
    subphrase = F.explode(
        F.array(_slice_phrase(F.col("size") - 1), _slice_phrase(1 - F.col("size")))
    )
    subphrases_df = phrases.where("size > 2").select(
        "lang", subphrase.alias("phrase"), "a"
    )
    extension_counts_df = subphrases_df.groupBy("lang", "phrase").agg(
        F.max("a").alias("longer")
    )
    is_standalone = F.col("longer").isNull() | (
        _as_decimal("longer") * 100 < _as_decimal("a") * nested_percent
    )
    return (
        phrases.join(extension_counts_df, ["lang", "phrase"], "left")
        .where(is_standalone)
        .drop("longer")
    )


def _score_weakest_splits(candidates_df: DataFrame, counts: DataFrame) -> DataFrame:
    """Return ``l``, ``r`` and ``score`` for the lowest-scoring split of each candidate.

    Common words are part of very many candidates, so the join is salted to handle the skew.
    """
    splits_df = candidates_df.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))
    )
    split_parts = F.array(
        _slice_phrase(F.col("cut")), _slice_phrase(F.col("cut") - F.col("size"))
    )
    parts_df = splits_df.select("*", F.posexplode(split_parts).alias("side", "part"))
    part_counts_df = counts.withColumnRenamed("phrase", "part")
    joined_df = salted_lookup_join(
        parts_df, part_counts_df, ["lang", "part"], spread_by=["phrase"]
    )
    side_counts = (
        F.max(F.when(F.col("side") == side, F.col("count"))).alias(name)
        for side, name in enumerate("lr")
    )
    score = F.call_function(
        "div", _as_decimal("a") * (2 * SCORE_SCALE), _as_decimal("l") + _as_decimal("r")
    )
    return (
        joined_df.repartition("lang", "phrase")
        .groupBy("lang", "phrase", "a", "cut")
        .agg(*side_counts)
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.*")
    )


@dataclass(frozen=True)
class _ShuffleRouter:
    """Routes phrases to groups through a multi-step shuffle.

    A group ID has ``steps`` digits in base ``fan_out``. Each step shifts one digit of the phrase's
    hash into its group ID, so the final group depends only on the hash, not on the initial group.
    """

    fan_out: int
    steps: int

    @classmethod
    def for_groups(cls, groups: int) -> Self:
        steps = math.ceil(math.log(max(groups, 2), FAN_OUT))
        return cls(math.ceil(max(groups, 1) ** (1 / steps)), steps)

    def send(
        self,
        step: int,
        group: int,
        lang: str,
        phrases: pa.StringArray,
        counts: np.ndarray,
    ) -> tasks.Columns:
        """Pack a group's phrases and counts into one compressed message per destination group."""
        digits = (hash_strings(phrases) // self.fan_out**step % self.fan_out).astype(
            np.uint16
        )
        sort_indices = np.argsort(digits, kind="stable")
        starts = arrays.run_starts(digits[sort_indices])
        bounds = np.append(starts, len(sort_indices))
        joined_phrases = pc.binary_join(
            arrays.to_list(phrases.take(sort_indices), bounds), "\n"
        )
        shifted_group = group * self.fan_out % self.fan_out**self.steps
        return {
            "group": shifted_group + digits[sort_indices][starts].astype(np.int64),
            "lang": [lang] * len(starts),
            "phrases": _compress_values(joined_phrases),
            "counts": _compress_values(arrays.to_binary(counts[sort_indices], bounds)),
        }


def _count_block_phrases(
    max_words: int, routes: _ShuffleRouter, batches: Iterable[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    for batch in batches:
        encoded_batch = batch.append_column(
            "code", batch["lang"].dictionary_encode().indices
        )
        for block in tasks.runs(encoded_batch.sort_by("code"), "code"):
            segments = pc.split_pattern(
                translate_ascii(block["text"], _NORMALIZATION_TABLE), "\n"
            ).flatten()
            phrases, counts = zip(
                *DeBruijnGraph.of(Words.split(segments), max_words).counts()
            )
            # The initial group is arbitrary, as long as blocks are distributed evenly.
            group = int(hash_strings(block["text"]).sum())
            lang = block["lang"][0].as_py()
            yield routes.send(
                0, group, lang, pa.concat_arrays(phrases), np.concatenate(counts)
            )


def _merge_and_forward(
    routes: _ShuffleRouter, step: int, parcels: pa.Table
) -> tasks.Columns:
    group, lang = (parcels[name][0].as_py() for name in ("group", "lang"))
    return routes.send(step, group, lang, *_sum_phrase_counts(parcels))


def _filter_frequent_phrases(min_count: int, parcels: pa.Table) -> tasks.Columns:
    phrases, counts = _sum_phrase_counts(parcels)
    keep_mask = (counts >= min_count) | (pc.binary_length(phrases).to_numpy() == 0)
    lang = pa.repeat(parcels["lang"][0], keep_mask.sum())
    return {
        "lang": lang,
        "phrase": phrases.filter(keep_mask),
        "count": counts[keep_mask],
    }


def _sum_phrase_counts(parcels: pa.Table) -> tuple[pa.StringArray, np.ndarray]:
    """Decompress the messages and return their distinct phrases and total counts."""
    encoded_phrases = (
        pc.split_pattern(_decompress_values(parcels["phrases"]), "\n")
        .flatten()
        .dictionary_encode()
    )
    counts, _ = arrays.from_binary(_decompress_values(parcels["counts"]), np.int64)
    totals = np.zeros(len(encoded_phrases.dictionary), np.int64)
    np.add.at(totals, encoded_phrases.indices.to_numpy(), counts)
    return encoded_phrases.dictionary.view(pa.string()), totals


def _compress_values(values: pa.Array) -> list[bytes]:
    compress = zstandard.ZstdCompressor(level=1).compress
    return [compress(value.as_buffer()) for value in values]


def _decompress_values(values: pa.ChunkedArray) -> pa.BinaryArray:
    return pa.array(
        map(zstandard.ZstdDecompressor().decompress, values.to_pylist()), pa.binary()
    )
