"""Boilerplate removal: drop lines shared by many documents, such as menus, banners and licences.

Lines are normalised and reduced to 128-bit hashes before any shuffle, so only hashes and positions
are aggregated and joined. Each document is assigned a salt bucket (``lane``), and hashes are counted
and joined per bucket, so even a line that appears in every document is spread across all tasks.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemeter.llm.corpus import select_texts
from linemeter.llm.expressions import let
from linemeter.operators.records import with_parsed_column
from linemeter.storage.workspace import write_scratch_table

SALT_BUCKETS = 1024

_HASH_COLS = ["high", "low"]
# The text hash distinguishes rows with duplicate or null ids.
_ROW_KEYS = ["has_id", "id", "text_hash"]


def remove_common_lines(
    documents: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every occurrence of lines whose key appears in at least ``min_documents`` documents.

    Lines are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A to Z
    lowercased; lines with keys shorter than ``min_length`` code points are always kept. Returns
    ``doc_id``, ``n_lines``, ``n_dropped``, the 0-based ``dropped`` positions, and the remaining
    lines, unchanged and in order, as ``text``.

    Each input row produces one output row, so empty input produces an empty result. A null or empty
    text counts as one empty line. Rows that share an id count as one document, as do rows with a
    null id and the same text. Texts are never truncated, and other columns are ignored.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be positive")
    texts_df = select_texts(documents, id_col, text_col).withColumns(
        {
            "has_id": F.col("doc_id").isNotNull(),
            "id": F.coalesce("doc_id", F.xxhash64("text")),
            "text_hash": F.xxhash64("text"),
        }
    )
    lines = write_scratch_table(_hash_lines(texts_df, min_length), "lines")
    # The common hashes and dropped positions both grow with the corpus, so never broadcast them.
    common_df = _find_common_hashes(lines, min_documents).hint("merge")
    positions = F.sort_array(F.collect_set("position")).alias("dropped")
    dropped_df = (
        lines.join(common_df, [*_HASH_COLS, "lane"], "left_semi")
        .groupBy(*_ROW_KEYS)
        .agg(positions)
    )

    dropped = F.coalesce("dropped", F.array().cast("array<int>"))
    joined_df = texts_df.join(dropped_df.hint("merge"), _ROW_KEYS, "left")
    return joined_df.select(
        "doc_id", _split_lines().alias("lines"), dropped.alias("dropped")
    ).select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
        "dropped",
        let(F.col("lines"), _join_kept_lines).alias("text"),
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _hash_lines(texts_df: DataFrame, min_length: int) -> DataFrame:
    """Return the row keys, salt bucket, position and key hash of each line long enough to drop."""
    lines = texts_df.select(
        *_ROW_KEYS, F.posexplode(_split_lines()).alias("position", "line")
    )
    # lower() is much faster than translate(), but would also change non-ASCII letters.
    lowercased = F.when(
        F.length("line") == F.octet_length("line"), F.lower("line")
    ).otherwise(F.translate("line", string.ascii_uppercase, string.ascii_lowercase))
    key = F.btrim(lowercased, F.lit(string.whitespace))
    return (
        with_parsed_column(lines, "key", key)
        .where(F.length("key") >= min_length)
        .select(
            *_ROW_KEYS,
            F.pmod(F.xxhash64("id"), F.lit(SALT_BUCKETS)).alias("lane"),
            "position",
            *(
                F.xxhash64(F.lit(hash_col), "key").alias(hash_col)
                for hash_col in _HASH_COLS
            ),
        )
    )


def _find_common_hashes(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return hashes found in at least ``min_documents`` documents, once per salt bucket they occur in."""
    # A single shuffle serves both to deduplicate each salt bucket's documents and to count them.
    distinct_df = (
        lines.repartition(*_HASH_COLS, "lane")
        .select(*_HASH_COLS, "lane", "has_id", "id")
        .distinct()
    )
    bucket_counts_df = distinct_df.groupBy(*_HASH_COLS, "lane").count()
    totals_df = bucket_counts_df.withColumn(
        "documents", F.sum("count").over(Window.partitionBy(*_HASH_COLS))
    )
    return totals_df.where(F.col("documents") >= min_documents).select(
        *_HASH_COLS, "lane"
    )


def _join_kept_lines(lines: Column) -> Column:
    kept_positions = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
    return F.array_join(
        F.transform(kept_positions, lambda position: lines[position]), "\n"
    )
