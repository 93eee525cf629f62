"""Shared helpers for preparing document tables for the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemeter.llm.tasks import partition_count


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with ``""`` and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def select_texts(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    **extra_cols: Column
) -> DataFrame:
    """Select ``doc_id``, the sanitized ``text`` and any ``extra_cols``."""
    return documents.select(
        F.col(id_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def estimate_text_bytes(df: DataFrame) -> int:
    """Return the total text size in bytes, plus a per-row overhead so that empty texts count."""
    return df.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0


def shard_by_doc_id(df: DataFrame) -> DataFrame:
    """Range-partition and sort by ``doc_id``, nulls first, and add the partition ID as ``shard``.

    Ties are broken by the hash of the text.
    """
    sort_keys = ["doc_id", F.xxhash64("text")]
    num_shards = partition_count(df.sparkSession, estimate_text_bytes(df))
    sorted_df = df.repartitionByRange(num_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_df.withColumn("shard", F.spark_partition_id())
