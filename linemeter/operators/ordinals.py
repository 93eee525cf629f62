"""Gapless, 1-based row numbers for messages, ordered by partition and then by offset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemeter.operators.offsets import build_offset_bitmaps, bitmap_base_offset
from linemeter.operators.ordered import (
    PART_COLUMN,
    OrderedGroups,
    RunningAggregate,
    block_range,
    offset_block,
)


def topic_order(offset_col: str = "msg_offset") -> OrderedGroups:
    """Treat a whole topic as one ordered group, sliced by offset block and then by block range."""
    block = F.struct("msg_partition", offset_block(F.col(offset_col)).alias("number"))
    parent_range = F.struct(
        f"{PART_COLUMN}.msg_partition",
        block_range(F.col(f"{PART_COLUMN}.number")).alias("number"),
    )
    return OrderedGroups.in_slices((), [offset_col], block, parent_range)


def with_ordinal(messages: DataFrame, output_col: str = "customer_id") -> DataFrame:
    """Add each message's ordinal as ``output_col``."""
    return topic_order().scan(messages, **{output_col: RunningAggregate.count()})


def with_file_ordinal(df: DataFrame, output_col: str = "customer_id") -> DataFrame:
    """Number the rows of a direct file scan by file modification time, path and line order."""
    split_fields = ("file_modification_time", "file_path", "file_block_start")
    indexed_df = df.select(
        "*",
        F.struct(*(f"_metadata.{field}" for field in split_fields)).alias("_split"),
        F.monotonically_increasing_id().alias("_line"),
    )
    hour = F.floor(F.unix_seconds(f"{PART_COLUMN}.file_modification_time") / 3600)
    file_order = OrderedGroups.in_slices((), ["_line"], F.col("_split"), hour)
    return file_order.scan(indexed_df, **{output_col: RunningAggregate.count()}).drop(
        "_split", "_line"
    )


def lookup_ordinals(
    subset_df: DataFrame, messages: DataFrame, output_col: str = "customer_id"
) -> DataFrame:
    """Add each row's ordinal within ``messages`` to a subset of any size.

    The other messages are counted in 64-offset bitmaps, so they are never sorted or shuffled
    individually.
    """
    bitmap = F.col("present")
    bitmaps_df = topic_order("base").scan(
        build_offset_bitmaps(messages, ["msg_partition"]),
        _through=RunningAggregate.sum(F.bit_count(bitmap)),
    )
    joined_df = subset_df.withColumn("base", bitmap_base_offset()).join(
        bitmaps_df, ["msg_partition", "base"]
    )
    bit_index = F.col("msg_offset").bitwiseAND(63).cast("int")
    count_at_or_after = F.bit_count(
        F.call_function("shiftrightunsigned", bitmap, bit_index)
    )
    return joined_df.select(
        *subset_df.columns,
        (F.col("_through") - count_at_or_after + 1).alias(output_col),
    )
