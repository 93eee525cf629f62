"""Topic offset operators: gap detection, offset lookup by timestamp and high-water marks."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemeter.functions.periods import timestamp_literal
from linemeter.operators.ordered import OrderedGroups, RunningAggregate
from linemeter.operators.records import union_by_name
from linemeter.storage.workspace import materialize

START_OFFSET_SCHEMA = "msg_partition INT, start_offset BIGINT"
HIGH_WATER_MARK_SCHEMA = "msg_partition INT, msg_offset BIGINT, msg_ts TIMESTAMP"


def find_offset_gaps(
    messages: DataFrame, keys: Sequence[str] = ("msg_partition",)
) -> DataFrame:
    """Return each gap between observed offsets as a ``first_lost`` to ``last_lost`` range."""
    runs = materialize(_offset_runs(messages, keys))
    runs_with_previous = OrderedGroups.by_offset(keys, "first").scan(
        runs, previous=RunningAggregate.max(F.col("last"), "before")
    )
    return runs_with_previous.where(F.col("first") - 1 > F.col("previous")).select(
        *keys,
        (F.col("previous") + 1).alias("first_lost"),
        (F.col("first") - 1).alias("last_lost"),
    )


def bitmap_base_offset() -> Column:
    """Return ``msg_offset`` rounded down to a multiple of 64, the start of its bitmap word."""
    return F.col("msg_offset").bitwiseAND(~63)


def build_offset_bitmaps(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Encode offsets as bitmaps, where bit i of ``present`` represents offset ``base + i``.

    Offsets are packed before the shuffle, which makes it up to 64 times smaller.
    """
    bit_index = F.col("msg_offset").bitwiseAND(63).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    return messages.groupBy(*keys, bitmap_base_offset().alias("base")).agg(
        F.bit_or(bit_mask).alias("present")
    )


def _offset_runs(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return contiguous ranges of observed offsets, split at every multiple of 64."""
    bitmaps = build_offset_bitmaps(messages, keys)
    present = F.col("present")
    starts = _set_bit_positions(
        present.bitwiseAND(F.bitwise_not(F.shiftleft(present, 1)))
    )
    ends = _set_bit_positions(
        present.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(present, 1)))
    )
    full_word = F.array(F.struct(F.lit(0).alias("start"), F.lit(63).alias("end")))
    runs = F.when(present == -1, full_word).otherwise(
        F.arrays_zip(starts.alias("start"), ends.alias("end"))
    )
    return bitmaps.select(*keys, "base", F.inline(runs)).select(
        *keys,
        (F.col("base") + F.col("start")).alias("first"),
        (F.col("base") + F.col("end")).alias("last"),
    )


def _set_bit_positions(word: Column) -> Column:
    return F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda bit: F.getbit(word, bit) == 1
    )


def find_start_offsets(messages: DataFrame, start_time: datetime) -> DataFrame:
    """Return each partition's first offset at or after ``start_time``, or else its end offset."""
    first_match = F.min(
        F.when(F.col("msg_ts") >= timestamp_literal(start_time), F.col("msg_offset"))
    )
    return messages.groupBy("msg_partition").agg(
        F.coalesce(first_match, F.max("msg_offset") + 1).alias("start_offset")
    )


def collect_offsets_by_partition(
    partitions: DataFrame, offset: Column
) -> dict[int, int]:
    """Collect a DataFrame with one row per topic partition into a partition-to-offset dict."""
    return dict(partitions.select("msg_partition", offset).collect())


def with_max_prior_timestamp(
    messages: DataFrame, keys: Sequence[str] = ("msg_partition",)
) -> DataFrame:
    """Add ``newest_before``, the maximum timestamp at any lower offset in the partition."""
    max_prior_ts = RunningAggregate.max(F.col("msg_ts"), "before")
    return OrderedGroups.by_offset(keys).scan(messages, newest_before=max_prior_ts)


def get_high_water_marks(
    messages: DataFrame, keys: Sequence[str] = ("msg_partition",)
) -> DataFrame:
    """Return one row per partition with its maximum offset and maximum timestamp."""
    return messages.groupBy(*keys).agg(
        *(F.max(c).alias(c) for c in ("msg_offset", "msg_ts"))
    )


def with_arrival_time(
    messages: DataFrame,
    high_water_marks: DataFrame,
    keys: Sequence[str] = ("msg_partition",),
) -> DataFrame:
    """Add ``arrival``, the running maximum timestamp in offset order within each partition.

    ``high_water_marks`` is the result of ``get_high_water_marks`` for all earlier messages.
    """
    combined_df = union_by_name(
        messages, high_water_marks.withColumn("_is_clock", F.lit(True))
    )
    arrival_df = OrderedGroups.by_offset(keys).scan(
        combined_df, arrival=RunningAggregate.max(F.col("msg_ts"))
    )
    return arrival_df.where(F.col("_is_clock").isNull()).drop("_is_clock")


def require_offset_order(
    messages: DataFrame,
    high_water_marks: DataFrame,
    keys: Sequence[str] = ("msg_partition",),
) -> None:
    """Raise ``ValueError`` if any offset is at or below its partition's high-water mark."""
    min_offsets = messages.groupBy(*keys).agg(F.min("msg_offset").alias("first"))
    violations = min_offsets.join(high_water_marks, list(keys)).where(
        F.col("first") <= F.col("msg_offset")
    )
    for partition, min_offset, high_water_mark in violations.select(
        "msg_partition", "first", "msg_offset"
    ).take(1):
        raise ValueError(
            f"partition {partition} delivered offset {min_offset} after {high_water_mark}"
        )
