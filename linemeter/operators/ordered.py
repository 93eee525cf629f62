"""Running totals, ranks and lag-style aggregates over ordered groups of any size.

A plain window sorts each group in one task, which fails on a wholesale account or a whole topic
partition. Here a large group is split into consecutive slices. The window runs inside each slice,
and a one-row summary per slice propagates the aggregates across slices. Rows are shuffled once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from linemeter.operators.search import SortedLookup
from linemeter.operators.skew import SAMPLES_PER_SLICE, key_hash, sample_for_slicing

# The frame of a running aggregate: preceding and current rows, preceding rows, or following rows.
WindowFrame = Literal["through", "before", "after"]

SLICE_COLUMN = "_slice"
# Identifies the slice that a row of the per-slice summary describes.
PART_COLUMN = "_part"


def offset_block(offset: Column) -> Column:
    """Bucket offsets into blocks of 2**18. Offsets are unique, so this bounds a block's size."""
    return F.shiftright(offset, 18)


def block_range(block: Column) -> Column:
    """Bucket blocks into ranges of 2**20. Each summary fits a task; 10**12 offsets span four."""
    return F.shiftright(block, 20)


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An aggregate over a window frame. Ignores nulls and is null if the frame has no values."""

    value: Column
    reach: WindowFrame
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: Column, frame: WindowFrame = "through") -> Self:
        """Return a running sum."""
        return cls(value, frame, F.sum, lambda a, b: F.coalesce(a + b, a, b))

    @classmethod
    def count(cls, frame: WindowFrame = "through") -> Self:
        """Return a running row count."""
        return cls.sum(F.lit(1), frame)

    @classmethod
    def max(cls, value: Column, frame: WindowFrame = "through") -> Self:
        """Return a running maximum: the latest value for a struct led by the order columns."""
        return cls(value, frame, F.max, F.greatest)

    @classmethod
    def min(cls, value: Column, frame: WindowFrame = "through") -> Self:
        """Return a running minimum: the earliest value for a struct led by the order columns."""
        return cls(value, frame, F.min, F.least)


@dataclass(frozen=True, eq=False)
class OrderedGroups:
    """Defines how rows are grouped, ordered and sliced. Key and order columns must not be null.

    ``with_slice`` adds ``SLICE_COLUMN``, which is non-decreasing in a group's sort order; it is
    ``None`` if no group is sliced. ``is_hot`` is set if only a bounded number of groups are sliced.
    If the slice count grows with the data, ``coarser`` slices the per-slice summary as well.
    """

    keys: Sequence[str]
    order: Sequence[str]
    with_slice: Callable[[DataFrame], DataFrame] | None
    is_hot: Column | None = None
    coarser: Column | None = None

    @classmethod
    def in_slices(
        cls,
        keys: Sequence[str],
        order: Sequence[str],
        slice_expr: Column,
        parent_slice_expr: Column | None = None,
    ) -> Self:
        """Define groups whose sort order divides naturally into slices of bounded size.

        ``parent_slice_expr`` groups consecutive slices, reading each slice from ``PART_COLUMN``.
        """
        return cls(
            keys,
            order,
            lambda rows: rows.withColumn(SLICE_COLUMN, slice_expr),
            coarser=parent_slice_expr,
        )

    @classmethod
    def by_offset(cls, keys: Sequence[str], offset_col: str = "msg_offset") -> Self:
        """Define groups for topic partitions, ordered by offset and sliced into offset blocks."""
        return cls.in_slices(
            keys,
            [offset_col],
            offset_block(F.col(offset_col)),
            block_range(F.col(PART_COLUMN)),
        )

    @classmethod
    def sampled(
        cls, source_df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Self:
        """Define groups in any order, slicing hot keys at boundaries sampled from ``source_df``.

        ``source_df`` needs only the key and order columns. It affects load balancing but never
        the result, so the raw messages before parsing and filtering are sufficient.
        """
        sort_key = F.struct(key_hash(keys).alias("hash"), *order)
        sample_df = sample_for_slicing(source_df.select(*keys, *order)).select(
            sort_key.alias("place")
        )
        rank = F.row_number().over(Window.partitionBy("place.hash").orderBy("place"))
        boundary = F.when(rank % SAMPLES_PER_SLICE == 0, F.col("place"))
        boundaries = SortedLookup.collect(
            sample_df.select(boundary.alias("cut")), F.col("cut")
        )
        if not boundaries.values:
            return cls(keys, order, None)
        is_hot = key_hash(keys).isin(
            sorted({value["hash"] for value in boundaries.values})
        )
        search_key = F.when(is_hot, sort_key)
        return cls(
            keys,
            order,
            lambda rows: boundaries.count_up_to(rows, search_key, SLICE_COLUMN),
            is_hot,
        )

    def scan(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add a column for each named running aggregate."""
        if self.with_slice is None:
            return rows.withColumns(
                _build_window_columns(aggregates, self.keys, self.order)
            )
        slice_key = [*self.keys, SLICE_COLUMN]
        local_df = self.with_slice(rows).withColumns(
            _build_window_columns(aggregates, slice_key, self.order)
        )
        if self.is_hot is None:
            carry_df = self._carried(rows, aggregates)
        else:
            # Safe to broadcast: at most two rows per boundary, taken from a fixed-size sample.
            carry_df = F.broadcast(self._carried(rows.where(self.is_hot), aggregates))
        merged_cols = (
            agg.merge(F.col(f"_carried_{n}"), F.col(n)).alias(n)
            for n, agg in aggregates.items()
        )
        return local_df.join(carry_df, slice_key, "left").select(
            *rows.columns, *merged_cols
        )

    def _carried(
        self, rows: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """For each slice, aggregate all preceding (or following) slices in its group."""
        summary_df = (
            self.with_slice(rows)
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(
                *(
                    agg.aggregate(agg.value).alias(f"_own_{name}")
                    for name, agg in aggregates.items()
                )
            )
            .withColumnRenamed(SLICE_COLUMN, PART_COLUMN)
        )
        carry_aggs = {
            f"_carried_{name}": replace(
                agg,
                value=F.col(f"_own_{name}"),
                reach="after" if agg.reach == "after" else "before",
            )
            for name, agg in aggregates.items()
        }
        if self.coarser is None:
            groups = OrderedGroups(self.keys, [PART_COLUMN], None)
        else:
            groups = OrderedGroups.in_slices(self.keys, [PART_COLUMN], self.coarser)
        return groups.scan(summary_df, **carry_aggs).select(
            *self.keys, F.col(PART_COLUMN).alias(SLICE_COLUMN), *carry_aggs
        )


def _build_window_columns(
    aggregates: dict[str, RunningAggregate], keys: Sequence[str], order: Sequence[str]
) -> dict[str, Column]:
    return {
        n: agg.aggregate(agg.value).over(_build_window_spec(keys, order, agg.reach))
        for n, agg in aggregates.items()
    }


def _build_window_spec(
    keys: Sequence[str], order: Sequence[str], frame: WindowFrame
) -> WindowSpec:
    # Reverse the sort to aggregate following rows: Spark recomputes an unbounded-following frame
    # for every row, but updates an unbounded-preceding frame incrementally.
    direction = F.desc if frame == "after" else F.asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order))
    return window.rowsBetween(
        Window.unboundedPreceding, 0 if frame == "through" else -1
    )
