"""Tests for skew-handling operators: correctness against brute force and even data distribution."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linemeter.operators import ordinals
from linemeter.operators.offsets import find_offset_gaps, find_start_offsets
from linemeter.operators.ordered import (
    PART_COLUMN,
    SLICE_COLUMN,
    OrderedGroups,
    RunningAggregate,
)
from linemeter.operators.skew import salted_lookup_join, pair_up
from linemeter.plans.plotting import density_grid
from tests.datasets import at, make_table_df, make_message
from tests.support import assert_rows_equal, to_sorted_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return rows where about half share a key and half of those a time. Some values are null."""
    rng = random.Random(3)
    num_rows = 12_000
    columns = {
        "key": [rng.choice(["hot", f"k{rng.randrange(400)}"]) for _ in range(num_rows)],
        "time": [rng.choice([500, rng.randrange(1000)]) for _ in range(num_rows)],
        "id": list(range(num_rows)),
        "value": [rng.choice([None, rng.randrange(-50, 100)]) for _ in range(num_rows)],
    }
    return spark.createDataFrame(pa.table(columns)).repartition(5)


def compute_running_aggregate(values: list, combine) -> list:
    """Return the running aggregate up to and including each value, ignoring nulls."""
    return list(
        accumulate(
            values,
            lambda acc, x: acc if x is None else x if acc is None else combine(acc, x),
        )
    )


@pytest.mark.parametrize("sample_from", ["the rows", "other rows", "no rows"])
def test_running_aggregates_match_brute_force(skewed, sample_from):
    sample_source_df = {
        "the rows": skewed,
        "other rows": skewed.withColumn("key", F.lit("k7")),
        "no rows": skewed.limit(0),
    }[sample_from]
    value = F.col("value")
    result_df = OrderedGroups.sampled(sample_source_df, ["key"], ["time", "id"]).scan(
        skewed,
        total=RunningAggregate.sum(value),
        place=RunningAggregate.count(),
        earlier_max=RunningAggregate.max(value, "before"),
        later_min=RunningAggregate.min(value, "after"),
    )
    rows_by_key = defaultdict(list)
    for row in sorted(to_sorted_rows(skewed), key=lambda row: row[:3]):
        rows_by_key[row[0]].append(row)
    expected = []
    for rows in rows_by_key.values():
        values = [row[3] for row in rows]
        totals, preceding_maxima = compute_running_aggregate(values, int.__add__), [
            None,
            *compute_running_aggregate(values, max),
        ]
        following_minima = [
            *reversed(compute_running_aggregate(values[::-1], min)),
            None,
        ]
        expected += [
            (*row, totals[i], i + 1, preceding_maxima[i], following_minima[i + 1])
            for i, row in enumerate(rows)
        ]
    assert_rows_equal(result_df, expected)


def test_hot_key_is_sliced_evenly_despite_timestamp_ties(skewed):
    groups = OrderedGroups.sampled(skewed, ["key"], ["time", "id"])
    slice_sizes = (
        groups.with_slice(skewed).groupBy("key", SLICE_COLUMN).count().collect()
    )
    assert max(row["count"] for row in slice_sizes) < skewed.count() / 16
    assert {row.key for row in slice_sizes if row[SLICE_COLUMN] > 0} == {"hot"}


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_join_matches_unsalted_join(spark, skewed, how):
    input_df = skewed.withColumn("key", F.nullif("key", F.lit("k1")))
    lookup_df = spark.createDataFrame(
        pa.table({"key": ["hot", "k2", None, "unused"], "label": list("abcd")})
    )
    labels = dict(to_sorted_rows(lookup_df))
    expected = [
        (*row, labels.get(row[0]))
        for row in to_sorted_rows(input_df)
        if how == "left" or row[0] in labels
    ]
    assert_rows_equal(
        salted_lookup_join(input_df, lookup_df, ["key"], ["id"], how), expected
    )


def test_salted_lookup_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = skewed.select("key").distinct().hint("merge")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        partition_ids = (
            salted_lookup_join(skewed, lookup_df, ["key"], ["id"])
            .select(F.spark_partition_id())
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert max(Counter(partition_ids).values()) < len(partition_ids) / 3


def test_pair_up_matches_inner_join_with_skew_on_one_or_both_sides(spark):
    def make_keyed_df(id_column: str, counts_by_key: dict[str, int]):
        keys = [key for key, count in counts_by_key.items() for _ in range(count)]
        return spark.createDataFrame(
            pa.table({"key": keys, id_column: range(len(keys))})
        )

    left_df = make_keyed_df(
        "l", {"both": 600, "left": 900, "right": 2, "plain": 3, "lonely": 1}
    )
    right_df = make_keyed_df("r", {"both": 500, "left": 1, "right": 900, "plain": 2})
    result_df = pair_up(left_df, right_df, ["key"], ["l"], ["r"])
    expected_df = left_df.join(right_df, "key")
    assert (
        result_df.count() == expected_df.count()
        and expected_df.exceptAll(result_df).isEmpty()
    )


@pytest.fixture(scope="module")
def positions():
    """Return (partition, offset) pairs with varied gaps, around word and block boundaries and beyond 32 bits."""
    rng = random.Random(5)
    steps = [1] * 60 + [2, 3, 63, 64, 65, 2**18]
    start_offsets = {0: 0, 3: 2**18 - 200, 4: 2**40}
    sparse_positions = [
        (p, offset)
        for p, start in start_offsets.items()
        for offset in accumulate(rng.choices(steps, k=900), initial=start)
    ]
    return sorted(
        [*sparse_positions, (9, 63), *((8, offset) for offset in range(64, 320))]
    )


@pytest.fixture(scope="module")
def positioned(spark, positions):
    messages_df = make_table_df(
        spark, [make_message("", offset, partition=p) for p, offset in positions]
    )
    return messages_df.select("msg_partition", "msg_offset").repartition(4)


def test_ordinals_are_contiguous_despite_offset_gaps(positioned, positions):
    assert_rows_equal(
        ordinals.with_ordinal(positioned),
        [(*position, n) for n, position in enumerate(positions, 1)],
    )


def test_lookup_ordinals_returns_global_ordinals_for_subset(positioned, positions):
    subset_df = positioned.where(F.col("msg_offset") % 7 == 0)
    expected = [
        (*position, n)
        for n, position in enumerate(positions, 1)
        if position[1] % 7 == 0
    ]
    assert_rows_equal(ordinals.lookup_ordinals(subset_df, positioned), expected)


@pytest.mark.parametrize("spacing", [2**18, 2**30])
def test_ordinals_for_sparse_offsets_use_compact_summary(spark, spacing):
    num_rows = 30_000
    offsets_df = spark.range(num_rows).selectExpr(
        "0 AS msg_partition", f"id * {spacing} AS msg_offset"
    )
    expected = [(0, n * spacing, n + 1) for n in range(num_rows)]
    assert_rows_equal(ordinals.with_ordinal(offsets_df), expected)
    assert_rows_equal(ordinals.lookup_ordinals(offsets_df, offsets_df), expected)
    order = ordinals.topic_order()
    blocks_df = order.with_slice(offsets_df).select(
        F.col(SLICE_COLUMN).alias(PART_COLUMN)
    )
    assert blocks_df.select(order.coarser).distinct().count() == 1 + (
        num_rows * spacing >> 38
    )


def test_density_grid_handles_more_columns_than_points(spark):
    calls_df = make_table_df(
        spark, [make_message("5", offset) for offset in (3, 70, 2**40)]
    )
    grid_df = density_grid(calls_df, columns=3_000_000)
    assert_rows_equal(grid_df, [(0, 990, 1), (1_000_000, 990, 1), (2_000_000, 990, 1)])


def test_offset_gaps_match_brute_force(positioned, positions):
    adjacent_pairs = zip(positions, positions[1:])
    expected = [
        (p, offset + 1, next_offset - 1)
        for (p, offset), (next_p, next_offset) in adjacent_pairs
        if p == next_p and next_offset > offset + 1
    ]
    assert_rows_equal(find_offset_gaps(positioned), expected)


def test_start_offset_falls_back_to_end_offset_when_all_messages_are_older(spark):
    messages = [
        make_message("", 4, ts="2024-02-29T23:59:59"),
        make_message("", 5, ts="2024-03-01"),
        make_message("", 6, ts="2024-01-01"),
        make_message("", 9, ts="2024-01-01", partition=1),
    ]
    assert_rows_equal(
        find_start_offsets(make_table_df(spark, messages), at("2024-03-01")),
        [(0, 5), (1, 10)],
    )
