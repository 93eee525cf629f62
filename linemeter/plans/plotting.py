"""Datasets for remaining-calls charts: the full series, plus sampled and binned versions.

A point's ``customer_id`` is the 1-based position of its message in the topic, ordered by partition
and then by offset. It is unrelated to the message key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemeter.defaults import CALL_QUOTA
from linemeter.functions.periods import floor_to_multiple
from linemeter.operators.distribution import (
    count_values,
    weighted_count_if,
    with_rank_range,
)
from linemeter.operators.ordinals import (
    lookup_ordinals,
    with_file_ordinal,
    with_ordinal,
)
from linemeter.operators.records import POSITION_COLUMNS, union_by_name
from linemeter.plans.core import remaining_calls
from linemeter.storage.csv import read_remaining_calls
from linemeter.storage.workspace import materialize


def build_plot_series(results: DataFrame) -> DataFrame:
    """Build the full series from remaining-calls rows that include partition and offset."""
    points = results.select(*POSITION_COLUMNS, "remaining_calls")
    return with_ordinal(points).select("customer_id", "remaining_calls")


def read_plot_series(spark: SparkSession, folder: str) -> DataFrame:
    """Read the full series from a remaining-calls CSV folder.

    Falls back to file and line order if the folder was written without partition and offset
    columns. That matches arrival order if the topic had a single partition.
    """
    results = read_remaining_calls(spark, folder)
    if set(POSITION_COLUMNS) <= set(results.columns):
        return build_plot_series(results)
    return with_file_ordinal(results).select("customer_id", "remaining_calls")


def sample(
    calls: DataFrame, size: int = 2000, seed: int = 0, quota: int = CALL_QUOTA
) -> DataFrame:
    """Return a deterministic uniform sample of points, independent of input partitioning and order.

    Selects the points with the smallest hashes by filtering on a hash threshold, which is raised
    until enough points pass. Ordinals are computed only for the sampled points, which avoids
    sorting or shuffling the messages.
    """
    row_hash = F.xxhash64(F.lit(seed), *POSITION_COLUMNS)
    fraction = 2 * size / max(calls.count(), 1)
    while True:
        candidates = (
            calls
            if fraction >= 1
            else calls.where(row_hash < int((fraction - 0.5) * 2**64))
        )
        points = remaining_calls(candidates, quota, keep=POSITION_COLUMNS).dropna(
            subset="remaining_calls"
        )
        sampled = materialize(points.orderBy(row_hash, *POSITION_COLUMNS).limit(size))
        if fraction >= 1 or sampled.count() == size:
            break
        fraction *= 8
    return lookup_ordinals(sampled, calls).select("customer_id", "remaining_calls")


def density_grid(
    calls: DataFrame, columns: int = 200, row_height: int = 10, quota: int = CALL_QUOTA
) -> DataFrame:
    """Count points in a 2D grid: equal-sized bins of message position (x) by remaining calls (y)."""
    scaled_position = (F.col("customer_id") - 1).cast("decimal(20, 0)") * columns
    x_cell = F.call_function("div", scaled_position, F.lit(max(calls.count(), 1))).cast(
        "int"
    )
    y_start = floor_to_multiple(F.col("remaining_calls"), row_height)
    return (
        build_plot_series(remaining_calls(calls, quota, keep=POSITION_COLUMNS))
        .groupBy(x_cell.alias("x_cell"), y_start.alias("y_start"))
        .agg(F.count("remaining_calls").alias("point_count"))
        .where(F.col("point_count") > 0)
    )


def histogram(
    calls: DataFrame, bucket_width: int = 25, quota: int = CALL_QUOTA
) -> DataFrame:
    """Count messages per bucket of remaining calls, with each bucket's cumulative share.

    Unparseable messages go into a null bucket, which is excluded from the cumulative shares.
    """
    buckets = count_values(
        remaining_calls(calls, quota),
        floor_to_multiple(F.col("remaining_calls"), bucket_width),
    )
    has_value = F.col("value").isNotNull()
    total = buckets.agg(weighted_count_if(has_value)).scalar()
    cumulative_shares = with_rank_range(buckets.where(has_value)).withColumn(
        "share", F.col("last_place") / total
    )
    return union_by_name(cumulative_shares, buckets.where(~has_value)).select(
        F.col("value").alias("bucket_start"),
        F.col("weight").alias("message_count"),
        F.col("share").alias("cumulative_share"),
    )
