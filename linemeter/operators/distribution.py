"""Exact order statistics from a frequency table of each ``value`` and its row count, ``weight``.

Charges repeat, so the table is far smaller than the input and takes one pass to build. It still
stays distributed in case cardinality is high.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemeter.operators.ordered import OrderedGroups, RunningAggregate
from linemeter.storage.workspace import materialize


def count_values(df: DataFrame, value: Column, keys: Sequence[str] = ()) -> DataFrame:
    """Count each value per key, and materialize the counts for reuse."""
    return materialize(
        df.groupBy(*keys, value.alias("value")).agg(F.count("*").alias("weight"))
    )


def with_rank_range(
    counts: DataFrame, keys: Sequence[str] = (), **aggregates: RunningAggregate
) -> DataFrame:
    """Add ``first_place`` and ``last_place``, the range of ascending ranks each value covers.

    Additional running ``aggregates`` over the same ordering are computed in the same scan.
    """
    groups = OrderedGroups.sampled(counts, keys, ["value"])
    ranked_df = groups.scan(
        counts, last_place=RunningAggregate.sum(F.col("weight")), **aggregates
    )
    return ranked_df.withColumn(
        "first_place", F.col("last_place") - F.col("weight") + 1
    )


def contains_rank(rank: Column | int) -> Column:
    """Return true for the value whose rank range contains the 1-based ``rank``."""
    return (F.col("first_place") <= rank) & (F.col("last_place") >= rank)


def weighted_count_if(condition: Column) -> Column:
    """Aggregate to the number of source rows whose value meets the condition."""
    return F.coalesce(F.sum(F.when(condition, F.col("weight"))), F.lit(0))


def weighted_mean(value: Column) -> Column:
    """Aggregate to the frequency-weighted mean of ``value``, or null for empty input."""
    return F.sum(value * F.col("weight")) / F.sum("weight")
