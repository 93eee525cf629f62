"""Hot key detection and salted joins for skewed data.

Hot keys are detected from a small sample. The sample only affects how the work is partitioned:
every row is processed, and the result does not depend on which rows are sampled.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemeter.functions.literals import long_array

# Hot keys are split into slices of about a quarter of an average shuffle partition.
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 25


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns. Collisions are harmless: colliding keys are just split the same way."""
    return F.xxhash64(*keys) if keys else F.lit(0).cast("bigint")


def sample_for_slicing(df: DataFrame) -> DataFrame:
    """Sample about ``SAMPLES_PER_SLICE`` rows per slice of data.

    The target size depends only on ``spark.sql.shuffle.partitions`` and does not grow with the data.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_size = num_partitions * SLICES_PER_PARTITION * SAMPLES_PER_SLICE
    # The cap keeps slices at a few hundred rows on small inputs, so ordinary keys are not split.
    return df.sample(fraction=min(0.1, target_size / max(df.count(), 1)), seed=0)


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Null-safe join of ``df`` to a ``lookup_df`` with one row per key. Both may be of any size.

    The rows of a hot key are salted by a hash of ``spread_by``, and its lookup row is replicated to
    every salt bucket. ``how`` is ``left`` or ``inner``. ``like`` is an optional DataFrame with
    similar keys that is cheaper to sample, such as the messages before parsing.
    """
    salted_df, replicated_df = _salt_join_sides(
        df, lookup_df, on, spread_by, "_lane", like
    )
    aliases = {name: f"_table_{name}" for name in (*on, "_lane")}
    join_condition = reduce(
        and_, (F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items())
    )
    joined_df = salted_df.join(
        replicated_df.withColumnsRenamed(aliases), join_condition, how
    )
    return joined_df.drop("_lane", *aliases.values())


def pair_up(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    spread_left_by: Sequence[str],
    spread_right_by: Sequence[str],
) -> DataFrame:
    """Inner join two DataFrames, salting keys that are hot on either side or on both."""
    left_df, right_df = _salt_join_sides(
        left, right, on, spread_left_by, "_left_lane", left
    )
    right_df, left_df = _salt_join_sides(
        right_df, left_df, on, spread_right_by, "_right_lane", right
    )
    return left_df.join(right_df, [*on, "_left_lane", "_right_lane"]).drop(
        "_left_lane", "_right_lane"
    )


def _salt_join_sides(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    salt_col: str,
    like: DataFrame | None,
) -> tuple[DataFrame, DataFrame]:
    """Salt ``skewed_df`` and replicate each ``other_df`` row to all salt buckets of its key."""
    num_buckets = _salt_bucket_count(skewed_df if like is None else like, keys)
    return (
        skewed_df.withColumn(salt_col, F.pmod(F.xxhash64(*spread_by), num_buckets)),
        other_df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), num_buckets - 1))),
    )


def _salt_bucket_count(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return the salt bucket count for each row's key. There is at most one hot key per slice."""
    key_counts_df = (
        sample_for_slicing(df.select(*keys))
        .groupBy(key_hash(keys).alias("hash"))
        .count()
    )
    hot_keys = key_counts_df.where(F.col("count") > SAMPLES_PER_SLICE).collect()
    if not hot_keys:
        return F.lit(1).cast("bigint")
    # Spark map lookups are linear scans, so put the most frequent keys first.
    hot_keys.sort(key=lambda row: -row["count"])
    hashes = [row["hash"] for row in hot_keys]
    bucket_counts = [row["count"] // SAMPLES_PER_SLICE + 1 for row in hot_keys]
    buckets_by_hash = F.map_from_arrays(long_array(hashes), long_array(bucket_counts))
    return F.when(
        key_hash(keys).isin(hashes), buckets_by_hash[key_hash(keys)]
    ).otherwise(1)
