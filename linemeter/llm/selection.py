"""Select bounded subsets of a DataFrame: top-N rows per group, and batches for broadcasting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemeter.operators.ordered import OrderedGroups, RunningAggregate

SALT_BUCKETS = 256


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], n: int, salt_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``rank``.

    To limit skew, groups are salted by a hash of ``salt_col``, and only the top rows of each salt
    bucket are ranked together in a single task.
    """

    def take_top_n(df: DataFrame, *keys: str | Column) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn("rank", rank).where(F.col("rank") <= n)

    return take_top_n(
        take_top_n(df, group_col, F.pmod(F.xxhash64(salt_col), F.lit(SALT_BUCKETS))),
        group_col,
    )


def build_batch_filters(
    df: DataFrame, id_col: str, size: Column, max_size: int
) -> list[Column]:
    """Return filter conditions that split the rows into batches of bounded total ``size``.

    A batch exceeds ``max_size`` by at most its last row, and every row matches exactly one filter.
    ``id_col`` must be unique and materialized.
    """
    ordering = OrderedGroups.in_slices((), [id_col], F.shiftright(id_col, 16))
    sizes_df = df.select(id_col, size.alias("size"))
    offsets_df = ordering.scan(
        sizes_df, before=RunningAggregate.sum(F.col("size"), "before")
    )
    bounds_df = offsets_df.groupBy(F.floor(F.zeroifnull("before") / max_size)).agg(
        F.min(id_col), F.max(id_col)
    )
    return [
        F.col(id_col).between(min_id, max_id)
        for _, min_id, max_id in bounds_df.collect()
    ]
