"""Changepoint detection for mean shifts in daily series, by binary segmentation of all at once.

Each iteration finds the best split of every segment from cumulative sums and applies it if the gain
is significant. A series has one row per day, so window partitions stay small at any data volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemeter.storage.workspace import materialize

# The median of the chi-squared distribution with one degree of freedom.
_CHI_SQUARED_MEDIAN = 0.454936
# Relative tolerance: smaller shifts are treated as rounding error, even in a noise-free series.
_EPSILON = 1e-9


def detect_changepoints(
    daily_df: DataFrame, keys: Sequence[str], penalty: float = 4.0, min_days: int = 7
) -> DataFrame:
    """Add ``first_day``, the start date of the constant-mean segment each row belongs to.

    ``daily_df`` has one row per series and ``day``, with the ``count`` and ``total`` of its values.
    A split must leave at least ``min_days`` rows on each side and reduce the squared error by more
    than ``penalty * variance * ln(series length)``. Ties go to the earliest split.
    """
    if penalty < 0 or min_days < 1:
        raise ValueError(
            "the penalty must not be negative and min_days must be positive"
        )
    series_window = Window.partitionBy(*keys)
    threshold = (
        penalty * _estimate_variance(keys) * F.log(F.count("*").over(series_window))
    )
    df = daily_df.withColumns(
        {"first_day": F.min("day").over(series_window), "_threshold": threshold}
    )
    while True:
        df = materialize(_with_best_split(df, keys, min_days))
        if df.where(F.col("_cut").isNotNull()).isEmpty():
            return df.select(*daily_df.columns, "first_day")
        segment_start = F.when(F.col("day") >= F.col("_cut"), F.col("_cut")).otherwise(
            F.col("first_day")
        )
        df = df.withColumn("first_day", segment_start)


def weekday_factor(keys: Sequence[str]) -> Column:
    """Return the day-of-week seasonality factor, or 1 with fewer than three weeks of observations.

    The factor is the weekday's median ratio to the centred 7-day moving average, which is robust
    to mean shifts.
    """
    week_window = (
        Window.partitionBy(*keys).orderBy(F.unix_date("day")).rangeBetween(-3, 3)
    )
    mean = F.col("total") / F.col("count")
    weekday_window = Window.partitionBy(*keys, F.weekday("day"))
    ratio = F.when(
        F.count("*").over(week_window) == 7,
        F.try_divide(mean, F.avg(mean).over(week_window)),
    )
    median_ratio = F.median(ratio).over(weekday_window)
    return F.when(
        (F.count(ratio).over(weekday_window) >= 3) & (median_ratio > 0), median_ratio
    ).otherwise(1.0)


def _estimate_variance(keys: Sequence[str]) -> Column:
    """Estimate per-value variance from the median squared daily difference, robust to shifts."""
    series_window = Window.partitionBy(*keys)
    mean = F.col("total") / F.col("count")
    inverse_count = 1 / F.col("count")
    diff = mean - F.lag(mean).over(series_window.orderBy("day"))
    scaled_sq_diff = (
        diff
        * diff
        / (inverse_count + F.lag(inverse_count).over(series_window.orderBy("day")))
    )
    return F.median(scaled_sq_diff).over(series_window) / _CHI_SQUARED_MEDIAN


def _with_best_split(df: DataFrame, keys: Sequence[str], min_days: int) -> DataFrame:
    """Set ``_cut`` to the first day after each segment's best split, or null if none qualifies."""
    segment_window = Window.partitionBy(*keys, "first_day")
    preceding_window = segment_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def split_sums(value: Column) -> tuple[Column, Column]:
        return F.sum(value).over(preceding_window), F.sum(value).over(
            segment_window
        ) - F.sum(value).over(preceding_window)

    counts = split_sums(F.col("count").cast("double"))
    totals = split_sums(F.col("total"))
    left_mean, right_mean = (total / count for total, count in zip(totals, counts))
    gain = F.pow(right_mean - left_mean, 2) / (1 / counts[0] + 1 / counts[1])
    is_valid_split = (
        (F.least(*split_sums(F.lit(1))) >= min_days)
        & (gain > F.col("_threshold"))
        & (F.abs(right_mean - left_mean) > _EPSILON * F.abs(left_mean))
    )
    scored_df = df.withColumn(
        "_cut", F.when(is_valid_split, F.struct((-gain).alias("loss"), "day"))
    )
    return scored_df.withColumn("_cut", F.min("_cut").over(segment_window)["day"])
