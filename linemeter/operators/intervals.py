"""A stream-stream left outer interval join at daily granularity, with watermark-bounded state.

In a message-level join, a hot key would produce a quadratic number of pairs in a single task. Each
side is therefore first reduced to one row per key and UTC day, with partial aggregation before the
shuffle, so a key's state and matches scale with the number of days rather than message volume.

Both steps also accept batch DataFrames, where every window is emitted and no data is late.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemeter.functions.periods import DAY, to_micros, utc_day


def aggregate_daily_windows(
    events: DataFrame, key: str, watermark_delay: timedelta, *aggregates: Column
) -> DataFrame:
    """Aggregate by ``key`` and daily ``msg_ts`` window, adding its last instant as ``day_end``.

    In streaming, each window is emitted once, when the watermark reaches its end. The watermark
    lags the latest timestamp of the query's slowest stream by ``watermark_delay``. Late events for
    a closed window are dropped, so a job that must not lose them has to process them separately.
    """
    return (
        events.withWatermark("msg_ts", f"{to_micros(watermark_delay)} microseconds")
        .groupBy(key, F.window("msg_ts", "1 day"))
        .agg(*aggregates)
        .withColumn("day_end", F.window_time("window"))
        .drop("window")
    )


def join_following_days(
    earlier: DataFrame, later: DataFrame, key: str, days: int
) -> DataFrame:
    """Left join each ``key`` and ``day`` of ``earlier`` to every ``later_day`` within ``days``.

    Both inputs come from ``aggregate_daily_windows``, and only strictly later days match. Unmatched
    rows, including those with a null key, get a null ``later_day``. In streaming, they are emitted
    once the watermark passes the end of the interval, and state on either side is evicted as soon
    as it can no longer match.
    """
    if days < 1:
        raise ValueError("at least one day must follow")
    left = earlier.select(key, "day_end").toDF("key", "day_end")
    right = later.select(key, "day_end").toDF("later_key", "later_end")
    # Compare epoch seconds, since a day interval would follow the session's daylight saving time.
    left_secs = F.col("day_end").cast("long")
    right_secs = F.col("later_end").cast("long")
    in_interval = (right_secs > left_secs) & (
        right_secs <= left_secs + int((days * DAY).total_seconds())
    )
    return left.join(
        right, (F.col("key") == F.col("later_key")) & in_interval, "left"
    ).select(
        F.col("key").alias(key),
        utc_day(F.col("day_end")).alias("day"),
        utc_day(F.col("later_end")).alias("later_day"),
    )
