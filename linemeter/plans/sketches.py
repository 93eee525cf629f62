"""Approximate aggregations using bounded-size sketches, for when exact ones are too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemeter.functions.periods import utc_day, utc_week
from linemeter.operators.records import (
    parse_finite_charges,
    filter_keyed,
    union_by_name,
)

DAILY_SKETCH_SCHEMA = "usage_day DATE, message_count BIGINT, sketch BINARY"

# Partial sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 64


def daily_customer_sketches(calls: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Return the daily count of keyed messages and a HyperLogLog sketch of their keys.

    At the default precision a sketch takes at most 16 KB and its standard error is 0.8%.
    """
    # Hash the keys first, because the sketch would otherwise skip the empty key.
    sketch = F.hll_sketch_agg(F.xxhash64("msg_key"), precision_bits)
    return (
        filter_keyed(calls)
        .groupBy(utc_day(F.col("msg_ts")).alias("usage_day"))
        .agg(F.count("*").alias("message_count"), sketch.alias("sketch"))
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per day, per month and overall from the daily sketches."""
    merged = F.hll_union_agg("sketch")
    # Union the sketch with itself: the estimate of an unmerged sketch depends on input order.
    estimate = F.hll_sketch_estimate(F.hll_union(merged, merged))

    def aggregate_by_period(period_kind: str, *period_start: Column) -> DataFrame:
        return sketches.groupBy(
            *(day.alias("period_start") for day in period_start)
        ).agg(
            F.lit(period_kind).alias("period_kind"),
            F.zeroifnull(F.sum("message_count")).alias("message_count"),
            F.zeroifnull(estimate).alias("approx_customers"),
        )

    day = F.col("usage_day")
    all_periods = union_by_name(
        aggregate_by_period("day", day),
        aggregate_by_period("month", F.trunc(day, "month")),
        aggregate_by_period("all"),
    )
    return all_periods.select(
        "period_kind", "period_start", "message_count", "approx_customers"
    )


def weekly_quantiles(
    charges: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 95, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate weekly charge percentiles with a relative rank error of at most ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        "total_day_charge", [p / 100 for p in percentiles], accuracy
    )
    return (
        parse_finite_charges(charges)
        .groupBy(utc_week(F.col("msg_ts")).alias("week_start"))
        .agg(F.count("*").alias("charge_count"), quantiles.alias("quantiles"))
        .select("*", F.posexplode("quantiles").alias("index", "approx_charge"))
        .select(
            "week_start",
            F.get(F.lit(list(percentiles)), F.col("index")).alias("pct"),
            "charge_count",
            "approx_charge",
        )
    )


def find_heavy_senders(calls: DataFrame, share: float = 0.002) -> DataFrame:
    """Return all customers with at least ``share`` of keyed messages, and none below half of that.

    Frequent-item sketches are shuffled instead of keys. They are sized to keep the estimation error
    below a fifth of ``share``, and the threshold is set at three quarters of ``share``.
    """
    max_items_tracked = round(20 / share)
    top_k = round(2 / share)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("key"), F.lit(max_items_tracked)
    )
    # Hex-encode the keys so they stay distinct even when they are not valid text.
    partial_sketches = (
        filter_keyed(calls)
        .select(F.hex("msg_key").alias("key"), F.spark_partition_id().alias("task"))
        .groupBy(F.col("task") % _MERGE_GROUPS)
        .agg(
            F.count("*").alias("messages"),
            sketch.alias("sketch"),
            F.lit(0).alias("everything"),
        )
    )
    combined_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
    )
    # Unlike a global aggregation, grouping by a constant returns no row for empty input.
    frequent_items = partial_sketches.groupBy("everything").agg(
        F.sum("messages").alias("keyed_messages"),
        F.call_function("approx_top_k_estimate", combined_sketch, F.lit(top_k)).alias(
            "items"
        ),
    )
    return (
        frequent_items.select(F.inline("items"), "keyed_messages")
        .where(F.col("count") >= F.col("keyed_messages") * share * 0.75)
        .select(
            F.unhex("item").cast("string").alias("customer"),
            F.col("count").alias("approx_messages"),
            "keyed_messages",
        )
    )
