"""Baselines and bands fitted iteratively to the charges.

The messages are read once into a frequency table of distinct charges. Each iteration is a small
Spark job on that table and collects only a few values to the driver.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from linemeter.defaults import MEAN_CHARGE
from linemeter.operators.distribution import (
    contains_rank,
    count_values,
    weighted_count_if,
    weighted_mean,
    with_rank_range,
)
from linemeter.operators.ordered import RunningAggregate
from linemeter.operators.records import parse_finite_charges
from linemeter.storage.workspace import cached, materialize


class _SummaryStats(NamedTuple):
    size: int
    mean: float | None
    deviation: float | None
    lowest: float | None
    highest: float | None


def robust_average(
    charges: DataFrame, num_stddevs: float = 3.0, max_iterations: int = 30
) -> DataFrame:
    """Return a single row with the mean charge after iterative sigma clipping.

    Each iteration drops charges more than ``num_stddevs`` standard deviations from the mean of the
    remaining charges. ``rounds`` counts the iterations that dropped at least one charge.
    """
    value = F.col("value")
    with cached(
        count_values(parse_finite_charges(charges), F.col("total_day_charge"))
    ) as counts_df:
        initial_stats = stats = _compute_summary_stats(counts_df)
        iterations = 0
        while stats.size and iterations < max_iterations:
            threshold = num_stddevs * stats.deviation
            if (
                not max(stats.highest - stats.mean, stats.mean - stats.lowest)
                > threshold
            ):
                break
            is_retained = value.between(stats.lowest, stats.highest)
            stats = _compute_summary_stats(
                counts_df.where(is_retained & (F.abs(value - stats.mean) <= threshold))
            )
            iterations += 1
    return charges.sparkSession.range(1).select(
        F.lit(iterations).alias("rounds"),
        F.lit(stats.size).cast("bigint").alias("kept_count"),
        F.lit(initial_stats.size - stats.size).cast("bigint").alias("dropped_count"),
        F.lit(stats.mean).cast("double").alias("avg_value"),
        F.lit(stats.deviation).cast("double").alias("std_dev"),
    )


def _compute_summary_stats(counts_df: DataFrame) -> _SummaryStats:
    value = F.col("value")
    size, mean, min_value, max_value = counts_df.agg(
        F.sum("weight"), weighted_mean(value), F.min(value), F.max(value)
    ).first()
    if not size:
        return _SummaryStats(0, None, None, None, None)
    if min_value == max_value:
        return _SummaryStats(size, min_value, 0.0, min_value, max_value)
    # Scale deviations by the largest one before squaring, so that a huge charge cannot overflow.
    scale = max(max_value - mean, mean - min_value)
    scaled_variance = counts_df.agg(
        weighted_mean(F.pow((value - mean) / scale, 2))
    ).first()[0]
    return _SummaryStats(size, mean, scale * scaled_variance**0.5, min_value, max_value)


def fit_charge_bands(
    charges: DataFrame,
    centres: Sequence[float] = (MEAN_CHARGE * 0.6, MEAN_CHARGE, MEAN_CHARGE * 1.4),
    max_iterations: int = 25,
) -> DataFrame:
    """Cluster charges into bands with k-medians, starting from ascending ``centres``.

    Each charge is assigned to the nearest centre, with ties going to the lower one. Each iteration
    moves a centre to its band's lower median; an empty band keeps its centre. The default centres
    put the two initial boundaries 20% below and above ``MEAN_CHARGE``.
    """
    counts_df = count_values(parse_finite_charges(charges), F.col("total_day_charge"))
    centres = list(centres)
    ranked_df = with_rank_range(
        counts_df, previous=RunningAggregate.max(F.col("value"), "before")
    )
    with cached(materialize(ranked_df)) as cached_df:
        total_count = cached_df.agg(F.zeroifnull(F.max("last_place"))).first()[0]
        for _ in range(max_iterations):
            previous_centres, centres = centres, _band_medians(
                cached_df, total_count, centres
            )
            if centres == previous_centres:
                break
    value = F.col("value")
    band_structs = [
        F.struct(
            F.lit(band_no).alias("band_no"),
            F.lit(centre).alias("centre"),
            weighted_count_if(in_band).alias("charge_count"),
            F.min(F.when(in_band, value)).alias("min_charge"),
            F.max(F.when(in_band, value)).alias("max_charge"),
        )
        for band_no, (centre, in_band) in enumerate(
            zip(centres, _band_conditions(centres)), start=1
        )
    ]
    return counts_df.agg(F.array(*band_structs).alias("bands")).select(
        F.inline("bands")
    )


def _band_boundaries(centres: Sequence[float]) -> list[float]:
    return [(low + high) / 2 for low, high in pairwise(centres)]


def _band_conditions(centres: Sequence[float]) -> list[Column]:
    bounds = [-math.inf, *_band_boundaries(centres), math.inf]
    return [
        (F.col("value") > low) & (F.col("value") <= high)
        for low, high in pairwise(bounds)
    ]


def _band_medians(
    ranked_df: DataFrame, total_count: int, centres: Sequence[float]
) -> list[float]:
    """Find each band's median with two point lookups: its last rank, then its middle value."""
    value = F.col("value")
    previous_value = F.coalesce("previous", F.lit(-math.inf))
    crosses_boundary = [
        (previous_value <= bound) & (value > bound)
        for bound in _band_boundaries(centres)
    ]
    end_ranks = [
        row.first_place - 1 if row else total_count
        for row in _find_matching_rows(ranked_df, crosses_boundary)
    ]
    rank_ranges = list(pairwise([0, *end_ranks, total_count]))
    median_rows = _find_matching_rows(
        ranked_df,
        [contains_rank(start + (end - start + 1) // 2) for start, end in rank_ranges],
    )
    return [
        median_row.value if end > start else centre
        for centre, median_row, (start, end) in zip(centres, median_rows, rank_ranges)
    ]


def _find_matching_rows(
    df: DataFrame, conditions: Sequence[Column]
) -> list[Row | None]:
    """Return the single row matching each condition, or ``None`` where no row matches."""
    matched_df = df.where(reduce(or_, conditions, F.lit(False))).withColumn(
        "met", F.array(*conditions)
    )
    matched_rows = matched_df.collect()
    return [
        next((row for row in matched_rows if row.met[i]), None)
        for i in range(len(conditions))
    ]
