"""Tests for change point detection, using a recursive reference and synthetic tariff changes."""

import math
import random
import statistics
from collections import defaultdict
from datetime import date, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from linemeter.functions.periods import utc_day
from linemeter.operators.changepoints import detect_changepoints
from linemeter.operators.records import charge_value
from linemeter.plans.tariffs import tariff_periods
from linemeter.queries.catalog import QUERIES
from linemeter.queries.expected import build_statement
from linemeter.sources.dataset import Dataset
from tests.datasets import at, make_table_df, make_message
from tests.support import (
    assert_rows_equal,
    to_sorted_rows,
    run_sql,
    get_sample_data_dir,
)

PLAN_DAYS_SQL = build_statement("""
SELECT plan_code, usage_day, count(*), sum(least(greatest(charge, 0), 4 * m))
FROM finite_charges LEFT JOIN members USING (customer), fixed_band GROUP BY 1, 2
""")


def date_from_offset(day_offset: int) -> date:
    return date(2024, 1, 1) + timedelta(days=day_offset)


def mean(rows) -> float:
    return sum(total for *_, total in rows) / sum(count for *_, count, _ in rows)


def compute_squared_error(rows) -> float:
    segment_mean = mean(rows)
    return sum(count * (total / count - segment_mean) ** 2 for *_, count, total in rows)


def segments(rows, penalty=4.0, min_days=7):
    """Yield each key's segments of (key, day, count, total) rows by exhaustive binary segmentation."""

    def split_segment(segment, threshold):
        candidates = range(min_days, len(segment) - min_days + 1)
        errors = [
            (compute_squared_error(segment[:n]) + compute_squared_error(segment[n:]), n)
            for n in candidates
        ]
        min_error, split_index = min(errors, default=(math.inf, 0))
        if compute_squared_error(segment) - min_error <= threshold:
            return [segment]
        return split_segment(segment[:split_index], threshold) + split_segment(
            segment[split_index:], threshold
        )

    for key in {row[0] for row in rows}:
        series = sorted(row for row in rows if row[0] == key)
        pair_errors = [compute_squared_error(pair) for pair in pairwise(series)] or [0]
        variance = (
            statistics.median(pair_errors) / statistics.NormalDist().inv_cdf(0.75) ** 2
        )
        yield from split_segment(series, penalty * variance * math.log(len(series)))


def remove_weekday_effects(rows):
    means = {row[:2]: mean([row]) for row in rows}
    ratios = defaultdict(list)
    for (key, day), daily_mean in means.items():
        window = [
            means.get((key, day + timedelta(days=offset))) for offset in range(-3, 4)
        ]
        if None not in window:
            ratios[key, day.weekday()].append(daily_mean / statistics.fmean(window))
    weekday_factors = {
        group: statistics.median(samples)
        for group, samples in ratios.items()
        if len(samples) >= 3
    }
    return [
        (key, d, n, total / weekday_factors.get((key, d.weekday()), 1))
        for key, d, n, total in rows
    ]


@pytest.mark.parametrize("penalty, min_days", [(4.0, 7), (1.0, 2)])
def test_changepoints_match_recursive_reference_for_all_series(
    spark, penalty, min_days
):
    rng = random.Random(1)
    rows = [("single", date_from_offset(0), 3, 7.0)]
    for key in [None, *"abcdef"]:
        level = 30.0
        for day_offset in sorted(rng.sample(range(100), 80)):
            level += rng.gauss(0, 3) if rng.random() < 0.04 else 0
            count = rng.randint(1, 400)
            rows.append(
                (
                    key,
                    date_from_offset(day_offset),
                    count,
                    rng.gauss(level * count, 9 * count**0.5),
                )
            )
    daily_df = spark.createDataFrame(
        rows, "key string, day date, count long, total double"
    )
    expected = [
        (*row, segment[0][1])
        for segment in segments(rows, penalty, min_days)
        for row in segment
    ]
    assert_rows_equal(
        detect_changepoints(daily_df, ["key"], penalty, min_days), expected
    )


def test_tariff_periods_clip_negative_and_outlier_charges(spark):
    amounts_by_key = {
        "A": [0.1] * 8 + [0.125] * 7,
        "B": [-5] * 7 + [2750] * 7,
        None: [7] * 6 + [9] * 6,
    }
    messages = [
        make_message(str(amount), n, key, at(str(date_from_offset(n))), partition)
        for partition, (key, amounts) in enumerate(amounts_by_key.items())
        for n, amount in enumerate(amounts)
    ]
    subscribers_df = make_table_df(
        spark, [(key, None, None, None, key.lower()) for key in "AAB"], "subscribers"
    )
    assert_rows_equal(
        tariff_periods(make_table_df(spark, messages), subscribers_df, ceiling=100),
        [
            *(
                ("a", date_from_offset(0), date_from_offset(7), 8, 0.1, None),
                ("a", date_from_offset(8), date_from_offset(14), 7, 0.125, 25.0),
            ),
            *(
                ("b", date_from_offset(0), date_from_offset(6), 7, 0.0, None),
                ("b", date_from_offset(7), date_from_offset(13), 7, 100.0, None),
            ),
            (None, date_from_offset(0), date_from_offset(11), 12, 8.0, None),
        ],
    )


def test_detects_date_of_injected_price_increase_for_every_plan(spark):
    data = Dataset(spark, get_sample_data_dir("sf0.1"))
    factor = F.when(utc_day(F.col("msg_ts")) >= date_from_offset(40), 1.2).otherwise(1)
    scaled_charge = (charge_value() * factor).cast("string").cast("binary")
    periods_df = tariff_periods(
        data.charges.read().withColumn("msg_value", scaled_charge), data.subscribers
    )
    changes = periods_df.where("abs(change_pct) > 10").collect()
    assert len(changes) == 6 and {change["first_day"] for change in changes} == {
        date_from_offset(40)
    }
    assert all(change["change_pct"] == pytest.approx(20, abs=4) for change in changes)


def test_tariff_periods_query_on_sample_and_empty_tables(spark, empty_dir):
    data_dir = get_sample_data_dir("sf0.01")
    daily_totals = {
        row[:2]: row for row in to_sorted_rows(run_sql(PLAN_DAYS_SQL, data_dir))
    }
    expected = []
    for segment in segments(remove_weekday_effects(daily_totals.values())):
        unadjusted_rows = [daily_totals[row[:2]] for row in segment]
        expected.append(
            (
                *segment[0][:2],
                segment[-1][1],
                sum(row[2] for row in segment),
                mean(unadjusted_rows),
            )
        )
    assert_rows_equal(
        QUERIES["tariff_periods"](spark, data_dir).drop("change_pct"), expected
    )
    assert QUERIES["tariff_periods"](spark, empty_dir).isEmpty()
