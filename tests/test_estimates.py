"""Tests for sketch-based estimates and sampling, validated against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linemeter.plans import plotting, sketches
from linemeter.queries import charges, customers, quota
from linemeter.queries.expected import load_expected_sql, build_statement
from linemeter.sources.dataset import Dataset
from tests.datasets import make_table_df, make_message
from tests.support import (
    assert_rows_equal,
    to_sorted_rows,
    run_sql,
    get_sample_data_dir,
)


@pytest.fixture(params=["awkward", "sample", "empty"])
def data_dir(request):
    if request.param == "sample":
        return get_sample_data_dir("sf0.1")
    return request.getfixturevalue(f"{request.param}_dir")


def query_exact_rows(select_sql: str, data_dir: str) -> list[tuple]:
    return to_sorted_rows(run_sql(build_statement(select_sql), data_dir))


def test_approx_active_customers_is_within_five_percent(spark, data_dir):
    counts_sql = (
        "count(*), count(DISTINCT msg_key) FROM calls WHERE msg_key IS NOT NULL"
    )
    exact_rows = query_exact_rows(
        f"SELECT 'day', usage_day, {counts_sql} GROUP BY 2 UNION ALL "
        f"SELECT 'month', usage_month, {counts_sql} GROUP BY 2 UNION ALL SELECT 'all', NULL, {counts_sql}",
        data_dir,
    )
    estimates = {
        row[:3]: row[3]
        for row in to_sorted_rows(customers.approx_active_customers(spark, data_dir))
    }
    assert set(estimates) == {row[:3] for row in exact_rows}
    for *period, distinct_count in exact_rows:
        assert abs(estimates[tuple(period)] - distinct_count) <= max(
            0.05 * distinct_count, 3
        )


def test_active_customer_estimate_ignores_duplicates_and_row_order(spark):
    calls_df = Dataset(spark, get_sample_data_dir("sf0.1")).calls.read()

    def estimate_active_customers(messages_df):
        active_df = sketches.active_customers(
            sketches.daily_customer_sketches(messages_df)
        )
        return to_sorted_rows(active_df.drop("message_count"))

    assert estimate_active_customers(calls_df.coalesce(1)) == estimate_active_customers(
        calls_df.union(calls_df.limit(9000)).repartition(5)
    )


def test_approx_quantiles_are_observed_charges_within_rank_tolerance(spark, data_dir):
    weekly_sql = (
        "SELECT week_start, list(charge ORDER BY charge) FROM finite_charges GROUP BY 1"
    )
    charges_by_week = dict(query_exact_rows(weekly_sql, data_dir))
    rows = to_sorted_rows(charges.approx_charge_quantiles(spark, data_dir))
    assert {row[:2] for row in rows} == {
        (w, p) for w in charges_by_week for p in (1, 25, 50, 75, 95, 99)
    }
    for week, percentile, count, charge in rows:
        lower_rank = bisect_left(charges_by_week[week], charge)
        upper_rank = bisect_right(charges_by_week[week], charge)
        assert count == len(charges_by_week[week]) and lower_rank < upper_rank
        assert lower_rank <= (percentile / 100 + 0.005) * count + 1
        assert upper_rank >= (percentile / 100 - 0.005) * count - 1


def assert_heavy_senders(result_df, exact_counts: dict[str, int]) -> None:
    total = sum(exact_counts.values())
    rows = to_sorted_rows(result_df)
    heavy_senders = {customer for customer, _, _ in rows}
    assert len(heavy_senders) == len(rows)
    assert {
        customer for customer, count in exact_counts.items() if count >= 0.002 * total
    } <= heavy_senders
    for customer, estimate, keyed_messages in rows:
        assert keyed_messages == total and exact_counts[customer] >= 0.001 * total
        assert abs(estimate - exact_counts[customer]) <= 0.001 * total


def test_approx_heavy_senders_are_within_error_bounds(spark, data_dir):
    exact_counts = query_exact_rows(
        "SELECT customer, count(*) FROM calls WHERE customer IS NOT NULL GROUP BY 1",
        data_dir,
    )
    assert_heavy_senders(
        customers.approx_heavy_senders(spark, data_dir), dict(exact_counts)
    )


def test_finds_heavy_senders_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    key = F.when(row_id % 5 == 0, row_id % 500).otherwise(row_id + 500).cast("string")
    calls_df = spark.range(0, 300_000, 1, 3).select(key.cast("binary").alias("msg_key"))
    exact_counts = Counter(
        str(n % 500 if n % 5 == 0 else n + 500) for n in range(300_000)
    )
    assert_heavy_senders(sketches.find_heavy_senders(calls_df), exact_counts)


def test_plot_sample_is_uniform_over_full_series(spark, data_dir):
    series = to_sorted_rows(
        run_sql(load_expected_sql("remaining_calls_series"), data_dir)
    )
    points = [point for point in series if point[1] is not None]
    sample = to_sorted_rows(quota.remaining_calls_plot_sample(spark, data_dir))
    assert len(set(sample)) == len(sample) == min(2000, len(points)) and set(
        sample
    ) <= set(points)
    for axis in (0, 1):
        population_values, sample_values = (
            sorted(row[axis] for row in rows) for rows in (points, sample)
        )
        for value in sample_values:
            population_cdf = bisect_right(population_values, value) / len(
                population_values
            )
            assert (
                abs(
                    bisect_right(sample_values, value) / len(sample_values)
                    - population_cdf
                )
                < 0.05
            )


def test_plot_sample_has_requested_size_when_most_messages_are_unparsable(spark):
    calls_df = make_table_df(
        spark, [make_message("7" if n % 100 == 0 else "junk", n) for n in range(3000)]
    )
    sample = to_sorted_rows(plotting.sample(calls_df, size=25))
    assert len(set(sample)) == 25 and all(ordinal % 100 == 1 for ordinal, _ in sample)


def test_plot_sample_depends_on_seed_not_partitioning(spark):
    calls_df = make_table_df(
        spark, [make_message(str(n), 3 * n, partition=n % 2) for n in range(300)]
    )
    sample = to_sorted_rows(plotting.sample(calls_df, size=20, seed=1))
    assert_rows_equal(plotting.sample(calls_df.repartition(7), size=20, seed=1), sample)
    assert to_sorted_rows(plotting.sample(calls_df, size=20, seed=2)) != sample
