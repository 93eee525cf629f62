"""Test approximate weekly retention against exact set operations. All customers are synthetic."""

from dataclasses import replace
from datetime import date, timedelta
from itertools import combinations
from pathlib import Path

import pytest

from linemeter.queries.catalog import QUERIES
from linemeter.streaming.retention import WeeklyRetention
from linemeter.streaming.runner import drain
from tests.datasets import at, write_topic_file, make_message
from tests.support import (
    assert_rows_equal,
    to_sorted_rows,
    run_sql,
    get_sample_data_dir,
)

ACTIVE_CUSTOMERS_SQL = """
SELECT date_trunc('week', make_timestamp(epoch_us(msg_ts)))::DATE, list(DISTINCT msg_key)
FROM (FROM calls_topic UNION ALL FROM partner_calls_topic) WHERE msg_key IS NOT NULL GROUP BY 1
"""


@pytest.fixture
def job(archive, tmp_path):
    return WeeklyRetention(
        archive("calls"), archive("partner"), str(tmp_path / "sketches")
    )


def compute_exact_retention(keys_by_week: dict[date, set]) -> list[tuple]:
    pairs = combinations(sorted(keys_by_week.items()), 2)
    return [
        (week_a, week_b, len(a & b), len(a - b), len(b - a))
        for (week_a, a), (week_b, b) in pairs
    ]


def test_retention_is_exact_at_low_cardinality(spark):
    data_dir = get_sample_data_dir("sf0.01")
    keys_by_week = {
        week: set(keys)
        for week, keys in to_sorted_rows(run_sql(ACTIVE_CUSTOMERS_SQL, data_dir))
    }
    assert_rows_equal(
        QUERIES["approx_customer_retention"](spark, data_dir),
        compute_exact_retention(keys_by_week),
    )


def test_late_messages_are_merged_without_rereading_earlier_input(job, run):
    sunday_night = "2024-01-07T23:59:59.999999"
    first_batch = [
        make_message("x", 0, "A", sunday_night),
        make_message(None, 1, "", "2024-01-01"),
    ]
    write_topic_file(
        Path(job.calls.path), [*first_batch, make_message("1", 2, None, "2024-01-08")]
    )
    assert drain(job, run).isEmpty()
    Path(job.calls.path, "0.parquet").unlink()
    next_batch = [
        make_message("1", 0, "A", "2024-03-04"),
        make_message("1", 1, "a", "2024-03-10"),
    ]
    write_topic_file(
        Path(job.partner_calls.path),
        [*next_batch, first_batch[0], make_message("1", 3, "B", "2024-01-02")],
    )
    assert_rows_equal(drain(job, run), [(date(2024, 1, 1), date(2024, 3, 4), 1, 2, 1)])


def test_high_cardinality_estimates_are_close_and_unaffected_by_duplicates_or_batching(
    job, run, tmp_path
):
    ranges = [range(90_000), range(30_000, 150_000), range(89_000, 90_500)]
    keys_by_week = {
        date(2024, 1, 1) + timedelta(weeks=n): set(keys)
        for n, keys in enumerate(ranges)
    }
    messages = [
        make_message("", n, f"C{n}", at(str(week)))
        for week, keys in keys_by_week.items()
        for n in keys
    ]
    for batch in (messages[::2], messages[1::2] + messages[::7]):
        write_topic_file(Path(job.calls.path), batch)
        actual = to_sorted_rows(drain(job, run))
    for estimated, expected in zip(
        sorted(actual), compute_exact_retention(keys_by_week), strict=True
    ):
        assert estimated[2:] == pytest.approx(
            expected[2:], abs=0.03 * sum(expected[2:])
        )
    assert job.sketches.read().where("length(sketch) > 263000").isEmpty()
    single_batch_job = replace(job, folder=str(tmp_path / "at_once"))
    assert (
        to_sorted_rows(
            drain(single_batch_job, replace(run, checkpoint=str(tmp_path / "other")))
        )
        == actual
    )
