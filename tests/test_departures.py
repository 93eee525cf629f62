"""Batch-by-batch tests for validating churn flags against later usage, using synthetic customers."""

import random
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from linemeter.operators.intervals import aggregate_daily_windows, join_following_days
from linemeter.storage.parquet import ParquetTable
from linemeter.streaming.departures import ConfirmedDepartures
from tests.datasets import at, write_topic_file, make_message
from tests.support import assert_rows_equal


@pytest.fixture
def job(archive, tmp_path):
    folder = str(tmp_path / "output")
    return ConfirmedDepartures(
        archive("churn"), archive("calls"), folder, 2, timedelta(days=1)
    )


def january_date(day):
    return date(2024, 1, day)


def send(job, run, churn=(), calls=()):
    """Write (key, payload, January timestamp) events to the topics and run the job to completion."""
    for topic, events in ((job.churn, churn), (job.calls, calls)):
        messages = [
            make_message(v, n, key, f"2024-01-{ts}")
            for n, (key, v, ts) in enumerate(events)
        ]
        write_topic_file(Path(topic.path), messages)
    job.start(run).awaitTermination()


def count_join_state_days(spark, run):
    """Return the number of daily flag rows and daily usage rows in the checkpointed join state."""
    reader = spark.read.format("statestore")
    return [
        reader.load(run.checkpoint, joinSide=side).count() for side in ("left", "right")
    ]


def test_confirmation_waits_for_both_topics_and_late_messages_update_results(
    spark, job, run
):
    churn = [
        (key, "True", "01T10:00")
        for key in ("gone", "gone", "last", "beyond", "idle", None)
    ]
    churn += [
        ("stays", "False", "01"),
        ("stays", "true", "01"),
        ("clock", "junk", "05"),
    ]
    calls = [("gone", "5", "01T23:59:59.999999"), ("last", "5", "03T23:59:59.999999")]
    calls += [
        ("beyond", "5", "04"),
        ("idle", "0", "02"),
        ("idle", "N/A", "02"),
        (None, "5", "02"),
    ]
    send(job, run, churn, [*calls, ("clock", "junk", "20")])
    contradicted_row = ("last", january_date(1), january_date(3), "contradicted")
    inactive_keys = ("gone", "beyond", "idle")
    assert_rows_equal(
        job.result(),
        [
            contradicted_row,
            *((key, january_date(1), None, "open") for key in inactive_keys),
        ],
    )
    assert count_join_state_days(spark, run) == [4, 0]

    send(job, run, [("clock", "False", "05T00:00:00.001")], [("clock", "", "20")])
    confirmed_rows = [
        (key, january_date(1), None, "confirmed") for key in inactive_keys
    ]
    assert_rows_equal(job.result(), [contradicted_row, *confirmed_rows])
    assert count_join_state_days(spark, run) == [0, 0]

    late_flags = [("late", "True", "01"), ("idle", "True", "01")]
    send(
        job,
        run,
        late_flags,
        [("gone", "1", "03"), ("last", "1", "02"), ("beyond", "1", "01")],
    )
    updated_rows = [
        (k, january_date(1), january_date(d), "contradicted")
        for k, d in (("gone", 3), ("last", 2))
    ]
    resolved_rows = [*updated_rows, *confirmed_rows[1:]]
    assert_rows_equal(
        job.result(), [*resolved_rows, ("late", january_date(1), None, "open")]
    )
    assert_rows_equal(
        job.recomputed(), [*resolved_rows, ("late", january_date(1), None, "confirmed")]
    )


def test_results_are_unaffected_by_out_of_order_events_key_skew_and_crashes(
    job, run, monkeypatch
):
    rng = random.Random(3)
    keys = ["busy"] * 20 + [f"C{n}" for n in range(40)]

    def generate_events(values, count):
        samples = (
            (rng.choice(keys), rng.choice(values), rng.randint(1, 14))
            for _ in range(count)
        )
        return [
            (key, value, f"{day:02}T{rng.randrange(24):02}:00")
            for key, value, day in samples
        ]

    def split_into_batches(events):
        is_early = [int(ts[:2]) + rng.random() < 8.5 for _, _, ts in events]
        return [
            [e for e, early in zip(events, is_early) if early == select_early]
            for select_early in (1, 0)
        ]

    def write_then_fail(table, df, batch_id):
        original_write(table, df, batch_id)
        raise ConnectionError("outage")

    churn = generate_events(["True", "False"], 200)
    calls = generate_events("079", 400)
    original_write = ParquetTable.write_batch
    first_batch, second_batch = zip(
        split_into_batches(churn), split_into_batches(calls)
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="outage"
    ):
        patch.setattr(ParquetTable, "write_batch", write_then_fail)
        send(job, run, *first_batch)
    send(job, run, *([*events, ("clock", "", "31")] for events in second_batch))

    active_days = {(key, int(ts[:2])) for key, value, ts in calls if value != "0"}
    expected = []
    for key, day in {(key, int(ts[:2])) for key, value, ts in churn if value == "True"}:
        next_usage_date = next(
            (january_date(d) for d in (day + 1, day + 2) if (key, d) in active_days),
            None,
        )
        expected.append(
            (
                key,
                january_date(day),
                next_usage_date,
                "contradicted" if next_usage_date else "confirmed",
            )
        )
    assert {row[-1] for row in expected} == {"contradicted", "confirmed"}
    assert_rows_equal(job.result(), expected)
    assert_rows_equal(job.recomputed(), expected)


def test_far_future_timestamps_do_not_confirm_churn(job, run):
    guarded_job = replace(job, max_ahead=timedelta(hours=1))
    for topic in (job.churn, job.calls):
        write_topic_file(
            Path(topic.path), [make_message("True", 9, "wrong clock", "2199-01-01")]
        )
    send(guarded_job, run, [("C1", "True", "01")], [("C2", "1", "01")])
    flags = [("C1", january_date(1)), ("wrong clock", date(2199, 1, 1))]
    assert_rows_equal(job.result(), [(*flag, None, "open") for flag in flags])


def test_interval_join_includes_last_day_across_dst_transition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")

    def make_daily_windows(*timestamps):
        rows = [(key, at(f"2024-{ts}")) for ts in timestamps for key in ("C1", None)]
        events_df = session.createDataFrame(rows, "key STRING, msg_ts TIMESTAMP")
        return aggregate_daily_windows(events_df, "key", timedelta(0), F.count("*"))

    earlier_df = make_daily_windows("03-30", "03-30T23:30")
    later_df = make_daily_windows("03-30", "04-01T23:30", "04-02")
    expected = [
        ("C1", date(2024, 3, 30), date(2024, 4, 1)),
        (None, date(2024, 3, 30), None),
    ]
    assert_rows_equal(join_following_days(earlier_df, later_df, "key", 2), expected)
    with pytest.raises(ValueError, match="at least one day"):
        join_following_days(earlier_df, later_df, "key", 0)
