"""Tests for write failures, input data loss, and configurations that would corrupt an output."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from linemeter.plans.quality import read_until_first_gap
from linemeter.sources.replay import Replay
from linemeter.sources.topics import ArchivedTopic
from linemeter.storage.jdbc import JdbcTable
from linemeter.storage.stores import embedded_database
from linemeter.streaming import core
from linemeter.streaming.runner import drain
from linemeter.streaming.suite import (
    AverageThenCounts,
    CoreJobs,
    JobsFailedError,
    run_concurrently,
)
from tests.datasets import write_topic_file, make_table_df, make_message, make_messages
from tests.support import assert_rows_equal


@pytest.fixture
def topic(spark, tmp_path):
    write_topic_file(tmp_path / "topic", make_messages("True", "10", "20"))
    return ArchivedTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def database(spark, tmp_path):
    return embedded_database(spark, str(tmp_path / "database"))


def fail_once(
    monkeypatch, method_name: str, before_failure=lambda original, *args: None
) -> None:
    """Patch a JdbcTable method to raise ConnectionError on its next call only."""
    original = getattr(JdbcTable, method_name)

    def raise_connection_error(*args):
        monkeypatch.setattr(JdbcTable, method_name, original)
        before_failure(original, *args)
        raise ConnectionError("outage")

    monkeypatch.setattr(JdbcTable, method_name, raise_connection_error)


def test_next_snapshot_recovers_from_failed_write(
    spark, database, run, tmp_path, monkeypatch
):
    flags_df = make_table_df(spark, make_messages("True", "False", "True"))
    replay = Replay(flags_df, F.col("msg_offset"), str(tmp_path / "replay"))
    job = core.ChurnTotals(replay.topic, database)
    failures = []
    fail_once(monkeypatch, "replace")
    query = job.start(
        replace(run, every="0 seconds", on_error="continue", report=failures.append)
    )
    replay.feed(query)
    assert query.isActive and query.name == run.name
    query.stop()
    assert [(failure.batch_id, str(failure.error)) for failure in failures] == [
        (0, "outage")
    ]
    assert_rows_equal(job.result(), [(2, 1)])


def test_failed_snapshot_stops_job_by_default(
    topic, database, run, monkeypatch, caplog
):
    job = core.AverageCharge(topic, database)
    fail_once(monkeypatch, "replace")
    with pytest.raises(StreamingQueryException, match="outage"):
        drain(job, run)
    assert "could not store batch 0" in caplog.text
    assert_rows_equal(drain(job, run), [(15.0,)])


def test_partially_written_batch_is_replayed_without_duplicates(
    topic, database, run, tmp_path, monkeypatch
):
    job = core.RemainingCallsToTable(topic, database)
    drain(job, run)
    write_topic_file(tmp_path / "topic", make_messages("30", "40", start=3))
    fail_once(
        monkeypatch,
        "_insert",
        lambda insert, table, df, name: insert(table, df.limit(1), name),
    )
    with pytest.raises(StreamingQueryException, match="outage"):
        drain(job, run)
    assert job.result().count() == 3
    stored_df = drain(job, run).select("msg_offset", "total_day_calls")
    assert_rows_equal(stored_df, enumerate([None, 10, 20, 30, 40]))


def test_append_job_rejects_continue_on_error(topic, store, run):
    with pytest.raises(ValueError, match="would lose a batch"):
        core.RemainingCallsToTable(topic, store).start(
            replace(run, on_error="continue")
        )


@pytest.mark.parametrize("sink", ["table", "csv"])
def test_existing_output_rejects_different_checkpoint(
    topic, store, run, tmp_path, sink
):
    jobs = {
        "table": core.RemainingCallsToTable(topic, store),
        "csv": core.RemainingCallsToCsv(topic, str(tmp_path / "csv")),
    }
    drain(jobs[sink], run)
    with pytest.raises(ValueError, match="another checkpoint"):
        jobs[sink].start(replace(run, checkpoint=str(tmp_path / "new")))


def test_missing_baseline_table_raises(topic, store, run):
    with pytest.raises(ValueError, match="no baseline table"):
        core.ChargeCounts(topic, store).start(run)


def test_chained_jobs_handle_empty_topic(spark, database, run, tmp_path):
    (tmp_path / "empty").mkdir()
    jobs = AverageThenCounts(ArchivedTopic(spark, str(tmp_path / "empty")), database)
    jobs.run(run)
    assert_rows_equal(jobs.result(), [(None, 0, 0, 0)])


def test_csv_sink_rejects_column_that_cannot_round_trip(topic, tmp_path):
    with pytest.raises(ValueError, match="msg_key"):
        core.RemainingCallsToCsv(topic, str(tmp_path / "csv"), extras=("msg_key",))


def test_rejects_output_path_inside_checkpoint(topic, run):
    with pytest.raises(ValueError, match="overlap"):
        core.RemainingCallsToCsv(topic, f"{run.checkpoint}/rows").start(run)


@pytest.mark.parametrize(
    "job_class, carries_on", [(core.ChargeBands, True), (core.AverageCharge, False)]
)
def test_input_deleted_before_processing_fails_only_strict_jobs(
    topic, database, run, tmp_path, monkeypatch, job_class, carries_on
):
    write_topic_file(tmp_path / "topic", make_messages("99", start=3))
    job = job_class(topic, database)
    fail_once(monkeypatch, "replace")
    with pytest.raises(StreamingQueryException, match="outage"):
        drain(job, run)
    (tmp_path / "topic" / "0.parquet").unlink()
    if carries_on:
        assert_rows_equal(drain(job, run), [("Above avg", 1)])
    else:
        with pytest.raises(FileNotFoundError, match="0.parquet vanished"):
            drain(job, run)


@pytest.mark.parametrize(("first_kept", "lost"), [(3, False), (6, True)])
def test_archive_expiry_raises_only_when_unread_offsets_are_lost(
    topic, store, run, tmp_path, first_kept, lost
):
    job = core.AverageCharge(topic, store)
    drain(job, run)
    write_topic_file(
        tmp_path / "topic",
        make_messages("60", start=first_kept) + make_messages("30", start=50),
    )
    (tmp_path / "topic" / "0.parquet").unlink()
    if lost:
        with pytest.raises(
            FileNotFoundError, match="offsets 3 to 5 of partition 0 vanished"
        ):
            drain(job, run)
    else:
        assert_rows_equal(drain(job, run), [(30.0,)])


def test_offset_gap_between_runs_is_not_treated_as_archive_expiry(
    topic, store, run, tmp_path
):
    job = core.AverageCharge(topic, store)
    drain(job, run)
    write_topic_file(tmp_path / "topic", make_messages("60", start=9))
    assert_rows_equal(drain(job, run), [(30.0,)])


def test_chained_jobs_recompute_counts_when_mean_changes(topic, store, run, tmp_path):
    jobs = AverageThenCounts(topic, store)
    jobs.run(run)
    assert_rows_equal(jobs.result(), [(15.0, 1, 1, 0)])
    write_topic_file(tmp_path / "topic", make_messages("60", "30", start=3))
    for _ in range(2):
        jobs.run(run)
        assert_rows_equal(jobs.result(), [(30.0, 1, 2, 1)])


def test_startup_failure_does_not_stop_other_jobs(spark, topic, store, run):
    counts_job = core.ChargeCounts(topic, store)
    totals_job = core.ChurnTotals(topic, store)
    with pytest.raises(JobsFailedError, match="no baseline table") as exc_info:
        run_concurrently(
            spark, [(counts_job, run.part("counts")), (totals_job, run.part("totals"))]
        )
    assert list(exc_info.value.errors) == [f"{run.name}_counts"]
    assert_rows_equal(totals_job.result(), [(1, 0)])


def test_strict_read_stops_at_first_offset_gap_per_partition(spark, caplog):
    offsets_by_partition = {0: [5, 6, 8, 9, 20], 1: [3, 4]}
    messages = [
        make_message("", offset, partition=p)
        for p, offsets in offsets_by_partition.items()
        for offset in offsets
    ]
    result = read_until_first_gap(make_table_df(spark, messages))
    assert_rows_equal(
        result.accepted.select("msg_partition", "msg_offset"),
        [(0, 5), (0, 6), (1, 3), (1, 4)],
    )
    assert result.report_breaks() == [
        "partition 0 has lost offset 7; 3 later messages are refused"
    ]
    assert "lost offset 7" in caplog.text


@pytest.mark.parametrize("shared", ["name", "checkpoint", "output"])
def test_conflicting_jobs_are_rejected_before_start(spark, topic, store, run, shared):
    first_run = run.part("first")
    second_run = run.part("second")
    if shared != "output":
        second_run = replace(second_run, **{shared: getattr(first_run, shared)})
    second_job = core.ChargeBands(
        topic, store, "average" if shared == "output" else "charge"
    )
    with pytest.raises(ValueError, match=shared):
        run_concurrently(
            spark,
            [(core.AverageCharge(topic, store), first_run), (second_job, second_run)],
        )
    assert not spark.streams.active


def test_job_failure_is_isolated_and_all_jobs_resume(
    spark, topic, database, run, tmp_path, monkeypatch
):
    jobs = CoreJobs(topic, topic, topic, database, str(tmp_path / "csv"))
    database.table("stored_average", "avg_value DOUBLE").replace(
        make_table_df(spark, [(10.0,)], "stored_average")
    )
    fail_once(monkeypatch, "write_batch")
    with pytest.raises(JobsFailedError) as exc_info:
        jobs.run(replace(run, on_error="continue"))
    assert list(exc_info.value.errors) == [f"{run.name}_remaining_calls_table"]
    assert_rows_equal(jobs.result(), [(3, 0, 1, 0, 15.0, 0, 0, 3, 1, 0, 1)])
    write_topic_file(tmp_path / "topic", make_messages("False", "60", start=3))
    jobs.run(run)
    assert_rows_equal(jobs.result(), [(5, 5, 1, 1, 30.0, 1, 0, 4, 2, 0, 1)])


def test_job_failure_is_raised_when_other_jobs_run_indefinitely(
    spark, topic, database, run, monkeypatch
):
    unbounded_run = replace(run, every="1 second")
    healthy_job = core.ChurnTotals(topic, database)
    failing_job = core.RemainingCallsToTable(topic, database)
    fail_once(monkeypatch, "write_batch")
    with pytest.raises(JobsFailedError, match="outage") as exc_info:
        run_concurrently(
            spark,
            [
                (healthy_job, unbounded_run.part("living")),
                (failing_job, unbounded_run.part("dying")),
            ],
        )
    assert (
        list(exc_info.value.errors) == [f"{run.name}_dying"]
        and not spark.streams.active
    )
