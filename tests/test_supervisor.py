"""Tests for the job supervisor and its progress log. All outages are simulated."""

import itertools
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from linemeter.storage.parquet import ParquetTable
from linemeter.storage.upkeep import TableMaintenance
from linemeter.streaming import core, supervisor
from linemeter.streaming.progress import ProgressEntry, ObservedTopic, ProgressLog
from linemeter.streaming.suite import JobsFailedError
from linemeter.streaming.supervisor import Supervisor
from tests.datasets import at, write_topic_file, make_message, make_messages
from tests.support import assert_rows_equal

COLUMNS = (
    "job_name",
    "batch_id",
    "input_rows",
    "total_rows",
    "failed_attempts",
    "start_no",
)


@pytest.fixture
def topic(archive):
    topic = archive("topic")
    write_topic_file(
        Path(topic.path),
        [make_message("10", 0, ts="2024-01-05"), make_message("True", 1)],
    )
    return topic


@pytest.fixture
def jobs(topic, store, run):
    periodic_run = replace(run, every="100 milliseconds")
    return {
        "flags": (core.ChurnTotals(topic, store), periodic_run.part("flags")),
        "mean": (
            core.AverageCharge(ObservedTopic(topic), store),
            periodic_run.part("mean"),
        ),
    }


@pytest.fixture
def progress(spark, tmp_path):
    return ProgressLog(spark, str(tmp_path / "progress"))


def inject_mean_write_failures(monkeypatch, failing_attempts) -> None:
    """Fail the given zero-based write attempts on the average table."""
    original_replace = ParquetTable.replace
    counter = itertools.count()

    def flaky_replace(table, df):
        if table.path.endswith("average") and next(counter) in failing_attempts:
            raise ConnectionError("outage")
        original_replace(table, df)

    monkeypatch.setattr(ParquetTable, "replace", flaky_replace)


def test_restarts_only_failed_job_and_new_supervisor_resumes_log(
    spark, topic, jobs, progress, monkeypatch, caplog
):
    inject_mean_write_failures(monkeypatch, {1, 2})
    with Supervisor(jobs, progress, restarts=2, pause=timedelta(0)) as job_supervisor:
        job_supervisor.catch_up()
        timed_batches_df = progress.batches().where("duration_ms > 0")
        time_ranges_df = timed_batches_df.select("job_name", "first_ts", "last_ts")
        assert_rows_equal(
            time_ranges_df,
            [("flags", None, None), ("mean", at("2024-01-05"), at("2024-01-15"))],
        )
        write_topic_file(Path(topic.path), make_messages("20", "60", "False", start=2))
        job_supervisor.catch_up()
        assert (
            len(spark.streams.active) == 2
            and "mean has died in its start 2" in caplog.text
        )
    assert not spark.streams.active

    write_topic_file(Path(topic.path), make_messages("True", start=5))
    with Supervisor(jobs, progress) as job_supervisor:
        job_supervisor.catch_up()
    assert_rows_equal(
        progress.batches().select(*COLUMNS),
        [
            *(
                ("flags", 0, 2, 2, 0, 1),
                ("flags", 1, 3, 5, 0, 1),
                ("flags", 2, 1, 6, 0, 2),
            ),
            *(
                ("mean", 0, 2, 2, 0, 1),
                ("mean", 1, 3, 5, 2, 3),
                ("mean", 2, 1, 6, 0, 4),
            ),
        ],
    )
    assert_rows_equal(jobs["mean"][0].result(), [(30.0,)])
    assert_rows_equal(jobs["flags"][0].result(), [(2, 1)])


def test_exceeding_restart_limit_stops_all_jobs(spark, jobs, progress, monkeypatch):
    inject_mean_write_failures(monkeypatch, range(100))
    with (
        pytest.raises(JobsFailedError, match="mean failed") as exc_info,
        Supervisor(
            jobs, progress, restarts=1, pause=timedelta(seconds=1)
        ) as job_supervisor,
    ):
        job_supervisor.watch()
    assert list(exc_info.value.errors) == ["mean"] and not spark.streams.active
    entries = (
        progress.table.read().where("job_name = 'mean'").orderBy("logged_at").collect()
    )
    assert [entry["event"] for entry in entries] == ["start", "death"] * 2
    assert "outage" in entries[1]["error"]
    assert entries[2]["logged_at"] - entries[1]["logged_at"] >= timedelta(seconds=1)


def test_retries_startup_failures_but_not_completed_jobs(topic, store, run, progress):
    finite_jobs = {"flags": (core.ChurnTotals(topic, store), run.part("flags"))}
    with Supervisor(finite_jobs, progress) as job_supervisor:
        job_supervisor.watch()
    assert_rows_equal(progress.batches().select(*COLUMNS), [("flags", 0, 2, 2, 0, 1)])
    failing_jobs = {"counts": (core.ChargeCounts(topic, store), run.part("counts"))}
    with (
        pytest.raises(JobsFailedError, match="no baseline table"),
        Supervisor(
            failing_jobs, progress, restarts=2, pause=timedelta(0)
        ) as job_supervisor,
    ):
        job_supervisor.watch()
    assert progress.starts() == {"flags": 1, "counts": 3}


def test_recovers_from_missed_termination_event_and_log_write_failure(
    jobs, progress, monkeypatch
):
    original_append = ProgressLog.append
    counter = itertools.count()
    monkeypatch.setattr(
        ProgressLog,
        "append",
        lambda *a: original_append(*a) if next(counter) else 1 / 0,
    )
    monkeypatch.setattr(
        supervisor._QueryEventListener, "onQueryTerminated", lambda *_: None
    )
    monkeypatch.setattr(supervisor, "_LOOK_EVERY", 0.5)
    inject_mean_write_failures(monkeypatch, {0})
    with Supervisor(jobs, progress, pause=timedelta(0)) as job_supervisor:
        job_supervisor.catch_up()
    batches_df = progress.batches().select(*COLUMNS)
    assert_rows_equal(batches_df, [("flags", 0, 2, 2, 0, 1), ("mean", 0, 2, 2, 1, 2)])
    assert progress.table.read().where("event = 'start'").count() == 3


def test_restarts_externally_stopped_job(spark, jobs, progress):
    with Supervisor(
        {"flags": jobs["flags"]}, progress, pause=timedelta(0)
    ) as job_supervisor:
        job_supervisor.catch_up()
        spark.streams.active[0].stop()
        job_supervisor.catch_up()
        assert len(spark.streams.active) == 1
    assert progress.starts() == {"flags": 2}


def test_progress_log_compacts_segments(progress):
    compacting_log = replace(
        progress, upkeep=TableMaintenance(every=3, grace=timedelta(0))
    )
    for batch_id in range(7):
        compacting_log.append([ProgressEntry("job", 1, "batch", batch_id, 1)])
    assert (
        len(list(Path(compacting_log.folder).glob("segment=*"))) == 2
        and compacting_log.batches().count() == 7
    )


def test_progress_log_deduplicates_replayed_batches(progress):
    batches = [(1, 0, 5), (1, 1, 7), (2, 1, 7), (2, 2, 1)]
    progress.append(
        [
            ProgressEntry("job", start_no, "batch", batch_id, rows)
            for start_no, batch_id, rows in batches
        ]
    )
    progress.append([ProgressEntry("job", 1, "death", error='a "quoted"\nerror')])
    batches_df = progress.batches().select(*COLUMNS[1:])
    assert_rows_equal(batches_df, [(0, 5, 5, 0, 1), (1, 7, 12, 0, 1), (2, 1, 13, 1, 2)])


def test_rejects_jobs_with_shared_checkpoint(jobs, progress):
    job, run = jobs["mean"]
    jobs["mean"] = (job, replace(run, checkpoint=jobs["flags"][1].checkpoint))
    with pytest.raises(ValueError, match="overlap"):
        Supervisor(jobs, progress)
