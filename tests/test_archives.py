"""Tests for topic archives with arbitrary file modification times and files that expire mid-run."""

import os
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from linemeter.sources.topics import ArchivedTopic
from linemeter.storage.parquet import ParquetTable
from linemeter.streaming import core
from linemeter.streaming.runner import drain
from tests.datasets import write_topic_file, make_message, make_messages
from tests.support import assert_rows_equal, catch_up

YEAR = timedelta(days=365)


@pytest.fixture
def topic(archive):
    return archive("a topic")


@pytest.fixture
def follow(run):
    """Yield a function that starts a job and keeps it running until the test ends."""
    queries = []

    def start(job, **options):
        run_config = replace(
            run.part(str(len(queries))), every="50 milliseconds", **options
        )
        queries.append(job.start(run_config))
        return queries[-1]

    yield start
    for query in queries:
        query.stop()


def test_files_are_read_once_across_restarts_regardless_of_mtime(
    topic, store, run, tmp_path
):
    strict_job = core.AverageCharge(topic, store)
    tolerant_job = core.RemainingCallsToCsv(topic, str(tmp_path / "csv"))
    folder, sent_values = Path(topic.path), []
    for values, age in [
        ((10, 20, 30), None),
        ((100,), YEAR),
        ((5,), -YEAR),
        ((15,), 50 * YEAR),
    ]:
        write_topic_file(
            folder, make_messages(*map(str, values), start=len(sent_values)), age
        )
        sent_values += values
        # Changing the modification time of a processed file must not cause it to be reprocessed.
        os.utime(folder / "0.parquet")
        assert_rows_equal(
            drain(strict_job, run.part("strict")),
            [(sum(sent_values) / len(sent_values),)],
        )
        assert_rows_equal(
            drain(tolerant_job, run.part("tolerant")),
            [(n, 1000 - n) for n in sent_values],
        )


def test_running_job_reads_file_with_old_mtime(topic, store, follow):
    job = core.AverageCharge(topic, store)
    query = follow(job)
    for offset, age in enumerate([None, None, YEAR]):
        write_topic_file(
            Path(topic.path), make_messages(str(10**offset), start=offset), age
        )
        catch_up(query)
    assert_rows_equal(job.result(), [(37.0,)])


@pytest.mark.parametrize("on_error", ["stop", "continue"])
def test_unread_offsets_expiring_mid_run_fail_only_strict_job(
    topic, store, follow, on_error
):
    folder = Path(topic.path)
    strict_job = core.AverageCharge(topic, store)
    tolerant_job = core.ChargeBands(topic, store)
    write_topic_file(folder, make_messages("10", "20"))
    strict_query = follow(strict_job, on_error=on_error)
    tolerant_query = follow(tolerant_job)
    catch_up(strict_query, tolerant_query)
    (folder / "0.parquet").unlink()
    write_topic_file(folder / "later", make_messages("90", start=7))
    with pytest.raises(
        StreamingQueryException, match="offsets 2 to 6 of partition 0 vanished"
    ):
        catch_up(strict_query)
    assert_rows_equal(strict_job.result(), [(15.0,)])
    catch_up(tolerant_query)
    assert_rows_equal(tolerant_job.result(), [("Above avg", 1), ("Under avg", 2)])


def test_backlog_file_deleted_after_listing_fails_strict_job(
    topic, store, run, monkeypatch
):
    folder = Path(topic.path)
    original_replace = ParquetTable.replace
    for offset, value in enumerate(["10", "20", "90"]):
        write_topic_file(
            folder, make_messages(value, start=offset), timedelta(days=3 - offset)
        )

    def replace_and_delete_next_file(table, df):
        original_replace(table, df)
        (folder / "1.parquet").unlink(missing_ok=True)

    monkeypatch.setattr(ParquetTable, "replace", replace_and_delete_next_file)
    job = core.AverageCharge(replace(topic, max_bytes_per_trigger=1), store)
    with pytest.raises(StreamingQueryException, match="1.parquet vanished"):
        drain(job, run)
    assert_rows_equal(job.result(), [(10.0,)])


def test_tolerates_offset_gaps_new_partitions_and_expiry_of_processed_files(
    topic, store, follow
):
    folder = Path(topic.path)
    job = core.AverageCharge(topic, store)
    query = follow(job)
    for messages in (
        [make_message("1", 0), make_message("2", 5)],
        [make_message("3", 9)],
    ):
        write_topic_file(folder, messages)
        catch_up(query)
    (folder / "0.parquet").unlink()
    write_topic_file(
        folder, [make_message("4", 20), make_message("5", 700, partition=3)]
    )
    catch_up(query)
    assert_rows_equal(job.result(), [(3.0,)])


def test_archive_is_rescanned_only_after_file_deletion(topic, monkeypatch):
    folder = Path(topic.path)
    scans = []
    original_read = ArchivedTopic.read
    monkeypatch.setattr(
        ArchivedTopic, "read", lambda self: scans.append(1) or original_read(self)
    )
    for offset in range(6):
        write_topic_file(
            folder, [make_message("", offset), make_message("", offset, partition=1)]
        )
    for offset in range(2, 6):
        topic.require_offsets({0: offset, 1: offset})
    assert len(scans) == 1
    for file_index in range(3):
        (folder / f"{file_index}.parquet").unlink()
        topic.require_offsets({0: 6, 1: 6})
    assert len(scans) == 2
    # A scan cached for a faster job must not hide data loss from a slower job on the same topic.
    with pytest.raises(FileNotFoundError, match="offsets 1 to 2 of partition 1"):
        topic.require_offsets({0: 3, 1: 1})
