"""Tests for jobs on live topics, which are read by offset and start at the latest offsets."""

import sys
from dataclasses import replace

import pytest
from pyspark import cloudpickle
from pyspark.errors import StreamingQueryException

from linemeter.sources.topics import KafkaTopic
from linemeter.streaming.core import AverageCharge, ChargeBands, RemainingCallsToCsv
from linemeter.streaming.cutover import RemainingCallsFrom
from linemeter.streaming.runner import drain
from linemeter.streaming.suite import AverageThenCounts
from tests.connector import FolderConnector
from tests.datasets import at, write_topic_file, make_message, make_messages
from tests.support import assert_rows_equal


@pytest.fixture
def log(tmp_path):
    return tmp_path / "broker" / "usage"


@pytest.fixture
def topic(spark, log):
    cloudpickle.register_pickle_by_value(sys.modules[FolderConnector.__module__])
    spark.dataSource.register(FolderConnector)
    return KafkaTopic(
        spark, str(log.parent), log.name, connector=FolderConnector.name()
    )


def test_new_job_skips_backlog_and_reads_all_later_messages(topic, log, run, tmp_path):
    job = RemainingCallsToCsv(topic, str(tmp_path / "output"))
    write_topic_file(log, make_messages("1", "2"))
    assert drain(job, run).isEmpty()
    write_topic_file(
        log, [*make_messages("30", "junk", start=2), make_message("1001", partition=1)]
    )
    assert_rows_equal(drain(job, run), [(30, 970), (None, None), (1001, -1)])


def test_expired_offsets_fail_only_strict_jobs(topic, log, store, run):
    earliest_topic = topic.from_beginning()
    strict_job = AverageCharge(earliest_topic, store)
    tolerant_job = ChargeBands(earliest_topic, store)
    strict_run = replace(run.part("strict"), on_error="continue")
    write_topic_file(log, make_messages("10", "30"))
    assert_rows_equal(drain(strict_job, strict_run), [(20.0,)])
    drain(tolerant_job, run.part("tolerant"))

    write_topic_file(log, make_messages("90", start=5))
    (log / "0.parquet").unlink()
    with pytest.raises(StreamingQueryException, match="no longer has offset 2"):
        drain(strict_job, strict_run)
    assert_rows_equal(strict_job.result(), [(20.0,)])
    expected_bands = [("Above avg", 1), ("Under avg", 1), ("in avg", 1)]
    assert_rows_equal(drain(tolerant_job, run.part("tolerant")), expected_bands)


def test_chained_jobs_compute_mean_and_counts_over_same_charges(topic, log, store, run):
    jobs = AverageThenCounts(topic, store)
    write_topic_file(log, make_messages("10", "20", "30"))
    jobs.run(run)
    assert_rows_equal(jobs.result(), [(20.0, 1, 1, 1)])
    write_topic_file(log, make_messages("100", start=3))
    jobs.run(run)
    assert_rows_equal(jobs.result(), [(40.0, 1, 3, 0)])


def test_start_timestamp_resolves_to_offset_per_partition(topic, log, run, tmp_path):
    job = RemainingCallsFrom(topic, str(tmp_path / "output"), at("2024-02-01"))
    timestamps = ["2024-01-31", "2024-02-01", "2024-01-30"]
    messages = [
        make_message(str(offset), offset, ts=timestamp)
        for offset, timestamp in enumerate(timestamps, 7)
    ]
    write_topic_file(log, [*messages, make_message("5", 2**33, partition=1)])
    expected = [(0, 8, 8, 992), (0, 9, 9, 991)]
    assert_rows_equal(drain(job, run), expected)
    write_topic_file(log, [make_message("6", 2**33 + 1, partition=1)])
    assert_rows_equal(drain(job, run), [*expected, (1, 2**33 + 1, 6, 994)])
