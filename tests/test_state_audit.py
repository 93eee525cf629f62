"""Test audits of checkpoint state against source topics. Jobs read synthetic, corrupted copies."""

import math
from dataclasses import replace
from pathlib import Path

import pytest

from linemeter.streaming import core
from linemeter.streaming.customers import CustomerStatus
from linemeter.streaming.runner import drain
from linemeter.streaming.state_audit import audit_statuses, audit_totals
from tests.datasets import write_topic_file, make_table_df, make_message, make_messages
from tests.support import assert_rows_equal


def test_audit_detects_incomplete_duplicated_unread_and_expired_partitions(
    archive, store, run
):
    input_topic = archive("fed")
    reference_topic = archive("true")
    messages = {
        p: [make_message("10", 0, partition=p), make_message("20", 1, partition=p)]
        for p in range(5)
    }
    nan_message = make_message("NaN", 0, partition=5)
    write_topic_file(
        Path(input_topic.path),
        [*messages[0], messages[1][1], *messages[2] * 2, *messages[4], nan_message],
    )
    job = core.AverageCharge(input_topic, store)
    drain(job, run)
    # The third message in partition 0 is not consumed yet: consumer lag, not a state error.
    write_topic_file(Path(reference_topic.path), [*messages[0], make_message("99", 2)])
    write_topic_file(
        Path(reference_topic.path),
        [*messages[1], *messages[2], *messages[3], nan_message],
    )
    assert_rows_equal(
        audit_totals(replace(job, topic=reference_topic), run.checkpoint),
        [
            *(("0", "total", 30.0, 30.0, "right"), ("0", "count", 2.0, 2.0, "right")),
            *(("1", "total", 20.0, 30.0, "wrong"), ("1", "count", 1.0, 2.0, "wrong")),
            *(("2", "total", 60.0, 30.0, "wrong"), ("2", "count", 4.0, 2.0, "wrong")),
            *(
                ("3", "total", None, 30.0, "unread"),
                ("3", "count", None, 2.0, "unread"),
            ),
            *(
                ("4", "total", 30.0, None, "expired"),
                ("4", "count", 2.0, None, "expired"),
            ),
            *(
                ("5", "total", math.nan, math.nan, "right"),
                ("5", "count", 1.0, 1.0, "right"),
            ),
        ],
    )


def test_auditing_earlier_batches_shows_when_state_diverged(archive, store, run):
    input_topic = archive("fed")
    reference_topic = archive("true")
    job = core.AverageCharge(input_topic, store)
    messages = make_messages("0.1", "0.2", "0.3", "Infinity")
    write_topic_file(
        Path(reference_topic.path), [*messages[::-1][1:], make_message("4", 3)]
    )
    for batch in (messages[:1], messages[1:3], messages[3:]):
        write_topic_file(Path(input_topic.path), batch)
        drain(job, run)
    audits = (
        audit_totals(replace(job, topic=reference_topic), run.checkpoint, batch_id)
        for batch_id in range(3)
    )
    findings = [
        audit_df.where("figure = 'total'").first()["finding"] for audit_df in audits
    ]
    assert findings == ["right", "right", "wrong"]


def test_job_without_offsets_is_audited_against_full_topic(archive, store, run):
    topic = archive("topic")
    job = core.ChurnTotals(topic, store)
    write_topic_file(Path(topic.path), make_messages("True", "False"))
    drain(job, run)
    write_topic_file(Path(topic.path), make_messages("True", start=2))
    assert_rows_equal(
        audit_totals(job, run.checkpoint),
        [("", "true_count", 1.0, 2.0, "wrong"), ("", "false_count", 1.0, 1.0, "right")],
    )
    with pytest.raises(ValueError, match="does not hold the state"):
        audit_totals(core.ChargeBands(topic, store), run.checkpoint)
    assert_rows_equal(drain(job, run), [(2, 1)])


def test_status_audit_reports_finding_per_customer(spark, archive, run, tmp_path):
    topic = archive("topic")
    consumed = [
        make_message("False", n, key)
        for n, key in enumerate(["right", "left", "stale", "expired"])
    ]
    missed = [
        make_message("True", 4, "left"),
        make_message("False", 5, "stale"),
        make_message("True", 6, "new"),
    ]
    write_topic_file(Path(topic.path), consumed)
    drain(CustomerStatus(topic, str(tmp_path / "statuses")), run)
    assert_rows_equal(
        audit_statuses(make_table_df(spark, consumed[:3] + missed), run.checkpoint),
        [
            ("right", False, False, "right"),
            ("left", False, True, "wrong"),
            ("stale", False, False, "wrong"),
            ("expired", False, None, "expired"),
            ("new", None, True, "unread"),
        ],
    )
