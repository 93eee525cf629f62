"""Batch-by-batch tests for uncharged-report and inactivity alerts, using synthetic customers."""

from bisect import bisect
from collections import defaultdict
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from linemeter.queries.expected import load_expected_sql, build_statement
from linemeter.storage.parquet import ParquetTable
from linemeter.streaming.runner import drain
from linemeter.streaming.silence import InactivityAlerts
from linemeter.streaming.uncharged import UnchargedReportAlerts
from tests.datasets import at, generate_edge_case_tables, write_topic_file, make_message
from tests.support import assert_matches_sql, assert_rows_equal

LATE_CALLS_SQL = build_statement("""
SELECT msg_partition, msg_offset, customer, ts AS msg_ts, calls AS total_day_calls,
       max(ts) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS arrival
FROM calls
QUALIFY arrival > ts + INTERVAL 24 HOUR AND customer IS NOT NULL AND calls IS NOT NULL
""")


@pytest.fixture
def uncharged(archive, tmp_path):
    return UnchargedReportAlerts(
        archive("calls"), archive("charges"), str(tmp_path / "output")
    )


@pytest.fixture
def silence(archive, tmp_path):
    return InactivityAlerts(archive("calls"), str(tmp_path / "output"))


def make_january_message(value, offset, key, day, partition=0):
    return make_message(value, offset, key, f"2024-01-{day}", partition)


def send(job, run, calls=(), charges=()):
    write_topic_file(Path(job.calls.path), calls)
    write_topic_file(Path(job.charges.path), charges)
    return drain(job, run).drop("msg_ts")


def split_by_arrival(messages, boundaries):
    max_ts, batches = {}, defaultdict(list)
    for msg in messages:
        max_ts[msg.msg_partition] = max(
            max_ts.get(msg.msg_partition, msg.msg_ts), msg.msg_ts
        )
        batches[bisect(boundaries, max_ts[msg.msg_partition])].append(msg)
    return batches


def test_alert_requires_both_streams_past_deadline_and_records_late_charge(
    uncharged, run
):
    usage = [
        ("7", "never"),
        ("9", "never"),
        ("1", "late"),
        ("2", "just"),
        ("3", "free"),
    ]
    calls = [
        make_january_message(value, n, key, "01")
        for n, (value, key) in enumerate(usage)
    ]
    charges = [
        make_january_message("0", 0, "free", "01"),
        make_january_message("NaN", 1, "never", "01"),
    ]
    calls = [*calls, make_january_message("x", 5, None, "03")]
    charges = [*charges, make_january_message("x", 2, None, "02")]
    assert send(uncharged, run, calls, charges).isEmpty()

    deadline_charges = [
        make_january_message("5", 3, "just", "01"),
        make_january_message("x", 4, None, "02T00:00:00.000001"),
    ]
    assert_rows_equal(
        send(uncharged, run, charges=deadline_charges),
        [("never", 9, None), ("late", 1, None)],
    )
    assert uncharged.waiting.read().isEmpty() and not uncharged.waiting.superseded()

    calls = [
        make_january_message("99", 6, "never", "01"),
        make_january_message("4", 7, "last", "04"),
    ]
    charges = [
        make_january_message("5", 5, "late", "01"),
        make_january_message("x", 6, None, "04"),
    ]
    alerts = [("never", 9, None), ("late", 1, at("2024-01-02T00:00:00.000001"))]
    assert_rows_equal(
        send(
            uncharged,
            run,
            calls,
            [*charges, make_january_message("5", 7, "late", "01")],
        ),
        alerts,
    )
    late_calls_df = uncharged.late_calls.read().select("msg_offset", "arrival")
    assert_rows_equal(late_calls_df, [(6, at("2024-01-03"))])
    for _ in range(2):
        uncharged.finish()
        assert_rows_equal(
            uncharged.result().drop("msg_ts"), [*alerts, ("last", 4, None)]
        )


def test_alerts_are_unaffected_by_batching_restarts_and_crashes(
    uncharged, run, awkward_dir, monkeypatch
):
    boundaries = [at("2024-01-02"), at("2024-01-08T12:00"), at("2024-03-02")]
    tables = generate_edge_case_tables()
    calls, charges = (
        split_by_arrival(tables[name], boundaries)
        for name in ("calls_topic", "charge_topic")
    )
    original_write = ParquetTable.write_batch

    def failing_write(table, df, batch_id):
        if table.path.endswith("clocks"):
            raise ConnectionError("outage")
        original_write(table, df, batch_id)

    send(uncharged, run, calls[0], charges[0])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="outage"
    ):
        patch.setattr(ParquetTable, "write_batch", failing_write)
        send(uncharged, run, calls[1], charges[1])
    for batch_index in (2, 3):
        send(uncharged, run, calls[batch_index], charges[batch_index])
    uncharged.finish()
    assert_matches_sql(
        uncharged.result(), load_expected_sql("stream_uncharged_reports"), awkward_dir
    )
    assert_matches_sql(uncharged.late_calls.read(), LATE_CALLS_SQL, awkward_dir)


def test_waits_for_lagging_partition_and_rejects_offset_regression(uncharged, run):
    job = replace(uncharged, max_lag=timedelta(days=5))
    calls = [
        make_january_message("1", 0, "slow", "02"),
        make_january_message("2", 1, "old", "01"),
    ]
    calls.append(make_january_message("", 2, None, "07"))
    charges = [
        make_january_message("", 0, None, "07T12:00"),
        make_january_message("", 0, None, "01", partition=1),
    ]
    assert_rows_equal(send(job, run, calls, charges), [("old", 2, None)])
    late_report = make_january_message("3", 0, "straggler", "01", partition=4)
    charges = [
        make_january_message("5", 1, "slow", "02", partition=1),
        make_january_message("", 2, None, "07", partition=1),
    ]
    assert_rows_equal(send(job, run, [late_report], charges), [("old", 2, None)])
    assert_rows_equal(job.late_calls.read().select("customer"), [("straggler",)])
    assert send(
        job, run, charges=[make_january_message("5", 0, "old", "01", partition=4)]
    ).isEmpty()
    with pytest.raises(
        StreamingQueryException, match="partition 0 delivered offset 1 after 2"
    ):
        send(job, run, calls[1:2])


def test_expired_unread_charge_fails_job_without_alerting(uncharged, run):
    send(
        uncharged,
        run,
        [make_january_message("7", 0, "paid", "01")],
        [make_january_message("", 0, None, "01")],
    )
    folder = Path(uncharged.charges.path)
    write_topic_file(folder, [make_january_message("5", 1, "paid", "01")])
    write_topic_file(folder, [make_january_message("", 2, None, "03")])
    for expired_file in ("0.parquet", "1.parquet"):
        (folder / expired_file).unlink()
    with pytest.raises(
        StreamingQueryException, match="offsets 1 to 1 of partition 0 vanished"
    ):
        send(uncharged, run, [make_january_message("", 1, None, "03")])
    assert uncharged.result().isEmpty()


def test_far_future_report_does_not_mark_other_reports_late(uncharged, run):
    job = replace(uncharged, max_ahead=timedelta(hours=1))
    paid, unpaid = (
        make_message("7", n, key, "2199-01-01")
        for n, key in enumerate(["paid", "unpaid"])
    )
    calls = [
        paid,
        unpaid,
        make_january_message("1", 2, "never", "01"),
        make_january_message("2", 3, "charged", "01"),
    ]
    calls.append(make_january_message("", 4, None, "03"))
    charges = [
        paid,
        make_january_message("5", 1, "charged", "01"),
        make_january_message("", 2, None, "03"),
    ]
    charges.append(make_message("", 0, None, "2199-01-01", partition=1))
    assert_rows_equal(send(job, run, calls, charges), [("never", 1, None)])
    assert job.late_calls.read().isEmpty()
    job.finish()
    assert_rows_equal(
        job.result().drop("msg_ts"), [("never", 1, None), ("unpaid", 7, None)]
    )


def test_far_future_message_does_not_trigger_inactivity_alerts(silence, run):
    job = replace(silence, max_ahead=timedelta(hours=1))
    folder = Path(silence.calls.path)
    write_topic_file(folder, [make_message("1", 0, "wrong clock", "2199-01-01")])
    assert drain(job, run).isEmpty()
    write_topic_file(
        folder,
        [
            make_january_message("1", 1, "quiet", "01"),
            make_january_message("1", 2, "active", "20"),
        ],
    )
    assert_rows_equal(drain(job, run), [("quiet", at("2024-01-01"), None)])


def test_timeout_raises_alert_and_later_messages_resolve_or_retract_it(silence, run):
    def process_messages(*messages):
        write_topic_file(Path(silence.calls.path), messages)
        return drain(silence, run)

    last_seen = at("2024-01-01")
    initial_messages = [
        make_january_message("1", 0, "A", "01"),
        make_january_message("junk", 1, "B", "01"),
        make_january_message("", 2, None, "16"),
    ]
    assert process_messages(*initial_messages).isEmpty()
    # Advance event time without any activity from either customer.
    heartbeat = make_january_message("", 3, None, "16T00:00:00.001")
    assert_rows_equal(
        process_messages(heartbeat), [("A", last_seen, None), ("B", last_seen, None)]
    )
    resume_message = make_january_message("1", 4, "A", "20")
    late_message = make_january_message("1", 5, "B", "15")
    assert_rows_equal(
        process_messages(resume_message, late_message),
        [("A", last_seen, at("2024-01-20"))],
    )


def test_inactivity_alerts_are_independent_of_arrival_order(silence, run, awkward_dir):
    messages = generate_edge_case_tables()["calls_topic"]
    for batch in (messages[0::3], messages[1::3], messages[2::3]):
        write_topic_file(Path(silence.calls.path), batch)
        result_df = drain(silence, run)
    assert (
        result_df.where("back_at IS NULL").count()
        and result_df.where("back_at IS NOT NULL").count()
    )
    assert_matches_sql(
        result_df, load_expected_sql("stream_silence_alerts"), awkward_dir
    )


def test_handles_non_utf8_keys_and_pre_epoch_timestamps(silence, run):
    messages = [
        make_message("", n, ts="1969-06-01")._replace(msg_key=bytes([254 + n]))
        for n in range(2)
    ]
    write_topic_file(Path(silence.calls.path), [*messages, make_message("", 2, "")])
    assert_rows_equal(
        drain(silence, run).selectExpr("hex(customer)"), [("FE",), ("FF",)]
    )


def test_state_rows_and_python_calls_do_not_scale_with_customer_count(silence, run):
    messages = [make_january_message("1", n, f"C{n}", "01") for n in range(15_000)]
    write_topic_file(
        Path(silence.calls.path),
        [*messages, make_january_message("", len(messages), None, "20")],
    )
    query = silence.start(run)
    query.awaitTermination()
    update_counts = [
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    ]
    assert 0 < max(update_counts) < len(messages) / 3
    assert_rows_equal(
        silence.result(),
        [(f"C{n}", at("2024-01-01"), None) for n in range(len(messages))],
    )


def test_customers_in_same_state_group_time_out_independently(silence, run):
    job = replace(silence, groups=1)

    def process_and_read_changes(*messages):
        write_topic_file(Path(job.calls.path), messages)
        drain(job, run)
        return job.table.read_last_batch().select("customer")

    process_and_read_changes(
        make_january_message("1", 0, "A", "01"),
        make_january_message("1", 1, "", "05"),
        make_january_message("1", 2, "C", "10"),
    )
    assert job.result().isEmpty()
    assert_rows_equal(
        process_and_read_changes(make_january_message("1", 3, "C", "17")), [("A",)]
    )
    assert_rows_equal(
        process_and_read_changes(make_january_message("", 4, None, "21")), [("",)]
    )
    assert_rows_equal(
        job.result(), [("A", at("2024-01-01"), None), ("", at("2024-01-05"), None)]
    )
    with pytest.raises(ValueError, match="written with 1 groups, not 2"):
        replace(job, groups=2).start(run)
