"""Tests for audits, monthly statements, erasure and table maintenance, using synthetic customers."""

from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from linemeter import cli
from linemeter.functions.literals import is_below_offsets, is_at_or_above_offsets
from linemeter.plans import audit, erasure, statements
from linemeter.plans.statements import StatementLedger
from linemeter.queries.expected import load_expected_sql
from linemeter.sources.dataset import Dataset
from linemeter.sources.replay import Replay
from linemeter.sources.topics import ArchivedTopic
from linemeter.storage import files, parquet
from linemeter.storage.parquet import ParquetStore, ParquetTable
from linemeter.storage.stores import embedded_database
from linemeter.storage.upkeep import TableMaintenance
from linemeter.streaming.core import POSITIONED_REMAINING_SCHEMA
from linemeter.streaming.customers import CallsLedger
from linemeter.streaming.runner import Run, drain
from linemeter.streaming.windows import add_to_totals
from tests.datasets import (
    at,
    write_topic_file,
    make_table_df,
    make_message,
    make_messages,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    to_sorted_rows,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
NO_GRACE_UPKEEP = TableMaintenance(every=2, grace=timedelta(0))


@pytest.mark.parametrize("open_store", [ParquetStore, embedded_database])
def test_audit_reports_and_repairs_discrepancies(spark, tmp_path, open_store):
    store = open_store(spark, str(tmp_path))
    calls_df = make_table_df(
        spark, make_messages("1", "2", "junk", "4", "junk", start=10)
    )
    correct_rows = [
        (0, 10, 1, 999),
        (0, 11, 2, 998),
        (0, 12, None, None),
        (0, 13, 4, 996),
    ]
    expired_row = (0, 3, 7, 993)
    last_row = (0, 14, None, None)
    table = store.table("remaining", POSITIONED_REMAINING_SCHEMA)
    findings = store.table("findings", audit.FINDING_SCHEMA)
    corrupted_rows = [
        expired_row,
        correct_rows[1],
        correct_rows[1],
        (0, 12, None, 0),
        correct_rows[3],
        last_row,
    ]
    table.write_batch(spark.createDataFrame(corrupted_rows, table.schema), 0)
    expected_findings = [(0, 10, "missing", 0, 1, 999), (0, 11, "repeated", 2, 2, 998)]
    expected_findings.append((0, 12, "wrong", 1, None, None))

    assert_rows_equal(audit.audit_table(calls_df, table, findings), expected_findings)
    assert_rows_equal(table.read(), corrupted_rows)
    assert_rows_equal(
        audit.audit_table(calls_df, table, findings, repair=True), expected_findings
    )
    assert_rows_equal(
        findings.read(), [*expected_findings, (0, 3, "expired", 1, None, None)]
    )
    assert_rows_equal(table.read(), [expired_row, *correct_rows, last_row])
    assert audit.audit_table(calls_df, table, findings, repair=True).isEmpty()


CHARGES = [
    make_message("10", 0, ts="2024-01-20"),
    make_message("12", 1, ts="2024-01-20"),
    make_message("junk", 2, key=None, ts="2024-02-02T23:59:59.999999"),
    make_message("5", 3, ts="2024-01-31"),
    make_message("10", 4, ts="2024-01-20"),
    make_message("1", 5, ts="2024-02-03"),
    make_message("20", 6, ts="2024-01-20"),
    make_message("3", 7, key="C2", ts="2024-01-05"),
]
EXPECTED_CLOSED_MONTHS = [
    ("C1", JANUARY, 2, 17.0, 0.0),
    ("C1", FEBRUARY, 1, 1.0, 8.0),
    ("C2", FEBRUARY, 0, 0.0, 3.0),
]


def test_close_handles_corrections_duplicates_and_grace_period_boundary(
    spark, tmp_path
):
    assert_rows_equal(
        StatementLedger(spark, str(tmp_path)).close(make_table_df(spark, CHARGES)),
        EXPECTED_CLOSED_MONTHS,
    )


def test_closed_statements_are_immutable(spark, tmp_path):
    statement_ledger = StatementLedger(spark, str(tmp_path))
    assert_rows_equal(
        statement_ledger.close(make_table_df(spark, CHARGES), JANUARY),
        EXPECTED_CLOSED_MONTHS[:1],
    )
    assert_rows_equal(
        statement_ledger.close(make_table_df(spark, CHARGES), FEBRUARY),
        EXPECTED_CLOSED_MONTHS,
    )
    # This charge would count as on time within its own partition, but its month is already closed.
    charges_df = make_table_df(
        spark, [*CHARGES, make_message("9", 0, ts="2024-01-06", partition=1)]
    )
    assert_rows_equal(
        statement_ledger.close(charges_df, FEBRUARY), EXPECTED_CLOSED_MONTHS
    )
    assert_rows_equal(
        statement_ledger.close(charges_df, JANUARY), EXPECTED_CLOSED_MONTHS
    )
    assert_rows_equal(
        statement_ledger.close(charges_df, MARCH),
        [*EXPECTED_CLOSED_MONTHS, ("C1", MARCH, 0, 0.0, 9.0)],
    )


def test_close_reads_incrementally_from_previous_close(spark, tmp_path, monkeypatch):
    statement_ledger = StatementLedger(spark, str(tmp_path))
    offsets_read = []
    original_first_charges = statements.first_charges

    def record_offsets(charges_df, *args):
        offsets_read.append(
            [offset for (offset,) in to_sorted_rows(charges_df.select("msg_offset"))]
        )
        return original_first_charges(charges_df, *args)

    monkeypatch.setattr(statements, "first_charges", record_offsets)
    # A duplicate of a long-superseded charge, followed by a charge for the new month.
    new_charges = [
        make_message("12", 8, ts="2024-01-20"),
        make_message("4", 9, ts="2024-03-05"),
    ]
    for month, messages in {
        JANUARY: CHARGES,
        FEBRUARY: CHARGES,
        MARCH: CHARGES + new_charges,
    }.items():
        closed_df = statement_ledger.close(make_table_df(spark, messages), month)
    assert offsets_read == [list(range(8)), list(range(2, 8)), [8, 9]]
    assert_rows_equal(closed_df, [*EXPECTED_CLOSED_MONTHS, ("C1", MARCH, 1, 4.0, 0.0)])


def test_reread_includes_restored_offsets_without_double_counting(spark, tmp_path):
    statement_ledger = StatementLedger(spark, str(tmp_path))
    statement_ledger.close(make_table_df(spark, CHARGES[:3] + CHARGES[4:]), FEBRUARY)
    closed_df = statement_ledger.close(
        make_table_df(spark, CHARGES), MARCH, reread=True
    )
    assert_rows_equal(
        closed_df,
        [
            ("C1", JANUARY, 1, 12.0, 0.0),
            *EXPECTED_CLOSED_MONTHS[1:],
            ("C1", MARCH, 0, 0.0, 5.0),
        ],
    )


def test_incremental_close_matches_full_close(spark, awkward_dir, tmp_path):
    statement_ledger = StatementLedger(spark, str(tmp_path))
    charges_df = Dataset(spark, awkward_dir).charges.read()
    for month in (date(2023, 12, 1), JANUARY, None):
        closed_df = statement_ledger.close(charges_df, month)
    assert_matches_sql(
        closed_df, load_expected_sql("close_monthly_statements"), awkward_dir
    )


def test_resume_offset_filter_is_pushed_down(spark, awkward_dir):
    charges_df = Dataset(spark, awkward_dir).charges.read()
    offsets = {0: 90, 2: 3_000_000_050, 4: 7}
    unread_df = charges_df.where(is_at_or_above_offsets(offsets))
    assert to_sorted_rows(unread_df) == to_sorted_rows(
        charges_df.where(~is_below_offsets(offsets))
    )
    assert "PushedFilters: [Or(" in get_physical_plan(unread_df)


def test_statements_failing_reconciliation_are_not_stored(spark, tmp_path, monkeypatch):
    statement_ledger = StatementLedger(spark, str(tmp_path))
    original_statements_of = statements.statements_of
    with monkeypatch.context() as patch, pytest.raises(ArithmeticError):
        patch.setattr(
            statements,
            "statements_of",
            lambda df: original_statements_of(df.where("amount != 3")),
        )
        statement_ledger.close(make_table_df(spark, CHARGES))
    assert not statement_ledger.statements.exists()
    assert_rows_equal(
        statement_ledger.close(make_table_df(spark, CHARGES)), EXPECTED_CLOSED_MONTHS
    )


@pytest.fixture
def customer_data(spark, tmp_path):
    flags = [
        ("GONE", "False", "01-01"),
        (" gone\t", "True", "02-01"),
        ("gone", "false", "02-02"),
        ("back", "True", "02-01"),
        ("BACK", "False", "02-01"),
        ("recent", "True", "03-01"),
        ("", "True", "01-01"),
    ]
    usage = [
        make_message(b"7;sw;\xff", 0, "Gone"),
        make_message(None, 1, "gone"),
        make_message("8;x", 2, "back"),
    ]
    lines = ["Ann;30; GONE\r", "Ann,30,gone", "Bo;gone too;back", None]
    tables = {
        "churn_topic": [
            make_message(v, n, key, f"2024-{d}") for n, (key, v, d) in enumerate(flags)
        ],
        "subscribers": [(key, *[None] * 6) for key in ("gone", "gone", "back", "")],
        "roster_lines": [
            (1, n, at("2024-01-01"), line) for n, line in enumerate(lines)
        ],
        **dict.fromkeys(erasure.USAGE_TOPICS, usage),
    }
    data = erasure.CustomerData(spark, str(tmp_path))
    for name, rows in tables.items():
        data.table(name).replace(make_table_df(spark, rows, name))
    return data


def assert_erased(data):
    assert_rows_equal(
        data.table("subscribers").read().select("customer_key"), [("back",), ("",)]
    )
    assert_rows_equal(data.table("roster_lines").read().select("line_no"), [(2,), (3,)])
    for name in erasure.USAGE_TOPICS:
        usage_df = data.table(name).read().select("msg_key", "msg_value")
        assert_rows_equal(usage_df, [(None, b"7"), (None, None), (b"back", b"8;x")])
    null_key_df = (
        data.table("churn_topic").read().where("msg_key IS NULL").select("msg_value")
    )
    assert_rows_equal(null_key_df, [(b"False",), (b"True",), (b"false",)])


def assert_no_erased_data_on_disk(data):
    file_contents = [
        pq.read_table(file).to_pylist() for file in Path(data.folder).rglob("*.parquet")
    ]
    assert "gone" not in str(file_contents).lower().replace("gone too", "")


def test_erasure_is_complete_and_idempotent(customer_data):
    assert customer_data.erase() == dict.fromkeys(erasure.SCHEMAS, 2) | {
        "churn_topic": 3
    }
    assert_erased(customer_data)
    assert_no_erased_data_on_disk(customer_data)
    assert not any(customer_data.erase().values())


def test_interrupted_erasure_resumes_and_raises_until_old_versions_are_removed(
    customer_data, monkeypatch
):
    original_rewrite = ParquetTable.rewrite

    def failing_rewrite(table, transform):
        if table.path.endswith("partner_calls_topic"):
            raise ConnectionError("outage")
        original_rewrite(table, transform)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ParquetTable, "rewrite", failing_rewrite)
        customer_data.erase()
    monkeypatch.setattr(parquet, "_made_here", {})
    with pytest.raises(erasure.ErasureIncompleteError) as exc_info:
        customer_data.erase()
    assert_erased(customer_data)
    assert len(exc_info.value.folders) == 7
    with pytest.raises(erasure.ErasureIncompleteError, match=exc_info.value.folders[0]):
        cli.main(["erase", f"--folder={customer_data.folder}"])
    for folder in exc_info.value.folders:
        files.remove(customer_data.spark, folder)
    assert not any(customer_data.erase().values())
    assert_no_erased_data_on_disk(customer_data)


@pytest.fixture
def ledger(spark, tmp_path):
    (tmp_path / "topic").mkdir()
    return CallsLedger(
        ArchivedTopic(spark, str(tmp_path / "topic")), str(tmp_path / "ledger")
    )


def ingest_batches(ledger, run, batch_ids: range):
    for batch_id in batch_ids:
        write_topic_file(
            Path(ledger.calls.path),
            [make_message("10", batch_id, key=["C1", None][batch_id % 2])],
        )
        drain(ledger, run)


def test_maintenance_bounds_file_count_and_replay_is_idempotent(ledger, tmp_path):
    run = Run(tmp_path.name, str(tmp_path / "checkpoint"), upkeep=NO_GRACE_UPKEEP)
    file_counts = []
    for first_batch_id in (0, 2, 4):
        ingest_batches(ledger, run, range(first_batch_id, first_batch_id + 2))
        file_counts.append(len(list(Path(ledger.folder).rglob("*"))))
    assert len(set(file_counts)) == 1 and not any(
        table.superseded() for table in ledger.tables
    )
    for commit in (tmp_path / "checkpoint" / "commits").glob("*5*"):
        commit.unlink()
    assert_rows_equal(drain(ledger, run), [("C1", 3, 2970, 30), (None, 3, 2970, 30)])


def test_maintenance_is_safe_for_active_readers_full_files_and_incomplete_batches(
    spark, ledger, tmp_path
):
    ingest_batches(ledger, Run(tmp_path.name, str(tmp_path / "checkpoint")), range(3))
    snapshot_df = ledger.entries.read()
    expected = to_sorted_rows(ledger.entries.read())
    replace(NO_GRACE_UPKEEP, file_bytes=100).tidy(ledger.tables)
    assert sorted(ledger.entries.read().inputFiles()) == sorted(
        snapshot_df.inputFiles()
    )
    TableMaintenance().tidy(ledger.tables)
    assert (
        to_sorted_rows(snapshot_df) == to_sorted_rows(ledger.entries.read()) == expected
    )

    with pytest.raises(Exception, match="task lost"):
        ledger.entries.write_batch(
            snapshot_df.where("raise_error('task lost') IS NULL"), 3
        )
    ledger.totals.write_batch(
        spark.createDataFrame([("C1", 99)], ledger.totals.schema), 3
    )
    report, _ = NO_GRACE_UPKEEP.tidy(ledger.tables)
    assert report.files_after < report.files_before and not report.left_over
    assert len(list(Path(ledger.entries.path).glob("segment=*"))) <= 3
    assert_rows_equal(ledger.totals.read(before=3), [("C1", 20), (None, 10)])


def test_weekly_replay_and_batch_files_have_multiple_row_groups(spark, tmp_path):
    row_count = 200_000
    messages_df = spark.range(row_count, numPartitions=1).selectExpr(
        "binary(sha2(string(id), 256)) AS msg_key", "timestamp_seconds(id) AS msg_ts"
    )
    replay = Replay.weekly(messages_df, str(tmp_path / "replay"))
    assert len(list(replay.deliveries())) == 1
    table = ParquetTable(spark, str(tmp_path / "table"), "msg_key BINARY")
    table.write_batch(replay.topic.read().coalesce(1), 0)
    for folder in (replay.topic.path, table.path):
        (metadata,) = map(pq.read_metadata, Path(folder).rglob("part-*.parquet"))
        row_group_sizes = [
            metadata.row_group(n).num_rows for n in range(metadata.num_row_groups)
        ]
        assert (
            sum(row_group_sizes) == row_count and max(row_group_sizes) < row_count / 4
        )


def test_totals_update_incrementally_with_single_shuffle(spark, ledger, monkeypatch):
    plans = []
    original_write = ParquetTable.write_batch

    def capture_plan_and_write(table, df, batch_id):
        plans.append(get_physical_plan(df))
        original_write(table, df, batch_id)

    monkeypatch.setattr(ParquetTable, "write_batch", capture_plan_and_write)
    batches = [
        [("A", 9), ("A", 1), ("B", None), ("C", None), (None, 2)],
        [("A", -7), ("B", 4), ("C", None), (None, None)],
        [("A", 1), ("D", 5)],
    ]
    for batch_index in (0, 1, 2, 2):
        increments_df = spark.createDataFrame(
            batches[batch_index], ledger.totals.schema
        )
        add_to_totals(ledger.totals, increments_df, batch_index)
    assert_rows_equal(
        ledger.totals.read(), [("A", 4), ("B", 4), ("C", None), ("D", 5), (None, 2)]
    )
    assert_rows_equal(ledger.totals.read_last_batch(), [("A", 4), ("D", 5)])
    assert all(plan.count(") Exchange") == 1 and "Sort" not in plan for plan in plans)
