"""Job output must be unaffected by micro-batch boundaries, restarts and batch replays."""

from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from linemeter.operators.records import POSITION_COLUMNS
from linemeter.plans import core as measures
from linemeter.plans.charges import decode_records
from linemeter.queries.catalog import QUERIES
from linemeter.queries.expected import load_expected_sql
from linemeter.sources.dataset import AVERAGE_SCHEMA, Dataset
from linemeter.sources.topics import ArchivedTopic
from linemeter.storage.parquet import ParquetStore, ParquetTable
from linemeter.storage.stores import embedded_database
from linemeter.streaming import core, customers, cutover, history, messages, windows
from linemeter.streaming.runner import Job, Run, drain, write_files
from tests import datasets
from tests.datasets import at, write_topic_file, make_message, make_messages
from tests.support import assert_matches_sql, assert_rows_equal

TOPICS = ("calls_topic", "charge_topic", "churn_topic")


@dataclass
class StreamingJobFixture:
    """Three initially empty topics, plus the output and checkpoint paths for one job."""

    data: Dataset
    folder: Path

    def __post_init__(self):
        for name in TOPICS:
            (self.folder / name).mkdir()
        spark = self.data.spark
        self.calls, self.charges, self.churn = (
            ArchivedTopic(spark, str(self.folder / topic)) for topic in TOPICS
        )
        self.output = str(self.folder / "output")
        self.run = Run(self.folder.name, str(self.folder / "checkpoint"))

    def database(self, baseline: bool = False):
        database = embedded_database(self.data.spark, str(self.folder / "database"))
        if baseline:
            database.table("average", AVERAGE_SCHEMA).replace(self.data.stored_average)
        return database

    def send(self, topic: str, records: list) -> None:
        write_topic_file(self.folder / topic, records)

    def forget_last_commit(self) -> None:
        """Delete the last checkpoint commit to simulate a crash between write and commit."""
        commits_dir = self.folder / "checkpoint" / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    def plan_next_batch_at_time_of_first(self, job: Job) -> None:
        """Simulate clock rollback: leave batch 1 planned but unwritten at batch 0's timestamp."""
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(ParquetTable, "write_batch", lambda *_: 1 / 0)
            drain(job, self.run)
        offsets_dir = self.folder / "checkpoint" / "offsets"
        batch0_lines, batch1_lines = (
            (offsets_dir / name).read_text().split("\n") for name in "01"
        )
        (offsets_dir / "1").write_text(
            "\n".join([*batch0_lines[:2], *batch1_lines[2:]])
        )
        for checksum in offsets_dir.glob("*1.crc"):
            checksum.unlink()

    def drain_twice(self, job: Job):
        """Process all available messages, then replay the last batch."""
        job.start(self.run).awaitTermination()
        self.forget_last_commit()
        return drain(job, self.run)


@pytest.fixture
def setup(spark, awkward_dir, tmp_path):
    return StreamingJobFixture(Dataset(spark, awkward_dir), tmp_path)


@pytest.fixture(scope="module")
def tables():
    return datasets.generate_edge_case_tables()


JOBS = {
    "remaining_calls_to_csv": lambda s: core.RemainingCallsToCsv(s.calls, s.output),
    "remaining_calls_to_table": lambda s: core.RemainingCallsToTable(
        s.calls, s.database()
    ),
    "churn_totals_to_table": lambda s: core.ChurnTotals(s.churn, s.database()),
    "average_charge_to_table": lambda s: core.AverageCharge(s.charges, s.database()),
    "charge_bands_to_table": lambda s: core.ChargeBands(s.charges, s.database()),
    "charge_counts_vs_stored_average": lambda s: core.ChargeCounts(
        s.charges, s.database(True)
    ),
    "route_charges_by_band": lambda s: messages.RouteByBand(
        s.charges, s.data.stored_average, s.output
    ),
    "quarantine_bad_messages": lambda s: messages.Quarantine(
        s.calls, s.charges, s.churn, s.output
    ),
    "stream_drop_resends": lambda s: messages.DeduplicatedRemainingCalls(
        s.calls, s.output
    ),
    "stream_subscriber_quota": lambda s: messages.SubscriberQuota(
        s.calls, s.data.subscribers, s.output
    ),
    "stream_calls_charge_pairs": lambda s: messages.CallsChargePairs(
        s.calls, s.charges, s.output
    ),
    "stream_hourly_charge_bands": lambda s: windows.HourlyChargeBands(
        s.charges, s.output
    ),
    "stream_sliding_churn_rate": lambda s: windows.SlidingChurnRate(s.churn, s.output),
    "stream_daily_charge_late_cutoff": lambda s: windows.DailyChargesWithCutoff(
        s.charges, s.output
    ),
    "stream_customer_status_upsert": lambda s: customers.CustomerStatus(
        s.churn, s.output
    ),
    "stream_table_upkeep": lambda s: customers.CallsLedger(s.calls, s.output),
    "stream_activity_spells": lambda s: customers.ActivitySessions(s.calls, s.output),
    "stream_quota_alerts": lambda s: customers.QuotaAlerts(s.calls, s.output),
}


def split_into_three_batches(records: list, in_offset_order: bool) -> list[list]:
    """Split records into three uneven batches, in offset order or interleaved ignoring time."""
    if in_offset_order:
        return [
            records[: len(records) // 5],
            records[len(records) // 5 : -50],
            records[-50:],
        ]
    return [records[0::4], records[1::4] + records[3::4], records[2::4]]


@pytest.mark.parametrize("name", JOBS)
def test_output_matches_sql_across_restarts_and_replay(
    setup, tables, awkward_dir, name
):
    job = JOBS[name](setup)
    in_offset_order = name == "stream_daily_charge_late_cutoff"
    for batch_index in range(3):
        for topic in TOPICS:
            setup.send(
                topic,
                split_into_three_batches(tables[topic], in_offset_order)[batch_index],
            )
        result_df = (
            setup.drain_twice(job) if batch_index == 1 else drain(job, setup.run)
        )
    if name == "remaining_calls_to_table":
        result_df = result_df.drop(*POSITION_COLUMNS)
    assert_matches_sql(result_df, load_expected_sql(name), awkward_dir)


def test_csv_output_has_header_and_quoted_nulls(setup):
    setup.send("calls_topic", make_messages("header", "42;sw01", "1200"))
    drain(core.RemainingCallsToCsv(setup.calls, setup.output), setup.run)
    (part_file,) = Path(setup.output).glob("*.csv")
    assert (
        part_file.read_text()
        == 'Total_day_calls,Remaining_Calls\n"",""\n42,958\n1200,-200\n'
    )


def test_streaming_decode_matches_batch_decode(setup, tables, awkward_dir):
    setup.send("charge_topic", tables["charge_topic"])
    write_files(
        decode_records(setup.charges.stream()), setup.output, setup.run
    ).awaitTermination()
    decoded_df = setup.data.spark.read.parquet(setup.output)
    assert_matches_sql(
        decoded_df, load_expected_sql("decode_charge_records"), awkward_dir
    )


def test_streaming_aggregate_is_sorted_in_complete_mode(setup):
    setup.send("charge_topic", make_messages("30", "99", "1", "junk"))
    snapshots = []
    writer = measures.charge_bands(setup.charges.stream()).writeStream.outputMode(
        "complete"
    )
    writer.foreachBatch(
        lambda batch_df, _: snapshots.append(batch_df.collect())
    ).trigger(availableNow=True).start(
        checkpointLocation=setup.run.checkpoint
    ).awaitTermination()
    assert snapshots == [[("Above avg", 1), ("Under avg", 2), ("in avg", 1)]]


def test_running_mean_is_weighted_by_valid_charge_count(setup):
    job = history.BatchAndRunningAverage(setup.charges, setup.output)
    setup.send("charge_topic", make_messages("10", "20", "junk"))
    setup.drain_twice(job)
    setup.send("charge_topic", [make_message("60", 3, ts="2024-01-22")])
    assert_rows_equal(
        setup.drain_twice(job).drop("week_start"), [(3, 15.0, 15.0), (1, 60.0, 30.0)]
    )


def test_churn_history_totals_are_idempotent_on_replay(setup):
    job = history.ChurnTotalsHistory(setup.churn, setup.output)
    setup.send("churn_topic", make_messages("True", "junk"))
    setup.drain_twice(job)
    setup.send("churn_topic", [make_message("False", 2, ts="2024-01-22")])
    assert_rows_equal(drain(job, setup.run).drop("week_start"), [(2, 1, 0), (3, 1, 1)])


def test_replayed_batch_uses_its_original_baseline(setup):
    job = history.LiveBaselineCounts(
        setup.charges, setup.database(baseline=True), setup.output
    )
    setup.send("charge_topic", make_messages("90", "110"))
    setup.drain_twice(job)
    setup.send("charge_topic", [make_message("10", 2, ts="2024-01-22")])
    assert_rows_equal(
        setup.drain_twice(job).drop("week_start"), [(31.25, 2, 0, 0), (100.0, 0, 1, 0)]
    )
    assert_rows_equal(job.baseline.read(), [(70.0,)])


def test_starting_offsets_are_resolved_only_once(setup):
    job = cutover.RemainingCallsFrom(setup.calls, setup.output, at("2024-03-01"))
    backlog = [make_message("1", 0), make_message("2", 0, partition=1)]
    setup.send(
        "calls_topic",
        [*backlog, make_message("3", 1, ts="2024-03-01"), make_message("4", 2)],
    )
    drain(job, setup.run)
    setup.send(
        "calls_topic",
        [make_message("5", 1, partition=1), make_message("6", 0, partition=2)],
    )
    assert_rows_equal(
        setup.drain_twice(job).select("total_day_calls"), [(3,), (4,), (5,), (6,)]
    )


def test_backfill_and_stream_count_each_charge_once(setup):
    job = cutover.BackfilledDailyCharges(setup.charges, setup.output, at("2024-03-01"))
    setup.send(
        "charge_topic",
        [
            make_message("10", 0),
            make_message("7", 1, ts="2024-03-01"),
            make_message("20", 2),
        ],
    )
    setup.drain_twice(job)
    setup.send("charge_topic", [make_message("60", 3)])
    assert_rows_equal(
        setup.drain_twice(job).drop("usage_day"), [(1, 2, 30.0), (0, 1, 7.0)]
    )


def test_late_charges_are_written_to_side_output_once(setup):
    job = windows.DailyChargesWithCutoff(setup.charges, setup.output)
    setup.send("charge_topic", [make_message("junk", 0, ts="2024-01-16")])
    drain(job, setup.run)
    at_cutoff = make_message("10", 1, ts="2024-01-15")
    too_late = make_message("20", 2, ts=at_cutoff.msg_ts - timedelta(microseconds=1))
    setup.send(
        "charge_topic",
        [at_cutoff, too_late, make_message("30", 0, ts="2024-01-01", partition=1)],
    )
    setup.drain_twice(job)
    assert_rows_equal(
        job.late.read().select("msg_offset", "total_day_charge"), [(2, 20.0)]
    )


def test_late_report_merges_two_sessions(setup):
    job = customers.ActivitySessions(setup.calls, setup.output)
    setup.send(
        "calls_topic",
        [make_message("1", 0, ts="2024-01-01"), make_message("2", 1, ts="2024-01-15")],
    )
    assert drain(job, setup.run).count() == 2
    setup.send("calls_topic", [make_message("4", 2, ts="2024-01-08")])
    assert_rows_equal(
        drain(job, setup.run), [("C1", at("2024-01-01"), at("2024-01-15"), 3, 7)]
    )


def test_late_report_updates_or_retracts_alert(setup):
    job = customers.QuotaAlerts(setup.calls, setup.output)
    steps = [
        (
            [("600", "01-10"), ("400", "01-20"), ("-300", "01-25")],
            [(at("2024-01-20"), 1000, 2)],
        ),
        ([("450", "01-05")], [(at("2024-01-10"), 1050, 2)]),
        ([("-500", "01-01")], []),
    ]
    for step, (reports, expected_alerts) in enumerate(steps):
        batch = [
            make_message(v, 10 * step + i, ts=f"2024-{day}")
            for i, (v, day) in enumerate(reports)
        ]
        setup.send("calls_topic", batch)
        assert_rows_equal(
            drain(job, setup.run).drop("customer", "usage_month"), expected_alerts
        )


def test_every_message_is_either_clean_or_quarantined(setup):
    setup.send("calls_topic", make_messages("7", b"\xff7;note"))
    setup.send("churn_topic", make_messages("True", "True;1"))
    job = messages.Quarantine(setup.calls, setup.charges, setup.churn, setup.output)
    setup.drain_twice(job)
    assert_rows_equal(
        job.clean.read().select("source_table", "msg_value"),
        [("calls_topic", b"7"), ("churn_topic", b"True")],
    )
    assert_rows_equal(
        job.quarantined.read().select("msg_value", "reason"),
        [(b"\xff7;note", "bad_encoding"), (b"True;1", "malformed")],
    )


def test_drops_only_duplicates_despite_late_data_and_clock_rollback(setup):
    job = messages.DeduplicatedRemainingCalls(setup.calls, setup.output)
    setup.send(
        "calls_topic",
        [make_message("1", 0, ts="2024-01-01"), make_message("2", 1, ts="2025-01-10")],
    )
    drain(job, setup.run)
    setup.send(
        "calls_topic",
        [make_message("1", 2, ts="2024-01-01"), make_message("3", 3, ts="2020-01-02")],
    )
    setup.plan_next_batch_at_time_of_first(job)
    assert_rows_equal(
        drain(job, setup.run).select("total_day_calls"), [(1,), (2,), (3,)]
    )


@pytest.mark.parametrize(
    "name", ["charge_counts_vs_stored_average", "route_charges_by_band"]
)
def test_large_baseline_table_is_used_and_its_row_count_logged(
    spark, tmp_path, caplog, name
):
    tables = {
        "charge_topic": make_messages("100", "700"),
        "stored_average": [(n,) for n in range(1001)],
    }
    data_dir = datasets.write_dataset(tmp_path, **tables)
    assert_matches_sql(
        QUERIES[name](spark, data_dir), load_expected_sql(name), data_dir
    )
    assert "holds 1001 rows" in caplog.text


def test_late_cutoff_rejects_out_of_order_offsets(setup):
    job = windows.DailyChargesWithCutoff(setup.charges, setup.output)
    setup.send(
        "charge_topic", [make_message("1", 5), make_message("1", 0, partition=1)]
    )
    drain(job, setup.run)
    setup.send(
        "charge_topic", [make_message("1", 4), make_message("1", 1, partition=1)]
    )
    with pytest.raises(
        StreamingQueryException, match="partition 0 delivered offset 4 after 5"
    ):
        drain(job, setup.run)


@pytest.mark.parametrize(
    "name",
    ["stream_quota_alerts", "stream_activity_spells", "stream_calls_charge_pairs"],
)
def test_small_batch_avoids_full_history_scan(setup, monkeypatch, tmp_path, name):
    def make_reports(customer_ids: range, minute: int) -> list:
        ts = at("2024-01-15") + timedelta(minutes=minute)
        return [
            make_message("600", 10**6 * minute + n, f"C{n}", ts) for n in customer_ids
        ]

    rows_read = []
    original_read_matching = ParquetTable.read_matching

    def counting_read_matching(table, rows, before=None):
        matched_df = original_read_matching(table, rows, before)
        rows_read[-1] += matched_df.count()
        return matched_df

    def init_with_small_buckets(table, *args, **kwargs):
        original_init(
            table, *args, **kwargs | {"bucket_bytes": 3000, "compact_every": 3}
        )

    original_init = ParquetTable.__init__
    monkeypatch.setattr(ParquetTable, "__init__", init_with_small_buckets)
    monkeypatch.setattr(ParquetTable, "read_matching", counting_read_matching)
    history_size = 12_000
    job = JOBS[name](setup)
    all_records = []
    # Each small batch has an in-order report for one customer and a late report for another.
    small_batches = (
        make_reports(range(n, n + 1), 10 + n) + make_reports(range(50 + n, 51 + n), n)
        for n in range(6)
    )
    for batch in (make_reports(range(history_size), 9), *small_batches):
        rows_read.append(0)
        all_records += batch
        setup.send("calls_topic", batch)
        setup.send("charge_topic", batch)
        result_df = drain(job, setup.run)
    assert max(rows_read[2:]) < history_size / 5
    data_dir = datasets.write_dataset(
        tmp_path / "all", calls_topic=all_records, charge_topic=all_records
    )
    assert_matches_sql(result_df, load_expected_sql(name), data_dir)


def test_in_order_reports_skip_history_lookup(setup, monkeypatch):
    job = customers.QuotaAlerts(setup.calls, setup.output)
    original_read = ParquetTable.read_matching
    tables_read = []
    monkeypatch.setattr(
        ParquetTable,
        "read_matching",
        lambda t, *a, **k: tables_read.append(t) or original_read(t, *a, **k),
    )
    for offset, calls in enumerate(["600", "-200", "500", "100", "7"]):
        setup.send("calls_topic", [make_message(calls, offset)])
        result_df = drain(job, setup.run)
    assert_rows_equal(result_df.select("used_calls", "report_no"), [(1000, 4)])
    assert job.reports not in tables_read


def test_join_emits_late_matches_exactly_once(setup):
    job = messages.CallsChargePairs(setup.calls, setup.charges, setup.output)
    setup.send(
        "calls_topic", [make_message("2", 0, ts="2020-01-01"), make_message("0", 1)]
    )
    setup.send("charge_topic", [make_message("9", 0)])
    drain(job, setup.run)
    setup.send(
        "charge_topic", [make_message("5", 1, ts="2020-01-01"), make_message("9", 2)]
    )
    pairs_df = drain(job, setup.run).select(
        "calls_offset", "charge_offset", "charge_per_call"
    )
    assert_rows_equal(pairs_df, [(0, 1, 2.5), (1, 0, None), (1, 2, None)])


def test_starting_job_preserves_session_config(spark, setup):
    original_conf = spark.conf.getAll
    setup.send("churn_topic", make_messages("True"))
    drain(customers.CustomerStatus(setup.churn, setup.output), setup.run)
    drain(
        core.ChurnTotals(setup.churn, ParquetStore(spark, setup.output)),
        setup.run.part("totals"),
    )
    assert spark.conf.getAll == original_conf
