"""Tests for the command-line interface."""

import pytest

from linemeter import cli
from linemeter.plans.compaction import daily_table
from linemeter.queries.expected import load_expected_sql
from linemeter.sources.dataset import AVERAGE_SCHEMA
from linemeter.sources.topics import ArchivedTopic
from linemeter.storage import files, parquet
from linemeter.storage.parquet import ParquetTable
from linemeter.storage.stores import embedded_database
from linemeter.storage.upkeep import MaintenanceIncompleteError
from linemeter.streaming.core import POSITIONED_REMAINING_SCHEMA
from linemeter.streaming.uncharged import UnchargedReportAlerts
from tests.datasets import write_topic_file, make_messages
from tests.support import assert_matches_sql, assert_rows_equal

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def topic(tmp_path) -> str:
    write_topic_file(tmp_path / "topic", make_messages("10", "junk", "30"))
    return str(tmp_path / "topic")


REPORTS = ["query", "series", "compact", "audit", "close-months", "erase"]
REPORTS += ["audit-totals", "audit-statuses", "progress"]


@pytest.mark.parametrize("command", [*cli.JOBS, *cli.JOB_GROUPS, *REPORTS])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert (
        exc_info.value.code == 0 and f"linemeter {command}" in capsys.readouterr().out
    )


def test_series_compact_and_summary_read_csv_job_output(spark, topic, tmp_path, capsys):
    folder_option = f"--folder={tmp_path}/csv"
    options = [
        f"--calls={topic}",
        "--quota=100",
        "--extras=msg_partition,msg_offset,usage_day",
    ]
    cli.main(
        [
            "remaining-calls-csv",
            folder_option,
            f"--checkpoint={tmp_path}/checkpoint",
            *options,
        ]
    )
    cli.main(["series", folder_option, f"--output={tmp_path}/series"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/series"), [(1, 90), (2, None), (3, 70)]
    )
    cli.main(["compact", folder_option, f"--table={tmp_path}/table"])
    assert daily_table(spark, f"{tmp_path}/table").read().count() == 3
    cli.main(["summary", folder_option])
    assert "remaining_sum" in capsys.readouterr().out


def test_chained_jobs_write_to_database(spark, topic, tmp_path):
    database = embedded_database(spark, str(tmp_path / "database"))
    properties = tmp_path / "jdbc.properties"
    properties.write_text(f"# connection\ndriver = {database.properties['driver']}\n")
    jdbc_options = [f"--store={database.url}", f"--jdbc-properties={properties}"]
    cli.main(
        [
            "average-then-counts",
            f"--charges={topic}",
            f"--checkpoint={tmp_path}/c",
            *jdbc_options,
        ]
    )
    assert_rows_equal(database.table("average", AVERAGE_SCHEMA).read(), [(20.0,)])
    assert_rows_equal(
        database.table("percentage_data", "above_count BIGINT").read(), [(1,)]
    )


def test_max_batch_bytes_splits_archive_into_batches(spark, topic, tmp_path):
    write_topic_file(tmp_path / "topic", make_messages("True", start=3))
    options = [
        f"--churn={topic}",
        f"--folder={tmp_path}/log",
        f"--checkpoint={tmp_path}/c",
    ]
    cli.main(["churn-totals-history", *options, "--max-batch-bytes=1"])
    history_table = ParquetTable(spark, str(tmp_path / "log"), "message_count BIGINT")
    assert history_table.last_batch() == 1 and history_table.read().count() == 2


def test_maintenance_compacts_job_table_and_audit_reports_mismatches(
    spark, topic, tmp_path
):
    write_topic_file(tmp_path / "topic", make_messages("40", start=3))
    options = [f"--calls={topic}", f"--store={tmp_path}/tables"]
    maintenance_options = [
        "--max-batch-bytes=1",
        "--upkeep-every=2",
        "--upkeep-grace=0",
    ]
    cli.main(
        [
            "remaining-calls-table",
            *options,
            f"--checkpoint={tmp_path}/c",
            *maintenance_options,
        ]
    )
    assert len(list((tmp_path / "tables" / "remaining_calls").glob("segment=*"))) == 1
    cli.main(
        ["audit", *options, "--quota=500", "--repair", f"--output={tmp_path}/found"]
    )
    findings_df = spark.read.parquet(f"{tmp_path}/found").select(
        "finding", "remaining_calls"
    )
    assert_rows_equal(findings_df, [("wrong", 490), ("wrong", 470), ("wrong", 460)])


def test_maintenance_error_lists_paths_left_by_another_process(
    store, topic, tmp_path, monkeypatch
):
    table = store.table("remaining_calls", POSITIONED_REMAINING_SCHEMA)
    options = [
        f"--calls={topic}",
        f"--store={store.folder}",
        f"--checkpoint={tmp_path}/c",
    ]

    def run_as_new_process(offset: int) -> None:
        monkeypatch.setattr(parquet, "_made_here", {})
        write_topic_file(tmp_path / "topic", make_messages("40", start=offset))
        cli.main(
            ["remaining-calls-table", *options, "--upkeep-every=1", "--upkeep-grace=0"]
        )

    run_as_new_process(3)
    with pytest.raises(MaintenanceIncompleteError) as first_error:
        run_as_new_process(4)
    assert all(files.exists(table.spark, path) for path in first_error.value.paths)
    for path in first_error.value.paths:
        files.remove(table.spark, path)
    assert table.read().count() == 5
    with pytest.raises(MaintenanceIncompleteError) as second_error:
        run_as_new_process(5)
    assert (
        set(second_error.value.paths).isdisjoint(first_error.value.paths)
        and table.read().count() == 6
    )


def test_audit_totals_validates_job_checkpoint(spark, topic, tmp_path):
    options = [
        f"--topic={topic}",
        f"--store={tmp_path}/s",
        f"--checkpoint={tmp_path}/c",
    ]
    options.append("--mean=9")
    cli.main(["charge-bands", *options])
    cli.main(["audit-totals", "charge-bands", *options, f"--output={tmp_path}/found"])
    findings_df = spark.read.parquet(f"{tmp_path}/found").select(
        "state_key", "in_topic", "finding"
    )
    assert_rows_equal(
        findings_df,
        [(band, 1.0, "right") for band in ("Above avg", "in avg", "Under avg")],
    )


def test_supervised_jobs_log_progress(spark, topic, store, tmp_path):
    store.table("stored_average", AVERAGE_SCHEMA).replace(
        spark.sql("SELECT 10D avg_value")
    )
    topic_options = [f"--{n}={topic}" for n in ("calls", "charges", "churn")]
    log_dir = f"{tmp_path}/log"
    output_options = [
        f"--store={store.folder}",
        f"--csv-folder={tmp_path}/csv",
        f"--log-folder={log_dir}",
    ]
    cli.main(
        [
            "supervise",
            *topic_options,
            *output_options,
            f"--checkpoint={tmp_path}/c",
            "--restarts=0",
        ]
    )
    cli.main(["progress", f"--log-folder={log_dir}", f"--output={tmp_path}/found"])
    progress_df = spark.read.parquet(f"{tmp_path}/found").select(
        "batch_id", "input_rows", "start_no"
    )
    assert_rows_equal(progress_df, [(0, 3, 1)] * 6)


def test_finish_flag_flushes_pending_reports(spark, topic, archive, tmp_path):
    job = UnchargedReportAlerts(
        ArchivedTopic(spark, topic), archive("charges"), f"{tmp_path}/output"
    )
    options = [
        f"--calls={topic}",
        f"--charges={job.charges.path}",
        f"--folder={job.folder}",
    ]
    cli.main(
        [
            "uncharged-reports",
            *options,
            f"--checkpoint={tmp_path}/c",
            "--wait=6",
            "--finish",
        ]
    )
    assert_rows_equal(job.result().drop("msg_ts"), [("C1", 30, None)])


def test_close_months_writes_statements(spark, topic, tmp_path):
    options = [
        f"--charges={topic}",
        f"--folder={tmp_path}/books",
        "--last-month=2024-01-01",
    ]
    cli.main(["close-months", *options, f"--output={tmp_path}/closed"])
    closed_df = spark.read.parquet(f"{tmp_path}/closed").drop("statement_month")
    assert_rows_equal(closed_df, [("C1", 1, 30.0, 0.0)])


def test_runs_query_by_name(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "query",
            "top_quota_overage",
            f"--data={awkward_dir}",
            f"--output={tmp_path}/out",
        ]
    )
    result_df = spark.read.parquet(f"{tmp_path}/out")
    assert_matches_sql(result_df, load_expected_sql("top_quota_overage"), awkward_dir)


def test_kafka_url_and_properties_set_stream_options(spark, tmp_path):
    properties = tmp_path / "kafka.properties"
    properties.write_text("startingOffsets=earliest\n")
    kafka_url = "kafka://a:9092,b:9092/chargedata"
    args = cli.build_parser().parse_args(
        [
            "average-charge",
            f"--topic={kafka_url}",
            "--store=s",
            "--checkpoint=c",
            f"--kafka-properties={properties}",
        ]
    )
    options = cli.open_topic(spark, args.topic, args).stream_options()
    assert options["kafka.bootstrap.servers"] == "a:9092,b:9092"
    assert (options["subscribe"], options["startingOffsets"]) == (
        "chargedata",
        "earliest",
    )
