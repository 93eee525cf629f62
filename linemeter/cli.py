"""Telecom usage analytics on Spark: run a streaming job, a report, or CSV folder maintenance."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from linemeter.defaults import CALL_QUOTA, CUTOVER
from linemeter.plans import audit, erasure, statements
from linemeter.plans.compaction import compact_by_day, summarize_folder
from linemeter.plans.plotting import read_plot_series
from linemeter.queries.catalog import QUERIES
from linemeter.sources.topics import ArchivedTopic, KafkaTopic, Topic
from linemeter.storage.csv import read_remaining_calls
from linemeter.storage.jdbc import Database
from linemeter.storage.parquet import ParquetStore
from linemeter.storage.table import TableStore
from linemeter.storage.upkeep import TableMaintenance, require_maintenance_complete
from linemeter.streaming import (
    core,
    customers,
    cutover,
    departures,
    history,
    messages,
    retention,
    scoring,
    silence,
    state_audit,
    suite,
    supervisor,
    uncharged,
    windows,
)
from linemeter.streaming.progress import ProgressLog
from linemeter.streaming.runner import Run

# Each job's CLI options are generated from its dataclass fields.
JOBS = {
    "remaining-calls-csv": core.RemainingCallsToCsv,
    "remaining-calls-table": core.RemainingCallsToTable,
    "churn-totals": core.ChurnTotals,
    "average-charge": core.AverageCharge,
    "charge-bands": core.ChargeBands,
    "charge-counts": core.ChargeCounts,
    "remaining-calls-from": cutover.RemainingCallsFrom,
    "backfilled-daily-charges": cutover.BackfilledDailyCharges,
    "churn-totals-history": history.ChurnTotalsHistory,
    "batch-and-running-average": history.BatchAndRunningAverage,
    "live-baseline-counts": history.LiveBaselineCounts,
    "hourly-charge-bands": windows.HourlyChargeBands,
    "sliding-churn-rate": windows.SlidingChurnRate,
    "daily-charges-with-cutoff": windows.DailyChargesWithCutoff,
    "route-by-band": messages.RouteByBand,
    "quarantine": messages.Quarantine,
    "remaining-calls-once": messages.DeduplicatedRemainingCalls,
    "subscriber-quota": messages.SubscriberQuota,
    "calls-charge-pairs": messages.CallsChargePairs,
    "customer-status": customers.CustomerStatus,
    "calls-ledger": customers.CallsLedger,
    "activity-spells": customers.ActivitySessions,
    "quota-alerts": customers.QuotaAlerts,
    "churn-scoring": scoring.ChurnScoring,
    "uncharged-reports": uncharged.UnchargedReportAlerts,
    "silence-alerts": silence.InactivityAlerts,
    "confirmed-departures": departures.ConfirmedDepartures,
    "weekly-retention": retention.WeeklyRetention,
}
JOB_GROUPS = {
    "core-jobs": suite.CoreJobs,
    "supervise": supervisor.SupervisedCoreJobs,
    "average-then-counts": suite.AverageThenCounts,
}

_KAFKA_PREFIX = "kafka://"


def open_topic(spark: SparkSession, address: str, args: argparse.Namespace) -> Topic:
    """Open a topic from a ``kafka://host:port[,host:port]/topic`` URL or a Parquet archive path."""
    if not address.startswith(_KAFKA_PREFIX):
        return ArchivedTopic(spark, address, args.max_batch_bytes)
    servers, _, name = address.removeprefix(_KAFKA_PREFIX).rpartition("/")
    return KafkaTopic(
        spark, servers, name, options=_read_properties(args.kafka_properties)
    )


def open_store(
    spark: SparkSession, address: str, args: argparse.Namespace
) -> TableStore:
    """Open a table store from a JDBC URL or the path of a folder of Parquet tables."""
    if address.startswith("jdbc:"):
        return Database(spark, address, _read_properties(args.jdbc_properties))
    return ParquetStore(spark, address)


def _read_properties(path: str | None) -> dict[str, str]:
    """Parse ``name=value`` lines. Using a file keeps passwords out of the process list."""
    lines = Path(path).read_text(encoding="utf-8").splitlines() if path else []
    pairs = (
        line.partition("=")
        for line in lines
        if line.strip() and not line.startswith("#")
    )
    return {name.strip(): value.strip() for name, _, value in pairs}


class _OptionSpec(NamedTuple):
    """How a job field of a given type is parsed from the command line."""

    metavar: str
    parse: Callable[[str], Any] = str
    open: Callable[[SparkSession, str, argparse.Namespace], Any] | None = None


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


_OPTION_SPECS = {
    Topic: _OptionSpec("KAFKA_URL_OR_PATH", open=open_topic),
    TableStore: _OptionSpec("JDBC_URL_OR_PATH", open=open_store),
    DataFrame: _OptionSpec(
        "PARQUET_PATH", open=lambda spark, path, _: spark.read.parquet(path)
    ),
    str: _OptionSpec("TEXT"),
    int: _OptionSpec("INTEGER", int),
    float: _OptionSpec("NUMBER", float),
    datetime: _OptionSpec("TIME_WITH_ZONE", datetime.fromisoformat),
    timedelta: _OptionSpec("HOURS", _parse_hours),
    timedelta | None: _OptionSpec("HOURS", _parse_hours),
    tuple[str, ...]: _OptionSpec("A,B", lambda names: tuple(names.split(","))),
}


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _add_job_command(subparsers, name: str, job_class: type) -> None:
    parser = subparsers.add_parser(
        name, help=_get_doc_summary(job_class), description=inspect.getdoc(job_class)
    )
    for field in dataclasses.fields(job_class):
        spec = _OPTION_SPECS[field.type]
        required = field.default is dataclasses.MISSING
        parser.add_argument(
            f"--{field.name.replace('_', '-')}",
            metavar=spec.metavar,
            type=spec.parse,
            required=required,
            default=None if required else field.default,
            help=None if required else "default: %(default)s",
        )
    parser.add_argument(
        "--checkpoint", required=True, help="a folder for this job alone"
    )
    parser.add_argument(
        "--name", default=name.replace("-", "_"), help="the query's name"
    )
    parser.add_argument(
        "--every", help="keep running, with batches this far apart: '10 seconds'"
    )
    parser.add_argument("--on-error", choices=("stop", "continue"), default="stop")
    parser.add_argument(
        "--upkeep-every", type=int, metavar="BATCHES", help="tidy Parquet tables"
    )
    parser.add_argument(
        "--upkeep-file-bytes", type=int, default=TableMaintenance.file_bytes
    )
    parser.add_argument(
        "--upkeep-grace",
        type=_parse_hours,
        metavar="HOURS",
        default=TableMaintenance.grace,
    )
    if job_class is uncharged.UnchargedReportAlerts:
        parser.add_argument(
            "--finish", action="store_true", help="the topics have ended for good"
        )
    _add_connection_options(parser)
    parser.set_defaults(action=_run_job, job_class=job_class, finish=False)


def _add_connection_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--max-batch-bytes", type=int, help="take an archive in bounded batches"
    )
    parser.add_argument(
        "--jdbc-properties", metavar="FILE", help="user, password and so on"
    )
    parser.add_argument(
        "--kafka-properties", metavar="FILE", help="options of the Kafka source"
    )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job_kwargs = {}
    for field in dataclasses.fields(args.job_class):
        value = getattr(args, field.name)
        opener = _OPTION_SPECS[field.type].open
        job_kwargs[field.name] = opener(spark, value, args) if opener else value
    job = args.job_class(**job_kwargs)
    run = Run(args.name, args.checkpoint, args.every, args.on_error)
    reports_by_table = {}
    if args.upkeep_every:
        settings = args.upkeep_every, args.upkeep_file_bytes, args.upkeep_grace
        maintenance = TableMaintenance(
            *settings,
            report=lambda report: reports_by_table.update({report.table: report}),
        )
        run = dataclasses.replace(run, upkeep=maintenance)
    if args.command in JOB_GROUPS:
        job.run(run)
    else:
        job.start(run).awaitTermination()
    if args.finish:
        job.finish()
    require_maintenance_complete(reports_by_table.values())


def _add_report_command(
    subparsers,
    name: str,
    text: str,
    compute: Callable[[SparkSession, argparse.Namespace], DataFrame],
) -> argparse.ArgumentParser:
    def run_report(spark: SparkSession, args: argparse.Namespace) -> None:
        result = compute(spark, args)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(truncate=False)

    parser = subparsers.add_parser(name, help=text, description=text)
    parser.add_argument(
        "--output", help="a new folder for the whole result; else the top is shown"
    )
    parser.set_defaults(action=run_report)
    return parser


def _audit_remaining_calls(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reconcile a remaining-calls table against its topic, and optionally repair it."""
    store = open_store(spark, args.store, args)
    calls = open_topic(spark, args.calls, args).read()
    table = store.table(args.table_name, core.POSITIONED_REMAINING_SCHEMA)
    findings = store.table(f"{args.table_name}_findings", audit.FINDING_SCHEMA)
    return audit.audit_table(calls, table, findings, args.quota, args.repair)


def _close_months(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Close the open billing months and produce their final charge statements."""
    charges = open_topic(spark, args.charges, args).read()
    ledger = statements.StatementLedger(spark, args.folder)
    return ledger.close(charges, args.last_month, args.grace, args.reread)


def _erase_personal_data(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Erase the personal data of customers who churned before a cutoff from the stored tables."""
    customer_data = erasure.CustomerData(spark, args.folder)
    return customer_data.summary(customer_data.erase(args.cutoff))


def _add_maintenance_commands(subparsers) -> None:
    audit_parser = _add_report_command(
        subparsers,
        "audit",
        _get_doc_summary(_audit_remaining_calls),
        _audit_remaining_calls,
    )
    audit_parser.add_argument("--calls", required=True, metavar="KAFKA_URL_OR_PATH")
    audit_parser.add_argument("--store", required=True, metavar="JDBC_URL_OR_PATH")
    audit_parser.add_argument(
        "--table-name", default=core.RemainingCallsToTable.table_name
    )
    audit_parser.add_argument("--quota", type=int, default=CALL_QUOTA)
    audit_parser.add_argument(
        "--repair", action="store_true", help="else it is only reported"
    )
    close_parser = _add_report_command(
        subparsers, "close-months", _get_doc_summary(_close_months), _close_months
    )
    close_parser.add_argument("--charges", required=True, metavar="KAFKA_URL_OR_PATH")
    close_parser.add_argument(
        "--folder", required=True, help="the statements and their postings"
    )
    close_parser.add_argument(
        "--last-month", required=True, type=date.fromisoformat, metavar="DATE"
    )
    close_parser.add_argument(
        "--grace", type=_parse_hours, metavar="HOURS", default=statements.GRACE_PERIOD
    )
    close_parser.add_argument(
        "--reread", action="store_true", help="after old offsets were restored"
    )
    for parser in (audit_parser, close_parser):
        _add_connection_options(parser)
    erase_parser = _add_report_command(
        subparsers,
        "erase",
        _get_doc_summary(_erase_personal_data),
        _erase_personal_data,
    )
    erase_parser.add_argument(
        "--folder", required=True, help="the folder of the stored tables"
    )
    erase_parser.add_argument("--cutoff", type=datetime.fromisoformat, default=CUTOVER)


def _audit_totals(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reconcile the totals in a snapshot job's checkpoint against its topic."""
    job = JOBS[args.job](
        open_topic(spark, args.topic, args), open_store(spark, args.store, args)
    )
    overrides = {
        name: getattr(args, name)
        for name in ("mean", "tolerance", "baseline_table_name")
    }
    job = dataclasses.replace(
        job, **{name: v for name, v in overrides.items() if v is not None}
    )
    return state_audit.audit_totals(job, args.checkpoint, args.batch)


def _audit_statuses(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the customers whose state in the status job's checkpoint differs from the topic."""
    churn = open_topic(spark, args.topic, args).read()
    return state_audit.audit_statuses(churn, args.checkpoint).where(
        "finding != 'right'"
    )


def _progress(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the batches completed by supervised jobs, latest first."""
    return (
        ProgressLog(spark, args.log_folder)
        .batches()
        .orderBy("batch_id", ascending=False)
    )


def _add_inspection_commands(subparsers) -> None:
    totals_parser = _add_report_command(
        subparsers, "audit-totals", _get_doc_summary(_audit_totals), _audit_totals
    )
    snapshot_jobs = [
        name for name, job in JOBS.items() if issubclass(job, core.SnapshotJob)
    ]
    totals_parser.add_argument("job", choices=snapshot_jobs)
    totals_parser.add_argument("--store", required=True, metavar="JDBC_URL_OR_PATH")
    totals_parser.add_argument("--batch", type=int, help="default: the last")
    for name, arg_type in {
        "mean": float,
        "tolerance": float,
        "baseline-table-name": str,
    }.items():
        totals_parser.add_argument(
            f"--{name}", type=arg_type, help="if the job was given one"
        )
    statuses_parser = _add_report_command(
        subparsers, "audit-statuses", _get_doc_summary(_audit_statuses), _audit_statuses
    )
    for parser in (totals_parser, statuses_parser):
        parser.add_argument("--topic", required=True, metavar="KAFKA_URL_OR_PATH")
        parser.add_argument(
            "--checkpoint", required=True, help="the job's checkpoint folder"
        )
        _add_connection_options(parser)
    progress_parser = _add_report_command(
        subparsers, "progress", _get_doc_summary(_progress), _progress
    )
    progress_parser.add_argument("--log-folder", required=True)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="linemeter", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job_class in (JOBS | JOB_GROUPS).items():
        _add_job_command(subparsers, name, job_class)

    query_parser = _add_report_command(
        subparsers,
        "query",
        "Run a report or model, or a job from start to end, on a data folder.",
        lambda spark, args: QUERIES[args.query](spark, args.data),
    )
    query_parser.add_argument(
        "query", choices=QUERIES, metavar="NAME", help="see the list below"
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder with the Parquet tables"
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {_get_doc_summary(q)}" for name, q in QUERIES.items()
    )

    series_parser = _add_report_command(
        subparsers,
        "series",
        "Number the rows of a remaining-calls CSV folder, for a scatter plot.",
        lambda spark, args: read_plot_series(spark, args.folder),
    )
    summary_parser = _add_report_command(
        subparsers,
        "summary",
        "Summarise the committed files of a remaining-calls CSV folder.",
        lambda spark, args: summarize_folder(read_remaining_calls(spark, args.folder)),
    )
    compact_parser = _add_report_command(
        subparsers,
        "compact",
        "Rewrite a remaining-calls CSV folder as a Parquet table laid out by day.",
        lambda spark, args: compact_by_day(spark, args.folder, args.table),
    )
    compact_parser.add_argument(
        "--table", required=True, help="the folder of the Parquet table"
    )
    for csv_parser in (series_parser, summary_parser, compact_parser):
        csv_parser.add_argument("--folder", required=True, help="the CSV folder")
    _add_maintenance_commands(subparsers)
    _add_inspection_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Spark configuration comes from ``spark-submit`` or its defaults file."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("linemeter").setLevel(logging.INFO)
    args.action(
        SparkSession.builder.appName(f"linemeter {args.command}").getOrCreate(), args
    )
