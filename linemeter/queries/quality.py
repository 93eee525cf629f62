"""Data quality reports for the topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemeter.operators.records import union_by_name
from linemeter.plans import quality
from linemeter.queries.one_off import OneOffRun
from linemeter.sources.dataset import Dataset
from linemeter.sources.topics import MESSAGE_SCHEMA
from linemeter.storage.parquet import ParquetTable
from linemeter.streaming.core import SnapshotJob
from linemeter.streaming.customers import CustomerStatus
from linemeter.streaming.state_audit import audit_statuses, audit_totals
from linemeter.streaming.suite import CoreJobs, run_concurrently


def topic_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, keyless, malformed and duplicate messages per topic and day."""
    return quality.daily_health(*Dataset(spark, data_dir).messages())


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lateness of out-of-order messages in each partition.

    Use this to choose the watermark delay for event-time jobs.
    """
    return quality.lateness_by_partition(*Dataset(spark, data_dir).messages())


def lost_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges that are skipped when reads tolerate data loss.

    They show how much data is missing from the totals.
    """
    return quality.find_missing_offset_ranges(*Dataset(spark, data_dir).messages())


def strict_topic_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write out each charge partition up to its first missing offset and report where the gap is."""
    ctx = OneOffRun(spark, data_dir, "strict_topic_read")
    read_result = quality.read_until_first_gap(ctx.data.charges.read())
    ParquetTable(spark, ctx.output, MESSAGE_SCHEMA).replace(read_result.accepted)
    read_result.report_breaks()
    return read_result.partitions


def reconcile_calls_with_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the calls and charge topics per customer and day.

    This detects unbilled usage and charges without usage.
    """
    data = Dataset(spark, data_dir)
    return quality.find_mismatched_days(data.calls.read(), data.charges.read())


def audit_checkpoint_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four snapshot jobs and reconcile their checkpointed totals with the topics."""
    ctx = OneOffRun(spark, data_dir, "audit_checkpoint_totals")
    jobs = CoreJobs(*ctx.data.topics, ctx.store, ctx.output)
    ctx.load_baseline(jobs.baseline_table_name)
    snapshot_runs = {
        name: job_run
        for name, job_run in jobs.planned(ctx.run).items()
        if isinstance(job_run[0], SnapshotJob)
    }
    run_concurrently(spark, snapshot_runs.values())
    audits = (
        audit_totals(job, run.checkpoint).select(F.lit(name).alias("job_name"), "*")
        for name, (job, run) in snapshot_runs.items()
    )
    return union_by_name(*audits)


def audit_checkpoint_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the status job and reconcile each customer's checkpointed state with the topic."""
    ctx = OneOffRun(spark, data_dir, "audit_checkpoint_statuses")
    ctx.drain(CustomerStatus(ctx.data.churn, ctx.output))
    return audit_statuses(ctx.data.churn.read(), ctx.run.checkpoint)
