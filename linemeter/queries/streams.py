"""Query entry points for the streaming jobs other than the six core jobs."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from linemeter.queries.one_off import OneOffRun
from linemeter.storage.upkeep import TableMaintenance
from linemeter.streaming.customers import (
    ActivitySessions,
    CallsLedger,
    CustomerStatus,
    QuotaAlerts,
)
from linemeter.streaming.cutover import BackfilledDailyCharges, RemainingCallsFrom
from linemeter.streaming.departures import ConfirmedDepartures
from linemeter.streaming.history import (
    BatchAndRunningAverage,
    ChurnTotalsHistory,
    LiveBaselineCounts,
)
from linemeter.streaming.messages import (
    CallsChargePairs,
    Quarantine,
    DeduplicatedRemainingCalls,
    RouteByBand,
    SubscriberQuota,
)
from linemeter.streaming.retention import WeeklyRetention
from linemeter.streaming.silence import InactivityAlerts
from linemeter.streaming.uncharged import UnchargedReportAlerts
from linemeter.streaming.windows import (
    DailyChargesWithCutoff,
    HourlyChargeBands,
    SlidingChurnRate,
)


def backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily charges in one batch up to the cutover, then stream from that point."""
    runner = OneOffRun(spark, data_dir, "backfill_then_stream")
    return runner.drain(BackfilledDailyCharges(runner.data.charges, runner.output))


def skip_backlog_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute remaining calls starting at the cutover, skipping the backlog."""
    runner = OneOffRun(spark, data_dir, "skip_backlog_start")
    return runner.drain(RemainingCallsFrom(runner.data.calls, runner.output))


def batch_and_running_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean charge of each weekly batch alongside the cumulative mean.

    The per-batch mean reveals drift that the cumulative mean hides.
    """
    runner = OneOffRun(spark, data_dir, "batch_and_running_average")
    replay = runner.weekly(runner.data.charges)
    return runner.drain_in_instalments(
        BatchAndRunningAverage(replay.topic, runner.output), replay
    )


def churn_totals_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the cumulative churn totals after each weekly batch."""
    runner = OneOffRun(spark, data_dir, "churn_totals_history")
    replay = runner.weekly(runner.data.churn)
    return runner.drain_in_instalments(
        ChurnTotalsHistory(replay.topic, runner.output), replay
    )


def charge_counts_live_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each weekly batch of charges with the baseline mean stored when it arrived."""
    runner = OneOffRun(spark, data_dir, "charge_counts_live_baseline")
    replay = runner.weekly(runner.data.charges)
    job = LiveBaselineCounts(replay.topic, runner.store, runner.output)
    runner.load_baseline(job.baseline_table_name)
    return runner.drain_in_instalments(job, replay)


def route_charges_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route charges to three outputs: above, below and within the band around the stored mean."""
    runner = OneOffRun(spark, data_dir, "route_charges_by_band")
    return runner.drain(
        RouteByBand(runner.data.charges, runner.data.stored_average, runner.output)
    )


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages with a rejection reason and pass valid ones through.

    The other jobs would silently parse invalid messages as nulls.
    """
    runner = OneOffRun(spark, data_dir, "quarantine_bad_messages")
    return runner.drain(Quarantine(*runner.data.topics, runner.output))


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute remaining calls after deduplicating resent messages.

    A report that was sent twice is counted once.
    """
    runner = OneOffRun(spark, data_dir, "stream_drop_resends")
    return runner.drain(DeduplicatedRemainingCalls(runner.data.calls, runner.output))


def stream_hourly_charge_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly mean charge and band counts, updating them when late data arrives."""
    runner = OneOffRun(spark, data_dir, "stream_hourly_charge_bands")
    return runner.drain(HourlyChargeBands(runner.data.charges, runner.output))


def stream_sliding_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate churn flags over seven-day windows that slide by one day."""
    runner = OneOffRun(spark, data_dir, "stream_sliding_churn_rate")
    return runner.drain(SlidingChurnRate(runner.data.churn, runner.output))


def stream_daily_charge_late_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean charges, routing messages over 24 hours late to a separate output."""
    runner = OneOffRun(spark, data_dir, "stream_daily_charge_late_cutoff")
    return runner.drain(DailyChargesWithCutoff(runner.data.charges, runner.output))


def stream_subscriber_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute remaining calls for each message using the customer's own quota."""
    runner = OneOffRun(spark, data_dir, "stream_subscriber_quota")
    return runner.drain(
        SubscriberQuota(runner.data.calls, runner.data.subscribers, runner.output)
    )


def stream_quota_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per customer and month, on the report that exhausts the quota."""
    runner = OneOffRun(spark, data_dir, "stream_quota_alerts")
    return runner.drain(QuotaAlerts(runner.data.calls, runner.output))


def stream_customer_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each customer's current churn status into a table.

    The table supports counting customers, whereas the churn totals count messages.
    """
    runner = OneOffRun(spark, data_dir, "stream_customer_status_upsert")
    return runner.drain(CustomerStatus(runner.data.churn, runner.output))


def stream_calls_charge_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the calls and charge streams to get each report's calls, charge and price per call."""
    runner = OneOffRun(spark, data_dir, "stream_calls_charge_pairs")
    return runner.drain(
        CallsChargePairs(runner.data.calls, runner.data.charges, runner.output)
    )


def stream_activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's activity, splitting on gaps of more than seven days."""
    runner = OneOffRun(spark, data_dir, "stream_activity_spells")
    return runner.drain(ActivitySessions(runner.data.calls, runner.output))


def stream_table_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's calls from two tables that are compacted and vacuumed as they grow.

    Maintenance runs after every fourth weekly batch and after the last, with no grace period.
    """
    runner = OneOffRun(spark, data_dir, "stream_table_upkeep")
    upkeep = TableMaintenance(every=4, grace=timedelta(0))
    replay = runner.weekly(runner.data.calls)
    job, runner.run = CallsLedger(replay.topic, runner.output), replace(
        runner.run, upkeep=upkeep
    )
    runner.drain_in_instalments(job, replay)
    upkeep.tidy(job.tables)
    return job.result()


def stream_uncharged_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each usage report still uncharged after a day, and record any late charge."""
    runner = OneOffRun(spark, data_dir, "stream_uncharged_reports")
    job = UnchargedReportAlerts(runner.data.calls, runner.data.charges, runner.output)
    runner.drain(job)
    job.finish()
    return job.result()


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert whenever a customer reports no usage for two weeks, and record when usage resumes.

    The alert fires while the customer is inactive, when there is still time to win them back.
    """
    runner = OneOffRun(spark, data_dir, "stream_silence_alerts")
    return runner.drain(InactivityAlerts(runner.data.calls, runner.output))


def stream_confirmed_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each churn flag as confirmed by a week without calls or contradicted by usage."""
    runner = OneOffRun(spark, data_dir, "stream_confirmed_departures")
    return runner.drain(
        ConfirmedDepartures(runner.data.churn, runner.data.calls, runner.output)
    )


def approx_customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the retained, lapsed and new customers for each pair of weeks.

    This measures usage-based churn from a small sketch stored for each week.
    """
    runner = OneOffRun(spark, data_dir, "approx_customer_retention")
    return runner.drain(
        WeeklyRetention(runner.data.calls, runner.data.partner_calls, runner.output)
    )
