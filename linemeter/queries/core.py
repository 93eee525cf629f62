"""The six core streaming jobs, run individually or together, and their batch equivalents."""

from pyspark.sql import DataFrame, SparkSession

from linemeter.operators.bands import Baselines
from linemeter.operators.records import POSITION_COLUMNS
from linemeter.plans import core, plotting
from linemeter.queries.one_off import OneOffRun
from linemeter.sources.dataset import Dataset
from linemeter.streaming.core import (
    AverageCharge,
    ChargeBands,
    ChargeCounts,
    ChurnTotals,
    RemainingCallsToCsv,
    RemainingCallsToTable,
)
from linemeter.streaming.suite import AverageThenCounts, CoreJobs


def remaining_calls_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each message's calls and remaining quota into a CSV directory."""
    ctx = OneOffRun(spark, data_dir, "remaining_calls_to_csv")
    return ctx.drain(RemainingCallsToCsv(ctx.data.calls, ctx.output))


def remaining_calls_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each message's calls and remaining quota into a database table, exactly once."""
    ctx = OneOffRun(spark, data_dir, "remaining_calls_to_table")
    return ctx.drain(RemainingCallsToTable(ctx.data.calls, ctx.store)).drop(
        *POSITION_COLUMNS
    )


def churn_totals_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a database snapshot of the ``True`` and ``False`` churn message counts."""
    ctx = OneOffRun(spark, data_dir, "churn_totals_to_table")
    return ctx.drain(ChurnTotals(ctx.data.churn, ctx.store))


def average_charge_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the running mean charge in a single-row database table.

    Other jobs read that table as their baseline.
    """
    ctx = OneOffRun(spark, data_dir, "average_charge_to_table")
    return ctx.drain(AverageCharge(ctx.data.charges, ctx.store))


def charge_bands_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a database snapshot of message counts per band around the fixed reference mean."""
    ctx = OneOffRun(spark, data_dir, "charge_bands_to_table")
    return ctx.drain(ChargeBands(ctx.data.charges, ctx.store))


def charge_counts_vs_stored_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a database snapshot of charge counts above, below and within 20% of the stored mean."""
    ctx = OneOffRun(spark, data_dir, "charge_counts_vs_stored_average")
    ctx.load_baseline("average")
    return ctx.drain(ChargeCounts(ctx.data.charges, ctx.store))


def remaining_calls_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write remaining calls to CSV, read them back and number the rows for a scatter plot."""
    ctx = OneOffRun(spark, data_dir, "remaining_calls_series")
    ctx.drain(RemainingCallsToCsv(ctx.data.calls, ctx.output, extras=POSITION_COLUMNS))
    return plotting.read_plot_series(spark, ctx.output)


def average_then_charge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the mean charge with one job, then count the charges per band with another.

    The jobs run sequentially so the second never reads a baseline that is still being updated.
    """
    ctx = OneOffRun(spark, data_dir, "average_then_charge_counts")
    jobs = AverageThenCounts(ctx.data.charges, ctx.store)
    jobs.run(ctx.run)
    return jobs.result()


def run_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six core jobs concurrently and return their summary metrics in one row."""
    ctx = OneOffRun(spark, data_dir, "run_all_jobs")
    jobs = CoreJobs(*ctx.data.topics, ctx.store, ctx.output)
    ctx.load_baseline(jobs.baseline_table_name)
    jobs.run(ctx.run)
    return jobs.result()


def remaining_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each message's calls and remaining quota from the archive in batch mode."""
    return core.remaining_calls(Dataset(spark, data_dir).calls.read())


def churn_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ``True`` and ``False`` churn messages in batch mode."""
    return core.churn_totals(Dataset(spark, data_dir).churn.read())


def average_charge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean charge in batch mode."""
    return core.average_charge(Dataset(spark, data_dir).charges.read())


def charge_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages per band around the fixed reference mean in batch mode."""
    return core.charge_bands(Dataset(spark, data_dir).charges.read())


def charge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the charges above, below and within 20% of the stored mean in batch mode."""
    data = Dataset(spark, data_dir)
    return core.charge_counts(data.charges.read(), Baselines.pin(data.stored_average))
