"""Reports on charges."""

from pyspark.sql import DataFrame, SparkSession

from linemeter.operators.bands import get_mean_baseline
from linemeter.plans import baselines, charges, sketches, tariffs
from linemeter.plans.statements import StatementLedger
from linemeter.queries.one_off import OneOffRun
from linemeter.sources.dataset import AVERAGE_SCHEMA, Dataset


def decode_charge_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every charge message into typed, named columns, tolerating malformed payloads.

    Use this as the starting point for analyses that need the switch or ticket fields.
    """
    return charges.decode_records(Dataset(spark, data_dir).charges.read())


def charge_band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly percentage of charges above, below and within the stored mean's band."""
    data = Dataset(spark, data_dir)
    return charges.band_shares(
        data.charges.read(), get_mean_baseline(data.stored_average)
    )


def charge_tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three band counts for tolerances from 5% to 50% around the mean.

    This shows how sensitive the counts are to the default tolerance of 20%.
    """
    return charges.tolerance_sweep(Dataset(spark, data_dir).charges.read())


def charge_counts_vs_area_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the band counts per area, using each area's mean as the baseline.

    A charge that is typical in one area can be an outlier in another.
    """
    data = Dataset(spark, data_dir)
    return charges.counts_vs_area_mean(data.charges.read(), data.subscribers)


def charge_spikes_vs_own_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges more than 20% above the customer's mean over the preceding 30 days."""
    return charges.detect_charge_spikes(Dataset(spark, data_dir).charges.read())


def charge_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month customer transitions between charge bands."""
    return charges.band_migration(Dataset(spark, data_dir).charges.read())


def charge_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean charge and its seven-day moving average."""
    return charges.moving_average(Dataset(spark, data_dir).charges.read())


def tariff_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan's periods of stable mean charge, whose boundaries mark tariff changes."""
    data = Dataset(spark, data_dir)
    return tariffs.tariff_periods(data.charges.read(), data.subscribers)


def charge_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact monthly charge percentiles.

    Unlike the mean, percentiles are robust to outliers.
    """
    return charges.monthly_percentiles(Dataset(spark, data_dir).charges.read())


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate weekly charge percentiles.

    This is a cheap way to monitor the spread around the mean.
    """
    return sketches.weekly_quantiles(Dataset(spark, data_dir).charges.read())


def charge_per_call_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan's price per call and the correlation between daily calls and charges."""
    data = Dataset(spark, data_dir)
    return charges.price_by_plan(
        data.calls.read(), data.charges.read(), data.subscribers
    )


def robust_average_charge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean charge excluding outliers and store it as the baseline for band counts."""
    ctx = OneOffRun(spark, data_dir, "robust_average_charge")
    robust_average = baselines.robust_average(ctx.data.charges.read())
    ctx.store.table("average", AVERAGE_SCHEMA).replace(robust_average)
    return robust_average


def fitted_charge_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three bands to the charge data, initialised from the fixed bands."""
    return baselines.fit_charge_bands(Dataset(spark, data_dir).charges.read())


def close_monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build final monthly statements per customer, with late and corrected charges as adjustments."""
    ctx = OneOffRun(spark, data_dir, "close_monthly_statements")
    return StatementLedger(spark, ctx.output).close(ctx.data.charges.read())
