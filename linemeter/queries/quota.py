"""Call quota reports and chart data."""

from pyspark.sql import DataFrame, SparkSession

from linemeter.plans import plotting, quota
from linemeter.sources.dataset import Dataset


def customer_monthly_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's monthly calls and remaining quota."""
    return quota.monthly_quota(Dataset(spark, data_dir).calls.read())


def quota_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running balance of the monthly quota after each report."""
    return quota.running_balance(Dataset(spark, data_dir).calls.read())


def top_quota_overage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers by quota overage for each month."""
    return quota.top_overage(Dataset(spark, data_dir).calls.read())


def quota_use_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of customers over their own quota and their overage, per plan and month."""
    data = Dataset(spark, data_dir)
    return quota.quota_usage_by_plan(data.calls.read(), data.subscribers)


def remaining_calls_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of remaining calls over all messages, with a bucket width of 25."""
    return plotting.histogram(Dataset(spark, data_dir).calls.read())


def remaining_calls_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the remaining-calls scatter plot into a grid of counts that renders at any data size."""
    return plotting.density_grid(Dataset(spark, data_dir).calls.read())


def remaining_calls_plot_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of 2,000 points for the remaining-calls scatter plot."""
    return plotting.sample(Dataset(spark, data_dir).calls.read())
