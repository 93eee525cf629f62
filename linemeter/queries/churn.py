"""Reports on churn."""

from pyspark.sql import DataFrame, SparkSession

from linemeter.plans import churn
from linemeter.sources.dataset import Dataset


def churn_rate_by_charge_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the churn rates of customers with high, typical and low charges."""
    data = Dataset(spark, data_dir)
    return churn.rate_by_charge_band(data.charges.read(), data.churn.read())


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn rates by plan, area and age decade, with all subtotals."""
    data = Dataset(spark, data_dir)
    return churn.rate_by_segment(data.churn.read(), data.subscribers)


def churn_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's history of active and churned periods."""
    return churn.status_periods(Dataset(spark, data_dir).churn.read())


def monthly_churn_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly active customer counts: opening, churned, reactivated, new and closing."""
    return churn.monthly_movement(Dataset(spark, data_dir).churn.read())


def charges_after_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges billed to customers who had already churned.

    Each is either a refund candidate or a sign of an incorrect churn flag.
    """
    data = Dataset(spark, data_dir)
    return churn.charges_after_leaving(data.charges.read(), data.churn.read())


def usage_before_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend in call volume over the eight weeks before customers churn."""
    data = Dataset(spark, data_dir)
    return churn.usage_before_leaving(data.calls.read(), data.churn.read())


def churn_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan's survival curve: the share of customers retained by days elapsed.

    Unlike a plain churn rate, it accounts for right-censored customers with short histories.
    """
    data = Dataset(spark, data_dir)
    return churn.survival_curve(data.churn.read(), data.subscribers)
