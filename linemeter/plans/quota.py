"""Reports on customers' usage of their monthly call quota."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemeter.defaults import CALL_QUOTA
from linemeter.functions.measures import remaining_quota
from linemeter.functions.periods import utc_month
from linemeter.operators.customers import select_subscriber_details
from linemeter.operators.ordered import OrderedGroups, RunningAggregate
from linemeter.operators.records import (
    EVENT_ORDER,
    POSITION_COLUMNS,
    select_envelopes,
    filter_keyed,
    parse_valid_calls,
)
from linemeter.operators.skew import salted_lookup_join

CUSTOMER_MONTH_KEY = ("customer", "usage_month")


def with_month(df: DataFrame) -> DataFrame:
    """Add ``usage_month``, the UTC month of ``msg_ts``."""
    return df.withColumn("usage_month", utc_month(F.col("msg_ts")))


def monthly_quota(calls: DataFrame, quota: int = CALL_QUOTA) -> DataFrame:
    """Compute the report count, calls used and remaining quota per customer and month."""
    used_calls = F.col("used_calls")
    return (
        with_month(parse_valid_calls(filter_keyed(calls)))
        .groupBy(*CUSTOMER_MONTH_KEY)
        .agg(
            F.count("*").alias("report_count"),
            F.sum("total_day_calls").alias("used_calls"),
        )
        .withColumns(
            {
                "remaining_calls": remaining_quota(used_calls, quota),
                "over_quota": used_calls > quota,
            }
        )
    )


def running_balance(calls: DataFrame, quota: int = CALL_QUOTA) -> DataFrame:
    """Compute the monthly quota balance after each report, ordering late reports by event time."""
    customer_months = OrderedGroups.sampled(
        with_month(select_envelopes(filter_keyed(calls))),
        CUSTOMER_MONTH_KEY,
        EVENT_ORDER,
    )
    reports = with_month(parse_valid_calls(filter_keyed(calls)))
    return customer_months.scan(
        reports, used_so_far=RunningAggregate.sum(F.col("total_day_calls"))
    ).select(
        *POSITION_COLUMNS,
        *CUSTOMER_MONTH_KEY,
        "total_day_calls",
        "used_so_far",
        remaining_quota(F.col("used_so_far"), quota).alias("remaining_calls"),
    )


def top_overage(
    calls: DataFrame, quota: int = CALL_QUOTA, top_n: int = 100
) -> DataFrame:
    """Return each month's ``top_n`` customers by overage, breaking ties by customer key."""
    rank_window = Window.partitionBy("usage_month").orderBy(
        F.desc("used_calls"), "customer"
    )
    # Spark pushes the rank limit down into each task, before the shuffle by month.
    return (
        monthly_quota(calls, quota)
        .where("over_quota")
        .select(
            "usage_month",
            F.row_number().over(rank_window).alias("overage_rank"),
            "customer",
            "used_calls",
            (F.col("used_calls") - quota).alias("overage_calls"),
        )
        .where(F.col("overage_rank") <= top_n)
    )


def quota_usage_by_plan(
    calls: DataFrame, subscribers: DataFrame, default_quota: int = CALL_QUOTA
) -> DataFrame:
    """Count the customers over their own quota and sum their overage, per month and plan."""
    subscriber_quotas = select_subscriber_details(
        subscribers, "plan_code", "call_quota"
    )
    overage = F.col("used_calls") - F.coalesce("call_quota", F.lit(default_quota))
    return (
        monthly_quota(calls)
        .join(subscriber_quotas, "customer", "left")
        .groupBy("usage_month", "plan_code")
        .agg(
            F.count("*").alias("customer_count"),
            F.sum("used_calls").alias("used_calls"),
            F.count_if(overage > 0).alias("over_count"),
            F.sum(F.greatest(overage, F.lit(0))).alias("overage_calls"),
        )
    )


def remaining_subscriber_quota(
    reports: DataFrame, subscribers: DataFrame, default_quota: int = CALL_QUOTA
) -> DataFrame:
    """Compute each report's remaining calls from its customer's quota, or the default if unset.

    ``reports`` holds parsed calls messages: partition, offset, ``customer`` and ``total_day_calls``.
    """
    subscriber_quotas = select_subscriber_details(
        subscribers, "call_quota", F.lit(True).alias("listed")
    )
    quota = F.coalesce("call_quota", F.lit(default_quota))
    return salted_lookup_join(
        reports, subscriber_quotas, ["customer"], spread_by=POSITION_COLUMNS
    ).select(
        *POSITION_COLUMNS,
        "customer",
        F.col("listed").isNotNull().alias("listed"),
        quota.alias("call_quota"),
        "total_day_calls",
        remaining_quota(F.col("total_day_calls"), quota.cast("bigint")).alias(
            "remaining_calls"
        ),
    )


def find_quota_crossings(reports: DataFrame, quota: int = CALL_QUOTA) -> DataFrame:
    """Find the first report at which the running total reaches the quota, per customer and month.

    ``reports`` holds valid calls records with ``usage_month``, plus ``calls_before`` and
    ``reports_before``: the month's totals prior to these records. ``crossing`` is a struct of the
    report's timestamp, partition and offset, the running total (``used_calls``) and the report's
    sequence number within the month (``report_no``).
    """
    running_totals = OrderedGroups.sampled(
        reports, CUSTOMER_MONTH_KEY, EVENT_ORDER
    ).scan(
        reports,
        used_calls=RunningAggregate.sum(F.col("total_day_calls")),
        report_no=RunningAggregate.count(),
    )
    running_totals = running_totals.withColumns(
        {
            "used_calls": F.col("used_calls") + F.col("calls_before"),
            "report_no": F.col("report_no") + F.col("reports_before"),
        }
    )
    return (
        running_totals.where(F.col("used_calls") >= quota)
        .groupBy(*CUSTOMER_MONTH_KEY)
        .agg(F.min(F.struct(*EVENT_ORDER, "used_calls", "report_no")).alias("crossing"))
    )
