"""Per-customer aggregations. Partial aggregation before the shuffle avoids skew from hot keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemeter.operators.records import (
    EVENT_ORDER,
    parse_churn_flags,
    union_customer_usage,
    filter_keyed,
)


def select_subscriber_details(
    subscribers: DataFrame, *columns: str | Column
) -> DataFrame:
    """Select ``customer`` and the given columns, deduplicated by customer."""
    details = subscribers.select(F.col("customer_key").alias("customer"), *columns)
    return details.dropDuplicates(["customer"])


def latest_flag_agg() -> Column:
    """Aggregate to a struct of the latest non-null ``churned`` with its timestamp and position."""
    return F.max(
        F.when(F.col("churned").isNotNull(), F.struct(*EVENT_ORDER, "churned"))
    )


def get_latest_flags(churn: DataFrame) -> DataFrame:
    """Return each customer's ``latest_flag_agg`` struct as ``flag``. Supports streaming."""
    return (
        parse_churn_flags(filter_keyed(churn))
        .groupBy("customer")
        .agg(latest_flag_agg().alias("flag"))
    )


def customer_status(churn: DataFrame) -> DataFrame:
    """Return ``churned`` and ``status_ts`` from each customer's latest flag. Supports streaming."""
    latest_flags = get_latest_flags(churn)
    return latest_flags.select(
        "customer", "flag.churned", F.col("flag.msg_ts").alias("status_ts")
    )


def mean_usage(calls: DataFrame, charges: DataFrame) -> DataFrame:
    """Return ``avg_calls`` and ``avg_charge`` per customer. Supports streaming.

    Each mean is null if the customer has no messages of that type.
    """
    return (
        union_customer_usage(calls, charges)
        .groupBy("customer")
        .agg(
            F.avg("total_day_calls").alias("avg_calls"),
            F.avg("total_day_charge").alias("avg_charge"),
        )
    )
