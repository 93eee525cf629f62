"""Customer-level reports that combine the topics with the subscriber table."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemeter.defaults import MEAN_CHARGE, TOLERANCE
from linemeter.functions.measures import ChargeBand
from linemeter.functions.payload import is_finite
from linemeter.functions.periods import DAY, floor_div, to_micros, micros_between
from linemeter.operators.customers import (
    customer_status,
    latest_flag_agg,
    select_subscriber_details,
)
from linemeter.operators.records import (
    EVENT_ORDER,
    calls_value,
    charge_value,
    customer,
    select_envelopes,
    flag_value,
    filter_keyed,
    union_by_name,
)

PROFILE_SCHEMA = (
    "customer STRING, listed BOOLEAN, plan_code STRING, age INT, total_calls BIGINT, "
    "avg_charge DOUBLE, charge_band STRING, churned BOOLEAN"
)


def build_customer_profiles(
    calls: DataFrame,
    charges: DataFrame,
    churn: DataFrame,
    subscribers: DataFrame,
    mean: float = MEAN_CHARGE,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Build one profile per customer who is a subscriber or has sent any message, valid or not."""
    charge = F.col("total_day_charge")
    usage = (
        union_by_name(
            filter_keyed(calls).select(customer(), calls_value()),
            filter_keyed(charges).select(customer(), charge_value()),
        )
        .groupBy("customer")
        .agg(
            F.sum("total_day_calls").alias("total_calls"),
            F.avg(F.when(is_finite(charge), charge)).alias("avg_charge"),
        )
    )
    statuses = filter_keyed(churn).select(
        customer(), *EVENT_ORDER, flag_value().alias("churned")
    )
    statuses = statuses.groupBy("customer").agg(
        latest_flag_agg()["churned"].alias("churned")
    )
    details = select_subscriber_details(
        subscribers, F.lit(True).alias("listed"), "plan_code", "age"
    )
    # Each input has one row per customer, so union plus groupBy is a three-way full outer join.
    unioned = union_by_name(details, usage, statuses)
    merged = unioned.groupBy("customer").agg(
        *(F.max(c).alias(c) for c in unioned.columns[1:])
    )
    avg_charge = F.col("avg_charge")
    band = F.when(
        avg_charge.isNotNull(), ChargeBand.around(mean, tolerance).label(avg_charge)
    )
    return merged.select(
        "customer",
        F.col("listed").isNotNull().alias("listed"),
        "plan_code",
        "age",
        "total_calls",
        avg_charge,
        band.alias("charge_band"),
        "churned",
    )


def find_unknown_senders(
    calls: DataFrame, charges: DataFrame, churn: DataFrame, subscribers: DataFrame
) -> DataFrame:
    """Return message keys that are missing from the subscriber table, with their activity."""
    topics = {
        "calls_messages": calls,
        "charge_messages": charges,
        "churn_messages": churn,
    }
    envelopes = union_by_name(
        *(
            select_envelopes(filter_keyed(df)).withColumn("counter", F.lit(name))
            for name, df in topics.items()
        )
    )
    senders = envelopes.groupBy("customer").agg(
        *(F.count_if(F.col("counter") == name).alias(name) for name in topics),
        F.min("msg_ts").alias("first_seen"),
        F.max("msg_ts").alias("last_seen"),
    )
    return senders.join(select_subscriber_details(subscribers), "customer", "left_anti")


def find_inactive_subscribers(
    calls: DataFrame,
    churn: DataFrame,
    subscribers: DataFrame,
    inactivity_threshold: timedelta = timedelta(days=30),
) -> DataFrame:
    """Return non-churned subscribers whose last calls message is older than the threshold.

    Inactivity is measured up to the latest timestamp in ``calls``. Subscribers with no calls
    messages are included.
    """
    last_activity = (
        select_envelopes(filter_keyed(calls))
        .groupBy("customer")
        .agg(F.max("msg_ts").alias("last_seen"))
    )
    churned_customers = customer_status(churn).where("churned")
    inactive_micros = micros_between(
        F.col("last_seen"), calls.agg(F.max("msg_ts")).scalar()
    )
    return (
        select_subscriber_details(subscribers, "plan_code")
        .join(churned_customers, "customer", "left_anti")
        .join(last_activity, "customer", "left")
        .where(
            F.col("last_seen").isNull()
            | (inactive_micros > to_micros(inactivity_threshold))
        )
        .withColumn(
            "silent_days", floor_div(inactive_micros, to_micros(DAY)).cast("int")
        )
    )
