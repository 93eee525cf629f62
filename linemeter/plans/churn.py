"""Churn reports: rates, timing, and the usage of churned customers.

A flag is a churn message that is exactly ``True`` or ``False``. A customer's status is their latest
flag, ordered by timestamp, partition and offset.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemeter.defaults import MEAN_CHARGE, TOLERANCE
from linemeter.functions.measures import ChargeBand
from linemeter.functions.periods import (
    WEEK,
    floor_div,
    to_micros,
    micros_between,
    utc_day,
    utc_month,
)
from linemeter.operators.calendar import fill_missing_dates
from linemeter.operators.customers import (
    customer_status,
    latest_flag_agg,
    select_subscriber_details,
)
from linemeter.operators.ordered import OrderedGroups, RunningAggregate
from linemeter.operators.records import (
    EVENT_ORDER,
    POSITION_COLUMNS,
    parse_churn_flags,
    select_envelopes,
    parse_finite_charges,
    filter_keyed,
    parse_valid_calls,
    union_by_name,
)
from linemeter.operators.skew import salted_lookup_join

# Maps each segmentation column to its label in ``grouped_by``.
_SEGMENT_DIMENSIONS = {"plan_code": "plan", "area_code": "area", "age_decade": "age"}


def plausible_age() -> Column:
    """Return the subscriber's age, or null if it is missing or outside the range 0-119."""
    return F.when(F.col("age").between(0, 119), F.col("age"))


def _churn_rate_aggs() -> list[Column]:
    return [
        F.count("*").alias("customer_count"),
        F.count_if("churned").alias("churned_count"),
        (F.count_if("churned") / F.count("*")).alias("churn_rate"),
    ]


def rate_by_charge_band(
    charges: DataFrame,
    churn: DataFrame,
    mean: float = MEAN_CHARGE,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute the churn rate by the band of each customer's mean charge, or ``no charge``."""
    bands = (
        parse_finite_charges(filter_keyed(charges))
        .groupBy("customer")
        .agg(
            ChargeBand.around(mean, tolerance)
            .label(F.avg("total_day_charge"))
            .alias("band")
        )
    )
    return (
        customer_status(churn)
        .join(bands, "customer", "left")
        .groupBy(F.coalesce("band", F.lit("no charge")).alias("charge_band"))
        .agg(*_churn_rate_aggs())
    )


def rate_by_segment(churn: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Compute the subscriber churn rate by plan, area and age decade, with all subtotals.

    ``grouped_by`` distinguishes a subtotal's null from a missing value.
    """
    decade = (plausible_age() - plausible_age() % 10).alias("age_decade")
    segments = select_subscriber_details(subscribers, "plan_code", "area_code", decade)
    grouping_label = F.concat_ws(
        "+",
        *(F.when(F.grouping(c) == 0, name) for c, name in _SEGMENT_DIMENSIONS.items()),
    )
    rates = (
        customer_status(churn)
        .join(segments, "customer")
        .cube(*_SEGMENT_DIMENSIONS)
        .agg(
            F.when(grouping_label == "", "all")
            .otherwise(grouping_label)
            .alias("grouped_by"),
            *_churn_rate_aggs(),
        )
    )
    return rates.select("grouped_by", *rates.drop("grouped_by").columns)


def status_periods(churn: DataFrame) -> DataFrame:
    """Collapse each customer's consecutive equal flags into validity periods (SCD Type 2).

    The current period has a null ``valid_to``.
    """
    customer_groups = OrderedGroups.sampled(
        select_envelopes(filter_keyed(churn)), ["customer"], EVENT_ORDER
    )
    flags = customer_groups.scan(
        parse_churn_flags(filter_keyed(churn)),
        previous=RunningAggregate.max(F.struct(*EVENT_ORDER, "churned"), "before"),
        later_flags=RunningAggregate.count("after"),
    )
    changes = flags.where(
        ~F.col("previous.churned").eqNullSafe(F.col("churned"))
    ).select(
        "customer",
        *EVENT_ORDER,
        "churned",
        (F.zeroifnull("later_flags") + 1).alias("flags_left"),
    )
    periods = customer_groups.scan(
        changes,
        period_no=RunningAggregate.count(),
        following=RunningAggregate.min(F.struct(*EVENT_ORDER, "flags_left"), "after"),
    )
    return periods.select(
        "customer",
        F.col("period_no").cast("int"),
        "churned",
        F.col("msg_ts").alias("valid_from"),
        F.col("following.msg_ts").alias("valid_to"),
        (F.col("flags_left") - F.zeroifnull("following.flags_left")).alias(
            "message_count"
        ),
    )


def monthly_movement(churn: DataFrame) -> DataFrame:
    """Compute monthly opening and closing active customers, with lost, won-back and new counts."""
    customer_window = Window.partitionBy("customer").orderBy("usage_month")
    month_end_statuses = (
        parse_churn_flags(filter_keyed(churn))
        .groupBy("customer", utc_month(F.col("msg_ts")).alias("usage_month"))
        .agg(latest_flag_agg()["churned"].alias("churned"))
        .withColumn("before", F.lag("churned").over(customer_window))
    )
    is_churned = F.col("churned")
    was_churned = F.col("before")
    transitions = {
        "lost_count": is_churned & ~was_churned,
        "won_back_count": ~is_churned & was_churned,
        "new_count": ~is_churned & was_churned.isNull(),
    }
    monthly_counts = month_end_statuses.groupBy("usage_month").agg(
        *(F.count_if(condition).alias(name) for name, condition in transitions.items())
    )
    all_months = fill_missing_dates(monthly_counts, "usage_month", "month").fillna(
        0, list(transitions)
    )
    net_change = F.col("won_back_count") + F.col("new_count") - F.col("lost_count")
    closing_active = F.sum(net_change).over(Window.orderBy("usage_month"))
    return all_months.select(
        "usage_month",
        (closing_active - net_change).alias("opening_active"),
        *transitions,
        closing_active.alias("closing_active"),
    ).withColumn("churn_rate", F.try_divide("lost_count", "opening_active"))


def charges_after_leaving(charges: DataFrame, churn: DataFrame) -> DataFrame:
    """Return charges whose customer's latest flag as of the charge timestamp was ``True``.

    The as-of join unions flags and charges into one timeline per customer, avoiding a pairwise join.
    """

    def build_timeline(flag_events: DataFrame, charge_events: DataFrame) -> DataFrame:
        return union_by_name(
            flag_events.withColumn("is_charge", F.lit(False)),
            charge_events.withColumn("is_charge", F.lit(True)),
        )

    # Flags sort first on timestamp ties, so they apply to charges with the same timestamp.
    order_by = ["msg_ts", "is_charge", *POSITION_COLUMNS]
    envelopes = build_timeline(
        select_envelopes(filter_keyed(churn)), select_envelopes(filter_keyed(charges))
    )
    flag = F.when(~F.col("is_charge"), F.struct(*EVENT_ORDER, "churned"))
    events = OrderedGroups.sampled(envelopes, ["customer"], order_by).scan(
        build_timeline(
            parse_churn_flags(filter_keyed(churn)),
            parse_finite_charges(filter_keyed(charges)),
        ),
        in_force=RunningAggregate.max(flag),
    )
    return events.where(F.col("is_charge") & F.col("in_force.churned")).select(
        *POSITION_COLUMNS,
        "customer",
        "total_day_charge",
        F.col("msg_ts").alias("charge_ts"),
        F.col("in_force.msg_ts").alias("flag_ts"),
    )


def usage_before_leaving(
    calls: DataFrame, churn: DataFrame, weeks: int = 8
) -> DataFrame:
    """Aggregate call reports by weeks before the customer's first ``True`` flag, starting at 1."""
    churned_customers = (
        parse_churn_flags(filter_keyed(churn))
        .where("churned")
        .groupBy("customer")
        .agg(F.min("msg_ts").alias("left_at"))
    )
    reports = salted_lookup_join(
        parse_valid_calls(filter_keyed(calls)),
        churned_customers,
        ["customer"],
        spread_by=POSITION_COLUMNS,
        how="inner",
        like=select_envelopes(filter_keyed(calls)),
    )
    lead_time = micros_between(F.col("msg_ts"), F.col("left_at"))
    return (
        reports.where(lead_time.between(1, weeks * to_micros(WEEK)))
        .groupBy(
            (floor_div(lead_time - 1, to_micros(WEEK)) + 1)
            .cast("int")
            .alias("weeks_before")
        )
        .agg(
            F.count_distinct("customer").alias("customer_count"),
            F.count("*").alias("report_count"),
            F.avg("total_day_calls").alias("avg_calls"),
        )
    )


def survival_curve(churn: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve per plan, in days since each customer's first flag.

    Customers without a ``True`` flag are right-censored at their latest flag.
    """
    ts = F.col("msg_ts")
    churned_at = F.min(F.when(F.col("churned"), ts))
    lifetimes = (
        parse_churn_flags(filter_keyed(churn))
        .groupBy("customer")
        .agg(
            F.datediff(
                utc_day(F.coalesce(churned_at, F.max(ts))), utc_day(F.min(ts))
            ).alias("days"),
            churned_at.isNotNull().alias("left"),
        )
    )
    duration_counts = (
        lifetimes.join(
            select_subscriber_details(subscribers, "plan_code"), "customer", "left"
        )
        .groupBy("plan_code", F.col("days").alias("duration_days"))
        .agg(F.count("*").alias("ending"), F.count_if("left").alias("churned_count"))
    )
    plan_window = Window.partitionBy("plan_code")
    at_risk = F.sum("ending").over(plan_window.orderBy(F.desc("duration_days")))
    conditional_survival = 1 - F.col("churned_count") / F.col("at_risk")
    return (
        duration_counts.select(
            "plan_code", "duration_days", at_risk.alias("at_risk"), "churned_count"
        )
        .where(F.col("churned_count") > 0)
        .withColumn(
            "survival",
            F.product(conditional_survival).over(plan_window.orderBy("duration_days")),
        )
    )
