"""Tariff change detection from charge data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemeter.defaults import MEAN_CHARGE
from linemeter.functions.periods import utc_day
from linemeter.operators.changepoints import detect_changepoints, weekday_factor
from linemeter.operators.customers import select_subscriber_details
from linemeter.operators.records import parse_finite_charges


def tariff_periods(
    charges: DataFrame,
    subscribers: DataFrame,
    ceiling: float = 4 * MEAN_CHARGE,
    penalty: float = 4.0,
    min_days: int = 7,
) -> DataFrame:
    """Return each plan's periods of stable mean charge and the percentage change between them.

    Each changepoint makes a stored mean stale, and a running mean only smooths it over. All finite
    charges are included but clipped to ``[0, ceiling]``, so that a refund or an amount sent in cents
    is not mistaken for a tariff change. Day-of-week seasonality is removed before changes are
    detected and measured, so that low weekend charges are not mistaken for one either.

    Keyless messages, unknown customers and null plans are grouped under the null plan.
    ``change_pct`` is null in a plan's first period and after a period with a mean of 0.
    """
    clipped_charge = F.least(F.greatest("total_day_charge", F.lit(0.0)), F.lit(ceiling))
    sum_exprs = F.sum("count").alias("count"), F.sum("total").alias("total")
    daily_totals = (
        parse_finite_charges(charges)
        .groupBy("customer", utc_day(F.col("msg_ts")).alias("day"))
        .agg(F.count("*").alias("count"), F.sum(clipped_charge).alias("total"))
        .join(select_subscriber_details(subscribers, "plan_code"), "customer", "left")
        .groupBy("plan_code", "day")
        .agg(*sum_exprs)
        .withColumn("charged", F.col("total"))
        .withColumn("total", F.col("total") / weekday_factor(["plan_code"]))
    )
    adjusted_mean = F.col("total") / F.col("count")
    previous_mean = F.lag(adjusted_mean).over(
        Window.partitionBy("plan_code").orderBy("first_day")
    )
    return (
        detect_changepoints(daily_totals, ["plan_code"], penalty, min_days)
        .groupBy("plan_code", "first_day")
        .agg(
            F.max("day").alias("last_day"),
            F.sum("charged").alias("charged"),
            *sum_exprs
        )
        .select(
            "plan_code",
            "first_day",
            "last_day",
            F.col("count").alias("charge_count"),
            (F.col("charged") / F.col("count")).alias("avg_charge"),
            (100 * F.try_divide(adjusted_mean - previous_mean, previous_mean)).alias(
                "change_pct"
            ),
        )
    )
