"""Distribution of charges around their mean: over time, by area, by plan and by customer."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemeter.defaults import FIELD_SEPARATOR, MEAN_CHARGE, TOLERANCE
from linemeter.functions.measures import ChargeBand
from linemeter.functions.payload import field_count
from linemeter.functions.periods import to_micros, period_number, utc_day, utc_month
from linemeter.operators.bands import band_counts
from linemeter.operators.calendar import fill_missing_dates
from linemeter.operators.customers import select_subscriber_details
from linemeter.operators.distribution import (
    contains_rank,
    count_values,
    weighted_count_if,
    weighted_mean,
    with_rank_range,
)
from linemeter.operators.ordered import OrderedGroups, RunningAggregate
from linemeter.operators.records import (
    FULL_CHARGE_RECORD_SCHEMA,
    POSITION_COLUMNS,
    customer,
    union_customer_usage,
    select_envelopes,
    parse_finite_charges,
    filter_keyed,
    message_text,
    parse_records,
    union_by_name,
)
from linemeter.operators.skew import salted_lookup_join

# A charge must cross a computed bound by more than this, so rounding cannot affect the result.
ROUNDING_TOLERANCE = 0.000001

_BAND_SIDES = ("above", "below", "within")

# Spike detection emits each charge three times: as the row to evaluate, and as history for its own
# time block and for the next. The evaluated row sorts first, so the lookback is [start, end).
_JUDGED, _OWN_BLOCK, _EARLIER_BLOCK = range(3)


def decode_records(
    charges: DataFrame,
    schema: str = FULL_CHARGE_RECORD_SCHEMA,
    sep: str = FIELD_SEPARATOR,
) -> DataFrame:
    """Return every message with its customer, field count and typed leading fields."""
    metadata_cols = [
        *POSITION_COLUMNS,
        customer(),
        field_count(message_text(), sep).alias("field_count"),
    ]
    return parse_records(charges, schema, sep, metadata_cols)


def band_shares(
    charges: DataFrame, baseline: float | None, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return monthly and overall percentages of charges above, below and within the baseline band.

    The overall row has a null month. The percentages are null if ``baseline`` is ``None``.
    """
    mean = F.lit(baseline).cast("double")
    monthly_df = (
        parse_finite_charges(charges)
        .groupBy(utc_month(F.col("msg_ts")).alias("usage_month"))
        .agg(
            F.count("*").alias("charge_count"),
            *band_counts(F.col("total_day_charge"), ChargeBand.scaled(mean, tolerance)),
        )
    )
    count_cols = monthly_df.columns[1:]
    overall_df = monthly_df.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols)
    )
    denominator = F.when(mean.isNotNull(), F.col("charge_count"))
    return union_by_name(monthly_df, overall_df).select(
        "usage_month",
        "charge_count",
        *(
            F.try_divide(F.col(f"{s}_count") * 100.0, denominator).alias(f"{s}_pct")
            for s in _BAND_SIDES
        ),
    )


def tolerance_sweep(
    charges: DataFrame, percents: Sequence[int] = range(5, 51, 5)
) -> DataFrame:
    """Count charges above, below and within the band around the overall mean, per tolerance."""
    value = F.col("value")
    counts_df = count_values(parse_finite_charges(charges), F.col("total_day_charge"))
    mean = F.lit(counts_df.agg(weighted_mean(value)).first()[0]).cast("double")

    def build_counts_struct(percent: int) -> Column:
        band = ChargeBand(mean * (100 - percent) / 100, mean * (100 + percent) / 100)
        return F.struct(
            F.lit(percent).alias("tolerance_pct"),
            mean.alias("avg_value"),
            weighted_count_if(band.above(value)).alias("above_count"),
            weighted_count_if(band.below(value)).alias("below_count"),
            weighted_count_if(band.within(value)).alias("within_count"),
        )

    return counts_df.agg(
        F.array(*map(build_counts_struct, percents)).alias("rows")
    ).select(F.inline("rows"))


def counts_vs_area_mean(
    charges: DataFrame, subscribers: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Count each area's charges above, below and within the band around that area's mean.

    Null keys, unknown customers and customers without an area are grouped under a null area.
    """
    areas_df = select_subscriber_details(subscribers, "area_code")
    enriched_df = salted_lookup_join(
        parse_finite_charges(charges),
        areas_df,
        ["customer"],
        POSITION_COLUMNS,
        like=select_envelopes(charges),
    )
    counts_df = count_values(enriched_df, F.col("total_day_charge"), ["area_code"])
    value = F.col("value")
    means_df = counts_df.groupBy("area_code").agg(
        weighted_mean(value).alias("avg_value")
    )
    band = ChargeBand.scaled(F.col("avg_value"), tolerance)
    is_above = value - band.high > ROUNDING_TOLERANCE
    is_below = ~is_above & (band.low - value > ROUNDING_TOLERANCE)
    return (
        salted_lookup_join(counts_df, means_df, ["area_code"], spread_by=["value"])
        .groupBy("area_code")
        .agg(
            F.first("avg_value").alias("avg_value"),
            weighted_count_if(is_above).alias("above_count"),
            weighted_count_if(is_below).alias("below_count"),
            weighted_count_if(~is_above & ~is_below).alias("within_count"),
        )
    )


def detect_charge_spikes(
    charges: DataFrame,
    lookback: timedelta = timedelta(days=30),
    tolerance: float = TOLERANCE,
    min_history: int = 3,
) -> DataFrame:
    """Return charges above the band around the customer's trailing mean over ``lookback``.

    Time is bucketed into blocks of length ``lookback``. A charge's history is then the earlier part
    of its own block plus the later part of the previous block: two running sums. This takes linear
    time on a hot customer, and as nothing is subtracted, an old outlier leaves no rounding error.
    """
    keys = ["customer", "block"]
    order = ["phase", "role", *POSITION_COLUMNS]
    groups = OrderedGroups.sampled(
        _explode_time_blocks(select_envelopes(filter_keyed(charges)), lookback),
        keys,
        order,
    )
    charge = F.col("total_day_charge")
    role = F.col("role")
    running_sums_df = groups.scan(
        _explode_time_blocks(parse_finite_charges(filter_keyed(charges)), lookback),
        own_sum=RunningAggregate.sum(F.when(role == _OWN_BLOCK, charge), "before"),
        own_count=RunningAggregate.sum(F.when(role == _OWN_BLOCK, 1), "before"),
        earlier_sum=RunningAggregate.sum(
            F.when(role == _EARLIER_BLOCK, charge), "after"
        ),
        earlier_count=RunningAggregate.sum(F.when(role == _EARLIER_BLOCK, 1), "after"),
    )
    count = F.zeroifnull("own_count") + F.zeroifnull("earlier_count")
    mean = F.try_divide(F.zeroifnull("own_sum") + F.zeroifnull("earlier_sum"), count)
    is_spike = charge - ChargeBand.scaled(mean, tolerance).high > ROUNDING_TOLERANCE
    return running_sums_df.where(
        (role == _JUDGED) & (count >= min_history) & is_spike
    ).select(
        *POSITION_COLUMNS,
        "customer",
        charge,
        count.alias("history_count"),
        mean.alias("history_avg"),
    )


def _explode_time_blocks(df: DataFrame, block_length: timedelta) -> DataFrame:
    roles = F.array(*map(F.lit, (_JUDGED, _OWN_BLOCK, _EARLIER_BLOCK)))
    block_shift = (F.col("role") == _EARLIER_BLOCK).cast("int")
    return (
        df.withColumn("role", F.explode(roles))
        .withColumn("block", period_number(F.col("msg_ts"), block_length) + block_shift)
        .withColumn(
            "phase", F.pmod(F.unix_micros("msg_ts"), F.lit(to_micros(block_length)))
        )
        .drop("msg_ts")
    )


def band_migration(
    charges: DataFrame, mean: float = MEAN_CHARGE, tolerance: float = TOLERANCE
) -> DataFrame:
    """Count month-to-month customer transitions from each band to each band, or to ``none``.

    A customer's band is determined by their monthly mean charge. The latest month is excluded.
    """
    monthly_bands_df = (
        parse_finite_charges(filter_keyed(charges))
        .groupBy("customer", utc_month(F.col("msg_ts")).alias("usage_month"))
        .agg(
            ChargeBand.around(mean, tolerance)
            .label(F.avg("total_day_charge"))
            .alias("from_band")
        )
    )
    window = Window.partitionBy("customer").orderBy("usage_month")
    is_next_month = F.lead("usage_month").over(window) == F.add_months("usage_month", 1)
    to_band = F.when(is_next_month, F.lead("from_band").over(window)).otherwise("none")
    transitions_df = (
        monthly_bands_df.withColumn("to_band", to_band)
        .groupBy("usage_month", "from_band", "to_band")
        .agg(F.count("*").alias("customer_count"))
    )
    from_band_total = F.sum("customer_count").over(
        Window.partitionBy("usage_month", "from_band")
    )
    # An unpartitioned window is safe here: there are at most twelve transition rows per month.
    is_latest = F.col("usage_month") == F.max("usage_month").over(Window.partitionBy())
    return (
        transitions_df.withColumns(
            {"share": F.col("customer_count") / from_band_total, "is_latest": is_latest}
        )
        .where(~F.col("is_latest"))
        .drop("is_latest")
    )


def moving_average(charges: DataFrame, days: int = 7) -> DataFrame:
    """Return the mean charge for each calendar day and for the ``days``-day window ending on it."""
    daily_df = (
        parse_finite_charges(charges)
        .groupBy(utc_day(F.col("msg_ts")).alias("usage_day"))
        .agg(
            F.count("*").alias("charge_count"), F.sum("total_day_charge").alias("total")
        )
    )
    window = Window.orderBy("usage_day").rowsBetween(1 - days, 0)
    moving_avg = F.try_divide(
        F.sum("total").over(window), F.sum("charge_count").over(window)
    )
    return fill_missing_dates(daily_df, "usage_day", "day").select(
        "usage_day",
        F.zeroifnull("charge_count").alias("charge_count"),
        F.try_divide("total", "charge_count").alias("daily_avg"),
        moving_avg.alias("moving_avg"),
    )


def monthly_percentiles(
    charges: DataFrame, percents: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Return exact monthly percentiles: the charge at rank ``ceil(percent * n / 100)``."""
    charges_df = parse_finite_charges(charges).withColumn(
        "usage_month", utc_month(F.col("msg_ts"))
    )
    counts_df = count_values(charges_df, F.col("total_day_charge"), ["usage_month"])
    totals_df = counts_df.groupBy("usage_month").agg(
        F.sum("weight").alias("charge_count")
    )

    def percentile(percent: int) -> Column:
        rank = F.call_function("div", F.col("charge_count") * percent + 99, F.lit(100))
        return F.min(F.when(contains_rank(rank), F.col("value"))).alias(f"p{percent}")

    # The totals have one row per calendar month, so they are safe to broadcast for any date range.
    return (
        with_rank_range(counts_df, ["usage_month"])
        .join(F.broadcast(totals_df), "usage_month")
        .groupBy("usage_month", "charge_count")
        .agg(*map(percentile, percents))
    )


def daily_usage(calls: DataFrame, charges: DataFrame) -> DataFrame:
    """Return message counts and totals for calls and charges, per customer and day."""
    return (
        union_customer_usage(calls, charges)
        .groupBy("customer", utc_day(F.col("msg_ts")).alias("usage_day"))
        .agg(
            F.count("total_day_calls").alias("calls_messages"),
            F.count("total_day_charge").alias("charge_messages"),
            F.sum("total_day_calls").alias("total_calls"),
            F.sum("total_day_charge").alias("total_charge"),
        )
    )


def price_by_plan(
    calls: DataFrame, charges: DataFrame, subscribers: DataFrame
) -> DataFrame:
    """Return each plan's charge per call and the correlation between daily calls and charges."""
    x = F.col("total_calls").cast("double")
    y = F.col("total_charge")
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    # The built-in ``corr`` raises in ANSI mode when either column is constant.
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return (
        daily_usage(calls, charges)
        .where(x.isNotNull() & y.isNotNull())
        .join(select_subscriber_details(subscribers, "plan_code"), "customer", "left")
        .groupBy("plan_code")
        .agg(
            F.count("*").alias("customer_days"),
            F.try_divide(F.sum(y), F.sum("total_calls")).alias("charge_per_call"),
            F.when(both_vary, correlation).alias("correlation"),
        )
    )
