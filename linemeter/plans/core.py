"""Transformations for the six core jobs. Each accepts a batch or streaming DataFrame of messages.

Unlike the other reports, these include every parseable charge, even NaN and infinite values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemeter.defaults import (
    CALL_QUOTA,
    CHURNED_FLAG,
    MEAN_CHARGE,
    NOT_CHURNED_FLAG,
    TOLERANCE,
)
from linemeter.functions.measures import ChargeBand, match_indicator, remaining_quota
from linemeter.operators.bands import Baselines, attach_baseline, band_counts
from linemeter.operators.records import (
    CALLS_RECORD_SCHEMA,
    CHARGE_RECORD_SCHEMA,
    charge_value,
    message_text,
    parse_records,
)


def remaining_calls(
    messages: DataFrame, quota: int = CALL_QUOTA, keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Return each message's call count and remaining quota; both are null if parsing fails."""
    calls = parse_records(messages, CALLS_RECORD_SCHEMA, keep=keep)
    return calls.withColumn(
        "remaining_calls", remaining_quota(F.col("total_day_calls"), quota)
    )


def flag_count_aggs() -> list[Column]:
    """Return aggregates counting exact matches of each churn flag; both are null on empty input."""
    return [
        F.sum(match_indicator(message_text(), CHURNED_FLAG)).alias("true_count"),
        F.sum(match_indicator(message_text(), NOT_CHURNED_FLAG)).alias("false_count"),
    ]


def churn_totals(messages: DataFrame) -> DataFrame:
    """Return one row with the counts of churned and not-churned messages."""
    return messages.agg(*flag_count_aggs())


def average_charge(messages: DataFrame) -> DataFrame:
    """Return one row with the mean charge, cumulative across batches if the input is a stream."""
    return messages.agg(F.avg(charge_value()).alias("avg_value"))


def charge_bands(
    messages: DataFrame,
    mean: float = MEAN_CHARGE,
    tolerance: float = TOLERANCE,
    ordered: bool = True,
) -> DataFrame:
    """Count messages per band around a fixed mean. Unparseable charges count as below the band."""
    label = ChargeBand.around(mean, tolerance).label(F.col("total_day_charge"))
    labelled = parse_records(messages, CHARGE_RECORD_SCHEMA).select(
        label.alias("total_day_charge")
    )
    counts = labelled.groupBy("total_day_charge").count()
    return counts.orderBy("total_day_charge") if ordered else counts


def charge_counts(
    messages: DataFrame, baselines: Baselines, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return one row counting charges above, below and within the band, each once per baseline."""
    charges_with_baseline = attach_baseline(
        parse_records(messages, CHARGE_RECORD_SCHEMA), baselines
    )
    band = ChargeBand.scaled(F.col("avg_value"), tolerance)
    return charges_with_baseline.agg(*band_counts(F.col("total_day_charge"), band))
