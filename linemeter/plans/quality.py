"""Data quality reports for the topics: invalid, duplicate, late, missing and unmatched messages.

Reports that span all three topics identify each one by ``source_table``.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemeter.functions.literals import is_below_offsets
from linemeter.functions.payload import fingerprint, first_field, is_finite
from linemeter.functions.periods import DAY, HOUR, to_micros, micros_between, utc_day
from linemeter.operators.offsets import (
    find_offset_gaps,
    collect_offsets_by_partition,
    with_max_prior_timestamp,
)
from linemeter.operators.records import (
    EVENT_ORDER,
    calls_value,
    charge_value,
    flag_value,
    message_text,
    union_by_name,
)
from linemeter.plans.charges import daily_usage
from linemeter.storage.workspace import materialize

log = logging.getLogger(__name__)

_SOURCE_PARTITION = ("source_table", "msg_partition")


def _union_topics(calls: DataFrame, charges: DataFrame, churn: DataFrame) -> DataFrame:
    topics = {"calls_topic": calls, "charge_topic": charges, "churn_topic": churn}
    return union_by_name(
        *(
            df.select(F.lit(name).alias("source_table"), "*")
            for name, df in topics.items()
        )
    )


def with_rejection_reason(
    calls: DataFrame, charges: DataFrame, churn: DataFrame
) -> DataFrame:
    """Return all messages with a rejection ``reason``, null if valid. Supports streaming input."""

    def validate(messages: DataFrame, raw_value: Column, is_valid: Column) -> DataFrame:
        reason = (
            F.when(is_valid, F.lit(None))
            .when(raw_value.isNull(), "null_value")
            .when(F.octet_length(raw_value) == 0, "empty")
            .when(~F.is_valid_utf8(raw_value), "bad_encoding")
            .otherwise("malformed")
        )
        return messages.withColumn("reason", reason)

    return _union_topics(
        validate(calls, first_field(message_text()), calls_value().isNotNull()),
        validate(charges, first_field(message_text()), is_finite(charge_value())),
        validate(churn, message_text(), flag_value().isNotNull()),
    )


def daily_health(calls: DataFrame, charges: DataFrame, churn: DataFrame) -> DataFrame:
    """Count messages, customers, and null-key, invalid and duplicate messages per topic and day.

    Messages with the same key, payload and timestamp are duplicates; ``resent_count`` counts every
    copy after the first.
    """
    payload_fingerprint = fingerprint(F.col("msg_value")).alias("content")
    deduplicated = (
        with_rejection_reason(calls, charges, churn)
        .groupBy("source_table", "msg_key", "msg_ts", payload_fingerprint)
        .agg(F.count("*").alias("copies"), F.count("reason").alias("unreadable"))
    )
    null_key_count = F.when(F.col("msg_key").isNull(), F.col("copies")).otherwise(0)
    return deduplicated.groupBy(
        "source_table", utc_day(F.col("msg_ts")).alias("usage_day")
    ).agg(
        F.sum("copies").alias("message_count"),
        F.sum(null_key_count).alias("keyless_count"),
        F.count_distinct("msg_key").alias("customer_count"),
        F.sum("unreadable").alias("unreadable_count"),
        F.sum(F.col("copies") - 1).alias("resent_count"),
    )


def lateness_by_partition(
    calls: DataFrame, charges: DataFrame, churn: DataFrame
) -> DataFrame:
    """Summarize how far messages lag behind the maximum prior timestamp in their partition."""
    events = _union_topics(calls, charges, churn).select("source_table", *EVENT_ORDER)
    lateness = F.greatest(
        micros_between(F.col("msg_ts"), F.col("newest_before")), F.lit(0)
    )
    return (
        with_max_prior_timestamp(events, _SOURCE_PARTITION)
        .groupBy(*_SOURCE_PARTITION)
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(lateness > 0).alias("late_count"),
            F.count_if(lateness > to_micros(HOUR)).alias("over_hour_count"),
            F.count_if(lateness > to_micros(DAY)).alias("over_day_count"),
            F.max(lateness).alias("max_lateness_us"),
        )
    )


def find_missing_offset_ranges(
    calls: DataFrame, charges: DataFrame, churn: DataFrame
) -> DataFrame:
    """Return the inclusive ranges of missing offsets within each partition."""
    gaps = find_offset_gaps(_union_topics(calls, charges, churn), _SOURCE_PARTITION)
    return gaps.withColumn("lost_count", F.col("last_lost") - F.col("first_lost") + 1)


@dataclass(frozen=True)
class StrictRead:
    """The result of reading each partition of a topic only up to its first missing offset."""

    partitions: DataFrame
    accepted: DataFrame

    def report_breaks(self) -> list[str]:
        """Log an error for each partition with an offset gap, and return the error messages."""
        partitions_with_gaps = self.partitions.where(
            F.col("missing_offset").isNotNull()
        ).orderBy("msg_partition")
        errors = [
            f"partition {row.msg_partition} has lost offset {row.missing_offset}; "
            f"{row.refused_count} later messages are refused"
            for row in partitions_with_gaps.collect()
        ]
        for error in errors:
            log.error(error)
        return errors


def read_until_first_gap(messages: DataFrame) -> StrictRead:
    """Find each partition's first offset gap and the messages that precede it."""
    gaps = find_offset_gaps(messages)
    first_gaps = gaps.groupBy("msg_partition").agg(
        F.min("first_lost").alias("missing_offset")
    )
    partition_stats = messages.groupBy("msg_partition").agg(
        F.min("msg_offset").alias("first_offset"), F.count("*").alias("total")
    )
    accepted_count = F.coalesce(
        F.col("missing_offset") - F.col("first_offset"), "total"
    )
    partitions = materialize(
        partition_stats.join(first_gaps, "msg_partition", "left").select(
            "msg_partition",
            "first_offset",
            accepted_count.alias("accepted_count"),
            "missing_offset",
            (F.col("total") - accepted_count).alias("refused_count"),
        )
    )
    end_offsets = collect_offsets_by_partition(
        partitions, F.col("first_offset") + F.col("accepted_count")
    )
    return StrictRead(partitions, messages.where(is_below_offsets(end_offsets)))


def find_mismatched_days(calls: DataFrame, charges: DataFrame) -> DataFrame:
    """Return the customer-days on which the counts of valid calls and charge messages differ."""
    calls_messages = F.col("calls_messages")
    charge_messages = F.col("charge_messages")
    mismatch_type = (
        F.when(charge_messages == 0, "no_charge")
        .when(calls_messages == 0, "no_calls")
        .otherwise("count_differs")
    )
    usage = daily_usage(calls, charges)
    return usage.where(calls_messages != charge_messages).withColumn(
        "finding", mismatch_type
    )
