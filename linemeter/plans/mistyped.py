"""Fuzzy matching of mistyped message keys to subscribers by edit distance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemeter.operators.records import filter_keyed, union_by_name
from linemeter.operators.similarity import find_nearest_values
from linemeter.storage.workspace import write_scratch_table

PROPOSAL_SCHEMA = (
    "key_hex STRING, message_count BIGINT, edit_distance INT, candidate_count BIGINT, "
    "proposed_customer STRING"
)


def propose_key_corrections(
    topics: Sequence[DataFrame], subscribers: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return one row per message key not in the subscriber table, with its nearest match.

    Keys are compared as bytes, so case and whitespace differences count as edits. ``edit_distance``
    is null if no subscriber is within ``max_edits``. A customer is proposed only if the nearest
    match is unique.
    """
    subscriber_keys = subscribers.select(
        F.col("customer_key").cast("binary").alias("sought")
    )
    message_keys = union_by_name(
        *(filter_keyed(messages).select("msg_key") for messages in topics)
    ).toDF("sought")
    key_counts = message_keys.groupBy("sought").agg(F.count("*").alias("message_count"))
    unmatched_keys = write_scratch_table(
        key_counts.join(subscriber_keys, "sought", "left_anti"), "unknown-keys"
    )
    nearest_matches = find_nearest_values(
        unmatched_keys.select("sought"), subscriber_keys, max_edits
    )
    return unmatched_keys.join(nearest_matches, "sought", "left").select(
        F.hex("sought").alias("key_hex"),
        "message_count",
        F.col("distance").alias("edit_distance"),
        F.zeroifnull("count").alias("candidate_count"),
        F.when(F.col("count") == 1, F.col("known").cast("string")).alias(
            "proposed_customer"
        ),
    )
