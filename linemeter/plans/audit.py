"""Reconcile a stored remaining-calls table against its source topic, and optionally repair it."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemeter.defaults import CALL_QUOTA
from linemeter.operators.records import POSITION_COLUMNS, union_by_name
from linemeter.plans.core import remaining_calls
from linemeter.storage.table import Table

log = logging.getLogger(__name__)

FINDING_SCHEMA = (
    "msg_partition INT, msg_offset BIGINT, finding STRING, stored_rows BIGINT, "
    "total_day_calls INT, remaining_calls INT"
)
# The finding for stored rows whose source message is no longer in the topic.
EXPIRED = "expired"

_VALUE_COLUMNS = ("total_day_calls", "remaining_calls")


def find_discrepancies(
    calls: DataFrame, stored_df: DataFrame, quota: int = CALL_QUOTA
) -> DataFrame:
    """Return each position that is not stored exactly once and correctly, with its expected values.

    The ``finding`` is ``missing``, ``repeated``, ``wrong`` or ``expired``. Both sides are unioned
    and aggregated together, so even a million duplicates of a row are counted before the shuffle.
    """
    expected_df = remaining_calls(calls, quota, keep=POSITION_COLUMNS).withColumn(
        "in_topic", F.lit(True)
    )
    actual_df = stored_df.select(
        *POSITION_COLUMNS,
        *(F.col(name).alias(f"stored_{name}") for name in _VALUE_COLUMNS),
    )
    agg_cols = (
        *_VALUE_COLUMNS,
        *(f"stored_{name}" for name in _VALUE_COLUMNS),
        "in_topic",
    )
    positions_df = (
        union_by_name(expected_df, actual_df)
        .groupBy(*POSITION_COLUMNS)
        .agg(
            F.count_if(F.col("in_topic").isNull()).alias("stored_rows"),
            *(F.max(name).alias(name) for name in agg_cols),
        )
    )
    calls_match, remaining_match = (
        F.col(v).eqNullSafe(F.col(f"stored_{v}")) for v in _VALUE_COLUMNS
    )
    finding = (
        F.when(F.col("in_topic").isNull(), EXPIRED)
        .when(F.col("stored_rows") == 0, "missing")
        .when(F.col("stored_rows") > 1, "repeated")
        .when(~(calls_match & remaining_match), "wrong")
    )
    findings_df = positions_df.select(
        *POSITION_COLUMNS, finding.alias("finding"), "stored_rows", *_VALUE_COLUMNS
    )
    return findings_df.where(F.col("finding").isNotNull())


def audit_table(
    calls: DataFrame,
    table: Table,
    findings_table: Table,
    quota: int = CALL_QUOTA,
    repair: bool = False,
) -> DataFrame:
    """Write ``find_discrepancies`` results to ``findings_table``, then optionally repair ``table``.

    Returns the findings for messages still in the topic; after a repair, these carry the table's
    updated values. Rows for expired messages are reported but not deleted. The job that writes the
    table must have consumed all of ``calls`` and be stopped, or pending messages count as missing.
    """
    findings_table.replace(find_discrepancies(calls, table.read(), quota))
    for finding, count in sorted(
        findings_table.read().groupBy("finding").count().collect()
    ):
        log.warning("%s: %d messages are %s", table.location, count, finding)
    repairable_df = findings_table.read().where(F.col("finding") != EXPIRED)
    if not repair or repairable_df.isEmpty():
        return repairable_df
    table.patch(
        repairable_df.select(*POSITION_COLUMNS, *_VALUE_COLUMNS), POSITION_COLUMNS
    )
    return repairable_df.drop(*_VALUE_COLUMNS).join(
        table.read(), list(POSITION_COLUMNS), "left"
    )
