"""Erasure of churned customers' personal data, preserving their usage for aggregate reports.

Subscriber records and roster lines are deleted. Messages are retained with a null key, and usage
payloads are truncated to their first field. Keys are compared after trimming and ASCII case folding.
"""

import logging
import string
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemeter.defaults import CUTOVER
from linemeter.functions.payload import decode_bytewise, first_field, trim_padding
from linemeter.functions.periods import timestamp_literal
from linemeter.operators.records import (
    POSITION_COLUMNS,
    flag_value,
    message_text,
    union_by_name,
)
from linemeter.operators.skew import salted_lookup_join
from linemeter.sources.dataset import ROSTER_LINE_SCHEMA, SUBSCRIBER_SCHEMA
from linemeter.sources.topics import MESSAGE_SCHEMA
from linemeter.storage import files
from linemeter.storage.parquet import ParquetTable
from linemeter.storage.workspace import cached

log = logging.getLogger(__name__)

CHURN_TOPIC = "churn_topic"
USAGE_TOPICS = (
    "calls_topic",
    "charge_topic",
    "partner_calls_topic",
    "partner_charge_topic",
)
# Listed in erasure order. The churn topic is last so a retry after a failure finds the same keys.
SCHEMAS = {
    "subscribers": SUBSCRIBER_SCHEMA,
    "roster_lines": ROSTER_LINE_SCHEMA,
    **dict.fromkeys([*USAGE_TOPICS, CHURN_TOPIC], MESSAGE_SCHEMA),
}


class ErasureIncompleteError(RuntimeError):
    """Raised when erasure succeeded but ``folders`` of superseded table versions remain on disk."""

    def __init__(self, folders: list[str]):
        folder_list = "".join(f"\n{folder}" for folder in folders)
        super().__init__(
            f"personal data remains until these folders are removed:{folder_list}"
        )
        self.folders = folders


@dataclass(frozen=True)
class CustomerData:
    """A folder containing one ``ParquetTable`` per entry in ``SCHEMAS``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> ParquetTable:
        """Return the stored table with the given name."""
        return ParquetTable(self.spark, f"{self.folder}/{name}", SCHEMAS[name])

    def erase(self, cutoff: datetime = CUTOVER) -> dict[str, int]:
        """Erase customers who churned before the cutoff and have not returned; verify each table.

        Returns the number of rows deleted or redacted per table. The erased keys are never written
        anywhere. Superseded table versions are deleted immediately if this process wrote them. The
        library deletes nothing else, so any other versions raise ``ErasureIncompleteError`` on
        every run until they are removed.
        """
        counts, leftover_paths = {}, []
        with cached(
            find_keys_to_erase(self.table(CHURN_TOPIC).read(), cutoff)
        ) as keys_to_erase:
            for name in SCHEMAS:
                table, mark_rows = self.table(name), partial(
                    _MARKERS_BY_TABLE.get(name, _mark_messages), due=keys_to_erase
                )
                counts[name] = _count_due(table, mark_rows)
                if counts[name]:
                    table.rewrite(lambda df: _redact_personal_data(name, mark_rows(df)))
                    if remaining := _count_due(table, mark_rows):
                        raise RuntimeError(
                            f"{remaining} rows of {name} still name a due customer"
                        )
                log.info("%s: %d rows erased", name, counts[name])
        for table in map(self.table, SCHEMAS):
            table.settle()
            leftover_paths += table.remove_superseded()
        # Version manifest files only list folders and contain no row data, so ignore them.
        if folders := [
            path for path in leftover_paths if not files.is_file(self.spark, path)
        ]:
            raise ErasureIncompleteError(folders)
        return counts

    def summary(self, erased_counts: Mapping[str, int]) -> DataFrame:
        """Return each table's erased row count and its current row, null-key and byte counts."""

        def summarize_table(name: str) -> DataFrame:
            message_aggs = (
                F.count_if(F.col("msg_key").isNull()).alias("keyless_count"),
                F.zeroifnull(F.sum(F.length("msg_value"))).alias("value_bytes"),
            )
            return (
                self.table(name)
                .read()
                .agg(
                    F.lit(name).alias("source_table"),
                    F.lit(erased_counts[name]).cast("bigint").alias("erased_count"),
                    F.count("*").alias("row_count"),
                    *(message_aggs if SCHEMAS[name] == MESSAGE_SCHEMA else ()),
                )
            )

        return union_by_name(*map(summarize_table, SCHEMAS))


def find_keys_to_erase(churn: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each ``plain_key`` with a ``True`` flag before the cutoff and no ``False`` since."""
    last_churned_at = F.max(
        F.when(
            flag_value() & (F.col("msg_ts") < timestamp_literal(cutoff)),
            F.col("msg_ts"),
        )
    )
    last_active_at = F.max(F.when(~flag_value(), F.col("msg_ts")))
    is_due = last_churned_at.isNotNull() & F.coalesce(
        last_active_at < last_churned_at, F.lit(True)
    )
    customers = churn.groupBy(_normalize_raw_key(F.col("msg_key"))).agg(
        is_due.alias("is_due")
    )
    return customers.where(F.col("is_due") & (F.col("plain_key") != ""))


def _normalize_key(key: Column) -> Column:
    lowercased = F.translate(
        trim_padding(key), string.ascii_uppercase, string.ascii_lowercase
    )
    return lowercased.alias("plain_key")


def _normalize_raw_key(key: Column) -> Column:
    return _normalize_key(decode_bytewise(key))


def _mark_messages(messages: DataFrame, due: DataFrame) -> DataFrame:
    return salted_lookup_join(
        messages.select("*", _normalize_raw_key(F.col("msg_key"))),
        due,
        ["plain_key"],
        POSITION_COLUMNS,
    )


def _mark_subscribers(subscribers: DataFrame, due: DataFrame) -> DataFrame:
    return subscribers.select("*", _normalize_raw_key(F.col("customer_key"))).join(
        due, "plain_key", "left"
    )


def _mark_roster(lines: DataFrame, due: DataFrame) -> DataFrame:
    line_key = ["file_id", "line_no"]
    fields = F.explode(F.split(decode_bytewise(F.col("line_text")), "[;,]")).alias(
        "field"
    )
    candidate_keys = lines.select(*line_key, fields).select(
        *line_key, _normalize_key(F.col("field"))
    )
    matched_lines = (
        salted_lookup_join(candidate_keys, due, ["plain_key"], line_key, "inner")
        .select(*line_key, "is_due")
        .distinct()
    )
    return lines.join(matched_lines, line_key, "left")


_MARKERS_BY_TABLE = {"subscribers": _mark_subscribers, "roster_lines": _mark_roster}


def _count_due(table: ParquetTable, mark_rows: Callable[[DataFrame], DataFrame]) -> int:
    return mark_rows(table.read()).where("is_due").count()


def _redact_personal_data(table_name: str, marked_df: DataFrame) -> DataFrame:
    is_due = F.col("is_due").isNotNull()
    if SCHEMAS[table_name] != MESSAGE_SCHEMA:
        return marked_df.where(~is_due)
    redacted_columns = {"msg_key": F.when(~is_due, F.col("msg_key"))}
    if table_name != CHURN_TOPIC:
        truncated_payload = first_field(message_text()).cast("binary")
        redacted_columns["msg_value"] = F.when(is_due, truncated_payload).otherwise(
            F.col("msg_value")
        )
    return marked_df.withColumns(redacted_columns)
