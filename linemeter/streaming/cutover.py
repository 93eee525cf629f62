"""Streaming jobs that start mid-topic, from a cutover timestamp resolved to offsets once."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linemeter.defaults import CALL_QUOTA, CUTOVER
from linemeter.functions.literals import is_below_offsets
from linemeter.functions.periods import utc_day
from linemeter.operators.offsets import (
    START_OFFSET_SCHEMA,
    collect_offsets_by_partition,
    find_start_offsets,
)
from linemeter.operators.records import POSITION_COLUMNS, parse_finite_charges
from linemeter.plans.core import remaining_calls
from linemeter.sources.topics import Topic
from linemeter.storage.parquet import ParquetTable
from linemeter.streaming.core import POSITIONED_REMAINING_SCHEMA
from linemeter.streaming.runner import Run, write_batches, write_files
from linemeter.streaming.windows import add_to_totals

# The backfill is stored as the batch preceding the stream's first micro-batch.
_BACKFILL_BATCH_ID = -1


def get_or_create_start_offsets(
    topic: Topic, start_time: datetime, path: str
) -> dict[int, int]:
    """Return each partition's first offset at or after ``start_time``, or its end offset if none.

    The offsets are saved to ``path`` on the first call and never recomputed. The stream processes
    everything from these offsets onward, including late messages with an earlier timestamp.
    """
    offsets_table = ParquetTable(topic.spark, path, START_OFFSET_SCHEMA)
    if not offsets_table.exists():
        offsets_table.replace(find_start_offsets(topic.read(), start_time))
    return collect_offsets_by_partition(offsets_table.read(), F.col("start_offset"))


@dataclass(frozen=True)
class RemainingCallsFrom:
    """Appends the remaining calls for each message from ``moment`` onward, skipping the backlog."""

    calls: Topic
    folder: str
    moment: datetime = CUTOVER
    quota: int = CALL_QUOTA

    def start(self, run: Run) -> StreamingQuery:
        """Start or resume the job."""
        start_offsets = get_or_create_start_offsets(
            self.calls, self.moment, f"{self.folder}/start"
        )
        messages = self.calls.stream(fail_on_data_loss=False, start=start_offsets)
        remaining_df = remaining_calls(messages, self.quota, keep=POSITION_COLUMNS)
        return write_files(remaining_df, f"{self.folder}/rows", run)

    def result(self) -> DataFrame:
        """Return one row per consumed message."""
        reader = self.calls.spark.read.schema(POSITIONED_REMAINING_SCHEMA)
        return reader.parquet(f"{self.folder}/rows")


@dataclass(frozen=True)
class BackfilledDailyCharges:
    """Backfills charges before ``moment`` in one batch, then streams the rest to the same table."""

    charges: Topic
    folder: str
    moment: datetime = CUTOVER

    @property
    def days(self) -> ParquetTable:
        """The table of daily charge totals."""
        schema = "usage_day DATE, history_count BIGINT, live_count BIGINT, total DOUBLE"
        return ParquetTable(
            self.charges.spark, f"{self.folder}/days", schema, key=("usage_day",)
        )

    def start(self, run: Run) -> StreamingQuery:
        """Run the backfill if it has not run yet, then start or resume the stream."""
        start_offsets = get_or_create_start_offsets(
            self.charges, self.moment, f"{self.folder}/start"
        )
        if not self.days.exists():
            backfill_df = self.charges.read().where(is_below_offsets(start_offsets))
            self.days.write_batch(
                _aggregate_daily_charges(backfill_df, "history_count"),
                _BACKFILL_BATCH_ID,
            )
        return write_batches(
            self.charges.stream(start=start_offsets), self._merge, run, [self.days]
        )

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        add_to_totals(
            self.days, _aggregate_daily_charges(batch_df, "live_count"), batch_id
        )

    def result(self) -> DataFrame:
        """Return the backfill count, live count and overall mean per day with a finite charge."""
        mean = F.col("total") / (F.col("history_count") + F.col("live_count"))
        return self.days.read().withColumn("avg_value", mean).drop("total")


def _aggregate_daily_charges(messages: DataFrame, count_column: str) -> DataFrame:
    zero = F.lit(0).cast("bigint")
    total = F.sum("total_day_charge").alias("total")
    counts = {"history_count": zero, "live_count": zero} | {count_column: F.count("*")}
    return (
        parse_finite_charges(messages)
        .groupBy(utc_day(F.col("msg_ts")).alias("usage_day"))
        .agg(*(count.alias(name) for name, count in counts.items()), total)
    )
