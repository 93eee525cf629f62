"""The six core jobs: remaining calls (two sinks), churn totals, mean charge and two band counts.

Jobs that produce or consume the baseline fail on data loss, because a silently incorrect baseline
would propagate downstream. The other jobs skip expired input and continue.
"""

import json
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linemeter.defaults import CALL_QUOTA, MEAN_CHARGE, TOLERANCE
from linemeter.functions.measures import ChargeBand
from linemeter.functions.periods import utc_day
from linemeter.operators.bands import Baselines, attach_baseline, band_counts
from linemeter.operators.offsets import collect_offsets_by_partition
from linemeter.operators.records import (
    CHARGE_RECORD_SCHEMA,
    POSITION_COLUMNS,
    parse_records,
)
from linemeter.plans import core
from linemeter.sources.dataset import AVERAGE_SCHEMA
from linemeter.sources.pending import require_pending_files
from linemeter.sources.topics import MESSAGE_SCHEMA, Topic
from linemeter.storage import csv, files
from linemeter.storage.parquet import empty_frame
from linemeter.storage.table import Table, TableStore
from linemeter.streaming.runner import Run, write_batches, write_files, write_snapshots

REMAINING_SCHEMA = "total_day_calls INT, remaining_calls INT"
POSITIONED_REMAINING_SCHEMA = (
    f"msg_partition INT, msg_offset BIGINT, {REMAINING_SCHEMA}"
)
CHURN_TOTALS_SCHEMA = "true_count BIGINT, false_count BIGINT"
CHARGE_BANDS_SCHEMA = "total_day_charge STRING, count BIGINT"
CHARGE_COUNTS_SCHEMA = "above_count BIGINT, below_count BIGINT, within_count BIGINT"


@dataclass(frozen=True)
class RemainingCallsToCsv:
    """Appends each message's calls and remaining quota to a CSV directory.

    ``extras`` adds columns from ``csv.EXTRA_COLUMNS``: the partition and offset allow the row order
    to be restored, and the usage day enables compaction.
    """

    calls: Topic
    folder: str
    quota: int = CALL_QUOTA
    extras: tuple[str, ...] = ()

    def __post_init__(self):
        csv.require_known_extras(self.extras)

    @property
    def output(self) -> str:
        """The output location."""
        return files.qualify_path(self.calls.spark, self.folder)

    def start(self, run: Run) -> StreamingQuery:
        """Start or resume the job."""
        messages = self.calls.stream(fail_on_data_loss=False)
        dated_df = messages.withColumn("usage_day", utc_day(F.col("msg_ts")))
        remaining_df = core.remaining_calls(dated_df, self.quota, keep=self.extras)
        header_cols = (F.col(name.lower()).alias(name) for name in csv.HEADER)
        output_df = remaining_df.select(*header_cols, *self.extras)
        return write_files(output_df, self.folder, run, "csv", csv.WRITE_OPTIONS)

    def result(self) -> DataFrame:
        """Return the rows committed so far."""
        return csv.read_remaining_calls(self.calls.spark, self.folder, self.extras)


@dataclass(frozen=True)
class RemainingCallsToTable:
    """Appends each message's position, calls and remaining quota to a table, exactly once."""

    calls: Topic
    store: TableStore
    table_name: str = "remaining_calls"
    quota: int = CALL_QUOTA

    @property
    def table(self) -> Table:
        """The output table."""
        return self.store.table(self.table_name, POSITIONED_REMAINING_SCHEMA)

    @property
    def output(self) -> str:
        """The output location."""
        return self.table.location

    def start(self, run: Run) -> StreamingQuery:
        """Start or resume the job."""
        messages = self.calls.stream(fail_on_data_loss=False)
        remaining_df = core.remaining_calls(messages, self.quota, keep=POSITION_COLUMNS)
        return write_batches(remaining_df, self.table.write_batch, run, [self.table])

    def result(self) -> DataFrame:
        """Return the rows committed so far."""
        if self.table.exists():
            return self.table.read()
        return empty_frame(self.calls.spark, POSITIONED_REMAINING_SCHEMA)


@dataclass(frozen=True)
class SnapshotJob(ABC):
    """Maintains a running aggregate of a topic in a table that is overwritten after each batch."""

    topic: Topic
    store: TableStore
    table_name: str

    schema: ClassVar[str]

    @abstractmethod
    def aggregate(self, messages: DataFrame) -> DataFrame:
        """Aggregate a static or streaming DataFrame of messages."""

    @property
    def table(self) -> Table:
        """The output table."""
        return self.store.table(self.table_name, self.schema)

    @property
    def output(self) -> str:
        """The output location."""
        return self.table.location

    def start(self, run: Run) -> StreamingQuery:
        """Start or resume the job."""
        messages = self.topic.stream(fail_on_data_loss=False)
        return write_snapshots(self.aggregate(messages), self.table, run)

    def result(self) -> DataFrame:
        """Return the latest snapshot, or the aggregate of empty input if there is none yet."""
        if self.table.exists():
            return self.table.read()
        return self.aggregate(empty_frame(self.topic.spark, MESSAGE_SCHEMA))


@dataclass(frozen=True)
class StrictSnapshotJob(SnapshotJob):
    """A snapshot job that fails if input is lost before it is read.

    Partial aggregates are kept per topic partition, along with the last offset they cover. The next
    offsets are saved after each batch, and the topic must still retain them on restart and whenever
    a batch advances past them. The check runs before the batch is committed, and a failure stops
    the job regardless of its ``on_error`` setting.
    """

    @abstractmethod
    def by_partition(self, messages: DataFrame) -> DataFrame:
        """Compute the partial aggregate and ``last_offset`` for each ``msg_partition``."""

    @abstractmethod
    def total(self, partitions: DataFrame) -> DataFrame:
        """Combine the partial aggregates into the final result."""

    def aggregate(self, messages: DataFrame) -> DataFrame:
        return self.total(self.by_partition(messages))

    def start(self, run: Run) -> StreamingQuery:
        """Start or resume the job."""
        spark = self.topic.spark
        offsets_path = f"{run.checkpoint}/next_offsets.json"
        saved_offsets = dict(json.loads(files.read_text(spark, offsets_path) or "[]"))
        require_pending_files(spark, run.checkpoint)
        self.topic.require_offsets(saved_offsets)

        def finalize_batch(partitions: DataFrame) -> DataFrame:
            offsets = collect_offsets_by_partition(partitions, F.col("last_offset") + 1)
            if saved_offsets:
                require_pending_files(spark, run.checkpoint)
            self.topic.require_offsets(
                {p: n for p, n in saved_offsets.items() if offsets.get(p) != n}
            )
            files.write_bytes(
                spark,
                offsets_path,
                json.dumps([*offsets.items()]).encode(),
                overwrite=True,
            )
            saved_offsets.update(offsets)
            return self.total(partitions)

        partials_df = self.by_partition(self.topic.stream(fail_on_data_loss=True))
        return write_snapshots(partials_df, self.table, run, finalize_batch)


@dataclass(frozen=True)
class ChurnTotals(SnapshotJob):
    """Maintains the counts of ``True`` and ``False`` churn messages."""

    table_name: str = "churn_counts"

    schema = CHURN_TOTALS_SCHEMA

    def aggregate(self, messages: DataFrame) -> DataFrame:
        return core.churn_totals(messages)


@dataclass(frozen=True)
class AverageCharge(StrictSnapshotJob):
    """Maintains the running mean of all charges, which other jobs use as their baseline."""

    table_name: str = "average"

    schema = AVERAGE_SCHEMA

    def by_partition(self, messages: DataFrame) -> DataFrame:
        charges_df = parse_records(
            messages, CHARGE_RECORD_SCHEMA, keep=POSITION_COLUMNS
        )
        aggs = F.sum("total_day_charge").alias("total"), F.count(
            "total_day_charge"
        ).alias("count")
        return _aggregate_by_partition(charges_df, *aggs)

    def total(self, partitions: DataFrame) -> DataFrame:
        return partitions.agg(
            F.try_divide(F.sum("total"), F.sum("count")).alias("avg_value")
        )


@dataclass(frozen=True)
class ChargeBands(SnapshotJob):
    """Maintains the message count for each band around a fixed mean."""

    table_name: str = "charge"
    mean: float = MEAN_CHARGE
    tolerance: float = TOLERANCE

    schema = CHARGE_BANDS_SCHEMA

    def aggregate(self, messages: DataFrame) -> DataFrame:
        return core.charge_bands(messages, self.mean, self.tolerance, ordered=False)

    def result(self) -> DataFrame:
        """Return the latest snapshot sorted by band label, as tables do not preserve row order."""
        return super().result().orderBy("total_day_charge")


@dataclass(frozen=True)
class ChargeCounts(StrictSnapshotJob):
    """Maintains the counts of charges above, below and within the band around a stored mean.

    The mean is read at startup and stays fixed until the job is restarted.
    """

    table_name: str = "percentage_data"
    baseline_table_name: str = "average"
    tolerance: float = TOLERANCE

    schema = CHARGE_COUNTS_SCHEMA

    def by_partition(self, messages: DataFrame) -> DataFrame:
        baseline_table = self.store.table(self.baseline_table_name, AVERAGE_SCHEMA)
        if not baseline_table.exists():
            raise ValueError(f"there is no baseline table at {baseline_table.location}")
        charges_df = parse_records(
            messages, CHARGE_RECORD_SCHEMA, keep=POSITION_COLUMNS
        )
        enriched_df = attach_baseline(charges_df, Baselines.pin(baseline_table.read()))
        band = ChargeBand.scaled(F.col("avg_value"), self.tolerance)
        return _aggregate_by_partition(
            enriched_df, *band_counts(F.col("total_day_charge"), band)
        )

    def total(self, partitions: DataFrame) -> DataFrame:
        counts_df = partitions.drop("msg_partition", "last_offset")
        return counts_df.agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in counts_df.columns)
        )


def _aggregate_by_partition(df: DataFrame, *aggs: Column) -> DataFrame:
    return df.groupBy("msg_partition").agg(
        F.max("msg_offset").alias("last_offset"), *aggs
    )
