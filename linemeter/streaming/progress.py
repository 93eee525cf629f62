"""Streaming job monitoring: a persistent log of job starts, completed batches and failures."""

import json
import time
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Literal, Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress

from linemeter.sources.topics import Topic
from linemeter.storage.parquet import ParquetTable
from linemeter.storage.upkeep import TableMaintenance

_OBSERVATION_NAME = "topic_input"
_ENTRY_SCHEMA_TEMPLATE = (
    "job_name STRING, start_no INT, event STRING, batch_id BIGINT, input_rows BIGINT, "
    "first_ts {time}, last_ts {time}, duration_ms BIGINT, error STRING, logged_at {time}"
)
_TIMESTAMP_COLUMNS = ("first_ts", "last_ts", "logged_at")


@dataclass(frozen=True)
class ObservedTopic:
    """A topic wrapper that reports each batch's row count and time range as observed metrics."""

    topic: Topic

    @property
    def spark(self) -> SparkSession:
        """The wrapped topic's Spark session."""
        return self.topic.spark

    def read(self) -> DataFrame:
        """Read all currently available messages as a batch."""
        return self.topic.read()

    def stream(
        self, fail_on_data_loss: bool = True, start: Mapping[int, int] | None = None
    ) -> DataFrame:
        """Read the messages as an observed stream. A query can have only one such stream."""
        return self.topic.stream(fail_on_data_loss, start).observe(
            _OBSERVATION_NAME,
            F.count("*").alias("input_rows"),
            F.unix_micros(F.min("msg_ts")).alias("first_ts"),
            F.unix_micros(F.max("msg_ts")).alias("last_ts"),
        )

    def require_offsets(self, next_offsets: Mapping[int, int]) -> None:
        """Raise if a partition's earliest offset is past the offset a job must resume from."""
        self.topic.require_offsets(next_offsets)

    def from_beginning(self) -> "ObservedTopic":
        """Return this topic configured so that a new job also reads the backlog."""
        return ObservedTopic(self.topic.from_beginning())


@dataclass(frozen=True)
class ProgressEntry:
    """A job lifecycle event. Timestamps are microseconds since the epoch."""

    job_name: str
    start_no: int
    event: Literal["start", "batch", "death"]
    batch_id: int | None = None
    input_rows: int | None = None
    first_ts: int | None = None
    last_ts: int | None = None
    duration_ms: int | None = None
    error: str | None = None
    logged_at: int = field(default_factory=lambda: time.time_ns() // 1000)

    @classmethod
    def of_batch(
        cls, job_name: str, start_no: int, progress: StreamingQueryProgress
    ) -> Self:
        """Create an entry for a completed batch. The time range requires an ``ObservedTopic``."""
        observed = progress.observedMetrics.get(_OBSERVATION_NAME)
        metrics = (
            observed.asDict() if observed else {"input_rows": progress.numInputRows}
        )
        metrics |= {"batch_id": progress.batchId, "duration_ms": progress.batchDuration}
        return cls(job_name, start_no, "batch", **metrics)


@dataclass(frozen=True)
class ProgressLog:
    """Stores progress entries in Parquet rather than the database, so it can log database outages."""

    spark: SparkSession
    folder: str
    upkeep: TableMaintenance = TableMaintenance()

    @property
    def table(self) -> ParquetTable:
        """The log table, with one row per entry."""
        return ParquetTable(
            self.spark, self.folder, _ENTRY_SCHEMA_TEMPLATE.format(time="TIMESTAMP")
        )

    def append(self, entries: Sequence[ProgressEntry]) -> None:
        """Append the entries atomically, periodically compacting the log's small files."""
        if (
            last_batch_id := self.table.last_batch()
        ) is not None and self.upkeep.is_due(last_batch_id):
            self.upkeep.tidy([self.table])
        entries_json = F.lit(json.dumps([asdict(entry) for entry in entries]))
        parsed_entries = F.from_json(
            entries_json,
            f"ARRAY<STRUCT<{_ENTRY_SCHEMA_TEMPLATE.format(time='BIGINT')}>>",
        )
        entries_df = self.spark.range(1, numPartitions=1).select(
            F.inline(parsed_entries)
        )
        self.table.upsert(
            entries_df.withColumns(
                {name: F.timestamp_micros(name) for name in _TIMESTAMP_COLUMNS}
            )
        )

    def starts(self) -> dict[str, int]:
        """Return the number of times each job has been started."""
        return dict(self.table.read().groupBy("job_name").max("start_no").collect())

    def batches(self) -> DataFrame:
        """Return one row per job and completed batch, with the job's cumulative ``total_rows``.

        ``failed_attempts`` counts the job's failures since its previous completed batch. If a batch
        was processed twice, such as after a checkpoint restore, only the first completion counts.
        """
        job_window = Window.partitionBy("job_name")
        # A failure is always the last event of a run, so only count failures from earlier runs.
        prior_runs_window = job_window.orderBy("start_no").rangeBetween(
            Window.unboundedPreceding, -1
        )
        attempt_window = Window.partitionBy("job_name", "batch_id").orderBy("start_no")
        batch_window = job_window.orderBy("batch_id")
        failure_count = F.col("deaths")
        return (
            self.table.read()
            .withColumn(
                "deaths", F.count_if(F.col("event") == "death").over(prior_runs_window)
            )
            .where(F.col("event") == "batch")
            .withColumn("attempt", F.row_number().over(attempt_window))
            .where(F.col("attempt") == 1)
            .select(
                "job_name",
                "batch_id",
                "first_ts",
                "last_ts",
                "duration_ms",
                "input_rows",
                F.sum("input_rows").over(batch_window).alias("total_rows"),
                (failure_count - F.lag(failure_count, 1, 0).over(batch_window))
                .cast("int")
                .alias("failed_attempts"),
                "start_no",
            )
        )
