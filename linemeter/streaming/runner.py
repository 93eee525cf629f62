"""Helpers for starting streaming queries: names, checkpoints, triggers and write error handling."""

import logging
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linemeter.storage import files
from linemeter.storage.table import Table
from linemeter.storage.upkeep import TableMaintenance
from linemeter.storage.workspace import cached

log = logging.getLogger(__name__)

BatchWriter = Callable[[DataFrame, int], None]

# Prevents jobs started concurrently from inheriting or restoring each other's config overrides.
_START_LOCK = threading.Lock()

# For state with only a few rows. Each state partition costs a task and a checkpoint file per batch,
# and the partition count is fixed when the checkpoint is first written.
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
SMALL_STATE_CONF = {_SHUFFLE_PARTITIONS_KEY: "1"}

# For state that grows with customers or messages: off-heap RocksDB with changelog checkpointing.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local disk, Spark's default checkpoint file manager spawns several processes per rename.
_FILE_MANAGER_KEY = "spark.sql.streaming.checkpointFileManagerClass"
_FILE_SYSTEM_MANAGER_CLASS = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def period_state_conf(spark: SparkSession) -> dict[str, str]:
    """Return the config for hourly or daily state, which fits in a few partitions at any scale."""
    return {
        _SHUFFLE_PARTITIONS_KEY: str(
            min(int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), 16)
        )
    }


class WriteFailure(NamedTuple):
    """Details of a failed batch write."""

    job: str
    batch_id: int
    error: Exception


@dataclass(frozen=True)
class Run:
    """Run configuration for a streaming job.

    ``every`` is a processing-time trigger interval, such as ``"10 seconds"``. Without it, the job
    processes the available data and stops. A failed write is logged, passed to the ``report``
    callback and then handled according to ``on_error``. Only jobs that overwrite a snapshot may
    ``continue``, because their next batch repairs the table; any other job would lose the batch.
    If ``upkeep`` is set, the job also runs file maintenance on the Parquet tables it writes.
    """

    name: str
    checkpoint: str
    every: str | None = None
    on_error: Literal["stop", "continue"] = "stop"
    report: Callable[[WriteFailure], None] | None = None
    upkeep: TableMaintenance | None = None

    def __post_init__(self):
        if self.on_error not in ("stop", "continue"):
            raise ValueError(
                f"on_error must be 'stop' or 'continue', not {self.on_error!r}"
            )

    def part(self, name: str) -> "Run":
        """Return a copy of this configuration for a sub-job, with its own name and checkpoint."""
        return replace(
            self, name=f"{self.name}_{name}", checkpoint=f"{self.checkpoint}/{name}"
        )


class Job(Protocol):
    """A streaming job with its sources, sinks and parameters already configured."""

    def start(self, run: Run) -> StreamingQuery:
        """Start the job, or resume it from the run's checkpoint."""

    def result(self) -> DataFrame:
        """Return the output the job has written so far."""


def drain(job: Job, run: Run) -> DataFrame:
    """Run the job until it terminates and return its output."""
    job.start(run).awaitTermination()
    return job.result()


def write_snapshots(
    aggregate_df: DataFrame,
    table: Table,
    run: Run,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Apply ``transform`` to a small streaming aggregate and overwrite the table on each batch."""

    def write_snapshot(snapshot_df: DataFrame, batch_id: int) -> None:
        with cached(snapshot_df):
            # Materialize before writing so that the state advances even if the write fails.
            snapshot_df.count()
            output_df = transform(snapshot_df)
            with _report_write_failures(
                run, batch_id, swallow=run.on_error == "continue"
            ):
                table.replace(output_df)
        if run.upkeep and run.upkeep.is_due(batch_id):
            run.upkeep.tidy([table])

    writer = aggregate_df.writeStream.outputMode("complete").foreachBatch(
        write_snapshot
    )
    return _start(aggregate_df.sparkSession, writer, run, SMALL_STATE_CONF)


def write_batches(
    stream_df: DataFrame,
    batch_writer: BatchWriter,
    run: Run,
    tables: Sequence[Table],
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Pass each micro-batch to ``batch_writer``, which writes it to ``tables`` by batch ID.

    A failed write stops the query before the batch is committed, so a restart replays it.
    """
    spark = stream_df.sparkSession
    _require_stop_on_error(run)
    if _is_new_checkpoint(spark, run):
        for table in tables:
            # A new checkpoint restarts batch IDs at 0, so new batches would look like replays.
            if (last_batch_id := table.last_batch()) is not None and last_batch_id >= 0:
                raise ValueError(
                    f"{table.location} was written under another checkpoint"
                )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with _report_write_failures(run, batch_id, swallow=False):
            batch_writer(batch_df, batch_id)
        if run.upkeep and run.upkeep.is_due(batch_id):
            run.upkeep.tidy(tables)

    return _start(
        spark,
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        run,
        settings,
    )


def write_changes(
    aggregate_df: DataFrame, table: Table, run: Run, settings: Mapping[str, str]
) -> StreamingQuery:
    """Write the rows of a streaming aggregate that changed in each batch, using update mode."""
    return write_batches(
        aggregate_df, table.write_batch, run, [table], "update", settings
    )


def write_files(
    stream_df: DataFrame,
    path: str,
    run: Run,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Append the stream to ``path`` with Spark's file sink, which commits each batch exactly once."""
    spark = stream_df.sparkSession
    _require_stop_on_error(run)
    files.require_disjoint_paths(
        {
            "the output": files.qualify_path(spark, path),
            "the checkpoint": files.qualify_path(spark, run.checkpoint),
        }
    )
    if _is_new_checkpoint(spark, run) and files.exists(
        spark, f"{path}/_spark_metadata/[0-9]*"
    ):
        raise ValueError(f"{path} was written under another checkpoint")
    writer = stream_df.writeStream.format(file_format).options(
        path=path, **(options or {})
    )
    return _start(spark, writer, run, settings=None)


def _is_new_checkpoint(spark: SparkSession, run: Run) -> bool:
    return not files.exists(spark, f"{run.checkpoint}/offsets/[0-9]*")


def _require_stop_on_error(run: Run) -> None:
    if run.on_error != "stop":
        raise ValueError(
            f"{run.name} would lose a batch by continuing after a failed write"
        )


@contextmanager
def _report_write_failures(run: Run, batch_id: int, swallow: bool) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        log.error("%s could not store batch %d: %s", run.name, batch_id, error)
        if run.report:
            run.report(WriteFailure(run.name, batch_id, error))
        if not swallow:
            raise


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    run: Run,
    settings: Mapping[str, str] | None,
) -> StreamingQuery:
    """Start the query with its own config overrides; a query copies the session config on start."""
    settings = dict(settings or {})
    if files.is_local(spark, run.checkpoint):
        settings[_FILE_MANAGER_KEY] = spark.conf.get(
            _FILE_MANAGER_KEY, _FILE_SYSTEM_MANAGER_CLASS
        )
    trigger = {"processingTime": run.every} if run.every else {"availableNow": True}
    writer = writer.queryName(run.name).trigger(**trigger)
    with _START_LOCK, _override_conf(spark, settings):
        return writer.start(checkpointLocation=run.checkpoint)


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
