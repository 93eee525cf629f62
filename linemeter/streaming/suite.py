"""Run multiple core jobs in one process, concurrently or sequentially."""

import logging
import struct
from collections.abc import Collection, Mapping
from contextlib import suppress
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linemeter.defaults import (
    ABOVE_LABEL,
    CALL_QUOTA,
    MEAN_CHARGE,
    TOLERANCE,
    UNDER_LABEL,
    WITHIN_LABEL,
)
from linemeter.operators.records import union_by_name
from linemeter.sources.topics import Topic
from linemeter.storage import files
from linemeter.storage.table import TableStore
from linemeter.streaming.core import (
    AverageCharge,
    ChargeBands,
    ChargeCounts,
    ChurnTotals,
    RemainingCallsToCsv,
    RemainingCallsToTable,
    SnapshotJob,
)
from linemeter.streaming.runner import Job, Run

log = logging.getLogger(__name__)

_BAND_COLUMNS = {
    "band_above": ABOVE_LABEL,
    "band_in": WITHIN_LABEL,
    "band_under": UNDER_LABEL,
}


class JobWithOutput(Job, Protocol):
    """A job that exposes its output location."""

    @property
    def output(self) -> str:
        """The location of the output table or directory."""


class JobsFailedError(RuntimeError):
    """Raised when one or more concurrent jobs fail; ``errors`` maps job names to exceptions."""

    def __init__(self, errors: dict[str, Exception]):
        super().__init__(
            "; ".join(f"{name} failed: {error}" for name, error in errors.items())
        )
        self.errors = errors


def require_isolated_jobs(
    spark: SparkSession, jobs: Collection[tuple[JobWithOutput, Run]]
) -> None:
    """Raise if two jobs share a name, a checkpoint or an output."""
    names = [run.name for _, run in jobs]
    if len(set(names)) < len(names):
        raise ValueError(f"each job needs a name of its own: {names}")
    files.require_disjoint_paths(
        {f"the output of {run.name}": job.output for job, run in jobs}
        | {
            f"the checkpoint of {r.name}": files.qualify_path(spark, r.checkpoint)
            for _, r in jobs
        }
    )


def run_concurrently(
    spark: SparkSession, jobs: Collection[tuple[JobWithOutput, Run]]
) -> None:
    """Check that the jobs are isolated, start them all and wait for them to terminate.

    Failures are logged immediately and raised after the bounded jobs have finished. Unbounded jobs
    are then stopped, since waiting for them would hide the failure indefinitely.
    """
    require_isolated_jobs(spark, jobs)
    active_queries, errors = {}, {}
    unbounded_jobs = {run.name for _, run in jobs if run.every}
    try:
        for job, run in jobs:
            try:
                active_queries[run.name] = job.start(run)
            except Exception as error:
                log.error("%s could not start: %s", run.name, error)
                errors[run.name] = error
        while active_queries and not (
            errors and unbounded_jobs.issuperset(active_queries)
        ):
            for name in _await_any_termination(spark, active_queries):
                if error := active_queries.pop(name).exception():
                    log.error("%s has died: %s", name, error)
                    errors[name] = error
    finally:
        for query in active_queries.values():
            query.stop()
    if errors:
        raise JobsFailedError(errors)


def _await_any_termination(
    spark: SparkSession, queries: Mapping[str, StreamingQuery]
) -> list[str]:
    """Block until at least one query terminates, then return the names of all terminated queries."""
    while not (
        terminated := [name for name, query in queries.items() if not query.isActive]
    ):
        # The termination signal is session-wide: other code may trigger it or reset it too early.
        with suppress(StreamingQueryException):
            spark.streams.awaitAnyTermination(timeout=1)
        spark.streams.resetTerminated()
    return terminated


@dataclass(frozen=True)
class CoreJobs:
    """Runs all six core jobs on one set of topics, writing one CSV directory and five tables.

    The band counts use the baseline in ``baseline_table_name``, which these jobs do not modify.
    """

    calls: Topic
    charges: Topic
    churn: Topic
    store: TableStore
    csv_folder: str
    baseline_table_name: str = "stored_average"
    quota: int = CALL_QUOTA
    mean: float = MEAN_CHARGE
    tolerance: float = TOLERANCE

    def jobs(self) -> dict[str, JobWithOutput]:
        """Return the jobs keyed by name."""
        return {
            "remaining_calls_csv": RemainingCallsToCsv(
                self.calls, self.csv_folder, self.quota
            ),
            "remaining_calls_table": RemainingCallsToTable(
                self.calls, self.store, quota=self.quota
            ),
            "churn_totals": ChurnTotals(self.churn, self.store),
            "average_charge": AverageCharge(self.charges, self.store),
            "charge_bands": ChargeBands(
                self.charges, self.store, mean=self.mean, tolerance=self.tolerance
            ),
            "charge_counts": ChargeCounts(
                self.charges,
                self.store,
                baseline_table_name=self.baseline_table_name,
                tolerance=self.tolerance,
            ),
        }

    def planned(self, run: Run) -> dict[str, tuple[JobWithOutput, Run]]:
        """Pair each job with a run that has its own name and checkpoint subdirectory.

        The two append jobs always stop on a failed write, regardless of ``run.on_error``.
        """
        fail_fast_run = replace(run, on_error="stop")
        return {
            name: (
                job,
                (run if isinstance(job, SnapshotJob) else fail_fast_run).part(name),
            )
            for name, job in self.jobs().items()
        }

    def run(self, run: Run) -> None:
        """Run all jobs concurrently."""
        run_concurrently(self.calls.spark, self.planned(run).values())

    def result(self) -> DataFrame:
        """Return a single row of summary metrics from all six outputs."""
        results = {name: job.result() for name, job in self.jobs().items()}
        label_col = F.col("total_day_charge")
        count_col = F.col("count")
        band_counts = [
            F.zeroifnull(F.sum(F.when(label_col == label, count_col))).alias(name)
            for name, label in _BAND_COLUMNS.items()
        ]
        return combine_single_rows(
            results["remaining_calls_csv"].agg(F.count("*").alias("csv_rows")),
            results["remaining_calls_table"].agg(F.count("*").alias("table_rows")),
            results["churn_totals"],
            results["average_charge"],
            results["charge_bands"].agg(*band_counts),
            results["charge_counts"],
        )


@dataclass(frozen=True)
class AverageThenCounts:
    """Stores the mean of all charges so far, then counts the charges in each band around it.

    Counts are valid only for the mean they were computed against, so each mean gets its own
    checkpoint: a later run that changes the mean recounts all charges.
    """

    charges: Topic
    store: TableStore
    tolerance: float = TOLERANCE

    def jobs(self) -> dict[str, SnapshotJob]:
        """Return both jobs by name, in run order. Both read the backlog, so their input matches."""
        charges = self.charges.from_beginning()
        return {
            "average_charge": AverageCharge(charges, self.store),
            "charge_counts": ChargeCounts(
                charges, self.store, tolerance=self.tolerance
            ),
        }

    def run(self, run: Run) -> None:
        """Run each job to completion, with its own checkpoint subdirectory."""
        if run.every:
            raise ValueError("the first job has to end, so it cannot follow its topic")
        average_job, counts_job = self.jobs().values()
        _run_to_completion(average_job, run.part("average_charge"))
        (mean,) = average_job.result().first()
        checkpoint_suffix = "none" if mean is None else struct.pack(">d", mean).hex()
        _run_to_completion(counts_job, run.part(f"charge_counts_{checkpoint_suffix}"))

    def result(self) -> DataFrame:
        """Return a single row with the mean and the three counts."""
        return combine_single_rows(*(job.result() for job in self.jobs().values()))


def _run_to_completion(job: SnapshotJob, run: Run) -> None:
    job.start(run).awaitTermination()
    if not job.table.exists():
        # An empty topic triggers no batch, so create the table that the next job needs.
        job.table.replace(job.result())


def combine_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    combined_df = union_by_name(*single_row_dfs)
    return combined_df.agg(*(F.max(name).alias(name) for name in combined_df.columns))
