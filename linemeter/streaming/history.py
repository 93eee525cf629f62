"""Streaming jobs that log one row per micro-batch to track metrics over time.

Each row is labelled with the latest week in its batch. With one batch per week, as a weekly
``Replay`` produces, the log is a weekly history.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linemeter.defaults import TOLERANCE
from linemeter.functions.measures import ChargeBand
from linemeter.functions.periods import utc_week
from linemeter.operators.bands import band_counts, get_mean_baseline
from linemeter.operators.records import charge_value, parse_finite_charges
from linemeter.plans.core import flag_count_aggs
from linemeter.sources.dataset import AVERAGE_SCHEMA
from linemeter.sources.topics import Topic
from linemeter.storage.parquet import ParquetTable
from linemeter.storage.table import Table, TableStore
from linemeter.streaming.runner import SMALL_STATE_CONF, Run, write_batches

# Stored in every log row so that each batch only needs to read the previous row.
_RUNNING_TOTALS_SCHEMA = "charge_total DOUBLE, charge_count BIGINT"


def _latest_week() -> Column:
    return utc_week(F.max("msg_ts")).alias("week_start")


def _running_totals(
    log_table: ParquetTable, batch_id: int, charge: Column
) -> list[Column]:
    """Return aggregates that add a batch's charge sum and count to the previously logged totals."""
    previous_rows = (
        log_table.read_last_batch(before=batch_id)
        .select("charge_total", "charge_count")
        .collect()
    )
    previous_total, previous_count = previous_rows[0] if previous_rows else (0.0, 0)
    return [
        (F.zeroifnull(F.sum(charge)) + previous_total).alias("charge_total"),
        (F.count(charge) + previous_count).alias("charge_count"),
    ]


def _running_mean() -> Column:
    return F.try_divide("charge_total", "charge_count")


def _non_empty_batches(log_table: ParquetTable) -> DataFrame:
    """Read the log, excluding rows from empty batches."""
    return log_table.read().where(F.col("week_start").isNotNull())


@dataclass(frozen=True)
class ChurnTotalsHistory:
    """Logs a snapshot of the cumulative churn totals after each batch."""

    churn: Topic
    folder: str

    @property
    def log(self) -> ParquetTable:
        """The table of per-batch snapshots."""
        schema = "week_start DATE, message_count BIGINT, true_count BIGINT, false_count BIGINT"
        return ParquetTable(self.churn.spark, self.folder, schema)

    def start(self, run: Run) -> StreamingQuery:
        """Start or resume the job."""
        totals = self.churn.stream(fail_on_data_loss=False).agg(
            _latest_week(), F.count("*").alias("message_count"), *flag_count_aggs()
        )
        return write_batches(
            totals, self.log.write_batch, run, [self.log], "complete", SMALL_STATE_CONF
        )

    def result(self) -> DataFrame:
        """Return one row per non-empty batch."""
        return _non_empty_batches(self.log).distinct()


@dataclass(frozen=True)
class BatchAndRunningAverage:
    """Logs each batch's mean charge alongside the running mean across all batches."""

    charges: Topic
    folder: str

    @property
    def log(self) -> ParquetTable:
        """The table of per-batch averages and running totals."""
        schema = f"week_start DATE, message_count BIGINT, batch_avg DOUBLE, {_RUNNING_TOTALS_SCHEMA}"
        return ParquetTable(self.charges.spark, self.folder, schema)

    def start(self, run: Run) -> StreamingQuery:
        """Start or resume the job."""
        charges = self.charges.stream().select("msg_ts", charge_value())
        return write_batches(charges, self._log_batch, run, [self.log])

    def _log_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        charge = F.col("total_day_charge")
        summary_df = batch_df.agg(
            _latest_week(),
            F.count("*").alias("message_count"),
            F.avg(charge).alias("batch_avg"),
            *_running_totals(self.log, batch_id, charge),
        )
        self.log.write_batch(summary_df, batch_id)

    def result(self) -> DataFrame:
        """Return one row per non-empty batch."""
        return _non_empty_batches(self.log).select(
            "week_start",
            "message_count",
            "batch_avg",
            _running_mean().alias("running_avg"),
        )


@dataclass(frozen=True)
class LiveBaselineCounts:
    """Classifies each batch's charges once against the stored mean, then refreshes that mean.

    The baseline table may be seeded with an initial value. Once the first charge arrives, it holds
    the mean of all finite charges the job has processed.
    """

    charges: Topic
    store: TableStore
    folder: str
    baseline_table_name: str = "average"
    tolerance: float = TOLERANCE

    @property
    def baseline(self) -> Table:
        """The table holding the baseline mean."""
        return self.store.table(self.baseline_table_name, AVERAGE_SCHEMA)

    @property
    def log(self) -> ParquetTable:
        """The table of per-batch band counts."""
        count_fields = "above_count BIGINT, below_count BIGINT, within_count BIGINT"
        schema = f"week_start DATE, baseline DOUBLE, {count_fields}, {_RUNNING_TOTALS_SCHEMA}"
        return ParquetTable(self.charges.spark, self.folder, schema)

    def start(self, run: Run) -> StreamingQuery:
        """Start or resume the job."""
        return write_batches(
            parse_finite_charges(self.charges.stream()), self._judge, run, [self.log]
        )

    def _judge(self, batch_df: DataFrame, batch_id: int) -> None:
        charge = F.col("total_day_charge")
        stored_mean = (
            get_mean_baseline(self.baseline.read()) if self.baseline.exists() else None
        )
        baseline = F.lit(stored_mean).cast("double")
        summary_df = batch_df.agg(
            _latest_week(),
            baseline.alias("baseline"),
            *band_counts(charge, ChargeBand.scaled(baseline, self.tolerance)),
            *_running_totals(self.log, batch_id, charge),
        )
        # Write the counts first to keep replays idempotent: if the batch is replayed after the mean
        # was updated, the log keeps its original counts and the mean is reset to the same value.
        self.log.write_batch(summary_df, batch_id)
        mean_df = (
            self.log.read_last_batch()
            .select(_running_mean().alias("avg_value"))
            .dropna()
        )
        if not mean_df.isEmpty():
            self.baseline.replace(mean_df)

    def result(self) -> DataFrame:
        """Return one row per batch containing a finite charge."""
        return _non_empty_batches(self.log).drop("charge_total", "charge_count")
