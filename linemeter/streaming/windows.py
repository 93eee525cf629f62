"""Streaming aggregations by hour, day or week of event time, updated as late messages arrive.

They set no watermark, so no message is dropped. Their state is one small row per period.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linemeter.defaults import MEAN_CHARGE, TOLERANCE
from linemeter.functions.measures import ChargeBand
from linemeter.functions.payload import is_finite
from linemeter.functions.periods import (
    DAY,
    to_micros,
    micros_between,
    utc_day,
    utc_hour,
)
from linemeter.operators.offsets import (
    HIGH_WATER_MARK_SCHEMA,
    get_high_water_marks,
    require_offset_order,
    with_arrival_time,
)
from linemeter.operators.records import (
    EVENT_ORDER,
    charge_value,
    parse_churn_flags,
    customer,
    parse_finite_charges,
    union_by_name,
)
from linemeter.sources.topics import Topic
from linemeter.storage.parquet import ParquetTable
from linemeter.storage.workspace import cached
from linemeter.streaming.runner import (
    Run,
    period_state_conf,
    write_batches,
    write_changes,
)


@dataclass(frozen=True)
class HourlyChargeBands:
    """Maintains the hourly mean charge and the counts above, within and below the charge band."""

    charges: Topic
    folder: str
    mean: float = MEAN_CHARGE
    tolerance: float = TOLERANCE

    @property
    def table(self) -> ParquetTable:
        """The hourly aggregates, upserted as they change."""
        band_fields = "band_above BIGINT, band_in BIGINT, band_under BIGINT"
        schema = f"hour_start TIMESTAMP, avg_value DOUBLE, {band_fields}"
        return ParquetTable(
            self.charges.spark, self.folder, schema, key=("hour_start",)
        )

    def start(self, run: Run) -> StreamingQuery:
        """Start or resume the job."""
        charge = F.col("total_day_charge")
        band = ChargeBand.around(self.mean, self.tolerance)
        hourly_df = (
            parse_finite_charges(self.charges.stream())
            .groupBy(utc_hour(F.col("msg_ts")).alias("hour_start"))
            .agg(
                F.avg(charge).alias("avg_value"),
                F.count_if(band.above(charge)).alias("band_above"),
                F.count_if(band.within(charge)).alias("band_in"),
                F.count_if(~band.above(charge) & ~band.within(charge)).alias(
                    "band_under"
                ),
            )
        )
        return write_changes(
            hourly_df, self.table, run, period_state_conf(self.charges.spark)
        )

    def result(self) -> DataFrame:
        """Return one row for each hour that has a finite charge."""
        return self.table.read()


@dataclass(frozen=True)
class SlidingChurnRate:
    """Maintains churn flag counts over sliding windows of ``days`` days, starting each midnight."""

    churn: Topic
    folder: str
    days: int = 7

    @property
    def table(self) -> ParquetTable:
        """The window aggregates, upserted as they change."""
        schema = "window_start DATE, true_count BIGINT, false_count BIGINT, true_share DOUBLE"
        return ParquetTable(
            self.churn.spark, self.folder, schema, key=("window_start",)
        )

    def start(self, run: Run) -> StreamingQuery:
        """Start or resume the job."""
        churned = F.col("churned")
        windowed_df = (
            parse_churn_flags(self.churn.stream())
            .groupBy(F.window("msg_ts", f"{self.days} days", "1 day"))
            .agg(
                F.count_if(churned).alias("true_count"),
                F.count_if(~churned).alias("false_count"),
            )
            .withColumn("window_start", utc_day(F.col("window.start")))
            .withColumn(
                "true_share",
                F.col("true_count") / (F.col("true_count") + F.col("false_count")),
            )
        )
        return write_changes(
            windowed_df, self.table, run, period_state_conf(self.churn.spark)
        )

    def result(self) -> DataFrame:
        """Return one row for each window that has a churn flag."""
        return self.table.read()


def add_to_totals(table: ParquetTable, increments_df: DataFrame, batch_id: int) -> None:
    """Add a batch's increments to a keyed table of running totals. Replays are idempotent.

    A key may have many increments. A single aggregation sums them and finds its latest totals.
    """
    is_increment = F.col("_written").isNull()

    def updated_total(name: str) -> Column:
        previous = F.max_by(name, "_written")
        delta = F.sum(F.when(is_increment, F.col(name)))
        return F.coalesce(previous + delta, previous, delta).alias(name)

    total_cols = [
        updated_total(name) for name in table.columns if name not in table.key
    ]
    df = union_by_name(
        table.read_writes(increments_df, "_written", before=batch_id), increments_df
    )
    totals_df = df.groupBy(*table.key).agg(
        *total_cols, F.bool_or(is_increment).alias("_changed")
    )
    table.write_batch(totals_df.where("_changed"), batch_id)


@dataclass(frozen=True)
class DailyChargesWithCutoff:
    """Maintains daily mean charges and routes late charges to a side output.

    A message is late if an earlier message in its partition has a timestamp more than ``allowed``
    after its own. Spark's watermark would drop such messages, and would make lateness depend on
    batch boundaries and on other partitions. Each partition must arrive in offset order, as it does
    from Kafka; the job fails if offsets move backwards between batches.
    """

    charges: Topic
    folder: str
    allowed: timedelta = DAY

    @property
    def days(self) -> ParquetTable:
        """The running totals for each day."""
        schema = "usage_day DATE, on_time_count BIGINT, on_time_total DOUBLE, late_count BIGINT"
        return ParquetTable(
            self.charges.spark, f"{self.folder}/days", schema, key=("usage_day",)
        )

    @property
    def late(self) -> ParquetTable:
        """The side output of late charges, each written exactly once."""
        metadata_fields = (
            "msg_partition INT, msg_offset BIGINT, customer STRING, msg_ts TIMESTAMP"
        )
        schema = f"{metadata_fields}, total_day_charge DOUBLE"
        return ParquetTable(self.charges.spark, f"{self.folder}/late", schema)

    @property
    def clocks(self) -> ParquetTable:
        """The high-water marks of each partition: its latest timestamp and highest offset."""
        return ParquetTable(
            self.charges.spark, f"{self.folder}/clocks", HIGH_WATER_MARK_SCHEMA
        )

    def start(self, run: Run) -> StreamingQuery:
        """Start or resume the job."""
        messages_df = self.charges.stream().select(
            customer(), *EVENT_ORDER, charge_value()
        )
        return write_batches(
            messages_df, self._sort_out, run, [self.days, self.late, self.clocks]
        )

    def _sort_out(self, batch_df: DataFrame, batch_id: int) -> None:
        if (
            last_batch_id := self.clocks.last_batch()
        ) is not None and batch_id <= last_batch_id:
            return
        charge = F.col("total_day_charge")
        is_late = F.col("is_late")
        lateness = micros_between(F.col("msg_ts"), F.col("arrival"))
        high_water_df = self.clocks.read_last_batch()
        with cached(batch_df):
            if last_batch_id is not None:
                require_offset_order(batch_df, high_water_df)
            flagged_df = (
                with_arrival_time(batch_df, high_water_df)
                .where(is_finite(charge))
                .withColumn("is_late", lateness > to_micros(self.allowed))
            )
            with cached(flagged_df):
                self.late.write_batch(flagged_df.where(is_late), batch_id)
                increments_df = flagged_df.groupBy(
                    utc_day(F.col("msg_ts")).alias("usage_day")
                ).agg(
                    F.count_if(~is_late).alias("on_time_count"),
                    F.sum(F.when(~is_late, charge)).alias("on_time_total"),
                    F.count_if(is_late).alias("late_count"),
                )
                add_to_totals(self.days, increments_df, batch_id)
            self.clocks.write_batch(
                get_high_water_marks(union_by_name(high_water_df, batch_df)), batch_id
            )

    def result(self) -> DataFrame:
        """Return one row for each day that has a finite charge. The mean excludes late charges."""
        mean = F.try_divide("on_time_total", "on_time_count").alias("avg_value")
        return self.days.read().select("usage_day", "on_time_count", mean, "late_count")
