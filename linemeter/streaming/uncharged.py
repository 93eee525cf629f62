"""Alerts for usage that is not charged in time, using an outer interval join of two streams.

A message's arrival time is the maximum timestamp in its partition up to its offset. The message is
on time if it arrives within ``wait`` of its own timestamp. The watermark trails the slower stream's
event time by ``wait``. Reports behind the watermark can no longer receive on-time messages, so they
are finalized and evicted from state.

Spark's built-in stream-stream join would drop late messages, which this job must output, and its
definition of late would depend on batch boundaries. The join is therefore implemented per
micro-batch, on one row per report, so that bursts of duplicates are combined before the shuffle.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linemeter.functions.payload import is_finite
from linemeter.functions.periods import (
    DAY,
    is_in_future,
    to_micros,
    micros_between,
    utc_month,
)
from linemeter.operators.offsets import (
    HIGH_WATER_MARK_SCHEMA,
    collect_offsets_by_partition,
    get_high_water_marks,
    require_offset_order,
    with_arrival_time,
)
from linemeter.operators.records import (
    EVENT_ORDER,
    REPORT_KEY,
    calls_value,
    charge_value,
    customer,
    union_by_name,
)
from linemeter.sources.topics import Topic
from linemeter.storage.parquet import ParquetTable
from linemeter.storage.workspace import cached
from linemeter.streaming.runner import Run, write_batches

# Finalized reports are purged from the waiting table once they make up this fraction of its rows,
# so that compaction cost scales with the number of reports rather than the number of batches.
SWEEP_FRACTION = 0.05

_PARTITION = ["stream", "msg_partition"]
_REPORT_SCHEMA = (
    "customer STRING, msg_ts TIMESTAMP, total_day_calls INT, charged_at TIMESTAMP"
)


@dataclass(frozen=True)
class UnchargedReportAlerts:
    """Maintains an alert for each report that has on-time calls but no charge within ``wait``.

    A late charge is recorded in the alert's ``charged_at``. Each partition must be delivered in
    offset order, or the job fails. Partitions are assumed to be interleaved in arrival order;
    ``max_lag`` is how long to wait for a lagging partition. If it lags further, its on-time charges
    retract their alerts, and its calls go to the side output, because the matching charge may
    already have been evicted.

    A charge that expired before being read would look like a missing charge. The job therefore
    fails before writing the batch if a partition no longer retains the offset it resumes from.

    Producers set the timestamps, so a single far-future value would make all subsequent messages in
    its partition late. If ``max_ahead`` is set, a message timestamped further than that into the
    future waits for its deadline as usual, but does not advance its partition's event time.
    """

    calls: Topic
    charges: Topic
    folder: str
    wait: timedelta = DAY
    max_lag: timedelta = timedelta(0)
    max_ahead: timedelta | None = None

    @property
    def alerts(self) -> ParquetTable:
        """The maximum on-time call count and earliest charge time of each report ever alerted."""
        schema = f"{_REPORT_SCHEMA}, usage_month DATE"
        path = f"{self.folder}/alerts"
        return ParquetTable(
            self.calls.spark, path, schema, REPORT_KEY, ("usage_month",), REPORT_KEY
        )

    @property
    def late_calls(self) -> ParquetTable:
        """The side output for calls messages that arrived too late to be evaluated."""
        metadata_schema = (
            "msg_partition INT, msg_offset BIGINT, customer STRING, msg_ts TIMESTAMP"
        )
        schema = f"{metadata_schema}, total_day_calls INT, arrival TIMESTAMP"
        return ParquetTable(self.calls.spark, f"{self.folder}/late_calls", schema)

    @property
    def waiting(self) -> ParquetTable:
        """The join state: each batch's partial aggregates for reports still within their deadline."""
        return ParquetTable(self.calls.spark, f"{self.folder}/waiting", _REPORT_SCHEMA)

    @property
    def clocks(self) -> ParquetTable:
        """Each partition's highest offset and latest timestamp, along with the watermark."""
        schema = f"stream STRING, {HIGH_WATER_MARK_SCHEMA}, watermark TIMESTAMP"
        return ParquetTable(
            self.calls.spark, f"{self.folder}/clocks", schema, tuple(_PARTITION)
        )

    def start(self, run: Run) -> StreamingQuery:
        """Start or resume the job."""

        def read_tagged_stream(name: str, topic: Topic, value_col: Column) -> DataFrame:
            stream_col = F.lit(name).alias("stream")
            return topic.stream().select(
                stream_col, customer(), *EVENT_ORDER, value_col
            )

        messages = union_by_name(
            read_tagged_stream("calls", self.calls, calls_value()),
            read_tagged_stream(
                "charges", self.charges, is_finite(charge_value()).alias("is_charge")
            ),
        )
        # Until arrivals are computed, ``msg_ts`` holds only timestamps that may advance event time.
        raw_ts = F.col("msg_ts")
        trusted_ts = F.when(~is_in_future(raw_ts, self.max_ahead), raw_ts)
        messages = messages.withColumns({"stamp": raw_ts, "msg_ts": trusted_ts})
        tables = [self.late_calls, self.alerts, self.waiting, self.clocks]
        return write_batches(messages, self._join, run, tables)

    def finish(self) -> None:
        """Finalize all pending reports. Call only after the topics have ended and been consumed."""
        if self.clocks.exists():
            watermark = (
                self.clocks.read().agg(F.unix_micros(F.max("watermark"))).first()[0]
            )
            pending_df = _aggregate_by_report(
                self.waiting.read().where(~_is_past_deadline(watermark))
            )
            with cached(
                _with_usage_month(pending_df.where(self._is_uncharged()))
            ) as alerts_df:
                self.alerts.patch(alerts_df, REPORT_KEY)
            self._sweep(F.lit(True))

    def result(self) -> DataFrame:
        """Return the current alerts."""
        return self.alerts.read().where(self._is_uncharged()).drop("usage_month")

    def _join(self, batch_df: DataFrame, batch_id: int) -> None:
        if (
            last_batch_id := self.clocks.last_batch()
        ) is not None and batch_id <= last_batch_id:
            return
        old_marks = self.clocks.read_last_batch()
        with cached(batch_df), cached(
            get_high_water_marks(union_by_name(old_marks, batch_df), _PARTITION)
        ) as new_marks:
            if last_batch_id is not None:
                require_offset_order(batch_df, old_marks, _PARTITION)
                self._require_unexpired(old_marks, new_marks)
            old_watermark, new_watermark = self._watermarks(old_marks, new_marks)
            has_calls = F.col("total_day_calls").isNotNull()
            events_df = (
                with_arrival_time(batch_df, old_marks, _PARTITION)
                .withColumns(
                    {
                        "msg_ts": F.col("stamp"),
                        "arrival": F.greatest("arrival", "stamp"),
                    }
                )
                .where(F.col("customer").isNotNull() & (has_calls | F.col("is_charge")))
                .withColumn(
                    "is_late",
                    self._is_late("arrival") | _is_past_deadline(old_watermark),
                )
            )
            with cached(events_df), cached(_extract_reports(events_df)) as updates_df:
                self.late_calls.write_batch(
                    events_df.where(has_calls & F.col("is_late")), batch_id
                )
                reports_df = union_by_name(
                    self.waiting.read(before=batch_id), updates_df
                )
                due_df = _aggregate_by_report(
                    reports_df.where(
                        _is_past_deadline(new_watermark)
                        & ~_is_past_deadline(old_watermark)
                    )
                )
                late_charged_df = self._charged_late(
                    updates_df.where(_is_past_deadline(old_watermark)), batch_id
                )
                upserts_df = union_by_name(
                    due_df.where(self._is_uncharged()), late_charged_df
                )
                self.alerts.write_batch(_with_usage_month(upserts_df), batch_id)
                self.waiting.write_batch(
                    updates_df.where(~_is_past_deadline(new_watermark)), batch_id
                )
            self.clocks.write_batch(
                new_marks.withColumn("watermark", _micros_to_timestamp(new_watermark)),
                batch_id,
            )
        self._sweep(_is_past_deadline(new_watermark))

    def _require_unexpired(self, old_marks: DataFrame, new_marks: DataFrame) -> None:
        advanced_partitions = old_marks.join(
            new_marks, [*_PARTITION, "msg_offset"], "left_anti"
        )
        for stream, topic in (("calls", self.calls), ("charges", self.charges)):
            stream_marks = advanced_partitions.where(F.col("stream") == stream)
            topic.require_offsets(
                collect_offsets_by_partition(stream_marks, F.col("msg_offset") + 1)
            )

    def _watermarks(
        self, old_marks: DataFrame, new_marks: DataFrame
    ) -> tuple[int | None, int | None]:
        """Return the watermark before and after a batch, in microseconds. It never decreases."""
        event_time = F.unix_micros("msg_ts")
        stream_time = F.greatest(
            F.min(event_time), F.max(event_time) - to_micros(self.max_lag)
        ).alias("clock")
        old_watermark = F.unix_micros(F.max("watermark"))
        candidate_watermark = F.when(
            F.count("clock") == 2, F.min("clock") - to_micros(self.wait)
        )
        combined_df = union_by_name(
            old_marks, new_marks.groupBy("stream").agg(stream_time)
        )
        return combined_df.agg(
            old_watermark, F.greatest(old_watermark, candidate_watermark)
        ).first()

    def _is_late(self, arrival_col: str) -> Column:
        return micros_between(F.col("msg_ts"), F.col(arrival_col)) > to_micros(
            self.wait
        )

    def _is_uncharged(self) -> Column:
        has_no_charge_on_time = F.col("charged_at").isNull() | self._is_late(
            "charged_at"
        )
        return F.col("total_day_calls").isNotNull() & has_no_charge_on_time

    def _charged_late(self, charges_df: DataFrame, batch_id: int) -> DataFrame:
        """Return stored alerts whose earliest charge is in ``charges_df``, updating ``charged_at``."""
        late_charges_df = _with_usage_month(
            charges_df.select(*REPORT_KEY, F.col("charged_at").alias("arrival"))
        )
        alerts_df = self.alerts.read_matching(late_charges_df, before=batch_id)
        return (
            alerts_df.join(late_charges_df, [*REPORT_KEY, "usage_month"])
            .where(
                F.col("charged_at").isNull() | (F.col("arrival") < F.col("charged_at"))
            )
            .withColumn("charged_at", F.col("arrival"))
        )

    def _sweep(self, is_finalized: Column) -> None:
        state_df = self.waiting.read()
        if (
            finalized_count := state_df.where(is_finalized).count()
        ) and finalized_count >= SWEEP_FRACTION * state_df.count():
            self.waiting.rewrite(lambda df: df.where(~is_finalized))
            self.waiting.settle()
            self.waiting.remove_superseded()


def _micros_to_timestamp(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def _is_past_deadline(watermark: int | None) -> Column:
    """Return whether both streams have passed a report's deadline."""
    return (
        F.lit(False)
        if watermark is None
        else F.col("msg_ts") < _micros_to_timestamp(watermark)
    )


def _extract_reports(events_df: DataFrame) -> DataFrame:
    is_charge = F.col("is_charge")
    eligible_df = events_df.where(is_charge | ~F.col("is_late"))
    return _aggregate_by_report(
        eligible_df.withColumn("charged_at", F.when(is_charge, F.col("arrival")))
    )


def _aggregate_by_report(df: DataFrame) -> DataFrame:
    return df.groupBy(*REPORT_KEY).agg(
        F.max("total_day_calls").alias("total_day_calls"),
        F.min("charged_at").alias("charged_at"),
    )


def _with_usage_month(reports_df: DataFrame) -> DataFrame:
    return reports_df.withColumn("usage_month", utc_month(F.col("msg_ts")))
