"""Validate churn flags against later usage to confirm that flagged customers really churned.

The churn totals count every flag without validation. Here, a stream-stream outer interval join
keeps each flag in state until its follow-up window closes, then evicts it and that window's usage.

A watermarked join drops late data. Each micro-batch therefore also merges its flags and usage
directly into the stored verdicts, bypassing the join, so that late messages still count.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linemeter.functions.periods import DAY, is_in_future, utc_day
from linemeter.operators.intervals import aggregate_daily_windows, join_following_days
from linemeter.operators.records import (
    calls_value,
    customer,
    flag_value,
    filter_keyed,
    union_by_name,
)
from linemeter.sources.topics import Topic
from linemeter.storage.parquet import ParquetTable
from linemeter.storage.workspace import cached
from linemeter.streaming.runner import LARGE_STATE_CONF, Run, write_batches

_FLAG_KEY = ("customer", "flagged_on")


@dataclass(frozen=True)
class ConfirmedDepartures:
    """Maintains a verdict for each customer and day with a churn flag.

    A flag is ``contradicted`` if at least one call is reported within the next ``quiet_days``,
    ``confirmed`` once keyed messages on both topics are more than ``patience`` (the watermark
    delay) past that window, and ``open`` until then. Usage overrides a confirmation however late
    it arrives. A flag that arrives after its daily window has closed is listed but never confirmed,
    because contradicting usage may have been evicted from state; ``recomputed`` evaluates those
    flags too. The checkpoint stores only the slower topic's watermark, so after a restart no more
    flags are confirmed until both topics have received a message.

    Timestamps are set by producers. If ``max_ahead`` is set, a message timestamped further than
    that into the future is treated as late data, so it does not close earlier windows.
    """

    churn: Topic
    calls: Topic
    folder: str
    quiet_days: int = 7
    patience: timedelta = 10 * DAY
    max_ahead: timedelta | None = None

    @property
    def table(self) -> ParquetTable:
        """The table of flags, with each one's first later usage day and whether the join emitted it."""
        schema = "customer STRING, flagged_on DATE, used_on DATE, is_judged BOOLEAN"
        return ParquetTable(
            self.churn.spark, self.folder, schema, _FLAG_KEY, (), ("customer",)
        )

    def start(self, run: Run) -> StreamingQuery:
        """Start or resume the job."""
        events = self._evidence(self.churn.stream(), self.calls.stream())
        return write_batches(
            events, self._store, run, [self.table], settings=LARGE_STATE_CONF
        )

    def result(self) -> DataFrame:
        """Return ``customer``, ``flagged_on``, any contradicting ``used_on``, and ``verdict``."""
        return _with_verdict(self.table.read())

    def recomputed(self) -> DataFrame:
        """Recompute all verdicts in one batch query, treating the topics as complete."""
        return _with_verdict(
            _merged(
                self._joined(*_extract_signals(self.churn.read(), self.calls.read()))
            )
        )

    def _evidence(self, churn: DataFrame, calls: DataFrame) -> DataFrame:
        """Union the interval join's output with the unjoined flag and usage events."""

        def select_signal_days(signals: DataFrame, date_column: str) -> DataFrame:
            return signals.where("is_signal").select(
                "customer", utc_day(event_time).alias(date_column)
            )

        (flags, usage), event_time = _extract_signals(churn, calls), F.col("msg_ts")
        return union_by_name(
            self._joined(flags, usage),
            select_signal_days(flags, "flagged_on"),
            select_signal_days(usage, "used_on"),
        )

    def _joined(self, flags: DataFrame, usage: DataFrame) -> DataFrame:
        def aggregate_by_day(signals: DataFrame) -> DataFrame:
            valid_df = signals.where(~is_in_future(F.col("msg_ts"), self.max_ahead))
            # Filter after aggregating so that non-signal messages also advance the watermark.
            has_signal = F.bool_or("is_signal").alias("has_signal")
            return aggregate_daily_windows(
                valid_df, "customer", self.patience, has_signal
            ).where("has_signal")

        joined_df = join_following_days(
            aggregate_by_day(flags),
            aggregate_by_day(usage),
            "customer",
            self.quiet_days,
        )
        return joined_df.toDF(*_FLAG_KEY, "used_on").withColumn(
            "is_judged", F.lit(True)
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as new_events:
            stored_flags = self.table.read_matching(new_events, before=batch_id)
            usage = new_events.where("flagged_on IS NULL").selectExpr(
                "customer", "used_on AS day"
            )
            contradicted_flags = (
                stored_flags.join(usage, "customer")
                .where(F.datediff("day", "flagged_on").between(1, self.quiet_days))
                .where("used_on IS NULL OR day < used_on")
                .selectExpr(*_FLAG_KEY, "day AS used_on")
            )
            with cached(
                union_by_name(
                    new_events.where("flagged_on IS NOT NULL"), contradicted_flags
                )
            ) as updates:
                matched_flags = stored_flags.join(updates, list(_FLAG_KEY), "left_semi")
                self.table.write_batch(
                    _merged(union_by_name(updates, matched_flags)), batch_id
                )


def _extract_signals(churn: DataFrame, calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return both topics' keyed messages, with ``is_signal`` marking churn or call activity."""
    flags = filter_keyed(churn).select(
        customer(), "msg_ts", flag_value().alias("is_signal")
    )
    return flags, filter_keyed(calls).select(
        customer(), "msg_ts", (calls_value() > 0).alias("is_signal")
    )


def _merged(events: DataFrame) -> DataFrame:
    return events.groupBy(*_FLAG_KEY).agg(
        F.min("used_on").alias("used_on"),
        (F.count_if("is_judged") > 0).alias("is_judged"),
    )


def _with_verdict(flags: DataFrame) -> DataFrame:
    verdict = (
        F.when(F.col("used_on").isNotNull(), "contradicted")
        .when(F.col("is_judged"), "confirmed")
        .otherwise("open")
    )
    return flags.select(*_FLAG_KEY, "used_on", verdict.alias("verdict"))
