"""Customer inactivity alerts, driven by event-time timeouts.

A customer's state holds the start and end time of each activity session. Passing state to Python
costs far more than updating one customer, so customers are hashed by key into groups that share a
state row. Each group's timeout is set to its next inactivity deadline, and Spark fires it once the
watermark has passed. A batch therefore processes only groups with new input or an expired timeout,
and writes only the customers whose alerts have changed.

Before the shuffle, each task pre-aggregates its messages to one row per customer and time bucket,
so even hot keys produce few rows. The executor-side functions are nested so that they are
serialized with the tasks: executors need pandas and pyarrow, but not this library.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from linemeter.functions.periods import (
    DAY,
    WEEK,
    is_in_future,
    to_micros,
    period_number,
)
from linemeter.sources.topics import Topic
from linemeter.storage import files
from linemeter.storage.parquet import ParquetTable
from linemeter.streaming.runner import LARGE_STATE_CONF, Run, write_changes

# Timestamps are epoch microseconds. Each state array has one element per customer.
_INTERVAL_SCHEMA = "key BINARY, first BIGINT, last BIGINT, clock BIGINT"
_STATE_SCHEMA = "keys ARRAY<BINARY>, edges ARRAY<ARRAY<BIGINT>>, alerted ARRAY<INT>"
_ALERT_SCHEMA = "key BINARY, edges ARRAY<BIGINT>"


@dataclass(frozen=True)
class InactivityAlerts:
    """Maintains an alert for each period longer than ``silence`` in which a customer sends no usage.

    Any keyed message counts as activity, even if it is malformed. An alert is raised once the
    topic's latest timestamp is ``patience`` past the inactivity deadline, at millisecond precision,
    and is closed when the customer becomes active again. Late data is never dropped: it shortens or
    retracts the alert, so the output is independent of message order and batch boundaries.

    Producers set the timestamps, so a single far-future value would permanently mark every customer
    as inactive. If ``max_ahead`` is set, a message timestamped further than that into the future
    still counts for its customer, but does not advance the watermark.

    A group's state is read and written in full, so choose ``groups`` to give at most a few thousand
    customers per group. The group count is fixed when the checkpoint is first written.
    """

    calls: Topic
    folder: str
    silence: timedelta = 2 * WEEK
    patience: timedelta = DAY
    max_ahead: timedelta | None = None
    groups: int = 4096

    def __post_init__(self):
        if self.silence <= timedelta(0) or self.patience < timedelta(0):
            raise ValueError(
                "the silence must be positive and the patience must not be negative"
            )
        if self.groups < 1:
            raise ValueError("there must be at least one group")

    @property
    def table(self) -> ParquetTable:
        """The alternating start and end times of each customer's alerted inactivity periods."""
        schema = "customer STRING, edges ARRAY<BIGINT>"
        return ParquetTable(self.calls.spark, self.folder, schema, key=("customer",))

    def start(self, run: Run) -> StreamingQuery:
        """Start or resume the job."""
        self._require_same_groups(run)
        event_time = F.col("msg_ts")
        max_gap_micros = to_micros(self.silence)
        messages = self.calls.stream().select(
            F.col("msg_key").alias("key"),
            F.unix_micros(event_time).alias("moment"),
            period_number(event_time, self.silence).alias("stretch"),
            (~is_in_future(event_time, self.max_ahead)).alias("moves_clock"),
        )
        changes = (
            messages.mapInArrow(_stretches(), _INTERVAL_SCHEMA)
            # Dedicated rows advance the watermark. Data rows have a null clock, so are never late.
            .withColumn("clock", F.timestamp_micros("clock"))
            .withWatermark("clock", f"{to_micros(self.patience)} microseconds")
            .where(F.col("clock").isNull())
            .withColumn("group", F.pmod(F.xxhash64("key"), F.lit(self.groups)))
            .groupBy("group")
            .applyInPandasWithState(
                _make_state_update_fn(max_gap_micros),
                _ALERT_SCHEMA,
                _STATE_SCHEMA,
                "update",
                GroupStateTimeout.EventTimeTimeout,
            )
            .withColumn("customer", F.col("key").cast("string"))
        )
        return write_changes(changes, self.table, run, LARGE_STATE_CONF)

    def result(self) -> DataFrame:
        """Return one row per alert: ``customer``, ``last_seen`` and ``back_at`` (null if open)."""
        boundaries = self.table.read().select(
            "*", F.posexplode("edges").alias("place", "moment")
        )
        return boundaries.where(F.col("place") % 2 == 0).select(
            "customer",
            F.timestamp_micros("moment").alias("last_seen"),
            F.timestamp_micros(F.get("edges", F.col("place") + 1)).alias("back_at"),
        )

    def _require_same_groups(self, run: Run) -> None:
        """Raise if the group count has changed, as customers would hash to the wrong state."""
        spark = self.calls.spark
        path = f"{run.checkpoint}/customer_groups"
        if not (saved_groups := files.read_text(spark, path)):
            files.write_bytes(spark, path, b"%d" % self.groups, overwrite=True)
        elif int(saved_groups) != self.groups:
            raise ValueError(
                f"{run.checkpoint} was written with {saved_groups} groups, not {self.groups}"
            )


def _stretches() -> Callable:
    """Build the function that reduces messages to their min and max time per key and time bucket.

    A bucket is as long as the inactivity threshold, so all its messages belong to the same session.
    """
    import pyarrow as pa

    def pre_aggregate(batches):
        time_fields = [(name, pa.int64()) for name in ("first", "last", "clock")]
        schema = pa.schema([("key", pa.binary()), *time_fields])
        for batch in batches:
            keyed = pa.table(batch.filter(batch["key"].is_valid()))
            grouped = keyed.group_by(["key", "stretch"], use_threads=False)
            bounds = grouped.aggregate([("moment", "min"), ("moment", "max")])
            columns = [
                bounds["key"],
                bounds["moment_min"],
                bounds["moment_max"],
                pa.nulls(len(bounds)),
            ]
            yield from pa.table(columns, schema=schema).to_batches()
            if len(event_times := batch["moment"].filter(batch["moves_clock"])):
                yield pa.RecordBatch.from_pylist(
                    [{"clock": event_times.to_numpy().max()}], schema
                )

    return pre_aggregate


def _make_state_update_fn(max_gap_micros: int) -> Callable:
    """Build the function that Spark calls for each group with new input or an expired timeout."""
    import pandas as pd

    def merge_sessions(
        old_edges: list[int], intervals: list[tuple[int, int]]
    ) -> list[int]:
        edges = []
        for start, end in sorted([*zip(old_edges[::2], old_edges[1::2]), *intervals]):
            if not edges or start - edges[-1] > max_gap_micros:
                edges += [start, end]
            elif end > edges[-1]:
                edges[-1] = end
        return edges

    def update_state(group_key, pdf_iter, state):
        keys, session_edges, alert_counts = state.get if state.exists else ([], [], [])
        state_by_key = dict(zip(map(bytes, keys), zip(session_edges, alert_counts)))
        intervals_by_key = defaultdict(list, {key: [] for key in state_by_key})
        for pdf in () if state.hasTimedOut else pdf_iter:
            bounds = zip(pdf["first"].tolist(), pdf["last"].tolist())
            for key, interval in zip(pdf["key"].tolist(), bounds):
                intervals_by_key[key].append(interval)

        # New input suppresses the group's timeout, so also evaluate customers with no new messages.
        watermark_ms = state.getCurrentWatermarkMs()
        pending_deadlines_ms = []
        changed_rows = []
        for key, intervals in intervals_by_key.items():
            old_edges, old_alert_count = state_by_key.get(key, ([], 0))
            edges = merge_sessions(old_edges, intervals) if intervals else old_edges
            deadlines_ms = [(end + max_gap_micros) // 1000 for end in edges[1::2]]
            alert_count = bisect_left(deadlines_ms, watermark_ms)
            state_by_key[key] = edges, alert_count
            pending_deadlines_ms += deadlines_ms[alert_count : alert_count + 1]
            alert_edges = edges[1 : 2 * alert_count + 1]
            if alert_edges != old_edges[1 : 2 * old_alert_count + 1]:
                changed_rows.append((key, alert_edges))

        state.update((list(state_by_key), *map(list, zip(*state_by_key.values()))))
        if pending_deadlines_ms:
            state.setTimeoutTimestamp(max(min(pending_deadlines_ms), 1))
        if changed_rows:
            yield pd.DataFrame(changed_rows, columns=["key", "edges"])

    return update_state
