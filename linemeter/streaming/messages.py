"""Append-only streaming jobs that route, validate, deduplicate, enrich or join messages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linemeter.defaults import CALL_QUOTA, TOLERANCE
from linemeter.functions.measures import ChargeBand, remaining_quota
from linemeter.functions.payload import fingerprint
from linemeter.functions.periods import utc_week
from linemeter.operators.bands import (
    Baselines,
    above_band,
    attach_baseline,
    below_band,
    within_band,
)
from linemeter.operators.records import (
    CALLS_RECORD_SCHEMA,
    CHARGE_RECORD_SCHEMA,
    POSITION_COLUMNS,
    REPORT_KEY,
    calls_value,
    customer,
    union_customer_usage,
    parse_records,
    union_by_name,
)
from linemeter.operators.skew import salted_lookup_join, pair_up
from linemeter.plans.quality import with_rejection_reason
from linemeter.plans.quota import remaining_subscriber_quota
from linemeter.sources.topics import MESSAGE_SCHEMA, Topic
from linemeter.storage.parquet import ParquetStore, ParquetTable
from linemeter.storage.workspace import cached
from linemeter.streaming.runner import LARGE_STATE_CONF, Run, write_batches

_POSITION_SCHEMA = "msg_partition INT, msg_offset BIGINT"
# Number of salt buckets used to spread a heavily duplicated message across tasks.
_DUPLICATE_SALT_BUCKETS = 256
_BAND_FILTERS = {"above": above_band, "below": below_band, "within": within_band}


@dataclass(frozen=True)
class RouteByBand:
    """Routes charges to three tables: above, below or within the band around the stored mean.

    ``stored_average`` is read when the job starts.
    """

    charges: Topic
    stored_average: DataFrame
    folder: str
    tolerance: float = TOLERANCE

    @property
    def outputs(self) -> dict[str, ParquetTable]:
        """The three output tables, keyed by band name."""
        schema = f"{_POSITION_SCHEMA}, avg_value DOUBLE, total_day_charge DOUBLE"
        store = ParquetStore(self.charges.spark, self.folder)
        return {band: store.table(band, schema) for band in _BAND_FILTERS}

    def start(self, run: Run) -> StreamingQuery:
        """Start or resume the job."""
        charges = parse_records(
            self.charges.stream(), CHARGE_RECORD_SCHEMA, keep=POSITION_COLUMNS
        )
        enriched_df = attach_baseline(charges, Baselines.pin(self.stored_average))
        return write_batches(enriched_df, self._route, run, list(self.outputs.values()))

    def _route(self, batch_df: DataFrame, batch_id: int) -> None:
        charge = F.col("total_day_charge")
        band = ChargeBand.scaled(F.col("avg_value"), self.tolerance)
        with cached(batch_df):
            for band_name, table in self.outputs.items():
                table.write_batch(
                    _BAND_FILTERS[band_name](batch_df, charge, band), batch_id
                )

    def result(self) -> DataFrame:
        """Return the union of the three output tables, labelled with a ``band`` column."""
        band_dfs = (
            table.read().withColumn("band", F.lit(band))
            for band, table in self.outputs.items()
        )
        return union_by_name(*band_dfs).select(
            *POSITION_COLUMNS, "avg_value", "band", "total_day_charge"
        )


@dataclass(frozen=True)
class Quarantine:
    """Splits messages into a clean table and a quarantine table, preserving their raw bytes."""

    calls: Topic
    charges: Topic
    churn: Topic
    folder: str

    @property
    def clean(self) -> ParquetTable:
        """The table of valid messages, partitioned by source topic."""
        schema = f"{MESSAGE_SCHEMA}, source_table STRING"
        path = f"{self.folder}/clean"
        return ParquetTable(
            self.calls.spark, path, schema, partition_by=("source_table",)
        )

    @property
    def quarantined(self) -> ParquetTable:
        """The table of invalid messages and their rejection reasons."""
        schema = f"source_table STRING, {MESSAGE_SCHEMA}, reason STRING"
        return ParquetTable(self.calls.spark, f"{self.folder}/quarantined", schema)

    def start(self, run: Run) -> StreamingQuery:
        """Start or resume the job."""
        validated_df = with_rejection_reason(
            self.calls.stream(), self.charges.stream(), self.churn.stream()
        )
        return write_batches(
            validated_df, self._split, run, [self.clean, self.quarantined]
        )

    def _split(self, batch_df: DataFrame, batch_id: int) -> None:
        # Reading the batch twice is cheaper than caching full payloads on the executors.
        self.quarantined.write_batch(
            batch_df.where(F.col("reason").isNotNull()), batch_id
        )
        self.clean.write_batch(batch_df.where(F.col("reason").isNull()), batch_id)

    def result(self) -> DataFrame:
        """Return the quarantined messages with their rejection reason and payload size."""
        payload_size = F.length("msg_value").alias("value_bytes")
        return self.quarantined.read().select(
            "source_table", *POSITION_COLUMNS, "reason", payload_size
        )


@dataclass(frozen=True)
class DeduplicatedRemainingCalls:
    """Appends remaining calls after deduplicating messages by key, payload and timestamp.

    Duplicates are detected however late they arrive, so the state store keeps a small entry for
    every distinct message.
    """

    calls: Topic
    folder: str
    quota: int = CALL_QUOTA

    @property
    def table(self) -> ParquetTable:
        """The table of deduplicated reports."""
        schema = "customer STRING, msg_ts TIMESTAMP, total_day_calls INT, remaining_calls INT"
        return ParquetTable(self.calls.spark, self.folder, schema)

    def start(self, run: Run) -> StreamingQuery:
        """Start or resume the job."""
        payload_fingerprint = fingerprint(F.col("msg_value")).alias("content")
        salt = F.pmod(
            F.xxhash64(*POSITION_COLUMNS), F.lit(_DUPLICATE_SALT_BUCKETS)
        ).alias("lane")
        reports = self.calls.stream().select(
            customer(), "msg_ts", payload_fingerprint, calls_value(), salt
        )
        # Deduplicate within each salt bucket first so that no task receives all rows of a hot key.
        dedup_key = [*REPORT_KEY, "content"]
        deduplicated_df = reports.dropDuplicates([*dedup_key, "lane"]).dropDuplicates(
            dedup_key
        )
        remaining_df = deduplicated_df.withColumn(
            "remaining_calls", remaining_quota(F.col("total_day_calls"), self.quota)
        )
        return write_batches(
            remaining_df,
            self.table.write_batch,
            run,
            [self.table],
            settings=LARGE_STATE_CONF,
        )

    def result(self) -> DataFrame:
        """Return one row per distinct message."""
        return self.table.read()


@dataclass(frozen=True)
class SubscriberQuota:
    """Appends the remaining calls for each message, using the customer's individual quota."""

    calls: Topic
    subscribers: DataFrame
    folder: str
    default_quota: int = CALL_QUOTA

    @property
    def table(self) -> ParquetTable:
        """The table of reports enriched with their quota and remaining calls."""
        quota_fields = "customer STRING, listed BOOLEAN, call_quota INT"
        schema = f"{_POSITION_SCHEMA}, {quota_fields}, total_day_calls INT, remaining_calls BIGINT"
        return ParquetTable(self.calls.spark, self.folder, schema)

    def start(self, run: Run) -> StreamingQuery:
        """Start or resume the job."""
        reports = parse_records(
            self.calls.stream(),
            CALLS_RECORD_SCHEMA,
            keep=[*POSITION_COLUMNS, customer()],
        )
        return write_batches(reports, self._append, run, [self.table])

    def _append(self, reports: DataFrame, batch_id: int) -> None:
        # Join per micro-batch, because only then can the batch's hot keys be detected and salted.
        # Filter the subscribers first so that a small batch does not shuffle the whole table.
        with cached(reports):
            customer_keys = reports.select(
                F.col("customer").alias("customer_key")
            ).distinct()
            subscribers = self.subscribers.join(
                customer_keys, "customer_key", "left_semi"
            )
            remaining_df = remaining_subscriber_quota(
                reports, subscribers, self.default_quota
            )
            self.table.write_batch(remaining_df, batch_id)

    def result(self) -> DataFrame:
        """Return one row per message."""
        return self.table.read()


@dataclass(frozen=True)
class CallsChargePairs:
    """Joins calls and charges on customer and timestamp to compute the charge per call.

    A match can arrive arbitrarily late, so every message must be retained. A stream-stream join
    would hold them all in its state store and send all duplicates of a message to one task. They
    are stored in a table instead, and each batch reads only the weeks and key buckets it touches.
    """

    calls: Topic
    charges: Topic
    folder: str

    @property
    def seen(self) -> ParquetTable:
        """The table of both topics' valid messages, partitioned by week and bucketed by report key."""
        value_fields = "total_day_calls INT, total_day_charge DOUBLE"
        schema = f"customer STRING, msg_ts TIMESTAMP, {_POSITION_SCHEMA}, {value_fields}, week DATE"
        layout = {"partition_by": ("week",), "bucket_by": REPORT_KEY}
        return ParquetTable(self.calls.spark, f"{self.folder}/seen", schema, **layout)

    @property
    def pairs(self) -> ParquetTable:
        """The table of joined calls and charge messages."""
        schema = (
            "calls_partition INT, calls_offset BIGINT, charge_partition INT, charge_offset BIGINT, "
            "customer STRING, msg_ts TIMESTAMP, total_day_calls INT, total_day_charge DOUBLE, "
            "charge_per_call DOUBLE"
        )
        return ParquetTable(self.calls.spark, f"{self.folder}/pairs", schema)

    def start(self, run: Run) -> StreamingQuery:
        """Start or resume the job."""
        usage = union_customer_usage(self.calls.stream(), self.charges.stream())
        usage_with_week = usage.withColumn("week", utc_week(F.col("msg_ts")))
        return write_batches(usage_with_week, self._pair, run, [self.seen, self.pairs])

    def _pair(self, batch_df: DataFrame, batch_id: int) -> None:
        self.seen.write_batch(batch_df, batch_id)
        new_df = self.seen.read_last_batch()
        candidates = new_df.withColumn("is_new", F.lit(True))
        if batch_id == 0:
            self.pairs.write_batch(_join_new_pairs(candidates), batch_id)
            return
        previous_df = self.seen.read_matching(new_df, before=batch_id)
        matched_df = salted_lookup_join(
            previous_df,
            new_df.select(*REPORT_KEY).distinct(),
            REPORT_KEY,
            POSITION_COLUMNS,
            "inner",
        )
        with cached(matched_df):
            self.pairs.write_batch(
                _join_new_pairs(union_by_name(candidates, matched_df)), batch_id
            )

    def result(self) -> DataFrame:
        """Return one row per pair of calls and charge messages with the same report key."""
        return self.pairs.read()


def _join_new_pairs(messages: DataFrame) -> DataFrame:
    """Join calls to charges, keeping pairs in which at least one message has ``is_new`` set."""

    def select_join_side(prefix: str, value_column: str) -> DataFrame:
        return messages.where(F.col(value_column).isNotNull()).select(
            *REPORT_KEY,
            value_column,
            F.col("msg_partition").alias(f"{prefix}_partition"),
            F.col("msg_offset").alias(f"{prefix}_offset"),
            F.col("is_new").alias(f"{prefix}_is_new"),
        )

    calls = select_join_side("calls", "total_day_calls")
    charges = select_join_side("charge", "total_day_charge")
    return (
        pair_up(calls, charges, REPORT_KEY, ["calls_offset"], ["charge_offset"])
        .where(F.col("calls_is_new") | F.col("charge_is_new"))
        .withColumn(
            "charge_per_call", F.try_divide("total_day_charge", "total_day_calls")
        )
    )
