"""Jobs that maintain per-customer tables, regardless of message arrival order.

Each batch is pre-aggregated to a few rows per customer before the shuffle. Only the buckets of the
customers in the batch are read, and only those customers are written.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linemeter.defaults import CALL_QUOTA
from linemeter.functions.periods import WEEK, to_micros, micros_between, period_number
from linemeter.operators.customers import customer_status
from linemeter.operators.records import (
    EVENT_ORDER,
    POSITION_COLUMNS,
    customer,
    filter_keyed,
    parse_valid_calls,
    union_by_name,
)
from linemeter.operators.skew import salted_lookup_join
from linemeter.plans.core import remaining_calls
from linemeter.plans.quota import CUSTOMER_MONTH_KEY, find_quota_crossings, with_month
from linemeter.sources.topics import Topic
from linemeter.storage.parquet import ParquetTable
from linemeter.storage.workspace import cached
from linemeter.streaming.core import POSITIONED_REMAINING_SCHEMA
from linemeter.streaming.runner import (
    LARGE_STATE_CONF,
    Run,
    write_batches,
    write_changes,
)
from linemeter.streaming.windows import add_to_totals

_EVENT_SCHEMA = "msg_ts TIMESTAMP, msg_partition INT, msg_offset BIGINT"


@dataclass(frozen=True)
class CustomerStatus:
    """Maintains each customer's current churn status. A late flag never overwrites a newer one."""

    churn: Topic
    folder: str

    @property
    def table(self) -> ParquetTable:
        """The status table, upserted by customer."""
        schema = "customer STRING, churned BOOLEAN, status_ts TIMESTAMP"
        return ParquetTable(self.churn.spark, self.folder, schema, key=("customer",))

    def start(self, run: Run) -> StreamingQuery:
        """Start or resume the job."""
        return write_changes(
            customer_status(self.churn.stream()), self.table, run, LARGE_STATE_CONF
        )

    def result(self) -> DataFrame:
        """Return one row per customer with a churn flag."""
        return self.table.read()


@dataclass(frozen=True)
class CallsLedger:
    """Appends each message's remaining calls and maintains each customer's total calls.

    Messages without a key are grouped under a null customer.
    """

    calls: Topic
    folder: str
    quota: int = CALL_QUOTA

    @property
    def entries(self) -> ParquetTable:
        """The append-only table with one row per message."""
        schema = f"customer STRING, {POSITIONED_REMAINING_SCHEMA}"
        return ParquetTable(self.calls.spark, f"{self.folder}/entries", schema)

    @property
    def totals(self) -> ParquetTable:
        """The sum of each customer's valid call counts, or null if there are none."""
        schema = "customer STRING, total_calls BIGINT"
        key = ("customer",)
        return ParquetTable(
            self.calls.spark, f"{self.folder}/totals", schema, key, bucket_by=key
        )

    @property
    def tables(self) -> list[ParquetTable]:
        """The entries and totals tables."""
        return [self.entries, self.totals]

    def start(self, run: Run) -> StreamingQuery:
        """Start or resume the job."""
        messages = self.calls.stream(fail_on_data_loss=False)
        entries_df = remaining_calls(
            messages, self.quota, keep=[customer(), *POSITION_COLUMNS]
        )
        return write_batches(entries_df, self._enter, run, self.tables)

    def _enter(self, batch_df: DataFrame, batch_id: int) -> None:
        self.entries.write_batch(batch_df, batch_id)
        calls = F.col("total_day_calls").alias("total_calls")
        increments_df = self.entries.read_last_batch().select("customer", calls)
        add_to_totals(self.totals, increments_df, batch_id)

    def result(self) -> DataFrame:
        """Return each customer's message count, sum of remaining calls and total calls."""
        return (
            union_by_name(self.entries.read(), self.totals.read())
            .groupBy("customer")
            .agg(
                F.count("msg_offset").alias("message_count"),
                F.sum("remaining_calls").alias("remaining_sum"),
                F.sum("total_calls").alias("total_calls"),
            )
        )


@dataclass(frozen=True)
class ActivitySessions:
    """Sessionizes each customer's reports, splitting on inactivity longer than ``gap``.

    Spark's session windows either drop late messages or rewrite every session in every batch.
    This job instead merges each batch with its customers' stored sessions and upserts the result.
    """

    calls: Topic
    folder: str
    gap: timedelta = WEEK

    @property
    def table(self) -> ParquetTable:
        """The sessions table. An upsert replaces all of a customer's existing sessions."""
        bounds_ddl = "first_ts TIMESTAMP, last_ts TIMESTAMP"
        schema = (
            f"customer STRING, {bounds_ddl}, report_count BIGINT, total_calls BIGINT"
        )
        key = ("customer",)
        return ParquetTable(
            self.calls.spark, self.folder, schema, key=key, bucket_by=key
        )

    def start(self, run: Run) -> StreamingQuery:
        """Start or resume the job."""
        reports_df = parse_valid_calls(filter_keyed(self.calls.stream()))
        return write_batches(reports_df, self._merge, run, [self.table])

    def _merge(self, reports_df: DataFrame, batch_id: int) -> None:
        # Reports in the same gap-length tumbling window always share a session. Pre-aggregating
        # leaves at most one row per window, even for the most active customer.
        partials_df = (
            reports_df.groupBy("customer", period_number(F.col("msg_ts"), self.gap))
            .agg(
                F.min("msg_ts").alias("first_ts"),
                F.max("msg_ts").alias("last_ts"),
                F.count("*").alias("report_count"),
                F.sum("total_day_calls").alias("total_calls"),
            )
            .select(*self.table.columns)
        )
        with cached(partials_df):
            stored_df = self.table.read_matching(partials_df, before=batch_id)
            stored_df = stored_df.join(partials_df, "customer", "left_semi")
            self.table.write_batch(
                _merge_sessions(partials_df.unionByName(stored_df), self.gap), batch_id
            )

    def result(self) -> DataFrame:
        """Return one row per session, including open sessions."""
        return self.table.read()


def _merge_sessions(partials_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each customer's partial sessions that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy("customer").orderBy("first_ts")
    prev_end_ts = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_start = micros_between(prev_end_ts, F.col("first_ts")) > to_micros(gap)
    return (
        partials_df.withColumn("is_start", is_start)
        .withColumn("spell", F.count_if("is_start").over(window))
        .groupBy("customer", "spell")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("report_count").alias("report_count"),
            F.sum("total_calls").alias("total_calls"),
        )
    )


@dataclass(frozen=True)
class QuotaAlerts:
    """Maintains one alert per customer and month, at the report that reaches the quota.

    Each month stores its running total and last report, so in-order reports are processed
    incrementally. A late report can move an alert or, with negative calls, retract it, so the full
    report history is stored too. The history is read only for a month with a late report, and only
    if its positive calls reach the quota and the late report precedes any existing alert.
    """

    calls: Topic
    folder: str
    quota: int = CALL_QUOTA

    @property
    def reports(self) -> ParquetTable:
        """The history of all valid reports."""
        return self._by_month(
            "reports", f"{_EVENT_SCHEMA}, total_day_calls INT", key=()
        )

    @property
    def months(self) -> ParquetTable:
        """The state per customer and month: running totals, last report and alert, if any."""
        totals_ddl = "used_calls BIGINT, report_count BIGINT, positive_calls BIGINT"
        crossing_ddl = (
            f"crossing STRUCT<{_EVENT_SCHEMA}, used_calls BIGINT, report_no BIGINT>"
        )
        columns_ddl = (
            f"{totals_ddl}, last_report STRUCT<{_EVENT_SCHEMA}>, {crossing_ddl}"
        )
        return self._by_month("months", columns_ddl, key=CUSTOMER_MONTH_KEY)

    def _by_month(
        self, name: str, columns_ddl: str, key: tuple[str, ...]
    ) -> ParquetTable:
        schema = f"customer STRING, {columns_ddl}, usage_month DATE"
        layout = {"partition_by": ("usage_month",), "bucket_by": ("customer",)}
        return ParquetTable(
            self.calls.spark, f"{self.folder}/{name}", schema, key, **layout
        )

    def start(self, run: Run) -> StreamingQuery:
        """Start or resume the job."""
        reports_df = with_month(parse_valid_calls(filter_keyed(self.calls.stream())))
        return write_batches(reports_df, self._update, run, [self.reports, self.months])

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.reports.write_batch(batch_df, batch_id)
        incoming_df = self.reports.read_last_batch()
        with cached(self._touched_months(incoming_df, batch_id)) as months_df:
            open_months_df = months_df.where("is_open")
            if open_months_df.isEmpty():
                self.months.write_batch(months_df, batch_id)
                return
            with cached(
                self._reports_to_sum(open_months_df, incoming_df, batch_id)
            ) as reports_df:
                crossings_df = find_quota_crossings(
                    reports_df, self.quota
                ).withColumnRenamed("crossing", "found")
                crossing = F.when(F.col("is_open"), F.col("found")).otherwise(
                    F.col("crossing")
                )
                updated_df = months_df.join(
                    crossings_df, list(CUSTOMER_MONTH_KEY), "left"
                )
                self.months.write_batch(
                    updated_df.withColumn("crossing", crossing), batch_id
                )

    def _touched_months(self, incoming_df: DataFrame, batch_id: int) -> DataFrame:
        """Compute the new state of each month in the batch, flagging if its alert may change."""
        calls = F.col("total_day_calls")
        event_order = F.struct(*EVENT_ORDER)
        increments_df = incoming_df.groupBy(*CUSTOMER_MONTH_KEY).agg(
            F.sum(calls).alias("new_calls"),
            F.count("*").alias("new_count"),
            F.sum(F.greatest(calls, F.lit(0))).alias("new_positive"),
            F.min(event_order).alias("first_new"),
            F.max(event_order).alias("last_new"),
        )
        positive_calls = F.zeroifnull("positive_calls") + F.col("new_positive")
        alert_order = F.struct(*(f"crossing.{name}" for name in EVENT_ORDER))
        is_alert_unaffected = F.col("crossing").isNotNull() & (
            F.col("first_new") > alert_order
        )
        is_late = F.coalesce(F.col("first_new") < F.col("last_report"), F.lit(False))
        stored_df = self.months.read_matching(incoming_df, before=batch_id)
        return increments_df.join(stored_df, list(CUSTOMER_MONTH_KEY), "left").select(
            *CUSTOMER_MONTH_KEY,
            (F.zeroifnull("used_calls") + F.col("new_calls")).alias("used_calls"),
            (F.zeroifnull("report_count") + F.col("new_count")).alias("report_count"),
            positive_calls.alias("positive_calls"),
            F.greatest("last_report", "last_new").alias("last_report"),
            "crossing",
            ((positive_calls >= self.quota) & ~is_alert_unaffected).alias("is_open"),
            is_late.alias("is_late"),
            F.zeroifnull(F.when(~is_late, F.col("used_calls"))).alias("calls_before"),
            F.zeroifnull(F.when(~is_late, F.col("report_count"))).alias(
                "reports_before"
            ),
        )

    def _reports_to_sum(
        self, months_df: DataFrame, incoming_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the months' new reports, plus the history of any month with a late report."""
        prior_totals_df = months_df.select(
            *CUSTOMER_MONTH_KEY, "calls_before", "reports_before", "is_late"
        )
        reports_df = salted_lookup_join(
            incoming_df, prior_totals_df, CUSTOMER_MONTH_KEY, POSITION_COLUMNS, "inner"
        )
        if (late_df := prior_totals_df.where("is_late")).isEmpty():
            return reports_df
        history_df = self.reports.read_matching(late_df, before=batch_id)
        return union_by_name(
            reports_df,
            salted_lookup_join(
                history_df, late_df, CUSTOMER_MONTH_KEY, POSITION_COLUMNS, "inner"
            ),
        )

    def result(self) -> DataFrame:
        """Return the active alerts."""
        alerts_df = self.months.read().where(F.col("crossing").isNotNull())
        return alerts_df.select(
            *CUSTOMER_MONTH_KEY,
            F.col("crossing.msg_ts").alias("alert_ts"),
            "crossing.used_calls",
            "crossing.report_no",
        )
