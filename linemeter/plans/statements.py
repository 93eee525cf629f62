"""Month-end close of charges into final statements, with later changes posted as adjustments.

A charge is posted in the month of its timestamp, or in a later month if it arrives after the grace
period. A new charge for the same customer and timestamp supersedes the previous one, and a
posting's ``amount`` is the difference between the two.

Each close is incremental: it reads the topic from the stored high-water marks, and reads only the
ledger entries whose event dates match those of the charges being processed.
"""

import math
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemeter.functions.literals import is_at_or_above_offsets
from linemeter.functions.payload import fingerprint, is_finite
from linemeter.functions.periods import to_micros, utc_day, utc_month
from linemeter.operators.offsets import (
    HIGH_WATER_MARK_SCHEMA,
    collect_offsets_by_partition,
    get_high_water_marks,
    with_arrival_time,
)
from linemeter.operators.records import (
    EVENT_ORDER,
    POSITION_COLUMNS,
    REPORT_KEY,
    charge_value,
    customer,
    union_by_name,
)
from linemeter.storage.parquet import ParquetTable
from linemeter.storage.workspace import cached

GRACE_PERIOD = timedelta(hours=48)

_MONTH_COLUMN = "statement_month"


@dataclass(frozen=True)
class StatementLedger:
    """Parquet ledger of closed months. Each close writes one batch, numbered by its last month."""

    spark: SparkSession
    folder: str

    @property
    def counted(self) -> ParquetTable:
        """All charges counted so far, used to deduplicate resent messages."""
        message_fields = (
            "arrival TIMESTAMP, msg_partition INT, msg_offset BIGINT, charge DOUBLE"
        )
        columns_ddl = (
            f"msg_ts TIMESTAMP, content BINARY, message STRUCT<{message_fields}>"
        )
        return self._table("counted", columns_ddl)

    @property
    def clocks(self) -> ParquetTable:
        """High-water marks: the last fully processed offset and time per topic partition."""
        return ParquetTable(self.spark, f"{self.folder}/clocks", HIGH_WATER_MARK_SCHEMA)

    @property
    def postings(self) -> ParquetTable:
        """The latest posted charge per report and month, with its topic position and delta."""
        message_fields = "msg_partition INT, msg_offset BIGINT, charge DOUBLE"
        return self._table(
            "postings", f"msg_ts TIMESTAMP, {message_fields}, amount DOUBLE"
        )

    @property
    def statements(self) -> ParquetTable:
        """Current-month report count and charges, plus adjustments, per customer and month."""
        columns_ddl = "report_count BIGINT, current_charge DOUBLE, adjustment DOUBLE"
        return self._table("statements", columns_ddl)

    def close(
        self,
        charges: DataFrame,
        last_month: date | None = None,
        grace: timedelta = GRACE_PERIOD,
        reread: bool = False,
    ) -> DataFrame:
        """Close all open months up to ``last_month``, or up to the latest month with a posting.

        Returns all statements. Closed statements are immutable: a late charge for a closed month is
        posted in the first open month. Raises if new statements do not reconcile with the postings.

        Partitions are assumed to be append-only. After backfilling earlier offsets into the topic,
        set ``reread`` to reprocess it in full; charges that were already counted are deduplicated.
        """
        high_water_marks = self.clocks.read().limit(0) if reread else self.clocks.read()
        self._take_in(charges, high_water_marks, last_month, grace)
        # Each step reads the previous step's stored output, so an interrupted close resumes consistently.
        counted_batch = self.counted.last_batch()
        postings_batch = self.postings.last_batch()
        if _next_month_start(counted_batch) > (
            first_open := _next_month_start(postings_batch)
        ):
            is_affected_day = _matches_days_of(
                self.counted.read().where(F.col(_MONTH_COLUMN) >= first_open)
            )
            affected_dfs = (
                table.read().where(is_affected_day)
                for table in (self.counted, self.postings)
            )
            self.postings.write_batch(
                compute_new_postings(*affected_dfs, first_open), counted_batch
            )
        postings_batch = self.postings.last_batch()
        statements_batch = self.statements.last_batch()
        if postings_batch != statements_batch:
            is_new = F.col(_MONTH_COLUMN) >= _next_month_start(statements_batch)
            postings = self.postings.read().where(is_new)
            with cached(statements_of(postings)) as statements:
                _require_balance(statements, postings)
                self.statements.write_batch(statements, postings_batch)
        return self.statements.read()

    def _take_in(
        self,
        charges: DataFrame,
        high_water_marks: DataFrame,
        last_month: date | None,
        grace: timedelta,
    ) -> None:
        """Ingest the new charges for the months being closed into the ``counted`` table."""
        first_open = max(
            _next_month_start(table.last_batch())
            for table in (self.counted, self.postings)
        )
        unread = charges.where(
            is_at_or_above_offsets(
                collect_offsets_by_partition(high_water_marks, F.col("msg_offset") + 1)
            )
        )
        payload_hash = fingerprint(F.col("msg_value")).alias("content")
        messages = unread.select(
            customer(), *EVENT_ORDER, payload_hash, charge_value().alias("charge")
        )
        with cached(with_arrival_time(messages, high_water_marks)) as timed:
            new_charges = first_charges(timed, first_open, grace)
            if self.counted.exists():
                existing_charges = self.counted.read().where(_matches_days_of(timed))
                new_charges = new_charges.join(
                    existing_charges, [*REPORT_KEY, "content"], "left_anti"
                )
            last_month = last_month or new_charges.agg(F.max(_MONTH_COLUMN)).first()[0]
            if last_month is None or last_month < first_open:
                return
            due_charges = new_charges.where(F.col(_MONTH_COLUMN) <= last_month)
            self.counted.write_batch(
                due_charges, last_month.year * 12 + last_month.month - 1
            )
            # A charge is never posted after its arrival month. Grace-period arrivals are reread next time.
            processed = timed.where(utc_month(F.col("arrival")) <= last_month)
            self.clocks.replace(
                get_high_water_marks(union_by_name(high_water_marks, processed))
            )

    def _table(self, name: str, columns_ddl: str) -> ParquetTable:
        schema = f"customer STRING, {_MONTH_COLUMN} DATE, {columns_ddl}"
        return ParquetTable(
            self.spark, f"{self.folder}/{name}", schema, partition_by=(_MONTH_COLUMN,)
        )


def first_charges(
    timed: DataFrame, first_open: date, grace: timedelta = GRACE_PERIOD
) -> DataFrame:
    """Deduplicate charges by key, payload and timestamp, keeping the first ``message`` and its month."""
    arrival_minus_grace = F.timestamp_micros(
        F.unix_micros("message.arrival") - to_micros(grace)
    )
    month = F.greatest(
        utc_month(F.col("msg_ts")), utc_month(arrival_minus_grace), F.lit(first_open)
    )
    return (
        timed.where(F.col("customer").isNotNull() & is_finite(F.col("charge")))
        .groupBy(*REPORT_KEY, "content")
        .agg(F.min(F.struct("arrival", *POSITION_COLUMNS, "charge")).alias("message"))
        .withColumn(_MONTH_COLUMN, month)
    )


def compute_new_postings(
    counted_charges: DataFrame, existing_postings: DataFrame, first_open: date
) -> DataFrame:
    """Return the postings from ``first_open`` on that reconcile existing ones with counted charges."""
    month = F.greatest(_MONTH_COLUMN, F.lit(first_open)).alias(_MONTH_COLUMN)
    latest_charges = counted_charges.groupBy(*REPORT_KEY, month).agg(
        F.max("message").alias("message")
    )
    candidates = latest_charges.select(*REPORT_KEY, _MONTH_COLUMN, "message.*").drop(
        "arrival"
    )

    # Each report now has one row per month, so window partitions stay small despite many corrections.
    message = F.struct(*POSITION_COLUMNS, "charge")
    previous_message = F.lag(message).over(
        Window.partitionBy(*REPORT_KEY).orderBy(_MONTH_COLUMN)
    )
    return (
        union_by_name(existing_postings.drop("amount"), candidates)
        .withColumn("before", previous_message)
        .where(
            (F.col(_MONTH_COLUMN) >= first_open) & ~message.eqNullSafe(F.col("before"))
        )
        .withColumn("amount", F.col("charge") - F.zeroifnull("before.charge"))
        .drop("before")
    )


def statements_of(postings: DataFrame) -> DataFrame:
    """Aggregate postings into one statement per customer and month."""
    is_current = utc_month(F.col("msg_ts")) == F.col(_MONTH_COLUMN)

    def sum_amount_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("amount")).otherwise(0.0))

    return postings.groupBy("customer", _MONTH_COLUMN).agg(
        F.count_if(is_current).alias("report_count"),
        sum_amount_if(is_current).alias("current_charge"),
        sum_amount_if(~is_current).alias("adjustment"),
    )


def _matches_days_of(rows: DataFrame) -> Column:
    """Build a filter for ledger entries on the event dates in ``rows`` (only a few per close)."""
    day = utc_day(F.col("msg_ts"))
    days = [event_date for (event_date,) in rows.select(day).distinct().collect()]
    # A charge is never posted before its event month, so earlier partitions can be pruned.
    return (
        day.isin(days) & (F.col(_MONTH_COLUMN) >= min(days).replace(day=1))
        if days
        else F.lit(False)
    )


def _next_month_start(month_number: int | None) -> date:
    """Return the first day of the next month, or for ``None`` a sentinel date before any message."""
    if month_number is None:
        return date(1000, 1, 1)
    year, month = divmod(month_number + 1, 12)
    return date(year, month + 1, 1)


def _require_balance(statements: DataFrame, postings: DataFrame) -> None:
    statement_amounts = statements.withColumn(
        "stated", F.col("current_charge") + F.col("adjustment")
    )
    by_month = union_by_name(
        statement_amounts, postings.select(_MONTH_COLUMN, "amount")
    ).groupBy(_MONTH_COLUMN)
    totals = by_month.agg(F.sum("stated"), F.sum("amount"), F.sum(F.abs("amount")))
    for month, statement_total, posting_total, absolute_total in totals.collect():
        if not math.isclose(
            statement_total or 0, posting_total, abs_tol=1e-9 * absolute_total
        ):
            raise ArithmeticError(
                f"{month}: {statement_total} is stated but {posting_total} posted"
            )
