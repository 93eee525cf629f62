"""Parse raw messages into typed rows. All functions support batch and streaming DataFrames."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linemeter.defaults import CHURNED_FLAG, FIELD_SEPARATOR, NOT_CHURNED_FLAG
from linemeter.functions import payload

# Uniquely identifies a message within its topic.
POSITION_COLUMNS = ("msg_partition", "msg_offset")
# Sort order of a customer's messages: producer timestamp, with ties broken by position.
EVENT_ORDER = ("msg_ts", *POSITION_COLUMNS)
# Join key between the calls message and the charge message of one usage report.
REPORT_KEY = ("customer", "msg_ts")

CALLS_RECORD_SCHEMA = "total_day_calls INT"
CHARGE_RECORD_SCHEMA = "total_day_charge DOUBLE"
FULL_CHARGE_RECORD_SCHEMA = f"{CHARGE_RECORD_SCHEMA}, switch_code STRING, ticket_no INT"

_FIELD_PARSERS: dict[str, Callable[[Column], Column]] = {
    "string": payload.to_text,
    "int": payload.to_int,
    "bigint": lambda text: payload.to_int(text, "bigint"),
    "double": payload.to_double,
}


def message_text() -> Column:
    """Decode the full message payload as text."""
    return payload.decode_payload(F.col("msg_value"))


def customer() -> Column:
    """Decode the message key as a ``customer`` column; null if the message has no key."""
    return payload.decode_payload(F.col("msg_key")).alias("customer")


def record_fields(schema: StructType | str, sep: str = FIELD_SEPARATOR) -> list[Column]:
    """Parse the payload's leading fields using ``schema``; missing or malformed fields are null."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if len(fields) == 1:
        raw_values = [payload.first_field(message_text(), sep)]
    else:
        parts = payload.split_fields(message_text(), sep, limit=len(fields) + 1)
        raw_values = [payload.get_field(parts, index) for index in range(len(fields))]
    columns = []
    for field, raw_value in zip(fields, raw_values):
        type_name = field.dataType.simpleString()
        if type_name not in _FIELD_PARSERS:
            raise ValueError(
                f"{field.name} is {type_name}; use one of {list(_FIELD_PARSERS)}"
            )
        columns.append(_FIELD_PARSERS[type_name](raw_value).alias(field.name))
    return columns


def parse_records(
    messages: DataFrame,
    schema: StructType | str,
    sep: str = FIELD_SEPARATOR,
    keep: Sequence[str | Column] = (),
) -> DataFrame:
    """Return one row per message: the ``keep`` columns, then the ``schema`` fields by position."""
    return messages.select(*keep, *record_fields(schema, sep))


def select_envelopes(messages: DataFrame) -> DataFrame:
    """Select each message's customer, timestamp and position without reading the payload."""
    return messages.select(customer(), *EVENT_ORDER)


def filter_keyed(messages: DataFrame) -> DataFrame:
    """Keep only messages with a non-null customer key."""
    return messages.where(F.col("msg_key").isNotNull())


def calls_value() -> Column:
    """Parse the call count from the payload; null if malformed."""
    return record_fields(CALLS_RECORD_SCHEMA)[0]


def charge_value() -> Column:
    """Parse the charge from the payload, which may be NaN or infinite; null if malformed."""
    return record_fields(CHARGE_RECORD_SCHEMA)[0]


def flag_value() -> Column:
    """Parse the churn flag as a boolean; null unless the payload exactly matches a flag."""
    text = message_text()
    return F.when(text == CHURNED_FLAG, True).when(text == NOT_CHURNED_FLAG, False)


def with_parsed_column(
    messages: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Add a parsed column that downstream filters will not re-evaluate.

    Predicate pushdown moves a filter below a projection by inlining the expression, which here
    would run the regex and the cast twice per row. A one-element generator blocks the pushdown.
    """
    return messages.withColumn(output_col, F.explode(F.array(value)))


def parse_valid_calls(messages: DataFrame) -> DataFrame:
    """Return the envelope and ``total_day_calls`` of each message with a valid call count."""
    parsed_df = with_parsed_column(messages, "total_day_calls", calls_value())
    valid_df = parsed_df.where(F.col("total_day_calls").isNotNull())
    return valid_df.select(customer(), *EVENT_ORDER, "total_day_calls")


def parse_finite_charges(messages: DataFrame) -> DataFrame:
    """Return the envelope and ``total_day_charge`` of each message with a finite charge."""
    parsed_df = with_parsed_column(messages, "total_day_charge", charge_value())
    finite_df = parsed_df.where(payload.is_finite(F.col("total_day_charge")))
    return finite_df.select(customer(), *EVENT_ORDER, "total_day_charge")


def parse_churn_flags(messages: DataFrame) -> DataFrame:
    """Return the envelope and ``churned`` of each message that exactly matches either flag."""
    flags_df = messages.select(customer(), *EVENT_ORDER, flag_value().alias("churned"))
    return flags_df.where(F.col("churned").isNotNull())


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    union_df, *other_dfs = dfs
    for df in other_dfs:
        union_df = union_df.unionByName(df, allowMissingColumns=True)
    return union_df


def union_customer_usage(calls: DataFrame, charges: DataFrame) -> DataFrame:
    """Union the customers' valid calls and finite charges so that one shuffle groups both."""
    return union_by_name(
        parse_valid_calls(filter_keyed(calls)),
        parse_finite_charges(filter_keyed(charges)),
    )
