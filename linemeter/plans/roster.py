"""Roster file ingestion: line validation and upserts into the subscriber table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemeter.defaults import FIELD_SEPARATOR
from linemeter.functions.payload import get_field, split_fields, trim_padding
from linemeter.operators.records import union_by_name, with_parsed_column
from linemeter.sources.dataset import SUBSCRIBER_SCHEMA
from linemeter.storage.parquet import ParquetTable
from linemeter.storage.workspace import materialize

# The fields of a line, in order. Line 1 of a file is the header ``Name;Age;Customer``.
ROSTER_FIELDS = ("full_name", "age", "customer")

ACCEPTED_SCHEMA = (
    "file_id BIGINT, line_no BIGINT, delivered_at TIMESTAMP, full_name STRING, age INT, "
    "customer STRING"
)
REJECTED_SCHEMA = "file_id BIGINT, line_no BIGINT, status STRING, line_text STRING"

_AGE_PATTERN = r"^[0-9]{1,3}\z"


def validate_roster_lines(lines: DataFrame, sep: str = FIELD_SEPARATOR) -> DataFrame:
    """Return each data line with its validation ``status``, and its typed fields if ``ok``.

    Line 1 is always skipped, so a byte-order mark is harmless. Blank lines are also skipped.
    """
    text = F.col("line_text")
    parts = F.transform(
        split_fields(text, sep, limit=len(ROSTER_FIELDS) + 1), trim_padding
    )
    fields = {
        name: F.nullif(get_field(F.col("parts"), index), F.lit(""))
        for index, name in enumerate(ROSTER_FIELDS)
    }
    status = (
        F.when(F.size("parts") != len(ROSTER_FIELDS), "field_count")
        .when(F.col("customer").isNull(), "no_customer")
        .when(~F.col("age").rlike(_AGE_PATTERN), "bad_age")
        .otherwise("ok")
    )
    is_blank = (F.size("parts") == 1) & (get_field(F.col("parts")) == "")
    return (
        with_parsed_column(
            lines.where((F.col("line_no") != 1) & text.isNotNull()), "parts", parts
        )
        .where(~is_blank)
        .withColumns(fields)
        .withColumn("status", status)
        .withColumns(
            {name: F.when(is_valid_line(), F.col(name)) for name in ROSTER_FIELDS}
        )
        .withColumn("age", F.col("age").try_cast("int"))
        .drop("parts")
    )


def is_valid_line() -> Column:
    """Return a predicate that is true for lines that passed validation."""
    return F.col("status") == "ok"


def upsert_subscribers(subscribers: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert the name and age from each customer's latest valid line into ``subscribers``.

    Empty fields keep the existing value, and unknown customers are inserted. ``change_kind`` marks
    each row as ``inserted``, ``updated`` or ``unchanged``.
    """
    line_struct = F.struct("delivered_at", "file_id", "line_no", "full_name", "age")
    latest_lines = (
        validate_roster_lines(lines)
        .where(is_valid_line())
        .groupBy(F.col("customer").alias("customer_key"))
        .agg(F.max(line_struct).alias("line"))
    )
    existing = subscribers.dropDuplicates(["customer_key"]).withColumn(
        "known", F.lit(True)
    )
    name = F.coalesce("line.full_name", "full_name")
    age = F.coalesce("line.age", "age")
    is_unchanged = name.eqNullSafe(F.col("full_name")) & age.eqNullSafe(F.col("age"))
    change_kind = (
        F.when(F.col("known").isNull(), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return (
        existing.join(latest_lines, "customer_key", "full")
        .withColumns({"full_name": name, "age": age, "change_kind": change_kind})
        .drop("known", "line")
    )


def load_roster(lines: DataFrame, folder: str) -> DataFrame:
    """Write valid lines to ``<folder>/accepted`` and invalid lines to ``<folder>/rejected``.

    Returns every data line with its status, read back from those two tables.
    """
    accepted_table = ParquetTable(
        lines.sparkSession, f"{folder}/accepted", ACCEPTED_SCHEMA
    )
    rejected_table = ParquetTable(
        lines.sparkSession, f"{folder}/rejected", REJECTED_SCHEMA
    )
    validated = validate_roster_lines(lines)
    accepted_table.replace(validated.where(is_valid_line()))
    rejected_table.replace(validated.where(~is_valid_line()))
    loaded = union_by_name(
        accepted_table.read().withColumn("status", F.lit("ok")), rejected_table.read()
    )
    return loaded.select("file_id", "line_no", "status", *ROSTER_FIELDS)


def merge_roster(subscribers: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Atomically upsert roster lines into the copy of the subscriber table in ``folder``.

    The copy is initialized from ``subscribers`` if it does not exist. Returns all of its rows, each
    with the ``change_kind`` from this merge.
    """
    target_table = ParquetTable(lines.sparkSession, folder, SUBSCRIBER_SCHEMA)
    merged = materialize(
        upsert_subscribers(
            target_table.read() if target_table.exists() else subscribers, lines
        )
    )
    target_table.replace(merged)
    return merged
