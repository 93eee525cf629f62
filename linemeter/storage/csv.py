"""The CSV output dialect: comma-separated, a header in every file, null written as ``""``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linemeter.storage import files

WRITE_OPTIONS = {"header": "true", "nullValue": '""'}

# The two required columns of a remaining-calls file, and the optional columns that may follow.
HEADER = ("Total_day_calls", "Remaining_Calls")
EXTRA_COLUMNS = {"msg_partition": "INT", "msg_offset": "BIGINT", "usage_day": "DATE"}


def read_csv(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    """Read every committed row of a CSV directory, including all-null rows.

    Pass the directory itself, not a glob, so that Spark uses the streaming sink's commit log and
    skips uncommitted files left by a crash. A header or value that does not match the schema fails
    the read instead of producing nulls.
    """
    return spark.read.csv(
        path, schema=schema, sep=sep, header=True, enforceSchema=False, mode="FAILFAST"
    )


def require_known_extras(extra_cols: Sequence[str]) -> None:
    """Raise if a column is not in ``EXTRA_COLUMNS``, since it could not be read back."""
    if unknown := set(extra_cols) - set(EXTRA_COLUMNS):
        raise ValueError(f"not columns of a remaining-calls folder: {sorted(unknown)}")


def remaining_calls_schema(extra_cols: Sequence[str]) -> str:
    """Return the DDL schema of a remaining-calls directory written with ``extra_cols``."""
    require_known_extras(extra_cols)
    columns = [f"{name.lower()} INT" for name in HEADER]
    return ", ".join(columns + [f"{name} {EXTRA_COLUMNS[name]}" for name in extra_cols])


def read_remaining_calls(
    spark: SparkSession, path: str, extra_cols: Sequence[str] | None = None
) -> DataFrame:
    """Read a remaining-calls directory, inferring ``extra_cols`` from a header if omitted."""
    if extra_cols is None:
        has_files = files.exists(spark, f"{path}/*.csv")
        extra_cols = (
            spark.read.csv(path, header=True).columns[len(HEADER) :]
            if has_files
            else ()
        )
    return read_csv(spark, path, remaining_calls_schema(extra_cols))
