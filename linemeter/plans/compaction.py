"""Validation and compaction of the CSV folders written by the remaining-calls job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemeter.storage import files
from linemeter.storage.csv import HEADER, read_remaining_calls, remaining_calls_schema
from linemeter.storage.parquet import ParquetTable
from linemeter.storage.workspace import materialize

_DAY_KEY = ("usage_day",)

# A day with at most this many rows is always written by one task.
MIN_ROWS_TO_SPLIT = 1_000_000


def summarize_folder(results: DataFrame) -> DataFrame:
    """Return one row of validation statistics: row and null counts, min, max and sums."""
    calls = F.col("total_day_calls")
    return results.agg(
        F.count("*").alias("row_count"),
        F.count_if(calls.isNull()).alias("null_rows"),
        F.min(calls).alias("min_calls"),
        F.max(calls).alias("max_calls"),
        F.sum(calls).alias("calls_sum"),
        F.sum("remaining_calls").alias("remaining_sum"),
    )


def daily_table(
    spark: SparkSession, folder: str, extras: Sequence[str] = _DAY_KEY
) -> ParquetTable:
    """Return the target table of ``compact_by_day``, partitioned and upserted by ``usage_day``."""
    if "usage_day" not in extras:
        raise ValueError(
            "only rows that were written with their usage_day can be laid out by day"
        )
    return ParquetTable(
        spark,
        folder,
        remaining_calls_schema(extras),
        key=_DAY_KEY,
        partition_by=_DAY_KEY,
    )


def compact_by_day(
    spark: SparkSession,
    csv_folder: str,
    table_folder: str,
    extras: Sequence[str] | None = None,
) -> DataFrame:
    """Compact a CSV folder that has ``usage_day`` into a ``daily_table`` and return per-day stats.

    Only the partitions for days present in the folder are overwritten, so reruns are idempotent.
    Raises ``RuntimeError`` if any day's row count differs between the source and the table.
    """
    source_df = read_remaining_calls(spark, csv_folder, extras)
    table = daily_table(spark, table_folder, source_df.columns[len(HEADER) :])
    files.require_disjoint_paths(
        {
            "the CSV folder": files.qualify_path(spark, csv_folder),
            "the table": table.location,
        }
    )
    source_counts = materialize(
        source_df.groupBy("usage_day").agg(F.count("*").alias("rows_before"))
    )
    table.upsert(_repartition_by_day(source_df, source_counts))
    target_stats = (
        table.read()
        .withColumn("file", F.input_file_name())
        .groupBy("usage_day")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("total_day_calls").isNull()).alias("null_rows"),
            F.sum("remaining_calls").alias("remaining_sum"),
            F.count_distinct("file").alias("file_count"),
        )
    )
    daily_stats = materialize(source_counts.join(target_stats, "usage_day", "left"))
    mismatches = daily_stats.where(
        ~F.col("rows_before").eqNullSafe(F.col("row_count"))
    ).take(1)
    if mismatches:
        raise RuntimeError(f"compaction changed the number of rows: {mismatches[0]}")
    return daily_stats.drop("rows_before")


def _repartition_by_day(rows: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """Repartition by day, salting large days so that several tasks write them.

    Spark's rebalance hint alone sizes partitions by compressed bytes, which underestimates days
    with many identical rows.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_partition = (
        daily_counts.agg(F.sum("rows_before")).scalar() / num_partitions
    )
    num_salts = F.ceil(
        F.col("rows_before") / F.greatest(rows_per_partition, F.lit(MIN_ROWS_TO_SPLIT))
    )
    # One row per calendar day, so this is small enough to broadcast for any date range.
    salts_per_day = F.broadcast(
        daily_counts.select("usage_day", num_salts.alias("lanes"))
    )
    return (
        rows.withColumn("task", F.spark_partition_id())
        .join(salts_per_day, "usage_day", "left")
        .withColumn("lane", F.col("task") % F.col("lanes"))
        .select(*rows.columns, "lane")
        .hint("rebalance", "usage_day", "lane")
    )
