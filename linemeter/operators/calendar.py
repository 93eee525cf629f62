"""Operators for low-cardinality day, week and month columns."""

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_missing_dates(
    df: DataFrame, date_col: str, step: Literal["day", "month"]
) -> DataFrame:
    """Add a row of nulls for each date missing between the first and the last.

    The input has one row per day or month, so it is small enough for an unpartitioned window.
    """
    next_date = F.lead(date_col).over(Window.orderBy(date_col))
    range_end = F.coalesce(F.date_sub(next_date, 1), date_col)
    dates = F.sequence(date_col, "_until", F.expr(f"INTERVAL 1 {step}"))
    exploded_df = df.withColumn("_until", range_end).withColumn(
        "_date", F.explode(dates)
    )
    is_original = F.col("_date") == F.col(date_col)
    value_cols = (
        F.when(is_original, F.col(c)).alias(c) for c in df.columns if c != date_col
    )
    return exploded_df.select(F.col("_date").alias(date_col), *value_cols)
