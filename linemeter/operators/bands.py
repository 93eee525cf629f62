"""Classification of charges against a baseline mean, for both batch and streaming DataFrames."""

import logging
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemeter.functions.measures import ChargeBand
from linemeter.storage.workspace import write_scratch_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Baselines:
    """A snapshot of a baseline table, which isolates a running job from overwrites of the table.

    Each ``avg_value`` is replicated across ``lanes`` salt buckets. Spark has accurate size
    statistics for the snapshot, so it broadcasts the usual single-row table and distributes the
    join across the salt buckets for a large one.
    """

    rows: DataFrame
    lanes: int

    @classmethod
    def pin(cls, table: DataFrame) -> Self:
        """Snapshot the table. Log a warning and continue if it does not have exactly one row."""
        num_salts = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salt = F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))).alias("_lane")
        snapshot_df = write_scratch_table(
            table.select(F.col("avg_value").cast("double"), salt), "baselines"
        )
        if (row_count := snapshot_df.count() // num_salts) != 1:
            log.warning("the baseline table holds %d rows instead of one", row_count)
        return cls(snapshot_df, num_salts)


def get_mean_baseline(table: DataFrame) -> float | None:
    """Reduce a baseline table to a single value: the mean of its non-null values."""
    return table.agg(F.avg("avg_value")).first()[0]


def attach_baseline(charges: DataFrame, baselines: Baselines) -> DataFrame:
    """Pair each row with every baseline using a salted join, adding ``avg_value``."""
    salt = F.pmod(F.hash(*charges.columns), F.lit(baselines.lanes))
    # Make the join key non-nullable, or Spark would re-parse each payload just for the null check.
    salted_df = charges.withColumn("_lane", F.coalesce(salt, F.lit(0)))
    return salted_df.join(baselines.rows, "_lane").drop("_lane")


def above_band(charges: DataFrame, charge: Column, band: ChargeBand) -> DataFrame:
    """Return the rows whose charge is above the band."""
    return charges.where(band.above(charge))


def below_band(charges: DataFrame, charge: Column, band: ChargeBand) -> DataFrame:
    """Return the rows whose charge is below the band."""
    return charges.where(band.below(charge))


def within_band(charges: DataFrame, charge: Column, band: ChargeBand) -> DataFrame:
    """Return the rows whose charge is within the band, bounds included."""
    return charges.where(band.within(charge))


def band_counts(charge: Column, band: ChargeBand) -> list[Column]:
    """Return aggregates that count charges above, below and within the band in one pass.

    Rows with a null charge or band are not counted.
    """
    return [
        F.count_if(band.above(charge)).alias("above_count"),
        F.count_if(band.below(charge)).alias("below_count"),
        F.count_if(band.within(charge)).alias("within_count"),
    ]
