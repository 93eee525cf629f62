"""Estimate customers retained, lost and gained between weeks, using one theta sketch per week.

A theta sketch keeps the smallest hashes of its keys. Unlike cardinality-only sketches, it supports
set intersection and difference. Adding a key is idempotent.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linemeter.functions.periods import utc_week
from linemeter.operators.records import filter_keyed, union_by_name
from linemeter.sources.topics import Topic
from linemeter.storage.parquet import ParquetTable
from linemeter.storage.workspace import cached
from linemeter.streaming.runner import Run, write_batches

_WEEK_KEY = ("week_start",)


@dataclass(frozen=True)
class WeeklyRetention:
    """Maintains a sketch of each week's active customers on both networks, including late data.

    A sketch holds ``2 ** precision_bits`` hashes. By default it takes 256 KB and is exact for up to
    32,768 customers. Above that, the standard error is 0.55% of the two weeks' combined customers.
    """

    calls: Topic
    partner_calls: Topic
    folder: str
    precision_bits: int = 15

    @property
    def sketches(self) -> ParquetTable:
        """The sketch table, with one row per week that has a keyed message.

        Each batch reads and writes only the weeks it contains.
        """
        schema = "week_start DATE, sketch BINARY"
        return ParquetTable(
            self.calls.spark, self.folder, schema, key=_WEEK_KEY, partition_by=_WEEK_KEY
        )

    def start(self, run: Run) -> StreamingQuery:
        """Start or resume the job."""
        messages = filter_keyed(
            union_by_name(self.calls.stream(), self.partner_calls.stream())
        )
        # Hash the key first so that empty keys, which the sketch would skip, are counted.
        active_customers = messages.select(
            utc_week(F.col("msg_ts")).alias("week_start"),
            F.xxhash64("msg_key").alias("key"),
        )
        return write_batches(active_customers, self._add, run, [self.sketches])

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        sketch_agg = F.theta_sketch_agg("key", self.precision_bits).alias("sketch")
        # The union also trims a sketch to its nominal size, making it independent of key order.
        union_agg = F.theta_union_agg("sketch", self.precision_bits).alias("sketch")
        with cached(batch_df.groupBy(*_WEEK_KEY).agg(sketch_agg)) as new_sketches:
            combined_df = union_by_name(
                new_sketches, self.sketches.read_matching(new_sketches, before=batch_id)
            )
            self.sketches.write_batch(
                combined_df.groupBy(*_WEEK_KEY).agg(union_agg), batch_id
            )

    def result(self) -> DataFrame:
        """Return retention estimates for every pair of weeks, using only the stored sketches."""
        return retention_between_weeks(self.sketches.read())


def retention_between_weeks(sketches: DataFrame) -> DataFrame:
    """Estimate the customers retained, lost and gained per ``earlier_week`` and ``later_week``.

    Week pairs are built from the dates alone, whose count grows with the time span rather than the
    data volume.
    """
    weeks = sketches.agg(F.collect_list("week_start").alias("weeks"))
    later_weeks = F.filter("weeks", lambda week: week > F.col("earlier_week"))
    week_pairs = (
        weeks.withColumn("earlier_week", F.explode("weeks"))
        .select("earlier_week", F.explode(later_weeks).alias("later_week"))
        .repartition(
            int(sketches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
    )
    for side in ("earlier", "later"):
        week_pairs = week_pairs.join(
            sketches.toDF(f"{side}_week", side), f"{side}_week"
        )

    def estimate_customers(sketch: Column, prefix: str) -> Column:
        return F.theta_sketch_estimate(sketch).alias(f"{prefix}_customers")

    return week_pairs.select(
        "earlier_week",
        "later_week",
        estimate_customers(F.theta_intersection("earlier", "later"), "kept"),
        estimate_customers(F.theta_difference("earlier", "later"), "lost"),
        estimate_customers(F.theta_difference("later", "earlier"), "gained"),
    )
