"""Replay archived messages to a streaming job in caller-defined batches, such as one per week."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linemeter.functions.periods import utc_week
from linemeter.sources.topics import ArchivedTopic
from linemeter.storage import files
from linemeter.storage.workspace import SPLITTABLE_OPTIONS


class Replay:
    """A topic that starts empty and receives messages one batch at a time.

    ``batch_key`` assigns each message an integer, and batches are delivered in ascending key order.
    Messages are staged in ``folder`` once, in parallel, so a batch may span many files.
    The files are splittable, so even a single-file batch can be read by many tasks.
    """

    def __init__(self, messages: DataFrame, batch_key: Column, folder: str):
        self._spark = messages.sparkSession
        self.waiting = f"{folder}/waiting"
        self.topic = ArchivedTopic(self._spark, f"{folder}/delivered")
        keyed_df = messages.withColumn("instalment", batch_key)
        # Disable dictionary encoding: too few values repeat within a small row group to benefit.
        writer = keyed_df.write.options(**SPLITTABLE_OPTIONS).option(
            "parquet.enable.dictionary", False
        )
        writer.partitionBy("instalment").parquet(self.waiting)
        files.make_folder(self._spark, self.topic.path)

    @classmethod
    def weekly(cls, messages: DataFrame, folder: str) -> "Replay":
        """Create a replay with one batch per UTC week of the message timestamps."""
        return cls(messages, F.unix_date(utc_week(F.col("msg_ts"))), folder)

    def deliveries(self) -> Iterator[int]:
        """Move the next batch into the topic on each iteration and yield its key."""
        batch_dirs = files.matching(self._spark, f"{self.waiting}/instalment=*")
        for batch_key, batch_dir in sorted(
            (int(d.rpartition("=")[2]), d) for d in batch_dirs
        ):
            files.move(self._spark, batch_dir, f"{self.topic.path}/{batch_key}")
            yield batch_key

    def feed(self, query: StreamingQuery) -> None:
        """Deliver the batches to a running query, waiting for each one to be processed."""
        for _ in self.deliveries():
            # Wait twice: the first call can return on a listing taken just before the delivery.
            query.processAllAvailable()
            query.processAllAvailable()
