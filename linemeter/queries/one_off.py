"""Execution context for a single query run: its input data and an isolated working directory."""

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from linemeter.sources.dataset import AVERAGE_SCHEMA, Dataset
from linemeter.sources.replay import Replay
from linemeter.sources.topics import Topic
from linemeter.storage.stores import create_private_store
from linemeter.storage.table import TableStore
from linemeter.storage.workspace import new_run_folder
from linemeter.streaming.runner import Job, Run, drain


class OneOffRun:
    """Run context with its own checkpoint, output path and database in a new directory."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str):
        self.data = Dataset(spark, data_dir)
        self.folder = new_run_folder(spark, name)
        self.output = f"{self.folder}/output"
        self.run = Run(self.folder.rpartition("/")[2], f"{self.folder}/checkpoint")

    @cached_property
    def store(self) -> TableStore:
        """The run's database."""
        return create_private_store(self.data.spark, f"{self.folder}/tables")

    def load_baseline(self, name: str) -> None:
        """Copy the dataset's stored average into the named table in the run's database."""
        self.store.table(name, AVERAGE_SCHEMA).replace(self.data.stored_average)

    def weekly(self, topic: Topic) -> Replay:
        """Create a replay that delivers the topic in weekly batches."""
        return Replay.weekly(topic.read(), f"{self.folder}/replay")

    def drain(self, job: Job) -> DataFrame:
        """Run the job over all available input and return its stored output."""
        return drain(job, self.run)

    def drain_in_instalments(self, job: Job, replay: Replay) -> DataFrame:
        """Run the job with one micro-batch per replay batch and return its stored output."""
        query = job.start(replace(self.run, every="0 seconds"))
        try:
            replay.feed(query)
        finally:
            query.stop()
        return job.result()
