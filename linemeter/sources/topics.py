"""Message topics with a common schema, read live from Kafka or from a Parquet archive."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemeter.functions.literals import is_below_offsets
from linemeter.storage import files

MESSAGE_SCHEMA = (
    "msg_key BINARY, msg_value BINARY, topic STRING, msg_partition INT, msg_offset BIGINT, "
    "msg_ts TIMESTAMP, ts_type INT"
)

# Maps Kafka source columns to message schema columns, which avoid SQL keywords.
_KAFKA_COLUMNS = {
    "key": "msg_key",
    "value": "msg_value",
    "topic": "topic",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "msg_ts",
    "timestampType": "ts_type",
}

# The connector's sentinel for a partition's earliest offset in ``startingOffsets``.
_KAFKA_EARLIEST = -2

# By default the file source skips files over a week older than the newest, which can affect moved
# or restored files. The check cannot be disabled, so use a very large ``maxFileAge``.
_UNLIMITED_FILE_AGE = "10000000d"


class Topic(Protocol):
    """A log of messages, each uniquely identified by partition and offset."""

    spark: SparkSession

    def read(self) -> DataFrame:
        """Read all currently available messages as a batch DataFrame."""

    def stream(
        self, fail_on_data_loss: bool = True, start: Mapping[int, int] | None = None
    ) -> DataFrame:
        """Read the messages as a streaming DataFrame.

        ``fail_on_data_loss`` fails the query if unread input has been deleted. ``start`` maps each
        partition to its starting offset.
        """

    def require_offsets(self, next_offsets: Mapping[int, int]) -> None:
        """Raise if a partition's earliest available offset is past the job's resume offset."""

    def from_beginning(self) -> "Topic":
        """Return this topic configured so that a new job also reads the backlog."""


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to match ``MESSAGE_SCHEMA``."""
    return kafka_df.select(
        *(F.col(name).alias(alias) for name, alias in _KAFKA_COLUMNS.items())
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A live Kafka topic. Requires the ``spark-sql-kafka-0-10`` package.

    ``starting`` applies only to a job without a checkpoint; ``latest`` skips the backlog.
    ``min_partitions`` splits a busy partition across several tasks, and ``max_offsets_per_trigger``
    limits the batch size. ``options`` are passed to the connector unchanged and take precedence.
    ``connector`` may name another data source with the same options and schema.
    """

    spark: SparkSession
    servers: str
    name: str
    starting: str = "latest"
    min_partitions: int | None = None
    max_offsets_per_trigger: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def read(self) -> DataFrame:
        """Read all messages that the broker still retains."""
        options = self.read_options()
        return from_kafka_columns(
            self.spark.read.load(format=self.connector, **options)
        )

    def stream(
        self, fail_on_data_loss: bool = True, start: Mapping[int, int] | None = None
    ) -> DataFrame:
        """Stream the messages. Kafka requires ``start`` to include the highest partition."""
        options = self.stream_options(fail_on_data_loss, start)
        return from_kafka_columns(
            self.spark.readStream.load(format=self.connector, **options)
        )

    def require_offsets(self, next_offsets: Mapping[int, int]) -> None:
        """Do nothing: the connector performs this check when ``failOnDataLoss`` is enabled."""

    def from_beginning(self) -> "KafkaTopic":
        """Return a copy that starts at the earliest offsets, overriding any other start option."""
        options = {
            k: v
            for k, v in self.options.items()
            if not k.lower().startswith("starting")
        }
        return replace(self, starting="earliest", options=options)

    def read_options(self) -> dict[str, str]:
        """Build the connector options for a batch read."""
        options = {"kafka.bootstrap.servers": self.servers, "subscribe": self.name}
        if self.min_partitions:
            options["minPartitions"] = str(self.min_partitions)
        return options | dict(self.options)

    def stream_options(
        self, fail_on_data_loss: bool = True, start: Mapping[int, int] | None = None
    ) -> dict[str, str]:
        """Build the connector options for a streaming read."""
        starting = self.starting if start is None else "earliest"
        if start:
            offsets = {p: start.get(p, _KAFKA_EARLIEST) for p in range(max(start) + 1)}
            starting = json.dumps({self.name: offsets})
        options = {
            "startingOffsets": starting,
            "failOnDataLoss": str(fail_on_data_loss).lower(),
        }
        if self.max_offsets_per_trigger:
            options["maxOffsetsPerTrigger"] = str(self.max_offsets_per_trigger)
        return options | self.read_options()


@dataclass(frozen=True)
class ArchivedTopic:
    """A topic archived as a Parquet file, or as a directory that may receive more files.

    Subdirectories are read recursively without partition discovery, so every column must be stored
    in the files. A batch reads all new files unless limited by ``max_bytes_per_trigger``. A file is
    new if the job has not read its path before, regardless of its modification time.
    """

    spark: SparkSession
    path: str
    max_bytes_per_trigger: int | None = None
    # Per-partition cache of an offset known to be in the archive and the file that contains it.
    _witnesses: dict[int, tuple[int, str]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def read(self) -> DataFrame:
        """Read all archived messages."""
        reader = self.spark.read.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.path)

    def stream(
        self, fail_on_data_loss: bool = True, start: Mapping[int, int] | None = None
    ) -> DataFrame:
        """Stream the archive files. Partitions missing from ``start`` are read in full."""
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).options(
            recursiveFileLookup=True,
            ignoreMissingFiles=not fail_on_data_loss,
            maxFileAge=_UNLIMITED_FILE_AGE,
        )
        if self.max_bytes_per_trigger:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_trigger)
        messages = reader.parquet(self._stream_path())
        return messages.where(~is_below_offsets(start)) if start else messages

    def require_offsets(self, next_offsets: Mapping[int, int]) -> None:
        """Raise if file expiry has moved a partition's earliest offset past its next offset.

        As with a broker, only the start of a partition is checked, not later gaps. This is cheap
        enough to run on every batch: one scan caches each partition's last file with an offset at
        or before the next offset, and the scan is repeated only when a cached file is deleted.
        """
        if all(self._is_witnessed(*position) for position in next_offsets.items()):
            return
        at_or_before = is_below_offsets(
            {partition: n + 1 for partition, n in next_offsets.items()}
        )
        floor_offset = F.max(F.when(at_or_before, F.col("msg_offset"))).alias("offset")
        by_file = self.read().groupBy(
            "msg_partition", F.col("_metadata.file_path").alias("file")
        )
        partition_offsets_df = (
            by_file.agg(F.min("msg_offset").alias("first"), floor_offset)
            .groupBy("msg_partition")
            .agg(F.min("first"), F.max(F.struct("offset", "file")))
        )
        for partition, earliest, (offset, file) in sorted(
            partition_offsets_df.collect()
        ):
            if earliest > (next_offset := next_offsets.get(partition, earliest)):
                lost = (
                    f"offsets {next_offset} to {earliest - 1} of partition {partition}"
                )
                raise FileNotFoundError(
                    f"{lost} vanished from {self.path} before they were read"
                )
            if offset is not None:
                self._witnesses[partition] = (offset, unquote(file))

    def from_beginning(self) -> "ArchivedTopic":
        """Return this topic unchanged, since an archive is always read from the beginning."""
        return self

    def _is_witnessed(self, partition: int, next_offset: int) -> bool:
        if partition not in self._witnesses:
            return False
        offset, file = self._witnesses[partition]
        return offset <= next_offset and files.is_file(self.spark, file)

    def _stream_path(self) -> str:
        if not files.exists(self.spark, self.path):
            raise FileNotFoundError(f"there is no archive at {self.path}")
        if not files.is_file(self.spark, self.path):
            return self.path
        # The file source rejects a literal path to a single file but accepts a matching glob.
        return f"{self.path[:-1]}[{self.path[-1]}]"
