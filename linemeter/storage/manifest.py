"""A versioned manifest of the directories that make up a Parquet table.

A version is committed when its file is renamed to its final name. A hint file records the latest
version, so finding it takes a constant number of file operations regardless of history length.
"""

import json
import time
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from linemeter.storage import files


@dataclass(frozen=True)
class Segment:
    """The immutable output of a single write.

    ``leaves`` are the directories containing data files, relative to ``folder``. ``level`` is the
    number of compactions its rows have been through, and ``buckets`` is its number of key buckets.
    """

    folder: str
    leaves: list[str]
    file_count: int
    size: int
    last_batch: int
    level: int = 0
    buckets: int = 1

    def is_small(self, target_file_bytes: int) -> bool:
        """Return whether files average under half the target size and compaction could grow them.

        A compacted segment counts as one file, since its files are split only by partitioning.
        """
        return 2 * self.size < target_file_bytes * (
            1 if self.level else self.file_count
        )


@dataclass(frozen=True)
class Version:
    """A table snapshot after ``batch``. ``is_settled`` means no replay needs earlier versions."""

    number: int
    batch: int
    segments: list[Segment]
    is_settled: bool = False
    created: float = field(default_factory=time.time)


@dataclass(frozen=True)
class Manifest:
    """The version history of one table. Assumes a single writer at a time."""

    spark: SparkSession
    folder: str

    def path_of(self, version_number: int) -> str:
        """Return the path of a version's manifest file."""
        return f"{self.folder}/{version_number}.json"

    def newest_first(self) -> Iterator[Version]:
        """Yield the retained versions from newest to oldest, reading each file lazily."""
        number = self._latest_number()
        while number >= 0 and (
            text := files.read_text(self.spark, self.path_of(number))
        ):
            entry = json.loads(text)
            yield Version(
                **entry | {"segments": [Segment(**s) for s in entry["segments"]]}
            )
            number -= 1

    def publish(self, version: Version) -> None:
        """Commit a version as current. Raises if another writer has already used its number."""
        tmp_path = f"{self.folder}/draft-{uuid.uuid4().hex}"
        path = self.path_of(version.number)
        files.write_bytes(self.spark, tmp_path, json.dumps(asdict(version)).encode())
        if files.exists(self.spark, path):
            raise FileExistsError(f"another writer has published {path}")
        files.move(self.spark, tmp_path, path)
        files.write_bytes(
            self.spark, self._hint, b"%d" % version.number, overwrite=True
        )

    @property
    def _hint(self) -> str:
        return f"{self.folder}/latest"

    def _latest_number(self) -> int:
        try:
            number = int(files.read_text(self.spark, self._hint) or -1)
        except (Py4JJavaError, ValueError):
            # The hint file is being rewritten concurrently.
            number = -1
        if number < 0 or not files.exists(self.spark, self.path_of(number)):
            version_paths = files.matching(self.spark, f"{self.folder}/*.json")
            return max(
                (int(path.rpartition("/")[2][:-5]) for path in version_paths),
                default=-1,
            )
        # The hint is stale if a writer stopped between publishing a version and updating the hint.
        while files.exists(self.spark, self.path_of(number + 1)):
            number += 1
        return number
