"""Parquet tables with atomic append, upsert and overwrite for streaming jobs.

Each write goes to a new directory, a segment, and is committed once a manifest version lists it.
Segments are immutable, so readers never see a partial write, a failed write adds no rows, and a
replayed batch is detected by its batch ID. This stands in for a table format such as Delta Lake or
Iceberg, which plain Spark does not include.

Compaction is tiered, so both the number of times a row is rewritten and the number of segments a
read opens grow only logarithmically with the number of batches.
"""

import math
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linemeter.storage import files
from linemeter.storage.manifest import Manifest, Segment, Version
from linemeter.storage.workspace import SPLITTABLE_OPTIONS

TARGET_FILE_BYTES = 128 << 20
MAX_BUCKETS = 1 << 14

_BATCH, _BUCKET = "_batch", "key_bucket"

# Creation time by path of each segment and version this process wrote. It deletes only these.
_made_here: dict[str, float] = {}


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    null_cols = (
        F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    )
    return spark.range(1).select(*null_cols).limit(0)


@dataclass(frozen=True)
class ParquetTable:
    """A versioned Parquet table that supports one writer at a time.

    Without ``key``, batches are appended. With it, each batch is an upsert: its rows supersede all
    earlier rows with the same key, and only the new rows are written. If ``key`` equals
    ``partition_by``, reads simply skip the superseded partitions.

    A tier is compacted once it has ``compact_every`` segments. With ``bucket_by``, a compacted
    segment is hash-bucketed on those columns into buckets of about ``bucket_bytes``, so that
    ``read_matching`` scans little data regardless of the table size.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    compact_every: int = 16
    bucket_bytes: int = 8 << 20

    @property
    def location(self) -> str:
        """The fully qualified table path."""
        return files.qualify_path(self.spark, self.path)

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return StructType.fromDDL(self.schema).names

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._version() is not None

    def last_batch(self) -> int | None:
        """Return the highest committed batch ID, if any."""
        return version.batch if (version := self._version()) else None

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one ``before`` a batch; empty if never written."""
        return self._combine(self._segments(before)).drop(_BATCH)

    def read_last_batch(self, before: int | None = None) -> DataFrame:
        """Read only the rows of the latest batch, which for a log is its latest entry."""
        if (version := self._version(before)) is None:
            return empty_frame(self.spark, self.schema)
        latest = [
            segment
            for segment in version.segments
            if segment.last_batch == version.batch
        ]
        return self._scan(latest).where(F.col(_BATCH) == version.batch).drop(_BATCH)

    def read_matching(self, rows: DataFrame, before: int | None = None) -> DataFrame:
        """Read the table pruned to the partitions and buckets of ``rows``; may return extra rows.

        The partition columns must be non-null dates or integers.
        """
        return self._combine(self._segments_matching(rows, before)).drop(_BATCH)

    def read_writes(
        self, rows: DataFrame, batch_col: str, before: int | None = None
    ) -> DataFrame:
        """Like ``read_matching``, but without deduplication; ``batch_col`` holds the batch ID.

        This avoids a shuffle, so a caller that already groups by the key can pick the latest rows
        in that aggregation.
        """
        raw_df = self._scan(self._segments_matching(rows, before))
        return raw_df.withColumnRenamed(_BATCH, batch_col)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        version = self._version()
        batch_id = version.batch + 1 if version else 0
        self._publish(version, batch_id, [self._write_rows(rows, batch_id)])

    def upsert(self, rows: DataFrame) -> None:
        """Write ``rows`` with the next batch ID. Use only on tables that no stream writes to."""
        last_batch_id = self.last_batch()
        self.write_batch(rows, 0 if last_batch_id is None else last_batch_id + 1)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Append or upsert one micro-batch, unless it is already committed."""
        version = self._version()
        if version and batch_id <= version.batch:
            # Evaluate the batch anyway, since a stateful query commits its state only then.
            rows.write.format("noop").mode("append").save()
            return
        while version and (to_compact := self._due_for_merging(version.segments)):
            version = self._merge(version, to_compact, TARGET_FILE_BYTES)
        existing, added = version.segments if version else [], self._write_rows(
            rows, batch_id
        )
        if self._is_keyed_by_folder:
            overwritten = set(added.leaves)
            existing = [
                replace(s, leaves=sorted(set(s.leaves) - overwritten)) for s in existing
            ]
        self._publish(version, batch_id, [*existing, added])

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Atomically rewrite the table with ``transform``, which must preserve its input columns.

        Unlike ``replace``, this does not consume a batch ID, so the table's job can still resume.
        """
        if version := self._version():
            self._swap(
                version, version.segments, transform(self._combine(version.segments))
            )

    def patch(self, rows: DataFrame, on: Sequence[str]) -> None:
        """Atomically upsert ``rows``, replacing all stored rows that match on the columns ``on``.

        Only segments that contain matching rows are rewritten.
        """
        if (version := self._version()) is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        stored_df = self._scan(version.segments).withColumn(
            "_file", F.input_file_name()
        )
        folder = F.regexp_extract("_file", "segment=s[0-9a-f]{32}", 0)
        matches = (
            stored_df.join(rows, list(on), "left_semi")
            .select(folder)
            .distinct()
            .collect()
        )
        affected = [
            segment for segment in version.segments if (segment.folder,) in matches
        ]
        unchanged_df = self._combine(affected).join(rows, list(on), "left_anti")
        self._swap(
            version,
            affected,
            unchanged_df.unionByName(self._numbered(rows, version.batch)),
        )

    def merge_small_files(self, file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact segments whose files are under half of ``file_bytes``, without changing data.

        A keyed table is fully compacted, which drops its superseded rows, once a quarter of its
        bytes are outside its largest segment.
        """
        if (version := self._version()) is None:
            return
        selected = [
            segment for segment in version.segments if segment.is_small(file_bytes)
        ]
        max_size = max((segment.size for segment in version.segments), default=0)
        if self.key and 3 * _total_size(version.segments) >= 4 * max_size:
            selected = version.segments
        if len(selected) > 1 or any(
            s.level == 0 and s.file_count > len(s.leaves) for s in selected
        ):
            self._merge(version, selected, file_bytes)

    def settle(self) -> None:
        """Mark the last batch as final, so that no replay needs the snapshot before it.

        This is safe once all of the job's tables have the batch, as a replay then writes nothing.
        """
        if (version := self._version()) and not version.is_settled:
            self._publish(version, version.batch, version.segments, is_settled=True)

    def superseded(self, grace: timedelta = timedelta(0)) -> list[str]:
        """List the segments and versions needed by neither a replay nor a reader within ``grace``.

        This includes uncommitted writes, whether abandoned or still in progress.
        """
        cutoff, retained, current = time.time() - grace.total_seconds(), set(), None
        can_replay = can_read = False
        for version in self._manifest.newest_first():
            current = current or version
            retained |= {
                f"{version.number}.json",
                *(segment.folder for segment in version.segments),
            }
            can_replay |= version.is_settled or version.batch < current.batch
            can_read |= version.created <= cutoff
            if can_replay and can_read:
                break
        paths = files.matching(self.spark, f"{self.path}/segment=*")
        paths += files.matching(self.spark, f"{self._manifest.folder}/*.json")
        unreferenced = (
            path for path in paths if path.rpartition("/")[2] not in retained
        )
        return [path for path in unreferenced if _made_here.get(path, 0) <= cutoff]

    def remove_superseded(self, grace: timedelta = timedelta(0)) -> list[str]:
        """Delete the ``superseded`` paths that this process wrote and return the remaining ones.

        Call this between writes. Paths left by earlier runs must be deleted by the operator.
        """
        superseded = set(self.superseded(grace))
        for path in [path for path in _made_here.copy() if path in superseded]:
            files.remove(self.spark, path)
            superseded.remove(path)
            del _made_here[path]
        return sorted(superseded)

    @property
    def _manifest(self) -> Manifest:
        return Manifest(self.spark, f"{self.path}/_versions")

    @property
    def _is_keyed_by_folder(self) -> bool:
        return bool(self.key) and self.key == self.partition_by

    def _version(self, before: int | None = None) -> Version | None:
        version = None
        for version in self._manifest.newest_first():
            if before is None or version.batch < before:
                return version
            if version.is_settled and version.batch == before:
                return version
        if version and version.number > 0:
            raise LookupError(
                f"{self.path} no longer has its state before batch {before}"
            )
        return None

    def _segments(self, before: int | None) -> list[Segment]:
        return version.segments if (version := self._version(before)) else []

    def _segments_matching(self, rows: DataFrame, before: int | None) -> list[Segment]:
        segments = self._segments(before)
        max_buckets = max((segment.buckets for segment in segments), default=1)
        if not segments or (max_buckets == 1 and not self.partition_by):
            return segments
        # Collects at most one row per partition and bucket.
        targets = (
            rows.select(*self.partition_by, self._bucket(max_buckets))
            .distinct()
            .collect()
        )

        def prune_segment(segment: Segment) -> Segment:
            specs = ((*row[:-1], row[-1] % segment.buckets) for row in targets)
            leaves = {
                "/".join(map("{}={}".format, self._folder_columns, spec))
                for spec in specs
            }
            return replace(
                segment, leaves=[leaf for leaf in segment.leaves if leaf in leaves]
            )

        return [prune_segment(segment) for segment in segments]

    def _publish(
        self,
        parent: Version | None,
        batch: int,
        segments: list[Segment],
        is_settled: bool = False,
    ) -> Version:
        non_empty = [segment for segment in segments if segment.leaves]
        version = Version(
            parent.number + 1 if parent else 0, batch, non_empty, is_settled
        )
        self._manifest.publish(version)
        path = self._manifest.path_of(version.number)
        _made_here[files.qualify_path(self.spark, path)] = version.created
        return version

    def _due_for_merging(self, segments: list[Segment]) -> list[Segment]:
        """Select segments to compact: a full tier, or else batches big enough to need bucketing."""
        if self._is_keyed_by_folder:
            return []
        tiers = defaultdict(list)
        for segment in segments:
            if self.key or self.bucket_by or segment.is_small(TARGET_FILE_BYTES):
                tiers[segment.level].append(segment)
        oversized = [
            s for s in tiers[0] if self.bucket_by and s.size > 2 * self.bucket_bytes
        ]
        return next(
            (t for t in tiers.values() if len(t) >= max(self.compact_every, 2)),
            oversized,
        )

    def _merge(
        self, version: Version, inputs: list[Segment], file_bytes: int
    ) -> Version:
        rows = self._combine(inputs)
        total_bytes = _total_size(inputs)
        num_partitions = len(
            {leaf.rpartition("/")[0] for segment in inputs for leaf in segment.leaves}
        )
        min_buckets = (
            total_bytes / num_partitions / self.bucket_bytes if self.bucket_by else 1
        )
        num_buckets = min(2 ** math.ceil(math.log2(max(min_buckets, 1))), MAX_BUCKETS)

        def repartition(rows: DataFrame) -> DataFrame:
            if self._folder_columns:
                return rows.hint("rebalance", *self._folder_columns)
            return rows.coalesce(math.ceil(total_bytes / file_bytes))

        merged = self._write(
            rows,
            max(segment.last_batch for segment in inputs),
            num_buckets,
            repartition,
        )
        merged = replace(merged, level=max(segment.level for segment in inputs) + 1)
        retained = [segment for segment in version.segments if segment not in inputs]
        return self._publish(
            version, version.batch, [*retained, merged], version.is_settled
        )

    @property
    def _folder_columns(self) -> list[str]:
        return (
            [*self.partition_by, _BUCKET] if self.bucket_by else list(self.partition_by)
        )

    def _bucket(self, num_buckets: int) -> Column:
        """Return the bucket ID. Counts are powers of two, so finer buckets nest in coarser ones."""
        return (
            F.pmod(F.xxhash64(*self.bucket_by), F.lit(num_buckets))
            if num_buckets > 1
            else F.lit(0)
        )

    def _swap(
        self, version: Version, old_segments: list[Segment], rows: DataFrame
    ) -> None:
        new_segment = self._write(rows.select(*self.columns, _BATCH), version.batch)
        retained = [
            segment for segment in version.segments if segment not in old_segments
        ]
        self._publish(
            version, version.batch, [*retained, new_segment], version.is_settled
        )

    def _numbered(self, rows: DataFrame, batch_id: int) -> DataFrame:
        return rows.select(*self.columns, F.lit(batch_id).cast("bigint").alias(_BATCH))

    def _write_rows(self, rows: DataFrame, batch_id: int) -> Segment:
        return self._write(self._numbered(rows, batch_id), batch_id)

    def _write(
        self,
        rows: DataFrame,
        batch: int,
        num_buckets: int = 1,
        repartition: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> Segment:
        folder = f"segment=s{uuid.uuid4().hex}"
        path = f"{self.location}/{folder}"
        _made_here[path] = time.time()
        if self.bucket_by:
            rows = rows.withColumn(_BUCKET, self._bucket(num_buckets))
        repartition(rows).write.options(**SPLITTABLE_OPTIONS).partitionBy(
            *self._folder_columns
        ).parquet(path)
        pattern = "/".join(
            [path, *(f"{name}=*" for name in self._folder_columns), "part-*"]
        )
        sizes = files.get_file_sizes(self.spark, pattern)
        leaves = {name.removeprefix(f"{path}/").rpartition("/")[0] for name in sizes}
        return Segment(
            folder,
            sorted(leaves),
            len(sizes),
            sum(sizes.values()),
            batch,
            0,
            num_buckets,
        )

    def _scan(self, segments: Sequence[Segment]) -> DataFrame:
        schema = f"{self.schema}, {_BATCH} BIGINT"
        folders = [
            f"{self.path}/{s.folder}/{leaf}" for s in segments for leaf in s.leaves
        ]
        if not folders:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*self.columns, _BATCH)

    def _combine(self, segments: Sequence[Segment]) -> DataFrame:
        """Read the segments, keeping only the rows from the latest batch for each key."""
        rows = self._scan(segments)
        if (
            not self.key
            or self._is_keyed_by_folder
            or sum(bool(s.leaves) for s in segments) < 2
        ):
            return rows
        batch_rank = F.rank().over(
            Window.partitionBy(*self.key).orderBy(F.desc(_BATCH))
        )
        return (
            rows.withColumn("_age", batch_rank).where(F.col("_age") == 1).drop("_age")
        )


def _total_size(segments: Sequence[Segment]) -> int:
    return sum(segment.size for segment in segments)


@dataclass(frozen=True)
class ParquetStore:
    """A table store with one subdirectory per table."""

    spark: SparkSession
    folder: str

    def table(self, name: str, schema: str) -> ParquetTable:
        """Return the named table, which need not exist yet."""
        return ParquetTable(self.spark, f"{self.folder}/{name}", schema)
