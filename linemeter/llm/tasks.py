"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded inputs."""

import io
import math
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linemeter.llm import arrays
from linemeter.storage import files
from linemeter.storage.workspace import new_run_folder

# Bytes of text per batch. Intermediate arrays use roughly 20 times as much memory.
BATCH_BYTES = 2 << 20
# Maximum bytes of text per shuffle partition. Tasks process it one batch or group at a time.
PARTITION_BYTES = 512 << 20
# Maximum Arrow batch size sent from the JVM to Python, unless the session overrides it. Both sides
# hold several off-heap copies, which no memory setting accounts for.
TRANSFER_BYTES = 8 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = dict[str, object]

_contexts_with_package = weakref.WeakSet()


def partition_count(spark: SparkSession, text_bytes: int) -> int:
    """Return the partition count for ``text_bytes``, at least ``spark.sql.shuffle.partitions``."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, math.ceil(text_bytes / PARTITION_BYTES))


def group_count(text_bytes: int, group_bytes: int, partitions: int) -> int:
    """Return the number of ``group_bytes``-sized groups, rounded to a multiple of ``partitions``."""
    return partitions * max(1, round(text_bytes / group_bytes / partitions))


def dealt(rows: DataFrame, key: str, partitions: int) -> DataFrame:
    """Assign groups to partitions round-robin by their integer ``key``.

    Hash partitioning so few large groups would cause skew, with some tasks getting several times
    the average load.
    """
    return rows.withColumn(key, F.col(key).cast("int")).repartitionById(partitions, key)


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition, passed as batches of about ``batch_bytes`` of text."""
    output_schema = _prepare_arrow_udf(rows, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in _split_batch(batch, batch_bytes)
        )
        for columns in func(chunks):
            yield pa.RecordBatch.from_pydict(columns, output_schema)
            # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch and build a DataFrame from the columns it returns."""
    return map_partitions(rows, lambda batches: map(func, batches), schema, batch_bytes)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as one table. The caller must ensure that groups are small."""
    output_schema = _prepare_arrow_udf(rows, schema)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_pydict(func(group), output_schema), schema
    )


def map_group_pairs(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup both DataFrames by ``key`` and apply ``func``; either side may be empty."""
    output_schema = _prepare_arrow_udf(left, schema)
    cogrouped = left.groupBy(key).cogroup(right.groupBy(key))
    return cogrouped.applyInArrow(
        lambda a, b: pa.Table.from_pydict(func(a, b), output_schema), schema
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables that exceed ``rows`` by at most their last batch."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def runs(batch: pa.RecordBatch, key: str) -> Iterator[pa.RecordBatch]:
    """Yield each run of consecutive rows with the same value in the numeric column ``key``."""
    starts = arrays.run_starts(batch[key].to_numpy())
    for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, stop - start)


def _split_batch(batch: pa.RecordBatch, batch_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices that exceed ``batch_bytes`` by at most their last row."""
    row_bytes = np.ones(batch.num_rows, np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    starts = np.unique(
        (np.cumsum(row_bytes) - row_bytes) // batch_bytes, return_index=True
    )[1]
    for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, stop - start)


def _prepare_arrow_udf(rows: DataFrame, schema: str) -> pa.Schema:
    spark = rows.sparkSession
    _distribute_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, TRANSFER_BYTES)
    return to_arrow_schema(StructType.fromDDL(schema))


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they need not install it."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    staging_dir = new_run_folder(spark, "code")
    zip_path = f"{staging_dir}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, zip_path, zip_buffer.getvalue())
    files.remove_at_exit(spark, staging_dir)
    spark.sparkContext.addPyFile(zip_path)
    _contexts_with_package.add(spark.sparkContext)
