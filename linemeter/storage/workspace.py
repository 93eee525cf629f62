"""The cluster-wide shared directory for checkpoints and the outputs of one-off runs."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from linemeter.storage import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
# Parquet options that keep row groups small and files splittable even with megabyte-sized rows.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}
# A row group is read by one task, and by default it holds millions of narrow rows.
SPLITTABLE_OPTIONS = {"parquet.block.size": 2 << 20}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Without that setting a session on one machine gets a temporary folder. On a cluster a missing
    setting is an error, because executors could not read each other's files.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        # The config may have been set after the SparkContext started.
        if not (current_dir or "").startswith(
            files.qualify_path(spark, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
        return configured_dir
    if current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linemeter-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path for a run under the shared directory."""
    return files.qualify_path(
        spark, f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that they survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_scratch_table(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table, deleted at application exit, and read it back.

    Unlike ``materialize``, this provides compression, column pruning and accurate size statistics
    for Spark's join planning.
    """
    spark = rows.sparkSession
    path = new_run_folder(spark, name)
    rows.write.options(**LARGE_ROW_OPTIONS).parquet(path, compression="zstd")
    files.remove_at_exit(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
