"""Detect archive files that were deleted after being listed but before being read.

The Kafka source fails on its own when unread input is lost. The file source fails only if a file
is deleted while a batch is reading it. It skips missing files when it replays a batch or plans one
from a cached listing. The checkpoint records those files, so their existence can be checked before
the batch is committed.
"""

from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from linemeter.storage import files


def require_pending_files(spark: SparkSession, checkpoint_dir: str) -> None:
    """Raise if an input file of a single-source job's uncommitted batch no longer exists."""
    source_logs = _list_batch_files(spark, f"{checkpoint_dir}/sources/0")
    batch_id = max(source_logs, default=None)
    if batch_id is None or batch_id in _list_batch_files(
        spark, f"{checkpoint_dir}/commits"
    ):
        return
    entry = F.from_json("value", "path STRING, batchId BIGINT").alias("entry")
    log_df = spark.read.text(source_logs[batch_id]).select(entry)
    # Filter by batch: Kafka stores offsets here, and every tenth file log compacts earlier entries.
    for (path,) in (
        log_df.where(F.col("entry.batchId") == batch_id).select("entry.path").collect()
    ):
        if not files.is_file(spark, unquote(path)):
            raise FileNotFoundError(f"{path} vanished before it was read")


def _list_batch_files(spark: SparkSession, log_dir: str) -> dict[int, str]:
    paths = files.matching(spark, f"{log_dir}/[0-9]*")
    return {int(path.rpartition("/")[2].partition(".")[0]): path for path in paths}
