"""File operations on any file system that Spark supports (HDFS, object stores, local disk)."""

import re
import weakref
from itertools import combinations

from pyspark.sql import SparkSession

_SCHEME_AND_HOST = re.compile(r"([^/:]+:)?(//[^/]*)?")

# Cached per session and host, because each file system lookup copies the whole session config.
_file_system_cache = weakref.WeakKeyDictionary()


def _path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _path(spark, path)
    host = _SCHEME_AND_HOST.match(path).group()
    cache = _file_system_cache.setdefault(spark, {})
    if host not in cache:
        cache[host] = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
    return cache[host], hadoop_path


def _glob(spark: SparkSession, pattern: str):
    file_system, hadoop_path = _resolve(spark, pattern)
    return file_system.globStatus(hadoop_path) or []


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, normalised path, including its scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on a local or locally mounted file system."""
    return qualify_path(spark, path).startswith("file:")


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether anything matches a path or glob pattern."""
    return len(_glob(spark, pattern)) > 0


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file rather than a directory or a glob pattern."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isFile(hadoop_path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    return [status.getPath().toString() for status in _glob(spark, pattern)]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system."""
    file_system, hadoop_path = _resolve(spark, source)
    if not file_system.rename(hadoop_path, _path(spark, target)):
        raise OSError(f"could not move {source} to {target}")


def get_file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file that matches a glob pattern."""
    return {
        status.getPath().toString(): status.getLen() for status in _glob(spark, pattern)
    }


def usage(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the file count and total size in bytes of a directory tree."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return 0, 0
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return ``None`` if it does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(
    spark: SparkSession, path: str, content: bytes, overwrite: bool = False
) -> None:
    """Write a small file."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path, overwrite)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory created by this application."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.delete(hadoop_path, True)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a temporary directory just created by this application for deletion on exit."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.deleteOnExit(hadoop_path)


def require_disjoint_paths(paths_by_label: dict[str, str]) -> None:
    """Raise if two of the labelled paths are equal or one is nested inside the other."""
    prefixes = {label: path.rstrip("/") + "/" for label, path in paths_by_label.items()}
    for (label, prefix), (other_label, other_prefix) in combinations(
        prefixes.items(), 2
    ):
        if prefix.startswith(other_prefix) or other_prefix.startswith(prefix):
            raise ValueError(
                f"{label} and {other_label} overlap: {prefix} and {other_prefix}"
            )
