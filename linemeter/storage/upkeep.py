"""Compaction and cleanup for the Parquet tables of long-running jobs. Table data is unchanged."""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from linemeter.storage import files
from linemeter.storage.parquet import TARGET_FILE_BYTES, ParquetTable
from linemeter.storage.table import Table

log = logging.getLogger(__name__)


class MaintenanceReport(NamedTuple):
    """Maintenance results for one table. ``left_over`` lists deletable paths from other runs."""

    table: str
    files_before: int
    bytes_before: int
    files_after: int
    bytes_after: int
    left_over: list[str]


class MaintenanceIncompleteError(RuntimeError):
    """The table data is correct, but superseded ``paths`` from another run are still on disk."""

    def __init__(self, paths: list[str]):
        path_lines = "".join(f"\n{path}" for path in paths)
        super().__init__(
            f"all batches are stored, but an earlier run left these behind:{path_lines}"
        )
        self.paths = paths


def require_maintenance_complete(reports: Iterable[MaintenanceReport]) -> None:
    """Raise if the tables' latest ``reports`` list any paths that need manual cleanup."""
    if paths := sorted(path for report in reports for path in report.left_over):
        raise MaintenanceIncompleteError(paths)


@dataclass(frozen=True)
class TableMaintenance:
    """Compacts small files and deletes superseded ones at an interval of ``every`` batches.

    Files that a reader may have opened within the ``grace`` period are retained. Each step either
    commits a complete new version or deletes unreferenced files, so maintenance can be interrupted
    and rerun at any point. The results for each table are logged and passed to ``report``.
    """

    every: int = 16
    file_bytes: int = TARGET_FILE_BYTES
    grace: timedelta = timedelta(hours=1)
    report: Callable[[MaintenanceReport], None] | None = None

    def __post_init__(self):
        if self.every < 1 or self.file_bytes < 1:
            raise ValueError("the number of batches and the file size must be positive")

    def is_due(self, batch_id: int) -> bool:
        """Return whether maintenance should run after this batch."""
        return (batch_id + 1) % self.every == 0

    def tidy(self, tables: Sequence[Table]) -> list[MaintenanceReport]:
        """Run maintenance on all of a job's tables between batches. Database tables are skipped."""
        is_batch_complete = len({table.last_batch() for table in tables}) == 1
        parquet_tables = (table for table in tables if isinstance(table, ParquetTable))
        return [self._tidy(table, is_batch_complete) for table in parquet_tables]

    def _tidy(self, table: ParquetTable, is_batch_complete: bool) -> MaintenanceReport:
        usage_before = files.usage(table.spark, table.path)
        if is_batch_complete:
            table.settle()
        table.merge_small_files(self.file_bytes)
        orphan_paths = table.remove_superseded(self.grace)
        usage_after = files.usage(table.spark, table.path)
        log.info(
            "%s: from %d files of %d bytes to %d of %d",
            table.path,
            *usage_before,
            *usage_after,
        )
        if orphan_paths:
            log.warning(
                "an earlier run left these, which may be removed: %s", orphan_paths
            )
        report = MaintenanceReport(
            table.location, *usage_before, *usage_after, orphan_paths
        )
        if self.report:
            self.report(report)
        return report
