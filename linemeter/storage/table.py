"""Protocols shared by database-backed and file-backed tables."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame


class Table(Protocol):
    """A table whose writes are idempotent under batch replays and task retries."""

    @property
    def location(self) -> str:
        """An identifier that two instances share if and only if they refer to the same table."""

    def exists(self) -> bool:
        """Return whether the table has been written."""

    def read(self) -> DataFrame:
        """Read the table without its internal metadata columns."""

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite the table. Readers see the old rows or the new ones, never a mix."""

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Writing the same batch again adds no rows."""

    def patch(self, rows: DataFrame, on: Sequence[str]) -> None:
        """Atomically upsert ``rows``, replacing all stored rows that match on columns ``on``."""

    def last_batch(self) -> int | None:
        """Return the highest committed batch ID, if any."""


class TableStore(Protocol):
    """A catalog of named tables."""

    def table(self, name: str, schema: str) -> Table:
        """Return the named table with the given DDL schema. It need not exist yet."""
