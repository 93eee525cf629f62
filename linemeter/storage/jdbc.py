"""Database tables over JDBC (MySQL, PostgreSQL or Derby).

Executors read and write rows through Spark's JDBC source. A few additional SQL statements make the
writes idempotent and safe to retry, unlike Spark's own ``overwrite`` and ``append`` modes.
"""

import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from linemeter.functions.payload import is_finite
from linemeter.storage.workspace import cached

log = logging.getLogger(__name__)

_TABLE_NAME = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", re.ASCII)
_MAX_LOAD_ATTEMPTS = 3

# The SQLSTATEs for an unknown table in MySQL, in PostgreSQL, and in Derby (table and schema).
_TABLE_NOT_FOUND_SQLSTATES = ("42S02", "42P01", "42X05", "42Y07")

# Each appended row stores batch_id * 64 plus a chunk number below 64. A single index on this
# column supports both lookups by batch and parallel reads, even of a single large batch.
_CHUNK_COLUMN = "batch_chunk"
_CHUNKS_PER_BATCH = 64

# MySQL and Derby reject NaN and infinity. Each double column therefore has a companion text column
# with this suffix, which stores the non-finite value while the double column is null.
_NON_FINITE_SUFFIX = "_non_finite"


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection properties, such as ``user`` and ``password``.

    At most ``max_connections`` tasks access a table concurrently, regardless of cluster size.
    ``after_create`` is a statement to run on each new table, with a ``{table}`` name placeholder.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    after_create: str | None = None

    def table(self, name: str, schema: str) -> "JdbcTable":
        """Return a handle to the named table, which is created on the first write."""
        if not _TABLE_NAME.fullmatch(name):
            raise ValueError(f"not a plain table name: {name!r}")
        return JdbcTable(self, name, schema)

    def quote(self, column: str) -> str:
        """Quote a column name for this database's dialect, as Spark does when creating a table."""
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.url).quoteIdentifier(column)

    def execute(self, *statements: str) -> None:
        """Run the statements in one transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    connection.createStatement().executeUpdate(sql)
                connection.commit()
            except Py4JJavaError:
                connection.rollback()
                raise

    def number(self, sql: str) -> int | None:
        """Run a query and return its scalar result."""
        with self._connect() as connection:
            result = connection.createStatement().executeQuery(sql)
            result.next()
            value = result.getObject(1)
            result.close()
            return value

    def has_table(self, name: str) -> bool:
        """Return whether the table exists. Raises if the database is unreachable."""
        try:
            self.number(f"SELECT COUNT(*) FROM {name} WHERE 1 = 0")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() in _TABLE_NOT_FOUND_SQLSTATES:
                return False
            raise
        return True

    @contextmanager
    def _connect(self) -> Iterator[JavaObject]:
        jvm = self.spark._jvm
        if "driver" in self.properties:
            # Register the driver so JDBC can find a class loaded with --jars or --packages.
            registry = (
                jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
            )
            registry.register(self.properties["driver"])
        java_props = getattr(jvm, "java.util.Properties")()
        for name, value in self.properties.items():
            java_props.setProperty(name, value)
        connection = getattr(jvm, "java.sql.DriverManager").getConnection(
            self.url, java_props
        )
        try:
            yield connection
        finally:
            connection.close()


@dataclass(frozen=True)
class JdbcTable:
    """A database table that is either fully overwritten or appended to batch by batch."""

    database: Database
    name: str
    schema: str

    @property
    def location(self) -> str:
        """The JDBC URL without its parameters, followed by the table name."""
        return f"{re.split('[?;]', self.database.url)[0]}#{self.name.lower()}"

    def exists(self) -> bool:
        """Return whether the table exists."""
        return self.database.has_table(self.name)

    def last_batch(self) -> int | None:
        """Return the highest appended batch id, or ``None`` if there is none."""
        last_chunk = self._last_chunk() if self.exists() else None
        return None if last_chunk is None else last_chunk // _CHUNKS_PER_BATCH

    def read(self) -> DataFrame:
        """Read the table, using a partitioned JDBC read if it was written by batch appends."""
        df = self._scan()
        columns = {column.lower() for column in df.columns}
        if _CHUNK_COLUMN in columns and (last_chunk := self._last_chunk() or 0) > 0:
            df = self._scan(
                partitionColumn=_CHUNK_COLUMN,
                lowerBound=0,
                upperBound=last_chunk + 1,
                numPartitions=min(last_chunk + 1, self.database.max_connections),
            )
        return df.select(
            *(_restore_column(f, columns) for f in StructType.fromDDL(self.schema))
        )

    def replace(self, rows: DataFrame) -> None:
        """Load the rows into a staging table, then overwrite the target in one transaction."""
        staging = f"{self.name}_staging"
        encoded_df = self._storable(rows)
        self._create(encoded_df, staging)
        self._load(encoded_df, staging, "1 = 1")
        self._create(encoded_df, self.name)
        columns = ", ".join(map(self.database.quote, encoded_df.columns))
        self.database.execute(
            f"DELETE FROM {self.name}",
            f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging}",
            f"DELETE FROM {staging}",
        )

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Append the rows idempotently, replacing any earlier attempt at the same batch id."""
        first_chunk = batch_id * _CHUNKS_PER_BATCH
        chunk = (
            first_chunk
            + F.shiftright(F.monotonically_increasing_id(), 10) % _CHUNKS_PER_BATCH
        )
        encoded_df = self._storable(rows).withColumn(_CHUNK_COLUMN, chunk)
        self._create(encoded_df, self.name)
        column = self.database.quote(_CHUNK_COLUMN)
        last_chunk = first_chunk + _CHUNKS_PER_BATCH - 1
        self._load(
            encoded_df, self.name, f"{column} BETWEEN {first_chunk} AND {last_chunk}"
        )
        if batch_id == 0:
            # The first batch is often a large backlog, which loads faster before the index exists.
            index = f"{self.name.rpartition('.')[2]}_by_batch"
            try:
                self.database.execute(f"CREATE INDEX {index} ON {self.name} ({column})")
            except Py4JJavaError as error:
                log.warning(
                    "%s was not created: %s", index, error.java_exception.getMessage()
                )

    def patch(self, rows: DataFrame, on: Sequence[str]) -> None:
        """Load the rows into a staging table, then upsert them by ``on`` in one transaction.

        Upserted rows belong to no batch, so replaying a batch does not delete them.
        """
        staging = f"{self.name}_patch"
        encoded_df = self._storable(rows)
        quote = self.database.quote
        if not self.database.has_table(staging):
            self._create(encoded_df, staging)
            index = f"{staging.rpartition('.')[2]}_by_key"
            keys = ", ".join(map(quote, on))
            self.database.execute(f"CREATE INDEX {index} ON {staging} ({keys})")
        self._load(encoded_df, staging, "1 = 1")
        join_cond = " AND ".join(
            f"{staging}.{key} = {self.name}.{key}" for key in map(quote, on)
        )
        columns = values = ", ".join(map(quote, encoded_df.columns))
        if _CHUNK_COLUMN in map(str.lower, self._scan().columns):
            columns = f"{columns}, {quote(_CHUNK_COLUMN)}"
            values = f"{values}, -1"
        self.database.execute(
            f"DELETE FROM {self.name} WHERE EXISTS (SELECT 1 FROM {staging} WHERE {join_cond})",
            f"INSERT INTO {self.name} ({columns}) SELECT {values} FROM {staging}",
            f"DELETE FROM {staging}",
        )

    def _load(self, rows: DataFrame, table: str, condition: str) -> None:
        """Replace the rows of ``table`` that match ``condition`` with ``rows``.

        Each task commits independently, so a task retried after an executor loss can insert
        duplicates. A row count check detects this, and the load is then retried.
        """
        delete_sql = f"DELETE FROM {table} WHERE {condition}"
        with cached(rows):
            expected = rows.count()
            try:
                for _ in range(_MAX_LOAD_ATTEMPTS):
                    self.database.execute(delete_sql)
                    self._insert(rows, table)
                    actual = self.database.number(
                        f"SELECT COUNT(*) FROM {table} WHERE {condition}"
                    )
                    if actual == expected:
                        return
                    log.warning(
                        "%s received %d rows instead of %d", table, actual, expected
                    )
                raise RuntimeError(
                    f"could not store exactly {expected} rows in {table}"
                )
            except Exception:
                # If the database is unreachable, the next attempt deletes these rows instead.
                with suppress(Py4JJavaError):
                    self.database.execute(delete_sql)
                raise

    def _last_chunk(self) -> int | None:
        column = self.database.quote(_CHUNK_COLUMN)
        return self.database.number(f"SELECT MAX({column}) FROM {self.name}")

    def _insert(self, rows: DataFrame, table: str) -> None:
        writer = rows.write.options(
            numPartitions=self.database.max_connections, batchsize=10_000
        )
        writer.jdbc(self.database.url, table, "append", dict(self.database.properties))

    def _create(self, template_df: DataFrame, table: str) -> None:
        if not self.database.has_table(table):
            self._insert(template_df.limit(0), table)
            if self.database.after_create:
                self.database.execute(self.database.after_create.format(table=table))

    def _scan(self, **options) -> DataFrame:
        # Disable predicate pushdown for Derby, which stores text as CLOBs and cannot compare them.
        push_filters = not self.database.url.startswith("jdbc:derby:")
        reader = self.database.spark.read.options(
            fetchsize=10_000, pushDownPredicate=push_filters, **options
        )
        return reader.jdbc(
            self.database.url, self.name, properties=dict(self.database.properties)
        )

    def _storable(self, rows: DataFrame) -> DataFrame:
        columns = []
        for schema_field in StructType.fromDDL(self.schema):
            value = F.col(schema_field.name)
            if schema_field.dataType == DoubleType():
                non_finite_text = F.when(~is_finite(value), value.cast("string"))
                columns.append(F.when(is_finite(value), value).alias(schema_field.name))
                columns.append(
                    non_finite_text.alias(schema_field.name + _NON_FINITE_SUFFIX)
                )
            else:
                columns.append(value)
        return rows.select(*columns)


def _restore_column(schema_field: StructField, table_columns: set[str]) -> Column:
    value = F.col(schema_field.name).cast(schema_field.dataType)
    if (text_column := schema_field.name.lower() + _NON_FINITE_SUFFIX) in table_columns:
        value = F.coalesce(value, F.col(text_column).cast("double"))
    return value.alias(schema_field.name)
