"""Table store selection for one-off runs."""

import logging
import re

from pyspark.sql import SparkSession

from linemeter.storage import files
from linemeter.storage.jdbc import Database
from linemeter.storage.parquet import ParquetStore
from linemeter.storage.table import TableStore

log = logging.getLogger(__name__)

# Long enough for a task to wait behind a large load, but finite so that a stuck lock fails.
LOCK_TIMEOUT_SECONDS = 3600

_SINGLE_PROCESS_MASTER = re.compile(r"local(\[.*\])?")
_DERBY_LOG_PROPERTY = "derby.stream.error.file"


def embedded_database(spark: SparkSession, folder: str) -> Database:
    """Open or create a Derby database in a local directory. It runs in Spark's JVM with no port."""
    files.make_folder(spark, folder)
    local_path = files.qualify_path(spark, folder).removeprefix("file:")
    system = spark._jvm.java.lang.System
    if system.getProperty(_DERBY_LOG_PROPERTY) is None:
        system.setProperty(_DERBY_LOG_PROPERTY, f"{local_path}/derby.log")
    # Derby holds an in-memory lock for every row that concurrent tasks insert. Serializing the
    # tasks with table-level locking is several times faster.
    database = Database(
        spark,
        f"jdbc:derby:{local_path}/db;create=true",
        {"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
        after_create="ALTER TABLE {table} LOCKSIZE TABLE",
    )
    timeout_args = f"'derby.locks.waitTimeout', '{LOCK_TIMEOUT_SECONDS}'"
    database.execute(f"CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY({timeout_args})")
    return database


def create_private_store(spark: SparkSession, folder: str) -> TableStore:
    """Create a table store for a run that has no database configured.

    An embedded database is accessible only from its own process. If executors run in separate
    processes or ``folder`` is not local, fall back to Parquet tables in ``folder``.
    """
    is_single_process = _SINGLE_PROCESS_MASTER.fullmatch(spark.sparkContext.master)
    if is_single_process and files.is_local(spark, folder):
        return embedded_database(spark, folder)
    log.warning(
        "no database is given and executors cannot share an embedded one; using %s",
        folder,
    )
    return ParquetStore(spark, folder)
