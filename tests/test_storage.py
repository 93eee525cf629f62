"""Test JDBC and Parquet tables: atomic replacement, replayed batches and failed writes."""

import math
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from linemeter.storage import files, workspace
from linemeter.storage.csv import read_csv, read_remaining_calls
from linemeter.storage.jdbc import Database, JdbcTable
from linemeter.storage.parquet import ParquetStore, ParquetTable
from linemeter.storage.stores import embedded_database, create_private_store
from tests.support import assert_rows_equal

SCHEMA = "name STRING, amount DOUBLE"


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    return embedded_database(spark, str(tmp_path_factory.mktemp("database")))


@pytest.fixture(params=["database", "folder"])
def table(request, spark, database, tmp_path):
    store = (
        database if request.param == "database" else ParquetStore(spark, str(tmp_path))
    )
    return store.table(request.node.originalname, SCHEMA)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA)


def make_partially_failing_df(spark):
    """Return a two-partition DataFrame whose second partition fails on evaluation."""
    amount = F.when(F.col("id") < 50, F.col("id")).otherwise(F.raise_error("task lost"))
    return spark.range(0, 100, 1, 2).withColumns(
        {"name": F.lit("x"), "amount": amount * 1.0}
    )


def test_replace_keeps_nulls_and_non_finite_numbers(table, rows):
    assert not table.exists()
    table.replace(rows(("old", 1.0)))
    values = [
        ("a", math.nan),
        ("b", math.inf),
        ("c", -math.inf),
        (None, None),
        ("é", 0.1 + 0.2),
    ]
    table.replace(rows(*values))
    assert_rows_equal(table.read(), values)
    assert_rows_equal(
        table.read().where(F.col("name") == "é"), [("é", 0.30000000000000004)]
    )


def test_failed_replace_preserves_existing_rows(spark, table, rows):
    table.replace(rows(("old", 1.0)))
    with pytest.raises(Exception, match="task lost"):
        table.replace(make_partially_failing_df(spark))
    assert_rows_equal(table.read(), [("old", 1.0)])


def test_replace_is_atomic_for_concurrent_readers(spark, table):
    def make_version_df(version: int):
        return spark.range(0, 6, 1, 3).withColumns(
            {"name": F.lit("x"), "amount": F.lit(version * 1.0)}
        )

    table.replace(make_version_df(0))
    with ThreadPoolExecutor(1) as pool:
        write_future = pool.submit(
            lambda: [table.replace(make_version_df(version)) for version in range(1, 5)]
        )
        while not write_future.done():
            amounts = [row.amount for row in table.read().collect()]
            assert len(amounts) == 6 and len(set(amounts)) == 1
        write_future.result()


def test_write_batch_is_idempotent(table, rows):
    assert table.last_batch() is None
    table.write_batch(rows(("a", 1.0), ("a", 1.0)), 0)
    table.write_batch(rows(("b", 2.0)), 1)
    table.write_batch(rows(("b", 2.0)), 1)
    assert_rows_equal(table.read(), [("a", 1.0), ("a", 1.0), ("b", 2.0)])
    assert table.last_batch() == 1


def test_failed_batch_commits_no_rows(spark, table, rows):
    table.write_batch(rows(("a", 1.0)), 0)
    with pytest.raises(Exception, match="task lost"):
        table.write_batch(make_partially_failing_df(spark), 1)
    assert_rows_equal(table.read(), [("a", 1.0)])
    table.write_batch(rows(("b", 2.0)), 1)
    assert_rows_equal(table.read(), [("a", 1.0), ("b", 2.0)])


def test_duplicate_rows_from_task_retry_are_removed(database, rows, monkeypatch):
    table = database.table("doubled", SCHEMA)
    table.write_batch(rows(("a", 1.0)), 0)
    original_insert, calls = JdbcTable._insert, []

    def duplicate_first_insert(self, df, name):
        calls.append(name)
        for _ in range(2 if len(calls) == 1 else 1):
            original_insert(self, df, name)

    monkeypatch.setattr(JdbcTable, "_insert", duplicate_first_insert)
    table.write_batch(rows(("b", 2.0)), 1)
    assert_rows_equal(table.read(), [("a", 1.0), ("b", 2.0)])


def test_one_large_batch_is_read_in_parallel(spark, database):
    table = database.table("large", "id BIGINT")
    table.write_batch(spark.range(0, 20_000, 1, 2), 0)
    partition_counts = table.read().groupBy(F.spark_partition_id()).count().collect()
    assert (
        sum(row["count"] for row in partition_counts) == 20_000
        and len(partition_counts) > 4
    )


def test_reads_externally_created_table(database):
    database.execute("CREATE TABLE foreign_average (avg_value DOUBLE)")
    database.execute("INSERT INTO foreign_average VALUES (31.25)")
    assert_rows_equal(
        database.table("foreign_average", "avg_value DOUBLE").read(), [(31.25,)]
    )


def test_exists_raises_when_database_is_unreachable(spark, tmp_path):
    with pytest.raises(Exception, match="not found"):
        Database(spark, f"jdbc:derby:{tmp_path}/absent").table("t", SCHEMA).exists()


def test_rejects_sql_injection_in_table_names_and_hides_credentials(spark):
    # The URL and password are dummy values.
    database = Database(
        spark, "jdbc:mysql://host/db?password=hunter2", {"password": "hunter2"}
    )
    table = database.table("totals", SCHEMA)
    assert "hunter2" not in repr(table) + table.location
    with pytest.raises(ValueError, match="plain table name"):
        database.table("t; DROP TABLE average", SCHEMA)


def test_upserts_replace_all_rows_of_a_key_across_compactions(spark, tmp_path, rows):
    table = ParquetTable(spark, str(tmp_path), SCHEMA, key=("name",), compact_every=2)
    assert_rows_equal(table.read(), [])
    table.write_batch(rows(("a", 1.0), ("a", 2.0), ("b", 1.0)), 0)
    table.write_batch(rows(("c", 1.0)), 1)
    old_segments = {Path(name).parent.name for name in table.read().inputFiles()}
    table.write_batch(rows(("a", 3.0)), 2)
    table.write_batch(rows(("b", 4.0), ("b", 5.0)), 3)
    assert_rows_equal(table.read(), [("a", 3.0), ("b", 4.0), ("b", 5.0), ("c", 1.0)])
    assert_rows_equal(
        table.read(before=2), [("a", 1.0), ("a", 2.0), ("b", 1.0), ("c", 1.0)]
    )
    assert not old_segments & {
        Path(name).parent.name for name in table.read().inputFiles()
    }
    assert {Path(p).name for p in table.superseded() if "segment=" in p} == old_segments


def test_patch_upserts_by_key_without_advancing_batch_id(spark, database, tmp_path):
    for store in (database, ParquetStore(spark, str(tmp_path))):
        table = store.table("patched", "id INT, amount INT")
        for batch_id, values in enumerate([[(1, 1), (1, 1), (2, 2)], [(3, 3)]]):
            table.write_batch(spark.createDataFrame(values, table.schema), batch_id)
        table.patch(spark.createDataFrame([(1, 10), (4, None)], table.schema), ["id"])
        assert_rows_equal(table.read(), [(1, 10), (2, 2), (3, 3), (4, None)])
        assert table.last_batch() == 1


def test_file_operations_and_segments_stay_bounded_across_batches(
    spark, tmp_path, monkeypatch
):
    table = ParquetTable(spark, str(tmp_path), "id BIGINT", compact_every=4)
    original_resolve = files._resolve
    operation_counts = []

    def count_and_resolve(*args):
        operation_counts[-1] += 1
        return original_resolve(*args)

    monkeypatch.setattr(files, "_resolve", count_and_resolve)
    for batch_id in range(36):
        operation_counts.append(0)
        table.write_batch(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
    assert sum(operation_counts[-16:]) <= sum(operation_counts[4:20])
    assert (
        operation_counts[-1] == operation_counts[1]
        and len(table.read().inputFiles()) <= 9
    )
    assert_rows_equal(table.read(), [(n,) for n in range(36)])
    assert_rows_equal(table.read_last_batch(before=30), [(29,)])


@pytest.mark.parametrize("hint", [None, "", "0"])
def test_finds_latest_version_with_missing_or_stale_hint(spark, tmp_path, rows, hint):
    table = ParquetTable(spark, str(tmp_path), SCHEMA)
    for batch_id in range(3):
        table.write_batch(rows(("a", 1.0)), batch_id)
    hint_path = tmp_path / "_versions" / "latest"
    if hint is None:
        hint_path.unlink()
    else:
        hint_path.write_text(hint)
    assert table.last_batch() == 2 and table.read().count() == 3


def test_key_lookup_prunes_buckets(spark, tmp_path):
    key = ("id",)
    table = ParquetTable(
        spark, str(tmp_path), "id BIGINT, n INT", key, (), key, bucket_bytes=4000
    )
    table.write_batch(spark.range(20_000).withColumn("n", F.lit(0)), 0)
    table.write_batch(spark.range(2).withColumn("n", F.lit(1)), 1)
    result_df = table.read_matching(spark.range(1, 3))
    assert_rows_equal(result_df.where("id IN (1, 2)"), [(1, 1), (2, 0)])
    assert result_df.count() < 20_000 / 8 and table.read().count() == 20_000
    bucket_files = set(table.read(before=1).inputFiles())
    table.merge_small_files(file_bytes=50_000)
    assert bucket_files <= set(table.read().inputFiles())


def test_reader_keeps_snapshot_when_table_is_replaced(spark, tmp_path, rows):
    table = ParquetTable(spark, str(tmp_path), SCHEMA)
    table.replace(rows(("a", 1.0)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("amount", F.col("amount") + 1))
    assert_rows_equal(snapshot_df, [("a", 1.0)])
    assert_rows_equal(table.read(), [("a", 2.0)])


def test_reads_csv_with_bom_and_semicolon_delimiter(spark, tmp_path):
    (tmp_path / "people.csv").write_text(
        "\ufeffName;Age\r\nAda;21\r\n;\r\n", encoding="utf-8"
    )
    assert_rows_equal(
        read_csv(spark, str(tmp_path), "Name STRING, Age INT", ";"),
        [("Ada", 21), (None, None)],
    )


def test_csv_read_fails_on_schema_mismatch(spark, tmp_path):
    (tmp_path / "other.csv").write_text("width,height\n1,2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_remaining_calls(spark, str(tmp_path)).collect()


def test_rejects_nested_paths():
    files.require_disjoint_paths({"one": "/data/out", "other": "/data/output"})
    with pytest.raises(ValueError, match="one and other overlap"):
        files.require_disjoint_paths({"one": "/data/out/rows", "other": "/data/out/"})


def test_runs_and_checkpoints_use_shared_folder(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert workspace.new_run_folder(spark, "job").startswith(f"file:{shared_dir}/job-")
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    workspace.materialize(spark.range(3))
    assert set(shared_dir.glob("*/rdd-*")) > existing_checkpoints


def test_private_store_uses_parquet_instead_of_embedded_database_on_cluster(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://host:7077")
    assert create_private_store(spark, str(tmp_path)) == ParquetStore(
        spark, str(tmp_path)
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
