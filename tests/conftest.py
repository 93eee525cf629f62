"""Fixtures shared by all tests."""

import pytest

from linemeter.queries.catalog import QUERIES
from linemeter.sources.topics import ArchivedTopic
from linemeter.storage.parquet import ParquetStore
from linemeter.streaming.runner import Run
from tests import datasets
from tests.support import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_local_session(
        **{
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    yield session
    for query in session.streams.active:
        query.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return datasets.write_dataset(
        tmp_path_factory.mktemp("awkward"), **datasets.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return datasets.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path) -> ParquetStore:
    return ParquetStore(spark, str(tmp_path / "tables"))


@pytest.fixture
def run(tmp_path) -> Run:
    return Run(tmp_path.name, str(tmp_path / "checkpoint"))


@pytest.fixture
def archive(spark, tmp_path):
    """Return a factory that creates an empty archived topic in the named folder."""

    def make_topic(name: str) -> ArchivedTopic:
        (tmp_path / name).mkdir()
        return ArchivedTopic(spark, str(tmp_path / name))

    return make_topic


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on a dataset with only the given tables populated."""
    return lambda name, **tables: QUERIES[name](
        spark, datasets.write_dataset(tmp_path, **tables)
    )
