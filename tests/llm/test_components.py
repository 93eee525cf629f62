"""Test connected components against a reference that merges sets one edge at a time."""

import random

import pyarrow as pa
import pytest

from linemeter.llm import components, tasks
from tests.llm.support import compute_component_ids
from tests.support import assert_rows_equal

NODE_COUNT = 600


def generate_graph() -> tuple[list[int], list[tuple[int, int]]]:
    """Generate shuffled ids with a chain, a star, small clusters, a self-loop and a duplicate edge."""
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(200)] + [(250, n) for n in range(251, 400)]
    edges += [
        (rng.randrange(400, NODE_COUNT), rng.randrange(400, NODE_COUNT))
        for _ in range(90)
    ]
    return rng.sample(range(-NODE_COUNT, NODE_COUNT), NODE_COUNT), [
        *edges,
        (220, 220),
        (1, 0),
    ]


@pytest.fixture(params=["true", "false"], ids=["in one task", "over several tasks"])
def layout(request, spark):
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, request.param)
    yield
    spark.conf.unset(conf_key)


def test_labels_connected_nodes_with_smallest_id_in_component(spark, layout):
    ids, edges = generate_graph()
    result_df = components.connected_components(
        spark.createDataFrame(list(enumerate(ids)), "node long, id long"),
        spark.createDataFrame(edges, "a long, b long"),
    )
    expected_ids = compute_component_ids(NODE_COUNT, edges, ids)
    connected_nodes = {node for a, b in edges if a != b for node in (a, b)}
    assert_rows_equal(
        result_df, [(node, expected_ids[node]) for node in connected_nodes]
    )


def test_coalesce_batches_bounds_size_and_preserves_rows():
    batches = pa.table({"n": range(25)}).to_batches(max_chunksize=4)
    tables = list(tasks.coalesce_batches(batches, 10))
    assert [len(table) for table in tables] == [12, 12, 1]
    assert pa.concat_tables(tables)["n"].to_pylist() == list(range(25))
    assert list(tasks.coalesce_batches([], 10)) == []
