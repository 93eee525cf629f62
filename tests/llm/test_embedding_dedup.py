"""Tests for the multi-index and embedding deduplication against a brute-force pairwise search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from linemeter.llm import embedding_dedup, embedding_recall, queries, vector_codes
from linemeter.llm.multi_index import MultiIndex
from tests.llm.support import compute_component_ids, with_conflicting_columns
from tests.support import assert_rows_equal, get_sample_data_dir


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    return with_conflicting_columns(df.repartition(3))


def compute_expected_rows(rows, threshold=0.93):
    ids = [row[0] for row in rows]
    labels = np.array([row[2] for row in rows])
    vectors = np.array([row[1] for row in rows], float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (vectors @ vectors.T >= threshold) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    group_ids = compute_component_ids(len(rows), np.argwhere(adjacency).tolist(), ids)
    return [
        (n, int(k), g, n == g) for n, k, g in zip(ids, adjacency.sum(axis=1), group_ids)
    ]


def generate_clustered_vectors(count, dim, noise):
    """Generate vectors around random centroids, with about a third in one cluster and some duplicates."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(count // 4, dim))
    cluster_ids = np.where(
        rng.random(count) < 1 / 3, 0, rng.integers(len(centroids), size=count)
    )
    vectors = centroids[cluster_ids] + noise * rng.normal(size=(count, dim))
    vectors[::10], cluster_ids[::10] = vectors[1::10], cluster_ids[1::10]
    return [
        (n, vector.tolist(), int(c % 2))
        for n, (vector, c) in enumerate(zip(vectors, cluster_ids))
    ]


def test_traversal_visits_cells_nearest_first():
    vectors = np.random.default_rng(1).normal(size=(300, 7))
    index = MultiIndex.fit(vectors, 6)
    centroids = np.array([[*a, *b] for a in index.first for b in index.second])
    order = np.argsort(((vectors[:, None] - centroids) ** 2).sum(axis=2), axis=1)
    assert (index.traverse(vectors, 36) == order).all()
    assert (index.traverse(vectors, 4) == order[:, :4]).all()
    assert index.steps_to(vectors[0], order[0]).tolist() == list(range(1, 37))


@pytest.mark.parametrize("width", [2, 7, 64])
def test_quantization_error_is_within_reported_bound(width):
    vectors = np.vstack(
        [np.random.default_rng(width).standard_t(3, (500, width)), -np.eye(width)]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    codes = vector_codes.encode(vectors)
    decoded, error_bounds = vector_codes.decode(codes)
    assert len(codes[0].as_py()) == 1 + math.ceil(width / 2)
    assert ((decoded[:, :width] * vectors).sum(axis=1) > np.cos(error_bounds)).all()
    assert np.median(error_bounds) < 0.2


def test_small_tiles_count_each_link_once(spark):
    rows = generate_clustered_vectors(400, 8, 0.2)
    result_df = embedding_dedup.find_near_duplicates(
        make_embeddings_df(spark, rows), 0.93, 1.0, tile_size=16
    )
    assert result_df.first()["measured_recall"] == 1
    assert_rows_equal(result_df.drop("measured_recall"), compute_expected_rows(rows))


def test_recall_for_pairs_near_threshold(spark):
    rows = generate_clustered_vectors(3000, 64, 0.26)
    result = embedding_dedup.find_near_duplicates(
        make_embeddings_df(spark, rows), cell_size=8
    ).collect()
    link_counts = np.array([row["n_links"] for row in sorted(result)])
    expected = np.array([row[1] for row in compute_expected_rows(rows)])
    assert (link_counts <= expected).all() and result[0]["measured_recall"] >= 0.95
    assert link_counts.sum() >= 0.95 * expected.sum()
    assert (link_counts[expected > 0] / expected[expected > 0]).mean() >= 0.95


def test_handles_edge_case_rows(spark):
    base = [1.0, 0.1, 0.0]
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 0.0],
        [1.0, math.nan, 0.0],
        [math.inf, 0.0, 0.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, base, None), (21, base, None), (None, base, 1), (22, base, 2)]
    rows += [
        (23, base, 1),
        (23, base, 1),
        (24, [1e300, 0.0, 0.0], 1),
        (25, [1e-300, 0.0, 0.0], 1),
    ]
    rows += [
        (26, [1.0, 0.1], 1),
        (27, [2.0, 0.1], 1),
        (28, [-1.0, -0.1, 0.0], 1),
        (29, [3.0], 1),
    ]
    singletons = [(n, 0, n, True) for n in (*range(12), 20, 21, None, 22, 28, 29)]
    duplicates = [(23, 3, 23, True)] * 2 + [(24, 3, 23, False), (25, 3, 23, False)]
    result_df = embedding_dedup.find_near_duplicates(
        make_embeddings_df(spark, rows)
    ).drop("measured_recall")
    assert_rows_equal(
        result_df, [*singletons, *duplicates, (26, 1, 26, True), (27, 1, 26, False)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [1.0], 1)]])
def test_handles_empty_and_single_row_input(spark, rows):
    result_df = embedding_dedup.find_near_duplicates(make_embeddings_df(spark, rows))
    assert_rows_equal(result_df, [(row[0], 0, row[0], True, None) for row in rows])


def test_query_matches_brute_force_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.01")
    rows = queries.read_table(spark, data_dir, "embeddings").collect()
    result_df = queries.embedding_near_duplicates(spark, data_dir).drop(
        "measured_recall"
    )
    assert_rows_equal(result_df, compute_expected_rows(rows))


def test_codebook_size_scales_with_vectors_per_label(spark):
    vectors = np.random.default_rng(2).normal(size=(800, 8)).tolist()

    def get_codebook_size(n_labels):
        rows = [(n, str(n % n_labels), 8, vector) for n, vector in enumerate(vectors)]
        df = spark.createDataFrame(rows, ["node", "label", "width", "vector"])
        df = df.withColumn("digest", F.unhex(F.md5(F.col("node").cast("string"))))
        return embedding_dedup.plan_search(df, 0.93, 0.95, 2, 10_000).index.size

    assert (get_codebook_size(1), get_codebook_size(16)) == (20, 5)


def test_tiled_recall_ground_truth_matches_brute_force(spark):
    rows = generate_clustered_vectors(1200, 16, 0.25)
    df = make_embeddings_df(spark, rows)
    result_df = embedding_dedup.find_near_duplicates(df, cell_size=8)
    comparison_df = embedding_recall.compare_links(
        df, result_df, every=5, tile_size=50
    ).cache()
    expected = [
        (vec_id, n_links)
        for vec_id, n_links, *_ in compute_expected_rows(rows)
        if vec_id % 5 == 0
    ]
    assert_rows_equal(comparison_df.select("vec_id", "true_links"), expected)
    assert comparison_df.where("found_links > true_links").isEmpty()
    summary = embedding_recall.recall(comparison_df).first()
    assert summary["n_queries"] == 240 and 0.9 <= summary["recall"] <= 1


def test_recall_with_edge_case_rows_and_missing_link(spark):
    unit_x, unit_y = [1.0, 0.0], [0.0, 1.0]
    rows = [
        (0, unit_x, 1),
        (0, unit_x, 1),
        (1, [2.0, 0.1], 1),
        (None, unit_x, 1),
        (2, unit_x, 2),
    ]
    rows += [
        (-50, unit_y, 1),
        (3, [*unit_y, 0.0], 1),
        (50, None, 1),
        (100, [0.0, 0.0], 1),
        (150, unit_y, None),
    ]
    incomplete_counts = [(0, 2), (0, 1), (1, 1), (-50, 0), (50, 0), (100, 0), (150, 0)]
    result_df = spark.createDataFrame(incomplete_counts, "vec_id long, n_links long")
    comparison_df = embedding_recall.compare_links(
        make_embeddings_df(spark, rows), result_df
    )
    assert_rows_equal(embedding_recall.recall(comparison_df), [(5, 4, 3, 0.75)])
    empty_df = embedding_recall.compare_links(
        make_embeddings_df(spark, []), result_df.limit(0)
    )
    assert_rows_equal(embedding_recall.recall(empty_df), [(0, 0, 0, None)])
