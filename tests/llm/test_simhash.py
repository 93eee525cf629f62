"""Tests for SimHash grouping and connected components against a brute-force pairwise search."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from linemeter.llm import components, queries, simhash
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    compute_component_ids,
    split_words,
)
from tests.support import assert_rows_equal, get_sample_data_dir


def compute_simhash(text: str | None, shingle_size: int = 4) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[pos : pos + shingle_size]).encode(), 42)
        for pos in starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_radius(
    fingerprints: list[int], radius: int
) -> list[tuple[int, int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


def compute_expected_groups(rows, shingle_size=4, radius=4):
    ids = [row[0] for row in rows]
    fingerprints = [compute_simhash(row[1], shingle_size) for row in rows]
    group_ids = compute_component_ids(
        len(rows), find_pairs_within_radius(fingerprints, radius), ids
    )
    return list(zip(ids, (f"{bits:016x}" for bits in fingerprints), group_ids))


@pytest.mark.parametrize(("size", "radius"), [(4, 4), (2, 9)])
def test_handles_edge_case_rows_and_near_duplicates(spark, size, radius):
    original = generate_prose(9, 900)
    edited_rows = [
        (100 + n, original.replace("the", "THE") + " x" * n) for n in range(6)
    ]
    rows = [*make_edge_case_rows(), *edited_rows, (None, original)]
    expected = compute_expected_groups(rows, size, radius)
    assert any(100 < (n or 0) < 106 and group == 100 for n, _, group in expected)
    assert_rows_equal(
        simhash.near_duplicates(make_documents_df(spark, rows), size, radius), expected
    )


def test_handles_empty_input(spark):
    assert simhash.near_duplicates(make_documents_df(spark, []), 4, 4).count() == 0


@pytest.mark.parametrize(("group_size", "tile_size"), [(8192, 1024), (8192, 7), (8, 3)])
def test_tiling_and_blocking_keys_preserve_components(spark, group_size, tile_size):
    rng, fingerprints = random.Random(0), {0, 2**64 - 1, 2**63, 15, 31, 2**64 - 16}
    while len(fingerprints) < 700:
        bits = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 12])):
            fingerprints.add(bits)
            bits ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 5)))
    fingerprints = sorted(fingerprints)
    signed = [bits - (bits >> 63 << 64) for bits in fingerprints]
    df = spark.createDataFrame([(bits,) for bits in signed], "bits long")
    links = simhash.link_fingerprints(df, 4, group_size, tile_size).collect()
    index_pairs = [(signed.index(a), signed.index(b)) for a, b in links]
    expected = compute_component_ids(
        len(fingerprints), find_pairs_within_radius(fingerprints, 4), fingerprints
    )
    assert (
        compute_component_ids(len(fingerprints), index_pairs, fingerprints) == expected
    )


@pytest.mark.parametrize("radius", [0, 1, 4, 10])
@pytest.mark.parametrize("wanted_bits", [0, 3, 12, 20, 30])
def test_fingerprints_within_radius_share_a_blocking_key(radius, wanted_bits):
    rng = random.Random(1)
    masks = simhash.build_key_masks(radius, wanted_bits)
    key_bits = [bit for bit in range(64) if any(mask >> bit & 1 for mask in masks)]
    for _ in range(300):
        flipped_bits = sum(
            1 << bit for bit in rng.sample(key_bits, min(radius, len(key_bits)))
        )
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_tiles_with_distant_population_counts_are_not_paired(spark):
    cells = [(0, 0, 10, 2), (0, 0, 14, 1), (0, 0, 15, 1)]
    df = spark.createDataFrame(cells, "mask long, key long, ones int, tiles long")
    pairs_df = simhash._build_tile_pairs(df, 4).select(
        "ones_a", "tile_a", "ones_b", "tile_b"
    )
    same_cell_pairs = [
        (10, 0, 10, 0),
        (10, 0, 10, 1),
        (10, 1, 10, 1),
        (14, 0, 14, 0),
        (15, 0, 15, 0),
    ]
    assert_rows_equal(
        pairs_df, [*same_cell_pairs, (10, 0, 14, 0), (10, 1, 14, 0), (14, 0, 15, 0)]
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(1000, n) for n in range(1001, 1400)]
        + [(-7, -7)]
    )
    nodes_df = spark.range(-10, 1400).selectExpr("id AS node", "-id AS id")
    result_df = components.connected_components(
        nodes_df, spark.createDataFrame(edges, "a long, b long")
    )
    assert_rows_equal(
        result_df,
        [(n, -200) for n in range(201)] + [(n, -1399) for n in range(1000, 1400)],
    )


def test_query_matches_brute_force_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.01")
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows_equal(
        queries.simhash_near_duplicates(spark, data_dir), compute_expected_groups(rows)
    )
