"""SimHash near-duplicate detection with exact, tiled fingerprint comparison.

Distinct fingerprints are grouped into tiles of equal popcount. The Hamming distance between two
fingerprints is at least the difference of their popcounts, so tile pairs whose popcounts differ by
more than the radius are pruned. The remaining pairs are compared exhaustively by XOR and popcount.

That alone would still be quadratic, so a large corpus is first bucketed by several blocking keys
of a few bits each, chosen so that any two fingerprints within the radius share at least one key.
No match is missed, and each fingerprint is compared with a bounded number of unrelated ones at any
corpus size.
"""

import math
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemeter.functions.literals import long_array
from linemeter.llm import arrays, components, tasks
from linemeter.llm.corpus import select_texts
from linemeter.llm.words import Words
from linemeter.storage.workspace import write_scratch_table

HASH_SEED = 42
# Target number of fingerprints per blocking key and per tile.
GROUP_SIZE = 8192
TILE_SIZE = 1024

_GROUP_KEYS = ["mask", "key"]


def compute_fingerprints(
    documents: DataFrame,
    shingle_words: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and each text's 64-bit SimHash as ``bits``.

    ASCII letters are lowercased. A bit is set if it is set in the XXH64 hash of more than half the
    shingles, counting duplicates. A text with fewer than ``shingle_words`` words is a single
    shingle, and a text with no words hashes to zero.
    """
    texts_df = select_texts(documents, id_col, text_col)
    return tasks.map_batches(
        texts_df, partial(_fingerprint_batch, shingle_words), "doc_id long, bits long"
    )


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, its hex ``fingerprint``, and the smallest id in its connected component.

    Documents are linked if their fingerprints are within Hamming distance ``radius``. Null, empty
    and blank texts all have fingerprint zero and are linked like any other. Each input row yields
    one output row, even if its id is duplicated or null; ``component_id`` is null only when every
    id in the component is null. Texts are never truncated, other columns are ignored, and empty
    input yields empty output.
    """
    fingerprints_df = write_scratch_table(
        compute_fingerprints(documents, shingle_words, id_col, text_col), "fingerprints"
    )
    nodes_df = fingerprints_df.groupBy(F.col("bits").alias("node")).agg(
        F.min("doc_id").alias("id")
    )
    nodes_df = write_scratch_table(nodes_df, "classes")
    edges_df = link_fingerprints(nodes_df.select(F.col("node").alias("bits")), radius)
    labels_df = nodes_df.join(
        components.connected_components(nodes_df, edges_df), "node", "left"
    )
    component_id = F.coalesce("component_id", "id").alias("component_id")
    # Materialize so that Spark can split the skewed join when many documents share a fingerprint.
    labels_df = write_scratch_table(
        labels_df.select(F.col("node").alias("bits"), component_id), "labels"
    )
    fingerprint = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return fingerprints_df.join(labels_df, "bits").select(
        "doc_id", fingerprint, "component_id"
    )


def link_fingerprints(
    distinct_df: DataFrame,
    radius: int,
    group_size: int = GROUP_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges ``a``-``b`` giving the same components as all ``bits`` pairs within the radius.

    ``group_size`` and ``tile_size`` only control how the work is partitioned. A large cell (one
    blocking key and popcount) is hash-partitioned into as many tiles as needed.
    """
    masks = build_key_masks(
        radius, math.ceil(math.log2(max(distinct_df.count() / group_size, 1)))
    )
    keyed_df = distinct_df.select(
        "bits", F.explode(long_array(masks)).alias("mask")
    ).select(
        "bits",
        "mask",
        F.col("bits").bitwiseAND(F.col("mask")).alias("key"),
        F.bit_count("bits").alias("ones"),
    )
    cells_df = keyed_df.groupBy(*_GROUP_KEYS, "ones").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    cells_df = write_scratch_table(cells_df, "cells")
    tiles_df = (
        keyed_df.join(cells_df, [*_GROUP_KEYS, "ones"])
        .withColumn("tile", F.pmod(F.xxhash64("bits"), F.col("tiles")))
        .repartition(*_GROUP_KEYS, "ones", "tile")
        .groupBy(*_GROUP_KEYS, "ones", "tile")
        .agg(F.collect_list("bits").alias("members"))
    )
    tiles_df = write_scratch_table(tiles_df, "tiles")
    pairs_df = _build_tile_pairs(cells_df, radius)
    for side in "ab":
        side_df = tiles_df.toDF(*_GROUP_KEYS, f"ones_{side}", f"tile_{side}", side)
        pairs_df = pairs_df.join(
            side_df, [*_GROUP_KEYS, f"ones_{side}", f"tile_{side}"]
        )
    return tasks.map_batches(
        pairs_df.select("a", "b"), partial(_compare_tiles, radius), "a long, b long"
    )


def build_key_masks(radius: int, target_bits: int) -> list[int]:
    """Return bit masks such that fingerprints within the radius match under at least one of them.

    By the pigeonhole principle, ``radius`` differing bits leave at least ``n`` of ``radius + n``
    disjoint bit fields unchanged. ``n`` is chosen to minimize the number of candidate pairs; if it
    is 0, the only mask is zero.
    """

    def get_field_width(n: int) -> int:
        return min(math.ceil(target_bits / n), 63 // (radius + n)) if n else 0

    def estimate_pair_fraction(n: int) -> float:
        return math.comb(radius + n, n) / 2 ** min(n * get_field_width(n), target_bits)

    n = min(range(4), key=estimate_pair_fraction)
    width = get_field_width(n)
    field_masks = [(2**width - 1) << (width * i) for i in range(radius + n)]
    return [sum(subset) for subset in combinations(field_masks, n)]


def _build_tile_pairs(cells_df: DataFrame, radius: int) -> DataFrame:
    """Return each unordered pair of tiles in a group whose popcounts differ by at most the radius."""
    nearby_popcount = F.explode(F.sequence("ones_a", F.col("ones_a") + radius))
    pairs_df = cells_df.toDF(*_GROUP_KEYS, "ones_a", "tiles_a").withColumn(
        "ones_b", nearby_popcount
    )
    pairs_df = pairs_df.join(
        cells_df.toDF(*_GROUP_KEYS, "ones_b", "tiles_b"), [*_GROUP_KEYS, "ones_b"]
    )
    pairs_df = pairs_df.withColumn(
        "tile_a", F.explode(F.sequence(F.lit(0), F.col("tiles_a") - 1))
    )
    min_tile_b = F.when(F.col("ones_a") == F.col("ones_b"), F.col("tile_a")).otherwise(
        0
    )
    return pairs_df.withColumn(
        "tile_b", F.explode(F.sequence(min_tile_b, F.col("tiles_b") - 1))
    )


def _fingerprint_batch(shingle_words: int, batch: pa.RecordBatch) -> tasks.Columns:
    words = Words.split(pc.ascii_lower(batch["text"]))
    shingle_counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
    )
    bounds = arrays.sizes_to_bounds(shingle_counts)
    starts = np.arange(bounds[-1]) + np.repeat(
        words.bounds[:-1] - bounds[:-1], shingle_counts
    )
    stops = np.minimum(
        starts + shingle_words, np.repeat(words.bounds[1:], shingle_counts)
    )
    digests = map(
        xxhash.xxh64_intdigest, words.phrases(starts, stops), repeat(HASH_SEED)
    )
    hashes = np.fromiter(digests, np.uint64, len(starts)).view(np.int64)
    fingerprints = np.zeros(batch.num_rows, np.int64)
    for bit in range(64):
        votes = arrays.row_sums(hashes >> bit & 1, bounds)
        fingerprints |= (2 * votes > shingle_counts).astype(np.int64) << bit
    return {"doc_id": batch["doc_id"], "bits": fingerprints}


def _compare_tiles(radius: int, pairs: pa.RecordBatch) -> tasks.Columns:
    """Return a spanning forest of the matching fingerprints for each pair of tiles."""
    sides = [arrays.from_list(pairs[side]) for side in "ab"]
    edges = [np.empty((2, 0), np.uint64)]
    for row in range(pairs.num_rows):
        a, b = (
            bits[bounds[row] : bounds[row + 1]].view(np.uint64)
            for bits, bounds in sides
        )
        matches = np.flatnonzero(np.bitwise_count(a[:, None] ^ b) <= radius)
        if len(matches):
            nodes = np.concatenate([a, b])
            roots = nodes[
                components.find_roots(
                    len(nodes), matches // len(b), len(a) + matches % len(b)
                )
            ]
            edges.append(np.stack([nodes, roots])[:, nodes != roots])
    a, b = np.concatenate(edges, axis=1).view(np.int64)
    return {"a": a, "b": b}
