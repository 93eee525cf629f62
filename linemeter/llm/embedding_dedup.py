"""Near-duplicate detection for embeddings using an inverted multi-index.

Identical vectors are deduplicated first. Each distinct vector is then indexed in its nearest cell
and probes its nearest cells in multi-sequence order. The probe count is tuned to reach the target
recall both for the true neighbours of a query sample, found by brute force over all rows, and for
synthetic neighbours exactly at the threshold, which are the hardest to find.

The probe count grows with the grid size, so probes use vectors quantized to four bits per component.
The quantization error is known, so pruning never discards a true match. The full vector is only
shuffled to cells in which it has a candidate, where the exact cosine similarity is checked.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemeter.llm import arrays, components, tasks, vector_codes
from linemeter.llm.multi_index import MultiIndex
from linemeter.storage.workspace import write_scratch_table

# Maximum number of scalar values used to fit the codebooks, and queries used to measure recall.
SAMPLE_VALUES = 2_000_000
RECALL_QUERIES = 500
CELL_SIZE = 512
TILE_SIZE = 1024
CODEBOOK_SIZES = (4, 4096)

_CELL_KEYS = ["label", "width", "cell"]


@dataclass(frozen=True)
class SearchPlan:
    """The fitted index, the number of cells each vector probes, and the recall on the sample."""

    index: MultiIndex
    steps: int
    recall: float | None


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.93,
    target_recall: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    cell_size: int = CELL_SIZE,
    tile_size: int = TILE_SIZE,
    sample_values: int = SAMPLE_VALUES,
) -> DataFrame:
    """Link vectors of the same label and dimension with cosine similarity of at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of directly linked rows),
    ``component_id`` (the smallest id in the connected component), ``kept`` and the index's
    ``measured_recall``, which is null if no sampled query has a neighbour.

    A row has no links and is kept if its id, label or vector is null, or if the vector is empty,
    zero or has a null or non-finite component. Repeated rows are treated as duplicates of each
    other. Without a ``label_col``, all rows are compared. Other columns are ignored, and empty
    input produces an empty result.

    The codebooks are fitted on a sample of at most ``sample_values`` scalar values, but every row
    is indexed. ``cell_size`` and ``tile_size`` only control how the work is partitioned.
    """
    if not 0 < threshold <= 1 or not 0 < target_recall <= 1:
        raise ValueError(
            "the threshold and the target recall must lie above 0 and not above 1"
        )
    vector = F.col(vector_col)
    label = F.col(label_col).cast("string") if label_col else F.lit("")
    is_valid = F.col(id_col).isNotNull() & label.isNotNull() & is_finite_nonzero(vector)
    digest = F.unhex(
        F.md5(F.to_json(F.struct(label.alias("label"), vector.alias("vector"))))
    )
    input_df = embeddings.select(
        F.col(id_col).cast("long").alias("vec_id"),
        label.alias("label"),
        vector.alias("vector"),
        F.when(is_valid, digest).alias("digest"),
    )
    distinct_df = (
        input_df.where(F.col("digest").isNotNull())
        .groupBy("digest", "label", "vector")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        .withColumns(
            {"node": F.monotonically_increasing_id(), "width": F.size("vector")}
        )
    )
    distinct_df = write_scratch_table(distinct_df, "vectors")

    nodes_df = distinct_df.select("digest", "node", "id", "copies")
    plan = plan_search(distinct_df, threshold, target_recall, cell_size, sample_values)
    if plan is None:
        nodes_df = nodes_df.withColumns(
            {"linked": F.lit(0), "component_id": F.col("id")}
        )
    else:
        matches_df = write_scratch_table(
            _search_cells(distinct_df, plan, threshold, tile_size), "neighbours"
        )
        edges_df = matches_df.select(F.col("node").alias("a"), F.col("root").alias("b"))
        nodes_df = nodes_df.join(
            matches_df.groupBy("node").agg(F.sum("linked").alias("linked")),
            "node",
            "left",
        ).join(
            components.connected_components(distinct_df.select("node", "id"), edges_df),
            "node",
            "left",
        )
    component_id = F.coalesce("component_id", "id", "vec_id")
    n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("linked", F.lit(0))
    joined_df = input_df.select("vec_id", "digest").join(nodes_df, "digest", "left")
    return joined_df.select(
        "vec_id",
        n_links.cast("long").alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
        F.lit(plan.recall if plan else None).cast("double").alias("measured_recall"),
    )


def plan_search(
    distinct_df: DataFrame,
    threshold: float,
    target_recall: float,
    cell_size: int,
    sample_values: int,
) -> SearchPlan | None:
    """Fit the index on a sample and choose the probe count. Return ``None`` for empty input."""
    group_sizes_df = distinct_df.groupBy("label", "width").agg(F.count("*").alias("n"))
    n_vectors, max_width, n_pairs = group_sizes_df.agg(
        F.sum("n"), F.max("width"), F.sum(F.pow("n", 2))
    ).first()
    if not n_vectors:
        return None
    sample_size = max(sample_values // max_width, RECALL_QUERIES)
    # Digests are uniformly distributed, so a cutoff gives a sample independent of the partitioning.
    hash_fraction = (
        F.conv(F.hex(F.substring("digest", 1, 6)), 16, 10).cast("long") / 2**48
    )
    sample_df = (
        distinct_df.where(hash_fraction < 1.1 * sample_size / n_vectors)
        .orderBy("digest")
        .limit(sample_size)
    )
    sample = sample_df.select("node", "label", "width", "vector").toArrow()
    vectors = to_unit_vectors(sample["vector"], max(max_width, 2))
    # Each cell holds a single label, so size the grid per label. A finer grid would only add probes.
    codebook_size = int(
        np.clip(round(math.sqrt(n_pairs / n_vectors / cell_size)), *CODEBOOK_SIZES)
    )
    index = MultiIndex.fit(vectors, codebook_size)

    probe_counts = np.unique(
        np.ceil(np.geomspace(1, index.size**2, 120)).clip(1, index.size**2)
    )
    queries = sample.slice(0, RECALL_QUERIES)
    recall = _measure_recall(distinct_df, queries, index, threshold, probe_counts)
    simulated_recall = _simulate_recall_at_threshold(
        vectors[: 4 * RECALL_QUERIES], index, threshold, probe_counts
    )
    min_recall = (
        simulated_recall if recall is None else np.minimum(recall, simulated_recall)
    )
    probe_idx = np.argmax(min_recall >= target_recall - 1e-9)
    measured_recall = None if recall is None else float(min(recall[probe_idx], 1))
    return SearchPlan(index, int(probe_counts[probe_idx]), measured_recall)


def is_finite_nonzero(vector: Column) -> Column:
    """Check that all components are finite and at least one is non-zero."""
    all_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return all_finite & F.exists(vector, lambda x: x != 0)


def to_unit_vectors(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return the vectors as an L2-normalised float64 matrix, zero-padded to ``width``."""
    values, offsets = arrays.from_list(column)
    vectors = np.zeros((len(offsets) - 1, width))
    vectors[np.arange(width) < np.diff(offsets)[:, None]] = values
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _measure_recall(
    distinct_df: DataFrame,
    queries: pa.Table,
    index: MultiIndex,
    threshold: float,
    probe_counts: np.ndarray,
) -> np.ndarray | None:
    """Return the mean per-query recall at each probe count, using brute force as ground truth."""
    query_vectors = to_unit_vectors(queries["vector"], index.width)
    nodes, labels, widths = (
        queries[name].to_numpy() for name in ("node", "label", "width")
    )

    def count_true_neighbours(batch: pa.RecordBatch) -> tasks.Columns:
        batch_vectors = to_unit_vectors(batch["vector"], index.width)
        row_idx, query_idx = np.nonzero(batch_vectors @ query_vectors.T >= threshold)
        is_match = batch["node"].to_numpy()[row_idx] != nodes[query_idx]
        is_match &= batch["width"].to_numpy()[row_idx] == widths[query_idx]
        is_match &= (
            batch["label"].to_numpy(zero_copy_only=False)[row_idx] == labels[query_idx]
        )
        query_idx = query_idx[is_match]
        cells = index.traverse(batch_vectors, 1)[row_idx[is_match], 0]
        counts = Counter()
        for query in np.unique(query_idx).tolist():
            neighbour_cells, cell_counts = np.unique(
                cells[query_idx == query], return_counts=True
            )
            probe_indices = np.searchsorted(
                probe_counts, index.steps_to(query_vectors[query], neighbour_cells)
            )
            for probe_idx, count in zip(probe_indices.tolist(), cell_counts.tolist()):
                counts[query, probe_idx] += count
        keys = np.array(list(counts), np.int64).reshape(-1, 2)
        return {"query": keys[:, 0], "rung": keys[:, 1], "pairs": list(counts.values())}

    vectors_df = distinct_df.select("node", "label", "width", "vector")
    counts_df = tasks.map_batches(
        vectors_df, count_true_neighbours, "query long, rung long, pairs long"
    )
    hits = np.zeros((len(query_vectors), len(probe_counts)))
    for query, probe_idx, n_pairs in (
        counts_df.groupBy("query", "rung").sum("pairs").collect()
    ):
        hits[query, probe_idx:] += n_pairs
    hits = hits[hits[:, -1] > 0]
    return (hits / hits[:, -1:]).mean(axis=0) if len(hits) else None


def _simulate_recall_at_threshold(
    vectors: np.ndarray, index: MultiIndex, threshold: float, probe_counts: np.ndarray
) -> np.ndarray:
    """Estimate recall on synthetic neighbours, made by randomly rotating each vector to the threshold.

    A pair is found as soon as either vector probes the other's cell.
    """
    orthogonal = np.random.default_rng(0).normal(size=vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    rotated = threshold * vectors + math.sqrt(1 - threshold**2) * orthogonal
    forward_probes = list(map(index.steps_to, vectors, index.traverse(rotated, 1)))
    reverse_probes = list(map(index.steps_to, rotated, index.traverse(vectors, 1)))
    return (np.minimum(forward_probes, reverse_probes) <= probe_counts).mean(axis=0)


def _search_cells(
    distinct_df: DataFrame, plan: SearchPlan, threshold: float, tile_size: int
) -> DataFrame:
    """Return each matched ``node`` per cell tile, with its ``linked`` row count and component ``root``."""
    # Traversing the index twice, to count and to compare, is cheaper than writing all vectors again.
    probes_df = _explode_probes(distinct_df, plan)
    is_own_cell = F.col("step") == 0

    # Split skewed cells into tiles of indexed vectors ("resident") and probing vectors ("visitor").
    # Each pair of tiles is processed as one group.
    skewed_df = probes_df.groupBy(*_CELL_KEYS).agg(
        F.greatest(F.ceil(F.count_if(is_own_cell) / tile_size), F.lit(1)).alias(
            "resident_tiles"
        ),
        F.ceil(F.count("*") / (4 * tile_size)).alias("visitor_tiles"),
    )
    skewed_df = write_scratch_table(
        skewed_df.where("resident_tiles > 1 OR visitor_tiles > 1"), "crowded-cells"
    )
    probes_df = probes_df.join(skewed_df, _CELL_KEYS, "left").fillna(
        1, ["resident_tiles", "visitor_tiles"]
    )
    for side in ("resident", "visitor"):
        probes_df = probes_df.withColumn(
            f"own_{side}", F.pmod(F.xxhash64("node"), f"{side}_tiles")
        )
    index_tile = F.col("own_resident")
    probe_tile = F.col("own_visitor")

    def list_tile_ids(side: str) -> Column:
        return F.sequence(F.lit(0), F.col(f"{side}_tiles") - 1)

    def make_tile_pair(index_tile_id: Column, probe_tile_id: Column) -> Column:
        return F.struct(
            index_tile_id.alias("resident_tile"), probe_tile_id.alias("visitor_tile")
        )

    probe_pairs = F.transform(
        list_tile_ids("resident"), lambda tile: make_tile_pair(tile, probe_tile)
    )
    # An indexed vector is already in its own probe tile, so only replicate it to the other ones.
    other_probe_tiles = F.filter(
        list_tile_ids("visitor"), lambda tile: is_own_cell & (tile != probe_tile)
    )
    index_pairs = F.transform(
        other_probe_tiles, lambda tile: make_tile_pair(index_tile, tile)
    )
    is_indexed = is_own_cell & (F.col("resident_tile") == index_tile)
    group_keys = [*_CELL_KEYS, "resident_tile", "visitor_tile"]
    tiles_df = probes_df.select(
        "*", F.inline(F.concat(probe_pairs, index_pairs))
    ).select(
        *group_keys,
        "node",
        "copies",
        "code",
        F.col("route")[0].alias("home"),
        F.when(is_indexed, F.col("route")).alias("route"),
        (F.col("visitor_tile") == probe_tile).alias("is_visitor"),
    )
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in tiles_df.drop("code").dtypes
    )
    select_fn = partial(_select_candidates, threshold)
    candidates_df = tasks.map_groups(
        tiles_df.repartition(*group_keys), group_keys, select_fn, schema
    )
    vectors_df = write_scratch_table(candidates_df, "shortlist").join(
        distinct_df.select("node", "vector"), "node"
    )
    verify_fn = partial(_verify_candidates, threshold)
    schema = "node long, linked long, root long"
    return tasks.map_groups(
        vectors_df.repartition(*group_keys), group_keys, verify_fn, schema
    )


def _explode_probes(distinct_df: DataFrame, plan: SearchPlan) -> DataFrame:
    """Explode each vector's probe sequence (``route``) into ``step`` and ``cell``, own cell first."""

    def compute_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for chunk in (
            b.slice(start, 1024)
            for b in batches
            for start in range(0, b.num_rows, 1024)
        ):
            vectors = to_unit_vectors(chunk["vector"], plan.index.width)
            cells = plan.index.traverse(vectors, plan.steps)
            probe_sequences = arrays.to_list(
                cells.ravel(), np.arange(chunk.num_rows + 1) * plan.steps
            )
            codes = vector_codes.encode(vectors)
            yield {
                **dict(zip(chunk.schema.names, chunk)),
                "route": probe_sequences,
                "code": codes,
            }

    encoded_df = tasks.map_partitions(
        distinct_df.select("node", "label", "width", "copies", "vector"),
        compute_probes,
        "node long, label string, width int, copies long, code binary, route array<long>",
    )
    return encoded_df.select("*", F.posexplode("route").alias("step", "cell"))


def _select_candidates(threshold: float, tile: pa.Table) -> tasks.Columns:
    """Return the tile's probing and indexed rows that could match within the quantization error."""
    nodes, (vectors, errors) = tile["node"].to_numpy(), vector_codes.decode(
        tile["code"]
    )
    index_rows = np.flatnonzero(tile["route"].is_valid().to_numpy())
    probe_rows = np.flatnonzero(tile["is_visitor"].to_numpy())
    max_angle = (
        math.acos(threshold) + errors[probe_rows] + errors[index_rows].max(initial=0)
    )
    may_match = (
        vectors[probe_rows] @ vectors[index_rows].T
        >= np.cos(np.minimum(max_angle, np.pi))[:, None]
    )
    may_match &= nodes[probe_rows, None] != nodes[index_rows]
    candidates = tile.take(
        np.union1d(probe_rows[may_match.any(axis=1)], index_rows[may_match.any(axis=0)])
    )
    return dict(zip(candidates.schema.names, candidates.columns))


def _verify_candidates(threshold: float, tile: pa.Table) -> tasks.Columns:
    """Compare a tile's probing and indexed rows exactly, counting each pair once across all tiles."""
    nodes, copies, own_cells = (
        tile[name].to_numpy() for name in ("node", "copies", "home")
    )
    is_indexed = tile["route"].is_valid().to_numpy()
    index_rows = np.flatnonzero(is_indexed)
    probe_rows = np.flatnonzero(tile["is_visitor"].to_numpy())
    vectors = to_unit_vectors(tile["vector"], tile["width"][0].as_py())
    is_match = vectors[probe_rows] @ vectors[index_rows].T >= threshold

    # If two vectors probe each other's cell, count the pair only where the smaller node is probing.
    probed_cells, offsets = arrays.from_list(tile["route"].filter(is_indexed))
    cells, cell_idx = np.unique(
        np.concatenate([own_cells[probe_rows], probed_cells]), return_inverse=True
    )
    is_probed = np.zeros((len(cells), len(index_rows)), bool)
    is_probed[cell_idx[len(probe_rows) :], arrays.owners(offsets)] = True
    is_match &= ~(
        is_probed[cell_idx[: len(probe_rows)]]
        & (nodes[probe_rows, None] >= nodes[index_rows])
    )

    src, dst = (
        rows[matched]
        for rows, matched in zip((probe_rows, index_rows), np.nonzero(is_match))
    )
    link_counts = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
        dst, copies[src], len(nodes)
    )
    roots = components.find_roots(len(nodes), src, dst)
    has_links = link_counts > 0
    return {
        "node": nodes[has_links],
        "linked": link_counts[has_links].astype(np.int64),
        "root": nodes[roots[has_links]],
    }
