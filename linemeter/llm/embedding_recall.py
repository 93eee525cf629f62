"""Recall evaluation for embedding deduplication, comparing a set of queries with every row.

The index measures recall on a fixed-size sample to plan its search. This module instead validates
a finished result, using a query set that grows with the table. Queries and rows with the same label
and dimension are split into tiles, so each task holds a bounded number of both.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemeter.llm import tasks
from linemeter.llm.embedding_dedup import is_finite_nonzero, to_unit_vectors
from linemeter.operators.skew import salted_lookup_join
from linemeter.storage.workspace import write_scratch_table

QUERY_EVERY = 50
TILE_SIZE = 2048

_COMPARISON_KEYS = ["label", "width"]


def compare_links(
    embeddings: DataFrame,
    dedup_df: DataFrame,
    threshold: float = 0.93,
    every: int = QUERY_EVERY,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``vec_id``, ``true_links`` and ``found_links`` for each id divisible by ``every``.

    ``dedup_df`` is the output of ``find_near_duplicates`` for the same rows and threshold, and the
    same invalid rows have no links. Counts are summed over rows that share an id, and null ids are
    never used as queries. Other columns are ignored, and empty input produces an empty result.
    """
    if every < 1 or tile_size < 1:
        raise ValueError(
            "the step between queries and the size of a tile must be positive"
        )
    label = F.col(label_col).cast("string") if label_col else F.lit("")
    is_query = F.col("vec_id") % every == 0
    vectors_df = embeddings.select(
        F.col(id_col).cast("long").alias("vec_id"),
        label.alias("label"),
        F.col(vector_col).alias("vector"),
    )
    vectors_df = vectors_df.dropna().where(is_finite_nonzero(F.col("vector")))
    extra_cols = {"width": F.size("vector"), "row": F.monotonically_increasing_id()}
    tiles_df = _assign_tiles(
        write_scratch_table(vectors_df.withColumns(extra_cols), "vectors"),
        is_query,
        tile_size,
    )
    group_keys = [*_COMPARISON_KEYS, "query_tile", "row_tile"]
    count_fn = partial(_count_links, threshold)
    exact_df = tasks.map_groups(
        tiles_df, group_keys, count_fn, "vec_id long, true_links long"
    )
    found_df = dedup_df.where(is_query).select(
        "vec_id", F.col("n_links").alias("found_links")
    )
    return (
        exact_df.unionByName(found_df, allowMissingColumns=True)
        .groupBy("vec_id")
        .agg(*_link_count_aggregates())
    )


def recall(comparison_df: DataFrame) -> DataFrame:
    """Return one row with ``n_queries``, link totals and ``recall`` (null without true links)."""
    totals_df = comparison_df.agg(
        F.count("*").alias("n_queries"), *_link_count_aggregates()
    )
    return totals_df.withColumn("recall", F.try_divide("found_links", "true_links"))


def _link_count_aggregates() -> list[Column]:
    return [
        F.zeroifnull(F.sum(name)).alias(name) for name in ("true_links", "found_links")
    ]


def _assign_tiles(vectors_df: DataFrame, is_query: Column, tile_size: int) -> DataFrame:
    """Replicate each row to every query tile, and each query to every row tile."""
    counts_df = vectors_df.groupBy(*_COMPARISON_KEYS).agg(
        F.ceil(F.count_if(is_query) / tile_size).alias("query_tiles"),
        F.ceil(F.count("*") / tile_size).alias("row_tiles"),
    )
    joined_df = salted_lookup_join(
        vectors_df,
        counts_df.where("query_tiles > 0"),
        _COMPARISON_KEYS,
        spread_by=["row"],
        how="inner",
    )

    def replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.select(
            *vectors_df.columns,
            F.lit(side == "query").alias("asks"),
            F.pmod(F.xxhash64("row"), f"{side}_tiles").alias(f"{side}_tile"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_tiles") - 1)).alias(
                f"{other_side}_tile"
            ),
        )

    return replicate(joined_df, "row", "query").unionByName(
        replicate(joined_df.where(is_query), "query", "row")
    )


def _count_links(threshold: float, tile: pa.Table) -> tasks.Columns:
    vectors = to_unit_vectors(tile["vector"], tile["width"][0].as_py())
    is_query = tile["asks"].to_numpy()
    row_ids = tile["row"].to_numpy()
    is_match = (vectors[is_query] @ vectors[~is_query].T >= threshold) & (
        row_ids[is_query, None] != row_ids[~is_query]
    )
    counts = np.count_nonzero(is_match, axis=1)
    return {
        "vec_id": tile["vec_id"].to_numpy()[is_query][counts > 0],
        "true_links": counts[counts > 0],
    }
