"""Exact edit-distance joins on byte strings, without a cross join.

Each reference string is split into segments. With k edits, at most k segments change, and each
edit shifts the following bytes by at most one position. The string is therefore indexed under one
signature per combination of omitted segments. A query string probes the same combinations with
every possible shift, and the edit distance is computed only for pairs that share a signature.

Signatures cover most of a string, so they stay selective even when all keys have the same format.
The number of signatures is bounded by the segment count, regardless of string length.
"""

import json
from itertools import accumulate, combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemeter.functions.payload import decode_bytewise
from linemeter.operators.records import union_by_name
from linemeter.operators.skew import pair_up
from linemeter.storage.workspace import write_scratch_table

# Strings up to this length get one segment per byte; longer strings get longer segments.
SEGMENTS = 16


def edit_distance_join(
    query_df: DataFrame,
    reference_df: DataFrame,
    max_edits: int,
    segments: int = SEGMENTS,
) -> DataFrame:
    """Return distinct (``sought``, ``known``) pairs with a ``distance`` of at most ``max_edits``.

    Both inputs have one binary column: ``query_df`` supplies ``sought`` and ``reference_df``
    supplies ``known``. An edit inserts, deletes or replaces one byte, and nulls never match.
    ``segments`` affects only cost: higher values produce more signatures but fewer candidate pairs.
    """
    if not 1 <= max_edits <= segments:
        raise ValueError("the edits must be at least 1 and at most the segments")
    all_shifts = [
        [0, *accumulate(deltas)] for deltas in product((-1, 0, 1), repeat=max_edits)
    ]
    probe_df = _with_signatures(query_df.toDF("sought"), all_shifts, segments)
    index_df = _with_signatures(
        reference_df.toDF("known"), [[0] * (max_edits + 1)], segments
    )
    distance = F.levenshtein(
        decode_bytewise(F.col("sought")), decode_bytewise(F.col("known")), max_edits
    )
    return (
        # Force a sort-merge join: Spark estimates the signatures at the size of the input values,
        # and might broadcast hundreds of times that much data.
        pair_up(probe_df, index_df.hint("merge"), ["signature"], ["sought"], ["known"])
        .select("sought", "known", distance.alias("distance"))
        .where(F.col("distance") >= 0)
        .distinct()
    )


def find_nearest_values(
    query_df: DataFrame, reference_df: DataFrame, max_edits: int
) -> DataFrame:
    """For each query value (``sought``) with a match within ``max_edits``, return the minimum
    ``distance``, the ``count`` of reference values at that distance, and the smallest as ``known``.

    The threshold grows one edit at a time, so a value with a close match is never joined to its
    many distant matches.
    """
    if max_edits < 1:
        raise ValueError("max_edits must be positive")
    query_df, match_dfs = query_df.toDF("sought"), []
    for edits in range(1, max_edits + 1):
        nearest_df = (
            edit_distance_join(query_df, reference_df, edits)
            .groupBy("sought", "distance")
            .agg(F.count("*").alias("count"), F.min("known").alias("known"))
            .groupBy("sought")
            .agg(F.min(F.struct("distance", "count", "known")).alias("nearest"))
        )
        match_dfs.append(
            write_scratch_table(nearest_df.select("sought", "nearest.*"), "nearest")
        )
        query_df = query_df.join(match_dfs[-1], "sought", "left_anti")
    return union_by_name(*match_dfs)


def _with_signatures(
    df: DataFrame, shifts: list[list[int]], segments: int
) -> DataFrame:
    """Explode each value into its signatures. ``shifts`` gives each retained substring's offset."""
    (value_col,), edits = df.columns, len(shifts[0]) - 1
    # The length and segment count of the reference string that this value could match.
    ref_length = F.length(value_col) - F.col("shifts")[edits]
    segment_count = F.greatest(F.least(ref_length, F.lit(segments)), F.lit(edits))
    omitted_segments = [F.col("left_out")[i] for i in range(edits)]

    def segment_start(segment: Column) -> Column:
        return F.call_function(
            "div", segment.cast("long") * ref_length, segment_count
        ).cast("int")

    starts = [F.lit(0), *(segment_start(segment + 1) for segment in omitted_segments)]
    stops = [*map(segment_start, omitted_segments), ref_length]
    substrings = (
        F.substring(value_col, start + F.col("shifts")[i] + 1, stop - start)
        for i, (start, stop) in enumerate(zip(starts, stops))
    )
    # Repartition first, because a small input explodes into a large number of signatures.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(num_partitions, value_col)
        .distinct()
        .withColumn("shifts", _explode_choices(shifts))
        .withColumn(
            "left_out", _explode_choices(list(combinations(range(segments), edits)))
        )
        .where((ref_length >= 0) & (omitted_segments[-1] < segment_count))
        .select(
            value_col,
            F.xxhash64(ref_length, "left_out", *substrings).alias("signature"),
        )
    )


def _explode_choices(choices: list) -> Column:
    return F.explode(F.from_json(F.lit(json.dumps(choices)), "array<array<int>>"))
