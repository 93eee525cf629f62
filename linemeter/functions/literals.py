"""Small lookup tables inlined as literals, so tasks can use them without a join."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_array(values: Sequence[int | None]) -> Column:
    """Build an array literal, passed to the JVM in one call rather than one per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def is_below_offsets(offsets: Mapping[int, int]) -> Column:
    """Check if a message is below the offset given for its partition; false if none is given."""
    partitions = sorted(offsets)
    offset_map = F.map_from_arrays(
        long_array(partitions), long_array([offsets[p] for p in partitions])
    )
    if partitions == list(range(len(partitions))):
        # Common case: partitions are 0..n-1, so array indexing avoids a map scan for every row.
        end_offset = F.get(F.map_values(offset_map), F.col("msg_partition"))
    else:
        end_offset = F.try_element_at(offset_map, F.col("msg_partition").cast("bigint"))
    return F.coalesce(F.col("msg_offset") < end_offset, F.lit(False))


def is_at_or_above_offsets(offsets: Mapping[int, int]) -> Column:
    """Negate ``is_below_offsets`` using plain comparisons, so that scans can skip files."""
    partition = F.col("msg_partition")
    sorted_offsets = sorted(offsets.items())
    if not sorted_offsets:
        return F.lit(True)
    mid = len(sorted_offsets) // 2
    pivot, offset = sorted_offsets[mid]
    if not mid:
        return (partition != pivot) | (F.col("msg_offset") >= offset)
    lower, upper = (
        is_at_or_above_offsets(dict(half))
        for half in (sorted_offsets[:mid], sorted_offsets[mid:])
    )
    return ((partition < pivot) & lower) | ((partition >= pivot) & upper)
