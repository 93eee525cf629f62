"""Weighted de Bruijn graph for computing all phrase counts in a block of text.

An edge is a phrase of ``order`` words, weighted by its occurrence count. It connects the node for
its first ``order - 1`` words to the overlapping node for its last ``order - 1`` words. Only edges
are counted directly. Every occurrence of a shorter phrase either starts an edge or lies at the end
of a segment, so its count is the outflow of the nodes that have it as a prefix, plus a correction
for the segments that end there.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from linemeter.llm import arrays
from linemeter.llm.words import Words


@dataclass(frozen=True)
class DeBruijnGraph:
    """Compacted de Bruijn graph that stores each non-branching path as one row of words.

    ``weights`` holds the weight shared by all edges of each path, and ``ends`` counts the segments
    that end at its last node. A segment shorter than ``order`` is stored as a path with no edges.
    """

    order: int
    paths: Words
    weights: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, segments: Words, order: int) -> Self:
        """Build the graph by counting the segments' edges and merging them at every unary node."""
        *_, (_, node_ids), (positions, edge_ids) = _assign_phrase_ids(segments, order)
        is_segment_end = (
            np.repeat(segments.bounds[1:], segments.counts)[positions]
            == positions + order
        )
        weights = np.bincount(edge_ids[positions])
        end_counts = np.bincount(edge_ids[positions], is_segment_end)
        positions = positions[_find_first_occurrences(edge_ids[positions])]
        sources = node_ids[positions]
        targets = node_ids[positions + 1]

        # A unary node has one incoming and one outgoing edge, and no segment starts or ends there.
        # The two edges always occur together, so they are adjacent in first-occurrence order.
        junctions = targets[:-1]
        is_non_branching = (np.bincount(targets)[junctions] == 1) & (
            np.bincount(sources)[sources[1:]] == 1
        )
        is_pass_through = (
            (junctions == sources[1:])
            & (weights[:-1] == weights[1:])
            & (end_counts[:-1] == 0)
        )
        is_path_start = np.ones(len(positions), bool)
        is_path_start[1:] = ~(is_non_branching & is_pass_through)
        first_edges = np.flatnonzero(is_path_start)
        edges_per_path = np.diff(first_edges, append=len(positions))

        short_segments = np.flatnonzero(
            (segments.counts > 0) & (segments.counts < order)
        )
        starts = np.concatenate(
            [positions[first_edges], segments.bounds[short_segments]]
        )
        lengths = np.concatenate(
            [edges_per_path + order - 1, segments.counts[short_segments]]
        )
        return cls(
            order,
            Words(
                segments.values.take(arrays.concat_ranges(starts, lengths)),
                arrays.sizes_to_bounds(lengths),
            ),
            np.concatenate([weights[first_edges], np.zeros(len(short_segments))]),
            np.concatenate(
                [
                    end_counts[first_edges + edges_per_path - 1],
                    np.ones(len(short_segments)),
                ]
            ),
        )

    def counts(self) -> Iterator[tuple[pa.StringArray, np.ndarray]]:
        """Yield the distinct phrases and their counts for each length from 0 to ``order``.

        The empty phrase starts at every word, so its count is the total number of words.
        """
        paths = self.paths
        path_ids = arrays.owners(paths.bounds)
        is_edge_start = (
            np.arange(len(path_ids)) + self.order <= paths.bounds[1:][path_ids]
        )
        flow = np.where(is_edge_start, self.weights[path_ids], self.ends[path_ids])
        yield pa.array([""]), np.array([flow.sum()], np.int64)
        for length, (positions, phrase_ids) in enumerate(
            _assign_phrase_ids(paths, self.order), 1
        ):
            phrases = paths.windows(
                positions[_find_first_occurrences(phrase_ids[positions])], length
            )
            yield phrases, np.bincount(phrase_ids[positions], flow[positions]).astype(
                np.int64
            )


def _assign_phrase_ids(
    words: Words, max_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield phrase start positions and per-position phrase IDs for lengths 1 to ``max_length``.

    Identical phrases share an ID, and IDs are assigned in order of first occurrence.
    """
    word_ids = phrase_ids = (
        words.values.dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    yield np.arange(len(word_ids)), word_ids
    for length in range(2, max_length + 1):
        positions = words.window_starts(length)
        phrase_keys = pa.array(
            phrase_ids[positions] << 32 | word_ids[positions + length - 1]
        )
        phrase_ids = np.zeros_like(word_ids)
        phrase_ids[positions] = phrase_keys.dictionary_encode().indices.to_numpy()
        yield positions, phrase_ids


def _find_first_occurrences(ids: np.ndarray) -> np.ndarray:
    return arrays.run_starts(np.maximum.accumulate(ids))
