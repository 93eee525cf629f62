"""Extend matches to maximal repeats without reading the document text.

Each window (word n-gram) has an origin: the document and position of its first occurrence in the
corpus. Two windows are equal if and only if their origins are equal, so documents can be compared
by origins alone, one run of consecutive origins at a time.
"""

import math
from bisect import bisect_right

import numpy as np

# A run is ``length`` windows, starting ``gap`` windows after the previous run, that first occur at
# position ``place`` in document ``source``. Run starts are delta-encoded, so periodic text produces
# identical records, which compress well.
RUN_DTYPE = np.dtype(
    [("gap", "<i4"), ("length", "<i4"), ("source", "<i8"), ("place", "<i4")]
)


class WindowOrigins:
    """Maps a document's windows to their origins. A window outside ``runs`` is its own origin."""

    def __init__(self, document: int, runs: np.ndarray):
        self.document, self.runs = document, []
        self._edges = [-math.inf]
        self._origins = [(document, 0)]
        stop = 0
        for gap, length, source, source_start in runs.tolist():
            start, stop = stop + gap, stop + gap + length
            self.runs.append((start, stop, source, source_start - start))
            self._edges += [start, stop]
            self._origins += [(source, source_start - start), (document, 0)]
        self._edges.append(math.inf)

    def at(self, position: int, direction: int) -> tuple[tuple[int, int], float]:
        """Return a window's origin and the number of windows left in its run in ``direction``."""
        run_idx = bisect_right(self._edges, position) - 1
        source, shift = self._origins[run_idx]
        remaining = (
            self._edges[run_idx + 1] - position
            if direction > 0
            else position - self._edges[run_idx] + 1
        )
        return (source, position + shift), remaining


def needed_sources(document: int, runs: np.ndarray) -> np.ndarray:
    """Return the earlier documents needed to extend runs: the later source of each adjacent pair."""
    is_adjacent = runs["gap"][1:] == 0
    later_sources = np.maximum(runs["source"][:-1], runs["source"][1:])[is_adjacent]
    return np.unique(later_sources[later_sources < document])


def find_maximal_repeats(
    origins: WindowOrigins, origins_by_doc: dict[int, WindowOrigins]
) -> list[tuple[int, int, int, int]]:
    """Return maximally extended runs that cover every window repeated from an earlier document.

    ``origins_by_doc`` must include every document from ``needed_sources`` that has runs of its own.
    """
    repeats = []
    for start, stop, source, shift in origins.runs:
        if source == origins.document or (repeats and stop <= repeats[-1][1]):
            continue
        if source_origins := origins_by_doc.get(source):
            start = (
                _find_first_mismatch(origins, source_origins, shift, start - 1, -1) + 1
            )
            stop = _find_first_mismatch(origins, source_origins, shift, stop, 1)
        while repeats and start <= repeats[-1][0]:
            repeats.pop()
        repeats.append((start, stop, source, shift))
    return repeats


def _find_first_mismatch(
    origins: WindowOrigins,
    source_origins: WindowOrigins,
    shift: int,
    position: int,
    direction: int,
) -> int:
    while True:
        origin, remaining = origins.at(position, direction)
        source_origin, source_remaining = source_origins.at(position + shift, direction)
        if origin != source_origin:
            return position
        position += direction * min(remaining, source_remaining)
