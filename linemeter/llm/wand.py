"""Block-max WAND: find all items that reach a score threshold without scoring every item."""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np

from linemeter.llm import arrays


class _PostingsCursor:
    """A cursor over one term's postings list. ``item`` is infinity once the list is exhausted."""

    def __init__(self, index: "BlockMaxIndex", term: int):
        start, stop = index.bounds[term : term + 2]
        first_block, stop_block = index.block_bounds[term : term + 2]
        self._items = index.items[start:stop].data
        self._weights = index.weights[start:stop].data
        self._block_ends = index.block_ends[first_block:stop_block].data
        self._block_maxima = index.block_maxima[first_block:stop_block].data
        self.maximum, self._at, self.item = float(index.maxima[term]), 0, self._items[0]

    @property
    def weight(self) -> float:
        return self._weights[self._at]

    def seek(self, item: float) -> None:
        self._at = bisect_left(self._items, item, self._at)
        self.item = self._items[self._at] if self._at < len(self._items) else math.inf

    def block_of(self, item: int) -> tuple[float, float]:
        """Return the maximum weight and last item of the block that would contain ``item``."""
        block = bisect_left(self._block_ends, item)
        if block == len(self._block_ends):
            return 0.0, math.inf
        return self._block_maxima[block], self._block_ends[block]


class BlockMaxIndex:
    """Postings sorted by term and item, with the maximum weight per term and per block."""

    def __init__(
        self, terms: np.ndarray, items: np.ndarray, weights: np.ndarray, block: int = 32
    ):
        order = np.lexsort((items, terms))
        self.items = items[order]
        self.weights = weights[order]
        self.terms, starts = np.unique(terms[order], return_index=True)
        self.bounds = np.append(starts, len(order))
        self.maxima = np.maximum.reduceat(self.weights, starts)
        ranks = np.arange(len(order)) - np.repeat(starts, np.diff(self.bounds))
        block_starts = np.flatnonzero(ranks % block == 0)
        self.block_maxima = np.maximum.reduceat(self.weights, block_starts)
        self.block_ends = self.items[np.append(block_starts, len(order))[1:] - 1]
        self.block_bounds = arrays.sizes_to_bounds(-(-np.diff(self.bounds) // block))

    def search(
        self, terms: Iterable[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield ``(item, score)`` for each item whose summed term weights reach ``threshold``.

        ``terms`` are indices into ``self.terms``.
        """
        cursors = [_PostingsCursor(self, term) for term in terms]
        while True:
            cursors.sort(key=lambda cursor: cursor.item)
            pivot = _find_pivot(cursors, threshold)
            if pivot == math.inf:
                return
            active_cursors = [cursor for cursor in cursors if cursor.item <= pivot]
            block_maxima, block_ends = zip(
                *(cursor.block_of(pivot) for cursor in active_cursors)
            )
            if sum(block_maxima) < threshold:
                # No item can qualify until one of these blocks ends or the next cursor is reached.
                next_item = (
                    cursors[len(active_cursors)].item
                    if len(active_cursors) < len(cursors)
                    else math.inf
                )
                target = min(min(block_ends) + 1, next_item)
            elif active_cursors[0].item < pivot:
                target = pivot
            else:
                score = sum(cursor.weight for cursor in active_cursors)
                target = pivot + 1
                if score >= threshold:
                    yield pivot, score
            for cursor in active_cursors:
                cursor.seek(target)


def _find_pivot(cursors: list[_PostingsCursor], threshold: float) -> float:
    """Return the first item whose score upper bound reaches the threshold."""
    upper_bound = 0.0
    for cursor in cursors:
        upper_bound += cursor.maximum
        if upper_bound >= threshold:
            return cursor.item
    return math.inf
