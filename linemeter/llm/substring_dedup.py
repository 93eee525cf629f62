"""Exact substring deduplication: remove passages that already occur in an earlier document.

Each document is indexed by its anchors: non-overlapping blocks of half a window. Every window
contains a full anchor, so probing the index with every n-gram of that length finds a hit inside
every repeat, even though only one position in seven is indexed at the default window size.

1. *Probe.* Each document group sends its distinct n-grams, with the anchors flagged, to the index
   partition determined by their hash, and receives the hits.
2. *Extend to a window.* Each hit is extended left and right into the windows containing it, on
   both the probe side and the anchor side. These extensions are matched on a 96-bit digest of their
   words. Joining document pairs instead would be quadratic for a line shared by many documents.
3. *Extend to maximal repeats.* Consecutive matching windows are chained into runs. Each run is then
   extended along its source in both directions until the two documents differ.
4. *Remove.* The words in these maximal repeats are dropped.

Repeats within a group are resolved locally, so even the most frequent passage is sent only once per
group, and a group requests each source only once. For a large corpus, probes and extensions are
also merged at the intermediate relays of an ``exchange``. The texts are shuffled into their groups
once, and every step reuses that shuffle.
"""

import math
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemeter.llm import arrays, exchange, tasks
from linemeter.llm.corpus import estimate_text_bytes, select_texts
from linemeter.llm.repeats import (
    RUN_DTYPE,
    WindowOrigins,
    find_maximal_repeats,
    needed_sources,
)
from linemeter.llm.words import Words, window_coverage_mask, rolling_hashes
from linemeter.operators.records import union_by_name

GROUP_BYTES = 4 << 20
GROUPS_PER_BUCKET = 4
# A group's fan-out limit is one message per this many bytes of text, but at least MIN_FAN_OUT.
TEXT_BYTES_PER_MESSAGE = 1 << 10
MIN_FAN_OUT = 48

# A probe is a hash key with flags in its two low bits. A collision only costs an extra extension.
_IS_ANCHOR, _IN_TWO_DOCUMENTS, _FLAGS = 1, 2, 3


def remove_repeats(
    documents: DataFrame,
    window: int = 13,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Remove every ``window``-word sequence that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the remaining words joined by spaces as
    ``text``, and ``repeats``. Each repeat is a maximal match: words ``start`` to ``end`` equal
    those from ``source_start`` in document ``source_doc_id``, and the adjacent words on either side
    differ. The repeats cover all removed words, and none is contained in another. Windows are
    matched against the original input; repeats within a single document are kept.

    Each input row yields one output row. Null or empty texts have no words. Rows with the same id
    are not deduplicated against each other and count as one source, and null ids sort last. Texts
    are never truncated, other columns are ignored, and empty input yields empty output.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts_df = select_texts(documents, id_col, text_col)
    text_bytes = estimate_text_bytes(texts_df)
    num_partitions = tasks.partition_count(documents.sparkSession, text_bytes)
    num_groups = tasks.group_count(text_bytes, group_bytes, num_partitions)
    num_buckets = tasks.group_count(
        text_bytes, GROUPS_PER_BUCKET * group_bytes, num_partitions
    )
    fan_out = max(group_bytes // TEXT_BYTES_PER_MESSAGE, MIN_FAN_OUT)
    network = exchange.ShuffleNetwork.spanning(num_buckets, fan_out)
    search = _RepeatSearch(window, network)
    group_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_groups))
    repartition = partial(tasks.dealt, partitions=num_partitions)
    grouped_df = repartition(texts_df.withColumn("group", group_id), "group")
    probes_df = tasks.map_groups(
        grouped_df, ["group"], search.probe, exchange.MESSAGE_SCHEMA
    )
    hits_df = network.replies(probes_df, _PROBE_REQUEST, num_partitions)
    extensions_df = tasks.map_group_pairs(
        grouped_df, hits_df, "group", search.extend, exchange.MESSAGE_SCHEMA
    )
    runs_df = tasks.map_group_pairs(
        grouped_df,
        network.replies(extensions_df, _MATCH_REQUEST, num_partitions),
        "group",
        _chain_matches,
        "group long, row long, rank long, runs binary, needs array<long>",
    )
    required_df = runs_df.select("group", F.explode("needs").alias("rank")).distinct()
    sources_df = runs_df.groupBy("rank").agg(F.min("runs").alias("runs"))
    return tasks.map_group_pairs(
        grouped_df,
        repartition(
            union_by_name(runs_df.drop("needs"), required_df.join(sources_df, "rank")),
            "group",
        ),
        "group",
        search.cut,
        "doc_id long, n_words long, n_removed long, text string, "
        "repeats array<struct<start: long, end: long, source_doc_id: long, source_start: long>>",
    )


class _DocumentGroup:
    """A group's documents, sorted by id and text so that every step sees the same order."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["group"][0].as_py()
        self.doc_ids = rows["doc_id"]
        self.ranks = rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        self._texts = rows["text"]

    @cached_property
    def words(self) -> Words:
        return Words.split(self._texts)

    @cached_property
    def owners(self) -> np.ndarray:
        return arrays.owners(self.words.bounds)

    def positions(self, offsets: np.ndarray) -> np.ndarray:
        """Convert group-level word offsets to positions within each word's document."""
        return (offsets - self.words.bounds[self.owners[offsets]]).astype(np.int32)

    def spots(self, offsets: np.ndarray) -> np.ndarray:
        """Pack each word's row index and position into a single 64-bit location."""
        return self.owners[offsets] << 32 | self.positions(offsets)


@dataclass(frozen=True)
class _RepeatSearch:
    window: int
    network: exchange.ShuffleNetwork

    @property
    def anchor(self) -> int:
        """The largest block length for which every window contains a full aligned block."""
        return math.ceil(self.window / 2)

    def probe(self, rows: pa.Table) -> tasks.Columns:
        group = _DocumentGroup(rows)
        offsets, keys = self._stretches(group)
        order = np.argsort(keys)
        offsets, keys = offsets[order], keys[order]
        starts = arrays.run_starts(keys)
        row_indices = group.owners[offsets]
        is_anchor = np.logical_or.reduceat(
            group.positions(offsets) % self.anchor == 0, starts
        )
        is_shared = np.minimum.reduceat(row_indices, starts) != np.maximum.reduceat(
            row_indices, starts
        )
        probes = keys[starts] | is_anchor * _IS_ANCHOR | is_shared * _IN_TWO_DOCUMENTS
        return self.network.ask(group.number, np.arange(len(probes)), probes[None])

    def extend(self, rows: pa.Table, hits: pa.Table) -> tasks.Columns:
        """Request the first occurrence of each distinct extension and record local duplicates."""
        group = _DocumentGroup(rows)
        offsets, keys = self._stretches(group)
        probe_ids = np.unique(keys, return_inverse=True)[1]
        is_hit = np.isin(
            probe_ids, exchange.read_responses(hits, _PROBE_REQUEST)[0], kind="table"
        )
        max_shift = self.window - self.anchor
        follows_hit = window_coverage_mask(
            offsets[is_hit], max_shift + 1, len(group.owners)
        )
        offsets = group.words.window_starts(self.window)
        offsets = offsets[follows_hit[offsets + max_shift]]

        phrases = group.words.phrases(offsets, offsets + self.window)
        digests = np.fromiter(map(xxhash.xxh3_128_digest, phrases), "V16").view(
            np.uint64
        )
        keys = self.network.keys(digests[::2])
        digest_low = digests[1::2].view(np.int64)
        rank = group.ranks[group.owners[offsets]]
        start = group.positions(offsets)
        earliest = _find_earliest_occurrences(keys, digest_low, rank, start)
        locations = group.spots(offsets)
        is_earliest = earliest == np.arange(len(earliest))
        extensions = np.vstack([keys, digest_low, rank, start, np.zeros_like(keys)])[
            :, is_earliest
        ]
        duplicates = np.vstack([locations, locations[earliest]])[:, ~is_earliest]
        return self.network.ask(
            group.number, locations[is_earliest], extensions, note=duplicates
        )

    def cut(self, rows: pa.Table, doc_runs: pa.Table) -> tasks.Columns:
        """Remove the maximal repeats from the group's documents.

        ``doc_runs`` holds the runs of those documents and, with a null ``row``, of their sources.
        """
        group = _DocumentGroup(rows)
        doc_runs = doc_runs.sort_by("row")
        runs, bounds = arrays.from_binary(doc_runs["runs"], RUN_DTYPE)
        origins = list(
            map(
                WindowOrigins,
                doc_runs["rank"].to_pylist(),
                np.split(runs, bounds[1:-1]),
            )
        )
        by_rank = {o.document: o for o in origins}
        local_rows = doc_runs["row"].drop_null().to_pylist()
        matches = [
            (i, *r)
            for i, o in zip(local_rows, origins)
            for r in find_maximal_repeats(o, by_rank)
        ]
        row, start, stop, source, shift = np.array(matches, np.int64).reshape(-1, 5).T
        words = group.words
        window_starts = arrays.concat_ranges(words.bounds[row] + start, stop - start)
        is_removed = window_coverage_mask(window_starts, self.window, words.bounds[-1])
        repeats = pa.StructArray.from_arrays(
            [start, stop + self.window - 1, source, start + shift],
            ["start", "end", "source_doc_id", "source_start"],
        )
        return {
            "doc_id": group.doc_ids,
            "n_words": words.counts,
            "n_removed": arrays.row_sums(is_removed, words.bounds),
            "text": words.where(~is_removed).joined(),
            "repeats": arrays.to_list(
                repeats, np.searchsorted(row, range(len(rows) + 1))
            ),
        }

    def _stretches(self, group: _DocumentGroup) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and probe key (flags cleared) of each anchor-length n-gram."""
        offsets = group.words.window_starts(self.anchor)
        hashes = rolling_hashes(group.words.hashes(), self.anchor)[offsets]
        return offsets, self.network.keys(hashes) & ~_FLAGS


def _merge_probes(probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge probes by key. Duplicates come from different groups, and hence different documents."""
    order = np.argsort(probes[0])
    sorted_probes = probes[0, order]
    bounds = np.append(arrays.run_starts(sorted_probes & ~_FLAGS), len(order))
    merged = np.bitwise_or.reduceat(sorted_probes, bounds[:-1])
    merged[np.diff(bounds) > 1] |= _IN_TWO_DOCUMENTS
    inverse = np.empty(len(order), np.int32)
    inverse[order] = arrays.owners(bounds)
    return merged[None], inverse


def _find_hits(probes: np.ndarray) -> np.ndarray:
    """Return the indices of probes that match an anchor and occur in more than one document."""
    return np.flatnonzero(probes[0] & _FLAGS == _FLAGS)[None]


def _merge_extensions(extensions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate extensions, keeping the earliest and flagging it as shared if it had duplicates."""
    *sort_keys, is_shared = extensions
    earliest, inverse = np.unique(
        _find_earliest_occurrences(*sort_keys), return_inverse=True
    )
    return (
        np.vstack([extensions[:-1, earliest], np.bincount(inverse, 1 + is_shared) > 1]),
        inverse,
    )


def _find_sources(extensions: np.ndarray) -> np.ndarray:
    """Return the index, earliest document and position of each extension shared across groups."""
    *_, rank, start, is_shared = extensions
    shared_indices = np.flatnonzero(is_shared)
    return np.vstack([shared_indices, rank[shared_indices], start[shared_indices]])


_PROBE_REQUEST = exchange.RequestType(1, 0, _merge_probes, _find_hits)
_MATCH_REQUEST = exchange.RequestType(5, 2, _merge_extensions, _find_sources)


def _resolve_matches(group: _DocumentGroup, replies: pa.Table) -> np.ndarray:
    """Return ``row``, ``start``, ``source`` and ``shift`` of windows that first occur elsewhere."""
    responses = exchange.read_responses(replies, _MATCH_REQUEST)
    duplicates, originals = exchange.read_local_state(replies, 2)
    # A window with no response occurs in no other group, so it is its own source.
    local_only = np.setdiff1d(originals, responses[0])
    resolved = np.hstack(
        [
            responses,
            [local_only, group.ranks[local_only >> 32], local_only & 0xFFFFFFFF],
        ]
    )
    resolved = resolved[:, np.argsort(resolved[0])]
    windows = np.hstack(
        [
            resolved,
            np.vstack(
                [duplicates, resolved[1:, np.searchsorted(resolved[0], originals)]]
            ),
        ]
    )
    locations, source, source_start = windows[:, np.argsort(windows[0])]
    row = locations >> 32
    start = locations & 0xFFFFFFFF
    is_repeat = (source != group.ranks[row]) | (source_start != start)
    return np.vstack([row, start, source, source_start - start])[:, is_repeat]


def _chain_matches(rows: pa.Table, replies: pa.Table) -> tasks.Columns:
    """Chain each document's matches into runs; ``needs`` lists the sources used to extend them."""
    group = _DocumentGroup(rows)
    row, start, source, shift = _resolve_matches(group, replies)
    run_starts = arrays.run_starts(row, start - np.arange(len(row)), source, shift)
    length = np.diff(run_starts, append=len(row))
    source_start = (start + shift)[run_starts]
    start = start[run_starts]
    matched_rows, row_starts = np.unique(row[run_starts], return_index=True)
    gap = arrays.steps(start + length, row_starts) - length
    runs = np.asarray(
        np.rec.fromarrays([gap, length, source[run_starts], source_start], RUN_DTYPE)
    )
    return {
        "group": np.full(len(matched_rows), group.number),
        "row": matched_rows,
        "rank": group.ranks[matched_rows],
        "runs": arrays.to_binary(runs, np.append(row_starts, len(runs))),
        "needs": list(
            map(
                needed_sources,
                group.ranks[matched_rows],
                np.split(runs, row_starts[1:]),
            )
        ),
    }


def _find_earliest_occurrences(
    digest_high: np.ndarray, digest_low: np.ndarray, rank: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Return, for each extension, the index of the first in corpus order with the same digest."""
    order = np.lexsort((start, rank, digest_low, digest_high))
    starts = arrays.run_starts(digest_high[order], digest_low[order])
    earliest = np.empty_like(order)
    earliest[order] = np.repeat(order[starts], np.diff(starts, append=len(order)))
    return earliest
