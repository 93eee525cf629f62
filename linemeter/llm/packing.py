"""Sequence packing that gives every context window the same source mixture.

Each source is a queue of documents ordered by ``doc_id``, scheduled with deficit round-robin. In
every round a queue is credited its share of one window and emits as many whole tokens as its credit
covers; the fractional remainder is its deficit, which carries over to the next round. The emitted
tokens fill consecutive windows, so only the last window needs padding. An exhausted queue drops
out, and its share is redistributed to the others in proportion to their weights.

A queue's credit after any number of rounds can be computed directly from its share. Every partition
therefore starts with exactly the deficits a single sequential pass would have reached, regardless
of the number of queues. A running sum over all turns then gives their global token offsets. Only
this metadata is sorted; token ids stay in their compressed blocks until they are split into pieces.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemeter.llm import arrays, planes, tasks
from linemeter.llm.corpus import select_texts
from linemeter.llm.expressions import concat_binary, running_sum
from linemeter.llm.tokenizer import TokenizerFile
from linemeter.operators.ordered import (
    PART_COLUMN,
    OrderedGroups,
    RunningAggregate,
    block_range,
)
from linemeter.storage.workspace import write_scratch_table

_BLOCK_SCHEMA = (
    "block long, doc_id array<long>, source array<string>, tie array<long>, n_tokens array<long>, "
    "ids array<binary>"
)
# A turn is ``length`` tokens of one document, at queue offset ``token`` and block offset ``slot``.
_TURN_SCHEMA = "block long, slot long, length int, round long, queue string, token long"
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "source string, ids binary"
)


class DeficitRoundRobin:
    """A deficit round-robin schedule that can be evaluated directly at any round.

    A queue's credit is its weight times a shared level, which rises enough each round to credit one
    window of tokens in total. Queues that are exhausted at the same level may be summed into a
    single entry of ``sizes`` and ``weights``.
    """

    def __init__(self, sizes: Sequence[int], weights: Sequence[float], window: int):
        sizes, weights = np.array(
            sorted(zip(sizes, weights), key=lambda q: q[0] / q[1]), float
        ).T
        exhausted_at = sizes / weights
        active_weight = weights[::-1].cumsum()[::-1] - weights
        self.window = window
        self._levels = np.append(0, exhausted_at)
        self._credited = np.maximum.accumulate(
            np.append(0, sizes.cumsum() + exhausted_at * active_weight)
        )

    def turns(
        self, weights: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Split token ranges of the queues into turns; return (range index, round, start, stop)."""
        # A turn is at least one stride long, so checking the rounds near each stride finds them all.
        strides = np.maximum(
            weights * self._level(1).clip(max=self._levels[1]), 1
        ).astype(np.int64)
        counts = (stops - starts - 1) // strides + 2
        range_idx = arrays.owners(arrays.sizes_to_bounds(counts))
        offsets = starts[range_idx] + strides[range_idx] * arrays.concat_ranges(
            np.zeros_like(counts), counts
        )
        levels = np.minimum(offsets + 1, stops[range_idx]) / weights[range_idx]
        approx_rounds = (
            np.interp(levels, self._levels, self._credited) // self.window
        ).astype(np.int64)
        n_new = np.minimum(np.diff(approx_rounds, prepend=0), 3)
        n_new[arrays.run_starts(range_idx)] = 3
        range_idx, rounds = np.repeat(range_idx, n_new), arrays.concat_ranges(
            approx_rounds + 2 - n_new, n_new
        )
        credits = (
            weights[range_idx] * self._level(r) + 1e-6 for r in (rounds, rounds + 1)
        )
        start, stop = (
            c.clip(starts[range_idx], stops[range_idx]).astype(np.int64)
            for c in credits
        )
        return tuple(
            values[start < stop] for values in (range_idx, rounds, start, stop)
        )

    def _level(self, rounds: int | np.ndarray) -> np.ndarray:
        return np.interp(
            rounds * self.window, self._credited, self._levels, right=np.inf
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    window: int = 2048,
    weights: Mapping[str, float] | None = None,
    other_weight: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Tokenize the documents and pack them into windows, returning one row per document piece.

    A piece is ``length`` tokens from position ``start`` of a document with ``doc_tokens`` tokens,
    placed at ``offset`` in window ``sequence_id``. ``ids`` holds its token ids as little-endian
    unsigned 32-bit integers.

    Every source has its own queue and deficit. ``weights`` are target proportions. Unlisted sources
    share ``other_weight`` in proportion to their token counts, so by default every window matches
    the corpus mixture. A piece is roughly as long as its source's share of a window, and at least
    one token; use a coarser ``source_col`` for longer pieces.

    A null or empty text encodes to just ``end_id``. Null sources form their own queue, which is
    served first, and null document ids sort first within a queue. Duplicate rows are all packed,
    and empty input returns no rows. A long text spans as many windows as it needs. Other columns
    are ignored.
    """
    weights = dict(weights or {})
    if window < 1 or min([other_weight, *weights.values()]) <= 0:
        raise ValueError("the window and all weights must be positive")
    source = F.make_valid_utf8(F.col(source_col).cast("string"))
    texts = select_texts(documents, id_col, text_col, source=source).withColumn(
        "tie", F.xxhash64("text")
    )
    encode = partial(_encode_blocks, TokenizerFile.read(tokenizer_path), end_id)
    blocks = write_scratch_table(
        tasks.map_partitions(texts, encode, _BLOCK_SCHEMA), "token-blocks"
    )
    queue_offsets = write_scratch_table(_compute_queue_offsets(blocks), "queues")

    weighted_source = F.when(F.col("source").isin(list(weights)), F.col("source"))
    sizes = dict(queue_offsets.groupBy(weighted_source).sum("n_tokens").collect())
    if not sizes:
        return documents.sparkSession.createDataFrame([], _PIECE_SCHEMA)
    scheduler = DeficitRoundRobin(
        [*sizes.values()], [weights.get(name, other_weight) for name in sizes], window
    )
    schedule_turns = partial(
        _schedule_turns, scheduler, weights, other_weight / sizes.get(None, 1)
    )
    # Each slice holds the turns for about 256 windows, plus at most one extra turn per queue.
    turn_order = OrderedGroups.in_slices(
        (),
        ["round", "queue", "token"],
        F.shiftright("round", 8),
        block_range(F.col(PART_COLUMN)),
    )
    turns = tasks.map_partitions(queue_offsets, schedule_turns, _TURN_SCHEMA)
    turn_offsets = turn_order.scan(
        turns, place=RunningAggregate.sum(F.col("length"), "before")
    )
    turn_offsets = turn_offsets.select(
        "block", "slot", F.zeroifnull("place").alias("place")
    )
    return tasks.map_group_pairs(
        blocks, turn_offsets, "block", partial(_split_at_windows, window), _PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Assemble the output of ``pack_documents`` into training sequences.

    Each row has ``sequence_id``, ``input_ids``, and the document id, start and offset of each piece.
    ``n_tokens`` is the length before padding. A short sequence is padded to ``window`` unless its
    length is a power of two. Null and duplicate document ids pass through to ``doc_ids``, other
    columns are ignored, and empty input returns no rows.
    """
    piece = F.struct("offset", "doc_id", "start", "ids")
    sorted_pieces = F.sort_array(F.collect_list(piece)).alias("parts")
    sequences = (
        pieces.repartition("sequence_id").groupBy("sequence_id").agg(sorted_pieces)
    )

    def pad_batch(batch: pa.RecordBatch) -> tasks.Columns:
        ids, bounds = arrays.from_binary(batch["content"], "<i4")
        lengths = np.diff(bounds)
        padding = np.where(np.bitwise_count(lengths) == 1, 0, window - lengths)
        ids = np.insert(ids, np.repeat(bounds[1:], padding), pad_id)
        input_ids = arrays.to_list(ids, arrays.sizes_to_bounds(lengths + padding))
        return {
            **dict(zip(batch.schema.names, batch)),
            "input_ids": input_ids,
            "n_tokens": lengths,
        }

    return tasks.map_batches(
        sequences.select(
            "sequence_id",
            concat_binary(F.col("parts.ids")).alias("content"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.start").alias("starts"),
            F.col("parts.offset").alias("offsets"),
        ),
        pad_batch,
        "sequence_id long, input_ids array<int>, n_tokens long, "
        "doc_ids array<long>, starts array<long>, offsets array<long>",
    )


def _encode_blocks(
    tokenizer: TokenizerFile, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    """Tokenize each batch into one row of per-document metadata arrays and compressed token ids."""
    for block_id, batch in enumerate(batches, TaskContext.get().partitionId() << 32):
        ids, bounds = tokenizer.load().encode(batch["text"], end_id)
        batch_bounds = [0, batch.num_rows]
        yield {
            "block": [block_id],
            **{
                name: arrays.to_list(batch[name], batch_bounds)
                for name in ("doc_id", "source", "tie")
            },
            "n_tokens": [np.diff(bounds)],
            "ids": [planes.compress(ids, level=1)],
        }


def _compute_queue_offsets(blocks: DataFrame) -> DataFrame:
    """Compute each document's block offset and the token counts before and after it in its queue."""
    zipped = F.arrays_zip("doc_id", "source", "tie", "n_tokens", "end")
    with_ends = blocks.withColumn("end", running_sum(F.col("n_tokens")))
    docs = with_ends.select("block", F.inline(zipped)).select(
        "block",
        "source",
        "tie",
        "n_tokens",
        (F.col("end") - F.col("n_tokens")).alias("slot"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("queue"),
        F.col("doc_id").isNotNull().alias("has_id"),
        F.zeroifnull("doc_id").alias("id"),
    )
    docs = write_scratch_table(docs, "lengths")
    size = F.col("n_tokens")
    queues = OrderedGroups.sampled(
        docs, ["queue"], ["has_id", "id", "tie", "block", "slot"]
    )
    offsets = queues.scan(
        docs,
        before=RunningAggregate.sum(size, "before"),
        after=RunningAggregate.sum(size, "after"),
    )
    return offsets.drop("tie", "has_id", "id").fillna(0, ["before", "after"])


def _schedule_turns(
    rounds: DeficitRoundRobin,
    weights: Mapping[str, float],
    weight_per_token: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tasks.Columns]:
    """Split documents into round-robin turns, in chunks of about a million tokens."""
    sources = pa.array(list(weights), pa.string())
    source_weights = pa.array(weights.values(), pa.float64())
    for batch in batches:
        batch = batch.append_column(
            "part", pa.array(batch["n_tokens"].to_numpy().cumsum() >> 20)
        )
        for chunk in tasks.runs(batch, "part"):
            before, size, after = (
                chunk[n].to_numpy() for n in ("before", "n_tokens", "after")
            )
            default_weight = pa.array(weight_per_token * (before + size + after))
            weight = pc.coalesce(
                source_weights.take(pc.index_in(chunk["source"], sources)),
                default_weight,
            )
            row_idx, round_idx, start, stop = rounds.turns(
                weight.to_numpy(), before, before + size
            )
            yield {
                **{name: chunk[name].take(row_idx) for name in ("block", "queue")},
                "slot": chunk["slot"].to_numpy()[row_idx] + start - before[row_idx],
                "length": (stop - start).astype(np.int32),
                "round": round_idx,
                "token": start,
            }


def _split_at_windows(window: int, block: pa.Table, turns: pa.Table) -> tasks.Columns:
    """Split a block's turns at window boundaries and return the resulting pieces."""
    doc_ids, sources, sizes = (
        block[n][0].values for n in ("doc_id", "source", "n_tokens")
    )
    bounds = arrays.sizes_to_bounds(sizes.to_numpy())
    turns = turns.sort_by("slot")
    block_offsets = turns["slot"].to_numpy()
    turn_offsets = turns["place"].to_numpy()
    n_windows = (
        (turn_offsets + np.diff(block_offsets, append=bounds[-1]) - 1) // window
        - turn_offsets // window
        + 1
    )
    sequence_ids = arrays.concat_ranges(turn_offsets // window, n_windows)
    piece_offsets = np.maximum(
        np.repeat(turn_offsets, n_windows), sequence_ids * window
    )
    starts = piece_offsets + np.repeat(block_offsets - turn_offsets, n_windows)
    doc_idx = np.searchsorted(bounds, starts, "right") - 1
    piece_bounds = np.append(starts, bounds[-1])
    return {
        "doc_id": doc_ids.take(doc_idx),
        "start": starts - bounds[doc_idx],
        "length": np.diff(piece_bounds),
        "doc_tokens": sizes.take(doc_idx),
        "sequence_id": sequence_ids,
        "offset": piece_offsets % window,
        "source": sources.take(doc_idx),
        "ids": arrays.to_binary(
            planes.decompress(block["ids"][0].as_py(), bounds[-1]), piece_bounds
        ),
    }
