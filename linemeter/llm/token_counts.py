"""Count tokens per document without materializing the document's token ids.

1. Each block of documents is reduced to its distinct pre-tokens and their per-document
   frequencies.
2. The pre-tokens are shuffled by hash, so each is tokenized only once for the whole corpus. A
   block emits each pre-token once regardless of its frequency, and in a large corpus pre-tokens
   are deduplicated again at the intermediate hops of an ``exchange``.
3. The token counts are sent back to their blocks, joined to the frequencies and summed per
   document.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemeter.llm import arrays, planes, tasks
from linemeter.llm.corpus import estimate_text_bytes, select_texts
from linemeter.llm.exchange import ShuffleNetwork
from linemeter.llm.tokenizer import TokenizerFile
from linemeter.llm.words import hash_strings
from linemeter.storage.workspace import write_scratch_table

BLOCK_BYTES = 8 << 20
# Bytes of input text per pre-token bucket. Each bucket is counted in memory.
BUCKET_BYTES = 32 << 20
# Maximum number of messages that a block's pre-tokens are split into.
FAN_OUT = 1 << 11
# Delimits the pre-tokens in a message. This byte never occurs in UTF-8.
_SEPARATOR = b"\xff"

_FREQUENCIES_SCHEMA = (
    "doc_ids array<long>, n_bytes array<long>, n_distinct array<long>, "
    "slot_gaps array<binary>, times array<binary>, n_slots long, slot_receivers array<binary>"
)


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str | Path,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per text, matching the tokenizer library.

    The result has one row per input row, including rows with null or duplicate ids. A null or
    empty text has zero bytes and zero tokens, and an empty input gives an empty result. Texts are
    never truncated, and other columns are ignored.
    """
    tokenizer = TokenizerFile.read(tokenizer_path)
    texts_df = select_texts(documents, id_col, text_col)
    text_bytes = estimate_text_bytes(texts_df)
    n_partitions = tasks.partition_count(texts_df.sparkSession, text_bytes)
    n_buckets = tasks.group_count(text_bytes, BUCKET_BYTES, n_partitions)
    network = ShuffleNetwork.spanning(n_buckets, FAN_OUT)
    blocks_df = tasks.map_partitions(
        texts_df,
        partial(_summarize_blocks, tokenizer, network),
        f"block long, receivers array<long>, parcels array<binary>, {_FREQUENCIES_SCHEMA}",
        BLOCK_BYTES,
    )
    blocks_df = write_scratch_table(blocks_df, "pre-tokens")
    vocabulary_df = blocks_df.select(
        "block", F.inline(F.arrays_zip("receivers", "parcels"))
    )
    counts_df = network.round_trip(
        vocabulary_df.toDF("sender", "group", "content"),
        partial(_PreTokenBatch, tokenizer, network),
        n_partitions,
    )
    return tasks.map_group_pairs(
        blocks_df.drop("receivers", "parcels"),
        counts_df.withColumnRenamed("group", "block"),
        "block",
        _sum_per_document,
        "doc_id long, n_bytes long, n_tokens long",
    )


def _summarize_blocks(
    tokenizer: TokenizerFile, network: ShuffleNetwork, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    """Yield one row per batch with its pre-tokens by receiver and per-document frequencies."""
    partition_id = TaskContext.get().partitionId()
    for batch_idx, batch in enumerate(batches):
        pre_tokens = tokenizer.load().pre_tokenize(batch["text"])
        occurrences = arrays.owners(pre_tokens.bounds) << 32 | pre_tokens.slots
        doc_slot_keys, frequencies = np.unique(occurrences, return_counts=True)
        # The source group is arbitrary, as long as blocks are evenly distributed across groups.
        slot_receivers = _receivers(
            network, 0, partition_id + batch_idx, pre_tokens.distinct
        )
        receivers, payloads = _parcels(pre_tokens.distinct, slot_receivers)
        n_distinct = np.bincount(doc_slot_keys >> 32, minlength=batch.num_rows)
        slots = doc_slot_keys & 0xFFFFFFFF
        # Delta-encode the slots: they are sorted per document, so deltas are small and compress well.
        deltas = np.diff(slots, prepend=0)
        doc_starts = arrays.run_starts(doc_slot_keys >> 32)
        deltas[doc_starts] = slots[doc_starts]
        yield {
            "block": [partition_id << 32 | batch_idx],
            "receivers": [receivers.tolist()],
            "parcels": [payloads.to_pylist()],
            "doc_ids": [batch["doc_id"].to_pylist()],
            "n_bytes": [pc.binary_length(batch["text"]).to_pylist()],
            "n_distinct": [n_distinct],
            "slot_gaps": [planes.compress(deltas)],
            "times": [planes.compress(frequencies)],
            "n_slots": [len(slot_receivers)],
            "slot_receivers": [planes.compress(slot_receivers)],
        }


def _receivers(
    network: ShuffleNetwork, hop: int, group: int, pre_tokens: pa.StringArray
) -> np.ndarray:
    return network.receivers(hop, group, network.keys(hash_strings(pre_tokens)))


def _parcels(
    pre_tokens: pa.StringArray, receivers: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct receivers and a payload of delimited pre-tokens for each."""
    order = np.argsort(receivers, kind="stable")
    distinct_receivers, starts = np.unique(receivers[order], return_index=True)
    sorted_tokens = pre_tokens.take(order).cast(pa.binary())
    return distinct_receivers, pc.binary_join(
        arrays.to_list(sorted_tokens, np.append(starts, len(order))), _SEPARATOR
    )


def _decode_piece_counts(replies: pa.Table, receivers: np.ndarray) -> np.ndarray:
    """Decode each pre-token's token count from the replies to the ``_parcels`` payloads."""
    reply_counts, _ = arrays.from_binary(
        replies.sort_by("sender")["content"], np.uint32
    )
    piece_counts = np.empty(len(receivers), np.int64)
    piece_counts[np.argsort(receivers, kind="stable")] = reply_counts
    return piece_counts


class _PreTokenBatch:
    """A ``MessageBatch`` that replies to each message with the token counts of its pre-tokens."""

    def __init__(
        self,
        tokenizer: TokenizerFile,
        network: ShuffleNetwork,
        hop: int,
        parcels: pa.Table,
    ):
        self._tokenizer = tokenizer
        self._parcels = parcels.sort_by("sender")
        requests = pc.split_pattern(
            arrays.to_contiguous(self._parcels["content"]), _SEPARATOR
        )
        dict_encoded = requests.flatten().dictionary_encode()
        self._bounds = arrays.sizes_to_bounds(requests.value_lengths().to_numpy())
        self._distinct = dict_encoded.dictionary.cast(pa.string())
        self._slots = dict_encoded.indices.to_numpy()
        self._group = parcels["group"][0].as_py()
        self._receivers = partial(_receivers, network, hop, self._group, self._distinct)

    def pass_on(self) -> tasks.Columns:
        receivers, payloads = _parcels(self._distinct, self._receivers())
        return {
            "sender": [self._group] * len(payloads),
            "group": receivers,
            "content": payloads,
        }

    def answer(self) -> tasks.Columns:
        return self._reply(self._tokenizer.load().count(self._distinct))

    def pass_back(self, replies: pa.Table) -> tasks.Columns:
        return self._reply(_decode_piece_counts(replies, self._receivers()))

    def _reply(self, piece_counts: np.ndarray) -> tasks.Columns:
        return {
            "sender": [self._group] * len(self._parcels),
            "group": self._parcels["sender"],
            "content": arrays.to_binary(
                piece_counts.astype(np.uint32)[self._slots], self._bounds
            ),
        }


def _sum_per_document(frequencies: pa.Table, counts: pa.Table) -> tasks.Columns:
    (block,) = frequencies.to_pylist()
    piece_counts = _decode_piece_counts(
        counts, planes.decompress(block["slot_receivers"], block["n_slots"])
    )
    bounds = arrays.sizes_to_bounds(np.array(block["n_distinct"]))
    prefix_sums = arrays.sizes_to_bounds(
        planes.decompress(block["slot_gaps"], bounds[-1])
    )
    slots = prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))
    n_tokens = arrays.row_sums(
        piece_counts[slots] * planes.decompress(block["times"], bounds[-1]), bounds
    )
    return {
        "doc_id": block["doc_ids"],
        "n_bytes": block["n_bytes"],
        "n_tokens": n_tokens,
    }
