"""Multi-hop request/response shuffle that lets each document group look up its keys corpus-wide.

Requests are routed to a bucket by key and batched into messages (``parcels``), one per shuffled row.
If every group wrote to every bucket, the message count would grow quadratically with the corpus
until each message held a single request. Instead, a group writes to a bounded number of relays,
which merge duplicate requests and forward them, using one hop per digit of the bucket id. Responses
follow the reverse path. This keeps messages large and limits skew: a task receives a hot key only
once from each of its few senders.

``round_trip`` routes messages with any payload. ``ask`` and ``replies`` use numeric payloads, whose
entries are int64 matrices with one row per field and one column per entry.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple, Protocol, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from linemeter.llm import arrays, tasks

MESSAGE_SCHEMA = "group long, sender long, is_note boolean, entries binary"


class MessageBatch(Protocol):
    """The messages at a relay or bucket. Relays decode them twice, so order must be deterministic."""

    def pass_on(self) -> tasks.Columns:
        """At a relay, return the merged requests as messages for the next hop."""

    def answer(self) -> tasks.Columns:
        """At a bucket, return the responses for the senders."""

    def pass_back(self, responses: pa.Table) -> tasks.Columns:
        """At a relay, route the responses to its forwarded requests back to the senders."""


class RequestType(NamedTuple):
    """The field counts and handlers of a request. Its first field is from ``ShuffleNetwork.keys``.

    ``merge`` returns the distinct requests and each input request's index among them. Its result
    must not depend on the number of merge stages. ``answer`` takes fully merged requests and returns
    a matrix with the indices of the answered requests in the first row, then the response fields.
    """

    question_fields: int
    answer_fields: int
    merge: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    answer: Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ShuffleNetwork:
    """A routing network where each hop shifts one base-``fan_out`` bucket digit into the group id."""

    fan_out: int
    hops: int

    @classmethod
    def spanning(cls, min_buckets: int, max_fan_out: int) -> Self:
        """Build the network with the fewest hops that has at least ``min_buckets`` buckets."""
        if max_fan_out < 2:
            raise ValueError("a group must be able to write to two others")
        hops = next(n for n in count(1) if max_fan_out**n >= min_buckets)
        return cls(next(n for n in count(1) if n**hops >= min_buckets), hops)

    @property
    def buckets(self) -> int:
        """The number of buckets, which is also the number of relays per hop."""
        return self.fan_out**self.hops

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Convert uint64 hashes to routing keys by scaling the upper 32 bits to a bucket id."""
        return (((hashes >> 32) * self.buckets >> 32) << 32 | hashes & 0xFFFFFFFF).view(
            np.int64
        )

    def receivers(self, hop: int, group: int, keys: np.ndarray) -> np.ndarray:
        """Return the next destination of each key that has reached ``group`` after ``hop`` hops."""
        digits = (keys >> 32) // self.fan_out ** (self.hops - 1 - hop) % self.fan_out
        return group * self.fan_out % self.buckets + digits

    def round_trip(
        self,
        parcels: DataFrame,
        batch_factory: Callable[[int, pa.Table], MessageBatch],
        partitions: int,
    ) -> DataFrame:
        """Route messages to their buckets and return the responses, both addressed by ``group``.

        ``batch_factory`` decodes the messages that a group receives at a given hop.
        """
        schema = ", ".join(f"{name} {dtype}" for name, dtype in parcels.dtypes)
        partition_by_group = partial(tasks.dealt, key="group", partitions=partitions)

        def route(sent_df: DataFrame, hop: int) -> DataFrame:
            received_df = partition_by_group(sent_df)
            make_batch = partial(batch_factory, hop)
            if hop == self.hops:
                return tasks.map_groups(
                    received_df,
                    ["group"],
                    lambda msgs: make_batch(msgs).answer(),
                    schema,
                )
            forwarded_df = tasks.map_groups(
                received_df, ["group"], lambda msgs: make_batch(msgs).pass_on(), schema
            )
            responses_df = partition_by_group(route(forwarded_df, hop + 1))
            return tasks.map_group_pairs(
                received_df,
                responses_df,
                "group",
                lambda msgs, responses: make_batch(msgs).pass_back(responses),
                schema,
            )

        return route(parcels, 1)

    def ask(
        self,
        group: int,
        tags: np.ndarray,
        requests: np.ndarray,
        note: np.ndarray | None = None,
        hop: int = 0,
    ) -> tasks.Columns:
        """Build a group's request messages.

        Responses carry the ``tags`` of their requests. ``note`` is local state that is returned to
        the group unchanged.
        """
        receivers = self.receivers(hop, group, requests[0])
        order = np.argsort(receivers, kind="stable")
        entries = np.vstack([tags, requests]).take(order, axis=1)
        messages = _parcels(group, receivers[order], entries)
        if note is not None and note.size:
            messages.append(
                (
                    group % self.buckets,
                    group,
                    True,
                    *_encode_entries(note, np.array([0])),
                )
            )
        return _messages_to_columns(messages)

    def replies(
        self, parcels: DataFrame, request_type: RequestType, partitions: int
    ) -> DataFrame:
        """Return the responses to messages from ``ask``, partitioned by the requesting ``group``."""
        responses_df = self.round_trip(
            parcels, partial(_RequestBatch, self, request_type), partitions
        )
        return tasks.dealt(responses_df, "group", partitions)


def read_responses(responses: pa.Table, request_type: RequestType) -> np.ndarray:
    """Decode a group's responses into a matrix with a row of request tags, then the response fields."""
    return _decode_entries(
        responses.filter(pc.invert(responses["is_note"])),
        1 + request_type.answer_fields,
    )[0]


def read_local_state(responses: pa.Table, n_fields: int) -> np.ndarray:
    """Decode the local state that the group sent to itself."""
    return _decode_entries(responses.filter(responses["is_note"]), n_fields)[0]


class _RequestBatch:
    """The ``MessageBatch`` implementation for a ``RequestType``."""

    def __init__(
        self,
        network: ShuffleNetwork,
        request_type: RequestType,
        hop: int,
        parcels: pa.Table,
    ):
        self._network = network
        self._inquiry = request_type
        self._hop = hop
        self._group = parcels["group"][0].as_py()
        self._notes = parcels.filter(parcels["is_note"])
        requests = parcels.filter(pc.invert(parcels["is_note"])).sort_by("sender")
        entries, sizes = _decode_entries(requests, 1 + request_type.question_fields)
        self._senders = requests["sender"].to_numpy()
        self._ends = np.cumsum(sizes)
        self._tags = entries[0]
        self._merged, self._slots = request_type.merge(entries[1:])

    def pass_on(self) -> tasks.Columns:
        merged_indices = np.arange(self._merged.shape[1])
        return self._network.ask(
            self._group, merged_indices, self._merged, hop=self._hop
        )

    def answer(self) -> tasks.Columns:
        return self._reply(self._inquiry.answer(self._merged))

    def pass_back(self, responses: pa.Table) -> tasks.Columns:
        return self._reply(read_responses(responses, self._inquiry))

    def _reply(self, responses: np.ndarray) -> tasks.Columns:
        """Fan out each merged request's response to its senders, and return their local state."""
        response_lookup = np.full(self._merged.shape[1], -1, np.int32)
        response_lookup[responses[0]] = np.arange(responses.shape[1])
        response_idx = response_lookup[self._slots]
        answered = np.flatnonzero(response_idx >= 0)
        entries = np.vstack(
            [self._tags[answered], responses[1:, response_idx[answered]]]
        )
        senders = self._senders[np.searchsorted(self._ends, answered, "right")]
        state_messages = [
            (row["sender"], self._group, True, row["entries"])
            for row in self._notes.to_pylist()
        ]
        return _messages_to_columns(
            _parcels(self._group, senders, entries) + state_messages
        )


def _parcels(sender: int, receivers: np.ndarray, entries: np.ndarray) -> list[tuple]:
    """Build one message per run of consecutive entries with the same receiver."""
    starts = arrays.run_starts(receivers)
    payloads = zip(receivers[starts].tolist(), _encode_entries(entries, starts))
    return [(receiver, sender, False, payload) for receiver, payload in payloads]


def _messages_to_columns(parcels: list[tuple]) -> tasks.Columns:
    names = ("group", "sender", "is_note", "entries")
    return {name: [message[i] for message in parcels] for i, name in enumerate(names)}


def _encode_entries(entries: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """Split entries at ``starts`` and delta- and zigzag-encode each run as compressed byte planes."""
    deltas = np.ascontiguousarray(np.diff(entries, prepend=0))
    deltas[:, starts] = entries[:, starts]
    planes = (
        (deltas << 1 ^ deltas >> 63)
        .view(np.uint8)
        .reshape(*deltas.shape, 8)
        .transpose(0, 2, 1)
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    return [compress(part.flatten()) for part in np.split(planes, starts, axis=2)[1:]]


def _decode_entries(parcels: pa.Table, n_fields: int) -> tuple[np.ndarray, list[int]]:
    """Return the decoded entries of all messages and the entry count of each message."""
    decompress = zstandard.ZstdDecompressor().decompress
    parts = []
    for payload in parcels["entries"].to_pylist():
        planes = np.frombuffer(decompress(payload), np.uint8).reshape(n_fields, 8, -1)
        zigzag = (
            planes.transpose(0, 2, 1).flatten().view(np.uint64).reshape(n_fields, -1)
        )
        parts.append((zigzag >> 1 ^ -(zigzag & 1)).view(np.int64).cumsum(axis=1))
    return np.hstack([np.empty((n_fields, 0), np.int64), *parts]), [
        p.shape[1] for p in parts
    ]
