"""Tests for the request/response exchange between groups against locally computed counts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from linemeter.llm import exchange, tasks
from linemeter.llm.exchange import ShuffleNetwork

GROUP_COUNT = 30


def _hash_numbers(numbers) -> np.ndarray:
    return np.array(numbers, np.uint64) * np.uint64(0x9E3779B97F4A7C15)


@pytest.mark.parametrize(
    ("buckets", "max_fan_out", "expected"),
    [
        (1, 2, ShuffleNetwork(1, 1)),
        (4096, 4096, ShuffleNetwork(4096, 1)),
        (4097, 4096, ShuffleNetwork(65, 2)),
        (125, 5, ShuffleNetwork(5, 3)),
        (6_553_600, 4096, ShuffleNetwork(2560, 2)),
    ],
)
def test_network_minimizes_hops_then_fan_out(buckets, max_fan_out, expected):
    assert ShuffleNetwork.spanning(buckets, max_fan_out) == expected


def test_network_rejects_max_fan_out_below_two():
    with pytest.raises(ValueError, match="two others"):
        ShuffleNetwork.spanning(10, 1)


def test_local_state_round_trips_int64_extremes():
    low = np.iinfo(np.int64).min
    high = np.iinfo(np.int64).max
    local_state = np.array([[high, low, 0, -1, high], [low, low, high, 1, 0]])
    messages = ShuffleNetwork(3, 2).ask(
        11, np.empty(0, np.int64), np.empty((1, 0), np.int64), local_state
    )
    assert (
        exchange.read_local_state(pa.table(messages), 2).tolist()
        == local_state.tolist()
    )


@pytest.mark.parametrize("buckets", [32, 4096, 65_536, 6_553_600])
def test_message_count_and_payload_stay_bounded_as_bucket_count_grows(buckets):
    network = ShuffleNetwork.spanning(buckets, 4096)
    n_keys = 600_000
    keys = np.sort(
        network.keys(np.random.default_rng(0).integers(0, 2**64, n_keys, np.uint64))
    )
    messages = network.ask(12_345, np.arange(n_keys), keys[None])
    assert len(set(messages["group"])) == len(messages["group"]) <= 4096
    assert 0 <= min(messages["group"]) and max(messages["group"]) < network.buckets
    assert sum(map(len, messages["entries"])) < 5.5 * n_keys


@pytest.mark.parametrize(
    "network", [ShuffleNetwork(7, 1), ShuffleNetwork(3, 2), ShuffleNetwork(2, 3)]
)
def test_each_group_receives_counts_for_its_shared_keys(spark, network):
    """Key 0 is in every group but the last, which has only local state. Most other keys are unique."""
    rng = np.random.default_rng(1)
    values_by_group = [
        sorted({0, *rng.integers(0, 900, 20).tolist()}) for _ in range(GROUP_COUNT - 1)
    ] + [[]]
    keys = [network.keys(_hash_numbers(values)) for values in values_by_group]

    def merge_requests(requests):
        unique_keys, inverse = np.unique(requests[0], return_inverse=True)
        return (
            np.vstack(
                [unique_keys, np.bincount(inverse, requests[1]).astype(np.int64)]
            ),
            inverse,
        )

    def build_responses(requests):
        shared_indices = np.flatnonzero(requests[1] > 1)
        return np.vstack([shared_indices, requests[1, shared_indices]])

    def build_requests(rows):
        group = rows["group"][0].as_py()
        requests = np.vstack([keys[group], np.ones_like(keys[group])])
        return network.ask(
            group,
            np.array(values_by_group[group], np.int64),
            requests,
            np.array([[-group]]),
        )

    request_type = exchange.RequestType(2, 1, merge_requests, build_responses)
    messages_df = tasks.map_groups(
        spark.range(GROUP_COUNT).toDF("group"),
        ["group"],
        build_requests,
        exchange.MESSAGE_SCHEMA,
    )
    responses = network.replies(messages_df, request_type, partitions=3).toArrow()

    group_counts = Counter(value for values in values_by_group for value in values)
    for group, values in enumerate(values_by_group):
        group_responses = responses.filter(responses["group"].to_numpy() == group)
        expected = [
            [value, group_counts[value]] for value in values if group_counts[value] > 1
        ]
        assert (
            sorted(exchange.read_responses(group_responses, request_type).T.tolist())
            == expected
        )
        assert exchange.read_local_state(group_responses, 1).tolist() == [[-group]]
        assert group_responses.num_rows <= network.fan_out + 1
