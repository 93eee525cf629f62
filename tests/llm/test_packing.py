"""Tests for mixture-controlled packing against a token-by-token deficit round-robin simulation."""

import zlib
from collections import Counter, defaultdict, deque
from fractions import Fraction

import numpy as np
import pytest

from linemeter.llm import packing, queries
from linemeter.llm.queries import ENCODING_TOKENIZER, tokenizer_path
from tests.llm.support import (
    make_documents_df,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    pack_token_ids,
    generate_prose,
)
from tests.support import to_sorted_rows, get_sample_data_dir


def run_pack(df, window, **options):
    return packing.pack_documents(
        df, tokenizer_path(ENCODING_TOKENIZER), 1, window, **options
    )


def encode_with_eos(text):
    return encode_with_reference_tokenizer(ENCODING_TOKENIZER, text) + [1]


def validate_and_group_windows(segments, window) -> list[list]:
    """Group segments by window, asserting they are contiguous and only the last window may be partial."""
    windows = defaultdict(list)
    for segment in sorted(
        segments, key=lambda segment: (segment["sequence_id"], segment["offset"])
    ):
        window_segments = windows[segment["sequence_id"]]
        assert (
            segment["offset"] == sum(prev["length"] for prev in window_segments)
            and segment["length"] > 0
        )
        window_segments.append(segment)
    assert list(windows) == list(range(len(windows)))
    *full_lengths, last_length = (
        sum(segment["length"] for segment in window_segments)
        for window_segments in windows.values()
    )
    assert set(full_lengths) <= {window} and last_length <= window
    return list(windows.values())


def count_tokens_by_source(segments) -> Counter:
    token_counts = Counter()
    for segment in segments:
        token_counts[segment["source"]] += segment["length"]
    return token_counts


@pytest.mark.parametrize("weights", [None, {"absent": 3}, {"a": 1, "b": 500}])
def test_each_token_is_packed_exactly_once(spark, weights):
    rows = [
        (*row, ["a", "b", None, "c"][n % 4])
        for n, row in enumerate(make_edge_case_rows())
    ]
    segments = run_pack(make_documents_df(spark, rows), 128, weights=weights).collect()
    validate_and_group_windows(segments, 128)
    packed_tokens = Counter(
        (segment["doc_id"], segment["doc_tokens"], segment["start"] + pos, token_id)
        for segment in segments
        for pos, token_id in enumerate(np.frombuffer(segment["ids"], "<u4").tolist())
    )
    encoded = [(doc_id, encode_with_eos(text)) for doc_id, text, _ in rows]
    assert packed_tokens == Counter(
        (n, len(ids), *entry) for n, ids in encoded for entry in enumerate(ids)
    )


def test_deficits_carry_over_between_partitions(spark):
    weights, window = {"a": 9, "b": 5, "c": 2}, 50
    rows = [(n, generate_prose(n, 40), "abc"[n % 3]) for n in range(120)]
    queues = {name: deque() for name in weights}
    for doc_id, text, source in rows:
        queues[source].extend(
            (doc_id, pos) for pos in range(len(encode_with_eos(text)))
        )
    deficits, expected = dict.fromkeys(weights, 0), []
    while all(len(queue) > window for queue in queues.values()):
        for name, queue in queues.items():
            deficits[name] += Fraction(window * weights[name], 16)
            while deficits[name] >= 1:
                expected.append(queue.popleft())
                deficits[name] -= 1

    df = make_documents_df(spark, rows)
    segments = run_pack(df, window, weights=weights).collect()
    actual = [
        (segment["doc_id"], segment["start"] + pos)
        for window_segments in validate_and_group_windows(segments, window)
        for segment in window_segments
        for pos in range(segment["length"])
    ]
    assert len(expected) > 100 * window and actual[: len(expected)] == expected


@pytest.mark.parametrize("window", [2048, 64])
def test_matches_sequential_round_robin_with_200_sources(spark, window):
    rows = [
        (n, generate_prose(n, 5 + n % 31), f"s{n % 200:03d}" if n % 3 else "s100")
        for n in range(600)
    ]
    queues = {source: deque() for source in sorted(row[2] for row in rows)}
    for doc_id, text, source in rows:
        queues[source].extend(
            (doc_id, pos) for pos in range(len(encode_with_eos(text)))
        )
    total_tokens = sum(map(len, queues.values()))
    quanta = {
        name: Fraction(window * len(queue), total_tokens)
        for name, queue in queues.items()
    }
    deficits, expected = dict.fromkeys(queues, 0), []
    while len(expected) < total_tokens:
        for name, queue in queues.items():
            deficits[name] += quanta[name]
            while queue and deficits[name] >= 1:
                expected.append(queue.popleft())
                deficits[name] -= 1

    windows = validate_and_group_windows(
        run_pack(make_documents_df(spark, rows), window).collect(), window
    )
    segments = (segment for window_segments in windows for segment in window_segments)
    actual = [
        (seg["doc_id"], seg["start"] + pos)
        for seg in segments
        for pos in range(seg["length"])
    ]
    assert len(queues) == 200 and actual == expected


def test_redistributes_weight_of_exhausted_source(spark):
    rows = [
        (0, generate_prose(0, 50), "rare"),
        (1, generate_prose(1, 3000), "a"),
        (2, generate_prose(2, 3000), "b"),
    ]
    segments = run_pack(
        make_documents_df(spark, rows), 200, weights={"rare": 16, "a": 3, "b": 1}
    ).collect()
    for window_segments in validate_and_group_windows(segments, 200)[3:30]:
        token_counts = count_tokens_by_source(window_segments)
        assert (
            abs(token_counts["a"] - 150) <= 2
            and abs(token_counts["b"] - 50) <= 2
            and len(window_segments) <= 3
        )


def test_result_is_independent_of_partitioning(spark):
    df = make_documents_df(
        spark, [(n, generate_prose(n, 30), "aab"[n % 3]) for n in range(60)]
    )
    assert to_sorted_rows(run_pack(df.coalesce(1), 64)) == to_sorted_rows(
        run_pack(df.repartition(11), 64)
    )


@pytest.mark.parametrize(("words", "length"), [(20, 16), (19, 4), (18, 16)])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, words, length):
    text = "the " * words
    sequences_df = packing.assemble_sequences(
        run_pack(make_documents_df(spark, [(5, text)]), 16), 0, 16
    )
    first, last = sequences_df.orderBy("sequence_id").collect()
    assert first["input_ids"] + last["input_ids"] == encode_with_eos(text) + [0] * (
        length + 15 - words
    )
    assert (last["n_tokens"], last["doc_ids"], last["offsets"]) == (
        words - 15,
        [5],
        [0],
    )


def test_handles_empty_input_and_rejects_zero_weight(spark):
    assert (
        packing.assemble_sequences(
            run_pack(make_documents_df(spark, []), 16), 0, 16
        ).count()
        == 0
    )
    with pytest.raises(ValueError):
        run_pack(make_documents_df(spark, []), 16, weights={"a": 0})


def test_windows_match_corpus_mixture_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.01")
    segments = queries.mixture_packing(spark, data_dir).collect()
    docs_df = queries.read_table(spark, data_dir, "documents")
    tokens_by_doc = {
        row["doc_id"]: encode_with_eos(row["text"]) for row in docs_df.collect()
    }
    for seg in segments:
        token_ids = tokens_by_doc[seg["doc_id"]][
            seg["start"] : seg["start"] + seg["length"]
        ]
        assert seg["ids_crc32"] == zlib.crc32(pack_token_ids(token_ids))
    totals = count_tokens_by_source(segments)
    assert totals.total() == sum(map(len, tokens_by_doc.values()))
    for window_segments in validate_and_group_windows(segments, 2048)[:-1]:
        token_counts = count_tokens_by_source(window_segments)
        assert all(
            abs(token_counts[s] - 2048 * n / totals.total()) < 12
            for s, n in totals.items()
        )
