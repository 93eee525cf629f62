"""Tests for substring deduplication against a brute-force lookup of every sliding window."""

import hashlib
import math
import random
from collections import Counter
from itertools import pairwise

import duckdb
import pytest

from linemeter.llm import queries, substring_dedup
from linemeter.llm.sql import REPEATED_PASSAGES_SQL
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    split_words,
)
from tests.support import assert_rows_equal, get_sample_data_dir


def compute_expected_rows(rows, window=13):
    tokenized = [
        (math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    first_rank_by_ngram = {}
    for rank, words in sorted(tokenized):
        for pos in range(len(words) - window + 1):
            first_rank_by_ngram.setdefault(tuple(words[pos : pos + window]), rank)
    for (doc_id, _), (rank, words) in zip(rows, tokenized):
        removed_positions = set()
        for pos in range(len(words) - window + 1):
            if first_rank_by_ngram[tuple(words[pos : pos + window])] < rank:
                removed_positions.update(range(pos, pos + window))
        cleaned_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), cleaned_text


def run_remove_repeats(spark, rows, **options):
    return substring_dedup.remove_repeats(make_documents_df(spark, rows), **options)


def test_detects_full_windows_at_any_offset_and_ignores_shorter_matches(spark):
    rows = []
    for prefix_length in range(7):
        for length in (12, 13):
            passage = generate_prose(100 + 2 * prefix_length + length, length)
            rows.append((len(rows), f"{'a ' * prefix_length}{passage} end"))
            rows += [
                (len(rows) + n, f"{f'b{n} ' * n}{passage}\tc{n}") for n in range(1, 8)
            ]
            rows = list(enumerate(text for _, text in rows))
    expected = list(compute_expected_rows(rows))
    assert {row[2] for row in expected} == {0, 13}
    assert_rows_equal(
        run_remove_repeats(spark, rows, group_bytes=200).drop("repeats"), expected
    )


@pytest.mark.parametrize(
    ("window", "group_bytes"), [(13, 1 << 22), (13, 300), (6, 900), (1, 900)]
)
def test_finds_maximal_repeats_in_heavily_overlapping_texts(spark, window, group_bytes):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("aab", k=rng.randint(0, 70)))) for n in range(120)]
    rng.shuffle(rows)
    result = run_remove_repeats(
        spark, rows, window=window, group_bytes=group_bytes
    ).collect()
    assert sorted(tuple(row)[:4] for row in result) == sorted(
        compute_expected_rows(rows, window)
    )
    words_by_doc = {doc_id: split_words(text) for doc_id, text in rows}
    for row in result:
        doc_words, repeats = words_by_doc[row["doc_id"]], row["repeats"]
        assert all(
            a["start"] < b["start"] and a["end"] < b["end"]
            for a, b in pairwise(repeats)
        )
        for start, end, source_id, source_start in repeats:
            source_words = words_by_doc[source_id]
            source_end = source_start + end - start
            assert source_id < row["doc_id"] and end - start >= window
            assert doc_words[start:end] == source_words[source_start:source_end]
            assert (
                0 in (start, source_start)
                or doc_words[start - 1] != source_words[source_start - 1]
            )
            assert (
                end == len(doc_words)
                or source_end == len(source_words)
                or doc_words[end] != source_words[source_end]
            )


def test_matches_are_extended_to_one_maximal_repeat(spark):
    passage = generate_prose(7, 90)
    rows = [(1, f"x y z {passage} p"), (2, f"q {passage} r s")]
    assert run_remove_repeats(spark, rows).where("doc_id = 2").first()["repeats"] == [
        (1, 91, 1, 3)
    ]


@pytest.mark.parametrize("held", [slice(30, 60), slice(40), slice(50, 90)])
def test_full_duplicate_is_one_repeat_despite_earlier_partial_match(spark, held):
    words = generate_prose(7, 90).split()
    rows = [
        (1, " ".join(words[held])),
        (2, " ".join(["x", *words])),
        (3, " ".join(words)),
    ]
    result = (
        run_remove_repeats(spark, rows, group_bytes=100).where("doc_id = 3").first()
    )
    assert result["repeats"] == [(0, 90, 2, 1)]


def test_multi_hop_shuffle_matches_single_hop(spark, monkeypatch):
    rng = random.Random(5)
    passages = [generate_prose(seed, 25) for seed in range(12)] + ["again and " * 20]
    rows = [(n % 70 or None, " ".join(rng.choices(passages, k=3))) for n in range(80)]
    single_hop = run_remove_repeats(spark, rows).collect()
    monkeypatch.setattr(substring_dedup, "MIN_FAN_OUT", 6)
    multi_hop = run_remove_repeats(spark, rows, group_bytes=500).collect()
    assert Counter(map(repr, multi_hop)) == Counter(map(repr, single_hop))
    assert Counter(tuple(row)[:4] for row in multi_hop) == Counter(
        compute_expected_rows(rows)
    )


def test_handles_edge_case_rows(spark):
    repetitive_text = "again and " * 40
    rows = [
        *make_edge_case_rows(),
        (50, repetitive_text),
        (51, repetitive_text),
        (52, generate_prose(3, 30)),
        (53, generate_prose(1, 500)),
    ]
    rows += [(60, generate_prose(8, 20)), (60, generate_prose(8, 25))]
    assert_rows_equal(
        run_remove_repeats(spark, rows).drop("repeats"), compute_expected_rows(rows)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "a"), (2, "a")]])
def test_handles_input_shorter_than_window(spark, rows):
    assert_rows_equal(
        run_remove_repeats(spark, rows).drop("repeats"), compute_expected_rows(rows)
    )


def test_query_and_sql_match_brute_force_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.01")
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*r[:3], hashlib.sha256(r[3].encode()).hexdigest())
        for r in compute_expected_rows(rows)
    ]
    assert_rows_equal(queries.repeated_passages(spark, data_dir), expected)
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        assert_rows_equal(
            connection.sql(REPEATED_PASSAGES_SQL).to_arrow_table(), expected
        )
