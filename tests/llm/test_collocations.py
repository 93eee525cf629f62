"""Test phrase counts and collocations against brute force and SQL. All text is synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linemeter.llm import collocations, queries
from linemeter.llm.collocations import count_phrases, rank_collocations
from linemeter.llm.de_bruijn import DeBruijnGraph
from linemeter.llm.sql import PHRASE_COLLOCATIONS_SQL
from linemeter.llm.words import Words
from tests.llm.support import (
    ascii_lower,
    assert_matches_text_sql,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_sample_data_dir


def make_corpus_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "lang string, text string")
    )


def counted(segments, max_length):
    ngrams = (
        tuple(words[start : start + size])
        for words in segments
        for start in range(len(words))
        for size in range(min(max_length, len(words) - start) + 1)
    )
    return Counter(ngrams)


def brute_force_collocations(rows, max_length, min_count, top_k):
    for lang in {"und" if lang is None else lang for lang, _ in rows}:
        texts = [
            ascii_lower(t)
            for code, t in rows
            if ("und" if code is None else code) == lang
        ]
        segments = re.split(r"[.,;:!?\x0a-\x0d]", ".".join(texts))
        freq = counted(
            [re.findall(r"[^ \t]+", segment) for segment in segments], max_length
        )
        candidates, scored = [
            p for p in freq if len(p) > 1 and freq[p] >= min_count
        ], []
        for words in candidates:
            count, phrase = freq[words], " ".join(words)
            containing = (
                c
                for c in candidates
                if c != words and f" {phrase} " in f" {' '.join(c)} "
            )
            if not any(100 * freq[longer] >= 80 * count for longer in containing):
                split_counts = [
                    (freq[words[:k]], freq[words[k:]]) for k in range(1, len(words))
                ]
                left, right = min(
                    split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
                )
                scored.append(
                    (
                        phrase,
                        count,
                        left,
                        right,
                        freq[()],
                        2_000_000 * count // (left + right),
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1))


def test_unary_paths_end_at_branches_and_segment_ends():
    segments = ["a b c d e f"] * 2 + ["a b c d x", "p q r s t", "p q r s", "z"]
    graph = DeBruijnGraph.of(Words.split(pa.array(segments)), 3)
    assert list(zip(graph.paths.joined().to_pylist(), graph.weights, graph.ends)) == [
        ("a b c d", 3, 0),
        ("c d e f", 2, 2),
        ("c d x", 1, 1),
        ("p q r s", 2, 1),
        ("r s t", 1, 1),
        ("z", 0, 1),
    ]


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.sampled_from("abc"), max_size=12), max_size=6),
    st.integers(2, 5),
)
def test_graph_counts_match_brute_force_ngram_counts(segments, order):
    graph = DeBruijnGraph.of(
        Words.split(pa.array(map(" ".join, segments), pa.string())), order
    )
    actual = [
        pair for phrases, n in graph.counts() for pair in zip(phrases.to_pylist(), n)
    ]
    expected = {"": 0} | {
        " ".join(words): n for words, n in counted(segments, order).items()
    }
    assert sorted(actual) == sorted(expected.items())


@pytest.mark.parametrize(
    "longest, top, fan_out", [(4, 2000, 1000), (4, 25, 3), (2, 10, 1000)]
)
def test_single_and_multi_stage_runs_match_brute_force(
    spark, monkeypatch, longest, top, fan_out
):
    monkeypatch.setattr(collocations, "GROUP_BYTES", 20_000)
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 2_000)
    monkeypatch.setattr(collocations, "FAN_OUT", fan_out)
    rng = random.Random(5)
    tokens = [
        "a",
        "A",
        "b",
        "é",
        "É",
        "😀",
        "ａ",
        "new york",
        "ha ha ha",
        "c,",
        "d\te",
        "x\r",
    ]
    rows = [
        (rng.choice(["en", "en", "und", None, ""]), " ".join(rng.choices(tokens, k=40)))
        for _ in range(150)
    ]
    rows += [("en", "as far as one can tell, it is so")] * 9 + [
        ("odd", t) for _, t in make_edge_case_rows()
    ]
    result_df = rank_collocations(
        count_phrases(make_corpus_df(spark, rows), longest, 6), top
    )
    assert_rows_equal(result_df, brute_force_collocations(rows, longest, 6, top))


def test_drops_nested_phrase_at_threshold_without_overflow(spark):
    scale = 10**17
    counts = {"": 90, "x": 50, "y": 50, "z": 50, "x y": 10, "y z": 11, "x y z": 8}
    rows = [("en", phrase, count * scale) for phrase, count in counts.items()]
    result_df = rank_collocations(
        spark.createDataFrame(rows, "lang string, phrase string, count long")
    )
    assert_rows_equal(
        result_df,
        [
            ("en", 1, "x y z", 8 * scale, 50 * scale, 11 * scale, 90 * scale, 262_295),
            ("en", 2, "y z", 11 * scale, 50 * scale, 50 * scale, 90 * scale, 220_000),
        ],
    )


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", "...")]])
def test_corpus_without_words_returns_no_rows(spark, rows):
    assert rank_collocations(count_phrases(make_corpus_df(spark, rows))).isEmpty()


def test_query_matches_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.01")
    result_df = queries.phrase_collocations(spark, data_dir)
    assert_matches_text_sql(result_df, PHRASE_COLLOCATIONS_SQL, data_dir)
