"""Test retrieval against exhaustive scoring, and detection of leaks injected in synthetic text."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from linemeter.llm import decontamination, queries
from linemeter.llm.decontamination import DecontaminationConfig
from linemeter.llm.wand import BlockMaxIndex
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_sample_data_dir

BENCHMARK_ITEMS = [
    (n, generate_prose(500 + n, 24), generate_prose(600 + n, 12)) for n in range(20)
]


def items(spark, rows):
    df = spark.createDataFrame(rows, "item_id long, question string, answer string")
    return with_conflicting_columns(df)


def run_find_leaks(spark, rows, item_rows=BENCHMARK_ITEMS, **options):
    df = make_documents_df(spark, rows)
    return decontamination.find_leaks(
        df, items(spark, item_rows), DecontaminationConfig(**options)
    )


@pytest.mark.parametrize("block", [1, 4, 64])
def test_wand_returns_exactly_the_items_above_the_threshold(block):
    rng = np.random.default_rng(block)
    weights = rng.random((60, 400)) ** 4 * (rng.random((60, 400)) < rng.random((60, 1)))
    weights[:, 0] += 0.01
    term_ids, item_ids = np.nonzero(weights)
    index = BlockMaxIndex(term_ids, item_ids, weights[term_ids, item_ids], block)
    for size in (0, 1, 2, 5, 20, 60):
        query = rng.choice(60, size, replace=False)
        scores = weights[query].sum(axis=0)
        for threshold in (0.05, 0.9, 2.5, 7):
            expected = {
                item: scores[item] for item in np.flatnonzero(scores >= threshold)
            }
            assert dict(index.search(query, threshold)) == pytest.approx(expected)


def test_score_is_bm25_normalized_by_item_self_score(spark):
    texts = ["a b c d e f g h a b c", "a b c x y z w", "k l m n o p q r s t u v"]
    term_counts = [Counter(zip(w, w[1:], w[2:])) for w in map(str.split, texts)]
    avg_length = sum(item.total() for item in term_counts) / 3

    def bm25_weight(term):
        tf = term_counts[0][term]
        doc_freq = sum(term in item for item in term_counts)
        length_norm = 0.25 + 0.75 * term_counts[0].total() / avg_length
        return (
            math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
            * tf
            * 2.2
            / (tf + 1.2 * length_norm)
        )

    score = sum(map(bm25_weight, list(term_counts[0])[:6])) / sum(
        map(bm25_weight, term_counts[0])
    )
    leaks_df = run_find_leaks(
        spark, [(7, "a b c d e f g h")], [(n, t, None) for n, t in enumerate(texts)]
    )
    assert_rows_equal(leaks_df, [(7, 0, score, 8 / 11, None)])


@pytest.mark.parametrize("words_per_scan", [1_000_000, 300])
def test_detects_item_at_any_position_in_document(spark, words_per_scan):
    rows = [
        (
            n,
            " ".join(
                [
                    generate_prose(n, 3 * n),
                    *BENCHMARK_ITEMS[n % 20][1:],
                    generate_prose(-n, 90),
                ]
            ),
        )
        for n in range(70)
    ]
    leaks_df = run_find_leaks(spark, rows, words_per_scan=words_per_scan)
    assert_rows_equal(leaks_df, [(n, n % 20, 1.0, 1.0, 1.0) for n in range(70)])


def test_flags_only_documents_with_sufficient_overlap(spark):
    _, question, answer = BENCHMARK_ITEMS[3]
    words = f"{question} {answer}".split()
    rows = [
        (1, "“" + "—".join(words).replace("th", "TH").replace(".", "!") + "”"),
        (2, f"{question} {generate_prose(1, 30)}"),
        (3, f"{generate_prose(2, 30)} {answer}"),
        (
            4,
            " ".join(
                "changed" if i % 12 == 5 else word for i, word in enumerate(words)
            ),
        ),
        (5, " ".join(sorted(words))),
        (6, " ".join(words[:7])),
        (7, f"{generate_prose(3, 20_000)} {question} {answer}"),
    ]
    leaks_df = run_find_leaks(spark, rows).select(
        "doc_id", "item_id", "question_overlap", "answer_overlap"
    )
    expected = [
        (1, 1.0, 1.0),
        (2, 1.0, 0.0),
        (3, 0.0, 1.0),
        (4, 22 / 24, 11 / 12),
        (7, 1.0, 1.0),
    ]
    assert_rows_equal(
        leaks_df, [(doc_id, 3, *overlaps) for doc_id, *overlaps in expected]
    )


def brute_force_leaks(rows, item_rows):
    """Find leaks by comparing every item with every passage, without a retrieval step."""

    def tokenize(text):
        return re.findall(r"[^\W_]+", text.lower())

    def count_matched_words(part, passage):
        size = min(5, len(part))
        starts = range(len(part) - size + 1)
        match_starts = (
            i for i in starts if f" {' '.join(part[i : i + size])} " in passage
        )
        return len({i + offset for i in match_starts for offset in range(size)})

    tokenized_docs = [(doc_id, tokenize(text)) for doc_id, text in rows]
    for item_id, *parts in item_rows:
        question, answer = map(tokenize, parts)
        stride = next(64 << n for n in range(30) if 64 << n >= len(question + answer))
        for doc_id, words in tokenized_docs:
            overlaps = []
            for start in range(0, len(words), stride):
                passage = f" {' '.join(words[start : start + 2 * stride])} "
                q = count_matched_words(question, passage)
                a = count_matched_words(answer, passage)
                question_leaked = 2 * q >= len(question) and q + a >= min(
                    8, len(question + answer)
                )
                if question_leaked or a >= max(len(answer) / 2, 8):
                    overlaps.append(
                        (q / len(question), a / len(answer) if answer else None)
                    )
            if overlaps:
                yield doc_id, item_id, *max(overlaps)


@pytest.mark.parametrize("words_per_scan", [1_000_000, 250])
@pytest.mark.parametrize(
    "long_item",
    [[], [(99, generate_prose(7, 1000), generate_prose(8, 500))]],
    ids=["", "long"],
)
def test_matches_brute_force_regardless_of_other_items_and_shards(
    spark, words_per_scan, long_item
):
    rng = random.Random(4)

    def random_words(count):
        return rng.choices("abcdefgh", k=count)

    sizes = [
        (1, 2),
        (2, 2),
        (3, 1),
        (4, 0),
        (5, 3),
        (6, 9),
        (2, 20),
        (12, 6),
        (30, 16),
        (70, 9),
    ]
    qa_pairs = [
        (random_words(q_len), random_words(a_len)) for q_len, a_len in sizes * 2
    ]
    rows = [(-1, generate_prose(7, 600))]
    for doc_id in range(120):
        words = random_words(rng.randrange(70))
        for part in rng.choice(qa_pairs):
            words += [w if rng.random() > 0.1 else "x" for w in part] + random_words(
                rng.randrange(110)
            )
        rows.append((doc_id, " ".join(words)))
    item_rows = [
        (n, " ".join(q), " ".join(a)) for n, (q, a) in enumerate(qa_pairs)
    ] + long_item
    leaks_df = run_find_leaks(spark, rows, item_rows, words_per_scan=words_per_scan)
    assert_rows_equal(leaks_df.drop("score"), brute_force_leaks(rows, item_rows))


def test_detects_short_items_and_scripts_without_spaces(spark):
    texts = [
        "Who wrote Hamlet? Shakespeare",
        "小明有五个苹果他吃了两个还剩下几个苹果呢，答案是三个",
    ]
    benchmark_df = spark.createDataFrame(enumerate(texts), "item_id long, text string")
    rows = [
        *enumerate(texts),
        (2, f"今天的练习题{texts[1]}请认真完成"),
        (3, "Who wrote Hamlet? Guess"),
    ]
    rows += [
        (4, "Q: who wrote “Hamlet”\nA: William Shakespeare"),
        (5, "小明有五个朋友"),
    ]
    items_df = decontamination.split_items(benchmark_df)
    leaks_df = decontamination.find_leaks(make_documents_df(spark, rows), items_df)
    assert_rows_equal(
        leaks_df.select("doc_id", "item_id"), [(0, 0), (1, 1), (2, 1), (4, 0)]
    )


def test_reads_corpus_once_regardless_of_shard_count(spark):
    rows_read = spark.sparkContext.accumulator(0)
    df = make_documents_df(spark, [(1, BENCHMARK_ITEMS[9][1]), (2, "")])

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    corpus_df = df.mapInArrow(count_rows, df.schema)
    config = DecontaminationConfig(words_per_scan=250)
    assert (
        decontamination.find_leaks(
            corpus_df, items(spark, BENCHMARK_ITEMS), config
        ).count()
        == 1
    )
    assert rows_read.value == 2


def test_handles_edge_case_documents_and_items(spark):
    item_rows = [
        (1, None, None),
        (2, "", "one"),
        (3, "Two words", None),
        (4, None, generate_prose(3, 30)),
    ]
    item_rows += [
        (None, generate_prose(4, 20), ""),
        (6, generate_prose(2, 60), None),
        (6, generate_prose(2, 60), None),
    ]
    item_rows.append((7, generate_prose(2, 60).replace(".", "!"), ""))
    rows = make_edge_case_rows()
    leaks_df = run_find_leaks(spark, rows, item_rows)
    expected_pairs = [(4, 2), (5, 3), (None, 4), (-5, None), (41, 6), (42, 6), (42, 6)]
    assert_rows_equal(leaks_df.select("doc_id", "item_id"), expected_pairs)
    report_df = decontamination.build_contamination_report(
        make_documents_df(spark, rows), leaks_df
    )
    expected_flags = [
        (doc_id, doc_id in (4, 5, None, -5, 41, 42)) for doc_id, _ in rows
    ]
    assert_rows_equal(report_df.select("doc_id", "contaminated"), expected_flags)


def test_handles_empty_tables_and_scans(spark):
    assert (
        run_find_leaks(spark, []).count()
        == run_find_leaks(spark, make_edge_case_rows(), []).count()
        == 0
    )
    assert (
        run_find_leaks(
            spark,
            [(1, " ".join(BENCHMARK_ITEMS[0][1:]))],
            BENCHMARK_ITEMS[:1],
            words_per_scan=15,
        ).count()
        == 1
    )


def test_splits_items_into_question_and_answer(spark):
    rows = [(1, "a b\nc d e  f"), (2, "a"), (3, None)]
    items_df = decontamination.split_items(
        spark.createDataFrame(rows, "item_id long, text string")
    )
    assert_rows_equal(items_df, [(1, "a b c d", "e f"), (2, "a", ""), (3, "", "")])


def test_query_reports_contamination_in_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.01")
    benchmark = queries.read_table(spark, data_dir, "benchmark").collect()
    phrases = [(item_id, " ".join(text.split())) for item_id, text in benchmark]
    rows = queries.read_table(spark, data_dir, "documents").collect()
    texts = {row["doc_id"]: " ".join(row["text"].split()) for row in rows}
    exact_matches = {
        n: {item for item, phrase in phrases if phrase in text}
        for n, text in texts.items()
    }
    report = queries.benchmark_contamination(spark, data_dir).collect()
    assert any(exact_matches.values()) and len(report) == len(rows)
    for row in report:
        assert exact_matches[row["doc_id"]] <= set(row["item_ids"])
        for item in set(row["item_ids"]) - exact_matches[row["doc_id"]]:
            words = dict(phrases)[item].split()
            ngrams = (" ".join(words[i : i + 5]) for i in range(len(words) - 4))
            assert any(ngram in texts[row["doc_id"]] for ngram in ngrams)
