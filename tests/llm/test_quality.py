"""Tests for the positive-unlabelled classifier on held-out documents. The junk text is synthetic."""

import math
import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linemeter.llm import quality, queries, text_features
from tests.llm.support import (
    make_documents_df,
    generate_junk_text,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import get_sample_data_dir


def train_and_score(spark, rows, trusted_ids, **options):
    trusted_df = spark.createDataFrame(
        [(doc_id,) for doc_id in trusted_ids], "doc_id long"
    )
    features_df = quality.extract_features(make_documents_df(spark, rows), trusted_df)
    model = quality.train_quality_model(features_df, trusted_df, **options)
    return model, quality.score_documents(features_df, model).collect()


def test_features_match_hand_computed_values():
    three_bit_surprisals = np.full(text_features.NGRAM_COUNTS_SHAPE, 24, np.uint8)
    values = text_features.compute_features(
        pa.array(["", "Go go go!\nGo go go!\n7 a a", " "]), three_bit_surprisals
    )
    actual = dict(zip(text_features.FEATURE_NAMES, values[1]))
    expected = {
        "upper_case": 2 / 25,
        "exclamations": 2 / 25,
        "digits": 1 / 25,
        "log_words": np.log(10),
        "one_byte_words": 3 / 9,
        "repeated_words": 4 / 9,
        "doubled_words": 1 / 9,
        "repeated_phrases": 1 / 9,
        "repeated_lines": 1 / 3,
        "pair_surprisal": 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert np.isfinite(values).all()


@pytest.mark.parametrize(
    ("good", "sample_size"), [(1300, 20_000), (600, 20_000), (1100, 250)]
)
def test_estimates_prior_and_detects_junk_from_positive_labels_only(
    spark, good, sample_size
):
    rows = [
        (n, generate_prose(n, 60 + n % 150) if n < good else generate_junk_text(n))
        for n in range(1500)
    ]
    model, scores = train_and_score(
        spark, rows, range(0, good, 3), sample_size=sample_size
    )
    assert model.prior == pytest.approx(good / 1500, abs=0.05)
    unlabelled_scores = [(n, score) for n, score in scores if n % 3 or n >= good]
    assert (
        np.mean([(score >= 0.3) == (n < good) for n, score in unlabelled_scores])
        >= 0.99
    )


def test_features_are_independent_of_batch_and_own_ngram_counts():
    texts = [generate_prose(n, 30) for n in range(9)]
    counts = np.zeros(text_features.NGRAM_COUNTS_SHAPE, np.int64)
    text_features.count_ngrams(pa.array(texts[1:]), counts)
    single_features = text_features.compute_features(
        pa.array(texts[:1]), text_features.compute_surprisals(counts)
    )
    text_features.count_ngrams(pa.array(texts[:1] * 5), counts)
    batch_features = text_features.compute_features(
        pa.array(texts[::-1]), text_features.compute_surprisals(counts)
    )
    assert (single_features[0] == batch_features[-1]).all()


def test_scrambled_letters_and_shuffled_words_are_rejected(spark):
    rng = random.Random(0)
    phrases = [generate_prose(n, 4) for n in range(400)]
    clean = [" ".join(rng.choices(phrases, k=rng.randint(15, 50))) for _ in range(900)]
    scrambled = [
        " ".join("".join(rng.sample(w, len(w))) for w in t.split()) for t in clean[:80]
    ]
    shuffled = [" ".join(rng.sample(t.split(), len(t.split()))) for t in clean[80:160]]
    _, scores = train_and_score(
        spark, list(enumerate(clean + scrambled + shuffled)), range(0, 900, 3)
    )
    assert [score >= 0.3 for _, score in sorted(scores)] == [True] * 900 + [False] * 160


def test_risk_and_gradient_match_full_batch_reference(spark):
    rows = [
        (n, generate_prose(n, 50) if n < 40 else generate_junk_text(n))
        for n in range(60)
    ]
    features_df = quality.extract_features(
        make_documents_df(spark, rows), spark.range(20).toDF("doc_id")
    )
    matrix = np.array([values for _, values in sorted(features_df.collect())])
    model = quality.QualityModel.untrained(matrix[:20])
    inputs = model.inputs(matrix)
    weights = np.append(np.full(len(model.weights) - 1, -0.3), 2)
    corpus_loss = quality.compute_corpus_loss(
        features_df, replace(model, weights=weights)
    )

    def compute_log_loss(rows, weights, label):
        return sum(
            math.log1p(math.exp(-label * (row @ weights))) for row in rows
        ) / len(rows)

    def compute_risk_terms(weights, prior):
        negative_risk = compute_log_loss(
            inputs, weights, -1
        ) - prior * compute_log_loss(inputs[:20], weights, -1)
        return np.array(
            [prior * compute_log_loss(inputs[:20], weights, 1), negative_risk]
        )

    for prior, signs in [(0.3, [1, 1]), (0.95, [0, -1])]:
        positive_risk, negative_risk = compute_risk_terms(weights, prior)
        steps = np.eye(len(weights)) * 1e-6
        numerical_gradients = [
            (
                compute_risk_terms(weights + h, prior)
                - compute_risk_terms(weights - h, prior)
            )
            / 2e-6
            for h in steps
        ]
        risk, gradient = quality.non_negative_risk(
            weights, prior, inputs[:20], corpus_loss
        )
        assert (negative_risk < 0) == (prior == 0.95) and risk == pytest.approx(
            positive_risk + max(negative_risk, 0)
        )
        assert gradient == pytest.approx(
            np.array(numerical_gradients) @ signs, abs=1e-6
        )


def test_clean_corpus_passes_quality_threshold(spark):
    _, scores = train_and_score(
        spark, [(n, generate_prose(n, 40 + n)) for n in range(300)], range(0, 300, 4)
    )
    assert min(score for _, score in scores) >= 0.3


@pytest.mark.parametrize("trusted", [[41], [41, 41, None, 40, 999, 0]])
def test_handles_edge_case_rows(spark, trusted):
    rows = make_edge_case_rows()
    _, scores = train_and_score(spark, rows, trusted)
    assert sorted((n for n, _ in scores), key=repr) == sorted(
        (n for n, _ in rows), key=repr
    )
    assert all(0 <= score <= 1 for _, score in scores)
    score_by_id = dict(scores)
    assert score_by_id[0] == pytest.approx(score_by_id[1]) and score_by_id[
        41
    ] == pytest.approx(score_by_id[42])


def test_handles_no_positive_labels_and_empty_input(spark):
    assert {
        score for _, score in train_and_score(spark, make_edge_case_rows(), [])[1]
    } == {0.5}
    assert train_and_score(spark, [], [1])[1] == []


def test_held_out_accuracy_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.1")
    labels_df = queries.read_table(spark, data_dir, "labels")
    rows = queries.quality_scores(spark, data_dir).join(labels_df, "doc_id").collect()
    assert all(
        r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows
    )
    for label in (0, 1):
        predictions = [
            r["predicted"] for r in rows if r["held_out"] and r["quality"] == label
        ]
        assert np.mean(np.array(predictions) == label) >= 0.95
    trusted_df = queries.load_trusted_ids(spark, data_dir)
    assert trusted_df.where(queries.is_held_out(F.col("doc_id"))).isEmpty()
