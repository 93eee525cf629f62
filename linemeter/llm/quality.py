"""Document quality classifier trained with positive-unlabelled (PU) learning.

The corpus is modelled as a mixture of positive (high-quality) text, in proportion ``prior``, and
negative text. The negative-class risk is then the loss on the whole corpus minus the prior times
the loss on the trusted positives. That estimate is unbiased but can go below zero, which leads to
overfitting, so training minimises the non-negative risk of Kiryo et al. (2017):

    prior * E_positive[loss(+)] + max(0, E_corpus[loss(-)] - prior * E_positive[loss(-)])

The prior comes from best bin estimation on an initial classifier's scores (Garg et al., 2021).

Gradient steps run on bounded samples, but the prior and the corpus term cover every document. Spark
computes that term's loss and gradient over all rows, and their difference from the sample values
corrects the steps. Repeating this converges to the minimum for the full corpus.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemeter.llm import arrays, planes, tasks, text_features
from linemeter.llm.corpus import select_texts
from linemeter.storage.workspace import write_scratch_table

COUNTING_TASKS = 4
CORPUS_PASSES = 2
GRADIENT_STEPS = 300
WEIGHT_DECAY = 0.01
# Deviations from a feature's reference range are ignored up to this fraction of the range's width.
RANGE_MARGIN = 0.25
PRIOR_RANGE = (0.02, 0.98)


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on how far each feature falls below or above its reference range."""

    low: np.ndarray
    high: np.ndarray
    weights: np.ndarray
    prior: float = 0.5

    @classmethod
    def untrained(cls, positives: np.ndarray) -> Self:
        """Create a model with reference ranges from the positives that scores every text 0.5."""
        samples = (
            positives
            if len(positives)
            else np.zeros((1, len(text_features.FEATURE_NAMES)))
        )
        low, high = np.quantile(samples, [0.05, 0.95], axis=0)
        return cls(low, high, np.zeros(2 * len(low) + 1))

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Return log-scaled range deviations, in units of range width, plus an intercept column."""
        width = np.maximum(self.high - self.low, 0.01)
        deviations = np.hstack([self.low - features, features - self.high]) / np.tile(
            width, 2
        )
        log_deviations = np.log1p(2 * np.maximum(deviations - RANGE_MARGIN, 0))
        return np.column_stack([log_deviations, np.ones(len(features))])

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the probability that each text is high quality."""
        return _sigmoid(self.inputs(features) @ self.weights)


def extract_features(
    documents: DataFrame,
    trusted_ids: DataFrame,
    ngram_sample_size: int = 5_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Materialize ``doc_id`` and ``features`` for every row, using only its full text.

    Reference n-gram statistics come from at most ``ngram_sample_size`` trusted documents. Null and
    duplicate ids are passed through, other columns are ignored, and empty input returns no rows.
    """
    texts = select_texts(documents, id_col, text_col)
    surprisals = text_features.compute_surprisals(
        _count_trusted_ngrams(texts, trusted_ids, ngram_sample_size)
    )
    surprisals_bc = documents.sparkSession.sparkContext.broadcast(surprisals)

    def featurize_batch(batch: pa.RecordBatch) -> tasks.Columns:
        values = text_features.compute_features(batch["text"], surprisals_bc.value)
        bounds = np.arange(len(values) + 1) * values.shape[1]
        return {
            "doc_id": batch["doc_id"],
            "features": arrays.to_list(values.ravel(), bounds),
        }

    featurized = tasks.map_batches(
        texts, featurize_batch, "doc_id long, features array<float>"
    )
    features = write_scratch_table(featurized, "features")
    surprisals_bc.unpersist()
    return features


def train_quality_model(
    features: DataFrame, trusted_ids: DataFrame, sample_size: int = 20_000
) -> QualityModel:
    """Train on the output of ``extract_features``, using ``trusted_ids`` as the positives.

    At most ``sample_size`` positives and ``sample_size`` corpus rows are collected for the gradient
    steps. Null, duplicate and unmatched trusted ids are ignored. If there are no positives, the
    model is left untrained and scores every text 0.5.
    """
    trusted = features.join(trusted_ids.select("doc_id"), "doc_id", "left_semi")
    positives = _sample_features(trusted, sample_size)
    model = QualityModel.untrained(positives)
    if not len(positives):
        return model
    x_positive = model.inputs(positives)
    x_unlabelled = model.inputs(_sample_features(features, sample_size))

    # Fit the initial classifier on half of the positives; the held-out half gives unbiased bins.
    initial_model = replace(
        model, weights=_fit_initial_weights(x_positive[::2], x_unlabelled)
    )
    prior = _estimate_prior(
        features, initial_model, initial_model.scores(positives[1::2])
    )
    model, correction = replace(model, prior=prior), np.zeros(len(model.weights) + 1)
    model = replace(
        model, weights=_minimise_risk(model, x_positive, x_unlabelled, correction)
    )
    for _ in range(CORPUS_PASSES):
        correction = compute_corpus_loss(features, model) - _negative_class_loss(
            x_unlabelled, model.weights
        )
        model = replace(
            model, weights=_minimise_risk(model, x_positive, x_unlabelled, correction)
        )
    return model


def score_documents(features: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] for every row from ``extract_features``.

    Null and empty texts are scored as texts with no words. Identical texts get the same score.
    """

    def score_batch(batch: pa.RecordBatch) -> tasks.Columns:
        return {
            "doc_id": batch["doc_id"],
            "score": model.scores(_to_feature_matrix(batch["features"])),
        }

    return tasks.map_batches(features, score_batch, "doc_id long, score double")


def non_negative_risk(
    weights: np.ndarray, prior: float, x_positive: np.ndarray, corpus_loss: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk and the gradient to descend.

    ``x_positive`` holds the model inputs of the positives, and ``corpus_loss`` is a loss followed
    by its gradient, as from ``compute_corpus_loss``. If the negative-class risk is below zero, it
    is clamped to 0 and its negated gradient is returned, so that the next step increases it.
    """
    pos_risk = prior * _negative_class_loss(x_positive, -weights)
    neg_risk = corpus_loss - prior * _negative_class_loss(x_positive, weights)
    return pos_risk[0] + max(neg_risk[0], 0), (
        -neg_risk[1:] if neg_risk[0] < 0 else neg_risk[1:] - pos_risk[1:]
    )


def _count_trusted_ngrams(
    texts: DataFrame, trusted_ids: DataFrame, sample_size: int
) -> np.ndarray:
    """Count hashed n-grams in the trusted documents with the ``sample_size`` smallest id hashes."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        counts = np.zeros(text_features.NGRAM_COUNTS_SHAPE, np.int64)
        for batch in batches:
            text_features.count_ngrams(batch["text"], counts)
        yield {"counts": [planes.compress(counts.ravel(), level=1)]}

    matched_ids = texts.select("doc_id").join(
        trusted_ids.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_ids = (
        matched_ids.distinct().orderBy(F.xxhash64("doc_id")).limit(sample_size)
    )
    sample = texts.join(F.broadcast(sampled_ids), "doc_id", "left_semi").repartition(
        COUNTING_TASKS
    )
    counts = np.zeros(text_features.NGRAM_COUNTS_SHAPE, np.int64)
    for (frames,) in tasks.map_partitions(
        sample, count_partition, "counts array<binary>"
    ).collect():
        counts += planes.decompress(frames, counts.size).reshape(counts.shape)
    return counts


def _sample_features(features: DataFrame, sample_size: int) -> np.ndarray:
    """Collect up to ``sample_size`` rows with the smallest hashes as a feature matrix.

    Pre-filtering on a hash threshold avoids every task sending ``sample_size`` rows.
    """
    row_hash = F.pmod(F.xxhash64("doc_id", "features"), F.lit(2**40))
    candidates = features.where(
        row_hash < 2**40 * (1.1 * sample_size / max(features.count(), 1))
    )
    return _to_feature_matrix(
        candidates.orderBy(row_hash)
        .limit(sample_size)
        .select("features")
        .toArrow()["features"]
    )


def _to_feature_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        arrays.from_list(column)[0]
        .reshape(-1, len(text_features.FEATURE_NAMES))
        .astype(float)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _negative_class_loss(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the mean logistic loss with all rows labelled negative, followed by its gradient."""
    logits = inputs @ weights
    return np.append(np.logaddexp(0, logits).sum(), _sigmoid(logits) @ inputs) / len(
        inputs
    )


def compute_corpus_loss(features: DataFrame, model: QualityModel) -> np.ndarray:
    """Return the mean negative-class logistic loss over all documents, followed by its gradient."""

    def sum_batch_loss(batch: pa.RecordBatch) -> tasks.Columns:
        means = _negative_class_loss(
            model.inputs(_to_feature_matrix(batch["features"])), model.weights
        )
        return {
            "place": np.arange(len(means) + 1),
            "sum": np.append(means, 1) * batch.num_rows,
        }

    partial_sums = tasks.map_batches(
        features.select("features"), sum_batch_loss, "place long, sum double"
    )
    *sums, count = (
        total for _, total in sorted(partial_sums.groupBy("place").sum("sum").collect())
    )
    return np.array(sums) / count


def _fit_initial_weights(
    x_positive: np.ndarray, x_unlabelled: np.ndarray
) -> np.ndarray:
    """Fit a positive-versus-unlabelled classifier, which ranks high-quality text highest."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        return (
            _negative_class_loss(x_unlabelled, weights)[1:]
            - _negative_class_loss(x_positive, -weights)[1:]
        )

    return _run_adam(gradient, np.zeros(x_positive.shape[1]))


def _estimate_prior(
    features: DataFrame, initial_model: QualityModel, positive_scores: np.ndarray
) -> float:
    """Estimate the class prior from the top score bin with the lowest upper confidence bound.

    High scores come almost entirely from positives, so the prior is the bin's fraction of the corpus
    divided by its fraction of the positives. The estimate is reduced by its standard error: an
    overestimate leaves no room for rare kinds of low-quality text, while an underestimate only
    lowers the scores of all high-quality text slightly.
    """
    if not len(positive_scores):
        return PRIOR_RANGE[1]
    thresholds = (
        np.quantile(positive_scores, np.linspace(0, 0.8, 41), method="lower") - 1e-9
    )
    bin_aggs = (
        F.count_if(F.col("score") >= float(threshold)) for threshold in thresholds
    )
    count, *bin_counts = (
        score_documents(features, initial_model).agg(F.count("*"), *bin_aggs).first()
    )
    recall = (positive_scores[:, None] >= thresholds).mean(axis=0)
    ratios = np.array(bin_counts) / count / recall
    margin = np.sqrt(np.log(40) / (2 * len(positive_scores))) + np.sqrt(
        np.log(40) / (2 * count)
    )
    best_bin = np.argmin(ratios + margin / recall)
    relative_error = np.sqrt(
        (1 / recall[best_bin] - 1) / len(positive_scores)
        + 1 / len(positive_scores) ** 2
    )
    return float(np.clip(ratios[best_bin] * (1 - relative_error), *PRIOR_RANGE))


def _minimise_risk(
    model: QualityModel,
    x_positive: np.ndarray,
    x_unlabelled: np.ndarray,
    correction: np.ndarray,
) -> np.ndarray:
    """Minimise the non-negative risk, ascending the negative-class risk when it is below zero.

    ``correction`` is the full-corpus loss and gradient minus the sample's, at ``model.weights``.
    """

    def gradient(weights: np.ndarray) -> np.ndarray:
        corpus_loss = _negative_class_loss(x_unlabelled, weights) + correction
        corpus_loss[0] += correction[1:] @ (weights - model.weights)
        return non_negative_risk(weights, model.prior, x_positive, corpus_loss)[1]

    return _run_adam(gradient, model.weights)


def _run_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], weights: np.ndarray
) -> np.ndarray:
    """Run Adam with linear learning rate decay. The intercept (last weight) has no weight decay."""
    decay = np.append(np.full(len(weights) - 1, WEIGHT_DECAY), 0)
    moment1 = moment2 = np.zeros_like(weights)
    for step in range(1, GRADIENT_STEPS + 1):
        grad = gradient_fn(weights) + decay * weights
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - 0.1 * (1 - step / GRADIENT_STEPS) * direction
    return weights
