"""Multivariate anomaly scores based on each customer's calls, charges and timing."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemeter.functions.periods import DAY, HOUR, to_micros
from linemeter.models.features import log_scale
from linemeter.operators.customers import select_subscriber_details
from linemeter.operators.records import union_customer_usage
from linemeter.operators.skew import salted_lookup_join
from linemeter.storage.workspace import materialize

FEATURE_NAMES = (
    "volume",
    "calls_level",
    "price",
    "price_swing",
    "unbilled_share",
    "night_share",
)

# The 99.9th percentile of the Mahalanobis distance if the six features were jointly normal.
REVIEW_THRESHOLD = math.sqrt(22.46)

_NIGHT_END = 6 * HOUR


def _feature_aggregates() -> list[Column]:
    """Return the per-customer feature aggregates, in ``FEATURE_NAMES`` order."""
    log_calls = log_scale(F.col("total_day_calls"))
    log_charge = log_scale(F.col("total_day_charge"))
    is_night = F.pmod(F.unix_micros("msg_ts"), F.lit(to_micros(DAY))) < to_micros(
        _NIGHT_END
    )
    # Smooth the ratios with a pseudocount so that a single message cannot produce an extreme value.
    smoothed_count = F.count("*") + 10
    aggregates = (
        F.log1p(F.count(log_calls)),
        F.avg(log_calls),
        F.avg(log_charge) - F.avg(log_calls),
        F.stddev_pop(log_charge) - F.stddev_pop(log_calls),
        (F.count(log_calls) - F.count(log_charge)) / smoothed_count,
        F.count_if(is_night) / smoothed_count,
    )
    return [agg.alias(name) for name, agg in zip(FEATURE_NAMES, aggregates)]


def compute_anomaly_scores(
    calls: DataFrame, charges: DataFrame, subscribers: DataFrame
) -> DataFrame:
    """Score each customer by Mahalanobis distance from the mean of their plan.

    This also detects unusual combinations of individually normal values. The covariance is
    re-estimated without the first-pass outliers, which would otherwise mask each other.
    ``main_trait`` is the feature with the largest absolute z-score, a starting point for review.
    """
    features_df = materialize(
        union_customer_usage(calls, charges)
        .groupBy("customer")
        .agg(
            F.count("total_day_calls").alias("report_count"),
            F.avg("total_day_calls").alias("avg_calls"),
            F.avg("total_day_charge").alias("avg_charge"),
            *_feature_aggregates(),
        )
        .join(select_subscriber_details(subscribers, "plan_code"), "customer", "left")
    )
    plan_means = features_df.groupBy("plan_code").agg(
        *(F.avg(c).alias(f"usual_{c}") for c in FEATURE_NAMES)
    )
    residuals = {c: F.zeroifnull(F.col(c) - F.col(f"usual_{c}")) for c in FEATURE_NAMES}
    joined_df = salted_lookup_join(
        features_df, plan_means, ["plan_code"], spread_by=["customer"]
    )
    centred_df = materialize(joined_df.withColumns(residuals))
    initial_distance = _mahalanobis_distance(*_compute_mean_and_covariance(centred_df))
    means, covariance = _compute_mean_and_covariance(
        centred_df.where(initial_distance <= REVIEW_THRESHOLD)
    )
    stddevs = np.sqrt(np.diag(covariance))
    z_scores = (
        F.struct(
            (F.abs(F.col(c) - mean) / stddev).alias("distance"), F.lit(c).alias("trait")
        )
        for c, mean, stddev in zip(FEATURE_NAMES, means.tolist(), stddevs.tolist())
    )
    return centred_df.select(
        "customer",
        "plan_code",
        "report_count",
        "avg_calls",
        "avg_charge",
        _mahalanobis_distance(means, covariance).alias("anomaly_score"),
        F.greatest(*z_scores)["trait"].alias("main_trait"),
    ).withColumn("needs_review", F.col("anomaly_score") > REVIEW_THRESHOLD)


def _compute_mean_and_covariance(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature means and covariance, regularized so no feature has zero variance."""
    mean_aggs = F.array(*(F.zeroifnull(F.avg(c)) for c in FEATURE_NAMES))
    product_aggs = F.array(
        *(
            F.zeroifnull(F.avg(F.col(a) * F.col(b)))
            for a in FEATURE_NAMES
            for b in FEATURE_NAMES
        )
    )
    means, second_moments = map(np.array, df.agg(mean_aggs, product_aggs).first())
    covariance = second_moments.reshape(len(FEATURE_NAMES), -1) - np.outer(means, means)
    return means, covariance + 1e-6 * np.eye(len(FEATURE_NAMES))


def _mahalanobis_distance(means: np.ndarray, covariance: np.ndarray) -> Column:
    whitening_matrix = np.linalg.inv(np.linalg.cholesky(covariance))
    residuals = [
        F.col(name) - mean for name, mean in zip(FEATURE_NAMES, means.tolist())
    ]
    whitened = (
        sum(w * x for w, x in zip(row, residuals) if w)
        for row in whitening_matrix.tolist()
    )
    return F.sqrt(sum(F.pow(component, 2) for component in whitened))
