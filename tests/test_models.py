"""Tests for models: holdout accuracy, data leakage, and edge-case or empty input."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from linemeter.defaults import CUTOVER
from linemeter.models import anomalies, churn, forecast, pricing, segments
from linemeter.operators.customers import mean_usage
from linemeter.queries import models
from linemeter.queries.expected import build_statement
from linemeter.sources.dataset import Dataset
from linemeter.sources.topics import ArchivedTopic
from linemeter.streaming.runner import Run, drain
from linemeter.streaming.scoring import ChurnScoring
from tests import datasets
from tests.datasets import write_topic_file, make_table_df, make_message
from tests.support import (
    assert_rows_equal,
    to_sorted_rows,
    run_sql,
    get_sample_data_dir,
)

CUTOFF_SQL = "TIMESTAMP '2024-03-01'"
HOLDOUT_CONDITION = "customer[-1] IN ('0', '1', '2')"


def build_means_sql(condition: str = "true") -> str:
    return f"""
        SELECT * FROM (SELECT customer, avg(calls) AS avg_calls FROM customer_calls
                       WHERE {condition} GROUP BY 1)
        JOIN (SELECT customer, avg(charge) AS avg_charge FROM customer_charges
              WHERE {condition} GROUP BY 1) USING (customer)"""


def query_exact_table(select_sql: str, data_dir: str):
    return run_sql(build_statement(select_sql), data_dir)


def compute_auc(scores_pdf: pd.DataFrame) -> float:
    ranks = scores_pdf.churn_probability.rank()
    is_churned = scores_pdf.churned.astype(bool)
    num_churned = is_churned.sum()
    return (ranks[is_churned].sum() - num_churned * (num_churned + 1) / 2) / (
        num_churned * (len(scores_pdf) - num_churned)
    )


def standardise(values: np.ndarray) -> np.ndarray:
    return (values - values.mean(axis=0)) / values.std(axis=0)


def compute_log_usage(usage_pdf: pd.DataFrame) -> np.ndarray:
    return np.log1p(usage_pdf[["avg_calls", "avg_charge"]].clip(lower=0).to_numpy())


def is_holdout_key():
    return F.col("msg_key").cast("string").rlike("[012]$")


@pytest.fixture(scope="module")
def sample_dir():
    return get_sample_data_dir("sf0.1")


@pytest.fixture
def awkward(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def test_churn_prediction_meets_holdout_auc_threshold(spark, sample_dir, tmp_path):
    dataset = Dataset(spark, sample_dir)
    prediction = churn.predict_churn(
        churn.build_risk_examples(*dataset.messages(), dataset.subscribers),
        str(tmp_path),
    )
    scores_pdf = prediction.scores.toArrow().to_pandas()
    assert compute_auc(scores_pdf[scores_pdf.held_out]) >= 0.75
    assert prediction.held_out_auc == pytest.approx(
        compute_auc(scores_pdf[scores_pdf.held_out]), abs=0.005
    )


def test_churn_prediction_scores_active_customers_without_leakage(
    spark, awkward, awkward_dir, tmp_path
):
    scores_df = models.churn_prediction(spark, awkward_dir)
    active_customers_sql = f"""
        SELECT customer, {HOLDOUT_CONDITION},
               customer IN (SELECT customer FROM customer_flags WHERE churned AND ts >= {CUTOFF_SQL})
        FROM members WHERE customer NOT IN (
            SELECT customer FROM customer_flags WHERE ts < {CUTOFF_SQL} GROUP BY 1
            HAVING arg_max(churned, (ts, msg_partition, msg_offset)))"""
    assert_rows_equal(
        scores_df.drop("churn_probability"),
        to_sorted_rows(query_exact_table(active_customers_sql, awkward_dir)),
    )
    assert all(0 <= row[3] <= 1 for row in to_sorted_rows(scores_df))

    calls_df, charges_df, flags_df = awkward.messages()
    is_before_cutoff = F.col("msg_ts") < CUTOVER
    filtered_dfs = (
        calls_df.where(is_before_cutoff),
        charges_df.where(is_before_cutoff),
        flags_df.where(is_before_cutoff | ~is_holdout_key()),
    )
    filtered_prediction = churn.predict_churn(
        churn.build_risk_examples(*filtered_dfs, awkward.subscribers), str(tmp_path)
    )
    assert_rows_equal(
        filtered_prediction.scores.drop("churned"),
        to_sorted_rows(scores_df.drop("churned")),
    )


def test_streaming_scores_meet_auc_threshold_on_final_status(spark, sample_dir):
    scores_df = models.stream_churn_scoring(spark, sample_dir)
    assert_rows_equal(
        scores_df.drop("churn_probability"),
        to_sorted_rows(
            query_exact_table(build_means_sql(f"ts >= {CUTOFF_SQL}"), sample_dir)
        ),
    )
    statuses_pdf = query_exact_table("FROM statuses", sample_dir).to_pandas()
    assert (
        compute_auc(scores_df.toArrow().to_pandas().merge(statuses_pdf, on="customer"))
        >= 0.6
    )


def test_streaming_scores_match_batch_scores_across_restarts(spark, awkward, tmp_path):
    model_path = str(tmp_path / "model")
    tables = datasets.generate_edge_case_tables()
    churn.train_usage_model(*awkward.messages(), model_path)
    topics = [
        ArchivedTopic(spark, str(tmp_path / name))
        for name in ("calls_topic", "charge_topic")
    ]
    job = ChurnScoring(*topics, model_path, str(tmp_path / "scores"))
    for split_index in (0, 1):
        for name in ("calls_topic", "charge_topic"):
            write_topic_file(tmp_path / name, tables[name][split_index::2])
        scores_df = drain(job, Run(tmp_path.name, str(tmp_path / "checkpoint")))
    usage_df = mean_usage(
        *(topic.read().where(F.col("msg_ts") >= CUTOVER) for topic in topics)
    )
    assert_rows_equal(
        scores_df,
        to_sorted_rows(churn.score_usage(PipelineModel.load(model_path), usage_df)),
    )


@pytest.mark.parametrize("data_fixture", ["awkward_dir", "sample_dir"])
def test_coefficients_minimise_regularised_log_loss(spark, request, data_fixture):
    data_dir = request.getfixturevalue(data_fixture)
    training_sql = f"FROM ({build_means_sql()}) JOIN statuses USING (customer) JOIN members USING (customer)"
    training_pdf = query_exact_table(
        f"{training_sql} WHERE age BETWEEN 0 AND 119", data_dir
    ).to_pandas()
    x = np.column_stack(
        [
            standardise(
                np.column_stack([compute_log_usage(training_pdf), training_pdf.age])
            ),
            np.ones(len(training_pdf)),
        ]
    )
    penalty = np.diag([0.01, 0.01, 0.01, 0])
    weights = np.zeros(4)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = (
            x.T @ (p - training_pdf.churned.to_numpy()) / len(x) + penalty @ weights
        )
        weights -= np.linalg.solve(x.T * (p * (1 - p)) @ x / len(x) + penalty, gradient)
    actual_by_term = {
        term: values
        for term, *values in to_sorted_rows(models.churn_drivers(spark, data_dir))
    }
    for term, weight in zip(["calls", "charge", "age", "intercept"], weights):
        assert actual_by_term[term] == [
            pytest.approx(weight, abs=1e-4),
            len(training_pdf),
        ]


def test_coefficients_are_null_for_single_class_labels(spark, awkward):
    calls_df, charges_df, flags_df = awkward.messages()
    non_churn_flags_df = flags_df.where(F.col("msg_value") == b"False")
    rows = to_sorted_rows(
        churn.churn_coefficients(
            calls_df, charges_df, non_churn_flags_df, awkward.subscribers
        )
    )
    assert [row[1] for row in rows] == [None] * 4 and rows[0][2] > 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_reproducible_from_saved_model(spark, tmp_path, scale):
    dataset = Dataset(spark, get_sample_data_dir(scale))
    segments_df = segments.segment_customers(
        dataset.calls.read(), dataset.charges.read(), str(tmp_path)
    )
    assert_rows_equal(
        segments_df.drop("segment_no"),
        to_sorted_rows(query_exact_table(build_means_sql(), dataset.folder)),
    )
    assert_rows_equal(
        segments.assign_segments(segments_df.drop("segment_no"), str(tmp_path)),
        to_sorted_rows(segments_df),
    )

    segments_pdf = segments_df.toArrow().to_pandas()
    points = standardise(compute_log_usage(segments_pdf))
    labels = segments_pdf.segment_no.to_numpy()
    assert list(
        segments_pdf.groupby("segment_no").avg_charge.mean().sort_values().index
    ) == [1, 2, 3, 4]
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in (1, 2, 3, 4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) + 1 == labels).mean() >= 0.98
    quartiles = np.array_split(points[points.sum(axis=1).argsort()], 4)
    baseline_sse = sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum() for quartile in quartiles
    )
    assert ((points - centroids[labels - 1]) ** 2).sum() <= baseline_sse


@pytest.mark.parametrize(
    "charges, expected",
    [
        (["1", "1", "1.001", "9", "500"], [1, 1, 2, 3, 4]),
        (["5", "5", "8"], [1, 1, 2]),
        (["5"], [1]),
    ],
)
def test_segmentation_handles_few_distinct_points(spark, tmp_path, charges, expected):
    charge_messages = [
        make_message(charge, n, key=f"C{n}") for n, charge in enumerate(charges)
    ]
    call_messages = [message._replace(msg_value=b"10") for message in charge_messages]
    segments_df = segments.segment_customers(
        make_table_df(spark, call_messages),
        make_table_df(spark, charge_messages),
        str(tmp_path),
    )
    assert [
        row.segment_no for row in segments_df.orderBy("customer").collect()
    ] == expected


def test_segmentation_handles_mean_overflow(spark, tmp_path):
    charges = {"C1": "1.7e308", "C2": "5"}
    charge_messages = [
        make_message(charge, n, key)
        for n, (key, charge) in enumerate([*charges.items()] * 2)
    ]
    call_messages = [message._replace(msg_value=b"10") for message in charge_messages]
    segments_df = segments.segment_customers(
        make_table_df(spark, call_messages),
        make_table_df(spark, charge_messages),
        str(tmp_path),
    )
    assert_rows_equal(
        segments_df.select("customer", "segment_no"), [("C1", 2), ("C2", 1)]
    )


def test_charge_estimates_outperform_median_baseline(spark, sample_dir, tmp_path):
    dataset = Dataset(spark, sample_dir)
    result = pricing.estimate_charges(
        dataset.calls.read(),
        dataset.charges.read(),
        dataset.subscribers,
        str(tmp_path / "model"),
    )
    estimates_pdf = result.estimates.toArrow().to_pandas().dropna()
    holdout_pdf = estimates_pdf[estimates_pdf.held_out]
    training_median = estimates_pdf[~estimates_pdf.held_out].actual_charge.median()
    error = (holdout_pdf.estimated_charge - holdout_pdf.actual_charge).abs().median()
    assert error <= 0.8 * (holdout_pdf.actual_charge - training_median).abs().median()
    assert result.held_out_error == pytest.approx(error, rel=0.01)


def test_charge_estimates_cover_all_call_records_without_holdout_leakage(
    spark, awkward, awkward_dir, tmp_path
):
    estimates_df = models.estimate_missing_charges(spark, awkward_dir)
    call_records_sql = f"""
        SELECT msg_partition, msg_offset, calls, {HOLDOUT_CONDITION}, billed FROM customer_calls
        LEFT JOIN (SELECT customer, ts, avg(charge) AS billed FROM customer_charges GROUP BY ALL)
        USING (customer, ts)"""
    assert_rows_equal(
        estimates_df.drop("estimated_charge"),
        to_sorted_rows(query_exact_table(call_records_sql, awkward_dir)),
    )
    assert all(math.isfinite(row[-1]) for row in to_sorted_rows(estimates_df))

    training_charges_df = awkward.charges.read().where(~is_holdout_key())
    filtered_result = pricing.estimate_charges(
        awkward.calls.read(),
        training_charges_df,
        awkward.subscribers,
        str(tmp_path / "model"),
    )
    assert_rows_equal(
        filtered_result.estimates.drop("actual_charge"),
        to_sorted_rows(estimates_df.drop("actual_charge")),
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_previous_month_baseline(spark, scale):
    result = forecast.forecast_calls(
        Dataset(spark, get_sample_data_dir(scale)).calls.read()
    )
    forecasts_pdf = result.forecasts.toArrow().to_pandas()
    error, naive_error = (
        (forecasts_pdf[c] - forecasts_pdf.actual_calls).abs().median()
        for c in ("forecast_calls", "previous_calls")
    )
    assert error < naive_error
    assert (result.error, result.naive_error) == pytest.approx(
        (error, naive_error), rel=0.02
    )


def test_forecast_has_no_target_month_leakage(spark, awkward, awkward_dir):
    forecasts_df = models.forecast_monthly_calls(spark, awkward_dir)
    monthly_totals_sql = f"""
        SELECT customer, coalesce(sum(calls) FILTER (usage_month = '2024-02-01'), 0)::BIGINT,
               coalesce(sum(calls) FILTER (usage_month = '2024-03-01'), 0)::BIGINT
        FROM customer_calls GROUP BY 1 HAVING min(ts) < {CUTOFF_SQL}"""
    assert_rows_equal(
        forecasts_df.select(forecasts_df.columns[:3]),
        to_sorted_rows(query_exact_table(monthly_totals_sql, awkward_dir)),
    )
    assert all(
        0 <= row[3] < math.inf and row[4] == 1000 - row[3]
        for row in to_sorted_rows(forecasts_df)
    )
    history_only_forecasts_df = forecast.forecast_calls(
        awkward.calls.read().where(F.col("msg_ts") < CUTOVER)
    ).forecasts
    assert_rows_equal(
        history_only_forecasts_df.drop("actual_calls"),
        to_sorted_rows(forecasts_df.drop("actual_calls")),
    )


def test_injected_anomalies_score_highest(spark):
    rng = np.random.default_rng(0)
    calls, charges = [], []
    for customer_index in range(300):
        key = ["OVERCHARGED", "UNBILLED", "NOCTURNAL", f"C{customer_index}"][
            min(customer_index, 3)
        ]
        for day in range(1, rng.integers(12, 20)):
            hour = 3 if key == "NOCTURNAL" or rng.random() < 0.05 else 12
            call_count = rng.integers(60, 140)
            ts = f"2024-01-{day:02d}T{hour:02d}"
            price = 3.0 if key == "OVERCHARGED" else rng.normal(0.3, 0.02)
            calls.append(make_message(str(call_count), len(calls), key, ts))
            if key != "UNBILLED" and rng.random() < 0.95:
                charges.append(
                    make_message(f"{call_count * price:.2f}", len(charges), key, ts)
                )
    empty_subscribers_df = make_table_df(spark, [], "subscribers")
    scores_df = anomalies.compute_anomaly_scores(
        make_table_df(spark, calls), make_table_df(spark, charges), empty_subscribers_df
    )
    ranked_rows = scores_df.orderBy(F.desc("anomaly_score")).collect()
    assert {
        (row.customer, row.main_trait, row.needs_review) for row in ranked_rows[:3]
    } == {
        ("OVERCHARGED", "price", True),
        ("UNBILLED", "unbilled_share", True),
        ("NOCTURNAL", "night_share", True),
    }
    assert sum(row.needs_review for row in ranked_rows) < 15


def test_every_customer_with_usage_has_finite_anomaly_score(spark, awkward_dir):
    scores_pdf = models.usage_anomaly_scores(spark, awkward_dir).toArrow().to_pandas()
    customers_sql = "SELECT customer FROM customer_calls UNION SELECT customer FROM customer_charges"
    assert sorted(scores_pdf.customer) == sorted(
        query_exact_table(customers_sql, awkward_dir)["customer"].to_pylist()
    )
    assert np.isfinite(scores_pdf.anomaly_score).all()


@pytest.mark.parametrize(
    "query",
    [
        models.churn_prediction,
        models.usage_segments,
        models.estimate_missing_charges,
        models.forecast_monthly_calls,
        models.usage_anomaly_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
