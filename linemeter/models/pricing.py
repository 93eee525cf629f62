"""Charge estimates for unbilled usage, from a regression on billed reports."""

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemeter.models.features import fit_linear_pipeline, is_held_out, log_scale
from linemeter.operators.customers import select_subscriber_details
from linemeter.operators.records import (
    POSITION_COLUMNS,
    REPORT_KEY,
    select_envelopes,
    parse_finite_charges,
    filter_keyed,
    parse_valid_calls,
)
from linemeter.operators.skew import salted_lookup_join
from linemeter.storage.workspace import materialize

log = logging.getLogger(__name__)

# Approximately ln(max double). Predictions are capped here to keep estimates finite.
_MAX_LOG_CHARGE = 709.0


@dataclass(frozen=True)
class ChargeEstimates:
    """Per-report charge estimates and their median absolute error on the holdout set."""

    estimates: DataFrame
    held_out_error: float | None


def estimate_charges(
    calls: DataFrame, charges: DataFrame, subscribers: DataFrame, model_path: str
) -> ChargeEstimates:
    """Train and save a model that predicts the charge from calls and plan, then score all reports.

    The regression is log-log, so the plan has a multiplicative effect on price, and outliers such
    as refunds or amounts sent in cents have little influence on the fit.
    """
    actual_charges = (
        parse_finite_charges(filter_keyed(charges))
        .groupBy(*REPORT_KEY)
        .agg(F.avg("total_day_charge").alias("actual_charge"))
    )
    envelopes = select_envelopes(filter_keyed(calls))
    plans = select_subscriber_details(subscribers, "plan_code")
    calls_with_plan = salted_lookup_join(
        parse_valid_calls(filter_keyed(calls)),
        plans,
        ["customer"],
        POSITION_COLUMNS,
        like=envelopes,
    )
    reports = materialize(
        salted_lookup_join(
            calls_with_plan,
            actual_charges,
            REPORT_KEY,
            POSITION_COLUMNS,
            like=envelopes,
        ).select(
            *POSITION_COLUMNS,
            "total_day_calls",
            is_held_out().alias("held_out"),
            "actual_charge",
            "plan_code",
            log_scale(F.col("total_day_calls")).alias("calls_level"),
        )
    )
    actual = F.col("actual_charge")
    # Aggregate reports with identical features into one weighted example; the fit is the same.
    train_df = materialize(
        reports.where(~F.col("held_out") & actual.isNotNull())
        .groupBy("calls_level", "plan_code")
        .agg(F.avg(log_scale(actual)).alias("label"), F.count("*").alias("weight"))
    )
    regression = LinearRegression(solver="normal", regParam=1e-6)
    model = fit_linear_pipeline(
        regression, train_df, ["calls_level"], ["plan_code"], prior_labels=[0.0]
    )
    model.save(model_path)
    estimates = _predict_charges(model, reports)
    median_abs_error = F.percentile_approx(
        F.abs(F.col("estimated_charge") - actual), 0.5
    )
    held_out_error = estimates.where("held_out").agg(median_abs_error).first()[0]
    log.info(
        "charge model: median absolute error on held-out customers is %s",
        held_out_error,
    )
    return ChargeEstimates(estimates, held_out_error)


def _predict_charges(model: PipelineModel, reports: DataFrame) -> DataFrame:
    estimate = F.expm1(F.least("prediction", F.lit(_MAX_LOG_CHARGE))).alias(
        "estimated_charge"
    )
    return model.transform(reports).select(
        *POSITION_COLUMNS, "total_day_calls", "held_out", "actual_charge", estimate
    )
