"""Queries that train models and return their results."""

from pyspark.sql import DataFrame, SparkSession

from linemeter.models import anomalies, churn, forecast, pricing, segments
from linemeter.queries.one_off import OneOffRun
from linemeter.sources.dataset import Dataset
from linemeter.streaming.scoring import ChurnScoring


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active subscriber's churn risk after the cutover, training on earlier data."""
    ctx = OneOffRun(spark, data_dir, "churn_prediction")
    examples = churn.build_risk_examples(*ctx.data.messages(), ctx.data.subscribers)
    return churn.predict_churn(examples, ctx.output).scores


def stream_churn_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's churn risk from streaming usage with a model trained on earlier data."""
    ctx = OneOffRun(spark, data_dir, "stream_churn_scoring")
    data, model_path = ctx.data, f"{ctx.folder}/model"
    churn.train_usage_model(*data.messages(), model_path)
    return ctx.drain(ChurnScoring(data.calls, data.charges, model_path, ctx.output))


def churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comparable coefficients relating calls, charges and age to churn."""
    data = Dataset(spark, data_dir)
    return churn.churn_coefficients(*data.messages(), data.subscribers)


def usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by calls and charges."""
    ctx = OneOffRun(spark, data_dir, "usage_segments")
    return segments.segment_customers(
        ctx.data.calls.read(), ctx.data.charges.read(), ctx.output
    )


def estimate_missing_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an estimated charge for every report, alongside the actual charge where available.

    This imputes charges for usage whose charge message was lost or malformed.
    """
    ctx = OneOffRun(spark, data_dir, "estimate_missing_charges")
    data = ctx.data
    return pricing.estimate_charges(
        data.calls.read(), data.charges.read(), data.subscribers, ctx.output
    ).estimates


def forecast_monthly_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each customer's calls and remaining quota for March 2024, alongside the actuals."""
    march_forecast = forecast.forecast_calls(Dataset(spark, data_dir).calls.read())
    return march_forecast.forecasts.withColumnRenamed(
        "previous_calls", "february_calls"
    )


def usage_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score anomalies in each customer's calls, charges and timing, for fraud or fault review."""
    data = Dataset(spark, data_dir)
    return anomalies.compute_anomaly_scores(
        data.calls.read(), data.charges.read(), data.subscribers
    )
