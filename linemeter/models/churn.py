"""Logistic regression models for churn prediction, live usage scoring and coefficient analysis."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemeter.defaults import CUTOVER
from linemeter.functions.periods import (
    DAY,
    WEEK,
    timestamp_literal,
    to_micros,
    micros_between,
    utc_day,
)
from linemeter.models.features import (
    fit_linear_pipeline,
    fit_scalers,
    is_held_out,
    log_scale,
    filter_before,
)
from linemeter.operators.customers import (
    customer_status,
    latest_flag_agg,
    mean_usage,
    select_subscriber_details,
)
from linemeter.operators.records import (
    parse_churn_flags,
    union_customer_usage,
    filter_keyed,
)
from linemeter.plans.churn import plausible_age
from linemeter.storage.parquet import ParquetTable
from linemeter.storage.workspace import cached, materialize

log = logging.getLogger(__name__)

SCORE_SCHEMA = (
    "customer STRING, held_out BOOLEAN, churned BOOLEAN, churn_probability DOUBLE"
)

# Spark halves this: the penalty is 0.005 times the sum of the squared coefficients.
L2_REG_PARAM = 0.01

_RISK_FEATURES = (
    "calls_level",
    "charge_level",
    "calls_trend",
    "charge_trend",
    "reports",
    "days_silent",
    "age",
    "tenure",
)
_USAGE_FEATURES = ("calls_level", "charge_level")


def _with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col("churned").cast("double"))


def with_churn_probability(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add the model's ``churn_probability``."""
    probability = vector_to_array(F.col("probability"))[1].alias("churn_probability")
    return model.transform(features).select(*features.columns, probability)


def build_risk_examples(
    calls: DataFrame,
    charges: DataFrame,
    churn: DataFrame,
    subscribers: DataFrame,
    cutoff: datetime = CUTOVER,
) -> DataFrame:
    """Build point-in-time features for each subscriber not flagged as churned at ``cutoff``.

    Only the ``churned`` label uses later data: it is true if a ``True`` flag occurs at or after
    the cutoff.
    """
    ts = F.col("msg_ts")
    is_recent = ts >= timestamp_literal(cutoff - 2 * WEEK)
    log_values = {
        name: log_scale(F.col(f"total_day_{name}")) for name in ("calls", "charge")
    }
    usage = (
        union_customer_usage(
            filter_before(calls, cutoff), filter_before(charges, cutoff)
        )
        .groupBy("customer")
        .agg(
            *(F.avg(x).alias(f"{name}_level") for name, x in log_values.items()),
            *(
                (F.avg(F.when(is_recent, x)) - F.avg(x)).alias(f"{name}_trend")
                for name, x in log_values.items()
            ),
            F.log1p(F.count("total_day_calls")).alias("reports"),
            (
                micros_between(F.max(ts), timestamp_literal(cutoff)) / to_micros(DAY)
            ).alias("days_silent"),
        )
    )
    is_before_cutoff = ts < timestamp_literal(cutoff)
    flags = (
        parse_churn_flags(filter_keyed(churn))
        .withColumn("leaves", ~is_before_cutoff & F.col("churned"))
        .withColumn("churned", F.when(is_before_cutoff, F.col("churned")))
        .groupBy("customer")
        .agg(
            latest_flag_agg()["churned"].alias("gone"),
            F.bool_or("leaves").alias("leaves"),
        )
    )
    tenure = log_scale(
        F.datediff(utc_day(timestamp_literal(cutoff)), "joined_on")
    ).alias("tenure")
    return (
        select_subscriber_details(
            subscribers, "plan_code", plausible_age().alias("age"), tenure
        )
        .join(flags, "customer", "left")
        .where(~F.col("gone").eqNullSafe(True))
        .join(usage, "customer", "left")
        .select(
            "customer",
            is_held_out().alias("held_out"),
            F.col("leaves").eqNullSafe(True).alias("churned"),
            "plan_code",
            *_RISK_FEATURES,
        )
    )


@dataclass(frozen=True)
class ChurnPrediction:
    """Persisted churn scores and their ROC AUC on the holdout set."""

    scores: DataFrame
    held_out_auc: float | None


def predict_churn(examples: DataFrame, output_dir: str) -> ChurnPrediction:
    """Fit on the training split of ``examples``, then score all rows with the saved model.

    ``examples`` is the output of ``build_risk_examples``. The model is written to
    ``<output_dir>/model``, which must not exist yet, and the scores to ``<output_dir>/scores``.
    """
    examples = materialize(examples)
    train_df = _with_label(examples.where(~F.col("held_out")))
    model = fit_linear_pipeline(
        LogisticRegression(regParam=L2_REG_PARAM),
        train_df,
        _RISK_FEATURES,
        ["plan_code"],
    )
    model.save(f"{output_dir}/model")
    table = ParquetTable(examples.sparkSession, f"{output_dir}/scores", SCORE_SCHEMA)
    table.replace(
        with_churn_probability(PipelineModel.load(f"{output_dir}/model"), examples)
    )
    scores = table.read()
    auc = area_under_roc(scores.where("held_out"))
    log.info("churn model: area under the ROC curve on held-out customers is %s", auc)
    return ChurnPrediction(scores, auc)


def area_under_roc(scores: DataFrame) -> float | None:
    """Return the ROC AUC of ``churn_probability``, or ``None`` unless both classes are present."""
    if scores.select("churned").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="churn_probability")
    return evaluator.evaluate(_with_label(scores))


def _with_log_means(usage: DataFrame) -> DataFrame:
    """Drop customers missing either mean, and add both means on a log scale."""
    log_means = {
        f"{name}_level": log_scale(F.col(f"avg_{name}")) for name in ("calls", "charge")
    }
    return usage.dropna(subset=["avg_calls", "avg_charge"]).withColumns(log_means)


def train_usage_model(
    calls: DataFrame,
    charges: DataFrame,
    churn: DataFrame,
    path: str,
    cutoff: datetime = CUTOVER,
) -> None:
    """Train and save a churn status classifier on mean calls and charge before ``cutoff``."""
    usage = mean_usage(filter_before(calls, cutoff), filter_before(charges, cutoff))
    statuses = customer_status(filter_before(churn, cutoff))
    examples = materialize(
        _with_label(_with_log_means(usage).join(statuses, "customer"))
    )
    fit_linear_pipeline(
        LogisticRegression(regParam=L2_REG_PARAM), examples, _USAGE_FEATURES
    ).save(path)


def score_usage(model: PipelineModel, usage: DataFrame) -> DataFrame:
    """Add ``churn_probability``, dropping customers missing ``avg_calls`` or ``avg_charge``."""
    return with_churn_probability(model, _with_log_means(usage)).drop(*_USAGE_FEATURES)


def churn_coefficients(
    calls: DataFrame, charges: DataFrame, churn: DataFrame, subscribers: DataFrame
) -> DataFrame:
    """Return standardized ridge logistic regression coefficients for calls, charge and age.

    Uses subscribers with a plausible age, calls, a charge and a churn status. The coefficients are
    null unless both classes are present.
    """
    terms = {
        "calls": F.col("calls_level"),
        "charge": F.col("charge_level"),
        "age": F.col("age"),
    }
    ages = select_subscriber_details(subscribers, plausible_age().alias("age")).dropna()
    examples = materialize(
        _with_log_means(mean_usage(calls, charges))
        .join(customer_status(churn), "customer")
        .join(ages, "customer")
        .select(F.col("churned").cast("double").alias("label"), *terms.values())
    )
    coefficients = [None] * (len(terms) + 1)
    with cached(examples):
        customer_count, churned_count = examples.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if 0 < churned_count < customer_count:
            scalers = fit_scalers(examples, list(terms.values()))
            scaled_cols = (
                scaler.apply(x).alias(name)
                for scaler, (name, x) in zip(scalers, terms.items())
            )
            assembler = VectorAssembler(inputCols=list(terms), outputCol="features")
            regression = LogisticRegression(
                regParam=L2_REG_PARAM, standardization=False, tol=1e-9
            )
            model = regression.fit(
                assembler.transform(examples.select("label", *scaled_cols))
            )
            coefficients = [*model.coefficients.toArray().tolist(), model.intercept]
    rows = (
        F.struct(
            F.lit(term).alias("term"), F.lit(value).cast("double").alias("coefficient")
        )
        for term, value in zip([*terms, "intercept"], coefficients)
    )
    return calls.sparkSession.range(1).select(
        F.inline(F.array(*rows)),
        F.lit(customer_count).cast("bigint").alias("customer_count"),
    )
