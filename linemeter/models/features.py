"""Shared model utilities: feature scaling, the holdout split and feature vector assembly."""

import sys
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemeter.functions.periods import timestamp_literal
from linemeter.operators.records import union_by_name
from linemeter.storage.workspace import cached

# Customers whose key ends in one of these are excluded from training and used for evaluation.
HOLDOUT_SUFFIXES = ("0", "1", "2")

# Feature hashing handles unseen and high-cardinality categories without a vocabulary.
_CATEGORY_HASH_BUCKETS = 64


def is_held_out() -> Column:
    """Return true for the holdout set: about 30% of customers, determined by ``customer`` alone."""
    return F.right("customer", F.lit(1)).isin(*HOLDOUT_SUFFIXES)


def filter_before(messages: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the messages with an event time before ``cutoff``."""
    return messages.where(F.col("msg_ts") < timestamp_literal(cutoff))


def log_scale(amount: Column) -> Column:
    """Return ``ln(1 + amount)``, clamping negatives to 0, to limit the effect of mistyped values.

    The result is finite even if the input is a mean that overflowed to infinity.
    """
    max_double = sys.float_info.max
    return F.log1p(
        F.when(amount < 0, 0).when(amount > max_double, max_double).otherwise(amount)
    )


class FeatureScaler(NamedTuple):
    """The mean and population standard deviation of a feature."""

    mean: float
    deviation: float

    def apply(self, value: Column) -> Column:
        """Return the z-score of ``value``, or 0 if the feature is constant."""
        return (value - self.mean) / self.deviation if self.deviation else F.lit(0.0)


def fit_scalers(df: DataFrame, features: Sequence[Column]) -> list[FeatureScaler]:
    """Fit one scaler per feature in a single pass."""

    def mean_and_stddev(x: Column) -> Column:
        stddev = F.when(F.min(x) < F.max(x), F.stddev_pop(x)).otherwise(0.0)
        return F.struct(F.zeroifnull(F.avg(x)), stddev)

    return [
        FeatureScaler(*stats)
        for stats in df.agg(*map(mean_and_stddev, features)).first()
    ]


def fit_linear_pipeline(
    estimator: Estimator,
    examples: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
    prior_labels: Sequence[float] = (0.0, 1.0),
) -> PipelineModel:
    """Fit a pipeline of preprocessing stages and a linear model that predicts ``label``.

    ``examples`` may have a ``weight`` column. Null numeric features are imputed with the mean.
    ``prior_labels`` are added as pseudo-observations with mean feature values and a total weight
    of 1, so fitting succeeds even on empty or single-class input.
    """
    prior_df = examples.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(prior_labels))).alias("label"),
        F.lit(1 / len(prior_labels)).alias("weight"),
    )
    weight = (
        F.col("weight").cast("double") if "weight" in examples.columns else F.lit(1.0)
    )
    with cached(
        examples.select(
            "label", weight.alias("weight"), *numeric_cols, *categorical_cols
        )
    ) as train_df:
        means = train_df.agg(
            *(F.zeroifnull(F.avg(name)) for name in numeric_cols)
        ).first()
        impute_exprs = (
            f"coalesce({n}, double('{m!r}')) AS _{n}"
            for n, m in zip(numeric_cols, means)
        )
        stages = [
            SQLTransformer(
                statement=f"SELECT *, {', '.join(impute_exprs)} FROM __THIS__"
            )
        ]
        input_cols = [f"_{name}" for name in numeric_cols]
        if categorical_cols:
            hasher = FeatureHasher(
                numFeatures=_CATEGORY_HASH_BUCKETS, outputCol="_categories"
            )
            stages.append(hasher.setInputCols(list(categorical_cols)))
            input_cols.append("_categories")
        stages += [
            VectorAssembler(inputCols=input_cols, outputCol="features"),
            estimator,
        ]
        estimator.setWeightCol("weight")
        return Pipeline(stages=stages).fit(union_by_name(train_df, prior_df))
