"""Fit Spark ML models on rows marked `is_training` and return predictions as column expressions.

Both fit functions scan their input several times, so pass a materialized DataFrame.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Minimal regularization keeps the fit well defined with constant features or perfect separation.
_L2_REG_PARAM = 1e-3


def fit_linear_regression(
    df: DataFrame, features: Sequence[str], label: str, fallback: Column
) -> Column:
    """Return the least-squares prediction, or `fallback` if training labels are constant or absent."""
    training = _build_training_set(df, features, label)
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return fallback
    model = LinearRegression(solver="normal", regParam=_L2_REG_PARAM).fit(training)
    return _linear_predictor(features, model.coefficients, model.intercept)


def fit_logistic_regression(
    df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Return the positive-class probability, or the smoothed base rate if a class is missing."""
    training = _build_training_set(df, features, label)
    num_examples, num_positives = training.agg(
        F.count("*"), F.count_if(F.col("label") > 0)
    ).first()
    if num_positives in (0, num_examples):
        return F.lit((num_positives + 1) / (num_examples + 2))
    model = LogisticRegression(regParam=_L2_REG_PARAM, tol=1e-4).fit(training)
    return 1 / (
        1 + F.exp(-_linear_predictor(features, model.coefficients, model.intercept))
    )


def _build_training_set(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    vector = array_to_vector(
        F.array(*[F.col(feature).cast("double") for feature in features])
    )
    training = df.filter("is_training")
    return training.select(
        vector.alias("features"), F.col(label).cast("double").alias("label")
    )


def _linear_predictor(
    features: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    terms = [
        F.col(name).cast("double") * float(weight)
        for name, weight in zip(features, weights)
    ]
    return sum(terms, F.lit(intercept))
