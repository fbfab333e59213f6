"""Logistic regression over column expressions, and ROC AUC evaluation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit, log

from playledger.session import materialize


def fit_probability(
    train_df: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a logistic regression for boolean `label_col` and return its probability expression.

    If the training data does not contain both classes, return the smoothed base rate as a constant.
    """
    feature_vector = array_to_vector(array(*features)).alias("features")
    examples = materialize(
        train_df.select(feature_vector, col(label_col).cast("double").alias("label"))
    )
    row_count, positive_count = examples.agg(
        count("*"), count_if(col("label") > 0)
    ).first()
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))
    model = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-3).fit(
        examples
    )
    terms = [
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def log_odds(probability: Column) -> Column:
    """Return the logit of a probability strictly between 0 and 1."""
    return log(probability / (1 - probability))


def area_under_roc(df: DataFrame, score_col: str, label_col: str) -> float:
    """Return the ROC AUC of `score_col` against the boolean `label_col`."""
    predictions = df.selectExpr(
        f"DOUBLE({score_col}) AS rawPrediction", f"DOUBLE({label_col}) AS label"
    )
    return BinaryClassificationEvaluator(numBins=0).evaluate(predictions)
