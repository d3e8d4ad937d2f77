"""Logistic regression for predicting subscriptions, as an interpretable alternative to the tree model."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from daycast.columns import LABEL
from daycast.models.classifier import fit_classifier
from daycast.operators.profiling import class_balance
from daycast.operators.rows import constant_table


def build_balanced_logistic(
    num_negatives: int, penalty: float = 1.0
) -> LogisticRegression:
    """Build the estimator for a class-balanced fit, where the positive weights sum to ``num_negatives``.

    The objective is the summed weighted loss plus ``penalty`` times half the squared L2 norm of the coefficients.
    MLlib averages the loss instead, so the penalty is divided by the total weight.
    """
    return LogisticRegression(
        regParam=penalty / (2 * num_negatives),
        standardization=False,
        tol=1e-10,
        maxIter=1000,
    )


def fit_balanced_logistic_terms(
    users_df: DataFrame, features: Sequence[str], penalty: float = 1.0
) -> DataFrame:
    """Return the intercept and coefficients of a class-balanced fit, or no rows if either class is absent."""
    num_positives, num_negatives, _ = class_balance(users_df, LABEL).first()
    terms = []
    if num_positives and num_negatives:
        learner = build_balanced_logistic(num_negatives, penalty)
        model = fit_classifier(
            users_df, learner, num_negatives / num_positives, features
        ).classifier.fitted
        terms = [
            ("intercept", model.intercept),
            *zip(features, model.coefficients.toArray().tolist()),
        ]
    return constant_table(
        users_df.sparkSession, terms, "term string, coefficient double"
    )
