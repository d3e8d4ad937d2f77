import math
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from daycast.models.boosting import Boosting
from daycast.models.logistic import fit_balanced_logistic_terms
from daycast.models.tabular import fit_tabular
from tests.support import NAN, collect_sorted_rows

FEATURES = ["a", "b", "c", "unused"]
SMALL_GBT = Boosting(trees=4, depth=2)


@pytest.fixture(scope="module")
def people():
    """Generate users whose subscription probability increases with ``a`` and ``b * c``; ``c`` has missing values."""
    rng = np.random.default_rng(7)
    a, b, c = rng.integers(6, size=(3, 1500)).astype(float)
    is_subscriber = rng.random(1500) < 1 / (1 + np.exp(6 - 0.8 * a - 0.2 * b * c))
    return pd.DataFrame(
        {
            "id_for_vendor": [f"user{user_idx}" for user_idx in range(1500)],
            "a": a,
            "b": b,
            "c": np.where(rng.random(1500) < 0.1, NAN, c),
            "unused": 1.0,
            "subscriber": is_subscriber.astype("int32"),
        }
    )


@pytest.fixture(scope="module")
def users(spark, people):
    return spark.createDataFrame(people)


@pytest.mark.parametrize(
    "new_learner", [Boosting(trees=2).classifier, Boosting(trees=2, bins=256).regressor]
)
def test_fit_with_row_sampling_is_independent_of_parallelism(spark, new_learner):
    noise_cols = {name: F.xxhash64("id", F.lit(name)) / 2.0**63 for name in "ab"}
    df = spark.range(90_000).withColumns(noise_cols)
    spark_conf = spark.sparkContext._jsc.sc().conf()
    model_dumps = []
    try:
        for parallelism in (3, 8):
            spark_conf.set("spark.default.parallelism", str(parallelism))
            assert spark.sparkContext.defaultParallelism == parallelism
            model = fit_tabular(
                new_learner(),
                df.repartition(parallelism),
                ["a", "b"],
                F.expr("int(a > b * b)"),
                ["id"],
            )
            model_dumps.append(model.fitted.toDebugString.replace(model.fitted.uid, ""))
    finally:
        spark_conf.remove("spark.default.parallelism")
    assert model_dumps[0] == model_dumps[1]


def test_logistic_terms_match_newtons_method(users, people):
    x = np.c_[np.ones(len(people)), people[["a", "b", "unused"]]]
    y = people.subscriber.to_numpy()
    weight = np.where(y == 1, (y == 0).sum() / y.sum(), 1)
    penalty = np.diag([0, 1, 1, 1])
    beta = np.zeros(4)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve(
            (x.T * weight * p * (1 - p)) @ x + penalty,
            x.T @ (weight * (p - y)) + penalty @ beta,
        )

    terms = dict(fit_balanced_logistic_terms(users, ["a", "b", "unused"]).collect())
    assert terms == pytest.approx(
        dict(zip(["intercept", "a", "b", "unused"], beta)), abs=1e-5
    )
    assert fit_balanced_logistic_terms(users.where("subscriber = 1"), ["a"]).isEmpty()


def exact_shapley_values(spark, classifier, samples_pdf, background_pdf):
    """Return a (samples, features) array of Shapley values from the mean prediction of every feature coalition."""
    coalitions = list(product([False, True], repeat=len(FEATURES)))
    x_samples = samples_pdf[FEATURES].to_numpy()[:, None]
    x_background = background_pdf[FEATURES].to_numpy()[None]
    masked_pdf = pd.DataFrame(
        np.vstack(
            [np.vstack(np.where(c, x_samples, x_background)) for c in coalitions]
        ),
        columns=FEATURES,
    )
    predictions_pdf = classifier.predict(
        spark.createDataFrame(masked_pdf.reset_index()), "output"
    ).toPandas()
    outputs = (
        predictions_pdf.sort_values("index")
        .output.to_numpy()
        .reshape(len(coalitions), len(samples_pdf), -1)
    )
    coalition_values = dict(zip(coalitions, outputs.mean(axis=2)))

    shapley_values = np.zeros((len(samples_pdf), len(FEATURES)))
    for coalition, feature_idx in product(coalitions, range(len(FEATURES))):
        if not coalition[feature_idx]:
            with_feature = (
                *coalition[:feature_idx],
                True,
                *coalition[feature_idx + 1 :],
            )
            normalizer = len(FEATURES) * math.comb(len(FEATURES) - 1, sum(coalition))
            shapley_values[:, feature_idx] += (
                coalition_values[with_feature] - coalition_values[coalition]
            ) / normalizer
    return shapley_values


def as_matrix(contributions_pdf, samples_pdf):
    wide_pdf = contributions_pdf.pivot(
        index="id_for_vendor", columns="feature", values="contribution"
    )
    return wide_pdf.loc[samples_pdf.id_for_vendor, FEATURES]
