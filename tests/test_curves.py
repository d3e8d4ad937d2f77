import numpy as np
import pandas as pd
import pytest

from daycast.operators import curves
from tests.support import collect_sorted_rows


def make_scored_df(spark, labels, scores):
    return spark.createDataFrame(
        pd.DataFrame({"split": "val", "subscriber": labels, "score": scores})
    )


@pytest.fixture
def four_users(spark):
    return make_scored_df(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])


def test_ties_resolve_to_highest_threshold(four_users):
    assert curves.choose_threshold(curves.threshold_counts(four_users)) == (
        0.8,
        pytest.approx(0.5**0.5),
    )


def test_roc_curve_drops_collinear_points(spark, as_if_large):
    counts_df = curves.threshold_counts(
        make_scored_df(spark, [1, 1, 1, 0, 0, 0], [0.6, 0.5, 0.4, 0.3, 0.2, 0.1])
    )
    points = collect_sorted_rows(curves.roc_curve(counts_df), "fp", "tp", "threshold")
    assert points == [(0, 0, 1.6), (0, 1, 0.6), (0, 3, 0.4), (3, 3, 0.1)]
    assert curves.precision_recall_curve(counts_df).count() == 7


def test_choose_threshold_distinguishes_gmeans_beyond_double_precision(spark):
    half_count = 5 * 10**9
    rows = [
        (0.9, half_count - 1, half_count - 1, True),
        (0.8, half_count, half_count, False),
    ]
    counts_df = spark.createDataFrame(
        rows, "threshold double, tp bigint, fp bigint, is_top boolean"
    )
    counts_df = counts_df.selectExpr(
        "*",
        f"{2 * half_count} AS positives",
        f"{2 * half_count} AS negatives",
        "true AS is_corner",
    )
    assert curves.choose_threshold(counts_df)[0] == 0.8


@pytest.mark.parametrize(
    "to_score",
    [
        pytest.param(lambda signal: signal, id="either sign"),
        pytest.param(lambda signal: np.exp(30 * signal - 300), id="crowded near zero"),
        pytest.param(
            lambda signal: 0.3 + signal * 1e-13 + (signal > 3) * 1e-4,
            id="crowded in one cell",
        ),
        pytest.param(lambda signal: np.maximum(signal.round(), 0), id="heavily tied"),
    ],
)
def test_approx_best_threshold_is_within_tolerance(spark, to_score):
    rng = np.random.default_rng(4)
    labels = (rng.random(3000) < 0.1).astype(int)
    scores = to_score(rng.normal(size=3000) + 1.5 * labels)
    positives = scores[labels == 1]
    negatives = scores[labels == 0]

    def compute_gmean(threshold):
        return np.sqrt((positives >= threshold).mean() * (negatives < threshold).mean())

    (result,) = curves.approx_best_threshold(
        make_scored_df(spark, labels, scores)
    ).collect()
    assert (result.positives, result.negatives) == (len(positives), len(negatives))
    assert (result.tp, result.fp) == (
        (positives >= result.threshold).sum(),
        (negatives >= result.threshold).sum(),
    )
    assert result.gmean == pytest.approx(compute_gmean(result.threshold))
    assert result.gmean >= max(map(compute_gmean, positives)) - 0.005
