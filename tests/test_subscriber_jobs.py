"""End-to-end classifier job tests. Accuracy checks use the full-size model; integration checks use only a few trees."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from daycast.models.boosting import Boosting
from daycast.models.selection import Candidate
from daycast.operators.user_features import FEATURES
from daycast.plans import subscribers
from daycast.sources.outputs import Outputs
from daycast.storage import checkpoint
from tests.odd_tables import learnable_tables
from tests.support import (
    area_under_roc,
    assert_same_rows,
    run_sql,
    collect_sorted_rows,
    write_tables,
)

SMALL_GBT = Boosting(trees=4, depth=3)


@pytest.fixture(scope="module")
def full_size(spark, learnable_data):
    """Train a model with default parameters and return its scores and model directory."""
    outputs = Outputs(spark)
    scores_pdf = subscribers.boosted_classifier_scores(
        spark, learnable_data, outputs.folder
    ).toPandas()
    return scores_pdf, outputs.path("subscriber_model")


def test_default_model_has_high_auc_on_test_split(full_size):
    scores_pdf, _ = full_size
    test_pdf = scores_pdf[scores_pdf.split == "test"]
    assert scores_pdf.score.between(0, 1).all()
    assert area_under_roc(test_pdf.subscriber, test_pdf.score) > 0.8


def test_saved_model_has_high_auc_on_new_users(spark, learnable_data, full_size):
    scores_pdf = subscribers.score_new_users(
        spark, learnable_data, model_dir=full_size[1]
    ).toPandas()
    assert list(scores_pdf.predicted) == list(scores_pdf.score >= 0.5)
    assert area_under_roc(scores_pdf.subscriber, scores_pdf.score) > 0.8


def test_shapley_values_cover_test_users_and_determine_top_features(
    spark, learnable_data, full_size
):
    scores_pdf, model_dir = full_size
    shapley_pdf = subscribers.shapley_values(
        spark, learnable_data, model_dir=model_dir
    ).toPandas()
    test_pdf = (
        scores_pdf[scores_pdf.split == "test"].set_index("id_for_vendor").sort_index()
    )
    by_user = shapley_pdf.groupby("id_for_vendor")
    assert by_user.prediction.max().to_dict() == (test_pdf.score > 0.5).to_dict()
    assert by_user.contribution.sum().to_numpy() == pytest.approx(
        by_user.prediction.max() - shapley_pdf.base_value[0]
    )

    importance = (
        shapley_pdf.contribution.abs()
        .groupby(shapley_pdf.feature)
        .mean()
        .sort_values(ascending=False)
    )
    top_features_df = subscribers.top_features(
        spark, learnable_data, model_dir=model_dir
    )
    expected = [
        (rank, name, len(scores_pdf))
        for rank, name in enumerate(importance.index[:7], 1)
    ]
    assert (
        collect_sorted_rows(
            top_features_df.groupBy("importance_rank", "feature").count()
        )
        == expected
    )


def test_no_leakage_from_test_split_into_model_or_threshold(
    spark, learnable_data, tmp_path
):
    baseline_df = subscribers.fit_threshold(spark, learnable_data, learner=SMALL_GBT)
    test_users = {
        user
        for (user,) in collect_sorted_rows(
            baseline_df.where("split = 'test'"), "id_for_vendor"
        )
    }
    tables = learnable_tables()
    for row in tables["usage_events"]:
        if row["id_for_vendor"] in test_users:
            row["usage_duration"] = 9999.0
    perturbed_df = subscribers.fit_threshold(
        spark, write_tables(tmp_path, **tables), learner=SMALL_GBT
    )
    assert_same_rows(
        perturbed_df.where("split != 'test'"), baseline_df.where("split != 'test'")
    )
    assert collect_sorted_rows(perturbed_df) != collect_sorted_rows(baseline_df)


def test_evaluate_classifier_accepts_custom_estimator_and_threshold(spark, odd_data):
    report_df = subscribers.evaluate_classifier(
        spark, odd_data, learner=LogisticRegression(maxIter=5), threshold=0.0
    )
    report_pdf = report_df.toPandas().set_index("population")
    assert sorted(report_pdf.index) == ["fit", "held_out"]
    assert report_pdf.users.sum() == run_sql("user_feature_table", odd_data).num_rows
    assert list(report_pdf.tp) == list(report_pdf.positives) and list(
        report_pdf.tp + report_pdf.fp
    ) == list(report_pdf.users)
    assert report_pdf.no_skill_f1.to_numpy() == pytest.approx(
        report_pdf.precision_score / (report_pdf.precision_score + 0.5)
    )


def select_classifier(spark, input_dir, outputs=None, **options):
    scores_df = subscribers.classifier_selection(
        spark, input_dir, outputs and outputs.folder, learner=SMALL_GBT, **options
    )
    return scores_df.toPandas().sort_values(
        ["model", "id_for_vendor"], ignore_index=True
    )


def average_precision(pdf):
    return np.mean(
        [
            pdf.subscriber[pdf.score >= score].mean()
            for score in pdf.score[pdf.subscriber == 1]
        ]
    )


def test_classifier_selection_handles_custom_metric_and_empty_input(
    spark, learnable_data, no_data
):
    identical_candidates = dict.fromkeys(
        ["second", "first"], Candidate(LogisticRegression(maxIter=3))
    )
    scores_pdf = select_classifier(
        spark, learnable_data, candidates=identical_candidates, metric="roc_auc"
    )
    val_pdf = scores_pdf[scores_pdf.is_best & (scores_pdf.split == "val")]
    assert set(val_pdf.model) == {"second"}
    assert val_pdf.val_metric.to_numpy() == pytest.approx(
        area_under_roc(val_pdf.subscriber, val_pdf.score)
    )
    empty_pdf = select_classifier(spark, no_data)
    assert empty_pdf.empty and list(empty_pdf.columns) == list(scores_pdf.columns)
