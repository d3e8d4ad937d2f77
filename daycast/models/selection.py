"""Candidate classifiers and evaluation metrics for model selection."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daycast.functions.metrics import precision_recall_f1
from daycast.models.boosting import Boosting, Learner
from daycast.models.classifier import POSITIVE_WEIGHT
from daycast.models.logistic import build_balanced_logistic
from daycast.operators.curves import DEFAULT_THRESHOLD, RANKING_METRICS, ranking_metrics
from daycast.operators.decisions import count_outcomes

METRICS = (*RANKING_METRICS, "f1", "precision", "recall")


@dataclass(frozen=True)
class Candidate:
    """A learner and its weight for the positive class (subscribers)."""

    learner: Learner
    positive_weight: float = 1


def standard_candidates(
    positives: int, negatives: int, boosting: Learner = Boosting()
) -> dict[str, Candidate]:
    """Return class-balanced logistic regression and random forest candidates, plus gradient-boosted trees."""
    balanced_weight = negatives / positives
    return {
        "logistic": Candidate(build_balanced_logistic(negatives), balanced_weight),
        "forest": Candidate(
            RandomForestClassifier(
                numTrees=100, maxDepth=8, minInstancesPerNode=3, seed=0
            ),
            balanced_weight,
        ),
        "boosted": Candidate(boosting, POSITIVE_WEIGHT),
    }


def measure(scored_df: DataFrame, keys: Sequence[str], metric: str) -> DataFrame:
    """Compute ``metric`` per group, in a column of the same name. F1, precision and recall use a 0.5 threshold."""
    if metric in RANKING_METRICS:
        return ranking_metrics(scored_df, keys).select(*keys, metric)
    outcomes_df = count_outcomes(scored_df, keys, DEFAULT_THRESHOLD)
    return outcomes_df.select(
        *keys, precision_recall_f1()[f"{metric}_score"].alias(metric)
    )
