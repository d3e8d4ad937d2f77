"""Gradient-boosted tree hyperparameters, shared by the classifier and the forecasters."""

from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor

# Large enough for one bin per category id. Lower-cardinality features use only as many bins as they have values.
ID_BINS = 4096


@dataclass(frozen=True)
class Boosting:
    """GBT hyperparameters. A feature with more distinct values than ``bins`` is split only at quantile boundaries."""

    trees: int = 100
    depth: int = 6
    learning_rate: float = 0.3
    bins: int = 32

    def classifier(self) -> GBTClassifier:
        return GBTClassifier(**self._parameters())

    def regressor(self, min_leaf_rows: int = 1) -> GBTRegressor:
        return GBTRegressor(minInstancesPerNode=min_leaf_rows, **self._parameters())

    def _parameters(self) -> dict:
        tree_params = {
            "maxIter": self.trees,
            "maxDepth": self.depth,
            "maxBins": self.bins,
        }
        return {**tree_params, "stepSize": self.learning_rate, "seed": 0}


# GBT hyperparameters, or any MLlib estimator suited to the task.
Learner = Estimator | Boosting
