"""Fit and apply MLlib models on named feature columns."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.functions.expressions import as_column
from daycast.functions.numeric import finite_or_null
from daycast.models.packed_boosting import compute_bin_thresholds, can_pack, fit_packed
from daycast.operators.encoding import SCALING_SCHEMA
from daycast.operators.rows import constant_table
from daycast.storage import checkpoint, exists, scratch_tables

# Sentinel for missing feature values. Counts and category codes start at 0, so a tree split can isolate it.
MISSING = -1.0

# One (name, mean, scale) tuple per standardized feature.
Scaling = tuple[tuple[str, float | None, float | None], ...]

# Iterative learners run hundreds of short jobs, so scale both task count and task size with the data, up to a size cap.
_SINGLE_TASK_ROWS = 4_000
_MAX_ROWS_PER_TASK = 1_000_000

# Minimum row count for fitting boosted regressors on packed rows. Below it, MLlib's shorter jobs are faster.
MIN_PACKED_ROWS_KEY = "spark.daycast.minPackedRows"
DEFAULT_MIN_PACKED_ROWS = 500_000
# Each task shuffles its own histograms, so beyond this task count, increase partition size before adding tasks.
_PACKED_TASKS = 24
_MAX_PACKED_ROWS_PER_TASK = 3_000_000

_FEATURES = "_features"
_TARGET = "_target"
_WEIGHT = "_weight"
_OUTPUT = "_output"
_OUTPUT_PARAMS = ("predictionCol", "rawPredictionCol", "probabilityCol")


def model_input(feature: str) -> Column:
    """Cast a feature to float and fill missing values. Single precision masks rounding noise from parallel sums."""
    return F.nanvl(
        F.coalesce(F.col(feature).cast("float"), F.lit(MISSING)), F.lit(MISSING)
    )


def _inputs(features: Sequence[str], scaling: Scaling) -> list[Column]:
    """Build the model input columns. Missing values of standardized features are imputed with 0, their mean."""
    scaled = {
        name: F.zeroifnull(
            ((finite_or_null(name) - F.lit(mean)) / F.lit(scale)).cast("float")
        )
        for name, mean, scale in scaling
    }
    return [scaled.get(name, model_input(name)) for name in features]


def _feature_vector(features: Sequence[str], scaling: Scaling) -> Column:
    return array_to_vector(F.array(*_inputs(features, scaling)))


@dataclass(frozen=True)
class TabularModel:
    """A fitted MLlib model with its ordered feature columns and standardization parameters."""

    features: tuple[str, ...]
    fitted: Model
    scaling: Scaling = ()

    def inputs(self) -> Column:
        """Return the preprocessed features as an array column."""
        return F.array(*_inputs(self.features, self.scaling)).cast("array<double>")

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted value or class as ``output_col``."""
        return self._run(df, "predictionCol").withColumnRenamed(_OUTPUT, output_col)

    def probability(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the probability of class 1, or the predicted class if the model does not output probabilities."""
        if not self.fitted.hasParam("probabilityCol"):
            return self.predict(df, output_col)
        positive_probability = F.zeroifnull(F.get(vector_to_array(_OUTPUT), 1))
        return self._run(df, "probabilityCol").select(
            *df.columns, positive_probability.alias(output_col)
        )

    def _run(self, df: DataFrame, output_param: str) -> DataFrame:
        """Compute only the requested output. MLlib skips outputs whose column name is empty."""
        supported_params = [
            name for name in _OUTPUT_PARAMS if self.fitted.hasParam(name)
        ]
        param_map = {
            self.fitted.getParam(name): _OUTPUT if name == output_param else ""
            for name in supported_params
        }
        param_map[self.fitted.getParam("featuresCol")] = _FEATURES
        assembled_df = df.withColumn(
            _FEATURES, _feature_vector(self.features, self.scaling)
        )
        return self.fitted.transform(assembled_df, param_map).drop(_FEATURES)

    def save(self, spark: SparkSession, path: str) -> None:
        # A pipeline records the class of each stage, so any model type can be reloaded.
        PipelineModel([self.fitted]).save(f"{path}/mllib")
        constant_table(
            spark, [(list(self.features),)], "features array<string>"
        ).write.json(f"{path}/features")
        if self.scaling:
            constant_table(spark, self.scaling, SCALING_SCHEMA).write.parquet(
                f"{path}/scaling"
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TabularModel":
        (features,) = spark.read.json(
            f"{path}/features", schema="features array<string>"
        ).first()
        scaling = (
            spark.read.parquet(f"{path}/scaling").collect()
            if exists(spark, f"{path}/scaling")
            else []
        )
        return cls(
            tuple(features),
            PipelineModel.load(f"{path}/mllib").stages[0],
            tuple(map(tuple, scaling)),
        )


def fit_tabular(
    learner: Estimator,
    df: DataFrame,
    features: Sequence[str],
    target: Column | str,
    keys: Sequence[str],
    weight: Column | str | None = None,
    scaling: Scaling = (),
) -> TabularModel:
    """Fit any MLlib classifier or regressor.

    MLlib's sampling depends on partitioning and row order. Both are therefore derived only from the unique ``keys``
    and the row count, so the model is independent of input order and cluster size.
    """
    inputs = {
        f"{_FEATURES}_{index}": column
        for index, column in enumerate(_inputs(features, scaling))
    }
    target_and_weight = {_TARGET: as_column(target).cast("float")}
    if weight is not None:
        target_and_weight[_WEIGHT] = as_column(weight).cast("double")
    train_df = df.withColumns(inputs | target_and_weight).select(
        *keys, *inputs, *target_and_weight
    )
    if not can_pack(learner):
        return TabularModel(
            tuple(features),
            _fit_vectors(learner, checkpoint(train_df), list(inputs), keys),
            scaling,
        )

    with scratch_tables(df.sparkSession, release_shuffles=False) as materialize:
        train_df, min_packed_rows = materialize(train_df), int(
            df.sparkSession.conf.get(MIN_PACKED_ROWS_KEY, str(DEFAULT_MIN_PACKED_ROWS))
        )
        fit = _fit_blocks if train_df.count() >= min_packed_rows else _fit_vectors
        return TabularModel(
            tuple(features), fit(learner, train_df, list(inputs), keys), scaling
        )


def _fit_vectors(
    learner: Estimator, rows: DataFrame, inputs: Sequence[str], keys: Sequence[str]
) -> Model:
    columns = {
        _FEATURES: array_to_vector(F.array(*inputs)),
        _TARGET: F.col(_TARGET).cast("double"),
    }
    param_map = {
        learner.getParam("featuresCol"): _FEATURES,
        learner.getParam("labelCol"): _TARGET,
    }
    if _WEIGHT in rows.columns:
        param_map[learner.getParam("weightCol")] = _WEIGHT
    return learner.fit(
        _repartition_and_sort(rows, _task_count(rows.count()), keys)
        .withColumns(columns)
        .drop(*inputs),
        param_map,
    )


def _fit_blocks(
    learner: Estimator, rows: DataFrame, inputs: Sequence[str], keys: Sequence[str]
) -> Model:
    row_count = rows.count()
    num_partitions = min(
        _task_count(row_count),
        _PACKED_TASKS
        * math.ceil(row_count / (_PACKED_TASKS * _MAX_PACKED_ROWS_PER_TASK)),
    )
    thresholds = compute_bin_thresholds(
        rows,
        inputs,
        _WEIGHT if _WEIGHT in rows.columns else None,
        keys,
        learner.getMaxBins(),
    )
    return fit_packed(
        learner, _repartition_and_sort(rows, num_partitions, keys), thresholds
    )


def _repartition_and_sort(
    rows: DataFrame, num_partitions: int, keys: Sequence[str]
) -> DataFrame:
    return (
        rows.repartition(num_partitions, *keys).sortWithinPartitions(*keys).drop(*keys)
    )


def _task_count(row_count: int) -> int:
    if row_count == 0:
        raise ValueError("There are no rows to fit a model on.")
    return math.ceil(
        max(math.sqrt(row_count / _SINGLE_TASK_ROWS), row_count / _MAX_ROWS_PER_TASK)
    )
