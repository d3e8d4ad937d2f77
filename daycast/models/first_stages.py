"""First stages of the category model: per-category models whose residuals are used to train the trees."""

import copy
import pickle
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from daycast.columns import CATEGORY, DATE, SALES
from daycast.models.trend import TrendModel, fit_annual_trend, fit_trend
from daycast.operators.panel import TREND
from daycast.storage import checkpoint


class FittedStage(Protocol):
    def transform(self, series_df: DataFrame, output_col: str) -> DataFrame:
        """Add the stage's prediction as ``output_col``; null for categories without a fitted model."""

    def save(self, path: str) -> None:
        """Write the stage as one Parquet table."""


class FirstStage(Protocol):
    def fit(self, series_df: DataFrame) -> FittedStage:
        """Fit one model per category on the rows with non-null sales."""


class Regressor(Protocol):
    """A single-node regressor with a scikit-learn-style interface."""

    def fit(self, features: np.ndarray, target: np.ndarray) -> object: ...

    def predict(self, features: np.ndarray) -> np.ndarray: ...


@dataclass(frozen=True)
class PolynomialStage:
    """A least-squares polynomial in the time index."""

    order: int = 1

    def fit(self, series_df: DataFrame) -> TrendModel:
        return fit_trend(series_df, self.order)


@dataclass(frozen=True)
class AnnualStage:
    """A linear trend plus one annual harmonic. Categories with fewer than ``min_days`` days get only the trend."""

    min_days: int = 365

    def fit(self, series_df: DataFrame) -> TrendModel:
        return fit_annual_trend(series_df, self.min_days)


@dataclass(frozen=True)
class FittedRegressors:
    """A pickled ``regressor`` and its input ``features`` for each category. Only load tables from trusted sources."""

    table: DataFrame

    def transform(self, series_df: DataFrame, output_col: str) -> DataFrame:
        def predict(rows: pa.Table, models: pa.Table) -> pa.Table:
            predictions = pa.nulls(len(rows), pa.float64())
            if len(rows) and len(models):
                (model,) = models.to_pylist()
                inputs = rows.select(model["features"]).to_pandas().to_numpy(float)
                predictions = pa.array(
                    pickle.loads(model["regressor"]).predict(inputs), pa.float64()
                )
            return rows.append_column(output_col, predictions)

        schema = StructType([*series_df.schema, StructField(output_col, DoubleType())])
        models_df = self.table.select(
            F.col(CATEGORY).alias("fitted_category"), "features", "regressor"
        )
        return (
            series_df.groupBy(CATEGORY)
            .cogroup(models_df.groupBy("fitted_category"))
            .applyInArrow(predict, schema)
        )

    def save(self, path: str) -> None:
        self.table.write.parquet(path)


@dataclass(frozen=True)
class PerCategoryStage:
    """Fits a copy of any regressor per category on the executors. Group size is bounded by the number of dates."""

    regressor: Regressor
    features: Sequence[str] = (TREND,)

    def fit(self, series_df: DataFrame) -> FittedRegressors:
        regressor = self.regressor
        features = list(self.features)

        def fit_category(pdf: pd.DataFrame) -> pd.DataFrame:
            model = copy.deepcopy(regressor)
            pdf = pdf.sort_values(DATE)
            model.fit(pdf[features].to_numpy(float), pdf[SALES].to_numpy())
            return pd.DataFrame(
                [(pdf[CATEGORY].iloc[0], features, cloudpickle.dumps(model))]
            )

        train_df = series_df.dropna(subset=[SALES]).select(
            CATEGORY, DATE, SALES, *features
        )
        schema = f"{CATEGORY} bigint, features array<string>, regressor binary"
        return FittedRegressors(
            checkpoint(train_df.groupBy(CATEGORY).applyInPandas(fit_category, schema))
        )


def build_named_stages(
    orders: Sequence[int], include_annual: bool = True
) -> dict[str, FirstStage]:
    """Return polynomial stages of the given orders keyed by name, optionally followed by the annual stage."""
    names = {0: "constant", 1: "linear", 2: "quadratic", 3: "cubic"}
    stages = {
        names.get(order, f"order_{order}"): PolynomialStage(order) for order in orders
    }
    return {**stages, "annual": AnnualStage()} if include_annual else stages


def load_stage(spark: SparkSession, path: str) -> FittedStage:
    """Load a saved stage as ``FittedRegressors`` or ``TrendModel``, depending on its schema."""
    stage_df = spark.read.parquet(path)
    return (
        FittedRegressors(stage_df)
        if "regressor" in stage_df.columns
        else TrendModel.load(spark, path)
    )
