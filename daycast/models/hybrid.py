"""The category forecaster: a trend per category, plus one pooled model of the trend residuals.

The two are complementary: trees cannot extrapolate, and linear trends do not capture weekday or promotion effects.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.columns import CATEGORY, DATE, PROMOTION, SALES
from daycast.functions.dates import CALENDAR_FIELDS, calendar_features
from daycast.models.boosting import ID_BINS, Boosting, Learner
from daycast.models.first_stages import (
    FirstStage,
    FittedStage,
    PolynomialStage,
    load_stage,
)
from daycast.models.tabular import TabularModel, fit_tabular
from daycast.models.trend import TrendModel, fit_trend
from daycast.operators.panel import TIER

RESIDUAL_FEATURES = (CATEGORY, PROMOTION, *CALENDAR_FIELDS, TIER)

TREND_FORECAST = "trend_forecast"
RESIDUAL_FORECAST = "residual_forecast"
FORECAST = "forecast"

# Separating categories by id requires deep trees and one bin per id, rather than many trees.
RESIDUAL_TREES = Boosting(trees=8, depth=8, bins=ID_BINS)

_MIN_LEAF_ROWS = 5


def _combine_forecasts(df: DataFrame) -> DataFrame:
    residual = F.when(F.col(TREND_FORECAST).isNotNull(), F.col(RESIDUAL_FORECAST))
    return df.withColumns(
        {
            RESIDUAL_FORECAST: residual,
            FORECAST: F.col(TREND_FORECAST) + F.col(RESIDUAL_FORECAST),
        }
    )


def _trend_residuals(series_df: DataFrame, trend: FittedStage) -> DataFrame:
    trend_df = trend.transform(series_df.dropna(subset=[SALES]), TREND_FORECAST)
    return trend_df.withColumn("residual", F.col(SALES) - F.col(TREND_FORECAST))


@dataclass(frozen=True)
class HybridModel:
    """The per-category trends and the pooled residual model."""

    trend: FittedStage
    residual: TabularModel

    def transform(self, design: DataFrame) -> DataFrame:
        """Add trend and residual forecasts and their sum, ``forecast``. All are null for categories without a trend."""
        trend_df = self.trend.transform(design, TREND_FORECAST)
        return _combine_forecasts(self.residual.predict(trend_df, RESIDUAL_FORECAST))

    def save(self, spark: SparkSession, path: str) -> None:
        self.trend.save(f"{path}/trend")
        self.residual.save(spark, f"{path}/residual")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "HybridModel":
        return cls(
            load_stage(spark, f"{path}/trend"),
            TabularModel.load(spark, f"{path}/residual"),
        )


def fit_hybrid(
    design: DataFrame,
    learner: Learner = RESIDUAL_TREES,
    first_stage: FirstStage = PolynomialStage(),
    covariates: Sequence[str] = (),
) -> HybridModel:
    """Fit both stages on the rows with non-null sales. ``covariates`` are extra features for the residual model."""
    if SALES in covariates:
        raise ValueError("The sales cannot be a covariate of themselves.")
    trend = first_stage.fit(design)
    if isinstance(learner, Boosting):
        learner = learner.regressor(_MIN_LEAF_ROWS)
    residuals_df = _trend_residuals(design, trend)
    features = (*RESIDUAL_FEATURES, *covariates)
    return HybridModel(
        trend,
        fit_tabular(learner, residuals_df, features, "residual", [CATEGORY, DATE]),
    )


@dataclass(frozen=True)
class LinearHybridModel:
    """A baseline that models residuals with one intercept per weekday (Monday first) and a shared promotion slope."""

    trend: TrendModel
    weekday_effects: tuple[float, ...]
    promotion_slope: float

    def transform(self, series_df: DataFrame) -> DataFrame:
        """Add the same three columns as ``HybridModel.transform``."""
        weekday_effect = F.element_at(
            F.lit(list(self.weekday_effects)), calendar_features(DATE)["day_of_week"]
        )
        effect = weekday_effect + self.promotion_slope * F.zeroifnull(PROMOTION)
        return _combine_forecasts(
            self.trend.transform(series_df, TREND_FORECAST).withColumn(
                RESIDUAL_FORECAST, effect
            )
        )


def fit_linear_hybrid(series_df: DataFrame) -> LinearHybridModel:
    """Fit the baseline in closed form from per-weekday moments. Unidentifiable effects default to 0."""
    trend = fit_trend(series_df)
    promotion = F.zeroifnull(PROMOTION)
    promotion_varies = F.min(promotion) < F.max(promotion)
    weekday_stats = (
        _trend_residuals(series_df, trend)
        .groupBy(F.weekday(DATE).alias("weekday"))
        .agg(
            F.avg(promotion).alias("promotion"),
            F.avg("residual").alias("residual"),
            F.when(promotion_varies, F.regr_sxx("residual", promotion))
            .otherwise(0.0)
            .alias("xx"),
            F.when(promotion_varies, F.regr_sxy("residual", promotion))
            .otherwise(0.0)
            .alias("xy"),
        )
        .collect()
    )
    total_sxx = sum(row.xx for row in weekday_stats)
    slope = sum(row.xy for row in weekday_stats) / total_sxx if total_sxx else 0.0
    effects = {
        row.weekday: row.residual - slope * row.promotion for row in weekday_stats
    }
    return LinearHybridModel(
        trend, tuple(effects.get(weekday, 0.0) for weekday in range(7)), slope
    )
