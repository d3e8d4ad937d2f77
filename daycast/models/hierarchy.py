"""The store forecaster: the category forecast minus a learned store offset."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.columns import CATEGORY, DATE, PROMOTION, SALES, STORE
from daycast.models.boosting import ID_BINS, Boosting, Learner
from daycast.models.hybrid import FORECAST, TREND_FORECAST, HybridModel
from daycast.models.tabular import TabularModel, fit_tabular
from daycast.operators.forecasts import (
    CATEGORY_FORECAST,
    STORE_OFFSET,
    store_residuals,
    with_category_forecast,
    with_store_forecast,
)
from daycast.operators.panel import STORE_CODES, fit_store_codes, with_store_features
from daycast.storage import checkpoint

_ROW_FEATURES = (STORE, CATEGORY, PROMOTION)
OFFSET_FEATURES = (*_ROW_FEATURES, *STORE_CODES)
OFFSET_TREES = Boosting(trees=10, depth=10, learning_rate=0.5, bins=ID_BINS)


def _category_forecasts(model: HybridModel, design: DataFrame) -> DataFrame:
    return model.transform(design).withColumnRenamed(FORECAST, CATEGORY_FORECAST)


@dataclass(frozen=True)
class HierarchyModel:
    """The category model, the store offset model, and the store codes used to train the offset model."""

    category: HybridModel
    store_codes: DataFrame
    offset: TabularModel

    def transform(
        self, panel_df: DataFrame, design: DataFrame, stores_df: DataFrame
    ) -> DataFrame:
        """Forecast the store-level ``panel_df``, given its category-level design table ``design``.

        Rows are dropped if their store is missing from ``stores_df`` or their category has no fitted trend.
        """
        forecast_df = with_category_forecast(
            panel_df, _category_forecasts(self.category, design), [TREND_FORECAST]
        )
        features_df = with_store_features(forecast_df, stores_df, self.store_codes)
        return with_store_forecast(self.offset.predict(features_df, STORE_OFFSET)).drop(
            *STORE_CODES
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.category.save(spark, f"{path}/category")
        self.store_codes.write.parquet(f"{path}/store_codes")
        self.offset.save(spark, f"{path}/offset")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "HierarchyModel":
        return cls(
            HybridModel.load(spark, f"{path}/category"),
            spark.read.parquet(f"{path}/store_codes"),
            TabularModel.load(spark, f"{path}/offset"),
        )


def fit_hierarchy(
    model: HybridModel,
    panel_df: DataFrame,
    design: DataFrame,
    stores_df: DataFrame,
    learner: Learner = OFFSET_TREES,
) -> HierarchyModel:
    """Fit the offsets between store sales in ``panel_df`` and the category ``model``'s predictions on ``design``.

    The offset model has no date feature, so most feature vectors are duplicates. Boosted trees minimize
    squared error, so duplicates can be aggregated into one row with the mean offset, weighted by row count.
    Any other MLlib regressor passed as ``learner`` is trained on the unaggregated rows.
    """
    offsets_df = store_residuals(panel_df, _category_forecasts(model, design)).dropna(
        subset=["residual"]
    )
    if isinstance(learner, Boosting):
        learner = learner.regressor()
        keys = _ROW_FEATURES
        weight_col = "days"
        offsets_df = offsets_df.groupBy(*keys).agg(
            F.avg("residual").alias("residual"), F.count("*").alias(weight_col)
        )
    else:
        keys = (*_ROW_FEATURES, DATE, SALES)
        weight_col = None
        offsets_df = offsets_df.select(*keys, "residual")

    offsets_df = checkpoint(offsets_df)
    codes = fit_store_codes(stores_df, offsets_df)
    train_df = with_store_features(offsets_df, stores_df, codes)
    return HierarchyModel(
        model,
        codes,
        fit_tabular(learner, train_df, OFFSET_FEATURES, "residual", keys, weight_col),
    )
