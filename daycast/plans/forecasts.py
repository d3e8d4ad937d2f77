"""Jobs that fit the sales models and forecast the horizon.

A ``learner`` is a ``Boosting`` or any MLlib regressor; ``order`` is the polynomial order of the category trends.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.columns import CATEGORY, DATE, PROMOTION, ROW_ID, SALES, STORE
from daycast.models.boosting import Learner
from daycast.models.first_stages import PolynomialStage
from daycast.models.hierarchy import OFFSET_TREES, HierarchyModel, fit_hierarchy
from daycast.models.hybrid import (
    FORECAST,
    RESIDUAL_FORECAST,
    RESIDUAL_TREES,
    TREND_FORECAST,
    HybridModel,
    fit_hybrid,
    fit_linear_hybrid,
)
from daycast.models.trend import fit_trend
from daycast.operators.forecasts import CATEGORY_FORECAST, STORE_FORECAST, STORE_OFFSET
from daycast.operators.history import SalesHistory
from daycast.operators.panel import TREND, with_future_trend, with_residual_features
from daycast.operators.rows import constant_table
from daycast.plans import job
from daycast.plans.sales import sales_history
from daycast.sources.outputs import Outputs, UpsertTable
from daycast.sources.sales_store import SalesDelivery
from daycast.sources.tables import read_table

_CATEGORY_COLUMNS = (CATEGORY, DATE, TREND_FORECAST, RESIDUAL_FORECAST, FORECAST)
STORE_COLUMNS = (
    ROW_ID,
    STORE,
    CATEGORY,
    DATE,
    CATEGORY_FORECAST,
    STORE_OFFSET,
    STORE_FORECAST,
)


@job
def trend_fit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a linear trend to each category's daily sales and return the fitted value and residual for every day.

    Saves the per-category coefficients as ``trend_model``.
    """
    daily_sales = sales_history(spark, input_dir).series.dropna(subset=[SALES])
    model = fit_trend(daily_sales)
    model.save(Outputs(spark, output_dir).path("trend_model"))
    intercept = F.get("coefficients", 0)
    slope = F.zeroifnull(F.get("coefficients", 1))
    fitted = intercept + slope * F.col(TREND)
    trend_exprs = {
        "intercept": intercept,
        "slope": slope,
        "fitted": fitted,
        "residual": F.col(SALES) - fitted,
    }
    return (
        daily_sales.join(model.table, CATEGORY)
        .withColumns(trend_exprs)
        .select(CATEGORY, DATE, TREND, SALES, *trend_exprs)
    )


@job
def polynomial_trend_forecast(
    spark: SparkSession, input_dir: str, *, order: int = 2
) -> DataFrame:
    """Extrapolate each category's polynomial trend over the forecast horizon."""
    history = sales_history(spark, input_dir)
    model = fit_trend(history.series, order)
    future = history.future_series(read_table(spark, input_dir, "sales_horizon"))
    degrees = model.table.select(CATEGORY, (F.size("coefficients") - 1).alias("degree"))
    forecast = model.transform(future.join(degrees, CATEGORY), FORECAST)
    return forecast.select(CATEGORY, DATE, TREND, "degree", FORECAST)


@job
def linear_hybrid_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast each category from its trend plus weekday and promotion effects, as a baseline for the tree models."""
    history = sales_history(spark, input_dir)
    future = history.future_series(read_table(spark, input_dir, "sales_horizon"))
    forecast = fit_linear_hybrid(history.series).transform(future)
    return forecast.dropna(subset=[FORECAST]).select(*_CATEGORY_COLUMNS)


@job
def hybrid_fit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    learner: Learner = RESIDUAL_TREES,
    order: int = 1,
) -> DataFrame:
    """Fit the category model and return the in-sample predictions of its trend and residual stages.

    Saves ``category_model``.
    """
    history = sales_history(spark, input_dir)
    features = with_residual_features(history.series, history.tiers()).dropna(
        subset=[SALES]
    )
    model = fit_hybrid(features, learner, PolynomialStage(order))
    model.save(spark, Outputs(spark, output_dir).path("category_model"))
    return model.transform(features).select(
        CATEGORY,
        DATE,
        SALES,
        F.col(TREND_FORECAST).alias("trend_value"),
        (F.col(SALES) - F.col(TREND_FORECAST)).alias("trend_residual"),
        F.col(RESIDUAL_FORECAST).alias("residual_fit"),
        F.col(FORECAST).alias("fitted"),
    )


@job(stores_result=True)
def hybrid_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    learner: Learner = RESIDUAL_TREES,
    order: int = 1,
    reuse_dir: str | None = None,
) -> DataFrame:
    """Forecast each category's mean daily sales over the horizon. Categories without history get a null forecast.

    Writes ``category_forecasts`` and saves ``category_model`` with the ``sales_tiers`` it requires.
    Set ``reuse_dir`` to a previous run's output directory to apply that run's model instead of fitting one.
    """
    outputs = Outputs(spark, output_dir)
    history = sales_history(spark, input_dir)
    if reuse_dir:
        model_folder = Outputs(spark, reuse_dir)
        tiers = model_folder.read("sales_tiers")
        model = HybridModel.load(spark, model_folder.path("category_model"))
    else:
        tiers = history.tiers()
        model = fit_hybrid(
            with_residual_features(history.series, tiers),
            learner,
            PolynomialStage(order),
        )
        model.save(spark, outputs.path("category_model"))
        outputs.write("sales_tiers", tiers)

    future = with_residual_features(
        history.future_series(read_table(spark, input_dir, "sales_horizon")), tiers
    )
    return outputs.write(
        "category_forecasts", model.transform(future).select(*_CATEGORY_COLUMNS)
    )


@job(stores_result=True)
def hierarchy_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    category_learner: Learner = RESIDUAL_TREES,
    store_learner: Learner = OFFSET_TREES,
    order: int = 1,
    reuse_dir: str | None = None,
) -> DataFrame:
    """Forecast every horizon row of a known store as its category's forecast minus the store's offset.

    Writes ``store_forecasts`` and saves ``store_model`` (all three stages and the store codes) with
    the ``sales_tiers`` and ``trend_index`` it requires. ``reuse_dir`` works as in ``hybrid_forecast``.
    """
    outputs = Outputs(spark, output_dir)
    history = sales_history(spark, input_dir)
    stores = read_table(spark, input_dir, "stores")
    horizon = read_table(spark, input_dir, "sales_horizon")
    if not reuse_dir:
        _save_store_model(
            outputs, history, stores, category_learner, store_learner, order
        )
    forecasts = _apply_store_model(
        Outputs(spark, reuse_dir or outputs.folder), history, horizon, stores
    )
    return outputs.write("store_forecasts", forecasts.select(*STORE_COLUMNS))


@job(stores_result=True)
def sales_delivery_to_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    delivery_no: int = 1,
    category_learner: Learner = RESIDUAL_TREES,
    store_learner: Learner = OFFSET_TREES,
    order: int = 1,
) -> DataFrame:
    """Merge a delivery into the stored history and plan, refit, and forecast every planned day from the saved model.

    Successive deliveries share one ``output_dir``, as in ``merge_sales_delivery``. Each adds a revision to
    ``stored_sales``, ``stored_plan``, ``rejected_lines``, ``store_forecasts`` and the ``saved_models`` registry, which
    records its model directory. A rerun skips completed steps.
    """
    outputs = Outputs(spark, output_dir)
    stores = read_table(spark, input_dir, "stores")
    delivery = SalesDelivery.accept(
        read_table(spark, input_dir, "sales_csv_lines"), outputs, delivery_no
    )
    history = SalesHistory(
        delivery.merge_into_history(read_table(spark, input_dir, "sales_history"))
    )
    plan = delivery.merge_into_plan(read_table(spark, input_dir, "sales_horizon"))

    # Register the model only after it is fully saved, so an interrupted save cannot block a rerun.
    registry = UpsertTable(outputs.path("saved_models"), ["delivery_no"])
    registry_schema = "delivery_no int, folder string"
    if not registry.has_revision(spark, delivery_no):
        model_path = f"models/{delivery_no}-{uuid.uuid4().hex}"
        _save_store_model(
            Outputs(spark, outputs.path(model_path)),
            history,
            stores,
            category_learner,
            store_learner,
            order,
        )
        registry.upsert(
            constant_table(spark, [(delivery_no, model_path)], registry_schema),
            delivery_no,
        )
    model_folder = Outputs(
        spark,
        outputs.path(
            registry.revision_rows(spark, [delivery_no], registry_schema).first().folder
        ),
    )

    keys = [STORE, CATEGORY, DATE]
    value_cols = [
        PROMOTION,
        TREND_FORECAST,
        CATEGORY_FORECAST,
        STORE_OFFSET,
        STORE_FORECAST,
    ]
    forecasts = _apply_store_model(model_folder, history, plan, stores).select(
        *keys, *value_cols
    )
    return UpsertTable(outputs.path("store_forecasts"), keys).upsert(
        forecasts, delivery_no
    )


def _save_store_model(
    model_folder: Outputs,
    history: SalesHistory,
    stores: DataFrame,
    category_learner: Learner,
    store_learner: Learner,
    order: int,
) -> None:
    tiers = history.tiers()
    features = with_residual_features(history.series, tiers)
    category_model = fit_hybrid(features, category_learner, PolynomialStage(order))
    fit_hierarchy(category_model, history.rows, features, stores, store_learner).save(
        model_folder.spark, model_folder.path("store_model")
    )
    model_folder.write_all(sales_tiers=tiers, trend_index=history.dates)


def _apply_store_model(
    model_folder: Outputs, history: SalesHistory, horizon: DataFrame, stores: DataFrame
) -> DataFrame:
    """Forecast with the saved model, advancing its trend index by the days added to the history since training."""
    train_end, n_train_days = (
        model_folder.read("trend_index").agg(F.max(DATE), F.count("*")).first()
    )
    trend_offset = n_train_days + history.dates.filter(F.col(DATE) > train_end).count()
    future = with_future_trend(history.future_days(horizon), trend_offset)
    model = HierarchyModel.load(model_folder.spark, model_folder.path("store_model"))
    return model.transform(
        history.selling(horizon),
        with_residual_features(future, model_folder.read("sales_tiers")),
        stores,
    )
