"""Jobs that backtest the models on held-out days and evaluate the planners' forecasts against actual sales."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.columns import CATEGORY, DATE, PROMOTION, ROW_ID, SALES, SPLIT, STORE
from daycast.functions.expressions import alias_columns
from daycast.functions.metrics import forecast_errors
from daycast.models.boosting import Learner
from daycast.models.first_stages import FirstStage, PolynomialStage, build_named_stages
from daycast.models.hierarchy import OFFSET_TREES, fit_hierarchy
from daycast.models.hybrid import FORECAST, RESIDUAL_TREES, TREND_FORECAST, fit_hybrid
from daycast.models.trend import fit_trend, rolling_origin_errors
from daycast.operators import forecasts, panel
from daycast.operators.forecasts import CATEGORY_FORECAST, STORE_FORECAST
from daycast.operators.history import SalesHistory
from daycast.operators.joins import broadcast_if_small
from daycast.operators.ordering import with_row_number
from daycast.operators.rows import constant_table
from daycast.operators.splits import time_split
from daycast.plans import job
from daycast.plans.forecasts import STORE_COLUMNS
from daycast.plans.sales import sales_history
from daycast.session import run_concurrently
from daycast.sources.outputs import Outputs
from daycast.sources.tables import read_table
from daycast.storage import checkpoint, stored

TRAIN_END = date(2017, 5, 31)
VAL_START = date(2017, 6, 1)

MONTH_ENDS = (
    date(2016, 12, 31),
    date(2017, 1, 31),
    date(2017, 2, 28),
    date(2017, 3, 31),
    date(2017, 4, 30),
    date(2017, 5, 31),
)


def _read_planner_forecasts(spark: SparkSession, input_dir: str) -> DataFrame:
    return forecasts.clean_forecasts(read_table(spark, input_dir, "forecast_log"))


def _build_split_features(
    history: SalesHistory, train_end: date, val_start: date
) -> DataFrame:
    """Add features and ``split`` to days with non-null sales. Tiers use only training days to avoid leakage."""
    daily_sales = history.series.dropna(subset=[SALES])
    return time_split(
        panel.with_residual_features(daily_sales, history.tiers(train_end)),
        train_end,
        val_start,
    )


def _actual_vs_predicted(predictions: DataFrame, *extra_cols: str) -> DataFrame:
    """Select actual sales and predictions, as ``fitted`` on training days and ``forecast`` on validation days."""
    return predictions.select(
        CATEGORY,
        DATE,
        *extra_cols,
        SPLIT,
        F.col(SALES).alias("actual"),
        F.when(F.col(SPLIT) == "train", F.col(FORECAST)).alias("fitted"),
        F.when(F.col(SPLIT) == "val", F.col(FORECAST)).alias(FORECAST),
    )


@job
def actual_fit_forecast(
    spark: SparkSession,
    input_dir: str,
    *,
    train_end: date = TRAIN_END,
    val_start: date = VAL_START,
) -> DataFrame:
    """Compare each category's sales with its linear trend, fitted on training days and extrapolated beyond them.

    ``category_no`` numbers the categories for pagination.
    """
    daily_sales = time_split(
        sales_history(spark, input_dir).series.dropna(subset=[SALES]),
        train_end,
        val_start,
    )
    model = fit_trend(daily_sales.filter(F.col(SPLIT) == "train"))
    category_index = with_row_number(
        daily_sales.select(CATEGORY).distinct(), "category_no", [CATEGORY]
    )
    return _actual_vs_predicted(
        model.transform(daily_sales, FORECAST).join(
            broadcast_if_small(category_index), CATEGORY
        ),
        "category_no",
    )


@job
def sales_forecast_backtest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    train_end: date = TRAIN_END,
    val_start: date = VAL_START,
    learner: Learner = RESIDUAL_TREES,
    order: int = 1,
) -> DataFrame:
    """Fit the category model on data through ``train_end`` and evaluate it per category and split.

    ``trend_mse`` is the error of the trend-only baseline, which the full model should beat. Writes
    ``pruning_loss``, and ``daily_forecasts`` with the actual, fitted and forecast values.
    """
    history = sales_history(spark, input_dir)
    features = _build_split_features(history, train_end, val_start)
    model = fit_hybrid(
        features.filter(F.col(SPLIT) == "train"), learner, PolynomialStage(order)
    )
    written = Outputs(spark, output_dir).write_all(
        daily_forecasts=_actual_vs_predicted(
            model.transform(features).dropna(subset=[TREND_FORECAST]), TREND_FORECAST
        ),
        pruning_loss=panel.pair_removal_loss(history.raw, history.zero_pairs),
    )
    return (
        written["daily_forecasts"]
        .groupBy(CATEGORY, SPLIT)
        .agg(
            F.count("*").alias("n_days"),
            forecast_errors("actual", TREND_FORECAST)["mse"].alias("trend_mse"),
            *alias_columns(forecast_errors("actual", F.coalesce("fitted", FORECAST))),
        )
    )


@job
def trend_model_search(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    candidates: Mapping[str, FirstStage] | None = None,
    orders: Sequence[int] = (1, 2, 3),
    train_end: date = TRAIN_END,
    val_start: date = VAL_START,
    learner: Learner = RESIDUAL_TREES,
) -> DataFrame:
    """Backtest the category model with each candidate first stage and report validation errors per category.

    ``candidates`` defaults to polynomials of the given ``orders`` and a linear trend with yearly seasonality. Selects
    the lowest pooled validation MSE, breaking ties by candidate order. Writes ``validation_forecasts`` and saves the best
    model, refitted on all data, as ``category_model`` with its ``sales_tiers``, for ``reuse_dir`` in ``hybrid_forecast``.
    """
    outputs = Outputs(spark, output_dir)
    history = sales_history(spark, input_dir)
    features, candidates = stored(
        _build_split_features(history, train_end, val_start)
    ), candidates or build_named_stages(orders)

    def backtest(name: str) -> DataFrame:
        model = fit_hybrid(
            features.filter(F.col(SPLIT) == "train"), learner, candidates[name]
        )
        predictions = model.transform(features.filter(F.col(SPLIT) == "val")).dropna(
            subset=[TREND_FORECAST]
        )
        return predictions.select(
            F.lit(name).alias("first_stage"),
            CATEGORY,
            DATE,
            SALES,
            TREND_FORECAST,
            FORECAST,
        )

    val_forecasts = reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(backtest, name) for name in candidates]),
    )
    val_forecasts = outputs.write("validation_forecasts", val_forecasts)
    error_exprs = forecast_errors(SALES, FORECAST)
    pooled_mse = dict(
        val_forecasts.groupBy("first_stage").agg(error_exprs["mse"]).collect()
    )
    # Round so that floating-point noise from parallel sums cannot break ties between stages that fit the same curve.
    best_name = min(
        candidates, key=lambda name: float(f"{pooled_mse.get(name, 0):.12g}")
    )

    tiers = outputs.write("sales_tiers", history.tiers())
    best_model = fit_hybrid(
        panel.with_residual_features(history.series, tiers),
        learner,
        candidates[best_name],
    )
    best_model.save(spark, outputs.path("category_model"))

    report = val_forecasts.groupBy("first_stage", CATEGORY).agg(
        F.count("*").alias("n_days"),
        forecast_errors(SALES, TREND_FORECAST)["mse"].alias("trend_mse"),
        *alias_columns(error_exprs, ["mse", "mae", "bias"]),
    )
    summary_rows = [(name, mse, name == best_name) for name, mse in pooled_mse.items()]
    schema = "first_stage string, pooled_mse double, is_best boolean"
    return report.join(constant_table(spark, summary_rows, schema), "first_stage")


@job
def covariate_backtest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    covariate_tables: Sequence[str] = (),
    train_end: date = TRAIN_END,
    val_start: date = VAL_START,
    learner: Learner = RESIDUAL_TREES,
    order: int = 1,
) -> DataFrame:
    """Forecast the validation days with and without extra covariates to measure their effect on accuracy.

    The covariates are ``n_stores`` (number of reporting stores), ``planned`` (the planners' forecast) and every numeric
    column of the Parquet tables at ``covariate_tables``, averaged per category and day. Writes ``covariate_errors``
    with each category's errors for both forecasts.
    """
    history = sales_history(spark, input_dir)
    coverage = panel.store_coverage(history.rows)
    planned = _read_planner_forecasts(spark, input_dir).withColumnRenamed(
        CATEGORY_FORECAST, "planned"
    )
    base_features = _build_split_features(history, train_end, val_start)
    extra_tables = map(spark.read.parquet, covariate_tables)
    features = stored(
        reduce(panel.with_covariates, [coverage, planned, *extra_tables], base_features)
    )
    covariates = features.columns[len(base_features.columns) :]

    fit = partial(
        fit_hybrid,
        features.filter(F.col(SPLIT) == "train"),
        learner,
        PolynomialStage(order),
    )
    base_model, full_model = run_concurrently(spark, [fit, partial(fit, covariates)])
    base_predictions = base_model.transform(
        features.filter(F.col(SPLIT) == "val")
    ).dropna(subset=[TREND_FORECAST])
    forecast_exprs = {
        "base_forecast": F.col(FORECAST),
        "full_forecast": F.col(TREND_FORECAST) + F.col("full_residual"),
    }
    comparison = full_model.residual.predict(
        base_predictions, "full_residual"
    ).withColumn("n_stores", F.col("n_stores").cast("bigint"))
    comparison = checkpoint(
        comparison.select(
            CATEGORY,
            DATE,
            SALES,
            PROMOTION,
            *covariates,
            TREND_FORECAST,
            *alias_columns(forecast_exprs),
        )
    )

    unpivoted = comparison.unpivot(
        [CATEGORY, SALES], list(forecast_exprs), "model", FORECAST
    )
    errors = unpivoted.groupBy(CATEGORY, "model").agg(
        *alias_columns(forecast_errors(SALES, FORECAST))
    )
    Outputs(spark, output_dir).write("covariate_errors", errors)
    return comparison


@job
def store_forecast_backtest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    train_end: date = TRAIN_END,
    val_start: date = VAL_START,
    category_learner: Learner = RESIDUAL_TREES,
    store_learner: Learner = OFFSET_TREES,
    order: int = 1,
) -> DataFrame:
    """Fit all three stages on data through ``train_end`` and evaluate them per store from ``val_start`` onward.

    ``category_only_mse`` is the error without the store offset. Writes ``validation_forecasts``.
    """
    history = sales_history(spark, input_dir)
    stores = read_table(spark, input_dir, "stores")
    features = panel.with_residual_features(history.series, history.tiers(train_end))
    is_train = F.col(DATE) <= train_end
    is_val = F.col(DATE) >= val_start
    category_model = fit_hybrid(
        features.filter(is_train), category_learner, PolynomialStage(order)
    )
    model = fit_hierarchy(
        category_model,
        history.rows.filter(is_train),
        features.filter(is_train),
        stores,
        store_learner,
    )

    val_sales = history.rows.filter(is_val).dropna(subset=[SALES])
    predictions = model.transform(val_sales, features.filter(is_val), stores).select(
        *STORE_COLUMNS, SALES
    )
    val_forecasts = Outputs(spark, output_dir).write(
        "validation_forecasts", predictions
    )
    return val_forecasts.groupBy(STORE).agg(
        F.count("*").alias("n_rows"),
        *alias_columns(
            forecast_errors(SALES, STORE_FORECAST),
            ["sum_of_sales", "mse", "mae", "bias"],
        ),
        forecast_errors(SALES, CATEGORY_FORECAST)["mse"].alias("category_only_mse"),
    )


@job
def rolling_origin_backtest(
    spark: SparkSession,
    input_dir: str,
    *,
    cutoffs: Sequence[date] = MONTH_ENDS,
    horizon_days: int = 28,
) -> DataFrame:
    """Refit each category's linear trend at every cutoff and evaluate it over the next ``horizon_days`` days."""
    return rolling_origin_errors(
        sales_history(spark, input_dir).series, cutoffs, horizon_days
    )


@job
def forecast_metrics_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate the planners' logged forecasts against daily mean sales and rank the categories, best first."""
    forecast_log = read_table(spark, input_dir, "forecast_log")
    daily_sales = panel.daily_means(
        forecasts.filter_to_forecast_period(
            read_table(spark, input_dir, "sales_history"), forecast_log
        )
    )
    return forecasts.error_report(
        daily_sales.join(forecasts.clean_forecasts(forecast_log), [CATEGORY, DATE]),
        CATEGORY_FORECAST,
    )


@job
def store_residuals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each sales row's residual: the planners' forecast for its category and day minus actual sales."""
    history = read_table(spark, input_dir, "sales_history")
    residuals = forecasts.store_residuals(
        history, _read_planner_forecasts(spark, input_dir)
    )
    return residuals.select(
        ROW_ID, STORE, CATEGORY, DATE, CATEGORY_FORECAST, SALES, "residual"
    )


@job
def store_forecast_from_residuals(
    spark: SparkSession,
    input_dir: str,
    *,
    train_end: date = TRAIN_END,
    val_start: date = VAL_START,
) -> DataFrame:
    """Derive store forecasts from the planners' category forecasts using each store's historical mean offset."""
    history = read_table(spark, input_dir, "sales_history")
    return forecasts.forecast_by_mean_offset(
        history, _read_planner_forecasts(spark, input_dir), train_end, val_start
    )


@job
def approx_store_error_medians(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate medians of sales, forecast and absolute error per store in a single pass."""
    return forecasts.approx_store_medians(store_residuals(spark, input_dir))
