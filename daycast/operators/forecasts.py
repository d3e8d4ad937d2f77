"""Operators for evaluating category forecasts against actual sales and deriving store-level forecasts.

A store's offset is always the category forecast minus the store's sales, so it is positive for low-volume stores.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daycast.columns import CATEGORY, DATE, SALES, STORE
from daycast.functions.expressions import alias_columns
from daycast.functions.metrics import forecast_errors
from daycast.functions.numeric import finite_or_null, is_finite
from daycast.operators.joins import broadcast_if_small
from daycast.operators.ordering import with_row_number
from daycast.operators.panel import PAIR_KEYS
from daycast.storage import stored

CATEGORY_FORECAST = "category_forecast"
STORE_OFFSET = "store_offset"
STORE_FORECAST = "sales_per_geo"


def clean_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Deduplicate forecasts by category and date, keeping the maximum finite value as ``category_forecast``."""
    finite_df = forecast_log.filter(is_finite("forecast"))
    return finite_df.groupBy(CATEGORY, DATE).agg(
        F.max("forecast").alias(CATEGORY_FORECAST)
    )


def filter_to_forecast_period(df: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Filter ``df`` to the date range of ``forecasts``, so predicate pushdown skips rows a join would drop."""
    min_date, max_date = forecasts.agg(F.min(DATE), F.max(DATE)).first()
    return (
        df if min_date is None else df.filter(F.col(DATE).between(min_date, max_date))
    )


def with_category_forecast(
    df: DataFrame, forecasts: DataFrame, components: Sequence[str] = ()
) -> DataFrame:
    """Inner join the category forecast and any requested ``components`` on category and date.

    The join key is the category and a 32-day bucket; matching the date with a range predicate keeps it out of that key.
    A shuffle therefore co-locates a series' adjacent dates, so a partial aggregation over time can reduce them.
    """
    lookup = broadcast_if_small(
        forecasts.select(CATEGORY, DATE, *components, CATEGORY_FORECAST).dropna(),
        stored,
    )
    right_df = lookup.withColumnsRenamed({CATEGORY: "_category", DATE: "_date"})
    left_bucket, right_bucket = (
        F.shiftright(F.unix_date(date_col), 5) for date_col in (DATE, "_date")
    )
    same_day = (left_bucket == right_bucket) & F.col(DATE).between(
        F.col("_date"), F.col("_date")
    )
    joined_df = filter_to_forecast_period(df, lookup).join(
        right_df, (F.col(CATEGORY) == F.col("_category")) & same_day
    )
    return joined_df.select(*df.columns, *components, CATEGORY_FORECAST)


def store_residuals(history: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Join each sales row to its category forecast and add ``residual`` (forecast minus sales)."""
    joined_df = with_category_forecast(
        history.withColumn(SALES, finite_or_null(SALES)), forecasts
    )
    return joined_df.withColumn("residual", F.col(CATEGORY_FORECAST) - F.col(SALES))


def with_store_forecast(df: DataFrame) -> DataFrame:
    """Add the store forecast (category forecast minus store offset). The result is not clipped at 0."""
    return df.withColumn(STORE_FORECAST, F.col(CATEGORY_FORECAST) - F.col(STORE_OFFSET))


def forecast_by_mean_offset(
    history: DataFrame, forecasts: DataFrame, train_end: date, val_start: date
) -> DataFrame:
    """Forecast from ``val_start`` using each store-category pair's mean offset through ``train_end`` (0 if missing)."""
    is_train = F.col(DATE) <= train_end
    is_val = F.col(DATE) >= val_start
    residuals = store_residuals(history.filter(is_train), forecasts.filter(is_train))
    offsets = residuals.groupBy(*PAIR_KEYS).agg(F.avg("residual").alias(STORE_OFFSET))
    val_df = with_category_forecast(
        history.filter(is_val).select(*PAIR_KEYS, DATE).distinct(),
        forecasts.filter(is_val),
    )
    return with_store_forecast(
        val_df.join(offsets, PAIR_KEYS, "left").fillna(0.0, [STORE_OFFSET])
    )


def error_report(series: DataFrame, forecast_col: str) -> DataFrame:
    """Compute forecast error metrics per category of a daily series, ranked by median relative error."""
    valid_df = series.dropna(subset=[SALES, forecast_col])
    report = valid_df.groupBy(CATEGORY).agg(
        F.count("*").alias("n_days"),
        *alias_columns(forecast_errors(SALES, forecast_col))
    )
    return with_row_number(
        report, "error_rank", [F.asc_nulls_last("median_relative_error"), CATEGORY]
    )


def approx_store_medians(residuals: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Compute each store's mean absolute error and approximate medians, using sketches merged map-side."""
    abs_error = F.abs("residual")
    measures = {
        "median_absolute_error": abs_error,
        "median_sales_true": SALES,
        "median_sales_pred": CATEGORY_FORECAST,
    }
    medians = {
        name: F.percentile_approx(value, 0.5, round(1 / rank_error))
        for name, value in measures.items()
    }
    return (
        residuals.dropna(subset=["residual"])
        .groupBy(STORE)
        .agg(
            F.count("*").alias("n"),
            F.avg(abs_error).alias("mae"),
            *alias_columns(medians)
        )
    )
