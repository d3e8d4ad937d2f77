"""Daily time series transformations. Each series has one row per date, which bounds the window partition size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daycast.columns import CATEGORY, DATE, SALES
from daycast.functions.dates import seasonal_keys
from daycast.functions.expressions import alias_columns
from daycast.functions.numeric import finite_or_null

MOVING_AVERAGE_ROWS = 120


def with_moving_average(
    series: DataFrame,
    rows: int = MOVING_AVERAGE_ROWS,
    keys: Sequence[str] = (CATEGORY,),
) -> DataFrame:
    """Add a trailing moving average of sales, which is null unless the window has ``rows`` non-null values."""
    trailing_frame = (
        Window.partitionBy(*keys).orderBy(DATE).rowsBetween(1 - rows, Window.currentRow)
    )
    is_full = F.count(SALES).over(trailing_frame) == rows
    return series.withColumn(
        "moving_avg", F.when(is_full, F.sum(SALES).over(trailing_frame) / rows)
    )


def seasonal_profile(
    series: DataFrame,
    axes: Sequence[str] = ("dayofyear", "week"),
    keys: Sequence[str] = (CATEGORY,),
) -> DataFrame:
    """Compute mean daily sales by calendar year, ``axis`` (a ``seasonal_keys`` name) and ``slot`` (its value)."""
    daily_df = series.dropna(subset=[SALES]).withColumn("sale_year", F.year(DATE))
    long_df = daily_df.unpivot(
        [*keys, "sale_year", SALES],
        alias_columns(seasonal_keys(DATE), axes),
        "axis",
        "slot",
    )
    return long_df.groupBy(*keys, "sale_year", "axis", "slot").agg(
        F.count("*").alias("n_days"), F.avg(SALES).alias("mean_sales")
    )


def pivot_series(df: DataFrame, key: str, columns: Mapping[str, object]) -> DataFrame:
    """Pivot to one row per date, with a mean sales column for each selected series.

    ``columns`` maps output column names to values of ``key``. A series is null on dates where it has no sales data.
    """
    means = {
        name: F.avg(F.when(F.col(key) == F.lit(value), finite_or_null(SALES)))
        for name, value in columns.items()
    }
    return df.groupBy(DATE).agg(*alias_columns(means))


def unpivot_series(
    df: DataFrame, id_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot measures into ``measure`` and ``amount`` columns, dropping missing values."""
    return df.unpivot(list(id_cols), list(measures), "measure", "amount").dropna(
        subset=["amount"]
    )


def collect_series_arrays(
    series: DataFrame, keys: Sequence[str], order_by: str, value: str = SALES
) -> DataFrame:
    """Collect each series into ``order_by`` and ``value`` arrays, sorted by ``order_by``. Skip missing values."""
    points = F.sort_array(F.collect_list(F.struct(order_by, value)))
    grouped_df = (
        series.dropna(subset=[value]).groupBy(*keys).agg(points.alias("points"))
    )
    return grouped_df.select(*keys, f"points.{order_by}", f"points.{value}")
