"""Per-category least-squares trends. The model is stored as a DataFrame, so it scales with the data."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daycast.columns import CATEGORY, DATE, SALES
from daycast.functions.expressions import alias_columns
from daycast.functions.metrics import forecast_errors
from daycast.operators.joins import broadcast_if_small
from daycast.operators.panel import TREND
from daycast.operators.series import collect_series_arrays
from daycast.operators.spectrum import DAYS_PER_YEAR
from daycast.session import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class TrendModel:
    """Per-category ``coefficients`` of a polynomial in ``trend - origin``, constant term first.

    Annual models also have ``wave``, the sine and cosine coefficients of the annual harmonic.
    """

    table: DataFrame

    def transform(self, series_df: DataFrame, output_col: str) -> DataFrame:
        """Add the trend value at each row's time index, or null for categories without a fitted trend."""
        time = F.col(TREND) - F.col("origin")
        value = F.aggregate(
            F.reverse("coefficients"), F.lit(0.0), lambda acc, coef: acc * time + coef
        )
        if "wave" in self.table.columns:
            value += F.col("wave")[0] * F.sin(_annual_phase()) + F.col("wave")[
                1
            ] * F.cos(_annual_phase())
        return series_df.join(self.table, CATEGORY, "left").select(
            *series_df.columns, value.alias(output_col)
        )

    def save(self, path: str) -> None:
        self.table.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TrendModel":
        return cls(broadcast_if_small(spark.read.parquet(path)))


def fit_trend(series_df: DataFrame, order: int = 1) -> TrendModel:
    """Fit polynomials of degree ``order`` to non-null sales, reducing the degree for series with too few points.

    Linear fits use origin 0, so their coefficients are the intercept and the slope.
    """
    if order < 0:
        raise ValueError(f"order must not be negative, but is {order}")
    sales_df = series_df.dropna(subset=[SALES])
    return TrendModel(
        broadcast_if_small(
            _fit_linear_trends(sales_df)
            if order == 1
            else _fit_polynomials(sales_df, order)
        )
    )


def fit_annual_trend(series_df: DataFrame, min_days: int) -> TrendModel:
    """Jointly fit a linear trend and an annual harmonic. Series shorter than ``min_days`` get only the trend."""

    @F.pandas_udf("origin double, coefficients array<double>, wave array<double>")
    def fit_linear_harmonic_udf(
        times: pd.Series, angles: pd.Series, sales: pd.Series
    ) -> pd.DataFrame:
        fits = [
            _fit_linear_harmonic(*points, min_days)
            for points in zip(times, angles, sales)
        ]
        return pd.DataFrame(fits, columns=["origin", "coefficients", "wave"])

    points = F.sort_array(
        F.collect_list(F.struct(TREND, _annual_phase().alias("angle"), SALES))
    )
    arrays_df = (
        series_df.dropna(subset=[SALES]).groupBy(CATEGORY).agg(points.alias("points"))
    )
    fit = fit_linear_harmonic_udf(f"points.{TREND}", "points.angle", f"points.{SALES}")
    return TrendModel(
        broadcast_if_small(
            arrays_df.select(CATEGORY, fit.alias("fit")).select(CATEGORY, "fit.*")
        )
    )


def _annual_phase() -> Column:
    return 2 * math.pi * F.dayofyear(DATE) / DAYS_PER_YEAR


def _fit_linear_harmonic(
    time: np.ndarray, angle: np.ndarray, sales: np.ndarray, min_days: int
) -> tuple:
    if len(time) < min_days:
        return *_least_squares(time, sales, 1), np.zeros(2)
    origin = time.mean()
    design_matrix = np.column_stack(
        [np.ones(len(time)), time - origin, np.sin(angle), np.cos(angle)]
    )
    coefficients = np.linalg.lstsq(design_matrix, sales, rcond=None)[0]
    return origin, coefficients[:2], coefficients[2:]


def _fit_linear_trends(sales_df: DataFrame) -> DataFrame:
    linear_coefficients = F.array(
        F.regr_intercept(SALES, TREND), F.regr_slope(SALES, TREND)
    )
    coefficients = F.when(F.count("*") > 1, linear_coefficients).otherwise(
        F.array(F.avg(SALES))
    )
    return sales_df.groupBy(CATEGORY).agg(
        F.lit(0.0).alias("origin"), coefficients.alias("coefficients")
    )


def _least_squares(
    time: np.ndarray, sales: np.ndarray, order: int
) -> tuple[float, np.ndarray]:
    """Fit a polynomial, centering and scaling time so that short, late-starting series stay well conditioned."""
    origin = time.mean()
    scale = max(np.abs(time - origin).max(), 1.0)
    degree = min(order, len(time) - 1)
    scaled_coefficients = np.polynomial.polynomial.polyfit(
        (time - origin) / scale, sales, degree
    )
    return origin, scaled_coefficients / scale ** np.arange(degree + 1)


def _fit_polynomials(sales_df: DataFrame, order: int) -> DataFrame:
    @F.pandas_udf("origin double, coefficients array<double>")
    def fit_polynomial_udf(times: pd.Series, sales: pd.Series) -> pd.DataFrame:
        fits = [
            _least_squares(time, values, order) for time, values in zip(times, sales)
        ]
        return pd.DataFrame(fits, columns=["origin", "coefficients"])

    arrays_df = collect_series_arrays(sales_df, [CATEGORY], TREND)
    return arrays_df.select(
        CATEGORY, fit_polynomial_udf(TREND, SALES).alias("fit")
    ).select(CATEGORY, "fit.*")


def rolling_origin_errors(
    series_df: DataFrame, cutoffs: Sequence[date], horizon_days: int
) -> DataFrame:
    """Backtest a linear trend per category, training up to each cutoff and evaluating on the next ``horizon_days``.

    All cutoffs share one shuffle by category. Each fold needs at least two training days and one evaluation day.
    """
    sales_df = (
        series_df.dropna(subset=[SALES])
        .select(CATEGORY, DATE, TREND, SALES)
        .repartition(CATEGORY)
    )
    cutoff = F.explode(F.lit(sorted(set(cutoffs))))
    folds_df = sales_df.withColumn("cutoff", cutoff).where(
        F.datediff(DATE, "cutoff") <= horizon_days
    )

    is_train = F.col(DATE) <= F.col("cutoff")
    train_sales = F.when(is_train, F.col(SALES))
    window = Window.partitionBy(CATEGORY, "cutoff")
    prediction = F.regr_intercept(train_sales, TREND).over(window) + F.regr_slope(
        train_sales, TREND
    ).over(window) * F.col(TREND)
    fitted_df = folds_df.withColumns(
        {"n_train": F.count(train_sales).over(window), "line": prediction}
    )
    return (
        fitted_df.where(~is_train & (F.col("n_train") >= 2))
        .groupBy(CATEGORY, "cutoff", "n_train")
        .agg(
            F.count("*").alias("n_days"),
            *alias_columns(forecast_errors(SALES, "line"), ["rmse", "mae", "bias"]),
        )
    )
