"""Classification and forecast metrics, as named columns for ``agg`` and ``withColumns``."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from daycast.functions.expressions import as_column
from daycast.functions.numeric import finite_or_null, ratio_or_zero

# (actual, predicted) class for each confusion matrix cell.
CONFUSION_MATRIX_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def predict_label(score: Column | str, threshold: Column | float) -> Column:
    """Return 1 if the score is at or above the threshold, otherwise 0. Null and non-finite scores give 0."""
    return F.when(finite_or_null(score) >= threshold, 1).otherwise(0)


def confusion_counts(label: Column | str, predicted: Column | str) -> dict[str, Column]:
    """Return aggregate expressions for the confusion matrix counts ``tp``, ``fp``, ``fn`` and ``tn``."""
    label, predicted = as_column(label), as_column(predicted)
    return {
        name: F.count_if((label == actual_class) & (predicted == predicted_class))
        for name, (actual_class, predicted_class) in CONFUSION_MATRIX_CELLS.items()
    }


def precision_recall_f1() -> dict[str, Column]:
    """Compute positive-class precision, recall and F1 from the confusion counts. Undefined metrics are 0."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return {
        "precision_score": ratio_or_zero(tp, tp + fp),
        "recall_score": ratio_or_zero(tp, tp + fn),
        "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def no_skill_baseline() -> dict[str, Column]:
    """Compute the expected scores of a uniform random classifier from the confusion counts."""
    positives = F.col("tp") + F.col("fn")
    prevalence = ratio_or_zero(positives, positives + F.col("fp") + F.col("tn"))
    return {
        "precision_score": prevalence,
        "recall_score": F.lit(0.5),
        "f1_score": prevalence / (prevalence + 0.5),
    }


def gmean(tp: Column, fp: Column, positives: Column, negatives: Column) -> Column:
    """Return the geometric mean of the true positive and true negative rates, or null if a class is absent."""
    return F.sqrt(F.try_divide(tp, positives) * (1 - F.try_divide(fp, negatives)))


def absolute_percentage_error(actual: Column, forecast: Column) -> Column:
    """Return the absolute percentage error: infinite if only ``actual`` is 0, null if both values are 0."""
    return F.when(actual != 0, F.abs(100 * (actual - forecast) / actual)).when(
        forecast != actual, math.inf
    )


def forecast_errors(actual: Column | str, forecast: Column | str) -> dict[str, Column]:
    """Return aggregate expressions for forecast error metrics. A positive ``bias`` indicates underforecasting.

    Exact medians hold all of a group's values in memory, so use them for groups bounded by a date range,
    such as a single daily series. The means and sums scale to groups of any size.
    """
    actual = as_column(actual)
    forecast = as_column(forecast)
    error = actual - forecast
    pct_error = absolute_percentage_error(actual, forecast)
    return {
        "mse": F.avg(error * error),
        "rmse": F.sqrt(F.avg(error * error)),
        "mae": F.avg(F.abs(error)),
        "median_absolute_error": F.median(F.abs(error)),
        "bias": F.avg(error),
        "median_sales_true": F.median(actual),
        "median_sales_pred": F.median(forecast),
        "median_relative_error": F.median(pct_error),
        "std_relative_error": finite_or_null(F.stddev_samp(pct_error)),
        "sum_of_sales": F.sum(actual),
    }


def pearson(x: Column | str, y: Column | str) -> Column:
    """Compute the Pearson correlation over rows where both values are non-null, or null if either is constant.

    The built-in ``corr`` raises on a constant column in ANSI mode.
    """
    both_non_null = as_column(x).isNotNull() & as_column(y).isNotNull()
    x = F.when(both_non_null, as_column(x))
    y = F.when(both_non_null, as_column(y))
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        has_variance, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
