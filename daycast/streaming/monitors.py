"""Streaming metrics for sales and scores.

Each is a streaming aggregation without a watermark, because late data must never be dropped. The state holds
one small row per result row, and each batch writes only the results that changed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daycast.columns import CATEGORY, DATE, LABEL, SALES, SCORE, SPLIT
from daycast.functions.expressions import alias_columns
from daycast.functions.metrics import (
    predict_label,
    confusion_counts,
    precision_recall_f1,
)
from daycast.functions.numeric import is_finite
from daycast.operators.curves import has_valid_label_and_score
from daycast.operators.forecasts import CATEGORY_FORECAST, filter_to_forecast_period
from daycast.operators.joins import broadcast_if_small
from daycast.operators.panel import daily_means
from daycast.sources.outputs import COMPACT_EVERY, Outputs, UpsertTable
from daycast.storage import checkpoint
from daycast.streaming.sinks import for_each_batch


def daily_means_table(outputs: Outputs) -> UpsertTable:
    """Return the output table of ``maintain_daily_means``."""
    return UpsertTable(
        outputs.path("category_daily_mean"), [CATEGORY, DATE], COMPACT_EVERY
    )


def forecast_errors_table(outputs: Outputs) -> UpsertTable:
    """Return the output table of ``monitor_forecast_errors``."""
    return UpsertTable(outputs.path("forecast_errors"), [CATEGORY], COMPACT_EVERY)


def classifier_metrics_table(outputs: Outputs) -> UpsertTable:
    """Return the output table of ``monitor_classifier``."""
    return UpsertTable(outputs.path("classifier_metrics"), [SPLIT], COMPACT_EVERY)


def maintain_daily_means(
    sales: DataFrame, outputs: Outputs, trigger_interval: str | None = None
) -> StreamingQuery:
    """Incrementally update each category's daily means. A late record updates the mean for its sale date."""
    table = daily_means_table(outputs)
    return for_each_batch(
        daily_means(sales),
        outputs,
        "category_daily_mean",
        trigger_interval,
        table.upsert,
    )


def monitor_forecast_errors(
    sales: DataFrame,
    forecasts: DataFrame,
    outputs: Outputs,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update each category's error metrics against static ``forecasts``.

    A late record changes a day's mean and therefore its squared error. The state store holds each day's sum and
    count, and subtracting the current batch's rows recovers the previous mean. That mean's errors are retracted from
    the category totals in ``error_sums`` and the new mean's errors are added, so history is never rescanned.
    """
    error_sums_table, forecasts = UpsertTable(
        outputs.path("error_sums"), [CATEGORY]
    ), broadcast_if_small(forecasts)

    def update_error_metrics(batch_df: DataFrame, batch_id: int) -> None:
        # Checkpoint first: a join may stop reading early, but state is only committed once the batch is fully consumed.
        error_terms = _compute_error_deltas(checkpoint(batch_df), forecasts)
        sum_exprs = [F.sum(name).alias(name) for name in error_terms.columns[1:]]
        if batch_id:
            previous_sums = error_sums_table.revision_rows(
                batch_df.sparkSession, [batch_id - 1], error_terms.schema
            )
            error_terms = error_terms.unionByName(
                previous_sums.withColumn("changes", F.lit(0))
            )
        updated_sums = error_sums_table.upsert(
            error_terms.groupBy(CATEGORY).agg(*sum_exprs), batch_id
        ).filter("changes > 0")
        mean_errors = {
            name: F.greatest(F.col(name), F.lit(0.0)) / F.col("n_days")
            for name in ("mse", "mae")
        }
        metrics = updated_sums.withColumns(
            {**mean_errors, "bias": F.col("bias") / F.col("n_days")}
        ).drop("changes")
        forecast_errors_table(outputs).upsert(metrics, batch_id)

    valid_sales = (
        filter_to_forecast_period(sales, forecasts)
        .filter(is_finite(SALES))
        .select(CATEGORY, DATE, SALES)
    )
    daily_totals = valid_sales.groupBy(CATEGORY, DATE).agg(
        F.sum(SALES).alias("total"), F.count("*").alias("reports")
    )
    combined_df = daily_totals.unionByName(valid_sales, allowMissingColumns=True)
    return for_each_batch(
        combined_df, outputs, "forecast_errors", trigger_interval, update_error_metrics
    )


def _compute_error_deltas(batch_df: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return each changed day's error terms for the new mean, and negated terms that retract the previous mean."""
    total = F.max("total")
    record_count = F.max("reports")
    means = F.array(
        total / record_count,
        F.try_divide(total - F.sum(SALES), record_count - F.count(SALES)),
    )
    daily_df = (
        batch_df.groupBy(CATEGORY, DATE)
        .agg(F.array_compact(means).alias("means"))
        .join(forecasts, [CATEGORY, DATE])
    )
    mean_versions = daily_df.select(
        CATEGORY, CATEGORY_FORECAST, F.posexplode("means").alias("is_earlier", SALES)
    )
    sign = (1 - 2 * F.col("is_earlier")).cast("bigint")
    error = F.col(SALES) - F.col(CATEGORY_FORECAST)
    terms = {
        "n_days": 1,
        "mse": error * error,
        "mae": F.abs(error),
        "bias": error,
        "sum_of_sales": F.col(SALES),
    }
    return mean_versions.select(
        CATEGORY,
        *(
            (sign * term).alias(name)
            for name, term in {**terms, "changes": sign}.items()
        )
    )


def monitor_classifier(
    scores: DataFrame,
    threshold: float,
    outputs: Outputs,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update each split's confusion counts and metrics. Invalid labels or scores count as skipped."""
    label = F.when(has_valid_label_and_score(), F.col(LABEL))
    counts = scores.groupBy(SPLIT).agg(
        *alias_columns(confusion_counts(label, predict_label(SCORE, threshold))),
        F.count_if(label.isNull()).alias("skipped")
    )
    metrics = counts.withColumns(precision_recall_f1())
    return for_each_batch(
        metrics,
        outputs,
        "classifier_metrics",
        trigger_interval,
        classifier_metrics_table(outputs).upsert,
    )
