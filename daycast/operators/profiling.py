"""Descriptive statistics for summary tables, box plots and histograms.

Most operators take a long-format DataFrame with a ``value`` column, as produced by ``melt``, so a single
query plan can profile any number of features.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daycast.functions.expressions import as_column
from daycast.functions.metrics import pearson
from daycast.functions.numeric import finite_or_null
from daycast.operators.joins import broadcast_if_small
from daycast.operators.quantiles import QUARTILES, exact_quantiles

FEATURE = "feature"
VALUE = "value"
POPULATION = "population"

SUMMARY_COLUMNS = ("n", "mean", "std", "min_value", *QUARTILES, "max_value")
STATISTIC_NAMES = ("count", "mean", "std", "min", *QUARTILES, "max")

WHISKER_IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9


def melt(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features into ``feature`` and ``value`` columns. Non-finite values become null."""
    wide_df = df.select(
        *id_cols,
        *(finite_or_null(F.col(name).cast("double")).alias(name) for name in features),
    )
    return wide_df.unpivot(list(id_cols), list(features), FEATURE, VALUE)


def class_populations(label: str) -> dict[str, Column]:
    """Return the membership predicates for the subscriber and non-subscriber classes."""
    return {"subscriber": F.col(label) == 1, "no_subscriber": F.col(label) == 0}


def with_population(df: DataFrame, populations: Mapping[str, Column]) -> DataFrame:
    """Explode each row into one row per population it belongs to."""
    memberships = F.array(
        *(F.when(condition, name) for name, condition in populations.items())
    )
    return df.withColumn(POPULATION, F.explode(memberships)).filter(
        F.col(POPULATION).isNotNull()
    )


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Return a single row with both class counts and the positive-to-negative ratio as a percentage."""
    positives = F.count_if(F.col(label) == 1)
    negatives = F.count_if(F.col(label) == 0)
    ratio = F.try_divide(100 * positives, negatives)
    return df.agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        ratio.alias("ratio_percent"),
    )


def _moments() -> list[Column]:
    """Build the count, mean, standard deviation, min and max aggregates.

    Merging partial variances introduces floating-point error, so ``std`` is set to exactly 0 for constant values.
    """
    is_constant = (F.count(VALUE) > 1) & (F.min(VALUE) == F.max(VALUE))
    return [
        F.count(VALUE).alias("n"),
        F.avg(VALUE).alias("mean"),
        F.when(is_constant, 0.0).otherwise(F.stddev_samp(VALUE)).alias("std"),
        F.min(VALUE).alias("min_value"),
        F.max(VALUE).alias("max_value"),
    ]


def describe(long_df: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles for each row of ``groups``.

    Empty groups have ``n`` set to 0 and nulls for all other statistics.
    """
    keys = groups.columns
    moments = long_df.groupBy(*keys).agg(*_moments())
    summary = moments.join(exact_quantiles(long_df, VALUE, QUARTILES, keys), keys)
    return (
        groups.join(summary, keys, "left")
        .fillna(0, ["n"])
        .select(*keys, *SUMMARY_COLUMNS)
    )


def approx_describe(
    long_df: DataFrame, keys: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Compute the ``describe`` statistics for non-empty groups in a single pass. Only the quartiles are approximate."""
    estimates = F.percentile_approx(
        VALUE, list(QUARTILES.values()), round(1 / rank_error)
    )
    quartiles = [estimates[index].alias(name) for index, name in enumerate(QUARTILES)]
    summary = long_df.dropna(subset=[VALUE]).groupBy(*keys).agg(*_moments(), *quartiles)
    return summary.select(*keys, *SUMMARY_COLUMNS)


def pivot_by_population(summary: DataFrame, populations: Sequence[str]) -> DataFrame:
    """Pivot a summary keyed by population and feature into one ``<population>_value`` column per population."""
    statistics = [
        F.col(old).cast("double").alias(new)
        for old, new in zip(SUMMARY_COLUMNS, STATISTIC_NAMES)
    ]
    long_df = summary.unpivot([POPULATION, FEATURE], statistics, "statistic", VALUE)
    wide_df = (
        long_df.groupBy(FEATURE, "statistic")
        .pivot(POPULATION, list(populations))
        .max(VALUE)
    )
    return wide_df.withColumnsRenamed({name: f"{name}_value" for name in populations})


def box_stats(long_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count for each non-empty group.

    Each whisker extends to the furthest value within 1.5 * IQR of the box, and never ends inside the box.
    """
    quartiles = broadcast_if_small(exact_quantiles(long_df, VALUE, QUARTILES, keys))
    value = F.col(VALUE)
    q1 = F.col("q1")
    q3 = F.col("q3")
    fence_margin = WHISKER_IQR_MULTIPLIER * (q3 - q1) + FENCE_TOLERANCE
    within_fences = value.between(q1 - fence_margin, q3 + fence_margin)
    stats = (
        long_df.join(quartiles, list(keys))
        .groupBy(*keys, *QUARTILES)
        .agg(
            F.count(value).alias("n"),
            F.least(F.min(F.when(within_fences, value)), q1).alias("whisker_low"),
            F.greatest(F.max(F.when(within_fences, value)), q3).alias("whisker_high"),
            F.count_if(~within_fences).alias("outliers"),
        )
    )
    return stats.select(
        *keys, "n", *QUARTILES, "whisker_low", "whisker_high", "outliers"
    )


def histogram(
    df: DataFrame,
    value: Column | str,
    num_bins: int,
    low: float,
    high: float,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Compute counts ``n`` and densities in equal-width bins from ``low`` to ``high``, for each row of ``groups``.

    Empty bins are included, out-of-range values are excluded, and only the last bin includes its upper
    edge. Multiplying before dividing prevents rounding error from moving integers across a bin edge.
    """
    value = as_column(value)
    bin_width = (high - low) / num_bins
    if groups is None:
        groups = df.sparkSession.range(1, numPartitions=1).select()
    keys = groups.columns

    bin_index = F.least(
        F.floor((value - low) * num_bins / (high - low)), F.lit(num_bins - 1)
    ).cast("int")
    counts = (
        df.filter(value.between(low, high))
        .groupBy(*keys, bin_index.alias("bin"))
        .count()
    )
    all_bins = groups.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1)))
    )
    n = F.zeroifnull("count")
    return all_bins.join(counts, [*keys, "bin"], "left").select(
        *keys,
        "bin",
        (low + F.col("bin") * bin_width).alias("lower"),
        (low + (F.col("bin") + 1) * bin_width).alias("upper"),
        n.alias("n"),
        F.try_divide(n, bin_width * F.sum(n).over(Window.partitionBy(*keys))).alias(
            "density"
        ),
    )


def label_correlation(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Compute each feature's Pearson correlation with the label, over the ``n`` rows where both are present."""
    long_df = melt(df.dropna(subset=[label]), features, [label])
    return long_df.groupBy(FEATURE).agg(
        F.count(VALUE).alias("n"), pearson(VALUE, label).alias("correlation")
    )
