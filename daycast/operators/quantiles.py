"""Exact quantiles and quantile binning for groups that are too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daycast.functions.numeric import finite_or_null, is_finite
from daycast.operators.ordering import with_running_sums_and_lags

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def exact_quantiles(
    df: DataFrame,
    value: str,
    probabilities: Mapping[str, float],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute linearly interpolated quantiles of each group's finite values, with one column per named probability.

    The built-in ``percentile`` collects a group's distinct values in a single task. This implementation counts and
    ranks them across the cluster, so the final aggregation only needs the two values adjacent to each quantile.
    """
    value_counts = (
        df.filter(is_finite(value))
        .groupBy(*keys, value)
        .agg(F.count("*").alias("copies"))
    )
    ranked = with_running_sums_and_lags(value_counts, [value], keys, sums=["copies"])
    return ranked.groupBy(*keys).agg(
        *(quantile_of_counts(value, p).alias(name) for name, p in probabilities.items())
    )


def quantile_of_counts(value: str, probability: float) -> Column:
    """Build a quantile aggregate over a frequency table with ``copies``, ``running_copies`` and ``total_copies``."""
    end_rank = F.col("running_copies")
    start_rank = end_rank - F.col("copies")
    position = (F.col("total_copies") - 1) * float(probability)
    lower, upper = (
        F.max(
            F.when(
                (start_rank <= rank) & (rank < end_rank), F.col(value).cast("double")
            )
        )
        for rank in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * F.max(position % 1)


def assign_tier(value: Column, edges: Column) -> Column:
    """Return the number of bin edges strictly below the value, so a value on an edge falls in the lower tier."""
    return F.when(value.isNotNull(), F.size(F.filter(edges, lambda edge: edge < value)))


def with_quantile_tier(
    df: DataFrame, value: str, output_col: str, num_tiers: int = 4
) -> DataFrame:
    """Add a 0-based tier by splitting the finite values into ``num_tiers`` equal-frequency bins."""
    probabilities = {f"edge_{i}": i / num_tiers for i in range(1, num_tiers)}
    edges = exact_quantiles(df, value, probabilities).first()
    return df.withColumn(
        output_col,
        assign_tier(finite_or_null(value), F.lit(list(edges)).cast("array<double>")),
    )
