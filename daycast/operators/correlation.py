"""Pearson correlations between many series, using pairwise-complete observations.

Each observation is one row with an array of its non-missing values. Pairs are generated and partially aggregated
into moments in the same stage, so the input is scanned once and only one row per pair and task is shuffled.
The cost scales with the non-missing values rather than the number of series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daycast.functions.metrics import pearson
from daycast.functions.numeric import is_finite
from daycast.operators.rows import constant_table


def column_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the full correlation matrix of numeric columns as rows of ``a``, ``b``, ``n`` and ``correlation``."""
    entries = F.array(
        *(
            _series_value_struct(F.lit(index), F.col(name).cast("double"))
            for index, name in enumerate(columns)
        )
    )
    observations_df = df.select(
        F.filter(entries, lambda entry: is_finite(entry["value"])).alias("cells")
    )
    indices_df = constant_table(
        df.sparkSession, [(index,) for index in range(len(columns))], "slot int"
    )
    name_exprs = {side: F.lit(list(columns))[F.col(side)] for side in "ab"}
    return to_symmetric_matrix(
        _upper_triangle_correlations(observations_df), indices_df
    ).withColumns(name_exprs)


def series_correlations(
    df: DataFrame, series_col: str, align_on: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ``n`` and ``correlation`` for each pair of series ``a`` <= ``b`` that share an ``align_on`` key.

    Expects at most one row per series and key. The shuffle is by ``align_on``, so series length does not cause skew.
    """
    valid_df = df.filter(is_finite(value_col)).dropna(subset=list(align_on))
    entries = F.sort_array(
        F.collect_list(_series_value_struct(F.col(series_col), F.col(value_col)))
    )
    return _upper_triangle_correlations(
        valid_df.repartition(*align_on).groupBy(*align_on).agg(entries.alias("cells"))
    )


def to_symmetric_matrix(triangle_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Expand an upper triangle to all ordered pairs of the single-column ``names_df``. Missing pairs get n = 0."""
    collected_df = names_df.agg(F.collect_set(names_df.columns[0]).alias("names"))
    grid_df = collected_df.select("names", F.explode("names").alias("row")).select(
        "row", F.explode("names").alias("column")
    )
    pairs_df = grid_df.withColumns(
        {"a": F.least("row", "column"), "b": F.greatest("row", "column")}
    )
    return pairs_df.join(triangle_df, ["a", "b"], "left").select(
        F.col("row").alias("a"),
        F.col("column").alias("b"),
        F.zeroifnull("n").alias("n"),
        "correlation",
    )


def _series_value_struct(series: Column, value: Column) -> Column:
    return F.struct(series.alias("series"), value.alias("value"))


def _upper_triangle_correlations(observations_df: DataFrame) -> DataFrame:
    """Compute correlations by pairing each entry of the sorted ``cells`` array with itself and all later entries."""
    exploded_df = observations_df.select(
        "cells", F.posexplode("cells").alias("position", "first")
    )
    remaining_entries = F.slice("cells", F.col("position") + 1, F.array_size("cells"))
    pairs_df = exploded_df.select("first.*", F.inline(remaining_entries)).toDF(
        "a", "x", "b", "y"
    )
    r = pearson("x", "y")
    clipped_r = F.when(F.abs(r) > 1, F.signum(r)).otherwise(r)
    return pairs_df.groupBy("a", "b").agg(
        F.count("*").alias("n"), clipped_r.alias("correlation")
    )
