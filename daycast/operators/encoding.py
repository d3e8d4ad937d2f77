"""Encoders that are fitted once as small lookup tables and applied to both training and inference data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daycast.functions.numeric import finite_or_null
from daycast.operators.rows import constant_table

SCALING_SCHEMA = "feature string, mean double, scale double"


def one_hot(
    df: DataFrame, column: str, values: Sequence[str], prefix: str
) -> DataFrame:
    """Add a 0/1 indicator column ``<prefix>_<value>`` per value. Nulls and unlisted values encode as all zeros."""
    indicators = {
        f"{prefix}_{value}": F.col(column).eqNullSafe(value).cast("int")
        for value in values
    }
    return df.withColumns(indicators)


def unpivot_attributes(
    df: DataFrame, attributes: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot attributes into the string columns ``attribute`` and ``attribute_value``, dropping null values."""
    string_df = df.select(
        *id_cols, *(F.col(name).cast("string") for name in attributes)
    )
    long_df = string_df.unpivot(
        list(id_cols), list(attributes), "attribute", "attribute_value"
    )
    return long_df.filter(F.col("attribute_value").isNotNull())


def fit_ordinal_codes(
    dimension: DataFrame, attributes: Sequence[str], order_by: str
) -> DataFrame:
    """Assign 0-based codes to the distinct values of each dimension attribute, in order of first appearance."""
    long_df = unpivot_attributes(dimension, attributes, [order_by])
    vocabulary = long_df.groupBy("attribute", "attribute_value").agg(
        F.min(order_by).alias("first_seen")
    )
    code = (
        F.row_number().over(
            Window.partitionBy("attribute").orderBy("first_seen", "attribute_value")
        )
        - 1
    )
    return vocabulary.select("attribute", "attribute_value", code.alias("code"))


def apply_ordinal_codes(
    df: DataFrame, codes: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Replace each attribute with ``<attribute>_code``, which is null for a null or unseen value."""
    for name in attributes:
        lookup = codes.filter(F.col("attribute") == name).select(
            F.col("attribute_value").alias(name), F.col("code").alias(f"{name}_code")
        )
        df = df.join(lookup, name, "left").drop(name)
    return df


def fit_scaling(train_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's ``mean`` and ``scale`` (population standard deviation, or 1 if constant)."""

    def build_stats_struct(name: str):
        value = finite_or_null(F.col(name).cast("double"))
        is_constant = F.min(value) == F.max(value)
        mean = F.when(is_constant, F.min(value)).otherwise(F.avg(value))
        return F.struct(
            F.lit(name), mean, F.when(is_constant, 1.0).otherwise(F.stddev_pop(value))
        )

    feature_stats = train_df.agg(*map(build_stats_struct, features)).first()
    return constant_table(train_df.sparkSession, feature_stats, SCALING_SCHEMA)


def apply_scaling(df: DataFrame, scaling: DataFrame) -> DataFrame:
    """Standardize the features listed in ``scaling``, preserving nulls."""
    return df.withColumns(
        {
            name: (F.col(name).cast("double") - F.lit(mean)) / F.lit(scale)
            for name, mean, scale in scaling.select(
                "feature", "mean", "scale"
            ).collect()
        }
    )
