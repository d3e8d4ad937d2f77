"""General-purpose helpers for row filtering, deduplication and column selection."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from daycast.functions.expressions import all_of
from daycast.functions.numeric import drop_rate


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame in the JVM from literal rows, such as bin numbers or fitted coefficients."""
    structs = [F.struct(*map(F.lit, row)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*structs).cast(f"array<struct<{schema}>>"))
    )


def numeric_columns(df: DataFrame, substring: str = "") -> list[str]:
    """Return the numeric column names, optionally only those containing ``substring``."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and substring in f.name
    ]


def first_non_null(value: str, order_by: str) -> Column:
    """Build an aggregate that returns the first non-null value, ordered by ``order_by``."""
    return F.min_by(value, F.when(F.col(value).isNotNull(), F.col(order_by)))


def first_non_null_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, columns: Sequence[str]
) -> DataFrame:
    """Return the first non-null value of each column per key. The values may come from different input rows."""
    return df.groupBy(*keys).agg(
        *(first_non_null(name, order_by).alias(name) for name in columns)
    )


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the first row, including its nulls.

    Using an aggregate reduces skewed keys map-side, before the shuffle.
    """
    non_key_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(F.min_by(name, order_by).alias(name) for name in non_key_cols)
    )


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the last row. Rows that tie on ``order_by`` must be exact duplicates."""
    non_key_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(F.max_by(name, order_by).alias(name) for name in non_key_cols)
    )


def rows_with_nulls(df: DataFrame) -> DataFrame:
    """Return the rows that contain nulls, with the sorted names of the null columns in ``null_columns``."""
    null_cols = F.concat_ws(
        ",", *(F.when(F.col(name).isNull(), name) for name in sorted(df.columns))
    )
    return df.withColumn("null_columns", null_cols).filter(F.col("null_columns") != "")


def is_below_bounds(bounds: Mapping[str, float]) -> Column:
    """Build a predicate that checks each column is strictly below its upper bound. Nulls fail the check."""
    return all_of(F.col(name) < bound for name, bound in bounds.items()).eqNullSafe(
        True
    )


def filter_below_bounds(df: DataFrame, bounds: Mapping[str, float]) -> DataFrame:
    """Return the rows that are strictly below every upper bound."""
    return df.filter(is_below_bounds(bounds))


def filter_loss(
    df: DataFrame, rules: Mapping[str, Column], weight: str | None = None
) -> DataFrame:
    """Count the rows before and after each filter rule in a single pass, applying the rules in order.

    For pre-aggregated input, ``weight`` names the column holding the number of rows each row represents.
    """
    conditions = list(rules.values())
    row_weight = F.col(weight) if weight else F.lit(1)
    counts = [
        F.zeroifnull(F.sum(F.when(all_of(conditions[:step]), row_weight)))
        for step in range(len(rules) + 1)
    ]
    steps = [
        F.struct(
            F.lit(step).alias("step"),
            F.lit(name).alias("rule_name"),
            counts[step - 1].alias("rows_before"),
            counts[step].alias("rows_after"),
        )
        for step, name in enumerate(rules, start=1)
    ]
    report = df.agg(F.array(*steps).alias("steps")).select(F.inline("steps"))
    return report.withColumn("loss", drop_rate("rows_before", "rows_after"))
