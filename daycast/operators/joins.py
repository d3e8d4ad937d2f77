"""Join helpers for lookup tables whose size is not known in advance."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daycast.session import FORCE_SKEW_JOIN_SETTING
from daycast.storage import Materializer, checkpoint

BROADCAST_LIMIT_SETTING = "spark.daycast.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_BYTES_PER_VALUE = 8


def broadcast_if_small(
    lookup: DataFrame, materialize: Materializer = checkpoint
) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if its estimated size is within the limit.

    Larger tables use a sort-merge join, where adaptive query execution (AQE) splits skewed partitions. Unless the
    session is configured otherwise, skew join optimization is forced on, even if a downstream aggregation then
    needs an extra shuffle.
    """
    conf = lookup.sparkSession.conf
    lookup = materialize(lookup)
    if _size_in_bytes(lookup) <= int(
        conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    ):
        return F.broadcast(lookup)
    conf.set(FORCE_SKEW_JOIN_SETTING, conf.get(FORCE_SKEW_JOIN_SETTING, "true"))
    return lookup.hint("merge")


def _size_in_bytes(df: DataFrame) -> int:
    """Estimate the size of a DataFrame with numeric, date, string and numeric array columns."""
    row_size = F.lit(_BYTES_PER_VALUE * (len(df.columns) + 1))
    for name, data_type in df.dtypes:
        if data_type == "string":
            row_size += F.zeroifnull(F.octet_length(name))
        elif data_type.startswith("array"):
            row_size += _BYTES_PER_VALUE * F.zeroifnull(F.array_size(name))
    return df.agg(F.sum(row_size)).first()[0] or 0


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left or anti join using null-safe equality on the join keys."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_column_blocks(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Left join the DataFrames on ``keys``. The first DataFrame determines which keys appear in the result."""
    return reduce(lambda left, right: left.join(right, list(keys), "left"), dfs)


def upsert_lookup(
    lookup: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``lookup``, replacing rows with matching keys and inserting the rest."""
    return lookup.join(updates, list(keys), "left_anti").unionByName(updates)
