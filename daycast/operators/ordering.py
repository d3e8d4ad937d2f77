"""Distributed row numbers, running sums and lags over groups of any size.

A window function processes each group in a single task, which fails when a group is an entire class, split
or store. These operators range-partition the rows instead, so a large group spans many similarly sized
partitions. Each partition is processed independently and then adjusted using aggregates of the others.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daycast.operators.joins import broadcast_if_small, join_null_safe
from daycast.session import shuffle_partitions
from daycast.storage import checkpoint

_RANGE_ID = "_range"
_POSITION = "_position"
_GLOBAL_GROUP_KEY = "_whole_table"


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str], keys: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return the sorted rows with their range partition ID and position, along with the grouping keys.

    Range boundaries are sampled, so the checkpoint is required for all consumers to see the same partitioning.
    """
    helper_cols = {
        _RANGE_ID: F.spark_partition_id(),
        _POSITION: F.monotonically_increasing_id(),
    }
    if not keys:
        helper_cols[_GLOBAL_GROUP_KEY] = F.lit(True)
    sorted_df = (
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(helper_cols)
    )
    return checkpoint(sorted_df), list(keys) or [_GLOBAL_GROUP_KEY]


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` should have no ties."""
    sorted_df, group_keys = _range_partition_and_sort(df, order_by, keys)
    stats = sorted_df.groupBy(*group_keys, _RANGE_ID).agg(
        F.count("*").alias("_rows"), F.min(_POSITION).alias("_start")
    )
    rows_before = F.sum("_rows").over(
        Window.partitionBy(*group_keys).orderBy(_RANGE_ID)
    ) - F.col("_rows")
    offsets = stats.select(
        *group_keys, _RANGE_ID, (rows_before + 1 - F.col("_start")).alias("_shift")
    )
    # Without keys there is one offset per partition, so broadcasting is safe; with keys the count is data-dependent.
    joined_df = join_null_safe(
        sorted_df,
        broadcast_if_small(offsets) if keys else F.broadcast(offsets),
        [*group_keys, _RANGE_ID],
    )
    return joined_df.select(
        *df.columns, (F.col(_POSITION) + F.col("_shift")).alias(output_col)
    )


def with_running_sums_and_lags(
    df: DataFrame,
    order_by: Sequence[Column | str],
    keys: Sequence[str] = (),
    *,
    sums: Sequence[str] = (),
    previous: Sequence[str] = (),
) -> DataFrame:
    """Add running sums, totals and lagged values within each group. ``order_by`` must have no ties.

    For each column ``c`` in ``sums``, which must not contain nulls, add ``running_c`` (the cumulative sum
    including the current row) and ``total_c`` (the group total). For each column ``c`` in ``previous``, add
    ``previous_c`` (its value in the preceding row).
    """
    sorted_df, group_keys = _range_partition_and_sort(df, order_by, keys)
    local_window = Window.partitionBy(*group_keys, _RANGE_ID).orderBy(_POSITION)
    running_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    output_cols = {}
    for name in sums:
        output_cols[f"running_{name}"] = F.sum(name).over(running_frame) + F.zeroifnull(
            f"_before_{name}"
        )
        output_cols[f"total_{name}"] = F.coalesce(
            f"_total_{name}", F.sum(name).over(full_frame)
        )
    for name in previous:
        local_lag = F.when(
            F.row_number().over(local_window) > 1, F.lag(name).over(local_window)
        )
        output_cols[f"previous_{name}"] = local_lag.otherwise(F.col(f"_last_{name}"))

    offsets = F.broadcast(_partition_offsets(sorted_df, group_keys, sums, previous))
    # Partition by range ID, as the window's default hash partitioning would assign several ranges to some tasks.
    repartitioned_df = sorted_df.repartitionById(
        shuffle_partitions(df.sparkSession), _RANGE_ID
    )
    joined_df = join_null_safe(
        repartitioned_df, offsets, [*group_keys, _RANGE_ID], "left"
    )
    return joined_df.withColumns(output_cols).select(*df.columns, *output_cols)


def _partition_offsets(
    df: DataFrame, group_keys: list[str], sums: Sequence[str], previous: Sequence[str]
) -> DataFrame:
    """Compute prefix sums, totals and boundary lag values for groups that span multiple range partitions.

    Only a partition's first and last groups can cross a boundary, so there are at most two rows per partition.
    """
    stats = df.groupBy(*group_keys, _RANGE_ID).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(F.max_by(name, _POSITION).alias(f"_end_{name}") for name in previous),
    )
    group_window = Window.partitionBy(*group_keys)
    ordered_window = group_window.orderBy(_RANGE_ID)
    preceding_frame = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        *group_keys,
        _RANGE_ID,
        F.count("*").over(group_window).alias("_parts"),
        *(F.sum(name).over(preceding_frame).alias(f"_before_{name}") for name in sums),
        *(F.sum(name).over(group_window).alias(f"_total_{name}") for name in sums),
        *(
            F.lag(f"_end_{name}").over(ordered_window).alias(f"_last_{name}")
            for name in previous
        ),
    )
    return offsets.filter(F.col("_parts") > 1)
