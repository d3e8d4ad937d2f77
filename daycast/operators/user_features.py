"""Aggregate cleaned events into one feature row per user.

The events are scanned twice: once for timestamps and once for everything else. Both passes partially aggregate
before the shuffle and produce co-partitioned output, so joining them needs no further shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daycast.columns import LABEL, ROW_ID, SESSION, USER
from daycast.functions.devices import DEVICE_FAMILIES, device_family
from daycast.functions.durations import SECONDS_PER_HOUR
from daycast.functions.expressions import alias_columns
from daycast.functions.numeric import total
from daycast.operators.encoding import one_hot
from daycast.operators.joins import join_column_blocks, broadcast_if_small
from daycast.operators.rows import first_non_null
from daycast.operators.sessions import (
    GAP_FEATURES,
    GAP_MEAN,
    GAP_MEDIAN,
    GAP_STD,
    session_stats,
)

DEVICE_FLAGS = tuple(f"device_{family}" for family in DEVICE_FAMILIES)

FEATURES = (
    "total_usage_time",
    "num_unique_features",
    "num_of_unique_sessions",
    "accepted_mean",
    "actions_count",
    "gdp_value",
    *GAP_FEATURES,
    *DEVICE_FLAGS,
    "action_per_session",
    "normalize_usage_time",
)
ENCODED_FEATURES = ("gdp_value", *DEVICE_FLAGS)
MEASURED_FEATURES = tuple(name for name in FEATURES if name not in ENCODED_FEATURES)

# Users with a null in any of these columns are excluded from training.
REQUIRED_COLUMNS = ("gdp_value", "accepted_mean", LABEL)

# Exclusive upper bounds of plausible first-day behaviour.
OUTLIER_BOUNDS = {
    "total_usage_time": 8,
    "actions_count": 100,
    GAP_MEAN: 500,
    GAP_MEDIAN: 500,
    GAP_STD: 400,
    "action_per_session": 30,
    "normalize_usage_time": 250,
}


def drop_null_users(events: DataFrame) -> DataFrame:
    """Drop events with a null user ID."""
    return events.filter(F.col(USER).isNotNull())


def _usage_sums() -> dict[str, Column]:
    return {
        "usage_seconds": total("usage_duration"),
        "actions": F.count("accepted"),
        "accepted_actions": F.sum("accepted"),
        "actions_in_sessions": F.count(
            F.when(F.col(SESSION).isNotNull(), F.col("accepted"))
        ),
    }


def usage_agg_exprs() -> dict[str, Column]:
    """Return aggregate expressions for the per-user sums and counts that ``usage_feature_exprs`` requires."""
    return {
        **_usage_sums(),
        "feature_names": F.count_distinct("feature_name"),
        "sessions": F.count_distinct(SESSION),
    }


def usage_feature_exprs() -> dict[str, Column]:
    """Return expressions that derive usage hours, counts and action rates from the ``usage_agg_exprs`` columns."""
    return {
        "total_usage_time": F.col("usage_seconds") / SECONDS_PER_HOUR,
        "num_unique_features": F.col("feature_names"),
        "num_of_unique_sessions": F.col("sessions"),
        "accepted_mean": F.try_divide("accepted_actions", "actions"),
        "actions_count": F.col("actions"),
        "action_per_session": F.try_divide("actions_in_sessions", "sessions"),
    }


def usage_aggregates(events: DataFrame) -> DataFrame:
    """Return each user's usage features and mean label."""
    mean_label = F.avg(LABEL).alias("subscriber_mean")
    aggregates = (
        drop_null_users(events)
        .groupBy(USER)
        .agg(*alias_columns(usage_agg_exprs()), mean_label)
    )
    return aggregates.select(
        USER, *alias_columns(usage_feature_exprs()), "subscriber_mean"
    )


def first_country_and_device(events: DataFrame, order_col: str = ROW_ID) -> DataFrame:
    """Return the country of each user's first event, even if null, and the family of their first non-null device."""
    first_seen = (
        drop_null_users(events)
        .groupBy(USER, "country", "device")
        .agg(F.min(order_col).alias(order_col))
    )
    return first_seen.groupBy(USER).agg(*_country_and_device_exprs(order_col))


def _country_and_device_exprs(order_col: str) -> list[Column]:
    family = device_family(first_non_null("device", order_col))
    return [
        F.min_by("country", order_col).alias("country"),
        family.alias("device_family"),
    ]


def _aggregate_user_profiles(events: DataFrame, order_col: str) -> DataFrame:
    """Compute the per-user aggregates that need no timestamps, pre-aggregating with strings only as grouping keys.

    This allows a hash aggregate. Aggregating string values directly would force a sort aggregate over the events.
    """
    sum_exprs = {
        **_usage_sums(),
        "labels": F.count(LABEL),
        "positive_labels": F.sum(LABEL),
    }
    grouped = drop_null_users(events).groupBy(USER, "feature_name", "country", "device")
    partial_aggs = grouped.agg(
        *alias_columns(sum_exprs), F.min(order_col).alias(order_col)
    )
    feature_count = F.count_distinct("feature_name").alias("feature_names")
    return partial_aggs.groupBy(USER).agg(
        *(F.sum(name).alias(name) for name in sum_exprs),
        feature_count,
        *_country_and_device_exprs(order_col),
    )


def with_gdp_tier(users: DataFrame, tiers: DataFrame) -> DataFrame:
    """Add ``gdp_value``, the GDP tier of the row's country, or null if the lookup has no match."""
    lookup = broadcast_if_small(tiers.select("country", "gdp_value"))
    return users.join(lookup, "country", "left").select(*users.columns, "gdp_value")


def with_device_flags(
    users: DataFrame, families: Sequence[str] = DEVICE_FAMILIES
) -> DataFrame:
    """One-hot encode the device family as ``device_<family>`` columns. Unlisted families encode as all zeros."""
    return one_hot(users, "device_family", families, prefix="device")


def assemble_features(
    events: DataFrame, tiers: DataFrame, order_col: str = ROW_ID
) -> DataFrame:
    """Build the features and label for every user, keeping rows with nulls.

    The label is the mean label rounded down, so a user counts as a subscriber only if all their
    labelled events are positive. ``order_col`` determines each user's first event.
    """
    profiles = with_device_flags(
        with_gdp_tier(_aggregate_user_profiles(events, order_col), tiers)
    )
    aggregates = join_column_blocks([profiles, session_stats(events)], [USER]).fillna(
        0, ["sessions"]
    )
    users = aggregates.withColumns(usage_feature_exprs())
    intensity = (
        F.col("total_usage_time")
        * F.col("num_of_unique_sessions")
        * F.col("action_per_session")
    )
    derived = {
        "normalize_usage_time": intensity,
        LABEL: F.floor(F.try_divide("positive_labels", "labels")).cast("int"),
    }
    return (
        users.fillna(0.0, GAP_FEATURES)
        .withColumns(derived)
        .select(USER, *FEATURES, LABEL)
    )


def feature_table(
    events: DataFrame, tiers: DataFrame, order_col: str = ROW_ID
) -> DataFrame:
    """Build the training table: the rows of ``assemble_features`` with no missing ``REQUIRED_COLUMNS``."""
    return assemble_features(events, tiers, order_col).dropna(subset=REQUIRED_COLUMNS)
