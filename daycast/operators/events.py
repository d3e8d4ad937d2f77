"""Filters that restrict usage events to the data available at the end of a user's first day.

All rules are row-level predicates, so the same code handles batch and streaming input without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daycast.columns import (
    EVENT_TIME,
    INSTALL_TIME,
    LABEL,
    ROW_ID,
    SUBSCRIPTION_TIME,
    USER,
)
from daycast.functions.durations import (
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    whole_minutes_between,
)
from daycast.functions.expressions import all_of
from daycast.functions.numeric import finite_or_null
from daycast.operators.rows import first_row_per_key

HOURS_TO_EVENT = "time_from_install_to_last_usage"
HOURS_TO_SUBSCRIPTION = "time_from_install_to_subscribe"


def _minutes_to(timestamp_col: str) -> Column:
    return whole_minutes_between(INSTALL_TIME, timestamp_col)


def cleaning_rules(window_minutes: int = MINUTES_PER_DAY) -> dict[str, Column]:
    """Return the predicates that define a valid event in the observation window, in loss report order.

    Users who subscribe within the window are excluded because their outcome is already known.
    """
    is_late_conversion = _minutes_to(SUBSCRIPTION_TIME) > window_minutes
    return {
        "within_first_day": _minutes_to(EVENT_TIME) <= window_minutes,
        "no_early_subscription": _minutes_to(SUBSCRIPTION_TIME).isNull()
        | is_late_conversion,
        "after_install": _minutes_to(EVENT_TIME) >= 0,
    }


def with_elapsed_hours(events: DataFrame) -> DataFrame:
    """Add the hours from install to the event and to the subscription, and set non-finite durations to null."""
    return events.withColumns(
        {
            "usage_duration": finite_or_null("usage_duration"),
            HOURS_TO_EVENT: _minutes_to(EVENT_TIME) / MINUTES_PER_HOUR,
            HOURS_TO_SUBSCRIPTION: _minutes_to(SUBSCRIPTION_TIME) / MINUTES_PER_HOUR,
        }
    )


def clean_events(events: DataFrame, window_minutes: int = MINUTES_PER_DAY) -> DataFrame:
    """Return the events that pass every cleaning rule, with elapsed hours added."""
    return with_elapsed_hours(
        events.filter(all_of(cleaning_rules(window_minutes).values()))
    )


def discarded_events(
    events: DataFrame, window_minutes: int = MINUTES_PER_DAY
) -> DataFrame:
    """Return the rejected events, with elapsed hours and the first failed cleaning rule as ``rule_name``."""
    failures = [
        F.when(~rule.eqNullSafe(True), name)
        for name, rule in cleaning_rules(window_minutes).items()
    ]
    return (
        with_elapsed_hours(events)
        .withColumn("rule_name", F.coalesce(*failures))
        .dropna(subset=["rule_name"])
    )


def late_converter_events(
    events: DataFrame, window_minutes: int = MINUTES_PER_DAY
) -> DataFrame:
    """Return the events whose subscription time is after the observation window, regardless of event time."""
    late_conversions = events.filter(_minutes_to(SUBSCRIPTION_TIME) > window_minutes)
    return with_elapsed_hours(late_conversions).drop(HOURS_TO_EVENT)


def conversion_delays(events: DataFrame) -> DataFrame:
    """Compute install-to-subscription ``wait_minutes`` from each user's first labelled event with a subscription."""
    subscriber_events = events.dropna(subset=[USER, SUBSCRIPTION_TIME, LABEL])
    delays = subscriber_events.select(
        USER, ROW_ID, _minutes_to(SUBSCRIPTION_TIME).alias("wait_minutes")
    )
    return first_row_per_key(delays, [USER], ROW_ID).drop(ROW_ID)
