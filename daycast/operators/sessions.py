"""Session-level metrics for app usage events.

A session is keyed by user and session ID; events with a null in either key are excluded. Installs that cannot
read their ID all report the same one, so every operator here must tolerate skewed user and session keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daycast.columns import EVENT_TIME, ROW_ID, SESSION, USER
from daycast.functions.durations import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    epoch_micros,
    micros_to_seconds,
)
from daycast.functions.numeric import floor_to, is_finite, total
from daycast.operators.ordering import with_running_sums_and_lags
from daycast.operators.quantiles import quantile_of_counts

# Despite their names, these describe gaps within sessions.
GAP_MEAN = "delta_s_between_sessions_mean"
GAP_MEDIAN = "delta_s_between_sessions_median"
GAP_STD = "delta_s_between_sessions_std"
GAP_FEATURES = (GAP_MEAN, GAP_MEDIAN, GAP_STD)


def _filter_session_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col(USER).isNotNull() & F.col(SESSION).isNotNull())


def actions_per_session(events: DataFrame) -> DataFrame:
    """Return each user's session count and mean number of actions (non-null ``accepted`` values) per session."""
    sessions = (
        _filter_session_events(events)
        .groupBy(USER, SESSION)
        .agg(F.count("accepted").alias("actions"))
    )
    return sessions.groupBy(USER).agg(
        F.count("*").alias("sessions"), F.avg("actions").alias("action_per_session")
    )


def first_action_durations(events: DataFrame) -> DataFrame:
    """Return each user's session count and the sum of each session's first finite duration, in seconds."""
    sort_key = F.when(is_finite("usage_duration"), F.struct(EVENT_TIME, ROW_ID))
    first_duration = F.min_by("usage_duration", sort_key)
    sessions = (
        _filter_session_events(events)
        .groupBy(USER, SESSION)
        .agg(first_duration.alias("opening"))
    )
    return sessions.groupBy(USER).agg(
        F.count("*").alias("sessions"), total("opening").alias("opening_seconds")
    )


def event_gaps(events: DataFrame) -> DataFrame:
    """Return the previous row ID and the gap in whole seconds for every event except a session's first."""
    times = _filter_session_events(events).select(
        ROW_ID, USER, SESSION, epoch_micros(EVENT_TIME).alias("micros")
    )
    lagged = with_running_sums_and_lags(
        times, ["micros", ROW_ID], [USER, SESSION], previous=[ROW_ID, "micros"]
    )
    gap = micros_to_seconds(F.col("micros") - F.col("previous_micros"))
    return lagged.filter(gap.isNotNull()).select(
        ROW_ID, USER, SESSION, "previous_row_id", gap.alias("gap_seconds")
    )


def _count_gaps_and_session_starts(events: DataFrame) -> DataFrame:
    """Count occurrences (``copies``) of each whole-second ``gap`` per user. A null gap marks a session start.

    Events are first aggregated into one-second buckets per session. Every gap then falls within a bucket (and
    is 0), between two buckets of the same day, or between two days. This bounds each window partition by the
    number of seconds in a day or days in the log, regardless of how many events a session has.
    """
    micros = F.col("micros")
    total_count = F.sum("copies").alias("copies")
    times = (
        _filter_session_events(events)
        .select(USER, SESSION, epoch_micros(EVENT_TIME).alias("micros"))
        .dropna()
    )
    second_buckets = times.groupBy(
        USER, SESSION, floor_to(micros, MICROS_PER_SECOND)
    ).agg(
        F.count("*").alias("events"),
        F.min(micros).alias("start"),
        F.max(micros).alias("end"),
    )

    def gap_since_previous(window: WindowSpec) -> Column:
        return micros_to_seconds(F.col("start") - F.lag("end").over(window))

    day_window = Window.partitionBy(USER, SESSION, "day").orderBy("start")
    day_end = F.max("end").over(
        day_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    stacked_counts = F.stack(
        F.lit(2),
        "gap",
        F.lit(1).cast("bigint"),
        F.lit(0).cast("bigint"),
        F.col("events") - 1,
    )
    # Only each day's first bucket has a null gap. Those share one partition per session; the rest stay split by day.
    cross_day_window = Window.partitionBy(
        USER, SESSION, F.when(F.col("gap").isNotNull(), F.col("day"))
    ).orderBy("start")
    return (
        second_buckets.withColumn("day", floor_to(F.col("start"), MICROS_PER_DAY))
        .withColumns({"gap": gap_since_previous(day_window), "end": day_end})
        .withColumn("gap", F.coalesce("gap", gap_since_previous(cross_day_window)))
        .select(USER, stacked_counts.alias("gap", "copies"))
        .filter(F.col("copies") > 0)
        .groupBy(USER, "gap")
        .agg(total_count)
    )


def gap_counts(events: DataFrame) -> DataFrame:
    """Count occurrences (``copies``) of each whole-second ``gap`` per user."""
    return _count_gaps_and_session_starts(events).dropna(subset=["gap"])


def summarize_gaps(counts: DataFrame, extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Aggregate ``gap_counts`` per user into count, mean, median, sample standard deviation and any ``extra_aggs``.

    A user has one row per distinct gap length, so the log's time span bounds the window partition size.
    """
    user_window = Window.partitionBy(USER).orderBy("gap")
    running_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gap = F.col("gap").cast("double")
    frequency = F.col("copies")
    # Sums of whole seconds are exact, so the features do not depend on row order.
    count = F.sum(frequency)
    gap_sum = F.sum(gap * frequency)
    sum_squares = F.sum(gap * gap * frequency)
    variance = F.try_divide(
        count * sum_squares - gap_sum * gap_sum, count * (count - 1.0)
    )
    return (
        counts.withColumns(
            {
                "running_copies": count.over(running_window),
                "total_copies": count.over(full_window),
            }
        )
        .groupBy(USER)
        .agg(
            count.alias("gaps"),
            (gap_sum / count).alias(GAP_MEAN),
            quantile_of_counts("gap", 0.5).alias(GAP_MEDIAN),
            F.sqrt(F.greatest(variance, F.lit(0.0))).alias(GAP_STD),
            *extra_aggs,
        )
    )


def gap_stats(events: DataFrame) -> DataFrame:
    """Return gap statistics per user, pooled across sessions. Users with no gaps are omitted."""
    return summarize_gaps(gap_counts(events))


def session_stats(events: DataFrame) -> DataFrame:
    """Compute ``gap_stats`` and each user's number of ``sessions`` with a timestamped event in a single pass."""
    is_gap = F.col("gap").isNotNull()
    frequency = F.col("copies")
    count_exprs = {
        "sessions": F.when(~is_gap, frequency),
        "copies": F.when(is_gap, frequency),
    }
    return summarize_gaps(
        _count_gaps_and_session_starts(events).withColumns(count_exprs),
        [F.sum("sessions").alias("sessions")],
    )
