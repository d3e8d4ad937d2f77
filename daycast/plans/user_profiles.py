"""Jobs that profile users: class balance, feature distributions by class and time to conversion."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.columns import LABEL, ROW_ID, SESSION, USER
from daycast.functions.durations import MINUTES_PER_DAY
from daycast.functions.expressions import all_of
from daycast.functions.numeric import round_for_comparison
from daycast.operators import profiling, rows
from daycast.operators.correlation import column_correlations
from daycast.operators.events import conversion_delays
from daycast.operators.profiling import FEATURE, POPULATION
from daycast.operators.rows import constant_table
from daycast.operators.user_features import (
    FEATURES,
    REQUIRED_COLUMNS,
    assemble_features,
    drop_null_users,
)
from daycast.plans import job
from daycast.plans.usage import (
    load_first_day_events,
    load_user_features,
    session_opening_duration,
    load_tier_lookup,
)
from daycast.storage import checkpoint

# Theta sketches with 2^14 entries are exact up to that cardinality, with about 0.8% relative error above it.
_SKETCH_BITS = 14


def _feature_names_df(spark: SparkSession, names: list[str]) -> DataFrame:
    return constant_table(spark, zip(names), f"{FEATURE} string")


def _with_class_and_overall_populations(users: DataFrame) -> DataFrame:
    return profiling.with_population(
        users, {**profiling.class_populations(LABEL), "all": F.lit(True)}
    )


def _describe_classes(users: DataFrame, features: list[str]) -> DataFrame:
    classes = profiling.class_populations(LABEL)
    long_df = profiling.melt(
        profiling.with_population(checkpoint(users), classes), features, [POPULATION]
    )
    schema = f"{POPULATION} string, {FEATURE} string"
    return profiling.describe(
        long_df, constant_table(users.sparkSession, product(classes, features), schema)
    )


def _load_labelled_first_action_durations(
    spark: SparkSession, input_dir: str
) -> DataFrame:
    labels = load_user_features(spark, input_dir).select(USER, LABEL)
    durations = session_opening_duration(spark, input_dir).join(labels, USER)
    return durations.select(
        LABEL, round_for_comparison("opening_seconds").alias("opening_seconds")
    )


@job
def rows_with_nulls(spark: SparkSession, input_dir: str) -> DataFrame:
    """List users with null features, flagging those dropped from the feature table as a result."""
    users = assemble_features(
        load_first_day_events(spark, input_dir), load_tier_lookup(spark, input_dir)
    )
    has_required_values = all_of(F.col(name).isNotNull() for name in REQUIRED_COLUMNS)
    return rows.rows_with_nulls(users).select(
        USER, "null_columns", (~has_required_values).alias("dropped")
    )


@job
def class_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count both classes across events, users and feature rows, to show data loss during feature assembly."""
    events = load_first_day_events(spark, input_dir)
    populations = {
        "events": events,
        "users": rows.first_non_null_per_key(
            drop_null_users(events), [USER], ROW_ID, [LABEL]
        ),
        "feature_table": load_user_features(spark, input_dir),
    }
    event_counts, user_counts, feature_row_counts = (
        profiling.class_balance(df, LABEL).select(F.lit(name).alias(POPULATION), "*")
        for name, df in populations.items()
    )
    return event_counts.union(user_counts).union(feature_row_counts)


@job
def approx_class_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct users and sessions per country and class, shuffling theta sketches instead of IDs."""
    labelled_events = drop_null_users(load_first_day_events(spark, input_dir)).filter(
        F.col(LABEL).isin(0, 1)
    )
    id_hashes = {
        "users": F.xxhash64(USER),
        "sessions": F.when(F.col(SESSION).isNotNull(), F.xxhash64(USER, SESSION)),
    }
    estimates = [
        F.theta_sketch_estimate(F.theta_sketch_agg(id_hash, _SKETCH_BITS)).alias(name)
        for name, id_hash in id_hashes.items()
    ]
    return labelled_events.groupBy("country", LABEL).agg(
        F.count("*").alias("n_events"), *estimates
    )


@job
def describe_numeric(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize every feature and the label: count, mean, standard deviation, min, max and exact quartiles."""
    users = checkpoint(load_user_features(spark, input_dir).drop(USER))
    return profiling.describe(
        profiling.melt(users, users.columns), _feature_names_df(spark, users.columns)
    )


@job
def describe_by_class(
    spark: SparkSession, input_dir: str, *, containing: str = ""
) -> DataFrame:
    """Pivot summary statistics by class, for all features or those whose names include ``containing``."""
    users = load_user_features(spark, input_dir)
    features = rows.numeric_columns(users.drop(LABEL), containing)
    summary = _describe_classes(users.select(LABEL, *features), features)
    return profiling.pivot_by_population(
        summary, list(profiling.class_populations(LABEL))
    )


@job
def approx_describe_numeric(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the features by class and overall in one pass, with approximate quartiles."""
    long_df = profiling.melt(
        _with_class_and_overall_populations(load_user_features(spark, input_dir)),
        FEATURES,
        [POPULATION],
    )
    return profiling.approx_describe(long_df, [POPULATION, FEATURE]).drop("std")


@job
def box_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute box plot statistics for every feature and the label, by class and overall."""
    users = checkpoint(load_user_features(spark, input_dir).drop(USER))
    long_df = profiling.melt(
        _with_class_and_overall_populations(users), users.columns, [POPULATION]
    )
    return profiling.box_stats(long_df, [POPULATION, FEATURE])


@job
def correlation_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the correlation matrix of all features and the label, using pairwise-complete observations."""
    matrix = column_correlations(
        load_user_features(spark, input_dir), [*FEATURES, LABEL]
    )
    return matrix.withColumnsRenamed({"a": "feature_a", "b": "feature_b"})


@job
def label_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each feature's correlation with the subscription label."""
    correlations = profiling.label_correlation(
        load_user_features(spark, input_dir), FEATURES, LABEL
    )
    return (
        _feature_names_df(spark, list(FEATURES))
        .join(correlations, FEATURE, "left")
        .fillna(0, ["n"])
    )


@job
def time_to_convert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a single-row summary of late subscribers' conversion delays, in days."""
    delays = conversion_delays(load_first_day_events(spark, input_dir))
    delay_days = checkpoint(
        delays.select((F.col("wait_minutes") / MINUTES_PER_DAY).alias("days"))
    )
    summary = profiling.describe(
        profiling.melt(delay_days, ["days"]), _feature_names_df(spark, ["days"])
    )
    return summary.drop(FEATURE).withColumnRenamed("n", "users")


@job
def time_to_convert_histogram(
    spark: SparkSession, input_dir: str, *, bins: int = 10
) -> DataFrame:
    """Count late subscribers in equal-width bins from the minimum to the maximum conversion delay, in days.

    If all delays are equal, the range is padded by half a day on each side. Returns no rows if there are no delays.
    """
    delays = checkpoint(
        conversion_delays(load_first_day_events(spark, input_dir)).drop(USER)
    )
    min_max_exprs = (
        F.zeroifnull(agg_func("wait_minutes")) for agg_func in (F.min, F.max)
    )
    user_count, min_delay, max_delay = delays.agg(F.count("*"), *min_max_exprs).first()
    padding = MINUTES_PER_DAY // 2 if min_delay == max_delay else 0
    counts = profiling.histogram(
        delays, "wait_minutes", bins, min_delay - padding, max_delay + padding
    )
    return counts.filter(F.lit(user_count > 0)).select(
        "bin",
        (F.col("lower") / MINUTES_PER_DAY).alias("lower_days"),
        (F.col("upper") / MINUTES_PER_DAY).alias("upper_days"),
        F.col("n").alias("users"),
    )


@job
def opening_duration_histogram(
    spark: SparkSession, input_dir: str, *, bins: int = 50, max_seconds: float = 400.0
) -> DataFrame:
    """Compute a density histogram per class of the total time users spend on each session's first action."""
    classes = constant_table(spark, [(0,), (1,)], f"{LABEL} int")
    durations = _load_labelled_first_action_durations(spark, input_dir)
    counts = profiling.histogram(
        durations, "opening_seconds", bins, 0.0, max_seconds, classes
    )
    return counts.drop("upper").withColumnsRenamed(
        {"lower": "lower_seconds", "n": "users"}
    )


@job
def opening_duration_by_class(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize first-action durations by class, including the long tail excluded from the histogram."""
    return _describe_classes(
        _load_labelled_first_action_durations(spark, input_dir), ["opening_seconds"]
    ).drop(FEATURE)
