"""Jobs that transform the usage log into cleaned events and per-user features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.columns import EVENT_TIME, LABEL, ROW_ID, SESSION, USER
from daycast.operators import countries, events, rows, sessions, user_features
from daycast.operators.ordering import with_row_number
from daycast.plans import job
from daycast.sources.outputs import Outputs
from daycast.sources.tables import read_table
from daycast.storage import checkpoint, exists

# Placeholder reported by app installs that cannot read their own ID.
SHARED_USER_ID = "0000000000"


def load_first_day_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the cleaned first-day events as a lazy DataFrame for downstream jobs."""
    return events.clean_events(read_table(spark, input_dir, "usage_events"))


def load_tier_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the country GDP tiers, with overrides applied, as a lazy DataFrame for downstream jobs."""
    tiers = countries.compute_gdp_tiers(read_table(spark, input_dir, "country_gdp"))
    return countries.apply_overrides(
        tiers, read_table(spark, input_dir, "country_overrides")
    )


def load_user_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the user feature table for downstream jobs.

    Computes it from the usage log. If the log is missing, falls back to an existing ``user_features`` table.
    """
    folder = Outputs(spark, input_dir)
    if exists(spark, folder.path("user_features.parquet")) and not exists(
        spark, folder.path("usage_events.parquet")
    ):
        return folder.read("user_features").select(USER, *user_features.FEATURES, LABEL)
    return user_features.feature_table(
        load_first_day_events(spark, input_dir), load_tier_lookup(spark, input_dir)
    )


@job(stores_result=True)
def clean_usage_events(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter events to each user's first 24 hours, excluding users who subscribed within that window.

    Writes ``clean_events``, and ``filter_loss`` with the share of rows that each rule removed.
    """
    output_tables = Outputs(spark, output_dir).write_all(
        clean_events=load_first_day_events(spark, input_dir),
        filter_loss=filter_loss(spark, input_dir),
    )
    return output_tables["clean_events"]


@job
def filter_loss(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the events removed by each cleaning rule when the rules are applied in sequence."""
    return rows.filter_loss(
        read_table(spark, input_dir, "usage_events"), events.cleaning_rules()
    )


@job
def discarded_usage_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the discarded events counted in ``filter_loss``, each with the rule that removed it."""
    return events.discarded_events(read_table(spark, input_dir, "usage_events"))


@job
def keep_late_converters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the full event history of users who subscribed more than 24 hours after installing."""
    return events.late_converter_events(read_table(spark, input_dir, "usage_events"))


@job
def user_event_lookup(
    spark: SparkSession, input_dir: str, *, user_id: str = SHARED_USER_ID
) -> DataFrame:
    """Number one user's first-day events chronologically. The user ID filter is pushed down to the file scan."""
    user_events = load_first_day_events(spark, input_dir).filter(F.col(USER) == user_id)
    detail_columns = [EVENT_TIME, SESSION, "feature_name", "usage_duration", "accepted"]
    numbered = with_row_number(
        user_events.select(ROW_ID, *detail_columns), "event_no", [EVENT_TIME, ROW_ID]
    )
    return numbered.select(ROW_ID, "event_no", *detail_columns)


@job(stores_result=True)
def country_gdp_tiers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    year: int = countries.GDP_YEAR
) -> DataFrame:
    """Bucket countries into quartiles of GDP per capita, then apply the manual tier overrides and aliases.

    Writes ``country_tiers``, and ``unresolved_aliases`` to help maintain the overrides.
    """
    tiers = countries.compute_gdp_tiers(
        read_table(spark, input_dir, "country_gdp"), year
    )
    overrides = read_table(spark, input_dir, "country_overrides")
    output_tables = Outputs(spark, output_dir).write_all(
        country_tiers=countries.apply_overrides(tiers, overrides),
        unresolved_aliases=countries.unresolved_aliases(tiers, overrides),
    )
    return output_tables["country_tiers"]


@job(stores_result=True)
def user_feature_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the classifier's feature table from the raw log: 14 first-day features and the label per user.

    Writes ``user_features``. Users missing a tier, an ``accepted`` value or a label are excluded;
    the ``rows_with_nulls`` job lists them.
    """
    return Outputs(spark, output_dir).write(
        "user_features", load_user_features(spark, input_dir)
    )


@job
def user_usage_aggregates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate first-day events per user: usage hours, distinct features and sessions, acceptance and label."""
    return user_features.usage_aggregates(load_first_day_events(spark, input_dir)).drop(
        "action_per_session"
    )


@job
def actions_per_session(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each user's mean number of actions per first-day session."""
    return sessions.actions_per_session(load_first_day_events(spark, input_dir))


@job
def event_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pair each first-day event with the previous event in its session, and compute the gap in seconds."""
    return sessions.event_gaps(load_first_day_events(spark, input_dir))


@job
def event_gap_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the mean, median and dispersion of each user's within-session event gaps."""
    return sessions.gap_stats(load_first_day_events(spark, input_dir))


@job
def session_opening_duration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum the duration of the first timed action in each first-day session, per user."""
    return sessions.first_action_durations(load_first_day_events(spark, input_dir))


@job
def user_gdp_tier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each user the GDP tier of the country on their first cleaned event."""
    user_attributes = user_features.first_country_and_device(
        load_first_day_events(spark, input_dir)
    )
    return user_features.with_gdp_tier(
        user_attributes.select(USER, "country"), load_tier_lookup(spark, input_dir)
    )


@job
def device_one_hot(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each user's first known device to a device family and one-hot encode it.

    Writes ``device_families``, the observed families and their user counts, for encoding new users.
    """
    user_attributes = user_features.first_country_and_device(
        load_first_day_events(spark, input_dir)
    )
    users = checkpoint(user_attributes.select(USER, "device_family"))
    family_counts = (
        users.dropna().groupBy("device_family").agg(F.count("*").alias("users"))
    )
    Outputs(spark, output_dir).write("device_families", family_counts)
    return user_features.with_device_flags(users)


@job
def first_non_null_per_user(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a profile per user from the first non-null value of each column, in ingestion order."""
    raw_events = read_table(spark, input_dir, "usage_events")
    columns = [
        name for name in raw_events.columns if name not in (ROW_ID, USER, EVENT_TIME)
    ]
    cleaned_events = user_features.drop_null_users(events.clean_events(raw_events))
    return rows.first_non_null_per_key(cleaned_events, [USER], ROW_ID, columns)


@job
def first_event_per_user(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each user's first cleaned event in ingestion order, nulls included. This row determines their country."""
    return rows.first_row_per_key(
        user_features.drop_null_users(load_first_day_events(spark, input_dir)),
        [USER],
        ROW_ID,
    )
