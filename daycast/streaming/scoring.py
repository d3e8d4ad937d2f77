"""Score users as soon as their first-day window closes.

A user's window closes 24 hours plus a grace period after the install time reported by their first events. Events are
buffered in a table until then, and the user is scored exactly once. First-day events that arrive afterwards, whether
delayed or from a reinstall with the same id, go to ``late_events``. Each one is therefore scored, pending or late.

Individual device clocks are unreliable, so the watermark uses the server's ``received_at`` when available.
Otherwise it is the latest event time reached by at least 10% of a batch's users, and by no fewer than a quorum.
The watermark never decreases.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daycast.columns import EVENT_TIME, INSTALL_TIME, RECEIVED_TIME, ROW_ID, USER
from daycast.functions.durations import MICROS_PER_MINUTE, MINUTES_PER_DAY, epoch_micros
from daycast.functions.expressions import all_of
from daycast.models.classifier import SubscriberModel
from daycast.operators.events import cleaning_rules
from daycast.operators.ordering import with_running_sums_and_lags
from daycast.operators.rows import constant_table
from daycast.operators.user_features import assemble_features, drop_null_users
from daycast.sources.outputs import Outputs, UpsertTable
from daycast.storage import Materializer, scratch_tables
from daycast.streaming.history import DAY, DayLog, UserRecords, split_batch, with_index
from daycast.streaming.sinks import for_each_batch

GRACE_MINUTES = 60
WATERMARK_QUORUM = 5

_LEADING_SHARE = 0.1
# Watermarks are whole minutes since the Unix epoch. This sentinel precedes any real timestamp.
_INITIAL_WATERMARK = -(1 << 62)


def user_scores_table(outputs: Outputs) -> UpsertTable:
    """Return the output table of ``score_closed_days``."""
    return UpsertTable(outputs.path("user_scores"), [USER])


def late_events_table(outputs: Outputs) -> UpsertTable:
    """Return the table of first-day events that arrived after their user was scored."""
    return UpsertTable(outputs.path("late_events"), [ROW_ID])


@dataclass(frozen=True)
class PendingEventBuffer:
    """Buffers events until ``closes_at``. Each is written once, and a schedule tracks batches with pending events."""

    outputs: Outputs

    @property
    def events(self) -> UpsertTable:
        return UpsertTable(self.outputs.path("waiting_events"), [ROW_ID])

    @property
    def schedule(self) -> UpsertTable:
        """The count of pending ``events`` after each batch, by ``closes_at`` and source batch (``arrived_in``)."""
        return UpsertTable(
            self.outputs.path("waiting_schedule"), ["arrived_in", "closes_at"]
        )

    def exchange(
        self,
        new_events: DataFrame,
        previous_watermark: int,
        watermark: int,
        batch_id: int,
    ) -> DataFrame:
        """Buffer a batch's pending events and return all whose window closed in ``(previous_watermark, watermark]``."""
        spark = new_events.sparkSession
        is_open = F.col("closes_at") > watermark
        pending_events = self.events.upsert(new_events.filter(is_open), batch_id)
        ready_events = new_events.filter(~is_open)
        schedule = pending_events.groupBy(
            F.lit(batch_id).alias("arrived_in"), "closes_at"
        ).agg(F.count("*").alias("events"))
        if batch_id:
            previous_schedule = self.schedule.revision_rows(
                spark, [batch_id - 1], schedule.schema
            )
            schedule = schedule.unionByName(previous_schedule.filter(is_open))
            if ready_batch_ids := [
                source_batch_id
                for (source_batch_id,) in previous_schedule.filter(~is_open)
                .select("arrived_in")
                .distinct()
                .collect()
            ]:
                buffered_events = self.events.revision_rows(
                    spark, ready_batch_ids, new_events.schema
                )
                ready_events = ready_events.unionByName(
                    buffered_events.filter(
                        F.col("closes_at").between(previous_watermark + 1, watermark)
                    )
                )
        self.schedule.upsert(schedule, batch_id)
        return ready_events


def score_closed_days(
    events: DataFrame,
    model: SubscriberModel,
    tiers: DataFrame,
    outputs: Outputs,
    trigger_interval: str | None = None,
    grace_minutes: int = GRACE_MINUTES,
    quorum: int = WATERMARK_QUORUM,
) -> StreamingQuery:
    """Write each user's features, score and decision to ``user_scores`` exactly once.

    Per-user state is limited to the user's id and days.
    """
    watermark_table = UpsertTable(outputs.path("stream_clock"), ["minute"])
    close_time_state = UserRecords(DayLog(outputs.path("closing_times")))
    is_first_day = all_of(cleaning_rules().values())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(
            batch_df.sparkSession, release_shuffles=False
        ) as materialize:
            score_batch(materialize, batch_df, batch_id)

    def score_batch(
        materialize: Materializer, batch_df: DataFrame, batch_id: int
    ) -> None:
        spark, (new_events, users) = batch_df.sparkSession, split_batch(
            batch_df, only=is_first_day, store=materialize
        )
        previous_watermark = _read_previous_watermark(spark, watermark_table, batch_id)
        watermark = max(previous_watermark, _compute_watermark(new_events, quorum))
        watermark_table.upsert(
            constant_table(spark, [(watermark,)], "minute bigint"), batch_id
        )

        first_day_events = new_events.filter(is_first_day).drop(DAY)
        candidate_close_times = _window_close_times(
            first_day_events, previous_watermark, grace_minutes
        )
        existing_close_times = close_time_state.previous(
            candidate_close_times, users, batch_id
        )
        joined_df = candidate_close_times.withColumnRenamed(
            "closes_at", "proposed"
        ).join(existing_close_times, USER, "left")
        close_times = materialize(
            joined_df.select(
                USER, F.coalesce("closes_at", "proposed").alias("closes_at")
            )
        )
        close_time_state.store(close_times, users, batch_id)

        windowed_events = materialize(first_day_events.join(close_times, USER))
        is_late = F.col("closes_at") <= previous_watermark
        late_events_table(outputs).upsert(
            windowed_events.filter(is_late).select(*events.columns), batch_id
        )
        ready_events = PendingEventBuffer(outputs).exchange(
            windowed_events.filter(~is_late), previous_watermark, watermark, batch_id
        )
        if not batch_id or not ready_events.isEmpty():
            predictions = model.decide(
                assemble_features(ready_events, tiers).select(
                    USER, *model.classifier.features
                )
            )
            user_scores_table(outputs).upsert(predictions, batch_id)

    return for_each_batch(
        with_index(drop_null_users(events), only=is_first_day),
        outputs,
        "user_scores",
        trigger_interval,
        process_batch,
    )


def _epoch_minute(timestamp_col: str) -> Column:
    return F.floor(epoch_micros(timestamp_col) / MICROS_PER_MINUTE)


def _read_previous_watermark(
    spark: SparkSession, watermark_table: UpsertTable, batch_id: int
) -> int:
    return (
        watermark_table.revision_rows(spark, [batch_id - 1], "minute bigint")
        .first()
        .minute
        if batch_id
        else _INITIAL_WATERMARK
    )


def _compute_watermark(events: DataFrame, quorum: int) -> int:
    if RECEIVED_TIME in events.columns:
        return events.agg(
            F.coalesce(F.max(_epoch_minute(RECEIVED_TIME)), F.lit(_INITIAL_WATERMARK))
        ).first()[0]
    latest_per_user = (
        events.dropna(subset=[EVENT_TIME])
        .groupBy(USER)
        .agg(F.max(_epoch_minute(EVENT_TIME)).alias("minute"))
    )
    cumulative_counts = with_running_sums_and_lags(
        latest_per_user.groupBy("minute").count(), [F.desc("minute")], sums=["count"]
    )
    has_quorum = F.col("running_count") >= F.greatest(
        F.lit(quorum), _LEADING_SHARE * F.col("total_count")
    )
    return (
        cumulative_counts.filter(has_quorum)
        .agg(F.coalesce(F.max("minute"), F.lit(_INITIAL_WATERMARK)))
        .first()[0]
    )


def _window_close_times(
    events: DataFrame, watermark: int, grace_minutes: int
) -> DataFrame:
    """Compute window close times, treating every user as new. Users first seen late still get the grace period."""
    # Add two minutes: minute 1440 is still inside the window, and the install time is rounded down by up to one more.
    install_minute = F.min(_epoch_minute(INSTALL_TIME))
    first_seen_minute = F.lit(watermark)
    window_minutes = MINUTES_PER_DAY + 2
    if RECEIVED_TIME in events.columns:
        first_seen_minute = F.min(_epoch_minute(RECEIVED_TIME))
        # In server time, the install is no later than an event's arrival time minus the time elapsed since install.
        install_minute = F.min(
            _epoch_minute(RECEIVED_TIME)
            - _epoch_minute(EVENT_TIME)
            + _epoch_minute(INSTALL_TIME)
        )
    return events.groupBy(USER).agg(
        (
            F.greatest(install_minute + window_minutes, first_seen_minute + 1)
            + grace_minutes
        ).alias("closes_at")
    )
