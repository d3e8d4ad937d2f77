from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from daycast.functions.devices import device_family
from daycast.operators import events, rows, sessions
from daycast.operators.encoding import apply_scaling, fit_scaling
from daycast.plans import usage
from daycast.sources.outputs import Outputs
from tests.support import (
    INSTALL_TIMESTAMP,
    NAN,
    assert_same_rows,
    event,
    physical_plan,
    run_sql,
    table,
    collect_sorted_rows,
)

SECONDS_PER_DAY = 86_400


def make_events_df(spark, *records):
    return table(spark, "usage_events", records)


def test_first_day_filter_floors_elapsed_time_to_minutes(spark):
    events_df = make_events_df(
        spark,
        event(-1),
        event(0),
        event(SECONDS_PER_DAY + 59),
        event(SECONDS_PER_DAY + 60),
    )
    assert collect_sorted_rows(
        events.clean_events(events_df), "row_id", events.HOURS_TO_EVENT
    ) == [(1, 0), (2, 24)]
    discarded_df = events.discarded_events(events_df)
    assert collect_sorted_rows(discarded_df, "row_id", "rule_name") == [
        (0, "after_install"),
        (3, "within_first_day"),
    ]


def test_late_conversion_starts_one_minute_after_first_day(spark):
    subscriber_events = [
        event(subscription_date=INSTALL_TIMESTAMP + timedelta(seconds=offset))
        for offset in (-5, SECONDS_PER_DAY + 59, SECONDS_PER_DAY + 60)
    ]
    events_df = make_events_df(spark, event(), *subscriber_events)
    assert collect_sorted_rows(events.clean_events(events_df), "row_id") == [(0,), (3,)]
    assert collect_sorted_rows(events.late_converter_events(events_df), "row_id") == [
        (3,)
    ]


def test_event_gaps_are_computed_per_session(spark):
    events_df = make_events_df(
        spark,
        event(40),
        event(0),
        event(1020, session="b"),
        event(10),
        event(1000, session="b"),
    )
    assert collect_sorted_rows(
        sessions.event_gaps(events_df), "row_id", "previous_row_id", "gap_seconds"
    ) == [
        (0, 3, 30),
        (2, 4, 20),
        (3, 1, 10),
    ]
    assert collect_sorted_rows(sessions.gap_stats(events_df)) == [("u", 3, 20, 20, 10)]


def test_event_gaps_are_floored_and_span_midnight(spark):
    midnight = 12 * 3600
    events_df = make_events_df(
        spark,
        event(midnight - 0.9),
        event(midnight - 0.1),
        event(midnight + 2.8),
        event(0, user="alone"),
    )
    assert collect_sorted_rows(sessions.gap_stats(events_df)) == [
        ("u", 2, 1, 1, pytest.approx(2**0.5))
    ]


def test_first_action_durations_skip_missing_durations(spark):
    events_df = make_events_df(
        spark,
        event(9, usage_duration=100.0),
        event(0, usage_duration=NAN),
        event(5, usage_duration=7.0),
        event(5, usage_duration=50.0),
        event(0, session="untimed", usage_duration=None),
    )
    assert collect_sorted_rows(sessions.first_action_durations(events_df)) == [
        ("u", 2, 7.0)
    ]


def test_first_non_null_and_first_row_differ_on_nulls(spark):
    devices_df = make_events_df(spark, event(device=None), event(device="x")).select(
        "id_for_vendor", "row_id", "device"
    )
    assert (
        rows.first_non_null_per_key(devices_df, ["id_for_vendor"], "row_id", ["device"])
        .first()
        .device
        == "x"
    )
    assert (
        rows.first_row_per_key(devices_df, ["id_for_vendor"], "row_id").first().device
        is None
    )


def test_device_family_matches_in_precedence_order(spark):
    expected = {
        "iPad Air": "ipad",
        "IPHONE 8": "iphone",
        "iphone ipad": "ipad",
        "Pixel ": "pixel ",
        None: None,
    }
    devices_df = make_events_df(spark, *(event(device=name) for name in expected))
    assert (
        dict(devices_df.select("device", device_family("device")).collect()) == expected
    )


def test_outlier_filter_drops_boundary_and_missing_values(spark):
    hours_df = spark.createDataFrame(
        [(-3.0,), (7.9,), (8.0,), (None,), (NAN,)], "hours double"
    )
    assert collect_sorted_rows(rows.filter_below_bounds(hours_df, {"hours": 8})) == [
        (-3.0,),
        (7.9,),
    ]


def test_scaling_uses_training_statistics_only(spark):
    schema = "varies int, constant double, unknown double"
    train_df = spark.createDataFrame(
        [(1, 0.1, None), (3, 0.1, None), (None, 0.1, None)], schema
    )
    scaling = fit_scaling(train_df, train_df.columns)
    assert collect_sorted_rows(apply_scaling(train_df, scaling)) == [
        (None, 0, None),
        (-1, 0, None),
        (1, 0, None),
    ]
    assert collect_sorted_rows(
        apply_scaling(spark.createDataFrame([(5, 1.1, 4.0)], schema), scaling)
    ) == [(3, 1, None)]


def test_jobs_write_side_outputs(spark, odd_data, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    usage.clean_usage_events(spark, odd_data, outputs.folder)
    usage.country_gdp_tiers(spark, odd_data, outputs.folder)
    devices_df = usage.device_one_hot(spark, odd_data, outputs.folder)
    assert_same_rows(outputs.read("filter_loss"), run_sql("filter_loss", odd_data))
    assert collect_sorted_rows(outputs.read("unresolved_aliases")) == [
        ("Borea", "Former")
    ]
    assert collect_sorted_rows(outputs.read("device_families")) == collect_sorted_rows(
        devices_df.dropna().groupBy("device_family").count()
    )


def test_filter_loss_reports_three_steps_on_empty_input(spark, no_data):
    assert collect_sorted_rows(
        usage.filter_loss(spark, no_data), "step", "rows_after", "loss"
    ) == [(n, 0, None) for n in (1, 2, 3)]


def test_cleaning_avoids_shuffle_and_allows_predicate_pushdown(spark, tiny_data):
    single_user_df = (
        usage.load_first_day_events(spark, tiny_data)
        .filter(F.col("id_for_vendor") == "u")
        .select("row_id")
    )
    plan = physical_plan(single_user_df)
    assert "Exchange" not in plan
    assert "EqualTo(id_for_vendor,u)" in plan
    assert "feature_name" not in plan


def test_feature_table_scans_events_twice_without_expand_operator(spark, tiny_data):
    plan = physical_plan(usage.load_user_features(spark, tiny_data))
    assert plan.count("usage_events.parquet") == 2 and "Expand" not in plan
