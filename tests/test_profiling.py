import re

import numpy as np
import pandas as pd
import pytest

from daycast.operators import profiling
from daycast.operators.correlation import (
    column_correlations,
    to_symmetric_matrix,
    series_correlations,
)
from daycast.plans import usage, user_profiles
from daycast.sources.outputs import Outputs
from tests.support import (
    INSTALL_TIMESTAMP,
    NAN,
    event,
    physical_plan,
    table,
    collect_sorted_rows,
    write_tables,
)


def values(spark, *numbers):
    return spark.createDataFrame(
        [("x", float(number)) for number in numbers], "feature string, value double"
    )


def test_whiskers_stop_at_the_last_value_inside_the_fences(spark):
    box_stats_df = profiling.box_stats(values(spark, 1, 2, 3, 4, 100), ["feature"])
    assert collect_sorted_rows(box_stats_df) == [("x", 5, 2, 3, 4, 1, 4, 1)]


def test_only_the_last_bin_includes_its_upper_edge(spark):
    histogram_df = profiling.histogram(
        values(spark, -1, 0, 8, 400, 401, NAN), "value", 50, 0, 400
    )
    assert histogram_df.count() == 50
    assert collect_sorted_rows(histogram_df.where("n > 0"), "bin", "density") == [
        (0, 1 / 24),
        (1, 1 / 24),
        (49, 1 / 24),
    ]


def test_histogram_centers_identical_conversion_times_in_one_day_range(spark, tmp_path):
    subscribed_at = INSTALL_TIMESTAMP + pd.Timedelta(days=3)
    input_dir = write_tables(
        tmp_path,
        usage_events=[
            event(user=user, subscription_date=subscribed_at) for user in "ab"
        ],
    )
    histogram_df = user_profiles.time_to_convert_histogram(spark, input_dir)
    assert collect_sorted_rows(histogram_df.where("users > 0")) == [
        (5, 3.0, pytest.approx(3.1), 2)
    ]


def test_reports_preserve_shape_on_empty_input(spark, no_data):
    assert collect_sorted_rows(user_profiles.time_to_convert(spark, no_data)) == [
        (0, *[None] * 7)
    ]
    assert user_profiles.time_to_convert_histogram(spark, no_data).isEmpty()
    assert (
        collect_sorted_rows(
            user_profiles.correlation_matrix(spark, no_data), "n", "correlation"
        )
        == [(0, None)] * 225
    )
    assert (
        collect_sorted_rows(
            user_profiles.label_correlation(spark, no_data), "n", "correlation"
        )
        == [(0, None)] * 14
    )
    assert (
        collect_sorted_rows(
            user_profiles.opening_duration_histogram(spark, no_data), "users", "density"
        )
        == [(0, None)] * 100
    )
    class_stats_df = user_profiles.describe_by_class(
        spark, no_data, containing="usage_time"
    )
    assert (
        collect_sorted_rows(class_stats_df, "subscriber_value", "no_subscriber_value")
        == [(None, None)] * 14 + [(0, 0)] * 2
    )


@pytest.fixture(scope="module")
def awkward_columns():
    """Return columns covering correlation edge cases: large offset, zero variance on shared rows, and no overlap."""
    rng = np.random.default_rng(3)
    noise = rng.normal(size=300)
    is_early = np.arange(300) < 100
    return pd.DataFrame(
        {
            "plain": np.where(rng.random(300) < 0.2, NAN, noise),
            "far": 1e9 + noise + rng.normal(size=300),
            "constant_early": np.where(is_early, 0.1, noise),
            "early": np.where(is_early, -noise, NAN),
            "late": np.where(is_early, NAN, noise**2),
            "empty": NAN,
        }
    )


def assert_pairwise_correlations(matrix_df, source_pdf):
    cells = matrix_df.collect()
    assert len(cells) == len(source_pdf.columns) ** 2
    for col_a, col_b, n, correlation in cells:
        both_non_null = source_pdf[col_a].notna() & source_pdf[col_b].notna()
        x = source_pdf[col_a][both_non_null]
        y = source_pdf[col_b][both_non_null]
        expected = (
            pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-7)
            if min(x.nunique(), y.nunique()) > 1
            else None
        )
        assert (n, correlation) == (both_non_null.sum(), expected), (col_a, col_b)


def test_column_correlations_merge_across_partitions_without_python_udfs(
    spark, awkward_columns
):
    wide_df = spark.createDataFrame(awkward_columns).repartition(5)
    matrix_df = column_correlations(wide_df, wide_df.columns)
    assert_pairwise_correlations(matrix_df, awkward_columns)
    assert not re.search("Python|InArrow|InPandas", physical_plan(matrix_df))


def test_series_correlations_include_only_overlapping_pairs(
    spark, awkward_columns, as_if_large
):
    long_df = spark.createDataFrame(
        awkward_columns.reset_index().melt(
            "index", var_name="series", value_name="amount"
        )
    )
    pairs_df = series_correlations(long_df, "series", ["index"], "amount")
    assert pairs_df.count() == 14
    assert_pairwise_correlations(
        to_symmetric_matrix(pairs_df, long_df.select("series")), awkward_columns
    )


def test_approx_quartiles_are_within_rank_tolerance(spark, learnable_data):
    users_pdf = usage.load_user_features(spark, learnable_data).toPandas()
    is_subscriber = users_pdf.subscriber == 1
    populations = {
        "all": users_pdf,
        "subscriber": users_pdf[is_subscriber],
        "no_subscriber": users_pdf[~is_subscriber],
    }
    summaries = user_profiles.approx_describe_numeric(spark, learnable_data).collect()
    assert len(summaries) == 3 * 14
    for row in summaries:
        sample = populations[row.population][row.feature].dropna()
        assert (row.n, row.min_value, row.max_value) == (
            len(sample),
            *map(pytest.approx, (sample.min(), sample.max())),
        )
        for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert (sample < estimate - 1e-9).sum() <= (quantile + 0.001) * row.n + 1
            assert (sample <= estimate + 1e-9).sum() >= (quantile - 0.001) * row.n - 1


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, tmp_path
):
    template_df = table(
        spark, "usage_events", [event(session=name) for name in ("a", "b", None)]
    ).drop("id_for_vendor")
    events_df = template_df.selectExpr(
        "*", "explode(cast(sequence(1, 60000) AS array<string>)) AS id_for_vendor"
    )
    counts = []
    for name, df in {
        "once": events_df,
        "twice": events_df.union(events_df).repartition(5),
    }.items():
        Outputs(spark, str(tmp_path / name)).write("usage_events", df)
        counts += user_profiles.approx_class_counts(
            spark, str(tmp_path / name)
        ).collect()
    original, duplicated = counts
    assert (original.n_events, duplicated.n_events) == (180_000, 360_000)
    assert (
        (original.users, original.sessions)
        == (duplicated.users, duplicated.sessions)
        == pytest.approx((60_000, 120_000), rel=0.03)
    )
