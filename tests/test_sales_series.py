from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from daycast.functions.dates import CALENDAR_FIELDS, calendar_features
from daycast.functions.expressions import alias_columns
from daycast.functions.metrics import forecast_errors
from daycast.operators import series, spectrum
from daycast.operators.encoding import apply_ordinal_codes, fit_ordinal_codes
from daycast.plans import backtests, sales, sales_profiles
from daycast.sources.outputs import Outputs
from tests.support import (
    NAN,
    physical_plan,
    run_sql,
    sale,
    table,
    collect_sorted_rows,
    write_tables,
)


def make_daily_sales(spark, *amounts):
    return table(
        spark,
        "sales_history",
        [sale(offset, amount) for offset, amount in enumerate(amounts)],
    )


def test_calendar_features_for_friday_in_previous_iso_year(spark):
    fields = (
        spark.range(1)
        .select(*alias_columns(calendar_features(F.lit(date(2021, 1, 1)))))
        .first()
    )
    assert fields.asDict() == dict(zip(CALENDAR_FIELDS, [1, 1, 1, 1, 53, 5, 1, 1, 0]))


def test_pruning_removes_only_zero_sum_series_and_reports_dropped_fraction(
    spark, tmp_path
):
    sales_by_store = {
        1: [0.0, 0.0],
        2: [0.1, 0.2, -0.3],
        3: [None, NAN],
        4: [0.0, 1.0],
        5: [-1.0],
    }
    history = [
        sale(0, amount, store)
        for store, amounts in sales_by_store.items()
        for amount in amounts
    ]
    horizon = [sale(9, None, store) for store in (1, 4, 4, 6)]
    input_dir = write_tables(tmp_path, sales_history=history, sales_horizon=horizon)
    cases = [
        (sales.remove_zero_selling, [4, 4, 5], 0.7),
        (sales.remove_zero_selling_test, [4, 4, 6], 0.25),
    ]
    for job, expected_stores, expected_loss in cases:
        outputs = Outputs(spark)
        assert collect_sorted_rows(
            job(spark, input_dir, outputs.folder), "store_id"
        ) == list(zip(expected_stores))
        assert outputs.read("pruning_loss").first().loss == pytest.approx(expected_loss)


def test_ordinal_codes_follow_first_appearance_and_map_unseen_values_to_null(spark):
    schema = "id int, kind string"
    codes = fit_ordinal_codes(
        spark.createDataFrame(enumerate(["D", None, "A", "D", "B"]), schema),
        ["kind"],
        "id",
    )
    test_df = spark.createDataFrame(enumerate(["A", "B", "D", "d", None]), schema)
    assert collect_sorted_rows(apply_ordinal_codes(test_df, codes, ["kind"])) == list(
        enumerate([1, 2, 0, None, None])
    )


def test_moving_average_requires_full_window(spark):
    smoothed_df = series.with_moving_average(
        make_daily_sales(spark, 1, 2, 3, 4, None, 6, 7, 8), rows=3
    )
    assert [
        row[1] for row in collect_sorted_rows(smoothed_df, "sale_date", "moving_avg")
    ] == [None, None, 2, 3, None, None, None, 7]


def test_pivot_writes_column_to_category_mapping(spark, tmp_path):
    history = [sale(0, 5.0, category=9), sale(1, 5.0, category=4)]
    outputs = Outputs(spark)
    wide_df = sales_profiles.pivot_series(
        spark, write_tables(tmp_path, sales_history=history), outputs.folder, top=3
    )
    assert [row[1:] for row in collect_sorted_rows(wide_df)] == [
        (None, 5, None),
        (5, None, None),
    ]
    assert collect_sorted_rows(outputs.read("pivot_columns")) == [
        ("sales_1", 4),
        ("sales_2", 9),
        ("sales_3", None),
    ]


@pytest.mark.parametrize(
    "detrend, powers",
    [("none", [4, 0.5, 0]), ("constant", [0, 0.5, 0]), ("linear", [0, 0.26, 0.04])],
)
def test_periodogram_of_single_sinusoid(spark, detrend, powers):
    result_df = spectrum.periodogram(
        make_daily_sales(spark, 3, 2, None, 1, 2), ["sku_category"], detrend
    )
    assert [
        power for _, power in collect_sorted_rows(result_df, "k", "power")
    ] == pytest.approx(powers)


def reference_dominant_cycles(values):
    time = np.arange(len(values))
    detrended = values - np.polyval(np.polyfit(time, values, 1), time)
    power = {
        k: abs(np.exp(-2j * np.pi * k * time / len(time)) @ detrended / len(time)) ** 2
        * (1 + (2 * k != len(time)))
        for k in range(1, len(time) // 2 + 1)
    }
    total_power = sum(power.values())
    top_bins = (
        sorted(power, key=lambda k: (-round(power[k] / total_power, 9), k))[:3]
        if total_power >= 1e-9
        else []
    )
    return [
        (rank, k, len(time) / k, power[k], power[k] / total_power)
        for rank, k in enumerate(top_bins, 1)
    ]


def test_dominant_cycles_match_reference_implementation(spark, odd_data):
    history_pdf = run_sql("remove_zero_selling", odd_data).to_pandas()
    daily_means = (
        history_pdf.groupby(["store_id", "sku_category", "sale_date"])
        .sales.mean()
        .dropna()
    )
    expected = [
        (*series_key, *cycle)
        for series_key, values in daily_means.groupby(["store_id", "sku_category"])
        if len(values) >= 28
        for cycle in reference_dominant_cycles(values.to_numpy())
    ]
    actual = collect_sorted_rows(sales_profiles.dominant_cycles(spark, odd_data))
    assert np.array(actual) == pytest.approx(np.array(expected))


def test_dominant_cycles_detect_weekly_seasonality_in_trending_series(spark):
    cycles_df = spectrum.dominant_cycles(
        make_daily_sales(spark, *(3 * n + n % 7 for n in range(70))),
        ["sku_category"],
        top=1,
    )
    assert collect_sorted_rows(cycles_df, "period_days") == [(7,)]


def compute_error_metrics(spark, actuals, forecasts):
    df = spark.createDataFrame(
        zip(map(float, actuals), map(float, forecasts)), "truth double, forecast double"
    )
    return df.agg(*alias_columns(forecast_errors("truth", "forecast"))).first()


def test_forecast_errors_match_hand_computed_values(spark):
    expected = (36, 6, 14 / 3, 2, 10 / 3, 20, 18, 20, np.std([20, 10, 25], ddof=1), 70)
    assert tuple(
        compute_error_metrics(spark, [10, 20, 40], [12, 18, 30])
    ) == pytest.approx(expected)


def test_zero_actuals_count_in_median_relative_error_but_make_stddev_null(spark):
    metrics = compute_error_metrics(spark, [0, 0, 10, 10], [0, 1, 9, 8])
    assert (metrics.median_relative_error, metrics.std_relative_error) == (20, None)


def test_approx_store_medians_are_within_rank_tolerance(spark, odd_data):
    residuals_by_store = (
        run_sql("store_residuals", odd_data).to_pandas().dropna().groupby("store_id")
    )
    estimates = backtests.approx_store_error_medians(spark, odd_data).collect()
    assert len(estimates) == residuals_by_store.ngroups
    for store, n, mae, *medians in estimates:
        store_pdf = residuals_by_store.get_group(store)
        assert (n, mae) == (
            len(store_pdf),
            pytest.approx(store_pdf.residual.abs().mean()),
        )
        for estimate, sample in zip(
            medians,
            (store_pdf.residual.abs(), store_pdf.sales, store_pdf.category_forecast),
        ):
            assert (sample < estimate).sum() <= 0.505 * n + 1
            assert (sample <= estimate).sum() >= 0.495 * n - 1


def test_seasonal_profile_pushes_down_year_filter_and_prunes_columns(spark, tiny_data):
    plan = physical_plan(sales_profiles.seasonal_profile(spark, tiny_data))
    assert "GreaterThanOrEqual(sale_date,2016-01-01)" in plan
    assert "onpromotion" not in plan
