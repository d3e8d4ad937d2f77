"""Test jobs on small inputs against hand-computed results."""

from pytest import approx

from daycast.plans import backtests, forecasts, sales, sales_profiles, user_profiles
from tests.support import day, event, sale, collect_sorted_rows, write_tables

GDP = [{"entity": "Aland", "gdp_year": 2020, "gdp_pc": 1.0}]


def test_linear_hybrid_adds_promotion_effect_to_trend(spark, tmp_path):
    # Three Mondays: the trend is flat at 12, with residuals of -2 without a promotion and 4 with one.
    history = [sale(0, 10.0), sale(7, 16.0, promotion=1), sale(14, 10.0)]
    horizon = [sale(21, None, promotion=2), sale(22, None, promotion=1)]
    input_dir = write_tables(tmp_path, sales_history=history, sales_horizon=horizon)
    result_df = forecasts.linear_hybrid_forecast(spark, input_dir)
    assert [row[2:] for row in collect_sorted_rows(result_df)] == [
        approx((12, 10, 22)),
        approx((12, 6, 18)),
    ]


def test_rolling_origin_backtest_extrapolates_trend_from_each_cutoff(spark, tmp_path):
    # The trend fitted through day 1 predicts 5 and 7, with residuals of 1 and -3. Day 0 alone is not enough to fit one.
    input_dir = write_tables(
        tmp_path,
        sales_history=[sale(n, amount) for n, amount in enumerate([1.0, 3, 6, 4, 99])],
    )
    result_df = backtests.rolling_origin_backtest(
        spark, input_dir, cutoffs=[day(0), day(1)], horizon_days=2
    )
    assert collect_sorted_rows(result_df) == [
        (1, day(1), 2, 2, approx(5**0.5), approx(2), approx(-1))
    ]


def test_store_forecast_is_category_forecast_minus_mean_training_residual(
    spark, tmp_path
):
    history = [sale(0, 4.0), sale(1, 18.0), sale(2, 99.0), sale(2, 99.0, store=2)]
    category_forecasts = [
        {"sku_category": 1, "sale_date": day(n), "forecast": 10.0 * (n + 1)}
        for n in range(3)
    ]
    input_dir = write_tables(
        tmp_path, sales_history=history, forecast_log=category_forecasts
    )
    result_df = backtests.store_forecast_from_residuals(
        spark, input_dir, train_end=day(1), val_start=day(2)
    )
    assert collect_sorted_rows(
        result_df, "store_id", "store_offset", "sales_per_geo"
    ) == [(1, 4, 26), (2, 0, 30)]


def test_users_without_gdp_tier_are_counted_reported_and_excluded(spark, tmp_path):
    events = [
        *[event(0, "a", subscriber=1)] * 3,
        event(0, "b", None),
        event(0, "c", country="Nowhere"),
    ]
    input_dir = write_tables(tmp_path, usage_events=events, country_gdp=GDP)
    class_balances = sorted(
        row[1:]
        for row in collect_sorted_rows(user_profiles.class_balance(spark, input_dir))
    )
    assert class_balances == [(1, 1, 100), (1, 2, 50), (3, 2, 150)]
    users_with_nulls = collect_sorted_rows(
        user_profiles.rows_with_nulls(spark, input_dir)
    )
    assert users_with_nulls == [
        ("b", "action_per_session,normalize_usage_time", False),
        ("c", "gdp_value", True),
    ]


def test_opening_duration_sums_first_action_of_each_session(spark, tmp_path):
    events = [
        event(0, "a", "1", usage_duration=2.0),
        event(5, "a", "1", usage_duration=50.0),
    ]
    events += [
        event(9, "a", "2", usage_duration=4.0),
        event(0, "b", usage_duration=10.0),
    ]
    events += [event(0, "c", usage_duration=7.0, subscriber=1)]
    input_dir = write_tables(tmp_path, usage_events=events, country_gdp=GDP)
    result_df = user_profiles.opening_duration_by_class(spark, input_dir)
    assert collect_sorted_rows(result_df, "n", "min_value", "median", "max_value") == [
        (1, 7, 7, 7),
        (2, 6, 8, 10),
    ]


def test_unpivot_weekday_profile_and_trend_terms_on_short_series(spark, tmp_path):
    history = [sale(0, 2.0), sale(0, 4.0, store=2, promotion=1)]
    history += [sale(1, None, promotion=5), sale(7, 9.0, promotion=None)]
    input_dir = write_tables(tmp_path, sales_history=history)
    assert collect_sorted_rows(
        sales_profiles.unpivot_series(spark, input_dir),
        "sale_date",
        "measure",
        "amount",
    ) == [
        (day(0), "onpromotion", 0.5),
        (day(0), "sales", 3),
        (day(1), "onpromotion", 5),
        (day(7), "sales", 9),
    ]
    assert collect_sorted_rows(
        sales_profiles.weekday_profile(spark, input_dir),
        "dayofweek",
        "n_days",
        "mean_sales",
    ) == [(0, 2, 6)]
    assert collect_sorted_rows(sales.trend_terms(spark, input_dir)) == [
        (day(0), 1, 1, 1),
        (day(1), 2, 4, 8),
        (day(7), 3, 9, 27),
    ]


def test_horizon_uses_store_encoding_fitted_on_history(spark, tmp_path):
    stores = [
        {"store_id": store_id, "geo": geo}
        for store_id, geo in enumerate(["New", "Zed", "Abe", "Zed"])
    ]
    history = [sale(0, 1.0, store) for store in (1, 2)]
    horizon = [sale(9, None, store) for store in range(5)]
    input_dir = write_tables(
        tmp_path, stores=stores, sales_history=history, sales_horizon=horizon
    )
    encoded_df = sales.horizon_store_features(spark, input_dir)
    assert collect_sorted_rows(encoded_df, "store_id", "geo_code") == [
        (0, None),
        (1, 0),
        (2, 1),
        (3, 0),
    ]
