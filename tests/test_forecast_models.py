import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression

from daycast.models.boosting import Boosting
from daycast.models.first_stages import AnnualStage, PerCategoryStage, PolynomialStage
from daycast.models.hybrid import RESIDUAL_FEATURES, HybridModel
from daycast.models.tabular import MISSING
from daycast.models.trend import TrendModel, fit_trend
from daycast.plans import backtests, forecasts, sales
from daycast.sources.outputs import Outputs
from tests.support import (
    assert_same_rows,
    csv_file,
    day,
    run_sql,
    sale,
    collect_sorted_rows,
    write_tables,
)

KEY = ["sku_category", "sale_date"]
SMALL_TREE = {"maxDepth": 3, "seed": 0}
SMALL_GBT = Boosting(trees=2, depth=4)


def weekly_sales(days, noise=0.0):
    """Generate sales for two categories with distinct trends and a weekend peak; store 1 sells 4 less than store 2."""
    rng = np.random.default_rng(6)
    return [
        sale(
            n,
            20
            + 0.5 * category * n
            + 9 * (n % 7 >= 4)
            + 4 * store
            + noise * rng.normal(),
            store,
            category,
        )
        for n in days
        for store in (1, 2)
        for category in (1, 2)
    ]


STORES = [{"store_id": 1, "geo": "Town"}, {"store_id": 2, "store_type": "A"}]


@pytest.mark.parametrize("restart, expected", [(False, 13), (True, 5)])
def test_saved_trend_extrapolates_unless_time_index_restarts(
    spark, tmp_path, restart, expected
):
    history = [sale(n, 3.0 + 2 * t) for t, n in enumerate([0, 1, 5, 6], 1)]
    input_dir = write_tables(
        tmp_path, sales_history=history, sales_horizon=[sale(20, None)]
    )
    outputs = Outputs(spark)
    forecasts.trend_fit(spark, input_dir, outputs.folder)
    model = TrendModel.load(spark, outputs.path("trend_model"))
    design_df = sales.hybrid_test_design(spark, input_dir, restart_trend=restart)
    assert model.transform(design_df, "line").first().line == pytest.approx(expected)


def test_fit_trend_is_exact_for_short_series_with_large_time_index(spark):
    def cubic(t):
        return float((t - 100_000) ** 3 - 2 * (t - 100_000) + 7)

    series_lengths = {1: 1, 2: 2, 3: 6}
    rows = [
        (category, t, cubic(t))
        for category, n in series_lengths.items()
        for t in range(100_000, 100_000 + n)
    ]
    model = fit_trend(
        spark.createDataFrame(rows, "sku_category bigint, trend int, sales double"),
        order=3,
    )
    horizon_df = spark.createDataFrame(
        [(category, 100_010) for category in (1, 2, 3, 4)],
        "sku_category bigint, trend int",
    )
    predictions = dict(
        collect_sorted_rows(
            model.transform(horizon_df, "value"), "sku_category", "value"
        )
    )
    assert predictions == pytest.approx(
        {1: 7, 2: -3, 3: cubic(100_010), 4: None}, abs=1e-8
    )


def test_hybrid_fit_supports_custom_residual_regressor(spark, odd_data):
    learner = LinearRegression(solver="normal", regParam=1e-9)
    fit_pdf = forecasts.hybrid_fit(spark, odd_data, learner=learner).toPandas()
    design_pdf = (
        run_sql("hybrid_train_design", odd_data).to_pandas().drop(columns="sales")
    )
    trend_pdf = run_sql("trend_fit", odd_data).to_pandas()[[*KEY, "residual"]]
    joined_pdf = trend_pdf.merge(design_pdf, on=KEY).merge(
        fit_pdf, on=KEY, validate="1:1"
    )

    features = np.c_[
        joined_pdf[list(RESIDUAL_FEATURES)].fillna(MISSING), np.ones(len(joined_pdf))
    ]
    expected = features @ np.linalg.lstsq(features, joined_pdf.residual, rcond=None)[0]
    assert len(joined_pdf) == len(fit_pdf) == len(trend_pdf)
    assert joined_pdf.trend_residual.to_numpy() == pytest.approx(
        joined_pdf.residual, abs=1e-8
    )
    assert joined_pdf.residual_fit.to_numpy() == pytest.approx(expected, abs=1e-3)
    assert joined_pdf.fitted.to_numpy() == pytest.approx(
        joined_pdf.trend_value + joined_pdf.residual_fit
    )


def test_category_forecasts_cover_horizon_and_match_after_refit_or_reload(
    spark, odd_data, tmp_path
):
    result_df = forecasts.hybrid_forecast(spark, odd_data, str(tmp_path))
    assert_same_rows(forecasts.hybrid_forecast(spark, odd_data), result_df)
    assert_same_rows(
        forecasts.hybrid_forecast(spark, odd_data, reuse_dir=str(tmp_path)), result_df
    )

    result_pdf = result_df.toPandas()
    trend_pdf = run_sql("trend_fit", odd_data).to_pandas()
    is_trained = result_pdf.sku_category.isin(trend_pdf.sku_category)
    assert len(result_pdf) == run_sql("hybrid_test_design", odd_data).num_rows
    assert np.isfinite(result_pdf[is_trained].iloc[:, 2:]).all(axis=None)
    assert not is_trained.all() and result_pdf[~is_trained].iloc[:, 2:].isna().all(
        axis=None
    )


def test_store_forecasts_recover_trend_weekend_and_store_effects(spark, tmp_path):
    future_sales = weekly_sales(range(210, 217))
    unmatched_rows = [sale(210, None, store=77), sale(210, None, category=77)]
    horizon = [*future_sales, {**future_sales[0], "onpromotion": None}, *unmatched_rows]
    input_dir = write_tables(
        tmp_path,
        sales_history=weekly_sales(range(210)),
        sales_horizon=horizon,
        stores=STORES,
    )
    outputs = Outputs(spark)

    result_df = forecasts.hierarchy_forecast(spark, input_dir, outputs.folder)

    result_pdf = result_df.toPandas().sort_values("row_id")
    assert list(result_pdf.row_id) == list(range(len(future_sales) + 1))
    assert result_pdf.sales_per_geo.to_numpy() == pytest.approx(
        [row["sales"] for row in horizon[:-2]], abs=0.7
    )
    assert result_pdf.store_offset.to_numpy() == pytest.approx(
        np.where(result_pdf.store_id == 1, 2, -2), abs=0.05
    )
    assert_same_rows(
        forecasts.hierarchy_forecast(spark, input_dir, reuse_dir=outputs.folder),
        result_df,
    )


def test_backtest_does_not_leak_validation_sales(spark, tmp_path):
    predictions = []
    for noise in (0.0, 300.0):
        history = weekly_sales(range(42), noise=1.0) + weekly_sales(
            range(42, 49), noise
        )
        outputs = Outputs(spark)
        backtests.store_forecast_backtest(
            spark,
            write_tables(tmp_path / str(noise), sales_history=history, stores=STORES),
            outputs.folder,
            train_end=day(41),
            val_start=day(42),
            category_learner=DecisionTreeRegressor(**SMALL_TREE),
            store_learner=DecisionTreeRegressor(**SMALL_TREE),
        )
        predictions.append(outputs.read("validation_forecasts").drop("sales"))
    assert predictions[0].count() == 28
    assert_same_rows(*predictions)


@pytest.fixture(params=["small_data", "medium_data", "learnable_data"])
def history_data(request):
    return request.getfixturevalue(request.param)


def test_hybrid_outperforms_trend_on_train_and_validation_splits(spark, history_data):
    outputs = Outputs(spark)
    report_pdf = backtests.sales_forecast_backtest(
        spark, history_data, outputs.folder
    ).toPandas()
    for _, split_pdf in report_pdf.groupby("split"):
        assert np.average(split_pdf.mse, weights=split_pdf.n_days) < 0.5 * np.average(
            split_pdf.trend_mse, weights=split_pdf.n_days
        )

    trend_pdf = run_sql("actual_fit_forecast", history_data).to_pandas()
    trend_pdf["miss"] = (
        trend_pdf.actual - trend_pdf.fitted.fillna(trend_pdf.forecast)
    ) ** 2
    expected_pdf = (
        trend_pdf.dropna(subset="miss")
        .groupby(["sku_category", "split"])
        .miss.agg(n_days="count", trend_mse="mean")
    )
    pd.testing.assert_frame_equal(
        report_pdf.set_index(["sku_category", "split"]).sort_index()[
            expected_pdf.columns
        ],
        expected_pdf,
    )
    assert outputs.read("daily_forecasts").count() == report_pdf.n_days.sum()


def test_store_offsets_outperform_category_forecast_on_validation_split(
    spark, history_data
):
    report_pdf = backtests.store_forecast_backtest(spark, history_data).toPandas()
    store_mse, category_mse = (
        np.average(report_pdf[name], weights=report_pdf.n_rows)
        for name in ("mse", "category_only_mse")
    )
    assert np.isfinite(report_pdf).all(axis=None)
    assert store_mse < 0.5 * category_mse


def test_forecasts_correlate_with_historical_weekday_and_store_effects(
    spark, small_data
):
    outputs = Outputs(spark)
    store_forecast_pdf = forecasts.hierarchy_forecast(
        spark, small_data, outputs.folder
    ).toPandas()
    model = HybridModel.load(spark, outputs.path("store_model/category"))
    design_builders = sales.hybrid_train_design, sales.hybrid_test_design
    history_pdf, horizon_pdf = (
        model.transform(build_design(spark, small_data)).toPandas()
        for build_design in design_builders
    )
    residuals = (
        (history_pdf.sales - history_pdf.trend_forecast)
        .groupby(history_pdf.day_of_week)
        .mean()
    )
    assert (
        residuals.corr(horizon_pdf.groupby("day_of_week").residual_forecast.mean())
        > 0.7
    )

    joined_pdf = (
        run_sql("remove_zero_selling", small_data)
        .to_pandas()
        .merge(history_pdf[[*KEY, "forecast"]])
    )
    joined_pdf = joined_pdf.merge(
        store_forecast_pdf[["store_id", "sku_category"]].drop_duplicates()
    )
    offsets = (
        (joined_pdf.forecast - joined_pdf.sales).groupby(joined_pdf.store_id).mean()
    )
    assert (
        offsets.corr(store_forecast_pdf.groupby("store_id").store_offset.mean()) > 0.5
    )


def test_backtest_supports_quadratic_trend(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, sales_history=[sale(n, 5.0 + n * n) for n in range(30)]
    )
    split_dates = {"train_end": day(19), "val_start": day(20)}
    report_df = backtests.sales_forecast_backtest(
        spark, input_dir, order=2, learner=SMALL_GBT, **split_dates
    )
    assert collect_sorted_rows(report_df.where("mse < 1e-9"), "split", "n_days") == [
        ("train", 20),
        ("val", 10),
    ]


def test_model_search_detects_annual_seasonality_and_saves_best_model(spark, tmp_path):
    def seasonal_sales(n):
        return (
            50
            + 0.1 * n
            + 20 * np.sin(2 * np.pi * day(n).timetuple().tm_yday / 365.2425 + 1)
            + 3 * (n % 7 >= 4)
        )

    history = [sale(n, seasonal_sales(n)) for n in range(420)] + [
        sale(n, seasonal_sales(n), category=2) for n in range(300, 420)
    ]
    history += [sale(410, 1.0, category=3)]
    input_dir = write_tables(
        tmp_path, sales_history=history, sales_horizon=[sale(420, None)]
    )
    outputs = Outputs(spark)
    split_dates = {"train_end": day(399), "val_start": day(400)}
    report_pdf = backtests.trend_model_search(
        spark, input_dir, outputs.folder, learner=SMALL_GBT, **split_dates
    ).toPandas()

    trend_mse = report_pdf.pivot(
        index="first_stage", columns="sku_category", values="trend_mse"
    )
    assert trend_mse.shape == (4, 2) and set(report_pdf.n_days) == {20}
    assert trend_mse.loc["annual", 1] < 3 and trend_mse.loc[
        "annual", 2
    ] == pytest.approx(trend_mse.loc["linear", 2])
    time_index = np.arange(420)
    actuals = np.array([seasonal_sales(n) for n in range(420)])
    cubic = np.polynomial.Polynomial.fit(time_index[:400], actuals[:400], 3)
    assert trend_mse.loc["cubic", 1] == pytest.approx(
        np.mean((cubic(time_index[400:]) - actuals[400:]) ** 2)
    )
    assert report_pdf.pooled_mse.to_numpy() == pytest.approx(
        report_pdf.groupby("first_stage").mse.transform("mean")
    )
    assert list(report_pdf.is_best) == list(
        report_pdf.pooled_mse == report_pdf.pooled_mse.min()
    )
    assert outputs.read("validation_forecasts").count() == 160

    custom_outputs = Outputs(spark)
    candidates = {"line": PolynomialStage(), "wave": AnnualStage(min_days=50)}
    backtests.trend_model_search(
        spark,
        input_dir,
        custom_outputs.folder,
        candidates=candidates,
        learner=SMALL_GBT,
        **split_dates,
    )
    next_day_row = forecasts.hybrid_forecast(
        spark, input_dir, reuse_dir=custom_outputs.folder
    ).first()
    assert next_day_row.forecast == pytest.approx(seasonal_sales(420), abs=0.3)


def test_custom_first_stage_regressor_can_be_saved_and_reloaded(spark, tmp_path):
    class MedianRegressor:
        def fit(self, features, target):
            self.level = np.median(target)

        def predict(self, features):
            return np.full(len(features), self.level)

    history = [
        sale(n, float(category * n * n), category=category)
        for n in range(7)
        for category in (1, 2)
    ]
    horizon = [sale(9, None, category=category) for category in (1, 2, 3)]
    input_dir = write_tables(tmp_path, sales_history=history, sales_horizon=horizon)
    outputs = Outputs(spark)
    options = {"train_end": day(4), "val_start": day(5), "learner": SMALL_GBT}
    backtests.trend_model_search(
        spark,
        input_dir,
        outputs.folder,
        candidates={"median": PerCategoryStage(MedianRegressor())},
        **options,
    )
    forecast_df = forecasts.hybrid_forecast(spark, input_dir, reuse_dir=outputs.folder)
    assert collect_sorted_rows(forecast_df, "sku_category", "trend_forecast") == [
        (1, 9),
        (2, 18),
        (3, None),
    ]


def test_hybrid_outperforms_first_stages_on_sample_data_with_or_without_covariates(
    spark, small_data
):
    report_pdf = backtests.trend_model_search(spark, small_data).toPandas()
    first_stage_mses = [
        np.average(stage_pdf.trend_mse, weights=stage_pdf.n_days)
        for _, stage_pdf in report_pdf.groupby("first_stage")
    ]
    assert report_pdf.pooled_mse.min() < min(first_stage_mses)
    daily_pdf = backtests.covariate_backtest(spark, small_data).toPandas()
    trend_mse, base_mse, full_mse = (
        ((daily_pdf.sales - daily_pdf[f"{name}_forecast"]) ** 2).mean()
        for name in ("trend", "base", "full")
    )
    assert base_mse != full_mse and max(base_mse, full_mse) < trend_mse


def test_predictive_covariate_reduces_forecast_error(spark, tmp_path):
    rain = np.random.default_rng(1).integers(2, size=200).tolist()
    history = [sale(n, 40.0 + 20 * rain[n]) for n in range(200)]
    history += [sale(190, None, store=2), sale(0, 40.0, store=2)] * 2
    logged_forecasts = [
        {"sku_category": 1, "sale_date": day(n), "forecast": value}
        for n, value in ((190, 7.0), (191, np.nan))
    ]
    input_dir = write_tables(
        tmp_path, sales_history=history, forecast_log=logged_forecasts * 2
    )
    readings = [
        (1, day(n), is_rainy + error)
        for n, is_rainy in enumerate(rain)
        for error in (-1, 1)
    ]
    Outputs(spark, input_dir).write(
        "weather", spark.createDataFrame(readings, [*KEY, "rain"])
    )
    options = {"train_end": day(189), "val_start": day(190), "learner": SMALL_GBT}
    result_df = backtests.covariate_backtest(
        spark, input_dir, covariate_tables=[f"{input_dir}/weather.parquet"], **options
    )

    expected = [
        (day(n), 1 + (n == 190), 7 if n == 190 else None, rain[n])
        for n in range(190, 200)
    ]
    assert (
        collect_sorted_rows(result_df, "sale_date", "n_stores", "planned", "rain")
        == expected
    )
    base_mae, full_mae = result_df.selectExpr(
        "avg(abs(sales - base_forecast))", "avg(abs(sales - full_forecast))"
    ).first()
    assert full_mae < 1 and base_mae > 5


def test_delivery_upserts_history_and_horizon_idempotently(spark, tmp_path):
    history = [sale(n, 10.0 * store, store) for n in range(10) for store in (1, 2)] + [
        sale(0, 0.0, category=2)
    ]
    history += [sale(0, 0.0, category=3)]
    lines = csv_file("train.csv", f"{day(0)},1,2,6,0", "broken")
    lines += csv_file("test.csv", f"{day(10)},1,1,", f"{day(11)},2,1,0")
    horizon = [
        sale(10, None, category=category, promotion=5) for category in (1, 2, 2, 3, 4)
    ]
    horizon += [sale(10, None, store=9)]
    input_dir = write_tables(
        tmp_path,
        sales_history=history,
        sales_horizon=horizon,
        sales_csv_lines=lines,
        stores=STORES,
    )
    output_dir = tmp_path / "out"
    learners = {"category_learner": SMALL_GBT, "store_learner": SMALL_GBT}

    for _ in range(2):
        rows = collect_sorted_rows(
            forecasts.sales_delivery_to_forecast(
                spark, input_dir, str(output_dir), **learners
            )
        )
        assert [row[:4] for row in rows] == [
            (1, 1, day(10), None),
            (1, 2, day(10), 5),
            (2, 1, day(11), 0),
        ]
        expected = [(15, 15, 5, 10), (6, 6, 0, 6), (15, 15, -5, 20)]
        np.testing.assert_allclose([row[4:] for row in rows], expected, atol=1e-6)
        assert (
            len(list((output_dir / "models").iterdir()))
            == spark.read.parquet(f"{output_dir}/rejected_lines").count()
            == 1
        )
