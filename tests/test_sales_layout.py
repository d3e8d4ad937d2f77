"""Test that related sales rows stay colocated, so partial aggregation reduces them before the shuffle."""

from pyspark.sql import functions as F

from daycast.operators import forecasts, panel
from daycast.plans import deliveries
from tests.support import csv_file, day, sale, table, collect_sorted_rows, write_tables


def test_merge_writes_one_file_per_category_and_quarter(spark, as_if_large, tmp_path):
    history = [
        sale(offset, 1.0, store, category)
        for offset in range(4)
        for store in range(10)
        for category in range(6)
    ]
    csv_lines = csv_file("train.csv", "2017-01-03,1,1,8,0")
    input_dir = write_tables(
        tmp_path / "in", sales_history=history, sales_csv_lines=csv_lines
    )
    assert deliveries.merge_sales_delivery(
        spark, input_dir, str(tmp_path / "out")
    ).count() == len(history)
    stored_df = spark.read.parquet(f"{tmp_path}/out/stored_sales")
    assert (
        stored_df.select("revision", "sku_category", F.input_file_name())
        .distinct()
        .count()
        == 2 * 6
    )


def make_sales_with_forecasts(spark):
    """Return residuals for two stores with 20 days of sales, where the last day has no forecast."""
    history_df = table(
        spark,
        "sales_history",
        [
            sale(offset, float(offset), store)
            for offset in range(20)
            for store in (1, 2)
        ],
    )
    forecast_df = history_df.filter("store_id = 1 AND sales < 19").withColumn(
        "category_forecast", F.col("sales") + 0.5
    )
    return forecasts.store_residuals(history_df, forecast_df)


def test_forecast_join_colocates_adjacent_dates(spark, as_if_large):
    rows = collect_sorted_rows(
        make_sales_with_forecasts(spark).select("residual", F.spark_partition_id())
    )
    assert [residual for residual, _ in rows] == [0.5] * 38
    assert len({partition_id for _, partition_id in rows}) <= 2


def test_store_coverage_counts_distinct_stores_with_boundary_ids(spark):
    store_ids = [0, 1, 1, 31, 32, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63), None]
    sales_df = table(
        spark,
        "sales_history",
        [*(sale(0, None, store) for store in store_ids), sale(1, 1.0, None)],
    )
    assert collect_sorted_rows(panel.store_coverage(sales_df)) == [
        (1, day(0), 11),
        (1, day(1), 0),
    ]


def test_category_forecast_lookup_is_materialized_as_parquet(spark):
    input_files = make_sales_with_forecasts(spark).inputFiles()
    assert input_files and all(path.endswith(".parquet") for path in input_files)
