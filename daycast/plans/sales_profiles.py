"""Jobs that profile the sales history: volume, seasonality, periodicity and correlation between stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.columns import CATEGORY, DATE, PROMOTION, ROW_ID, SALES, STORE
from daycast.operators import panel, series, spectrum
from daycast.operators.correlation import to_symmetric_matrix, series_correlations
from daycast.operators.encoding import unpivot_attributes
from daycast.operators.ordering import with_row_number
from daycast.operators.rows import constant_table
from daycast.plans import job
from daycast.plans.sales import category_daily_mean, sales_history
from daycast.sources.outputs import Outputs
from daycast.sources.tables import read_table

_STORE_PAIR_NAMES = {"a": "store_a", "b": "store_b"}


@job
def category_totals(
    spark: SparkSession, input_dir: str, *, after_year: int = 2016
) -> DataFrame:
    """Rank categories by total sales after ``after_year``, in ascending order."""
    recent_sales = panel.filter_after_year(
        read_table(spark, input_dir, "sales_history"), after_year
    )
    totals = panel.sales_totals(recent_sales, [CATEGORY]).drop("n_rows")
    return with_row_number(totals, "sales_rank", ["total_sales", CATEGORY])


@job
def pivot_series(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, *, top: int = 10
) -> DataFrame:
    """Pivot the daily means of the top-selling categories into columns ``sales_1``, ``sales_2`` and so on.

    Writes ``pivot_columns``, which maps each column name to its category.
    """
    history = read_table(spark, input_dir, "sales_history")
    top_categories = (
        panel.sales_totals(history, [CATEGORY])
        .orderBy(F.desc("total_sales"), CATEGORY)
        .take(top)
    )
    category_by_column = dict.fromkeys(f"sales_{rank}" for rank in range(1, top + 1))
    category_by_column.update(
        zip(list(category_by_column), (row[CATEGORY] for row in top_categories))
    )
    mapping_df = constant_table(
        spark, category_by_column.items(), f"column_name string, {CATEGORY} bigint"
    )
    Outputs(spark, output_dir).write("pivot_columns", mapping_df)
    return series.pivot_series(history, CATEGORY, category_by_column)


@job
def unpivot_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpivot the daily category means to long format, with one row per non-null measure."""
    return series.unpivot_series(
        category_daily_mean(spark, input_dir), [CATEGORY, DATE], [SALES, PROMOTION]
    )


@job
def seasonal_profile(
    spark: SparkSession, input_dir: str, *, after_year: int = 2015
) -> DataFrame:
    """Compute each category's seasonal profile by day of year and by week, for year-over-year comparison."""
    recent_sales = panel.filter_after_year(
        read_table(spark, input_dir, "sales_history"), after_year
    )
    return series.seasonal_profile(panel.daily_means(recent_sales))


@job
def weekday_profile(
    spark: SparkSession, input_dir: str, *, after_year: int = 2015
) -> DataFrame:
    """Compute mean sales per category, year and ``dayofweek`` (0 = Monday, 6 = Sunday)."""
    recent_sales = panel.filter_after_year(
        read_table(spark, input_dir, "sales_history"), after_year
    )
    profile = series.seasonal_profile(
        panel.daily_means(recent_sales), axes=["dayofweek"]
    )
    return profile.drop("axis").withColumnRenamed("slot", "dayofweek")


@job
def moving_average(
    spark: SparkSession, input_dir: str, *, rows: int = series.MOVING_AVERAGE_ROWS
) -> DataFrame:
    """Estimate each category's trend as a moving average of daily mean sales over the last ``rows`` observed days."""
    daily_means = category_daily_mean(spark, input_dir).select(CATEGORY, DATE, SALES)
    return series.with_moving_average(daily_means, rows)


@job
def attribute_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the stores per town, province, type and group."""
    attribute_values = unpivot_attributes(
        read_table(spark, input_dir, "stores"), panel.STORE_ATTRIBUTES
    )
    return attribute_values.groupBy("attribute", "attribute_value").agg(
        F.count("*").alias("n_stores")
    )


@job
def store_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the sales correlation matrix between stores, aligning their rows by position.

    The result is only meaningful if every store reports the same categories on the same days in the same order.
    Otherwise use ``store_correlation_aligned``.
    """
    history = read_table(spark, input_dir, "sales_history").select(STORE, ROW_ID, SALES)
    numbered = with_row_number(history, "ordinal", [ROW_ID], [STORE])
    correlations = series_correlations(numbered, STORE, ["ordinal"], SALES)
    return to_symmetric_matrix(correlations, history.select(STORE)).withColumnsRenamed(
        _STORE_PAIR_NAMES
    )


@job
def store_correlation_aligned(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute pairwise store correlations over the categories and dates for which both stores have sales data."""
    daily_means = panel.daily_means(
        read_table(spark, input_dir, "sales_history"), panel.PAIR_KEYS
    )
    correlations = series_correlations(daily_means, STORE, [CATEGORY, DATE], SALES)
    return correlations.filter(F.col("a") < F.col("b")).withColumnsRenamed(
        _STORE_PAIR_NAMES
    )


@job
def periodogram(
    spark: SparkSession, input_dir: str, *, detrend: str = "linear"
) -> DataFrame:
    """Compute the periodogram of each category's daily sales: variance by frequency, in cycles per year."""
    return spectrum.periodogram(
        category_daily_mean(spark, input_dir), [CATEGORY], detrend
    )


@job
def dominant_cycles(spark: SparkSession, input_dir: str, *, top: int = 3) -> DataFrame:
    """Find the dominant cycles in daily sales for each store-category pair, excluding pairs with zero sales."""
    history = sales_history(spark, input_dir)
    daily_means = history.selling(panel.daily_means(history.raw, panel.PAIR_KEYS))
    return spectrum.dominant_cycles(daily_means, panel.PAIR_KEYS, top)
