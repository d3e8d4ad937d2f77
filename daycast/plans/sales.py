"""Jobs that prepare the sales history and the forecast horizon for modeling."""

from pyspark.sql import DataFrame, SparkSession

from daycast.columns import CATEGORY, DATE, PROMOTION, ROW_ID, SALES, STORE
from daycast.functions.dates import CALENDAR_FIELDS
from daycast.functions.numeric import finite_or_null, round_for_comparison, total
from daycast.operators import panel
from daycast.operators.history import SalesHistory
from daycast.operators.ordering import with_row_number
from daycast.operators.panel import STORE_CODES, TIER, TREND
from daycast.plans import job
from daycast.sources.outputs import Outputs
from daycast.sources.tables import read_table


def sales_history(spark: SparkSession, input_dir: str) -> SalesHistory:
    """Load the filtered sales history and its derived tables for downstream jobs."""
    return SalesHistory(read_table(spark, input_dir, "sales_history"))


@job
def zero_selling_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the store-category pairs with zero total sales, numbered in category and store order."""
    pairs = panel.find_zero_sales_pairs(read_table(spark, input_dir, "sales_history"))
    return with_row_number(pairs, "pair_no", [CATEGORY, STORE])


@job
def remove_zero_selling(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop history rows for store-category pairs with zero total sales, which would bias category means downward.

    Writes ``pruning_loss`` with the share of rows removed.
    """
    history = sales_history(spark, input_dir)
    Outputs(spark, output_dir).write(
        "pruning_loss", panel.pair_removal_loss(history.raw, history.zero_pairs)
    )
    return history.rows


@job
def remove_zero_selling_test(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop horizon rows for store-category pairs with zero historical sales. Pairs with no history are kept.

    Writes ``pruning_loss`` with the share of rows removed.
    """
    history = sales_history(spark, input_dir)
    horizon = read_table(spark, input_dir, "sales_horizon")
    Outputs(spark, output_dir).write(
        "pruning_loss", panel.pair_removal_loss(horizon, history.zero_pairs)
    )
    return history.selling(horizon)


@job
def category_daily_mean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean sales and promotions across reporting stores, per category and day."""
    return panel.daily_means(read_table(spark, input_dir, "sales_history"))


@job
def category_sales_tier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bucket categories into quartiles of total sales, excluding store-category pairs with zero sales."""
    pair_totals = (
        read_table(spark, input_dir, "sales_history")
        .groupBy(*panel.PAIR_KEYS)
        .agg(total(SALES).alias(SALES))
    )
    return panel.sales_tiers(pair_totals.filter(round_for_comparison(SALES) != 0))


@job
def store_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join store attributes to the sales rows of known stores, ordinal-encoding the string attributes.

    Writes ``store_codes`` so that the same encoding can be applied to new rows.
    """
    history = read_table(spark, input_dir, "sales_history")
    stores = read_table(spark, input_dir, "stores")
    codes = Outputs(spark, output_dir).write(
        "store_codes", panel.fit_store_codes(stores, history)
    )
    return panel.with_store_features(history, stores, codes).select(
        ROW_ID,
        STORE,
        CATEGORY,
        DATE,
        *STORE_CODES,
        PROMOTION,
        finite_or_null(SALES).alias(SALES)
    )


@job
def horizon_store_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add store features to the horizon, reusing the encoding fitted on the history for consistent model inputs."""
    stores = read_table(spark, input_dir, "stores")
    codes = panel.fit_store_codes(stores, read_table(spark, input_dir, "sales_history"))
    return panel.with_store_features(
        read_table(spark, input_dir, "sales_horizon"), stores, codes
    )


@job
def trend_terms(spark: SparkSession, input_dir: str, *, order: int = 3) -> DataFrame:
    """Return the time index of each date in the history, with polynomial terms up to degree ``order``."""
    return panel.with_trend_powers(sales_history(spark, input_dir).dates, order)


@job
def hybrid_train_design(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the category model's training table: mean sales, time index, promotions, calendar features and tier."""
    history = sales_history(spark, input_dir)
    design = panel.with_residual_features(history.series, history.tiers())
    return design.select(
        CATEGORY, DATE, SALES, TREND, PROMOTION, *CALENDAR_FIELDS, TIER
    )


@job
def hybrid_test_design(
    spark: SparkSession, input_dir: str, *, restart_trend: bool = False
) -> DataFrame:
    """Build the category model's input for the horizon, with the history's tiers and time index.

    ``restart_trend`` resets the time index to 1, so the forecast repeats the start of the trend.
    """
    history = sales_history(spark, input_dir)
    horizon_series = history.future_series(
        read_table(spark, input_dir, "sales_horizon"), restart_trend
    )
    design = panel.with_residual_features(horizon_series, history.tiers())
    return design.select(
        CATEGORY, DATE, "horizon_step", TREND, PROMOTION, *CALENDAR_FIELDS, TIER
    )
