"""Preprocessing and forecasting features for sales panel data, keyed by store, category and date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daycast.columns import CATEGORY, DATE, PROMOTION, ROW_ID, SALES, STORE
from daycast.functions.dates import calendar_features
from daycast.functions.numeric import finite_or_null, round_for_comparison, total
from daycast.operators.encoding import apply_ordinal_codes, fit_ordinal_codes
from daycast.operators.joins import broadcast_if_small
from daycast.operators.quantiles import with_quantile_tier
from daycast.operators.rows import filter_loss, numeric_columns
from daycast.storage import checkpoint

PAIR_KEYS = [STORE, CATEGORY]
TREND = "trend"
TIER = "sale_amount"

STORE_TEXT_ATTRIBUTES = ("geo", "province", "store_type")
STORE_ATTRIBUTES = (*STORE_TEXT_ATTRIBUTES, "store_group")
STORE_CODES = (*(f"{name}_code" for name in STORE_TEXT_ATTRIBUTES), "store_group")


def filter_after_year(df: DataFrame, year: int) -> DataFrame:
    """Return the rows dated after ``year``. Comparing dates rather than years allows predicate pushdown."""
    return df.filter(F.col(DATE) >= F.make_date(F.lit(year + 1), F.lit(1), F.lit(1)))


def sales_totals(df: DataFrame, keys: Sequence[str], amount: str = SALES) -> DataFrame:
    """Compute ``n_rows`` and ``total_sales`` per key."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        round_for_comparison(total(amount)).alias("total_sales"),
    )


def find_zero_sales_pairs(history: DataFrame) -> DataFrame:
    """Return the store-category pairs whose total sales, net of returns, are zero."""
    return (
        sales_totals(history, PAIR_KEYS)
        .filter(F.col("total_sales") == 0)
        .drop("total_sales")
    )


def exclude_pairs(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Anti join ``df`` against the store-category ``pairs``. Each category has at most one entry per store.

    If ``pairs`` is too large to broadcast, rows should be shuffled by category only, so all stores for a date are
    co-located and averaged before the next shuffle. Matching the store with a range predicate keeps it out of the
    join key, and the null-safe key lets adaptive query execution split a skewed category.
    """
    excluded_pairs = pairs.select(
        F.col(STORE).alias("_store"), F.col(CATEGORY).alias("_category")
    )
    same_store = F.col(STORE).between(F.col("_store"), F.col("_store"))
    return df.join(
        excluded_pairs,
        F.col(CATEGORY).eqNullSafe(F.col("_category")) & same_store,
        "left_anti",
    )


def pair_removal_loss(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return a single-row report of the row counts and drop rate from excluding ``pairs``."""
    counts = (
        df.groupBy(*PAIR_KEYS)
        .count()
        .join(pairs.select(*PAIR_KEYS, F.lit(True).alias("listed")), PAIR_KEYS, "left")
    )
    return filter_loss(counts, {"pair_sells": F.col("listed").isNull()}, weight="count")


def daily_means(
    df: DataFrame, keys: Sequence[str] = (CATEGORY,), extra: Sequence[Column] = ()
) -> DataFrame:
    """Compute ``n_rows`` and the mean sales and promotions per key and date, skipping columns missing from ``df``."""
    measures = {SALES: finite_or_null(SALES), PROMOTION: F.col(PROMOTION)}
    means = [
        F.avg(value).alias(name)
        for name, value in measures.items()
        if name in df.columns
    ]
    return df.groupBy(*keys, DATE).agg(F.count("*").alias("n_rows"), *means, *extra)


def store_coverage(df: DataFrame) -> DataFrame:
    """Count distinct stores per category and date as ``n_stores``, using 64-bit bitmaps to reduce shuffle size."""
    bitmap = F.bit_or(F.expr(f"shiftleft(1L, int({STORE} & 63))")).alias("stores")
    bitmap_df = df.groupBy(CATEGORY, DATE, F.shiftright(STORE, 6)).agg(bitmap)
    return bitmap_df.groupBy(CATEGORY, DATE).agg(
        F.zeroifnull(F.sum(F.bit_count("stores"))).alias("n_stores")
    )


def sales_tiers(df: DataFrame, amount: str = SALES) -> DataFrame:
    """Compute each category's total sales and its quartile (0 to 3) among all categories."""
    totals = checkpoint(sales_totals(df, [CATEGORY], amount).drop("n_rows"))
    return with_quantile_tier(totals, "total_sales", TIER)


def date_index(df: DataFrame, output_col: str = TREND) -> DataFrame:
    """Assign a 1-based index to the distinct dates in ``df``. With one row per date, it is safe to broadcast."""
    dates = (
        df.select(DATE)
        .distinct()
        .agg(F.sort_array(F.collect_list(DATE)).alias("dates"))
    )
    indexed_dates = dates.select(F.posexplode("dates").alias("position", DATE))
    return indexed_dates.select(DATE, (F.col("position") + 1).alias(output_col))


def with_trend(series: DataFrame, dates: DataFrame) -> DataFrame:
    """Add the time index shared by all categories, using the output of ``date_index``."""
    return series.join(F.broadcast(dates), DATE).select(*series.columns, TREND)


def with_trend_powers(df: DataFrame, degree: int) -> DataFrame:
    """Add the polynomial terms ``trend_2`` to ``trend_<degree>``, so a linear model can fit nonlinear trends."""
    return df.select(
        "*",
        *(
            F.pow(TREND, power).alias(f"{TREND}_{power}")
            for power in range(2, degree + 1)
        ),
    )


def with_future_trend(series: DataFrame, history_days: int) -> DataFrame:
    """Add a 1-based ``horizon_step`` and a time index that continues after ``history_days``."""
    steps = F.broadcast(date_index(series, "horizon_step"))
    joined_df = series.join(steps, DATE).select(*series.columns, "horizon_step")
    return joined_df.withColumn(TREND, F.col("horizon_step") + history_days)


def with_residual_features(series: DataFrame, tiers: DataFrame) -> DataFrame:
    """Add calendar features and the category's volume tier, which is null for an unseen category."""
    features_df = series.withColumns(calendar_features(DATE))
    return features_df.join(tiers.select(CATEGORY, TIER), CATEGORY, "left").select(
        *features_df.columns, TIER
    )


def with_covariates(series: DataFrame, table: DataFrame) -> DataFrame:
    """Left join the non-key numeric columns of ``table``, averaging their finite values per category and date."""
    covariates = [
        name for name in numeric_columns(table) if name not in (CATEGORY, STORE, ROW_ID)
    ]
    if conflicting_cols := set(covariates) & set(series.columns):
        raise ValueError(
            f"The series already has the columns {sorted(conflicting_cols)}."
        )
    means = table.groupBy(CATEGORY, DATE).agg(
        *(F.avg(finite_or_null(name)).alias(name) for name in covariates)
    )
    return series.join(means, [CATEGORY, DATE], "left").select(
        *series.columns, *covariates
    )


def fit_store_codes(stores: DataFrame, history: DataFrame) -> DataFrame:
    """Fit ordinal codes for the string attributes of the stores present in ``history``."""
    active_stores = stores.join(history.select(STORE).distinct(), STORE, "left_semi")
    return checkpoint(fit_ordinal_codes(active_stores, STORE_TEXT_ATTRIBUTES, STORE))


def with_store_features(
    df: DataFrame, stores: DataFrame, codes: DataFrame
) -> DataFrame:
    """Add the encoded store attributes, dropping rows with no match in ``stores``."""
    encoded_stores = apply_ordinal_codes(stores, codes, STORE_TEXT_ATTRIBUTES).select(
        STORE, *STORE_CODES
    )
    return df.join(broadcast_if_small(encoded_stores), STORE).select(
        *df.columns, *STORE_CODES
    )
