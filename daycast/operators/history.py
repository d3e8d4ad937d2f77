"""Forecasting tables derived from a sales history, computed lazily and cached."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daycast.columns import DATE, SALES
from daycast.functions.numeric import finite_or_null, total
from daycast.operators import panel
from daycast.operators.joins import broadcast_if_small
from daycast.storage import checkpoint, stored


class SalesHistory:
    """A sales history that excludes store-category pairs with zero total sales.

    The raw data is scanned twice: once to find those pairs and once to aggregate the rest by category and date.
    All other tables are derived from the much smaller aggregate.
    """

    def __init__(self, raw: DataFrame):
        self.raw = raw

    @cached_property
    def zero_pairs(self) -> DataFrame:
        return broadcast_if_small(panel.find_zero_sales_pairs(self.raw))

    def selling(self, df: DataFrame) -> DataFrame:
        """Exclude the known zero-sales pairs from any table, such as a forecast horizon."""
        return panel.exclude_pairs(df, self.zero_pairs)

    @cached_property
    def rows(self) -> DataFrame:
        """The store-level rows, excluding zero-sales pairs."""
        return self.selling(self.raw).withColumn(SALES, finite_or_null(SALES))

    @cached_property
    def _daily(self) -> DataFrame:
        return stored(
            panel.daily_means(self.rows, extra=[total(SALES).alias("volume")]).drop(
                "n_rows"
            )
        )

    @cached_property
    def dates(self) -> DataFrame:
        """The time index of each date."""
        return checkpoint(panel.date_index(self._daily))

    @cached_property
    def series(self) -> DataFrame:
        """Daily mean sales and promotions per category, with the time index."""
        return panel.with_trend(self._daily.drop("volume"), self.dates)

    def future_series(
        self, horizon: DataFrame, restart_trend: bool = False
    ) -> DataFrame:
        """Aggregate a horizon like ``series``, continuing the time index or, with ``restart_trend``, starting at 1."""
        return panel.with_future_trend(
            self.future_days(horizon), 0 if restart_trend else self.dates.count()
        )

    def future_days(self, horizon: DataFrame) -> DataFrame:
        """Compute daily mean promotions per category over a forecast horizon, excluding zero-sales pairs."""
        return checkpoint(panel.daily_means(self.selling(horizon)).drop("n_rows"))

    def tiers(self, end_date: date | None = None) -> DataFrame:
        """Compute category volume tiers. In a backtest, pass the last training date to avoid data leakage."""
        daily_df = (
            self._daily.filter(F.col(DATE) <= end_date) if end_date else self._daily
        )
        return broadcast_if_small(panel.sales_tiers(daily_df, "volume"))
