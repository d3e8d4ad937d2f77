"""Calendar features derived from date columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_FIELDS = (
    "month",
    "day_of_month",
    "day_of_year",
    "week_of_month",
    "week_of_year",
    "day_of_week",
    "is_wknd",
    "quarter",
    "season",
)

_FRIDAY = 5


def calendar_features(date: Column | str) -> dict[str, Column]:
    """Return calendar features for modelling seasonality, in ``CALENDAR_FIELDS`` order.

    Weekdays range from 1 (Monday) to 7 (Sunday), and the retail weekend starts on Friday. Weeks of the
    year are ISO weeks. Seasons range from 0 (December-February) to 3 (September-November).
    """
    month = F.month(date)
    day = F.dayofmonth(date)
    weekday = F.weekday(date) + 1
    return {
        "month": month,
        "day_of_month": day,
        "day_of_year": F.dayofyear(date),
        "week_of_month": F.ceil(day / 7).cast("int"),
        "week_of_year": F.weekofyear(date),
        "day_of_week": weekday,
        "is_wknd": (weekday >= _FRIDAY).cast("int"),
        "quarter": F.quarter(date),
        "season": F.floor(month % 12 / 3).cast("int"),
    }


def seasonal_keys(date: Column | str) -> dict[str, Column]:
    """Return grouping keys for year-over-year comparisons. ``dayofweek`` starts at 0 (Monday)."""
    return {
        "dayofyear": F.dayofyear(date),
        "week": F.weekofyear(date),
        "dayofweek": F.weekday(date),
    }
