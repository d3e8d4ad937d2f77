"""Helpers for building column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(
    columns: Mapping[str, Column], names: Iterable[str] | None = None
) -> list[Column]:
    """Alias each column with its key, optionally selecting only ``names``."""
    return [columns[name].alias(name) for name in (columns if names is None else names)]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))
