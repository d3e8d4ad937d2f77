"""Jobs that build the directory of input tables from raw CSV files.

Both jobs also write and return the lines that failed schema validation. ``row_id`` is assigned in line order.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from daycast.columns import LINE_ID, ROW_ID
from daycast.operators.countries import DEFAULT_OVERRIDES
from daycast.operators.rows import constant_table, last_row_per_key
from daycast.plans import job
from daycast.sources import deliveries
from daycast.sources.csv_lines import (
    Field,
    validate_lines,
    read_lines,
    rejected_lines,
    valid_rows,
)
from daycast.sources.outputs import Outputs
from daycast.sources.tables import SCHEMAS


def _read_and_validate(
    spark: SparkSession, csv_dir: str, file_pattern: str, layout: Sequence[Field]
) -> DataFrame:
    return validate_lines(read_lines(spark, csv_dir, file_pattern), layout)


def _deduplicate_valid_rows(validated: DataFrame, *keys: str) -> DataFrame:
    valid_df = valid_rows(validated)
    return last_row_per_key(valid_df, keys, LINE_ID).select(
        valid_df.drop(LINE_ID).columns
    )


def _union_rejected_lines(*validated_dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, map(rejected_lines, validated_dfs))


@job(stores_result=True)
def import_usage_files(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    *,
    events: str = "usage*.csv",
    gdp: str = "gdp*.csv",
) -> DataFrame:
    """Write ``usage_events``, ``country_gdp`` and the default ``country_overrides`` from CSV files."""
    usage_lines = _read_and_validate(spark, csv_dir, events, deliveries.USAGE_LAYOUT)
    indicator_lines = _read_and_validate(
        spark, csv_dir, gdp, deliveries.INDICATOR_LAYOUT
    )
    written = Outputs(spark, output_dir).write_all(
        usage_events=valid_rows(usage_lines)
        .drop(ROW_ID)
        .withColumnRenamed(LINE_ID, ROW_ID),
        country_gdp=_deduplicate_valid_rows(indicator_lines, "entity", "gdp_year"),
        country_overrides=constant_table(
            spark, DEFAULT_OVERRIDES, SCHEMAS["country_overrides"]
        ),
        rejected_usage_lines=_union_rejected_lines(usage_lines, indicator_lines),
    )
    return written["rejected_usage_lines"]


@job(stores_result=True)
def import_sales_files(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    *,
    train: str = "train*.csv",
    test: str = "test*.csv",
    stores: str = "stores*.csv",
) -> DataFrame:
    """Write ``sales_history``, ``sales_horizon`` and ``stores`` from CSV files."""
    history_lines = _read_and_validate(
        spark, csv_dir, train, deliveries.SALES_TRAIN_LAYOUT
    )
    horizon_lines = _read_and_validate(
        spark, csv_dir, test, deliveries.SALES_TEST_LAYOUT
    )
    store_lines = _read_and_validate(spark, csv_dir, stores, deliveries.STORES_LAYOUT)
    written = Outputs(spark, output_dir).write_all(
        sales_history=valid_rows(history_lines).withColumnRenamed(LINE_ID, ROW_ID),
        sales_horizon=valid_rows(horizon_lines).withColumnRenamed(LINE_ID, ROW_ID),
        stores=_deduplicate_valid_rows(store_lines, "store_id"),
        rejected_sales_lines=_union_rejected_lines(
            history_lines, horizon_lines, store_lines
        ),
    )
    return written["rejected_sales_lines"]
