"""The layouts of the delivered CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daycast.sources.csv_lines import (
    DECIMAL,
    DIGITS,
    FLAG,
    ISO_DATE,
    ISO_TIMESTAMP,
    REASON,
    Field,
    validate_lines,
    filter_data_lines,
)

USAGE_LAYOUT = (
    Field("row_id", "bigint", DIGITS, required=True),
    Field("id_for_vendor"),
    Field("device_timestamp", "timestamp_ntz", ISO_TIMESTAMP),
    Field("install_date", "timestamp_ntz", ISO_TIMESTAMP),
    Field("subscription_date", "timestamp_ntz", ISO_TIMESTAMP),
    Field("app_session_id"),
    Field("feature_name"),
    Field("usage_duration", "double", DECIMAL),
    Field("accepted", "int", FLAG),
    Field("device"),
    Field("country"),
    Field("subscriber", "int", FLAG),
)

INDICATOR_LAYOUT = (
    Field("entity", required=True),
    Field("entity_code"),
    Field("gdp_year", "int", DIGITS, required=True),
    Field("gdp_pc", "double", DECIMAL),
)

SALES_TRAIN_LAYOUT = (
    Field("sale_date", "date", ISO_DATE, required=True),
    Field("store_id", "bigint", DIGITS, required=True),
    Field("sku_category", "bigint", DIGITS, required=True),
    Field("sales", "double", DECIMAL),
    Field("onpromotion", "int", DIGITS),
)

SALES_TEST_LAYOUT = tuple(
    field for field in SALES_TRAIN_LAYOUT if field.name != "sales"
)

STORES_LAYOUT = (
    Field("store_id", "bigint", DIGITS, required=True),
    Field("geo"),
    Field("province"),
    Field("store_type"),
    Field("store_group", "int", DIGITS),
)


def validate_sales_lines(lines: DataFrame) -> DataFrame:
    """Validate a sales delivery. The file name prefix, ``train`` or ``test``, selects the layout."""
    is_train, is_test = (
        F.col("file_name").startswith(prefix) for prefix in ("train", "test")
    )
    train_df = validate_lines(
        lines.filter(is_train).withColumn("dataset", F.lit("train")), SALES_TRAIN_LAYOUT
    )
    test_df = validate_lines(
        lines.filter(is_test).withColumn("dataset", F.lit("test")), SALES_TEST_LAYOUT
    )
    unexpected_df = (
        filter_data_lines(lines)
        .filter(~is_train & ~is_test)
        .withColumn(REASON, F.lit("unexpected file"))
    )
    return train_df.unionByName(test_df, allowMissingColumns=True).unionByName(
        unexpected_df, allowMissingColumns=True
    )
