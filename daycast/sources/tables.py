"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

_CSV_LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line_text string"
_EVENTS_SCHEMA = (
    "row_id bigint, id_for_vendor string, device_timestamp timestamp_ntz, install_date timestamp_ntz, "
    "subscription_date timestamp_ntz, app_session_id string, feature_name string, "
    "usage_duration double, accepted int, device string, country string, subscriber int"
)

SCHEMAS = {
    "usage_events": _EVENTS_SCHEMA,
    "usage_feed": f"{_EVENTS_SCHEMA}, received_at timestamp_ntz",
    "country_gdp": "entity string, entity_code string, gdp_year int, gdp_pc double",
    "country_overrides": "country string, manual_tier int, alias_of string",
    "score_log": "id_for_vendor string, split string, subscriber int, score double",
    "sales_history": (
        "row_id bigint, sale_date date, store_id bigint, sku_category bigint, sales double, onpromotion int"
    ),
    "sales_horizon": "row_id bigint, sale_date date, store_id bigint, sku_category bigint, onpromotion int",
    "stores": "store_id bigint, geo string, province string, store_type string, store_group int",
    "forecast_log": "sku_category bigint, sale_date date, forecast double",
    "usage_csv_lines": _CSV_LINES_SCHEMA,
    "sales_csv_lines": _CSV_LINES_SCHEMA,
    "gdp_csv_lines": _CSV_LINES_SCHEMA,
}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<input_dir>/<name>.parquet``, a file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{input_dir}/{name}.parquet")


def read_table_stream(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table ``name`` as they arrive in ``landing_dir``, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)
