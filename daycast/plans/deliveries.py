"""Jobs that ingest CSV deliveries. Each one writes invalid lines and their rejection reasons to ``rejected_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.columns import LINE_ID, SALES, STORE
from daycast.operators.countries import GDP_YEAR
from daycast.operators.events import clean_events, cleaning_rules
from daycast.operators.rows import filter_loss
from daycast.operators.user_features import feature_table
from daycast.plans import job
from daycast.plans.usage import load_tier_lookup
from daycast.sources.csv_lines import validate_lines, rejected_lines, valid_rows
from daycast.sources.deliveries import (
    INDICATOR_LAYOUT,
    USAGE_LAYOUT,
    validate_sales_lines,
)
from daycast.sources.outputs import Outputs
from daycast.sources.sales_store import SalesDelivery
from daycast.sources.tables import read_table
from daycast.storage import cached


def _read_and_validate_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    return validate_lines(read_table(spark, input_dir, "usage_csv_lines"), USAGE_LAYOUT)


@job(stores_result=True)
def read_usage_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse a usage delivery and write the valid rows to ``delivered_events``."""
    with cached(_read_and_validate_usage(spark, input_dir)) as validated:
        written = Outputs(spark, output_dir).write_all(
            delivered_events=valid_rows(validated),
            rejected_lines=rejected_lines(validated),
        )
    return written["delivered_events"]


@job(stores_result=True)
def read_indicator_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    year: int = GDP_YEAR
) -> DataFrame:
    """Extract GDP per capita for ``year`` from an indicator release and write it to ``gdp_per_head``."""
    with cached(
        validate_lines(read_table(spark, input_dir, "gdp_csv_lines"), INDICATOR_LAYOUT)
    ) as validated:
        gdp_for_year = valid_rows(validated).filter(F.col("gdp_year") == year)
        written = Outputs(spark, output_dir).write_all(
            gdp_per_head=gdp_for_year.select(
                LINE_ID, F.col("entity").alias("country"), "gdp_pc"
            ),
            rejected_lines=rejected_lines(validated),
        )
    return written["gdp_per_head"]


@job(stores_result=True)
def read_sales_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse a sales delivery and write the valid rows to ``sales_train`` and ``sales_test``.

    Rows with no match in the stores table are kept, with ``known_store`` set to false.
    """
    stores = read_table(spark, input_dir, "stores").select(
        STORE, F.lit(True).alias("known_store")
    )
    with cached(
        validate_sales_lines(read_table(spark, input_dir, "sales_csv_lines"))
    ) as validated:
        valid_sales = valid_rows(validated)
        flagged = (
            valid_sales.join(stores, STORE, "left")
            .select(*valid_sales.columns, "known_store")
            .fillna(False)
        )
        written = Outputs(spark, output_dir).write_all(
            sales_train=flagged.filter(F.col("dataset") == "train"),
            sales_test=flagged.filter(F.col("dataset") == "test").drop(SALES),
            rejected_lines=rejected_lines(validated),
        )
    return written["sales_train"].unionByName(
        written["sales_test"], allowMissingColumns=True
    )


@job(stores_result=True)
def usage_csv_to_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the user feature table from a usage delivery, using line order to determine each user's first event.

    Writes ``delivered_events``, ``filter_loss`` and ``delivered_features``.
    """
    outputs = Outputs(spark, output_dir)
    events = read_usage_csv(spark, input_dir, outputs.folder)
    written = outputs.write_all(
        delivered_features=feature_table(
            clean_events(events), load_tier_lookup(spark, input_dir), LINE_ID
        ),
        filter_loss=filter_loss(events, cleaning_rules()),
    )
    return written["delivered_features"]


@job(stores_result=True)
def merge_sales_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    delivery_no: int = 1
) -> DataFrame:
    """Upsert restated sales into ``stored_sales``, leaving one row per store, category and day.

    The first delivery seeds the table from the sales history. Later ones use the same ``output_dir`` with
    the next ``delivery_no`` and rewrite only the affected dates. A rerun resumes an interrupted merge;
    reusing a ``delivery_no`` for different data is rejected. ``outcome`` indicates whether this delivery
    kept, inserted or updated each row.
    """
    lines = read_table(spark, input_dir, "sales_csv_lines")
    delivery = SalesDelivery.accept(lines, Outputs(spark, output_dir), delivery_no)
    return delivery.merge_into_history(read_table(spark, input_dir, "sales_history"))
