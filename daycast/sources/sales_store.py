"""Storage for the sales history and plan, and a log of the deliveries merged into them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daycast.columns import CATEGORY, DATE, LINE_ID, PROMOTION, ROW_ID, SALES, STORE
from daycast.functions.numeric import finite_or_null
from daycast.operators.rows import last_row_per_key
from daycast.sources.csv_lines import rejected_lines, valid_rows
from daycast.sources.dated_table import DatedTable
from daycast.sources.deliveries import validate_sales_lines
from daycast.sources.outputs import Outputs, UpsertTable
from daycast.storage import checkpoint

_KEYS = [STORE, CATEGORY, DATE]
_KEY_SCHEMA = f"{STORE} bigint, {CATEGORY} bigint, {DATE} date"


@dataclass(frozen=True)
class SalesDelivery:
    """The valid rows of one numbered delivery. Every step is idempotent, and a retry resumes after a failure."""

    outputs: Outputs
    number: int
    rows: DataFrame

    @classmethod
    def accept(
        cls, lines: DataFrame, outputs: Outputs, delivery_no: int
    ) -> "SalesDelivery":
        """Validate a delivery and record its fingerprint and ``rejected_lines``.

        Raises ``ValueError`` if the delivery number was already used for different content.
        """
        if delivery_no < 1:
            raise ValueError(f"Deliveries are numbered from 1, not {delivery_no}.")
        delivery_no_col = F.lit(delivery_no).alias("delivery_no")
        digest = F.bit_xor(F.xxhash64(*lines.columns)).alias("digest")
        fingerprint = checkpoint(
            lines.agg(delivery_no_col, F.count("*").alias("lines"), digest)
        )
        stored_fingerprint = UpsertTable(
            outputs.path("deliveries"), ["delivery_no"]
        ).upsert(fingerprint, delivery_no)
        if stored_fingerprint.first() != fingerprint.first():
            raise ValueError(
                f"{outputs.folder} has a different delivery {delivery_no}. Give this one the next number."
            )

        validated_df = checkpoint(validate_sales_lines(lines))
        rejected_table = UpsertTable(
            outputs.path("rejected_lines"), ["delivery_no", LINE_ID]
        )
        rejected_table.upsert(
            rejected_lines(validated_df).select(delivery_no_col, "*"), delivery_no
        )
        return cls(outputs, delivery_no, valid_rows(validated_df))

    def merge_into_history(self, initial_df: DataFrame) -> DataFrame:
        """Upsert the train rows into ``stored_sales``, seeded from ``initial_df``, and return that table."""
        table = self._table("stored_sales", f"{SALES} double, {PROMOTION} int")
        return self._merge(
            table, initial_df, "train", [finite_or_null(SALES).alias(SALES), PROMOTION]
        )

    def merge_into_plan(self, initial_df: DataFrame) -> DataFrame:
        """Upsert the test rows into ``stored_plan``, seeded from ``initial_df``, and return that table."""
        table = self._table("stored_plan", f"{PROMOTION} int")
        return self._merge(table, initial_df, "test", [PROMOTION])

    def _table(self, name: str, value_schema: str) -> DatedTable:
        return DatedTable(
            self.outputs.path(name),
            _KEYS,
            f"{_KEY_SCHEMA}, {value_schema}",
            together=[CATEGORY],
        )

    def _merge(
        self, table: DatedTable, initial_df: DataFrame, dataset: str, value_cols: list
    ) -> DataFrame:
        spark = self.outputs.spark
        updates_df = self.rows.filter(F.col("dataset") == dataset)
        for revision, df, order_col in (
            (0, initial_df, ROW_ID),
            (self.number, updates_df, LINE_ID),
        ):
            if not table.has_revision(spark, revision):
                table.merge(
                    last_row_per_key(df, _KEYS, order_col).select(*_KEYS, *value_cols),
                    revision,
                )
        return table.read(spark, self.number)
