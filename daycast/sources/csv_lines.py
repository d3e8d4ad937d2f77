"""Strict parsing and validation of delivered CSV lines.

Spark's CSV reader is permissive: it pads short lines, accepts stray quotes, reads ``NaN`` or ``1e3`` as
numbers, and drops some control characters. Here a line either matches its declared layout, with its text preserved
exactly, or is rejected as a whole with a reason.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.columns import LINE_ID
from daycast.functions.numeric import finite_or_null
from daycast.operators.joins import broadcast_if_small
from daycast.operators.ordering import with_row_number

DIGITS = r"\d+"
FLAG = r"[01]"
DECIMAL = r"-?\d+(\.\d+)?"
ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
ISO_TIMESTAMP = ISO_DATE + r" \d\d:\d\d:\d\d"

REASON = "reason"

# Matches a quoted or unquoted field and its trailing comma, anchored to the end of the previous match.
# Possessive quantifiers avoid backtracking on long fields.
_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'


@dataclass(frozen=True)
class Field:
    """One column of a CSV layout. An empty value parses to null, and is rejected if the field is ``required``."""

    name: str
    data_type: str = "string"
    pattern: str | None = None
    required: bool = False

    def parse(self, raw_value: Column) -> Column:
        """Cast the raw value to the field's type, returning null if it is empty or invalid."""
        is_well_formed = (
            raw_value.rlike(rf"\A{self.pattern}\z") if self.pattern else raw_value != ""
        )
        value = raw_value.try_cast(self.data_type)
        return F.when(
            is_well_formed,
            finite_or_null(value) if self.data_type == "double" else value,
        )

    def problem(self, raw_value: Column) -> Column:
        """Return the validation error, or null if valid. The field's column must already hold the parsed value."""
        missing_reason = f"missing {self.name}" if self.required else None
        return F.when(raw_value == "", missing_reason).when(
            F.col(self.name).isNull(), f"invalid {self.name}"
        )


def read_lines(spark: SparkSession, input_dir: str, pattern: str = "*") -> DataFrame:
    """Read text files as numbered lines: ``line_id`` across files in name order, ``line_no`` within each file."""
    raw_lines = spark.read.text(input_dir, pathGlobFilter=pattern).select(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    lines = with_row_number(
        raw_lines, LINE_ID, ["file_path", "file_block_start", "position"]
    )
    header_ids = lines.groupBy("file_path").agg(F.min(LINE_ID).alias("header_id"))
    line_no = (F.col(LINE_ID) - F.col("header_id") + 1).cast("int")
    return lines.join(broadcast_if_small(header_ids), "file_path").select(
        LINE_ID, "file_name", line_no.alias("line_no"), "line_text"
    )


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Skip headers and empty lines."""
    return lines.filter((F.col("line_no") != 1) & (F.col("line_text") != ""))


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so that predicate pushdown does not inline it into later filters."""
    return F.explode(F.array(expr))


def validate_lines(lines: DataFrame, layout: Sequence[Field]) -> DataFrame:
    """Add the typed fields to each data line, and a ``reason`` that is null if the line is valid."""
    cells = F.regexp_extract_all(
        F.concat("line_text", F.lit(",")), F.lit(_CSV_FIELD_PATTERN)
    )
    split_df = (
        filter_data_lines(lines)
        .withColumn("cells", _evaluate_once(cells))
        .withColumn("texts", F.transform("cells", _unquote))
    )
    raw_values = {field: F.get("texts", index) for index, field in enumerate(layout)}
    parsed_df = split_df.withColumns(
        {field.name: field.parse(raw_value) for field, raw_value in raw_values.items()}
    )
    reason = (
        F.when(F.array_join("cells", ",") != F.col("line_text"), "malformed quoting")
        .when(F.size("cells") != len(layout), "wrong field count")
        .otherwise(
            F.coalesce(
                *(field.problem(raw_value) for field, raw_value in raw_values.items())
            )
        )
    )
    return parsed_df.select(
        *lines.columns,
        *(field.name for field in layout),
        _evaluate_once(reason).alias(REASON),
    )


def valid_rows(checked: DataFrame) -> DataFrame:
    """Return the typed rows that passed validation, each with its ``line_id``."""
    return checked.filter(F.col(REASON).isNull()).drop(
        "file_name", "line_no", "line_text", REASON
    )


def rejected_lines(checked: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their source location and rejection reason."""
    rejected_df = checked.filter(F.col(REASON).isNotNull())
    return rejected_df.select(LINE_ID, "file_name", "line_no", "line_text", REASON)
