"""Corpus table loading and text sanitization shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.functions.expressions import as_column

DOC_ID = "doc_id"
TEXT = "text"

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, input_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the file or directory ``<input_dir>/<table_name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{input_dir}/{table_name}.parquet")


def sanitize_text(text: Column | str = TEXT) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with the Unicode replacement character."""
    return F.make_valid_utf8(F.coalesce(as_column(text), F.lit("")))
