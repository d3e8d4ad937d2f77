"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that operators use internally, included to test for name collisions.
CLASHING_COLUMNS = "block copies digest first group ids place root row rows score size spans tokens unit".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "one  TWO",
    "ÉTÉ été\N{NO-BREAK SPACE}x\x1cy \x00 😀 模型 ΟΔΟΣ e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}a",
    "it's <|endoftext|>x<|startoftext|> 12.5%",
    "again " * 500,
    "x" * 20_000,
]


def random_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(
        f"w{rng.randrange(vocabulary)}" + "." * (rng.random() < 0.1)
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, adding ``n_chars`` and ``CLASHING_COLUMNS``."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    extra_cols = {
        "n_chars": F.length("text").cast("bigint"),
        **dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")),
    }
    return (
        spark.createDataFrame(table).withColumns(extra_cols).repartition(num_partitions)
    )


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_sql(statement: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings"):
            connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()
