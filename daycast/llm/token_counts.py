"""Token counting with a cache keyed by content digest, so each text is tokenized once per tokenizer version."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.llm.corpus import DOC_ID, TEXT, sanitize_text
from daycast.llm.tasks import compress_text, map_compressed
from daycast.llm.tokenizer import Tokenizer
from daycast.operators.rows import constant_table
from daycast.storage import exists, stored

_CACHE_SCHEMA = "digest binary, n_tokens bigint"


def normalize_text(tokenizer: Tokenizer, text: Column | str = TEXT) -> Column:
    """Normalize text without changing its token ids, collapsing whitespace if the tokenizer discards it."""
    text = sanitize_text(text)
    if not tokenizer.wordwise:
        return text
    for separator in "\n\r\t":
        text = F.replace(text, F.lit(separator), F.lit(" "))
    return F.trim(F.regexp_replace(text, "  +", " "))


def _cache_partition_path(cache_dir: str, tokenizer: Tokenizer) -> str:
    return f"{cache_dir}/tokenizer={tokenizer.version}"


def read_cached_counts(
    spark: SparkSession, cache_dir: str, tokenizer: Tokenizer
) -> DataFrame:
    """Read the cached ``digest`` and ``n_tokens`` for a tokenizer version. Concurrent jobs may leave duplicate rows."""
    path = _cache_partition_path(cache_dir, tokenizer)
    if not exists(spark, path):
        return constant_table(spark, [], _CACHE_SCHEMA)
    return spark.read.schema(_CACHE_SCHEMA).parquet(path)


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, cache_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for the full text of each row of ``docs``.

    Each distinct uncached text is tokenized once and its count is appended to the cache. Texts are deduplicated before
    the shuffle, and none are shuffled if there are no cache misses. A null text is treated as empty and has no tokens.
    Document ids are only passed through, so they may be null or duplicated. Other columns are ignored.
    """
    spark = docs.sparkSession
    digest = F.unhex(F.sha2(normalize_text(tokenizer), 256)).alias("digest")
    doc_digests = stored(
        docs.select(
            DOC_ID,
            F.octet_length(sanitize_text()).cast("bigint").alias("n_bytes"),
            digest,
        )
    )

    cached_counts = read_cached_counts(spark, cache_dir, tokenizer)
    cache_misses = stored(
        doc_digests.select("digest")
        .distinct()
        .join(cached_counts, "digest", "left_anti")
    )
    if not cache_misses.isEmpty():
        deduplicated = docs.select(
            digest, compress_text(TEXT).alias(TEXT)
        ).dropDuplicates(["digest"])
        uncached = deduplicated.join(cache_misses, "digest", "left_semi")
        n_tokens = map_compressed(
            lambda texts: pa.array(tokenizer.encode(texts).lengths), pa.int64(), TEXT
        )
        uncached.select("digest", n_tokens.alias("n_tokens")).write.parquet(
            _cache_partition_path(cache_dir, tokenizer), "append"
        )

    # Materialize the counts so the final join reads them directly and Spark can split skewed digest partitions.
    matched = read_cached_counts(spark, cache_dir, tokenizer).join(
        doc_digests.select("digest").distinct(), "digest"
    )
    counts = stored(matched.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens")))
    return doc_digests.join(counts, "digest").select(DOC_ID, "n_bytes", "n_tokens")
