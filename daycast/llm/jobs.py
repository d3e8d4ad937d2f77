"""Jobs that run the corpus operators on the tables in an input directory, using production settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.llm import (
    archive_reader,
    language,
    mixing,
    packing,
    personal_data,
    secret_scan,
    spans,
    warc,
)
from daycast.llm.archive_writer import write_archives
from daycast.llm.corpus import DOC_ID, TEXT, read_corpus
from daycast.llm.fingerprints import SCALE, sketch
from daycast.llm.hamming_search import (
    DEFAULT_TOP_K,
    find_nearest_neighbours,
    binary_quantize,
)
from daycast.llm.jaccard_join import jaccard_components
from daycast.llm.shingles import SHINGLE_WORDS
from daycast.llm.token_counts import count_tokens
from daycast.llm.tokenizer import Tokenizer
from daycast.storage import new_scratch_path, stored


def document_sketches(
    spark: SparkSession,
    input_dir: str,
    *,
    scale: int = SCALE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Compute a sketch of each document by sampling about one in ``scale`` of its shingle hashes."""
    return read_corpus(spark, input_dir).select(
        DOC_ID, sketch(TEXT, scale, shingle_words).alias("sketch")
    )


def near_duplicate_components(
    spark: SparkSession,
    input_dir: str,
    *,
    similarity: float = 0.9,
    shingle_words: int = 3,
) -> DataFrame:
    """Return each document's shingle count and the smallest id in its connected component of near-duplicates."""
    return jaccard_components(read_corpus(spark, input_dir), similarity, shingle_words)


def checksummed_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into pieces, each with its token ``ids`` and their CRC-32 checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.explode_pieces(sequences).select(
        DOC_ID,
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "occurrence",
        "ids",
    )


def packed_pieces(
    spark: SparkSession,
    input_dir: str,
    *,
    tokenizer_path: str | None = None,
    window: int = packing.WINDOW,
) -> DataFrame:
    """Pack all documents into training sequences and return the placement of each document piece."""
    sequences = packing.pack(
        read_corpus(spark, input_dir), Tokenizer.load(tokenizer_path), window
    )
    return checksummed_pieces(sequences).drop("occurrence", "ids")


def archived_pages(
    spark: SparkSession,
    input_dir: str,
    *,
    archive_dir: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back and return the record metadata."""
    archive_dir = archive_dir or new_scratch_path(spark, "archives")
    write_archives(
        read_corpus(spark, input_dir, "pages"), archive_dir, min_revisit_bytes
    )
    payload_cols = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": warc.payload_digest("payload"),
    }
    records = archive_reader.read_archives(spark, archive_dir).withColumns(payload_cols)
    records = stored(records.drop("archive", "url", "date", "payload"))
    resolved = archive_reader.resolve_revisits(records, list(payload_cols))
    return resolved.select("page_id", *payload_cols, "record_type", "refers_to")


def _span_report(
    scanned: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    counts = [
        spans.count_spans_by_kind("base", kind).alias(f"n_{kind}") for kind in kinds
    ]
    digest = F.sha2(spans.format_spans("base"), 256).alias("base_sha256")
    return scanned.withColumn("base", base_spans).select(
        DOC_ID, *counts, digest, spans.format_spans("spans").alias("spans")
    )


def personal_data_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of its emails, IPs, cards and phone numbers."""
    kinds = [recognizer.kind for recognizer in personal_data.BASE_RECOGNIZERS]
    scanned = read_corpus(spark, input_dir).select(
        DOC_ID, personal_data.find_pii_spans().alias("spans")
    )
    return _span_report(
        scanned, F.filter("spans", lambda span: span["kind"].isin(kinds)), kinds
    )


def secret_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's secrets, with counts and a digest of the plaintext assignments and keys."""
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    scanned = read_corpus(spark, input_dir).select(
        DOC_ID, secret_scan.find_secret_spans().alias("spans")
    )
    plaintext_spans = F.filter(
        "spans",
        lambda span: span["kind"].isin(kinds) & (F.array_size(span["layers"]) == 0),
    )
    return _span_report(scanned, plaintext_spans, kinds)


def nearest_embeddings(
    spark: SparkSession,
    input_dir: str,
    *,
    k: int = DEFAULT_TOP_K,
    query_every: int = 20,
) -> DataFrame:
    """For each id divisible by ``query_every``, find the ``k`` nearest other embeddings by sign-bit Hamming distance."""
    codes = read_corpus(spark, input_dir, "embeddings").select(
        "vec_id", binary_quantize("embedding").alias("code")
    )
    return find_nearest_neighbours(
        codes, codes.filter(F.col("vec_id") % query_every == 0), k, skip_own_id=True
    )


def token_counts(
    spark: SparkSession,
    input_dir: str,
    *,
    cache_dir: str | None = None,
    tokenizer_path: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Count tokens per document and flag documents above ``limit``. Without ``cache_dir`` the cache starts empty."""
    cache_dir = cache_dir or new_scratch_path(spark, "token-counts")
    counts = count_tokens(
        read_corpus(spark, input_dir), Tokenizer.load(tokenizer_path), cache_dir
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def predicted_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit the language identifier on a 75% training split and predict the language of every document."""
    docs = read_corpus(spark, input_dir)
    is_held_out = F.crc32(F.col(DOC_ID).cast("string")) % 4 == 2
    prediction = language.predict_language(
        language.fit_language_model(docs.filter(~is_held_out))
    )
    predictions = docs.select(
        DOC_ID, is_held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predictions.select(
        DOC_ID,
        "held_out",
        F.col("prediction.lang").alias("lang_pred"),
        "prediction.score",
    )


def source_mix(spark: SparkSession, input_dir: str, *, seed: int = 0) -> DataFrame:
    """Return the number of words sampled from each document, with source weights cycling through 5, 2 and 1."""
    return mixing.expand_plan_to_rows(
        mixing.plan_mix(read_corpus(spark, input_dir), seed=seed)
    )
