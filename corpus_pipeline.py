"""Pipeline that transforms raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output, and the input directory. Its result is
materialized as Parquet under ``spark.checkpoint.dir`` and read back to avoid recomputation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.llm.corpus import TEXT, read_corpus
from daycast.llm.jaccard_join import drop_near_duplicates
from daycast.llm.jobs import checksummed_pieces
from daycast.llm.language import fit_language_model, filter_by_language_score
from daycast.llm.mixing import apply_mix, plan_mix
from daycast.llm.packing import pack
from daycast.llm.secret_scan import redact_secrets
from daycast.llm.tokenizer import Tokenizer
from daycast.storage import stored


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on labelled documents, relabel all documents, and drop null, letterless or low-confidence texts."""
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded secrets and recompute ``n_chars``. No rows are dropped."""
    return docs.withColumn(TEXT, redact_secrets()).withColumn(
        "n_chars", F.length(TEXT).cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights that cycle through 5, 2 and 1. Copies keep their ``doc_id``."""
    return apply_mix(docs, plan_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split all rows, including upsampled copies, into pieces packed into 4,096-token sequences."""
    return checksummed_pieces(pack(docs, Tokenizer.load()))


STAGES = [
    ("language_id", identify_languages),
    ("jaccard_join", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the materialized pieces."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
