"""Language identification by word-first backoff (based on Jauhiainen et al., 2016).

Spark counts the words and character n-grams of all labelled texts. The model keeps features with a relative frequency
of at least ``min_share`` in their language, so it has at most ``1 / min_share`` entries per language and table.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daycast.llm.corpus import TEXT, sanitize_text
from daycast.llm.language_model import (
    PREDICTION_TYPE,
    UNDETERMINED,
    WHOLE_WORD,
    LanguageModel,
    tokenize_words,
)
from daycast.llm.tasks import map_batches, map_texts, slice_batches
from daycast.storage import Materializer, scratch_tables

MAX_NGRAM_LENGTH = 4
MIN_RELATIVE_FREQUENCY = 2e-6
MAX_ENTRIES = 4_000_000
MAX_WORD_LETTERS = 40
MIN_SCORE = 0.5

_COUNT_SCHEMA = pa.schema(
    {"lang": pa.string(), "feature": pa.string(), "uses": pa.int64()}
)


def fit_language_model(
    docs: DataFrame,
    max_ngram_length: int = MAX_NGRAM_LENGTH,
    min_share: float = MIN_RELATIVE_FREQUENCY,
    max_entries: int = MAX_ENTRIES,
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row with a non-null ``lang``. Rows are not deduplicated.

    With no labelled rows the model has no languages. Raises ``ValueError`` before collecting more than ``max_entries``
    entries. Words of more than 40 letters contribute only their n-grams, which bounds the size of an entry.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        "lang", sanitize_text().alias(TEXT)
    )
    with scratch_tables(docs.sparkSession) as store:
        word_counts = store(
            _sum_counts(map_batches(labelled, _count_words, _COUNT_SCHEMA))
        )
        word_features = word_counts.filter(
            F.length("feature") <= MAX_WORD_LETTERS
        ).withColumn("table", F.lit(WHOLE_WORD))
        entries = _select_frequent_features(
            word_features.unionByName(
                store(_count_ngrams(word_counts, max_ngram_length))
            ),
            min_share,
            store,
        )
        if entries.count() > max_entries:
            raise ValueError(
                f"The model would have more than {max_entries} entries. Raise min_share."
            )
        return LanguageModel.from_entries(
            entries.toArrow(), max_ngram_length, unseen=math.log(min_share / 10)
        )


def predict_language(model: LanguageModel, text: Column | str = TEXT) -> Column:
    """Predict the language of the full text, returning a struct of ``lang`` and a ``score`` from 0 to 1.

    Returns ``und`` with score 0 if the text is null or contains no letters, or if the model has no
    languages. Ties are broken by language name, ascending.
    """
    return map_texts(model.predict, PREDICTION_TYPE, text)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose predicted language scores above ``min_score``, and set ``lang`` to that language."""
    # Use a generator so the prediction is evaluated once, not separately for the filter and the projection.
    predictions = docs.select(
        F.struct("*").alias("row"), F.inline(F.array(predict_language(model)))
    )
    filtered = predictions.filter(
        (F.col("lang") != UNDETERMINED) & (F.col("score") > min_score)
    )
    return filtered.select(
        F.col("row").withField("lang", F.col("lang")).alias("row")
    ).select("row.*")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        vocabulary, word_ids = tokenize_words(batch[TEXT])
        labels = batch["lang"].dictionary_encode()
        language_ids = np.repeat(
            labels.indices.to_numpy().astype(np.int64), word_ids.lengths
        )
        packed_keys, counts = np.unique(
            language_ids << 32 | word_ids.values, return_counts=True
        )
        columns = [
            labels.dictionary.take(packed_keys >> 32),
            vocabulary.take(packed_keys & 0xFFFFFFFF),
            counts,
        ]
        yield pa.record_batch(columns, schema=_COUNT_SCHEMA)


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "feature").agg(F.sum("uses").alias("uses"))


def _count_ngrams(word_counts: DataFrame, max_length: int) -> DataFrame:
    """Count the character n-grams of space-padded words. Shorter n-grams are counted as prefixes of the longest."""

    def count_substrings(counts: DataFrame, substring: Column) -> DataFrame:
        positions = counts.withColumn(
            "at", F.explode(F.sequence(F.lit(1), F.length("feature")))
        )
        return _sum_counts(positions.withColumn("feature", substring))

    padded = word_counts.withColumn(
        "feature", F.concat(F.lit(" "), "feature", F.lit(" "))
    )
    ngrams = count_substrings(
        count_substrings(padded, F.substring("feature", F.col("at"), max_length)),
        F.left("feature", "at"),
    )
    return ngrams.filter(F.col("feature") != " ").withColumn(
        "table", F.length("feature")
    )


def _select_frequent_features(
    counts: DataFrame, min_share: float, store: Materializer
) -> DataFrame:
    totals = store(counts.groupBy("lang", "table").agg(F.sum("uses").alias("total")))
    relative_frequency = F.col("uses") / F.col("total")
    frequent_features = counts.join(totals, ["lang", "table"]).filter(
        relative_frequency >= min_share
    )
    return store(
        frequent_features.select(
            "table", "feature", "lang", F.log(relative_frequency).alias("log_share")
        )
    )
