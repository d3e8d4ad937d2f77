"""Fitted feature tables and batch scoring for the language identifier.

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word gets the
mean score of its known character n-grams at the longest length with a match. Scores are stored as integer thousandths
above the score of an unseen feature, so tables are sparse and sums do not depend on how rows are batched.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daycast.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from daycast.llm.shingles import combine_hashes, dictionary_encode, split_words

UNDETERMINED = "und"
# Index of the whole-word table. Table n holds the n-grams.
WHOLE_WORD = 0
PREDICTION_TYPE = pa.struct({"lang": pa.string(), "score": pa.float64()})

_SCORE_SCALE = 1000


def tokenize_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split texts into lowercase runs of letters and marks. Return the vocabulary and each text's indices into it."""
    chunks, chunk_ids_by_text = split_words(texts)
    vocabulary, word_ids_by_chunk = dictionary_encode(
        pc.split_pattern_regex(pc.utf8_lower(chunks), r"[^\pL\pM]+")
    )
    return vocabulary, chunk_ids_by_text.expand(word_ids_by_chunk)


def _hash_ngrams(strings: pa.Array, ngram_length: int) -> Ragged:
    """Hash every character n-gram of length ``ngram_length`` in each string."""
    joined = "".join(strings.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint64)
    lengths = pc.utf8_length(strings).to_numpy()
    counts = np.maximum(lengths - ngram_length + 1, 0)
    starts = concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for position in range(ngram_length):
        hashes = combine_hashes(hashes, code_points[starts + position])
    return Ragged(hashes, lengths_to_offsets(counts))


@dataclass(frozen=True)
class _FeatureTable:
    """Known features of one type, with sparse scores stored as feature indices and values per language."""

    features: pa.Array
    by_language: tuple[tuple[np.ndarray, np.ndarray], ...]

    def find(self, features: pa.Array | np.ndarray) -> np.ndarray:
        return pc.index_in(features, self.features).fill_null(-1).to_numpy()

    def scores(self, language_id: int) -> np.ndarray:
        indices, scores = self.by_language[language_id]
        dense = np.zeros(len(self.features), np.int32)
        dense[indices] = scores
        return dense


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identifier: language names and feature tables for words, 1-grams, 2-grams and so on."""

    languages: tuple[str, ...]
    tables: tuple[_FeatureTable, ...]

    @classmethod
    def from_entries(
        cls, entries: pa.Table, max_ngram_length: int, unseen: float
    ) -> "LanguageModel":
        """Build a model from (``table``, ``feature``, ``lang``, ``log_share``) rows. Missing features score ``unseen``."""
        languages = tuple(sorted(entries["lang"].unique().to_pylist()))
        tables = []
        for table_index in range(max_ngram_length + 1):
            rows = entries.filter(pc.field("table") == table_index)
            features = rows["feature"].combine_chunks()
            keys = (
                features
                if table_index == WHOLE_WORD
                else pa.array(_hash_ngrams(features, table_index).values)
            )
            keys = keys.dictionary_encode()
            indices = keys.indices.to_numpy()
            scores = np.rint(
                (rows["log_share"].to_numpy() - unseen) * _SCORE_SCALE
            ).astype(np.int32)
            masks = (
                pc.equal(rows["lang"], language).to_numpy() for language in languages
            )
            tables.append(
                _FeatureTable(
                    keys.dictionary,
                    tuple((indices[mask], scores[mask]) for mask in masks),
                )
            )
        return cls(languages, tuple(tables))

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its softmax probability over the summed language scores.

        The sums are divided by the square root of the word count, since the words of a text are not independent.
        """
        vocabulary, word_ids = tokenize_words(texts)
        table_matches = self._back_off(vocabulary)
        text_scores = np.zeros((max(len(self.languages), 1), len(texts)))
        for language_id in range(len(self.languages)):
            word_scores = np.zeros(len(vocabulary), np.int64)
            for table, vocab_indices, feature_ids in table_matches:
                score_sums = Ragged(
                    table.scores(language_id)[feature_ids.values], feature_ids.offsets
                ).sums()
                word_scores[vocab_indices] += score_sums // np.maximum(
                    feature_ids.lengths, 1
                )
            text_scores[language_id] = Ragged(
                word_scores[word_ids.values], word_ids.offsets
            ).sums()

        exp_scores = np.exp(
            (text_scores - text_scores.max(axis=0))
            / _SCORE_SCALE
            / np.sqrt(np.maximum(word_ids.lengths, 1))
        )
        is_determined = np.asarray(
            pc.match_substring_regex(texts, r"\pL"), bool
        ) & bool(self.languages)
        labels = pa.array([UNDETERMINED, *self.languages]).take(
            is_determined * (text_scores.argmax(axis=0) + 1)
        )
        return pa.StructArray.from_arrays(
            [labels, pa.array(is_determined / exp_scores.sum(axis=0))],
            fields=list(PREDICTION_TYPE),
        )

    def _back_off(
        self, vocabulary: pa.Array
    ) -> list[tuple[_FeatureTable, np.ndarray, Ragged]]:
        """Return each table in backoff order, with the words no earlier table matched and their feature ids in it."""
        table_matches = []
        unmatched_ids = np.arange(len(vocabulary))
        space = pa.scalar(" ", vocabulary.type)
        padded = pc.binary_join_element_wise(
            space, vocabulary, space, pa.scalar("", vocabulary.type)
        )
        for table_index in (WHOLE_WORD, *range(len(self.tables) - 1, 0, -1)):
            table = self.tables[table_index]
            if table_index == WHOLE_WORD:
                feature_ids = Ragged(
                    table.find(vocabulary), np.arange(len(vocabulary) + 1)
                )
            else:
                ngrams = _hash_ngrams(padded.take(unmatched_ids), table_index)
                feature_ids = Ragged(table.find(ngrams.values), ngrams.offsets)
            feature_ids = feature_ids.filter(feature_ids.values >= 0)
            table_matches.append((table, unmatched_ids, feature_ids))
            unmatched_ids = unmatched_ids[feature_ids.lengths == 0]
        return table_matches
