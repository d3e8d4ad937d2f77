"""Load public tokenizer files and encode batches of text inside Spark tasks."""

import hashlib
import json
import os
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from importlib import import_module, metadata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daycast.llm.ragged import Ragged
from daycast.llm.shingles import split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
MAX_FILE_BYTES = 64 << 20
REMEMBERED_BYTES = 32 << 20

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_TEXTS_PER_CALL = 2048
_ID_LIST_TYPE = pa.list_(pa.int32())
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]
_END_MARKS = ",.;:!?"

# Normalizers known to process each word independently, and pre-tokenizers known to discard whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer that is serialized with the tasks, so only the driver needs its file.

    ``version`` is a hash of the file and the version of the library that reads it. A tokenizer is ``wordwise``
    if encoding a text equals concatenating the token ids of its words, regardless of the whitespace between them.
    """

    version: str
    library: str
    wordwise: bool
    content: bytes = field(repr=False, compare=False)

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Read a ``.json`` or ``.model`` file, by default ``word_bpe_49k.json`` in the folder ``$TOKENIZER_DIR``."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        if file.suffix not in _LIBRARIES or file.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(
                f"{file} is not a .json or .model file of at most {MAX_FILE_BYTES} bytes."
            )
        library = _LIBRARIES[file.suffix]
        content = file.read_bytes()
        version = hashlib.sha256(
            f"{library} {metadata.version(library)}\n".encode() + content
        ).hexdigest()
        return cls(
            version,
            library,
            library == "tokenizers" and _is_wordwise(json.loads(content)),
            content,
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, without added special tokens, truncation or padding."""
        model = _get_cached_tokenizer(self)
        if not self.wordwise:
            return Ragged.from_lists(model.encode(texts))
        vocabulary, words = split_words(texts)
        return words.expand(Ragged.from_lists(model.encode_remembering(vocabulary)))

    def spellings(self) -> list[str]:
        """Return the token string for each id, without the end-of-word suffix."""
        return _get_cached_tokenizer(self).spellings()


def _is_wordwise(config: dict) -> bool:
    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        step = config.get(stage)
        return step.get(sequence_key, [step]) if step else []

    splitter, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [None]
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and splitter in _WORD_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            token["content"].split() == [token["content"]]
            for token in config.get("added_tokens", [])
        )
        and not config["model"].get("dropout")
    )


class _CachedTokenizer:
    """A loaded tokenizer with a per-process cache of token ids by word.

    When the cache exceeds its memory limit, entries with no hits since the previous eviction are evicted.
    """

    def __init__(self, tokenizer: Tokenizer):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        library = import_module(tokenizer.library)
        self._by_pieces = tokenizer.library == "sentencepiece"
        if self._by_pieces:
            self._loaded = library.SentencePieceProcessor(model_proto=tokenizer.content)
        else:
            self._loaded = library.Tokenizer.from_buffer(tokenizer.content)
            self._loaded.no_truncation()
            self._loaded.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LIST_TYPE)
        self._needed_again = np.zeros(0, bool)

    def spellings(self) -> list[str]:
        if self._by_pieces:
            return self._loaded.id_to_piece(list(range(self._loaded.get_piece_size())))
        suffix = getattr(self._loaded.model, "end_of_word_suffix", None) or ""
        id_to_token = {
            token_id: token for token, token_id in self._loaded.get_vocab().items()
        }
        return [
            id_to_token.get(token_id, "").removesuffix(suffix)
            for token_id in range(max(id_to_token) + 1)
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], _ID_LIST_TYPE)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = (
                texts[start : start + _TEXTS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            if self._by_pieces:
                ids = self._loaded.encode(batch, num_threads=1)
            else:
                ids = [
                    encoding.ids
                    for encoding in self._loaded.encode_batch_fast(
                        batch, add_special_tokens=False
                    )
                ]
            chunks.append(pa.array(ids, _ID_LIST_TYPE))
        return pa.concat_arrays(chunks)

    def encode_remembering(self, words: pa.Array) -> pa.ListArray:
        """Encode distinct words, calling the library only for cache misses."""
        words = words.cast(pa.string())
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))

        cached_words = pa.concat_arrays([self._words, misses])
        ids = pa.concat_arrays([self._ids, self._encode_new(misses)])
        result = ids.take(cache_indices)
        was_hit = np.pad(self._needed_again | (input_indices >= 0), (0, len(misses)))
        if cached_words.nbytes + ids.nbytes > REMEMBERED_BYTES:
            cached_words = cached_words.filter(was_hit)
            ids = ids.filter(was_hit)
            was_hit = np.zeros(was_hit.sum(), bool)
        self._words, self._ids, self._needed_again = cached_words, ids, was_hit
        return result

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        """Encode uncached words. Plain Latin words skip normalization and pre-tokenization, which dominate runtime."""
        letter_map, punctuation_ids = self._plain_characters
        is_plain = np.zeros(len(words), bool)
        if letter_map:
            alphabet = "".join(map(chr, letter_map))
            is_plain[:] = pc.match_substring_regex(
                words, f"^[{alphabet}]+[{alphabet}{''.join(punctuation_ids)}]?$"
            )

        ids = []
        offsets = [0]
        tokenize = self._loaded.model.tokenize
        for word in words.filter(is_plain).to_numpy(zero_copy_only=False):
            suffix_ids = punctuation_ids.get(word[-1], ())
            ids += [
                token.id
                for token in tokenize(
                    (word[:-1] if suffix_ids else word).translate(letter_map)
                )
            ]
            ids += suffix_ids
            offsets.append(len(ids))
        plain_ids = pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))
        all_ids = pa.concat_arrays([plain_ids, self.encode(words.filter(~is_plain))])
        return all_ids.take(
            np.where(is_plain, is_plain.cumsum(), len(plain_ids) + (~is_plain).cumsum())
            - 1
        )

    @cached_property
    def _plain_characters(self) -> tuple[dict[int, str], dict[str, list[int]]]:
        """Normalized forms of the Latin letters that do not split a word, and token ids of trailing punctuation."""

        def pre_tokenize(word: str) -> list[str]:
            if self._loaded.normalizer is not None:
                word = self._loaded.normalizer.normalize_str(word)
            return [
                piece for piece, _ in self._loaded.pre_tokenizer.pre_tokenize_str(word)
            ]

        added = self._loaded.get_added_tokens_decoder().values()
        if pre_tokenize("a") != ["a"] or any(
            set(token.content) <= {*_LATIN_LETTERS, *_END_MARKS} for token in added
        ):
            return {}, {}
        pieces_by_code = {
            ord(letter): pre_tokenize(f"a{letter}a") for letter in _LATIN_LETTERS
        }
        split_punctuation = [
            mark for mark in _END_MARKS if pre_tokenize(f"a{mark}") == ["a", mark]
        ]
        letter_map = {
            code: pieces[0][1:-1]
            for code, pieces in pieces_by_code.items()
            if len(pieces) == 1
        }
        ids_by_mark = {
            mark: [token.id for token in self._loaded.model.tokenize(mark)]
            for mark in split_punctuation
        }
        return letter_map, {mark: ids for mark, ids in ids_by_mark.items() if ids}


@lru_cache(maxsize=2)
def _get_cached_tokenizer(tokenizer: Tokenizer) -> _CachedTokenizer:
    return _CachedTokenizer(tokenizer)
