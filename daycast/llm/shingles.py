"""Word splitting and shingle hashing for a slice of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from daycast.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, run_start_mask

SHINGLE_WORDS = 5
# Shingle hashes are uniform in [0, 2 ** HASH_BITS), so they fit in a signed 64-bit column.
HASH_BITS = 63

# 2 ** 64 divided by the golden ratio, the standard odd multiplier for bit mixing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def combine_hashes(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix one more value into each 64-bit hash. The result is order-dependent."""
    state = (state ^ values) * _MULTIPLIER
    return state ^ (state >> np.uint64(29))


def dictionary_encode(lists: pa.ListArray) -> tuple[pa.Array, Ragged]:
    """Return a dictionary of the distinct non-empty strings, and each list as indices into it."""
    strings = lists.flatten()
    is_non_empty = pc.binary_length(strings).to_numpy() > 0
    encoded = strings.filter(is_non_empty).dictionary_encode()
    offsets = lengths_to_offsets(is_non_empty)[
        lengths_to_offsets(lists.value_lengths().to_numpy())
    ]
    return encoded.dictionary, Ragged(encoded.indices.to_numpy(), offsets)


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split texts on ASCII whitespace and return the vocabulary, and each text as indices into it."""
    return dictionary_encode(pc.ascii_split_whitespace(texts))


def shingle_sets(
    texts: pa.Array, width: int, hash_limit: int = 1 << HASH_BITS
) -> Ragged:
    """Return each text's sorted, distinct hashes of ``width``-word shingles, keeping only those below ``hash_limit``.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    vocabulary, words = split_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

    # Zero-pad each text to complete the shingle of a short text and keep shingles from crossing into the next text.
    text_offsets = lengths_to_offsets(words.lengths + width - 1)
    padded = np.zeros(text_offsets[-1], np.uint64)
    padded[concat_ranges(text_offsets[:-1], words.lengths)] = word_hashes[words.values]
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    shingle_starts = concat_ranges(text_offsets[:-1], counts)

    hashes = np.zeros(len(shingle_starts), np.uint64)
    for position in range(width):
        hashes = combine_hashes(hashes, padded[shingle_starts + position])
    hashes >>= np.uint64(64 - HASH_BITS)
    return _sorted_distinct(
        Ragged(hashes.view(np.int64), lengths_to_offsets(counts)).filter(
            hashes < np.uint64(hash_limit)
        )
    )


def _sorted_distinct(lists: Ragged) -> Ragged:
    for start, stop in pairwise(lists.offsets.tolist()):
        lists.values[start:stop].sort()
    return lists.filter(run_start_mask(lists.values) | run_start_mask(lists.owners()))
