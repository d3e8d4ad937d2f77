"""FracMinHash (scaled MinHash) document sketches (Irber et al., 2022).

A sketch keeps every shingle hash in the lowest ``1 / scale`` of the hash range. All documents use the same
threshold, so the intersection or union of sketches equals the sketch of the intersection or union.
Sketch size grows with document length, so unlike fixed-length signatures, sketches can estimate containment
between documents of very different sizes.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daycast.llm.corpus import TEXT
from daycast.llm.shingles import HASH_BITS, SHINGLE_WORDS, shingle_sets
from daycast.llm.tasks import map_texts

SCALE = 8


def sketch(
    text: Column | str = TEXT, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the sorted hashes of about ``1 / scale`` of the distinct shingles in the full text.

    Identical texts have identical sketches. Null or blank text gives an empty sketch, and short text may too.
    """
    if scale < 1 or shingle_words < 1:
        raise ValueError("scale and shingle_words must be at least 1.")
    threshold = (1 << HASH_BITS) // scale
    return map_texts(
        lambda texts: shingle_sets(texts, shingle_words, threshold).to_lists(),
        pa.list_(pa.int64()),
        text,
    )


def downsample_sketch(hashes: Column | str, scale: int) -> Column:
    """Downsample a sketch to a larger ``scale`` without rereading the text."""
    return F.filter(hashes, lambda value: value <= (1 << HASH_BITS) // scale - 1)


def merge(left: Column | str, right: Column | str) -> Column:
    """Return the sorted union of two sketches."""
    return F.sort_array(F.array_union(left, right))


def merge_sketches(df: DataFrame, keys: Sequence[str], sketch_col: str) -> DataFrame:
    """Merge each group's sketches into one row per ``hash``, since a large source's sketch won't fit in one row."""
    return df.select(*keys, F.explode(sketch_col).alias("hash")).distinct()


def _intersection_size(left: Column | str, right: Column | str) -> Column:
    return F.array_size(F.array_intersect(left, right))


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate Jaccard similarity. Identical sketches, including empty ones, give 1."""
    total_size = F.array_size(left) + F.array_size(right)
    intersection_size = _intersection_size(left, right)
    return F.coalesce(
        F.try_divide(intersection_size, total_size - intersection_size),
        F.when(total_size == 0, 1.0),
    )


def estimate_containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of ``query`` shingles found in ``reference``; null if the ``query`` sketch is empty."""
    return F.try_divide(_intersection_size(query, reference), F.array_size(query))


def format_sketch(hashes: Column | str) -> Column:
    """Format a sketch as comma-separated hexadecimal values."""
    return F.array_join(F.transform(hashes, lambda value: F.hex(value)), ",")
