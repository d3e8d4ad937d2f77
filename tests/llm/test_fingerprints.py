import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daycast.llm.fingerprints import (
    format_sketch,
    downsample_sketch,
    estimate_containment,
    merge,
    merge_sketches,
    estimate_jaccard,
    sketch,
)
from daycast.llm.shingles import shingle_sets
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, shingles
from tests.support import collect_sorted_rows


@given(
    st.lists(st.text("aAbÉé \t\n\x1c", max_size=20), min_size=2, max_size=5),
    st.integers(1, 5),
)
def test_hashing_shingles_preserves_intersection_sizes(texts, width):
    hashed = [
        set(values)
        for values in shingle_sets(pa.array(texts), width).to_lists().to_pylist()
    ]
    unhashed = [shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_sketch_is_deterministic_and_contains_all_hashes_below_threshold(spark):
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(1), 900_000)]
    docs = documents(spark, [(None, text) for text in texts * 2])
    sketches = docs.select(
        "text", sketch(scale=1).alias("full"), sketch().alias("scaled")
    )
    matches_downsampled = F.col("scaled") == downsample_sketch("full", 8)
    summary = sketches.select(
        F.length("text"),
        F.size("full"),
        matches_downsampled,
        F.md5(format_sketch("full")),
    )
    expected = {
        (None if text is None else len(text), len(shingles(text, 5)), True)
        for text in texts
    }
    distinct_rows = summary.distinct().collect()
    assert {tuple(row[:3]) for row in distinct_rows} == expected and len(
        distinct_rows
    ) == len(texts)
    assert docs.limit(0).select(sketch()).collect() == []


def test_excerpt_has_high_containment_and_low_jaccard_similarity(spark):
    rng = random.Random(2)
    excerpt = random_text(rng, 2000)
    unrelated = random_text(rng, 2000)
    remainder = random_text(rng, 200_000)
    docs = documents(
        spark, [(1, excerpt), (2, f"{excerpt} {unrelated}"), (3, unrelated), (4, None)]
    )
    pairs = docs.select(
        "doc_id",
        sketch().alias("part"),
        sketch(F.lit(f"{excerpt} {remainder}")).alias("book"),
    )
    _, containment, jaccard = zip(
        *collect_sorted_rows(
            pairs.select(
                "doc_id",
                estimate_containment("part", "book"),
                estimate_jaccard("part", "book"),
            )
        )
    )
    assert containment == (1, pytest.approx(0.5, abs=0.07), 0, None)
    assert jaccard == pytest.approx((0.01, 0.01, 0, 0), abs=0.003)
    assert collect_sorted_rows(
        pairs.select(estimate_jaccard("part", "part")).distinct()
    ) == [(1,)]


def test_merged_sketches_equal_sketch_of_concatenated_texts(spark):
    first, second = (random_text(random.Random(seed), 800) for seed in (3, 4))
    a, b, concatenated = (
        sketch(F.lit(text), shingle_words=1)
        for text in (first, second, f"{first} {second}")
    )
    merged, expected = spark.range(1).select(merge(a, b), concatenated).first()
    docs = documents(spark, [(1, first), (2, second)]).withColumn(
        "sketch", sketch(shingle_words=1)
    )
    assert (
        merged
        == expected
        == [
            value
            for (value,) in collect_sorted_rows(
                merge_sketches(docs, ["source"], "sketch"), "hash"
            )
        ]
    )
