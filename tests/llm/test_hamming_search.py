import numpy as np
import pytest
from pyspark.sql import functions as F

from daycast.llm import jobs, multi_index, statements
from daycast.llm.hamming_search import find_nearest_neighbours, binary_quantize
from daycast.llm.multi_index import MultiIndex
from tests.llm.support import run_sql
from tests.support import NAN, assert_same_rows, collect_sorted_rows


def clustered_codes(count, width, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.integers(256, size=(count // 8 + 1, width), dtype=np.uint8)
    return centres[rng.integers(len(centres), size=count)] ^ np.packbits(
        rng.random((count, 8 * width)) < 0.03, axis=1
    )


@pytest.mark.parametrize(
    "count, width, k",
    [(1, 1, 3), (700, 1, 20), (2000, 8, 10), (300, 13, 1), (50, 32, 60)],
)
def test_index_matches_brute_force_with_ties_broken_by_row(
    monkeypatch, count, width, k
):
    monkeypatch.setattr(multi_index, "_LOOKUPS_AT_ONCE", 500)
    codes = clustered_codes(count, width)
    queries = np.vstack([codes[:20], ~codes[:5], clustered_codes(20, width, seed=1)])
    distances = np.bitwise_count(queries[:, None] ^ codes).sum(axis=2)
    actual_distances, row_indices = MultiIndex(codes).nearest(queries, k)
    assert row_indices.tolist() == np.argsort(distances, kind="stable")[:, :k].tolist()
    assert actual_distances.tolist() == np.sort(distances)[:, :k].tolist()


def test_search_radius_stops_at_kth_distance(monkeypatch):
    codes, lookup_calls = clustered_codes(5000, 8), []
    index = MultiIndex(codes)
    look_up = index._look_up
    monkeypatch.setattr(
        index, "_look_up", lambda *args: lookup_calls.append(args) or look_up(*args)
    )
    distances, _ = index.nearest(codes[:1], 3)
    assert len(lookup_calls) == distances.max() + 1 < 8


def test_sharded_search_matches_brute_force(spark, as_if_large):
    codes = {
        vec_id: code.tobytes() if vec_id % 3 else b"same"
        for vec_id, code in enumerate(clustered_codes(600, 4))
    }
    codes |= {1000: b"\x01", 1001: b"\x03", 1020: b"alone"}
    edge_case_rows = [
        (None, b"same"),
        (2000, None),
        (2020, b""),
        (3, b"same"),
        (3, b"zzzz"),
    ]
    corpus = spark.createDataFrame(
        [*codes.items(), *edge_case_rows], "vec_id bigint, code binary"
    )
    corpus = corpus.withColumns(
        dict.fromkeys(["id", "rank", "shard", "distance"], F.lit("extra"))
    )
    neighbours = find_nearest_neighbours(
        corpus, corpus.filter("vec_id % 20 = 0"), 4, skip_own_id=True, shard_bytes=3000
    )

    def brute_force_search(query_id):
        candidates = (
            vec_id
            for vec_id in codes
            if vec_id != query_id and len(codes[vec_id]) == len(codes[query_id])
        )
        ranked = sorted(
            (
                (
                    int.from_bytes(codes[query_id]) ^ int.from_bytes(codes[n])
                ).bit_count(),
                n,
            )
            for n in candidates
        )
        return [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(ranked[:4], 1)
        ]

    assert collect_sorted_rows(neighbours) == [
        hit
        for query_id in codes
        if query_id % 20 == 0
        for hit in brute_force_search(query_id)
    ]
    assert (
        find_nearest_neighbours(corpus.limit(0), corpus).isEmpty()
        and find_nearest_neighbours(corpus, corpus.limit(0)).isEmpty()
    )


def test_binary_quantize_handles_edge_case_vectors(spark):
    vectors = [None, [], [1.0, -1.0, 0.0, None, NAN, 2.0], [1.0] * 9]
    quantized = spark.createDataFrame(
        enumerate(vectors), "id int, v array<float>"
    ).select("id", binary_quantize("v"))
    assert [code for _, code in collect_sorted_rows(quantized)] == [
        None,
        None,
        b"\x84",
        b"\xff\x80",
    ]


def test_job_matches_reference_sql(spark, tiny_data):
    assert_same_rows(
        jobs.nearest_embeddings(spark, tiny_data),
        run_sql(statements.NEAREST_EMBEDDINGS, tiny_data),
    )
