import random
import zlib
from collections import Counter
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daycast.llm import jobs
from daycast.llm.packing import pack, explode_pieces
from daycast.llm.tokenizer import Tokenizer
from daycast.llm.window_cuts import find_optimal_cuts
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, tokenizer_path
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def ids_of():
    hf_tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path())
    return lambda text: (
        *hf_tokenizer.encode(text or "", add_special_tokens=False).ids,
        2,
    )


@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.sampled_from([0, 3, 30])),
        min_size=1,
        max_size=40,
    )
)
def test_optimal_cuts_match_cost_of_quadratic_dp(steps):
    positions = [0, *accumulate(gap for gap, _ in steps)]
    penalties = [0, *(penalty for _, penalty in steps)]
    penalty_at = dict(zip(positions, penalties))
    min_cost = {0: 0}
    for end in positions[1:]:
        min_cost[end] = penalty_at[end] + min(
            min_cost[start] + 10 - (end - start)
            for start in min_cost
            if end - start <= 10
        )
    windows = list(pairwise(find_optimal_cuts(positions, penalties, 10)))
    assert (windows[0][0], windows[-1][1]) == (0, positions[-1]) and all(
        end - start <= 10 for start, end in windows
    )
    assert (
        sum(10 - (end - start) + penalty_at[end] for start, end in windows)
        == min_cost[positions[-1]]
    )


def test_pack_preserves_all_rows_in_order_regardless_of_partitioning(spark, ids_of):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 20_000),
        *(random_text(rng, rng.randrange(80)) for _ in range(100)),
    ]
    rows = [(i**8 - 99, text) for i, text in enumerate(texts)]
    rows += [(7, "a"), (7, "a"), (7, "b"), (None, "last")]
    sequences = pack(
        documents(spark, rows), Tokenizer.load(), window=100, block_bytes=4000
    )

    sorted_sequences = sorted(sequences.collect())
    token_ids = np.frombuffer(
        b"".join(row.ids for row in sorted_sequences), "<u4"
    ).tolist()
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row))
    assert token_ids == [token for _, text in sorted_rows for token in ids_of(text)]
    for row in sorted_sequences:
        assert [segment.offset for segment in row.pieces] + [row.n_tokens] == [
            0,
            *accumulate(s.length for s in row.pieces),
        ]
        assert (
            row.n_tokens
            <= row.padded_length
            == (row.n_tokens if row.n_tokens.bit_count() == 1 else 100)
        )

    segments_by_doc = groupby(
        collect_sorted_rows(
            explode_pieces(sequences), "occurrence", "doc_id", "start", "ids"
        ),
        lambda segment: segment[:2],
    )
    reconstructed = [
        (key[1], tuple(np.frombuffer(b"".join(segment[3] for segment in group), "<u4")))
        for key, group in segments_by_doc
    ]
    assert reconstructed == [(doc_id, ids_of(text)) for doc_id, text in sorted_rows]
    assert (
        sorted(
            pack(
                documents(spark, rows[::-1], 5), Tokenizer.load(), 100, block_bytes=4000
            ).collect()
        )
        == sorted_sequences
    )


def test_cuts_prefer_document_then_sentence_boundaries(spark):
    rows = [(1, "a b c . d e"), (2, "a b . c d ."), (3, "a b c d e . a b c d e f")]
    segments = explode_pieces(pack(documents(spark, rows), Tokenizer.load(), window=10))
    assert collect_sorted_rows(segments, "sequence_id", "doc_id", "length") == [
        (0, 1, 7),
        (1, 2, 7),
        (2, 3, 6),
        (3, 3, 7),
    ]


def test_heavily_duplicated_row_is_spread_across_blocks(spark):
    segments = explode_pieces(
        pack(
            documents(spark, [(1, "same")] * 3000), Tokenizer.load(), block_bytes=13_200
        )
    )
    occurrences = [
        occurrence for (occurrence,) in collect_sorted_rows(segments, "occurrence")
    ]
    assert len(set(occurrences)) == len(occurrences) == 3000
    assert max(Counter(occurrence >> 32 for occurrence in occurrences).values()) < 120


def test_hash_order_is_preserved_and_separates_document_copies(spark):
    docs = documents(spark, [(n, f"text {n}") for n in range(300)]).withColumn(
        "copy", F.explode(F.lit([0, 1, 2]))
    )
    sort_key = F.xxhash64("doc_id", "copy")
    sequences = pack(
        docs, Tokenizer.load(), window=20, block_bytes=10_000, order=sort_key
    )
    segments = collect_sorted_rows(
        explode_pieces(sequences), "sequence_id", "offset", "doc_id"
    )
    assert [doc_id for *_, doc_id in segments] == [
        doc_id for _, doc_id in collect_sorted_rows(docs.select(sort_key, "doc_id"))
    ]
    assert len(
        {(sequence_id, doc_id) for sequence_id, _, doc_id in segments}
    ) > 0.98 * len(segments)


def test_empty_input_returns_no_sequences(spark):
    assert pack(documents(spark, []), Tokenizer.load()).isEmpty()


def test_job_packs_every_token_once_with_little_padding(spark, small_data, ids_of):
    rows = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    expected = {row["doc_id"]: ids_of(row["text"]) for row in rows}
    segments = jobs.packed_pieces(spark, small_data)
    tokens_per_doc = Counter()
    tokens_per_sequence = Counter()
    for (
        doc_id,
        start,
        length,
        checksum,
        doc_tokens,
        sequence_id,
        _,
    ) in collect_sorted_rows(segments):
        assert (start, doc_tokens) == (tokens_per_doc[doc_id], len(expected[doc_id]))
        assert checksum == zlib.crc32(
            np.array(expected[doc_id][start : start + length], "<u4")
        )
        tokens_per_doc[doc_id] += length
        tokens_per_sequence[sequence_id] += length
    assert tokens_per_doc == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert max(
        tokens_per_sequence.values()
    ) <= 4096 and tokens_per_doc.total() > 0.98 * 4096 * len(tokens_per_sequence)
