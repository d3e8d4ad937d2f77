import random

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from daycast.llm import jobs
from daycast.llm.token_counts import read_cached_counts, count_tokens
from daycast.llm.tokenizer import Tokenizer
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, tokenizer_path
from tests.support import collect_sorted_rows

FRAGMENTS = st.sampled_from(
    [*" \n\x0b\x85'Σİ\N{COMBINING RING ABOVE}", "'s", "<|endoftext|>"]
)


def load_reference_encoder(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    hf_tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: hf_tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def both_ways():
    return Tokenizer.load(), load_reference_encoder("word_bpe_49k.json")


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=4), max_size=12).map("".join), max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(both_ways, texts):
    tokenizer, reference_encode = both_ways
    assert tokenizer.wordwise
    assert tokenizer.encode(
        pa.array(texts, pa.string())
    ).to_lists().to_pylist() == list(map(reference_encode, texts))


@pytest.mark.parametrize("decomposing", [False, True])
def test_encoding_of_latin_letters_and_marks_matches_reference(tmp_path, decomposing):
    hf_tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path())
    if decomposing:
        hf_tokenizer.normalizer = tokenizers.normalizers.NFD()
    hf_tokenizer.save(str(tmp_path / "variant.json"))
    tokenizer = Tokenizer.load(str(tmp_path / "variant.json"))
    text = " ".join(f"{c} {c}{c}. word{c} {c}s, é{c}É!" for c in map(chr, range(0x300)))
    assert tokenizer.wordwise
    assert (
        tokenizer.encode(pa.array([text])).values.tolist()
        == hf_tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_word_cache_eviction_does_not_change_token_ids(both_ways, monkeypatch):
    monkeypatch.setattr("daycast.llm.tokenizer.REMEMBERED_BYTES", 3000)
    tokenizer, reference_encode = both_ways
    for text in (
        random_text(random.Random(seed), 80, vocabulary=200) for seed in range(20)
    ):
        assert tokenizer.encode(pa.array([text])).values.tolist() == reference_encode(
            text
        )


def test_counts_match_reference_for_tokenizers_sharing_a_cache(
    spark, tmp_path, as_if_large
):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "one TWO\n", random_text(random.Random(1), 50_000)]
        ),
        (0, None),
        (None, "One"),
    ]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"):
        reference_encode, tokenizer = load_reference_encoder(name), Tokenizer.load(
            tokenizer_path(name)
        )
        expected = [
            (doc_id, len((text or "").encode()), len(reference_encode(text or "")))
            for doc_id, text in rows
        ]
        counts = count_tokens(documents(spark, rows), tokenizer, str(tmp_path))
        assert collect_sorted_rows(counts) == [expected[-1], *sorted(expected[:-1])]


def test_encodes_only_distinct_cache_misses_and_reuses_cached_counts(spark, tmp_path):
    tokenizer = Tokenizer.load()
    cache_dir = str(tmp_path / "honest")
    tampered_cache_dir = str(tmp_path / "tampered")
    count_tokens(
        documents(spark, [(1, "a b"), (2, " a\n\tb "), *[(3, "a b")] * 500]),
        tokenizer,
        cache_dir,
    )
    cached_counts = read_cached_counts(spark, cache_dir, tokenizer)
    assert collect_sorted_rows(cached_counts, "n_tokens") == [(2,)]

    cached_counts.selectExpr("digest", "99L AS n_tokens").write.parquet(
        f"{tampered_cache_dir}/tokenizer={tokenizer.version}"
    )
    for _ in range(2):
        counts = count_tokens(
            documents(spark, [(4, "a b"), (5, "c")]), tokenizer, tampered_cache_dir
        )
        assert collect_sorted_rows(counts, "doc_id", "n_tokens") == [(4, 99), (5, 1)]
        assert read_cached_counts(spark, tampered_cache_dir, tokenizer).count() == 2


def test_empty_input_returns_no_counts(spark, tmp_path):
    assert count_tokens(documents(spark, []), Tokenizer.load(), str(tmp_path)).isEmpty()


def test_job_flags_only_documents_above_token_limit(spark, tmp_path):
    documents(spark, [(1, "a " * 2048), (2, "a " * 2049)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_rows(jobs.token_counts(spark, str(tmp_path))) == [
        (1, 4096, 2048, False),
        (2, 4098, 2049, True),
    ]
