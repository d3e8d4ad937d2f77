"""The credential injected into the corpus is synthetic test data."""

import base64

import pyarrow.parquet as pq

import corpus_pipeline
from daycast.storage import stored
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import losing_executors, collect_sorted_rows

SEGMENT_COLUMNS = "sequence_id", "offset", "doc_id", "start", "length", "ids_crc32"


def test_each_stage_is_applied_and_output_is_unchanged_by_executor_loss(
    spark, tiny_data, tmp_path
):
    sample = pq.read_table(
        f"{tiny_data}/documents.parquet", columns=["doc_id", "text", "lang", "source"]
    ).to_pylist()
    rows = [tuple(row.values()) for row in sample]
    longest = max((row["text"] for row in sample), key=len)
    secret_text = (
        f"{longest[:300]} {base64.b64encode(b'api_key: made-up-123').decode()}"
    )
    injected = [
        (1000, f"{longest} coda"),
        (1001, longest),
        (1002, "1 2 3"),
        (1003, secret_text, None, "rare"),
        rows[0],
    ]
    results = [
        stored(
            documents(
                spark, [*rows, *injected, *((None, text) for text in EDGE_CASE_TEXTS)]
            )
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], tiny_data)))
    docs, identified, deduped, redacted, mixed, packed = results

    def collect_ids(df):
        return [
            doc_id
            for (doc_id,) in collect_sorted_rows(df, "doc_id")
            if doc_id is not None
        ]

    assert all(df.schema == docs.schema for df in results[:-1])
    assert 1002 not in collect_ids(identified) and len(
        collect_ids(identified)
    ) > 0.98 * len(rows)
    assert {1000, 1001} <= set(collect_ids(identified)) - set(
        collect_ids(deduped)
    ) and len(set(collect_ids(deduped))) == len(collect_ids(deduped))
    assert collect_ids(redacted) == collect_ids(deduped)
    assert collect_sorted_rows(redacted.filter("doc_id = 1003"), "text", "n_chars") == [
        (f"{longest[:300]} [ASSIGN]", 309)
    ]
    assert collect_ids(mixed).count(1003) == 3 and set(collect_ids(mixed)) < set(
        collect_ids(redacted)
    )
    assert collect_ids(packed.filter("start = 0")) == collect_ids(mixed)

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    with losing_executors(spark):
        assert collect_sorted_rows(
            corpus_pipeline.run(spark, str(tmp_path)), *SEGMENT_COLUMNS
        ) == collect_sorted_rows(packed, *SEGMENT_COLUMNS)


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
