import random
from fractions import Fraction
from itertools import combinations

import pytest

from daycast.llm import jaccard_join, jobs, statements
from daycast.llm.components import connected_components
from daycast.llm.jaccard_join import drop_near_duplicates, jaccard_components
from daycast.storage import scratch_tables
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, run_sql, shingles
from tests.support import assert_same_rows, collect_sorted_rows


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [
            f"w{rng.randrange(30)}"
        ] * rng.randrange(2)
    return " ".join(words)


def make_near_duplicate_corpus():
    """Build chains and clusters of near-duplicates above and below the similarity threshold.

    The corpus also includes a passage shared across clusters and edge-case rows.
    """
    rng = random.Random(1)
    shared_passage, texts = random_text(rng, 60), EDGE_CASE_TEXTS * 2
    for cluster_id in range(30):
        variants = [
            random_text(rng, rng.choice([12, 40, 150]), 60)
            + f" {shared_passage}" * (cluster_id % 2)
        ]
        for _ in range(rng.choice([0, 2, 8, 40])):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants[-3:] + variants[:1]), rng.randrange(4)
                )
            )
        texts += variants
    rng.shuffle(texts)
    return [(i * 7 - 500, text) for i, text in enumerate(texts)]


def brute_force_clusters(rows, threshold, width):
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    component_ids = {doc_id: doc_id for doc_id in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(
            sets[a] | sets[b]
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    return sorted((doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id in sets)


@pytest.mark.parametrize(
    "similarity, width, sets_per_group", [(0.9, 3, 3), (0.8, 5, 256), (0.5, 1, 5)]
)
def test_components_match_brute_force(
    spark, as_if_large, similarity, width, sets_per_group
):
    rows = make_near_duplicate_corpus()
    components = jaccard_components(
        documents(spark, rows), similarity, width, sets_per_group
    )
    assert collect_sorted_rows(components) == brute_force_clusters(
        rows, similarity, width
    )


def test_job_matches_reference_sql(spark, tiny_data):
    expected = run_sql(statements.NEAR_DUPLICATE_COMPONENTS, tiny_data)
    assert_same_rows(jobs.near_duplicate_components(spark, tiny_data), expected)


def test_skips_comparisons_between_groups_in_same_near_duplicate_cluster(
    spark, monkeypatch
):
    recorded_counts = []
    find_pairs = jaccard_join._groups_to_query

    def find_pairs_spy(groups, store):
        pairs = find_pairs(groups, store)
        recorded_counts.extend([groups.count(), pairs.count()])
        return pairs

    monkeypatch.setattr(jaccard_join, "_groups_to_query", find_pairs_spy)
    text = random_text(random.Random(2), 100)
    components = jaccard_components(
        documents(spark, [(n, f"{text} own{n}") for n in range(3000)]),
        sets_per_group=30,
    )
    assert collect_sorted_rows(components.groupBy("component_id").count()) == [
        (0, 3000)
    ]
    assert recorded_counts == [100, 0]


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    words = [f"w{i}" for i in range(14)]
    full_text = " ".join(words)
    at_threshold = " ".join(words[:12])
    below_threshold = " ".join(words[3:])
    rows = [
        (1, full_text),
        (1, full_text),
        (2, at_threshold),
        (3, below_threshold),
        (4, None),
        (5, None),
        (None, full_text),
    ]
    docs = documents(spark, [*rows, (6, "a"), (6, "b"), (7, "b")])
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert collect_sorted_rows(deduped, "doc_id", "text") == [
        (None, full_text),
        (1, full_text),
        (3, below_threshold),
        (4, None),
        (5, None),
        (6, "a"),
    ]


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_long_shuffled_path_converges_to_one_component_in_few_iterations(spark):
    nodes = random.Random(3).sample(range(300), 300)
    materialized_dfs = []
    with scratch_tables(spark) as store:
        edges = spark.createDataFrame(list(zip(nodes, nodes[1:])), "a bigint, b bigint")
        roots = connected_components(
            edges, lambda df: materialized_dfs.append(df) or store(df)
        )
        assert collect_sorted_rows(roots) == [(node, 0) for node in range(1, 300)]
    assert len(materialized_dfs) < 30
