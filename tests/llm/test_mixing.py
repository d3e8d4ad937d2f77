import random

import pytest
from pyspark.sql import functions as F

from daycast.llm import jobs, statements
from daycast.llm.mixing import apply_mix, expand_plan_to_rows, plan_mix
from daycast.llm.pivotal import sample_units
from daycast.storage import scratch_tables
from tests.llm.support import documents, run_sql
from tests.support import assert_same_rows, physical_plan, collect_sorted_rows


def test_multilevel_sampling_preserves_inclusion_probabilities_and_group_mass(spark):
    equal_size_units = [
        (1, 0.1),
        (1, 0.9),
        (1, 0.35),
        (1, 0.65),
        (1, 0.5),
        (1, 0.25),
        (1, 0.25),
    ]
    unequal_size_units = [(40, 0.3), (25, 0.8), *[(2, 0.5)] * 5]
    plans = []
    with scratch_tables(spark) as store:
        rows = [
            (group, 7, f"{group} {slot}", size, size * prob, slot)
            for group in range(4000)
            for slot, (size, prob) in enumerate(
                equal_size_units if group < 3000 else unequal_size_units
            )
        ]
        units = store(
            spark.createDataFrame(
                rows, ["group", "group_units", "unit", "size", "mass", "slot"]
            )
        )
        sampled_units = sample_units(
            units, lambda df: plans.append(physical_plan(df)) or store(df), fan_in=2
        )
        sample = units.join(sampled_units, "unit").toPandas()
    equal_size_sample = sample[sample.group < 3000]
    unequal_size_sample = sample[sample.group >= 3000]
    assert equal_size_sample.groupby("group").size().tolist() == [3] * 3000
    assert (equal_size_sample.groupby("slot").size() / 3000).tolist() == pytest.approx(
        [prob for _, prob in equal_size_units], abs=0.03
    )
    assert (unequal_size_sample.groupby("group")["size"].sum() - 37).abs().max() <= 20
    assert len(plans) == 3 and not any(
        "Python" in plan or "Arrow" in plan for plan in plans
    )


def test_excess_from_capped_sources_is_redistributed_and_mix_follows_plan(
    spark, as_if_large
):
    rows = [
        (1, "w " * 10, None, "B"),
        *[(2, "w " * 10, None, "a")] * 16,
        *((doc_id, "w " * 10, None, "é") for doc_id in range(10, 60)),
        *((None, "w " * 9 + str(i), None, None) for i in range(33)),
        (3, None, None, "a"),
        (4, " \n", None, "😀"),
    ]
    docs = documents(spark, rows)
    plan = plan_mix(docs, share=1.5)
    source_totals = plan.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    assert collect_sorted_rows(source_totals) == [
        (None, 330, 660, 660),
        ("B", 10, 30, 30),
        ("a", 160, 480, 480),
        ("é", 500, 330, 330),
        ("😀", 0, 0, 0),
    ]
    mixed = apply_mix(docs, plan)
    assert mixed.columns == docs.columns and mixed.subtract(docs).isEmpty()
    assert collect_sorted_rows(mixed.groupBy("source").count()) == [
        (None, 66),
        ("B", 3),
        ("a", 48),
        ("é", 33),
    ]


def test_skewed_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            "w " * rng.randint(1, 60),
            None,
            rng.choice(["hot"] * 8 + ["rare", "unwanted"]),
        )
        for n in range(2000)
    ]
    plan, repartitioned_plan = (
        plan_mix(
            documents(spark, rows, num_partitions), {"hot": 4, "rare": 1}, fan_in=16
        )
        for num_partitions in (1, 5)
    )
    assert collect_sorted_rows(plan) == collect_sorted_rows(repartitioned_plan)
    total_words = sum(len(row[1].split()) for row in rows)
    sampled_words = dict(plan.groupBy("source").sum("taken").collect())
    assert sampled_words == pytest.approx(
        {"hot": 0.8 * total_words, "rare": 0.2 * total_words, "unwanted": 0}, abs=30
    )
    assert plan.where("abs(copies - target / source_size) >= 1").isEmpty()


def test_small_documents_offset_rounding_error_of_large_document(spark):
    rows = [
        (n, "w " * (5 if n else 1000), None, source)
        for source in "ab"
        for n in range(401)
    ]
    plan = plan_mix(documents(spark, rows), [1, 3])
    assert collect_sorted_rows(plan.groupBy("target").sum("taken")) == [
        (1500, 1500),
        (4500, 4500),
    ]


def test_copies_of_heavily_duplicated_row_are_spread_across_partitions(
    spark, as_if_large, configure
):
    configure("spark.sql.shuffle.partitions", "8")
    rows = [(0, "the same row", None, "a")] * 50_000 + [
        (n, "another", None, "a") for n in range(1, 20)
    ]
    docs = documents(spark, rows)
    mixed = apply_mix(docs, plan_mix(docs))
    partition_counts = (
        mixed.groupBy("doc_id", F.spark_partition_id().alias("task")).count().toPandas()
    )
    assert (
        partition_counts.groupby("doc_id")["count"].sum().tolist()
        == [50_000] + [1] * 19
    )
    assert (
        partition_counts["count"].max() < 50_000 / 6 and mixed.columns == docs.columns
    )


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    plan = plan_mix(docs)
    assert apply_mix(docs, plan).isEmpty() and expand_plan_to_rows(plan).isEmpty()


def test_copies_are_split_evenly_across_duplicate_rows_and_uniquely_numbered(spark):
    rows = (
        [(1, "w", None, "a")] * 2000
        + [(2, "w w", None, "b")] * 1000
        + [(None, None, None, None)] * 2
    )
    docs = documents(spark, rows)
    plan = plan_mix(docs, {"a": 3, "b": 1})
    allocations = expand_plan_to_rows(plan).groupBy("doc_id", "size", "taken").count()
    assert collect_sorted_rows(allocations) == [
        (None, 0, 0, 2),
        (1, 1, 1, 1000),
        (1, 1, 2, 1000),
        (2, 2, 0, 500),
        (2, 2, 2, 500),
    ]
    numbered = apply_mix(docs, plan, copy_column="copies")
    assert numbered.columns == docs.columns
    assert collect_sorted_rows(numbered, "doc_id", "copies") == [
        *((1, n) for n in range(3000)),
        *((2, n) for n in range(500)),
    ]


def test_job_targets_match_reference_sql_and_are_met_within_tolerance(
    spark, small_data
):
    plan = jobs.source_mix(spark, small_data)
    expected = run_sql(statements.SOURCE_TARGETS, small_data)
    assert_same_rows(plan.select(expected.column_names), expected)
    deviations = plan.groupBy("source", "target").agg(
        F.expr("abs(sum(taken) - target) / max(size) AS miss")
    )
    assert deviations.where("miss > 0.500001").isEmpty()
