from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from daycast.operators.joins import BROADCAST_LIMIT_SETTING, broadcast_if_small
from daycast.sources.outputs import Outputs, UpsertTable
from daycast.storage import checkpoint, scratch_tables, ensure_checkpoint_dir, stored
from tests.support import physical_plan, collect_sorted_rows


def test_checkpoint_writes_to_configured_directory(spark, configure, tmp_path):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure("spark.checkpoint.dir", str(tmp_path))
    assert checkpoint(spark.range(5)).count() == 5
    assert list(tmp_path.rglob("part-*"))


def session_without_checkpoint_dir(master):
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_checkpoint_dir_is_required_outside_local_mode():
    assert Path(
        ensure_checkpoint_dir(session_without_checkpoint_dir("local[2]"))
    ).is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(session_without_checkpoint_dir("yarn"))


@pytest.mark.parametrize(
    "text_length, join", [(1, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(
    spark, configure, text_length, join
):
    configure(BROADCAST_LIMIT_SETTING, "5000")
    lookup_df = broadcast_if_small(
        spark.range(10).withColumn("text", F.lit("x" * text_length))
    )
    assert join in physical_plan(spark.range(100).join(lookup_df, "id"))


def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, as_if_large, configure
):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    facts_df = spark.range(0, 40_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 4 == 0, F.col("id")).otherwise(0)
    )
    joined_df = facts_df.join(
        broadcast_if_small(facts_df.groupBy("key").count()), "key"
    )
    assert joined_df.toArrow().num_rows == 40_000
    assert "skew=true" in physical_plan(joined_df)


def test_write_does_not_overwrite_existing_output(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    outputs.write("numbers", spark.range(3))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        outputs.write("numbers", spark.range(9))
    assert outputs.read("numbers").count() == 3


def test_upsert_replaces_entire_rows_and_is_idempotent(spark, tmp_path):
    table = UpsertTable(str(tmp_path), ["key"])
    schema = "key int, note string"
    table.upsert(spark.createDataFrame([(1, "kept"), (2, "old")], schema), revision=9)
    for _ in range(2):
        table.upsert(
            spark.createDataFrame([(2, None), (3, "new")], schema), revision=10
        )
    assert table.revisions(spark).count() == 4
    assert collect_sorted_rows(table.read(spark)) == [
        (1, "kept"),
        (2, None),
        (3, "new"),
    ]
    assert collect_sorted_rows(
        table.read(spark, matching=spark.createDataFrame([(2,)], "key int"))
    ) == [(2, None)]


def test_read_starts_from_latest_complete_snapshot(spark, tmp_path):
    table = UpsertTable(str(tmp_path / "table"), ["key"], compact_every=2)
    for revision in range(5):
        table.upsert(
            spark.range(revision, revision + 3, 1, 1).selectExpr(
                "id AS key", f"{revision} AS note"
            ),
            revision,
        )
    expected = [(key, min(key, 4)) for key in range(7)]

    def get_scanned_dirs():
        assert collect_sorted_rows(table.read(spark)) == expected
        return {
            "/".join(Path(file).parts[-3:-1]) for file in table.read(spark).inputFiles()
        }

    assert get_scanned_dirs() == {"table.snapshots/revision=3", "table/revision=4"}
    (tmp_path / "table.snapshots/revision=3/_SUCCESS").unlink()
    assert get_scanned_dirs() == {
        "table.snapshots/revision=1",
        *(f"table/revision={number}" for number in (2, 3, 4)),
    }


def test_scratch_tables_are_deleted_on_exit_and_stored_tables_persist(spark):
    with scratch_tables(spark) as write_scratch:
        scratch_df = write_scratch(spark.range(3))
        stored_df = stored(scratch_df)
        scratch_files = scratch_df.inputFiles()
    assert stored_df.count() == 3 and scratch_files
    assert not any(
        Path(file.removeprefix("file://")).exists() for file in scratch_files
    )
