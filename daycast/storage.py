"""Storage for intermediate results that must survive executor loss."""

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from functools import partial
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from daycast.session import with_setting

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Materializes a DataFrame and returns one that reads the stored result.
Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, and point checkpoints at it.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or not posixpath.dirname(current_dir).endswith(
            posixpath.normpath(urlparse(configured_dir).path)
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="daycast-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in shared storage."""
    return f"{ensure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``, on any file system that Spark can read."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically on every node."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a single small file, failing if it already exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, truncating its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _write_table(
    df: DataFrame, parent: str, release_shuffles: bool = True
) -> DataFrame:
    spark = df.sparkSession
    path = f"{parent}/table-{uuid.uuid4().hex}"
    with (
        with_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true")
        if release_shuffles
        else nullcontext()
    ):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table in shared storage and clean up its shuffle files.

    Unlike a checkpoint, the table supports column pruning and gives Spark accurate size statistics.
    """
    return _write_table(df, ensure_checkpoint_dir(df.sparkSession))


@contextmanager
def scratch_tables(
    spark: SparkSession, release_shuffles: bool = True
) -> Iterator[Materializer]:
    """Yield a materializer like ``stored`` that writes to a new scratch directory, which is deleted on exit.

    Shuffle cleanup is a session-wide setting, so concurrent jobs should pass ``release_shuffles=False``.
    """
    scratch_dir = new_scratch_path(spark, "scratch")
    try:
        yield partial(
            _write_table, parent=scratch_dir, release_shuffles=release_shuffles
        )
    finally:
        file_system, hadoop_path = _get_fs_and_path(spark, scratch_dir)
        file_system.delete(hadoop_path, True)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` on the executors and unpersist it on exit. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
