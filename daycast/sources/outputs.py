"""Output storage for job tables and models. Files are never overwritten or deleted."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daycast.operators.joins import join_null_safe
from daycast.operators.rows import last_row_per_key
from daycast.session import run_concurrently
from daycast.storage import get_size_bytes, exists, list_folder, new_scratch_path

logger = logging.getLogger(__name__)

REVISION = "revision"
COMPACT_EVERY = 32


class Outputs:
    """The output folder of one run. Writing a name that already exists there is an error.

    Tables are laid out like input tables, so one job's output folder can be another's input folder.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "output")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(f"{name}.parquet"))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back, so that downstream steps do not recompute it."""
        path = self.path(f"{name}.parquet")
        df.write.parquet(path)
        logger.info("Wrote %s", path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently and read them back."""
        write_tasks = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, write_tasks)))


@dataclass(frozen=True)
class UpsertTable:
    """A keyed, merge-on-read Parquet table partitioned by revision. Reads return the latest revision of each key.

    An upsert writes only the changed rows. Retries are idempotent: they append only the keys still missing
    from the revision, so no duplicates are written and no cleanup is needed.

    Every ``compact_every`` revisions, a snapshot is written if the revisions since the last one exceed it in size.
    Reads start from that snapshot, so they scan at most about twice the table size, and snapshots cost no more
    to write than the upserts.
    """

    path: str
    keys: Sequence[str]
    compact_every: int | None = None

    def upsert(self, df: DataFrame, revision: int) -> DataFrame:
        """Upsert ``df``, which must have one row per key, and return the stored rows of that revision."""
        spark = df.sparkSession
        revision_path = self._folder(revision)
        reader = spark.read.schema(df.schema)
        if exists(spark, revision_path):
            df = join_null_safe(
                df,
                reader.parquet(revision_path).select(*self.keys),
                self.keys,
                "left_anti",
            )
        df.write.mode("append").parquet(revision_path)
        if self.compact_every and (revision + 1) % self.compact_every == 0:
            self._compact(spark, revision)
        return reader.parquet(revision_path)

    def has_revision(self, spark: SparkSession, revision: int) -> bool:
        """Return whether an upsert of this revision has completed."""
        return exists(spark, f"{self._folder(revision)}/_SUCCESS")

    def revision_numbers(self, spark: SparkSession) -> list[int]:
        """Return all revision numbers in ascending order, including incomplete revisions."""
        prefix = f"{REVISION}="
        return sorted(
            int(name.removeprefix(prefix))
            for name in list_folder(spark, self.path)
            if name.startswith(prefix)
        )

    def revision_rows(
        self, spark: SparkSession, revisions: Sequence[int], schema: StructType | str
    ) -> DataFrame:
        """Read the given revisions without listing or opening any other partition."""
        return spark.read.schema(schema).parquet(*map(self._folder, revisions))

    def revisions(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Read all row versions, optionally limited to revisions earlier than ``before``."""
        df = spark.read.parquet(self.path)
        return df if before is None else df.filter(df[REVISION] < before)

    def read(self, spark: SparkSession, matching: DataFrame | None = None) -> DataFrame:
        """Read the latest row for each key, optionally limited to the keys in ``matching``."""
        snapshot_paths, delta_paths = self._current_folders(spark)
        sources = ((self._snapshots.path, snapshot_paths), (self.path, delta_paths))
        scans = [
            spark.read.option("basePath", base_path).parquet(*paths)
            for base_path, paths in sources
            if paths
        ]
        versions = reduce(DataFrame.unionByName, scans or [self.revisions(spark)])
        if matching is not None:
            versions = versions.join(matching, matching.columns, "left_semi")
        return last_row_per_key(versions, self.keys, REVISION).drop(REVISION)

    @property
    def _snapshots(self) -> "UpsertTable":
        return UpsertTable(f"{self.path}.snapshots", self.keys)

    def _current_folders(self, spark: SparkSession) -> tuple[list[str], list[str]]:
        """Return the path of the latest complete snapshot, if any, and the paths of all later revisions."""
        snapshots = self._snapshots
        snapshot_revision = next(
            filter(
                partial(snapshots.has_revision, spark),
                reversed(snapshots.revision_numbers(spark)),
            ),
            -1,
        )
        delta_paths = [
            self._folder(revision)
            for revision in self.revision_numbers(spark)
            if revision > snapshot_revision
        ]
        return (
            [snapshots._folder(snapshot_revision)] if snapshot_revision >= 0 else []
        ), delta_paths

    def _compact(self, spark: SparkSession, revision: int) -> None:
        snapshot_bytes, delta_bytes = (
            sum(get_size_bytes(spark, path) for path in paths)
            for paths in self._current_folders(spark)
        )
        if delta_bytes > snapshot_bytes:
            self._snapshots.upsert(self.read(spark), revision)

    def _folder(self, revision: int) -> str:
        return f"{self.path}/{REVISION}={revision}"
