"""A sales or plan table into which deliveries are merged by date."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.columns import DATE
from daycast.sources.outputs import REVISION, UpsertTable

OUTCOME = "outcome"

_QUARTER = "_quarter"


@dataclass(frozen=True)
class DatedTable:
    """A keyed, copy-on-write table in which each revision holds all rows for the dates affected by its delivery.

    A small manifest maps each date to the single revision that holds its current rows. A merge reads and shuffles
    only the affected dates, and reading the table does not shuffle its rows. ``keys`` must include the date.

    Rows in the same quarter with the same ``together`` keys are co-located in one file, so that aggregations across
    the other keys or across dates benefit from partial aggregation before the shuffle.
    """

    path: str
    keys: Sequence[str]
    schema: str
    together: Sequence[str] = ()

    def has_revision(self, spark: SparkSession, revision: int) -> bool:
        """Return whether the merge for this revision has completed."""
        return self._manifest.has_revision(spark, revision)

    def merge(self, df: DataFrame, revision: int) -> None:
        """Upsert ``df``, one row per key. Revisions must increase, but the latest may be retried after a failure."""
        spark = df.sparkSession
        started = self._rows.revision_numbers(spark)
        if started and (
            started[-1] > revision
            or (started[-1] < revision and not self.has_revision(spark, started[-1]))
        ):
            raise ValueError(
                f"Revision {revision} of {self.path} cannot follow the later or unfinished {started[-1]}."
            )
        if revision:
            affected_dates = [day for (day,) in df.select(DATE).distinct().collect()]
            existing_df = (
                self.read(spark, revision - 1, affected_dates)
                .drop(OUTCOME)
                .withColumn("delivered", F.lit(False))
            )
            latest_values = [
                F.max_by(name, "delivered").alias(name)
                for name in df.columns
                if name not in self.keys
            ]
            outcome = (
                F.when(F.min("delivered"), "inserted")
                .when(F.max("delivered"), "updated")
                .alias(OUTCOME)
            )
            combined_df = existing_df.unionByName(
                df.withColumn("delivered", F.lit(True))
            )
            df = (
                self._gathered(combined_df)
                .groupBy(*self.keys, _QUARTER)
                .agg(*latest_values, outcome)
            )
        else:
            df = self._gathered(df)
        # Sort by date so that later merges can use Parquet statistics to skip unaffected dates.
        written_df = self._rows.upsert(
            df.drop(_QUARTER).sortWithinPartitions(DATE), revision
        )
        self._manifest.upsert(written_df.select(DATE).distinct(), revision)

    def read(
        self, spark: SparkSession, revision: int, dates: Sequence[date] | None = None
    ) -> DataFrame:
        """Read the table as of a revision, optionally filtered to ``dates``.

        The ``outcome`` column indicates whether that revision kept, inserted or updated each row.
        """
        manifest_df = self._manifest.revisions(spark, before=revision + 1)
        if dates is not None:
            manifest_df = manifest_df.filter(F.col(DATE).isin(dates))
        dates_by_revision = (
            manifest_df.groupBy(DATE)
            .agg(F.max(REVISION).alias(REVISION))
            .groupBy(REVISION)
            .agg(F.collect_list(DATE))
        )

        def read_revision(
            source_revision: int, revision_dates: list[date]
        ) -> DataFrame:
            df = self._rows.revision_rows(
                spark, [source_revision], f"{self.schema}, {OUTCOME} string"
            )
            outcome = (
                F.coalesce(OUTCOME, F.lit("kept"))
                if source_revision == revision
                else F.lit("kept")
            )
            return df.filter(F.col(DATE).isin(revision_dates)).withColumn(
                OUTCOME, outcome
            )

        return reduce(
            DataFrame.unionByName,
            (read_revision(*row) for row in dates_by_revision.collect() or [(0, [])]),
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_QUARTER, F.trunc(DATE, "quarter")).repartition(
            *(self.together or self.keys), _QUARTER
        )

    @property
    def _rows(self) -> UpsertTable:
        return UpsertTable(self.path, self.keys)

    @property
    def _manifest(self) -> UpsertTable:
        return UpsertTable(f"{self.path}.dates", [DATE])
