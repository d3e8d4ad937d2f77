"""Streaming sinks that resume from their checkpoints after a restart."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from daycast.session import FORCE_SKEW_JOIN_SETTING, with_setting
from daycast.sources.outputs import Outputs

_ADAPTIVE_EXECUTION_SETTING = "spark.sql.adaptive.enabled"


def _build_writer(
    stream: DataFrame, outputs: Outputs, name: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Build a writer triggered at an interval such as ``"5 minutes"``, or with ``availableNow`` if none is given."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return stream.writeStream.option(
        "checkpointLocation", outputs.path(f"progress/{name}")
    ).trigger(**trigger)


def append_to_table(
    stream: DataFrame, outputs: Outputs, name: str, trigger_interval: str | None
) -> StreamingQuery:
    """Append to a table with exactly-once semantics, using the commit log of Spark's file sink."""
    return _build_writer(stream, outputs, name, trigger_interval).start(
        outputs.path(f"{name}.parquet"), "parquet"
    )


def for_each_batch(
    stream: DataFrame,
    outputs: Outputs,
    name: str,
    trigger_interval: str | None,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str = "update",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its id. It must be idempotent, as the last batch may replay."""
    aqe_enabled = stream.sparkSession.conf.get(_ADAPTIVE_EXECUTION_SETTING)

    def process_with_batch_settings(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables AQE for stateful streams, but processing their output is stateless, so it is safe to restore.
        spark = batch_df.sparkSession
        with with_setting(
            spark, _ADAPTIVE_EXECUTION_SETTING, aqe_enabled
        ), with_setting(spark, FORCE_SKEW_JOIN_SETTING, "true"):
            process_batch(batch_df, batch_id)

    return (
        _build_writer(stream, outputs, name, trigger_interval)
        .outputMode(output_mode)
        .foreachBatch(process_with_batch_settings)
        .start()
    )
