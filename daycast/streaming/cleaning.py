"""Streaming validation and cleaning of delivered usage lines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daycast.operators.events import clean_events
from daycast.sources.csv_lines import validate_lines, rejected_lines, valid_rows
from daycast.sources.deliveries import USAGE_LAYOUT
from daycast.sources.outputs import Outputs
from daycast.streaming.sinks import append_to_table


def clean_delivered_lines(
    lines: DataFrame, outputs: Outputs, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Append first-day events to ``clean_events`` and invalid lines to ``rejected_lines`` using stateless queries."""
    validated_df = validate_lines(lines, USAGE_LAYOUT)
    return [
        append_to_table(
            clean_events(valid_rows(validated_df)),
            outputs,
            "clean_events",
            trigger_interval,
        ),
        append_to_table(
            rejected_lines(validated_df), outputs, "rejected_lines", trigger_interval
        ),
    ]
