"""Find and redact labeled text spans. Offsets are zero-based code point indices, and ends are exclusive."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from daycast.functions.expressions import as_column
from daycast.llm.tasks import map_texts

# A function that returns the spans of one text as (kind, start, end, ...) tuples.
Scan = Callable[[str], Sequence[tuple]]


def _prefilter_texts(texts: pa.Array, hint: str) -> Iterator[tuple[int, str]]:
    return (
        (row, texts[row].as_py())
        for row in np.flatnonzero(pc.match_substring_regex(texts, hint))
    )


def find_spans(
    text: Column | str, scan: Scan, hint: str, extra_fields: Mapping[str, pa.DataType]
) -> Column:
    """Apply ``scan`` to each text, returning an array of ``kind``, ``start``, ``end`` and ``extra_fields`` structs.

    ``hint`` is an RE2 prefilter that must match every text with a span. Other texts are never converted to Python
    strings.
    """
    return_type = pa.list_(
        pa.struct(
            {
                "kind": pa.string(),
                "start": pa.int32(),
                "end": pa.int32(),
                **extra_fields,
            }
        )
    )

    def scan_slice(texts: pa.Array) -> pa.Array:
        spans_by_row = [()] * len(texts)
        for row, row_text in _prefilter_texts(texts, hint):
            spans_by_row[row] = scan(row_text)
        return pa.array(spans_by_row, return_type)

    return map_texts(scan_slice, return_type, text)


def mask(text: str, spans: Sequence[tuple]) -> str:
    """Replace each span with ``[KIND]``. Overlapping spans merge, taking the kind of the earliest (longest on ties)."""
    parts, position = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def redact(text: Column | str, scan: Scan, hint: str) -> Column:
    """Mask the spans in a text column. Nulls and texts without spans are unchanged and not sent back from Python."""

    def mask_slice(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row, row_text in _prefilter_texts(texts, hint):
            if spans := scan(row_text):
                redacted[row] = mask(row_text, spans)
        return pa.array(redacted, pa.string())

    return F.coalesce(map_texts(mask_slice, pa.string(), text), as_column(text))


def count_spans_by_kind(spans: Column | str, kind: str) -> Column:
    """Count the spans of the given kind."""
    return F.array_size(F.filter(spans, lambda span: span["kind"] == kind)).cast(
        "bigint"
    )


def format_spans(spans: Column | str) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    items = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(items, ",")
