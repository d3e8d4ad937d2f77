"""Read WARC records from ZIP archives, such as WACZ files, without extracting them.

Reading takes three steps: ``list_members`` parses each archive's ZIP directory, ``locate_records`` converts its
indexes to byte ranges, and ``read_ranges`` fetches those ranges. Filter the ranges first, for example by ``url``,
to read only the matching bytes. Large archives are split across tasks, and each task merges adjacent records
into a single read.
"""

import gzip
import io
import posixpath
import struct
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.llm import warc
from daycast.llm.tasks import ROW_BYTES, SLICE_BYTES, map_batches
from daycast.llm.zip_directory import (
    DEFLATED,
    STORED,
    InvalidArchiveError,
    read_members,
)
from daycast.session import shuffle_partitions
from daycast.storage import stored

ARCHIVE_SUFFIX = ".wacz"
SPLIT_BYTES = 1 << 20

_WARC_NAME = r"\.warc(\.gz)?$"
_INDEX_NAME = r"\.cdxj?(\.gz)?$"
_GZIP_MAGIC = b"\x1f\x8b"

# A byte range within an archive and its ZIP compression method.
_RANGE_FIELDS = {
    "archive": pa.string(),
    "method": pa.int32(),
    "start": pa.int64(),
    "size": pa.int64(),
}
_MEMBER_SCHEMA = pa.schema({**_RANGE_FIELDS, "name": pa.string()})
_INDEX_ENTRY_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
    }
)
# Maps output column names to WARC header fields.
_WARC_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "stated_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
    "page_id": warc.PAGE_ID_FIELD.lower(),
}
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        **dict.fromkeys(_WARC_HEADER_FIELDS, pa.string()),
        "payload": pa.binary(),
    }
)


def read_archives(
    spark: SparkSession, folder: str, pattern: str = f"*{ARCHIVE_SUFFIX}"
) -> DataFrame:
    """Read all archives in a folder with the ``read_ranges`` schema. The result is empty if there are none."""
    return read_ranges(locate_records(list_members(spark, folder, pattern)))


def list_members(
    spark: SparkSession, folder: str, pattern: str = f"*{ARCHIVE_SUFFIX}"
) -> DataFrame:
    """Return the ``archive``, ``name``, compression ``method``, ``start`` and ``size`` of each ZIP member."""
    archives = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    return stored(
        map_batches(
            archives.select(F.col("path").alias("archive")),
            _list_members,
            _MEMBER_SCHEMA,
        )
    )


def locate_records(members: DataFrame) -> DataFrame:
    """Return the ``archive``, ``method``, ``start``, ``size`` and ``url`` of each indexed record.

    An unindexed or ZIP-compressed WARC file is returned as a single range with a null ``url``.
    """
    indexes = members.filter(F.col("name").rlike(_INDEX_NAME))
    entries = stored(
        map_batches(
            _partition_ranges(indexes, SPLIT_BYTES), _read_indexes, _INDEX_ENTRY_SCHEMA
        )
    )
    warc_files = members.filter(F.col("name").rlike(_WARC_NAME)).withColumn(
        "file", F.substring_index("name", "/", -1)
    )
    range_cols = {"start": F.col("start") + F.col("offset"), "size": F.col("length")}
    seekable = warc_files.filter(F.col("method") == STORED)
    record_ranges = (
        entries.join(seekable, ["archive", "file"])
        .withColumns(range_cols)
        .select(*_RANGE_FIELDS, "url")
    )
    indexed_files = entries.select(
        "archive", "file", F.lit(STORED).alias("method")
    ).distinct()
    full_file_ranges = warc_files.join(
        indexed_files, indexed_files.columns, "left_anti"
    ).select(*_RANGE_FIELDS)
    return record_ranges.unionByName(full_file_ranges, allowMissingColumns=True)


def read_ranges(ranges: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the byte ranges into one row per record. A corrupt archive raises an error that includes its path.

    The columns are ``archive``, ``record_id``, ``record_type``, ``url``, ``date``, ``stated_digest``,
    ``refers_to_record``, ``page_id`` and ``payload``, which is null for revisit records.
    """
    records = map_batches(
        _partition_ranges(ranges, split_bytes), _read_records, _RECORD_SCHEMA
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("bigint"))


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from its original record, and add that record's page ID as ``refers_to``.

    Many crawlers omit the referenced record ID. These revisits are matched on ``stated_digest`` instead, taking
    the largest page ID if several records match. Unmatched revisits get nulls. ``records`` is scanned several
    times, so materialize it first.
    """
    is_revisit = F.col("record_type").eqNullSafe(warc.REVISIT)
    originals = records.filter(~is_revisit)
    revisits = records.filter(is_revisit)
    keyed_revisits = revisits.select(
        F.coalesce("refers_to_record", "stated_digest").alias("name"),
        F.struct("*").alias("own"),
    )
    source = F.struct(F.col("page_id").alias("refers_to"), *columns).alias("source")
    keyed_originals = originals.select(
        F.explode(F.array("record_id", "stated_digest")).alias("name"), source
    )
    referenced_originals = keyed_originals.join(
        keyed_revisits.select("name").distinct(), "name", "left_semi"
    )
    source_lookup = stored(
        referenced_originals.groupBy("name").agg(F.max("source").alias("source"))
    )
    revisit_cols = [
        F.col("own")[name].alias(name)
        for name in records.columns
        if name not in columns
    ]
    resolved = keyed_revisits.join(source_lookup, "name", "left").select(
        *revisit_cols, "source.*"
    )
    return originals.unionByName(resolved, allowMissingColumns=True)


def open_file_system(location: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop path, which is not percent-encoded."""
    return FileSystem.from_uri(quote(location.replace("s3a:", "s3:", 1), ":/@"))


def _partition_ranges(ranges: DataFrame, split_bytes: int) -> DataFrame:
    """Repartition to co-locate adjacent ranges, sorted by archive and offset.

    The partition count is explicit because these metadata rows are tiny, so Spark must not size tasks by them.
    """
    split_id = F.floor(F.col("start") / split_bytes)
    partitioned = ranges.select(*_RANGE_FIELDS).repartition(
        shuffle_partitions(ranges.sparkSession), "archive", split_id
    )
    return partitioned.sortWithinPartitions("archive", "start")


class _Inflater(io.RawIOBase):
    """Readable stream that decompresses a deflated ZIP member."""

    def __init__(self, compressed: pa.NativeFile):
        self._packed = compressed
        self._state = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._state.eof:
            compressed = self._state.unconsumed_tail or self._packed.read(1 << 16)
            if decompressed := self._state.decompress(compressed, len(buffer)):
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if not compressed and not self._state.eof:
                raise InvalidArchiveError("A deflated member is cut short.")
        return 0


def _open_range(file: pa.NativeFile, where: dict) -> BinaryIO:
    if where["method"] not in (STORED, DEFLATED):
        raise InvalidArchiveError(f"ZIP method {where['method']} is not supported.")
    range_stream = file.get_stream(where["start"], where["size"])
    raw = _Inflater(range_stream) if where["method"] == DEFLATED else range_stream
    stream = io.BufferedReader(
        raw, min(max(where["size"], len(_GZIP_MAGIC)), SPLIT_BYTES)
    )
    return (
        gzip.GzipFile(fileobj=stream, mode="rb")
        if stream.peek().startswith(_GZIP_MAGIC)
        else stream
    )


@contextmanager
def _open_archive(archive: str) -> Iterator[pa.NativeFile]:
    file_system, path = open_file_system(archive)
    with file_system.open_input_file(path) as file:
        try:
            yield file
        except (
            ValueError,
            LookupError,
            EOFError,
            gzip.BadGzipFile,
            struct.error,
            zlib.error,
        ) as error:
            raise InvalidArchiveError(f"{archive}: {error}") from error


def _group_by_archive(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[dict]]]:
    return groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("archive")
    )


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += ROW_BYTES + len(row.get("payload") or b"")
        if batch_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for archive, _ in _group_by_archive(batches):
        with _open_archive(archive) as file:
            yield from _to_record_batches(
                (
                    {"archive": archive, **member._asdict()}
                    for member in read_members(file)
                ),
                _MEMBER_SCHEMA,
            )


def _read_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for archive, indexes in _group_by_archive(batches):
        with _open_archive(archive) as file:
            entries = (
                warc.parse_index_line(line)
                for index in indexes
                for line in _open_range(file, index)
            )
            yield from _to_record_batches(
                (_build_index_entry(archive, entry) for entry in entries if entry),
                _INDEX_ENTRY_SCHEMA,
            )


def _build_index_entry(archive: str, entry: dict) -> dict:
    byte_range = {name: int(entry[name]) for name in ("offset", "length")}
    return {
        "archive": archive,
        "file": posixpath.basename(entry["filename"]),
        "url": entry.get("url"),
        **byte_range,
    }


def _merge_adjacent_ranges(ranges: Iterator[dict]) -> Iterator[dict]:
    """Merge contiguous ``STORED`` ranges, because each read from an object store is a separate request."""
    merged = next(ranges)
    for byte_range in ranges:
        if (
            merged["method"] == byte_range["method"] == STORED
            and merged["start"] + merged["size"] == byte_range["start"]
        ):
            merged["size"] += byte_range["size"]
        else:
            yield merged
            merged = byte_range
    yield merged


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for archive, ranges in _group_by_archive(batches):
        with _open_archive(archive) as file:
            records = (
                record
                for byte_range in _merge_adjacent_ranges(ranges)
                for record in warc.parse_records(_open_range(file, byte_range))
            )
            yield from _to_record_batches(
                (_build_record_row(archive, *record) for record in records),
                _RECORD_SCHEMA,
            )


def _build_record_row(archive: str, fields: dict[str, str], block: bytes) -> dict:
    columns = {column: fields.get(name) for column, name in _WARC_HEADER_FIELDS.items()}
    return {
        "archive": archive,
        **columns,
        "payload": warc.extract_payload(fields, block),
    }
