"""Write web pages as ZIP-packaged WARC archives in the WACZ layout, one archive per task.

Records are compressed individually and the WARC files are stored without ZIP compression, so a reader can fetch
any record by its byte range. Tasks write to the output folder through ``pyarrow.fs``.
"""

import gzip
import hashlib
import json
import string
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daycast.llm import warc
from daycast.llm.archive_reader import ARCHIVE_SUFFIX, open_file_system
from daycast.llm.corpus import sanitize_text
from daycast.llm.tasks import map_batches
from daycast.operators.joins import broadcast_if_small
from daycast.storage import exists, qualify_path, write_file

WARC_FILE_BYTES = 64 << 20

_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_GZIP_LEVEL = 3


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    warc_file_bytes: int = WARC_FILE_BYTES,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new ``folder``, then a ``_SUCCESS`` marker.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is written
    as a response record and the rest as revisit records. Rows tied for the largest ID are all responses, and null
    IDs rank lowest. Null HTML is treated as empty and a null URL becomes ``about:blank``. URL characters outside
    printable ASCII are percent-encoded. Other columns are ignored.

    An archive becomes visible only once it is complete, and a retried task overwrites its previous output.
    """
    spark = pages.sparkSession
    folder = qualify_path(spark, folder)
    if exists(spark, folder):
        raise FileExistsError(folder)
    payload = sanitize_text("html").cast("binary")
    content_hash = F.sha2(payload, 256).alias("content")
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint"), "url", payload.alias("payload"), content_hash
    )
    duplicates = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
        .filter("pages > 1 AND original IS NOT NULL")
    )
    is_revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original")
    )
    records = hashed_pages.join(
        broadcast_if_small(duplicates), "content", "left"
    ).select(
        "page_id",
        "url",
        _record_id("page_id").alias("record_id"),
        F.when(is_revisit, _record_id("original")).alias("refers_to"),
        warc.payload_digest("payload").alias("digest"),
        F.length("payload").alias("payload_bytes"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    write_partition = partial(
        _write_archive,
        folder,
        (captured_at or datetime.now()).astimezone(timezone.utc),
        warc_file_bytes,
    )
    map_batches(
        records, write_partition, pa.schema({"archive": pa.string()})
    ).write.format("noop").mode("append").save()
    write_file(spark, f"{folder}/_SUCCESS", b"")


def _record_id(page_id_col: str) -> Column:
    """Derive the ID from the page ID and content hash, so revisits can reference responses from other tasks."""
    hex_digest = F.md5(F.concat_ws(" ", page_id_col, "content"))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write_archive(
    folder: str,
    captured_at: datetime,
    warc_file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    file_system, output_dir = open_file_system(folder)
    file_system.create_dir(output_dir)
    temp_path = f"{output_dir}/_draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        with zipfile.ZipFile(stream, "w") as archive:
            _write_archive_members(
                archive, chain([first_page], pages), captured_at, warc_file_bytes
            )
    filename = f"pages-{TaskContext.get().partitionId():06}{ARCHIVE_SUFFIX}"
    file_system.move(temp_path, f"{output_dir}/{filename}")
    yield pa.record_batch({"archive": [filename]})


def _write_archive_members(
    archive: zipfile.ZipFile,
    pages: Iterator[dict],
    captured_at: datetime,
    warc_file_bytes: int,
) -> None:
    """Write each WARC file followed by its index, so only one file's index lines are held in memory."""
    resources = []
    for file_number, first_page in enumerate(pages):
        filename = f"data-{file_number:05}.warc.gz"
        index_lines = []
        records = _generate_records(
            chain([first_page], pages),
            filename,
            index_lines,
            captured_at,
            warc_file_bytes,
        )
        resources.append(
            _add_member(archive, f"archive/{filename}", records, zipfile.ZIP_STORED)
        )
        resources.append(
            _add_member(
                archive,
                f"indexes/index-{file_number:05}.cdxj",
                sorted(index_lines),
                zipfile.ZIP_DEFLATED,
            )
        )
    manifest = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    _add_member(
        archive,
        "datapackage.json",
        [json.dumps(manifest).encode()],
        zipfile.ZIP_DEFLATED,
    )


def _add_member(
    archive: zipfile.ZipFile, path: str, chunks: Iterable[bytes], compression: int
) -> dict:
    entry = zipfile.ZipInfo(path)
    digest = hashlib.sha256()
    entry.compress_type = compression
    with archive.open(entry, "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            digest.update(chunk)
    return {
        "name": path.split("/")[-1],
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": entry.file_size,
    }


def _generate_records(
    pages: Iterator[dict],
    filename: str,
    index_lines: list[bytes],
    captured_at: datetime,
    target_bytes: int,
) -> Iterator[bytes]:
    """Yield compressed records until ``target_bytes`` is reached, appending their entries to ``index_lines``."""
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    offset = 0
    for page in pages:
        url = quote(page["url"] or "about:blank", safe=string.punctuation)
        digest = f"sha1:{page['digest']}"
        fields = {
            "WARC-Type": warc.REVISIT if page["refers_to"] else warc.RESPONSE,
            "WARC-Record-ID": page["record_id"],
            "WARC-Date": date,
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": digest,
            "WARC-Refers-To": page["refers_to"],
            "WARC-Profile": page["refers_to"] and warc.IDENTICAL_PAYLOAD_PROFILE,
            warc.PAGE_ID_FIELD: page["page_id"],
            "Content-Type": "application/http; msgtype=response",
        }
        block = _HTTP_HEADER.format(page["payload_bytes"]).encode() + (
            page["payload"] or b""
        )
        record = gzip.compress(warc.format_record(fields, block), _GZIP_LEVEL, mtime=0)
        mime = "warc/revisit" if page["refers_to"] else "text/html"
        location = {"filename": filename, "offset": offset, "length": len(record)}
        index_lines.append(
            warc.format_index_line(
                url, timestamp, mime=mime, status=200, digest=digest, **location
            )
        )
        yield record
        offset += len(record)
        if offset >= target_bytes:
            return
