"""All pages and archives in this module, including the corrupted ones, are synthetic test data."""

import base64
import gzip
import hashlib
import io
import random
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from daycast.llm import archive_reader, jobs, warc
from daycast.llm.archive_reader import (
    list_members,
    locate_records,
    read_archives,
    read_ranges,
    resolve_revisits,
)
from daycast.llm.archive_writer import write_archives
from daycast.llm.zip_directory import InvalidArchiveError, read_members
from daycast.storage import stored
from tests.llm.support import random_text
from tests.support import collect_sorted_rows

EMBEDDED_WARC_HEADER_TEXT = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


def pages(spark, rows):
    df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).repartition(2)
    return df.withColumns(
        dict.fromkeys(["payload", "content", "original", "digest"], F.lit("extra"))
    )


@pytest.mark.parametrize("zip64_from", [0, 300, zipfile.ZIP64_LIMIT])
def test_read_members_parses_zip_and_zip64_directories(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    files = {"a": b"x" * 500, "dossier/é": b"PK\x05\x06", "empty": b""}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = b"PK\x05\x06" + b"not the end record" * 3
        for name, data in files.items():
            with archive.open(name, "w", force_zip64=True) as member:
                member.write(data)
    zip_bytes = buffer.getvalue()
    assert (b"PK\x06\x06" in zip_bytes) == (zip64_from < 1000)
    assert {
        m.name: zip_bytes[m.start : m.start + m.size]
        for m in read_members(pa.BufferReader(zip_bytes))
    } == files
    for corrupted in (
        b"",
        zip_bytes[:-70],
        zip_bytes.replace(b"PK\x01\x02", b"PK\x00\x00"),
    ):
        with pytest.raises(InvalidArchiveError):
            list(read_members(pa.BufferReader(corrupted)))


def test_pages_round_trip_through_valid_archives(spark, tmp_path, as_if_large):
    long_text = random_text(random.Random(1), 900_000)
    archive_dir = tmp_path / "a folder"
    rows = [
        (None, "http://a.example/", EMBEDDED_WARC_HEADER_TEXT),
        (1, "http://a.example/é \r\nWARC-Type: x", EMBEDDED_WARC_HEADER_TEXT),
        (2, None, None),
        (3, "http://b.example", ""),
        (4, "http://c.example/", long_text),
        *[(9, "http://d.example/", EMBEDDED_WARC_HEADER_TEXT)] * 2,
    ]
    write_archives(
        pages(spark, rows), str(archive_dir), min_revisit_bytes=1, warc_file_bytes=500
    )
    records = resolve_revisits(stored(read_archives(spark, str(archive_dir))))
    assert collect_sorted_rows(
        records, "page_id", "record_type", "refers_to", "url", "payload"
    ) == [
        (None, "revisit", 9, "http://a.example/", EMBEDDED_WARC_HEADER_TEXT.encode()),
        (
            1,
            "revisit",
            9,
            "http://a.example/%C3%A9%20%0D%0AWARC-Type:%20x",
            EMBEDDED_WARC_HEADER_TEXT.encode(),
        ),
        (2, "response", None, "about:blank", b""),
        (3, "response", None, "http://b.example", b""),
        (4, "response", None, "http://c.example/", long_text.encode()),
        *[
            (
                9,
                "response",
                None,
                "http://d.example/",
                EMBEDDED_WARC_HEADER_TEXT.encode(),
            )
        ]
        * 2,
    ]
    for path in archive_dir.glob("*.wacz"):
        with zipfile.ZipFile(path) as archive:
            assert archive.testzip() is None
            assert gzip.decompress(
                archive.read("archive/data-00000.warc.gz")
            ).startswith(b"WARC/1.1\r\n")
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, rows), str(archive_dir))


def test_lookup_reads_only_its_byte_range_and_errors_name_the_corrupted_file(
    spark, tmp_path
):
    archive_dir = tmp_path / "archives"
    rows = [(n, f"http://example.org/{n}", f"page {n}") for n in range(6)]
    write_archives(pages(spark, rows).coalesce(1), str(archive_dir))
    ranges = stored(locate_records(list_members(spark, str(archive_dir))))
    target_range, (path,) = ranges.filter(
        "url = 'http://example.org/3'"
    ), archive_dir.glob("*.wacz")
    start, size = target_range.select("start", "size").first()
    zip_bytes = path.read_bytes()
    path.write_bytes(
        (b"?" * start + zip_bytes[start : start + size]).ljust(len(zip_bytes), b"?")
    )
    assert collect_sorted_rows(read_ranges(target_range), "page_id", "payload") == [
        (3, b"page 3")
    ]
    with pytest.raises(PythonException, match=path.name):
        read_ranges(ranges).collect()


def test_adjacent_ranges_are_coalesced_into_one_read(spark, tmp_path, monkeypatch):
    archive_dir = str(tmp_path / "archives")
    write_archives(
        pages(spark, [(n, f"urn:{n}", f"page {n}") for n in range(6)]).coalesce(1),
        archive_dir,
    )
    ranges = (
        locate_records(list_members(spark, archive_dir))
        .toArrow()
        .sort_by("start")
        .take([0, 1, 2, 4, 4, 5])
    )
    reads, open_range = [], archive_reader._open_range
    monkeypatch.setattr(
        archive_reader,
        "_open_range",
        lambda file, span: reads.append(span) or open_range(file, span),
    )
    records = pa.Table.from_batches(archive_reader._read_records(ranges.to_batches()))
    assert records["url"].to_pylist() == ranges["url"].to_pylist()
    assert len(reads) == 3 and sum(span["size"] for span in reads) == sum(
        ranges["size"].to_pylist()
    )


def test_reads_third_party_archives_with_or_without_index(spark, tmp_path):
    a, b, c, d, e = (
        warc.format_record({"warc-type": "resource"}, name.encode()) for name in "abcde"
    )
    index = b"!meta 0 {}\n" + b"".join(
        warc.format_index_line(
            "urn:x", "20200101000000", filename=name, offset="0", length=str(len(a))
        )
        for name in ("indexed.warc", "deflated.warc")
    )
    with zipfile.ZipFile(tmp_path / "other.zip", "w") as archive:
        archive.writestr("archive/indexed.warc", a)
        archive.writestr(
            "archive/unindexed.warc.gz", gzip.compress(b) + gzip.compress(c)
        )
        archive.writestr("archive/deflated.warc", d + e, zipfile.ZIP_DEFLATED)
        archive.writestr("indexes/index.cdx.gz", gzip.compress(index))
    assert collect_sorted_rows(
        read_archives(spark, str(tmp_path), "*.zip"), "payload"
    ) == [(name.encode(),) for name in "abcde"]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            (1, "u", None),
            (2, "u", ""),
            *((n, "u", EMBEDDED_WARC_HEADER_TEXT) for n in range(3, 400)),
        ],
    ],
)
def test_job_reports_full_payload_of_responses_and_revisits(spark, tmp_path, rows):
    pages(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))

    def make_expected_row(page_id, payload, response_id):
        type_and_ref = (
            ("response", None) if page_id == response_id else ("revisit", response_id)
        )
        return (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        )

    expected = [
        make_expected_row(page_id, (html or "").encode(), 399 if html else 2)
        for page_id, _, html in rows
    ]
    assert collect_sorted_rows(jobs.archived_pages(spark, str(tmp_path))) == expected


def test_revisit_without_record_reference_is_resolved_by_digest(spark, as_if_large):
    schema = "page_id long, record_id string, record_type string, stated_digest string, refers_to_record string"
    rows = [
        (1, "<a>", "response", "sha1:A", None, b"a"),
        *[(2, "<b>", "response", "sha1:A", None, b"a")] * 2,
        (3, None, None, None, None, b"nameless"),
        (4, "<d>", "revisit", "sha1:A", "<a>", None),
        (5, "<e>", "revisit", "sha1:A", None, None),
        (6, "<f>", "revisit", "sha1:ABSENT", None, None),
        (7, "<g>", "revisit", None, None, None),
    ]
    records = spark.createDataFrame(rows, f"{schema}, payload binary")
    records = records.withColumns(
        dict.fromkeys(["name", "own", "source"], F.lit("extra"))
    )
    resolved = resolve_revisits(records)
    assert resolved.columns == [*records.columns, "refers_to"]
    assert collect_sorted_rows(resolved, "page_id", "refers_to", "payload") == [
        (1, None, b"a"),
        *[(2, None, b"a")] * 2,
        (3, None, b"nameless"),
        (4, 1, b"a"),
        (5, 2, b"a"),
        (6, None, None),
        (7, None, None),
    ]
