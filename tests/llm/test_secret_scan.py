"""All credentials in this module, including their encoded forms, are synthetic test data."""

import base64
import bz2
import gzip
import hashlib
import json
import lzma
import re
import time
import zlib
from functools import reduce
from urllib.parse import quote

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from daycast.llm import jobs, secret_scan
from daycast.llm.secret_scan import scan_text, find_secret_spans, redact_secrets
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import collect_sorted_rows

SECRET = "password = hunter2-x"


def make_compressed_base64_encoder(compress):
    return lambda text: base64.b64encode(compress(text.encode())).decode()


ENCODINGS = {
    "url": lambda text: quote(text, safe=""),
    "escapes": lambda text: "".join(f"\\u{ord(character):04x}" for character in text),
    "entities": lambda text: "".join(f"&#{ord(character)};" for character in text),
    "full width": lambda text: "".join(
        chr(ord(c) + 0xFEE0) if "!" <= c <= "~" else c for c in text
    ),
    "base64": make_compressed_base64_encoder(bytes),
    "url-safe": lambda text: base64.urlsafe_b64encode(text.encode())
    .decode()
    .rstrip("="),
    "wrapped": lambda text: base64.encodebytes(text.encode()).decode().strip(),
    **{
        module.__name__: make_compressed_base64_encoder(module.compress)
        for module in (gzip, zlib, bz2, lzma, zstandard)
    },
}
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    *"=: '\"\nxſ",
    "Token",
    "api_KEY",
    "ecret",
    "AKIA",
    "ABCD1234",
    "0123456789ab",
    "%3D",
    "\\x41",
    "&#0;",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_plaintext_findings_match_reference_regexes(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    assert [span[:3] for span in scan_text(text) if not span[3]] == sorted(
        expected, key=lambda span: span[1]
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(list(ENCODINGS)), min_size=1, max_size=4))
def test_detects_and_locates_secret_in_nested_encodings(encoding_names):
    encoded = reduce(lambda text, name: ENCODINGS[name](text), encoding_names, SECRET)
    spans = [
        span for span in scan_text(f"é 😀 {encoded} and more") if span[0] == "assign"
    ]
    assert spans and all(
        4 <= start < end <= 4 + len(encoded) and layers
        for _, start, end, layers in spans
    )


@pytest.mark.parametrize(
    "before, encoded, after, layers",
    [
        ("caf%C3%A9%20", "token%253Dabcdef", "%20rest", ("url", "url")),
        ("first\n", "to\N{ZERO WIDTH SPACE}ken\\u003dabcdef", "\nlast", ("unicode",)),
        ("x/w6nDqcOp", "dG9rZW49YWJjZGVm", "IHJlc3Q=", ("base64",)),
        ("see ", ENCODINGS["gzip"](f"some {SECRET} text"), ".", ("base64", "gzip")),
    ],
)
def test_decoded_spans_map_to_exact_source_offsets(before, encoded, after, layers):
    assert scan_text(before + encoded + after) == [
        ("assign", len(before), len(before + encoded), layers)
    ]


@pytest.mark.parametrize("encoding", ["utf-16", "utf-16-le", "utf-16-be"])
def test_detects_secret_in_base64_encoded_utf16(encoding):
    spans = scan_text(base64.b64encode(f"set {SECRET}".encode(encoding)).decode())
    assert [(kind, layers) for kind, _, _, layers in spans] == [
        ("assign", ("base64", "utf-16"))
    ]


def test_locates_all_secrets_interleaved_with_binary_data():
    line = b"\xff\xc3" + "é模😀 token=abcdef \r\n".encode()
    spans = scan_text(base64.b64encode(line * 30_000).decode())
    assert spans == [
        ("assign", 36 * i + 16, 36 * i + 32, ("base64",)) for i in range(30_000)
    ]


def test_redacts_jwt_and_bearer_tokens_without_assignment(spark):
    jwt_parts = '{"alg":"HS256"}', '{"sub":"nobody"}', "not a real signature"
    jwt = ".".join(map(ENCODINGS["url-safe"], jwt_parts))
    texts = [
        f"a {jwt} b",
        f"Bearer {'x1.' * 8}",
        "Bearer of bad news",
        "\0".join(SECRET),
    ]
    redacted = documents(spark, enumerate(texts)).select("doc_id", redact_secrets())
    assert [text for _, text in collect_sorted_rows(redacted)] == [
        "a [WEB_TOKEN] b",
        "[BEARER]",
        texts[2],
        "[ASSIGN]",
    ]


def test_fully_redacts_secrets_in_json_strings(spark):
    private_key = f"-----BEGIN PRIVATE KEY-----\n{'MadeUp00' * 8}\nMade/Up=\n-----END PRIVATE KEY-----"
    texts = [
        json.dumps(json.dumps({"password": "made-up-1"})),
        json.dumps(private_key).replace("/", "\\/"),
        r"C:\new\table",
    ]
    redacted = documents(spark, enumerate(texts)).select("doc_id", redact_secrets())
    assert [text for _, text in collect_sorted_rows(redacted)] == [
        r'"{\"[ASSIGN]\"}"',
        '"[PRIVATE_KEY]"',
        texts[2],
    ]


@pytest.mark.parametrize("module", [gzip, zlib, lzma])
def test_scans_valid_prefix_of_corrupted_compressed_stream(module):
    corrupted = base64.b64encode(
        module.compress(SECRET.encode())[:-4] + b"oops"
    ).decode()
    assert [span[:3] for span in scan_text(corrupted) if span[1] == 0] == [
        ("assign", 0, len(corrupted))
    ]


def test_scans_many_small_compressed_streams_in_linear_time():
    encoded = base64.b64encode(
        zlib.compress(b"") * 400_000 + zlib.compress(SECRET.encode())
    ).decode()
    start_time = time.process_time()
    assert ("assign", 0, len(encoded), ("base64", "zlib")) in scan_text(encoded)
    assert time.process_time() - start_time < 15


def test_plaintext_secret_next_to_escape_sequence_is_reported_once():
    assert scan_text(f"%20 {SECRET}") == [("assign", 4, 4 + len(SECRET), ())]


def test_decoding_cycle_terminates_without_exhausting_budget(monkeypatch):
    def decode_reversed(layer, _):
        yield layer.child(
            "mirror",
            layer.text[::-1],
            lambda start, end: (len(SECRET) - end, len(SECRET) - start),
        )

    monkeypatch.setattr(secret_scan, "decodings", decode_reversed)
    assert scan_text(SECRET[::-1]) == [("assign", 0, len(SECRET), ("mirror",))]


def test_reports_decompression_bomb_but_not_malformed_data():
    decompression_bomb = ENCODINGS["bz2"](" " * 20_000_000)
    assert scan_text(f"a {decompression_bomb}") == [
        ("unscanned", 2, 2 + len(decompression_bomb), ("base64",))
    ]
    assert scan_text(base64.b64encode(b"\x1f\x8b is no gzip stream").decode()) == []


def test_report_separates_plaintext_and_decoded_findings(spark, tmp_path):
    text = "😀 " * 500_000 + f'token = "{"ab12" * 6}" {quote(SECRET)}'
    docs = documents(
        spark,
        [(1, text), (1, text), *((None, edge_case) for edge_case in EDGE_CASE_TEXTS)],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    base_spans = "assign:1000000:1000033,hex:1000009:1000033"
    secret_row = (
        1,
        1,
        0,
        1,
        hashlib.sha256(base_spans.encode()).hexdigest(),
        f"{base_spans},assign:1000035:1000061",
    )
    clean_rows = [(None, 0, 0, 0, hashlib.sha256().hexdigest(), "")] * len(
        EDGE_CASE_TEXTS
    )
    assert collect_sorted_rows(jobs.secret_report(spark, str(tmp_path))) == [
        *clean_rows,
        secret_row,
        secret_row,
    ]
    assert docs.limit(0).select(find_secret_spans()).collect() == []


def test_redaction_handles_every_encoding_and_preserves_clean_text(spark):
    encoded_texts = [f"a {encode(SECRET)} b" for encode in ENCODINGS.values()]
    redacted = documents(spark, enumerate(EDGE_CASE_TEXTS + encoded_texts)).select(
        "doc_id", redact_secrets()
    )
    assert [text for _, text in collect_sorted_rows(redacted)] == EDGE_CASE_TEXTS + [
        "a [ASSIGN] b"
    ] * len(encoded_texts)
