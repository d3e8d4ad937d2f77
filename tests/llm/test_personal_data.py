"""All addresses, account numbers and phone numbers in this module are synthetic test data."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daycast.llm import jobs
from daycast.llm.personal_data import find_pii_spans, scan_text, redact_pii
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import collect_sorted_rows

CARD = "4111 1111 1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"
FRAGMENTS = [
    *"a_.@- +()017",
    "255",
    "256",
    "0001",
    "a@b.c",
    "1.2.3",
    CARD,
    "+49 30 1234",
    " order ",
    "é",
    "٣",
]


def digits(value):
    return [int(character) for character in value if character in "0123456789"]


def is_luhn_valid(value):
    return (
        sum(digits(value)[-1::-2])
        + sum(2 * d - 9 * (d > 4) for d in digits(value)[-2::-2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_regexes(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert [
        span[:3] for span in scan_text(text) if span[0] in REFERENCE_RULES
    ] == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        (CARD, [("card", 0.75)]),
        (f"Visa: {CARD}", [("card", 1.0)]),
        (f"serial {CARD}", [("card", 0.55)]),
        (CARD[:-1] + "2", []),
        (IBAN, [("iban", 0.85)]),
        (IBAN.replace(" ", "") + " is my account", [("iban", 1.0)]),
        (IBAN.replace("82", "83"), []),
        ("123-45-6789", []),
        ("SSN 123-45-6789", [("ssn", 0.65)]),
        ("SSN 666-45-6789", []),
        ("SSN" + " far" * 20 + " 123-45-6789", []),
        ("call (202) 555-0147", [("local_phone", 0.65)]),
        ("call +1 (202) 555-0147", [("phone", 1.0)]),
        ("2001:db8::7 at 12:30:45", [("ipv6", 0.6)]),
    ],
)
def test_checksums_validate_matches_and_context_adjusts_scores(text, expected):
    assert [(kind, score) for kind, _, _, score in scan_text(text)] == expected


@pytest.mark.parametrize("after", [" BIC", " BANK CODE X", " 2021"])
def test_iban_span_ends_where_checksum_is_valid(after):
    iban = "BE68 5390 0754 7034"
    assert [span[:3] for span in scan_text(iban + after) if span[0] == "iban"] == [
        ("iban", 0, len(iban))
    ]


def test_detects_adjacent_ibans():
    spans = scan_text(f"BE68 5390 0754 7034 {IBAN}")
    assert [span[1:3] for span in spans if span[0] == "iban"] == [(0, 19), (20, 47)]


def test_scans_long_character_runs_in_linear_time():
    start_time = time.process_time()
    run_length = 300_000
    assert (
        scan_text(
            " ".join(
                [
                    "a" * run_length + "@",
                    "1" * run_length + ".1.1.1",
                    "7" * run_length,
                    "+1" + "(" * run_length,
                ]
            )
        )
        == []
    )
    assert time.process_time() - start_time < 5


def test_report_scans_full_text_and_uses_code_point_offsets(spark, tmp_path):
    text = "😀" * 1_000_000 + f" 10.0.0.1 {IBAN}, a@b.org"
    docs = documents(
        spark,
        [(1, text), (1, text), *((None, edge_case) for edge_case in EDGE_CASE_TEXTS)],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    base_spans = "email:1000039:1000046,ip:1000001:1000009"
    empty_digest = hashlib.sha256().hexdigest()
    pii_row = (
        1,
        1,
        1,
        0,
        0,
        hashlib.sha256(base_spans.encode()).hexdigest(),
        f"{base_spans},iban:1000010:1000037",
    )
    clean_rows = [(None, 0, 0, 0, 0, empty_digest, "")] * len(EDGE_CASE_TEXTS)
    assert collect_sorted_rows(jobs.personal_data_report(spark, str(tmp_path))) == [
        *clean_rows,
        pii_row,
        pii_row,
    ]
    assert docs.limit(0).select(find_pii_spans()).collect() == []


def test_redaction_replaces_only_pii_spans(spark):
    docs = documents(
        spark, [(1, None), (2, "room 101"), (3, "é a@10.0.0.1 or +1 202 555 0147.")]
    )
    expected = [(1, None), (2, "room 101"), (3, "é [EMAIL] or [PHONE].")]
    assert collect_sorted_rows(docs.select("doc_id", redact_pii())) == expected
