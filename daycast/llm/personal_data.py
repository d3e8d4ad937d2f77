"""PII detection: a regex finds candidate spans, a validator confirms them, and context words adjust their scores."""

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column

from daycast.llm.corpus import TEXT
from daycast.llm.spans import Scan, find_spans, redact

MIN_SCORE = 0.5
CONTEXT_CHARS = 48
SUPPORT, DOUBT = 0.35, 0.2

# Words that suggest a number is not PII.
NEGATIVE_CONTEXT_WORDS = frozenset(
    {
        "build",
        "dummy",
        "invoice",
        "isbn",
        "order",
        "placeholder",
        "serial",
        "sku",
        "version",
    }
)

_IP_CONTEXT_WORDS = "address client host ip ipv login server"
_PHONE_CONTEXT_WORDS = "call fax mobile phone tel telefon teléfono téléphone"
_LETTERS = re.compile(r"[^\W\d_]+")


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits have a valid Luhn (mod 10) checksum."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def passes_mod_97(iban: str) -> bool:
    """Return whether an IBAN has a valid mod-97 checksum."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def _is_ip(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_card(value: str) -> bool:
    return 13 <= len(digits := _extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    return 15 <= len(iban := value.replace(" ", "")) <= 34 and passes_mod_97(iban)


def _is_ssn(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return bool(_extract_digits(value)) and sum(map(bool, value.split(":"))) >= 3


@dataclass(frozen=True)
class Recognizer:
    """A detector for one kind of PII.

    ``score`` is the base score of a valid match, and ``context`` lists the words that boost it. ``hint`` is an
    RE2 prefilter pattern that every valid match must contain. If the pattern starts with a repeated character class,
    set ``opening`` to that class: the search then tries each run once instead of once per character, with the same
    results. Set ``separator`` if the pattern matches delimited groups and may greedily consume the following words.
    """

    kind: str
    pattern: str
    score: float
    context: str
    is_valid: Callable[[str], bool] = bool
    opening: str | None = None
    hint: str = "[0-9]"
    separator: str | None = None

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the spans of the leftmost non-overlapping matches that pass validation.

        If ``separator`` is set, an invalid match is retried with its trailing groups removed one at a time.
        """
        match_regex = re.compile(self.pattern)
        search_regex = (
            re.compile(f"(?<!{self.opening}){self.pattern}")
            if self.opening
            else match_regex
        )
        position = 0
        while match := match_regex.match(text, position) or search_regex.search(
            text, position
        ):
            value = match[0]
            while value and not self.is_valid(value):
                value = value.rpartition(self.separator)[0] if self.separator else ""
            position = match.start() + len(value or match[0])
            if value:
                yield match.start(), position

    def score_in_context(self, text: str, start: int, end: int) -> float:
        context_text = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
        words = set(_LETTERS.findall(context_text.lower()))
        has_positive = not words.isdisjoint(self.context.split())
        has_negative = not words.isdisjoint(NEGATIVE_CONTEXT_WORDS)
        return round(
            min(
                max(self.score + SUPPORT * has_positive - DOUBT * has_negative, 0.0),
                1.0,
            ),
            6,
        )


# These meet the default minimum score even with negative context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        0.9,
        "contact correo courriel email mail mailto",
        opening="[A-Za-z0-9._%+-]",
        hint="@",
    ),
    Recognizer(
        "ip", r"[0-9]+(?:\.[0-9]+){3}", 0.7, _IP_CONTEXT_WORDS, _is_ip, opening="[0-9]"
    ),
    Recognizer(
        "card",
        r"[0-9]+(?:[ -][0-9]+)*",
        0.75,
        "amex card carte credit debit karte mastercard tarjeta visa",
        _is_card,
    ),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.7, _PHONE_CONTEXT_WORDS, _is_phone
    ),
)
# SSNs and local phone numbers have no checksum, so they need a positive context word to be reported.
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        0.85,
        "account bank compte cuenta iban konto transfer",
        _is_iban,
        separator=" ",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        0.6,
        _IP_CONTEXT_WORDS,
        _is_ipv6,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.3,
        "security social ssn taxpayer",
        _is_ssn,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,3}(?![\w-])",
        0.3,
        _PHONE_CONTEXT_WORDS,
        _is_phone,
    ),
)


def scan_text(
    text: str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> list[tuple[str, int, int, float]]:
    """Return ``(kind, start, end, score)`` for each PII span, ordered by recognizer and then by start.

    A span whose base score is below ``min_score`` is dropped if it overlaps a span from an earlier recognizer.
    """
    spans, covered = [], bytearray(len(text))
    for recognizer in recognizers:
        for start, end in recognizer.spans(text):
            score = recognizer.score_in_context(text, start, end)
            if score >= min_score and (
                recognizer.score >= min_score or not any(covered[start:end])
            ):
                spans.append((recognizer.kind, start, end, score))
                covered[start:end] = b"\x01" * (end - start)
    return spans


def find_pii_spans(
    text: Column | str = TEXT,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Apply ``scan_text`` to a text column, returning an array of ``kind``, ``start``, ``end`` and ``score`` structs.

    A null or empty text has no spans. Rows are processed independently, with no shuffle, in time linear in text length.
    """
    return find_spans(
        text, *_build_scanner(recognizers, min_score), {"score": pa.float64()}
    )


def redact_pii(
    text: Column | str = TEXT,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Replace PII in a text column with placeholders such as ``[EMAIL]``. Nulls are preserved."""
    return redact(text, *_build_scanner(recognizers, min_score))


def _build_scanner(
    recognizers: Sequence[Recognizer], min_score: float
) -> tuple[Scan, str]:
    hint = "|".join(sorted({recognizer.hint for recognizer in recognizers}))
    return partial(scan_text, recognizers=recognizers, min_score=min_score), hint
