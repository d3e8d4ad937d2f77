"""Secret detection, including secrets inside nested URL, Unicode, base64 and compressed encodings.

A worklist starts with the original text. Each layer is scanned and then passed to every applicable decoder, until
no new layers are produced. Findings are reported at the offsets of their encoded form in the original text.
"""

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column

from daycast.llm.corpus import TEXT
from daycast.llm.layers import DECODING_HINT, Layer, LayerTooLargeError, decodings
from daycast.llm.spans import Scan, find_spans, redact

# Span kind for content whose decoded size exceeds the budget. It may contain secrets, so it counts as a finding.
UNSCANNED = "unscanned"
BUDGET_CHARS, BUDGET_PER_CHAR = 8 << 20, 64


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret. ``pattern`` must be compatible with both Python ``re`` and RE2.

    The span covers the full match. It is reported only if the last capture group (or the match, if there are no
    groups) has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    min_length: int = 0

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[match.re.groups]) >= self.min_length:
                yield match.span()


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(?:-----END [A-Z ]{1,40}-----)?",
    ),
    Rule("url_login", r"://[\w.%+-]{1,64}:[\w.%+!$*~-]{4,128}@"),
    Rule("bearer", r"Bearer +[\w.~+/-]{20,}=*"),
    # A JSON Web Token: two JSON objects and a signature, each in URL-safe base64.
    Rule("web_token", r"\beyJ[\w-]{8,1000}\.eyJ[\w-]{8,}\.[\w-]{16,}"),
)


def scan_text(
    text: str, rules: Sequence[Rule] = RULES, budget_chars: int = BUDGET_CHARS
) -> list[tuple[str, int, int, tuple[str, ...]]]:
    """Return the kind, start, end and decoding path of each finding, ordered by start and then by rule.

    Layers are deduplicated by content and source span, which breaks cycles and merges decodings that commute.
    The total decoded size is limited to ``budget_chars`` plus 64 times the text length. Content that exceeds the
    budget, such as a decompression bomb, is reported as ``unscanned``.
    """
    budget = budget_chars + BUDGET_PER_CHAR * len(text)
    findings = {}
    seen = {(text, (0, len(text)))}
    worklist = deque([Layer(text)])
    while worklist:
        layer = worklist.popleft()
        for rule_index, rule in enumerate(rules):
            for span in rule.spans(layer.text):
                start, end = layer.in_original(*span)
                findings.setdefault((start, rule_index, end), layer.path)
        try:
            for child in decodings(layer, max(budget, 0)):
                if (
                    child.text
                    and (
                        dedup_key := (child.text, child.in_original(0, len(child.text)))
                    )
                    not in seen
                ):
                    budget -= len(child.text) + len(child.path)
                    if budget < 0:
                        raise LayerTooLargeError
                    seen.add(dedup_key)
                    worklist.append(child)
        except LayerTooLargeError:
            start, end = layer.in_original(0, len(layer.text))
            findings.setdefault((start, len(rules), end), layer.path)

    kinds = [*(rule.kind for rule in rules), UNSCANNED]
    return [
        (kinds[rule_index], start, end, path)
        for (start, rule_index, end), path in sorted(findings.items())
    ]


def find_secret_spans(
    text: Column | str = TEXT,
    rules: Sequence[Rule] = RULES,
    budget_chars: int = BUDGET_CHARS,
) -> Column:
    """Apply ``scan_text`` to a text column, returning an array of ``kind``, ``start``, ``end`` and ``layers`` structs.

    ``layers`` is empty for a plaintext secret. A null or empty text has no spans. Rows are processed independently,
    with no shuffle.
    """
    return find_spans(
        text, *_build_scanner(rules, budget_chars), {"layers": pa.list_(pa.string())}
    )


def redact_secrets(
    text: Column | str = TEXT,
    rules: Sequence[Rule] = RULES,
    budget_chars: int = BUDGET_CHARS,
) -> Column:
    """Replace secrets in a text column with placeholders such as ``[ASSIGN]``. Nulls are preserved."""
    return redact(text, *_build_scanner(rules, budget_chars))


def _build_scanner(rules: Sequence[Rule], budget_chars: int) -> tuple[Scan, str]:
    hint = "|".join([DECODING_HINT, *(rule.pattern for rule in rules)])
    return partial(scan_text, rules=rules, budget_chars=budget_chars), hint
