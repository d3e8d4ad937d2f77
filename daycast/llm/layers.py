"""Decoded views of a text, each of which can map its offsets back to the original."""

import base64
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from urllib.parse import unquote

import numpy as np
import zstandard

from daycast.llm.ragged import lengths_to_offsets

# Invisible characters, and the full-width forms of ASCII.
OBFUSCATION_CHARS = (
    "\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}-\N{ZERO WIDTH JOINER}\N{WORD JOINER}\N{ZERO WIDTH NO-BREAK SPACE}"
    "\N{FULLWIDTH EXCLAMATION MARK}-\N{FULLWIDTH TILDE}"
)
# RE2 prefilter pattern that matches every text containing decodable content.
DECODING_HINT = rf"""%[0-9A-Fa-f]{{2}}|\\[uUxnrt"'/\\]|&[#a-z]|[{OBFUSCATION_CHARS}]|\x00[ -~]\x00|[A-Za-z0-9+/_-]{{16}}"""

_CONTROL_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
_DECOMPRESSION_ERRORS = (
    OSError,
    EOFError,
    zlib.error,
    lzma.LZMAError,
    zstandard.ZstdError,
)
_COMPRESSED_CHUNK_BYTES = 4096


class LayerTooLargeError(Exception):
    """Raised when a layer's decompressed size exceeds the limit."""


@dataclass(frozen=True)
class Layer:
    """A text, the decoding steps that produced it, and a mapping to offsets in its ``parent``.

    Invalid UTF-8 bytes are preserved as lone surrogates, so a layer can also hold compressed data.
    """

    text: str
    path: tuple[str, ...] = ()
    parent: "Layer | None" = None
    to_parent: Callable[[int, int], tuple[int, int]] | None = None

    def child(
        self, name: str, text: str, to_parent: Callable[[int, int], tuple[int, int]]
    ) -> "Layer":
        return Layer(text, (*self.path, name), self, to_parent)

    def in_original(self, start: int, end: int) -> tuple[int, int]:
        """Map a span in this layer to the span that encodes it in the original text."""
        layer = self
        while layer.parent is not None:
            (start, end), layer = layer.to_parent(start, end), layer.parent
        return start, end


def _decode_utf8(content: bytes) -> str:
    return content.decode("utf-8", "surrogateescape")


def _encode_utf8(text: str) -> bytes:
    return text.encode("utf-8", "surrogateescape")


def _byte_offsets(text: str) -> np.ndarray:
    """Return each character's byte offset in ``_encode_utf8(text)``, followed by the total byte length."""
    code_points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    return lengths_to_offsets(
        np.searchsorted([0, 0x80, 0x800, 0x10000], code_points, "right")
    )


def _unescape(escape: str) -> str:
    if escape[0] == "&":
        return html.unescape(escape)
    if escape[0] == "\\" and len(escape) == 2:
        return _CONTROL_ESCAPES.get(escape[1], escape[1])
    if escape[0] == "\\":
        code_point = int(escape[2:], 16)
        return (
            "\N{REPLACEMENT CHARACTER}"
            if 0xD800 <= code_point <= 0xDFFF or code_point > 0x10FFFF
            else chr(code_point)
        )
    return (
        ""
        if unicodedata.category(escape) == "Cf"
        else unicodedata.normalize("NFKC", escape)
    )


# Pattern and decoder for each character escaping scheme.
_ESCAPES = {
    "url": (
        re.compile(
            "%(?:[C-Fc-f][0-9A-Fa-f](?:%[89ABab][0-9A-Fa-f]){1,3}|[0-9A-Fa-f]{2})"
        ),
        partial(unquote, errors="surrogateescape"),
    ),
    "unicode": (
        re.compile(
            r"""\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\x[0-9A-Fa-f]{2}|\\[nrt"'/\\]"""
            r"|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};|&(?:amp|apos|colon|equals|quot);"
            f"|[{OBFUSCATION_CHARS}]"
        ),
        _unescape,
    ),
    # In either byte order, UTF-16 has a zero byte between any two ASCII characters.
    "utf-16": (re.compile(r"\x00(?:(?=[ -~]\x00)|(?<=\x00[ -~]\x00))"), lambda _: ""),
}
# Standard or URL-safe Base64, optionally wrapped at 76 or 64 columns. The shortest secret encodes to 16 characters.
_BASE64 = re.compile(
    r"(?<![\w+/-])(?=[\w+/-]{16})(?:[\w+/-]{76}\r?\n|[\w+/-]{64}\r?\n)*[\w+/-]*={0,2}",
    re.ASCII,
)


def _decompress_zstd(content: bytes, limit: int) -> bytes:
    return (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read(limit)
    )


def _decompress_streams(
    new_decompressor: Callable,
    content: bytes,
    limit: int,
    step: int = _COMPRESSED_CHUNK_BYTES,
) -> bytes:
    """Decompress concatenated streams with the same magic prefix, stopping at ``limit`` output bytes or corrupt data."""
    decompressed, position = bytearray(), 0
    try:
        while content.startswith(content[:2], position) and len(decompressed) < limit:
            decompressor = new_decompressor()
            while (
                not decompressor.eof
                and position < len(content)
                and len(decompressed) < limit
            ):
                chunk = content[position : position + step]
                decompressed += decompressor.decompress(
                    chunk, limit - len(decompressed)
                )
                position += len(chunk) - len(decompressor.unused_data)
    except _DECOMPRESSION_ERRORS:
        # A failed call discards all its output, so retry one byte at a time to recover as much as possible.
        if step > 1:
            return _decompress_streams(new_decompressor, content, limit, step=1)
    return bytes(decompressed)


# Magic bytes and decompression function for each format.
_COMPRESSIONS = {
    "gzip": (
        b"\x1f\x8b",
        partial(_decompress_streams, partial(zlib.decompressobj, zlib.MAX_WBITS | 16)),
    ),
    "zlib": (
        (b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda"),
        partial(_decompress_streams, zlib.decompressobj),
    ),
    "bzip2": (b"BZh", partial(_decompress_streams, bz2.BZ2Decompressor)),
    "xz": (
        b"\xfd7zXZ\x00",
        partial(
            _decompress_streams, partial(lzma.LZMADecompressor, memlimit=128 << 20)
        ),
    ),
    "zstd": (b"\x28\xb5\x2f\xfd", _decompress_zstd),
}


def decodings(layer: Layer, max_decompressed_bytes: int) -> Iterator[Layer]:
    """Yield every child layer produced by a single decoding step."""
    yield from _decompress_layer(layer, max_decompressed_bytes)
    for scheme, (pattern, _) in _ESCAPES.items():
        if pattern.search(layer.text):
            yield _unescape_layer(layer, scheme)
    for match in _BASE64.finditer(layer.text):
        yield from _decode_base64(layer, match)


def _decompress_layer(layer: Layer, limit: int) -> Iterator[Layer]:
    """Yield the decompressed layer, if any. Each of its spans maps to the entire compressed input."""
    header = _encode_utf8(layer.text[:8])
    for codec, (magic, decompress) in _COMPRESSIONS.items():
        if header.startswith(magic):
            try:
                content = decompress(_encode_utf8(layer.text), limit + 1)
            except _DECOMPRESSION_ERRORS:
                return
            if len(content) > limit:
                raise LayerTooLargeError
            yield layer.child(
                codec, _decode_utf8(content), lambda *_: (0, len(layer.text))
            )


def _unescape_layer(layer: Layer, scheme: str) -> Layer:
    pattern, decode = _ESCAPES[scheme]
    # Literal and escaped parts alternate. Part i starts at parent_offsets[i] before decoding and child_offsets[i] after.
    parts, parent_offsets, child_offsets = [], [0], [0]
    for match in pattern.finditer(layer.text):
        parts += [layer.text[parent_offsets[-1] : match.start()], decode(match[0])]
        parent_offsets += match.span()
    parts.append(layer.text[parent_offsets[-1] :])
    for part in parts[:-1]:
        child_offsets.append(child_offsets[-1] + len(part))

    def get_parent_span(position: int) -> tuple[int, int]:
        part_index = bisect_right(child_offsets, position) - 1
        if part_index % 2:
            return parent_offsets[part_index], parent_offsets[part_index + 1]
        return (
            offset := parent_offsets[part_index] + position - child_offsets[part_index]
        ), offset + 1

    return layer.child(
        scheme,
        "".join(parts),
        lambda start, end: (get_parent_span(start)[0], get_parent_span(end - 1)[1]),
    )


def _decode_base64(layer: Layer, match: re.Match) -> Iterator[Layer]:
    """Decode at all four alignments, since unrelated Base64 characters may immediately precede the payload."""
    encoded = match[0]
    # Skip long words in lower, upper or title case. Base64 data mixes both cases and digits.
    if encoded.isalpha() and (encoded[1:].islower() or encoded.isupper()):
        return
    payload = re.sub("[\r\n=]", "", encoded)
    line_breaks = [
        newline.start() - n_removed
        for n_removed, newline in enumerate(re.finditer("[\r\n]", encoded))
    ]
    byte_offsets = cache(_byte_offsets)

    def to_parent(text: str, alignment: int, start: int, end: int) -> tuple[int, int]:
        if end - start == len(text):
            end = (len(payload) - alignment) * 3 // 4
        elif not text.isascii():
            start, end = byte_offsets(text)[[start, end]].tolist()
        payload_start = alignment + start * 4 // 3
        payload_end = alignment + (end * 4 + 2) // 3
        parent_end = (
            match.end()
            if payload_end >= len(payload)
            else match.start()
            + payload_end
            + bisect_right(line_breaks, payload_end - 1)
        )
        return (
            match.start() + payload_start + bisect_right(line_breaks, payload_start),
            parent_end,
        )

    for alignment in range(4):
        aligned_payload = payload[
            alignment : len(payload) - ((len(payload) - alignment) % 4 == 1)
        ]
        text = _decode_utf8(base64.b64decode(aligned_payload + "==", altchars=b"-_"))
        yield layer.child("base64", text, partial(to_parent, text, alignment))
