"""Decode one encoding layer of a text and map decoded offsets back to the source.

Decoded bytes are represented as text with one character per byte, so that every layer can be scanned in the same way.
"""

from __future__ import annotations

import binascii
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

Span = tuple[int, int]
_CONTROL_ESCAPES = str.maketrans("nrt", "\n\r\t")


@dataclass(frozen=True)
class Decoded:
    """Decoded text; ``source_of`` maps a decoded span to the corresponding span of the encoded text."""

    encoding: str
    text: str
    source_of: Callable[[int, int], Span]


def _decode_code_point(escape: str) -> str:
    return chr(int(escape.lstrip("\\%uUx"), 16))


def _normalize_character(character: str) -> str:
    return unicodedata.normalize("NFKC", character) if character.isprintable() else ""


def _decode_url_escape(escape: str) -> str:
    return "%" if escape.startswith("%25") else _decode_code_point(escape)


def _decode_html_entity(escape: str) -> str:
    return "&" if escape.startswith("&amp;") else html.unescape(escape)


# Character-level encodings, each with its pattern and decoder. "unicode-form" covers full-width letters, invisible
# characters and UTF-16 null bytes; "wrapping" is line-wrapped base64. "form" decodes a plus as a space only next to an
# encoded colon or equals sign, because elsewhere a plus may be part of a secret. A repeatedly escaped escape character
# is decoded in one step.
_ESCAPES = {
    "url": (
        re.compile(r"%(?:(?:25)+|[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4})"),
        _decode_url_escape,
    ),
    "form": (
        re.compile(
            r"\+(?:(?<=%3[ADad]\+)\+*|(?<!\+\+)\+*(?=%3[ADad][^%&\s]|%3[ADad]%2))"
        ),
        lambda _: " ",
    ),
    "unicode": (
        re.compile(r"\\(?:x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|U000[0-9A-Fa-f]{5})"),
        _decode_code_point,
    ),
    "quoting": (
        re.compile(r"""\\["'/\\nrt]"""),
        lambda escape: escape[1].translate(_CONTROL_ESCAPES),
    ),
    "html": (
        re.compile(
            r"&(?:(?:amp;)+|(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|quot|apos|equals|colon);)"
        ),
        _decode_html_entity,
    ),
    "unicode-form": (
        re.compile(r"[\x00\u200b-\u200d\ufeff\uff01-\uff5e](?:(?<=\x00)\x00*)?"),
        _normalize_character,
    ),
    "wrapping": (
        re.compile(r"\n(?<=[A-Za-z0-9+/]{60}\n)|\r\n(?<=[A-Za-z0-9+/]{60}\r\n)"),
        lambda _: "",
    ),
}
_ESCAPE_NAMES = tuple(_ESCAPES)
_ANY_ESCAPE = re.compile(
    "|".join(f"({pattern.pattern})" for pattern, _ in _ESCAPES.values())
)
# A secret cannot span a line break, unless the line ends in a run long enough to be line-wrapped base64.
_PASSAGE_END = re.compile(r"\n(?<![^ \n]{60}\n)")
# The shortest secret is 12 characters (16 in base64). Bytes without a printable run that long cannot contain one.
_BASE64_RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}")
_PRINTABLE_RUN = re.compile(r"[\x00\t\n\r -~]{12}")
_STANDARD_ALPHABET = str.maketrans("-_", "+/")
# Magic bytes that mark the start of a compressed stream.
_MAGIC = re.compile(
    r"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>x[\x01^\x9c\xda])|(?P<bzip2>BZh[1-9]1AY&SY)|(?P<xz>\xfd7zXZ\x00)"
)
_MAX_MAGIC_LENGTH = 10
_DECOMPRESSORS = {
    "gzip": partial(zlib.decompressobj, zlib.MAX_WBITS | 16),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": partial(lzma.LZMADecompressor, memlimit=2**27),
}
COMPRESSIONS = tuple(_DECOMPRESSORS)
# Decompress this many bytes at a time, splitting after the last character that cannot be part of a secret or escape.
CHUNK_BYTES = 2**20
_UP_TO_LAST_BOUNDARY = re.compile(
    rf".*(?:[,<>()\[\]{{}}]|[a-z] (?=[a-z])|{_PASSAGE_END.pattern})", re.DOTALL
)


def unescaped(text: str) -> Iterator[Decoded]:
    """Yield the decoded form of each line, or block of wrapped lines, that contains escape sequences.

    All escape types are decoded in one pass, so the layer count depends on nesting depth, not on how many types occur.
    """
    matched_patterns = [
        pattern for pattern, _ in _ESCAPES.values() if pattern.search(text)
    ]
    origin = 0
    for passage in _PASSAGE_END.split(text) if matched_patterns else ():
        if any(pattern.search(passage) for pattern in matched_patterns):
            yield _decode_escape_sequences(passage, origin)
        origin += len(passage) + 1


def _decode_escape_sequences(text: str, origin: int) -> Decoded:
    # Split the text into alternating parts: literal text at even indices and escape sequences at odd indices.
    parts = []
    encodings = set()
    source_offsets = array("i", [0])
    decoded_offsets = array("i", [0])
    for match in _ANY_ESCAPE.finditer(text):
        encoding = _ESCAPE_NAMES[match.lastindex - 1]
        encodings.add(encoding)
        _, decode = _ESCAPES[encoding]
        for part, end in (
            (text[source_offsets[-1] : match.start()], match.start()),
            (decode(match[0]), match.end()),
        ):
            parts.append(part)
            source_offsets.append(end)
            decoded_offsets.append(decoded_offsets[-1] + len(part))
    parts.append(text[source_offsets[-1] :])

    def get_char_source_span(position: int) -> Span:
        part_index = bisect_right(decoded_offsets, position) - 1
        if part_index % 2:
            return source_offsets[part_index], source_offsets[part_index + 1]
        start = source_offsets[part_index] + position - decoded_offsets[part_index]
        return start, start + 1

    def get_source_span(start: int, end: int) -> Span:
        return (
            origin + get_char_source_span(start)[0],
            origin + get_char_source_span(end - 1)[1],
        )

    return Decoded("+".join(sorted(encodings)), "".join(parts), get_source_span)


def decode_base64(text: str) -> Iterator[Decoded]:
    """Decode each run of standard or URL-safe base64 that contains printable text or a compressed stream.

    A run may start with unrelated characters, as in a path, so all four alignments are tried.
    """
    for match in _BASE64_RUN.finditer(text):
        encoded = match[0].translate(_STANDARD_ALPHABET)
        for offset in range(4):
            aligned = encoded[
                offset : len(encoded) - ((len(encoded) - offset) % 4 == 1)
            ]
            content = binascii.a2b_base64(aligned + "==").decode("latin-1")
            if _PRINTABLE_RUN.search(content) or _MAGIC.search(content):
                yield Decoded(
                    "base64",
                    content,
                    partial(_base64_source_span, match.start() + offset),
                )


def _base64_source_span(origin: int, start: int, end: int) -> Span:
    return origin + 4 * start // 3, origin - (-4 * end // 3)


def decompress_streams(
    text: str, max_length: Callable[[], int]
) -> Iterator[Iterator[Decoded]]:
    """Decompress each stream into chunks that can be scanned independently. Any span maps back to the whole stream.

    Reading stops early at corrupt data, or when a chunk that cannot be split exceeds ``max_length()``.
    """
    content = memoryview(text.encode("latin-1", "replace"))
    return (
        _decompress_chunks(magic.lastgroup, content, magic.start(), max_length)
        for magic in _MAGIC.finditer(text)
    )


def _decompress_chunks(
    encoding: str, content: memoryview, start: int, max_length: Callable[[], int]
) -> Iterator[Decoded]:
    decompressor, unconsumed, buffer, end = (
        _DECOMPRESSORS[encoding](),
        content[start:],
        "",
        None,
    )
    can_split = True

    def make_chunk(text: str) -> Decoded:
        return Decoded(encoding, text, lambda *_: (start, end))

    while len(buffer) <= max_length():
        try:
            decompressed = decompressor.decompress(
                unconsumed, min(CHUNK_BYTES, max_length() + 1)
            )
        except (zlib.error, lzma.LZMAError, OSError):
            break
        # The end of a multi-chunk stream is not known yet, so assume it extends to the end of its layer.
        end = end or len(content) - len(decompressor.unused_data)
        unconsumed = getattr(decompressor, "unconsumed_tail", b"")
        buffer = buffer + decompressed.decode("latin-1")
        if decompressor.eof or not decompressed:
            break
        search_start = max(len(buffer) - len(decompressed) - _MAX_MAGIC_LENGTH, 0)
        # A nested compressed stream can contain any byte, so it must not be split.
        can_split = can_split and not _MAGIC.search(buffer, search_start)
        if can_split and (prefix := _UP_TO_LAST_BOUNDARY.match(buffer, search_start)):
            yield make_chunk(buffer[: prefix.end()])
            buffer = buffer[prefix.end() :]
    if buffer:
        yield make_chunk(buffer)
