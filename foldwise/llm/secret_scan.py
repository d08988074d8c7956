"""Detect credentials in documents, including those under multiple layers of encoding.

A worklist starts with the raw text. Each layer is scanned and then decoded with every applicable decoder, until no
new layers are found. A layer already seen at the same span is skipped, which prevents cycles. Each match is mapped
back through its enclosing layers to a span of the document. Compressed streams are queued one chunk at a time, so
they are never fully decompressed in memory. No shuffle is required.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from foldwise.llm import decoding
from foldwise.llm.documents import map_slices, text_or_empty
from foldwise.runtime import ship_package

# Each rule is (kind, pattern, minimum secret length). The pattern's last capture group, if any, is the secret.
RULES = (
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        6,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 24),
)
OPAQUE = "opaque"
KINDS = (*(kind for kind, _, _ in RULES), OPAQUE)
# Decoding budget per document, in characters: a fixed base plus a multiple of the document's length.
UNFOLD_BASE, UNFOLD_FACTOR = 2**23, 64
# Maximum compression ratio of a deflate stream.
DEFLATE_FACTOR = 1032

_SECRETS_DDL = (
    "array<struct<kind: string, start: int, end: int, encodings: array<string>>>"
)
_SECRETS_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("encodings", pa.list_(pa.string())),
        ]
    )
)


class Secret(NamedTuple):
    """A secret's span in code points (end exclusive) and its encodings, outermost first."""

    kind: str
    start: int
    end: int
    encodings: tuple[str, ...]


@dataclass(frozen=True)
class _Layer:
    text: str
    steps: tuple[decoding.Decoded, ...] = ()

    def secret(self, kind: str, start: int, end: int) -> Secret:
        for step in reversed(self.steps):
            start, end = step.source_of(start, end)
        return Secret(kind, start, end, tuple(step.encoding for step in self.steps))

    def matches(self, with_names: bool) -> Iterator[Secret]:
        for kind, pattern, min_length in RULES:
            for match in pattern.finditer(self.text):
                start, end = match.span(pattern.groups)
                if end - start >= min_length:
                    yield self.secret(kind, match.start() if with_names else start, end)

    def inner_layers(self) -> Iterator[_Layer]:
        for decoded in (
            decoding.unescaped(self.text),
            decoding.decode_base64(self.text),
        ):
            yield from self._below(decoded)

    def streams(self, max_length: Callable[[], int]) -> Iterable[Iterator[_Layer]]:
        # Compressed bytes can only appear in a document inside another encoding.
        return (
            map(self._below, decoding.decompress_streams(self.text, max_length))
            if self.steps
            else ()
        )

    def _below(self, steps: Iterator[decoding.Decoded]) -> Iterator[_Layer]:
        return (_Layer(step.text, (*self.steps, step)) for step in steps if step.text)

    @property
    def is_first_inflation(self) -> bool:
        """Whether this is a chunk of a non-nested deflate stream. The format bounds the total size of such chunks."""
        *outer, innermost = (step.encoding for step in self.steps)
        return innermost in ("gzip", "zlib") and set(outer).isdisjoint(
            decoding.COMPRESSIONS
        )


class _Worklist:
    """Queue of a text's layers, outermost first. A stream's next chunk is decompressed only when the queue is empty."""

    def __init__(self, text: str, base_budget: int):
        self.waiting = deque([_Layer(text)])
        self.streams = []
        self.seen = {(hash(text), len(text), 0, len(text))}
        self.allowance = base_budget + UNFOLD_FACTOR * len(text)
        self.deflate_allowance = DEFLATE_FACTOR * len(text)
        self.opaque: list[Secret] = []

    def __iter__(self) -> Iterator[_Layer]:
        while self.waiting or self.streams:
            if self.waiting:
                yield (layer := self.waiting.popleft())
                for inner in layer.inner_layers():
                    self._admit(inner)
                self.streams += layer.streams(lambda: self.allowance)
            elif not (
                (chunk := next(self.streams[-1], None))
                and self._admit(chunk, is_chunk=True)
            ):
                self.streams.pop()

    def _admit(self, layer: _Layer, is_chunk: bool = False) -> bool:
        """Enqueue a layer if unseen, or return False if it exceeds the budget. Duplicate chunks still use budget."""
        span = layer.secret(OPAQUE, 0, len(layer.text))
        size = len(layer.text)
        dedup_key = hash(layer.text), size, span.start, span.end
        if dedup_key in self.seen and not is_chunk:
            return True
        if size > self.allowance:
            self.opaque.append(span)
            self.allowance //= 2
            return False
        if layer.is_first_inflation and size <= self.deflate_allowance:
            self.deflate_allowance -= size
        else:
            self.allowance -= size
        if dedup_key not in self.seen:
            self.seen.add(dedup_key)
            self.waiting.append(layer)
        return True


def find_secrets(
    text: str, base_budget: int = UNFOLD_BASE, with_names: bool = False
) -> list[Secret]:
    """Return a text's secrets, sorted by start, then kind. Each span is reported once, with the fewest encodings.

    An assignment's span covers its value or, if ``with_names`` is set, the full match from the name through the value.

    Content that would exceed the decoding budget (``base_budget`` characters plus ``UNFOLD_FACTOR`` times the text
    length), such as a decompression bomb, is reported as ``opaque`` rather than silently skipped. Text under a single
    layer of gzip or zlib does not count towards the budget, regardless of its compression ratio.
    """
    worklist = _Worklist(text, base_budget)
    deduped = {}
    matches = [
        secret for layer in worklist for secret in set(layer.matches(with_names))
    ]
    for secret in sorted(
        matches + worklist.opaque, key=lambda secret: len(secret.encodings)
    ):
        deduped.setdefault((secret.start, KINDS.index(secret.kind), secret.end), secret)
    return [deduped[key] for key in sorted(deduped)]


def _redact_text(text: str, secrets: Iterable[Secret], placeholder: str) -> str:
    parts, cursor = [], 0
    for secret in secrets:
        if secret.start >= cursor:
            parts += text[cursor : secret.start], placeholder
        cursor = max(cursor, secret.end)
    return "".join([*parts, text[cursor:]])


def scan_secrets(
    docs: DataFrame, base_budget: int = UNFOLD_BASE, with_names: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, an array of (kind, start, end, encodings), for each row.

    Texts are never truncated. Null and empty texts yield an empty array. See ``find_secrets`` for the options.
    """
    ship_package(docs.sparkSession)

    @arrow_udf(_SECRETS_DDL)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_secrets(text.as_py(), base_budget, with_names) for text in texts],
            _SECRETS_ARROW_TYPE,
        )

    return docs.select(
        "doc_id", scan(make_valid_utf8(text_or_empty())).alias("secrets")
    )


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[REDACTED]",
    base_budget: int = UNFOLD_BASE,
    kinds: Collection[str] = KINDS,
) -> DataFrame:
    """Replace each run of overlapping secrets in ``text`` with ``placeholder``. Null texts stay null.

    Only secrets of the given ``kinds`` are redacted. Omit ``opaque`` to keep content that was too large to scan.
    """
    if unknown := sorted(set(kinds) - set(KINDS)):
        raise ValueError(
            f"unknown kind of secret {unknown[0]!r}; choose from {', '.join(KINDS)}"
        )
    ship_package(docs.sparkSession)

    def redact_document(text: str) -> str:
        return _redact_text(
            text,
            (
                secret
                for secret in find_secrets(text, base_budget)
                if secret.kind in kinds
            ),
            placeholder,
        )

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                redact_document(text.as_py()) if text.is_valid else None
                for text in texts
            ],
            pa.string(),
        )

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return map_slices(redact_batch, texts, pa.string())

    return docs.withColumn("text", redact(make_valid_utf8("text")))
