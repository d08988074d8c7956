import base64
import bz2
import gzip
import json
import lzma
import re
import zlib
from urllib.parse import quote, quote_plus

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm import decoding
from foldwise.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from tests.llm.builders import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    make_document_rows,
    make_random_text,
)

# All credentials in this file are fake test data.
ASSIGNMENT = 'password = "not-a-real-one"'
ACCESS_KEY = "AKIA" + "MADEUP00" * 2


def encode_base64(content):
    return base64.b64encode(content).decode()


ENCODERS = {
    "url": lambda text: quote(text, safe=""),
    "unicode": lambda text: "".join(f"\\u{ord(char):04x}" for char in text),
    "html": lambda text: "".join(f"&#{ord(char)};" for char in text),
    "base64": lambda text: encode_base64(text.encode()),
    "url-safe base64": lambda text: "path/"
    + base64.urlsafe_b64encode(text.encode()).decode().rstrip("="),
    "utf-16": lambda text: encode_base64(text.encode("utf-16-le")),
    "gzip": lambda text: encode_base64(gzip.compress(text.encode(), mtime=0)),
    "zlib": lambda text: encode_base64(zlib.compress(text.encode())),
    "bzip2": lambda text: encode_base64(bz2.compress(text.encode())),
    "xz": lambda text: encode_base64(lzma.compress(text.encode(), preset=0)),
}


def extract_secrets(text):
    return [
        (secret.kind, text[secret.start : secret.end], secret.encodings)
        for secret in find_secrets(text)
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f"😀 {ASSIGNMENT}", [("assign", "not-a-real-one", ())]),
        ("API_KEY:abcde, toKen='abcdef' toKen=abcdef", [("assign", "abcdef", ())]),
        (f"{ACCESS_KEY} {ACCESS_KEY[:-1]}", [("access", ACCESS_KEY, ())]),
        (
            f"token={'0f' * 12} {'0f' * 11}0",
            [("assign", "0f" * 12, ()), ("hex", "0f" * 12, ())],
        ),
        ("é %41 secret%3Dab%63def%21 100%", [("assign", "ab%63def", ("url",))]),
        ("secret%253Dabcde%2566", [("assign", "abcde%2566", ("url", "url"))]),
        (quote_plus(ASSIGNMENT), [("assign", "not-a-real-one", ("form+url",))]),
        ("token%3Dabc+def+%3D", [("assign", "abc+def+%3D", ("url",))]),
        (json.dumps(ASSIGNMENT), [("assign", "not-a-real-one", ("quoting",))]),
        ("ｔｏ​ken＝abcdef", [("assign", "abcdef", ("unicode-form",))]),
        (
            f"x {encode_base64(b'token=abcdef and so on')}",
            [("assign", encode_base64(b"abcdef"), ("base64",))],
        ),
        (
            f"Donaudampfschifffahrtsgesellschaft 50%25 {encode_base64(b'nothing to be seen here')}",
            [],
        ),
    ],
)
def test_spans_locate_secret_in_original_text(text, expected):
    assert extract_secrets(text) == expected


@settings(deadline=None, max_examples=60, derandomize=True)
@given(st.lists(st.sampled_from(sorted(ENCODERS)), min_size=1, max_size=4))
def test_decodes_nested_encodings(encodings):
    encoded = ASSIGNMENT
    for encoding in encodings:
        encoded = ENCODERS[encoding](encoded)
    secrets = find_secrets(f"before {encoded} after")
    assert "assign" in {secret.kind for secret in secrets}
    assert all(7 <= secret.start < secret.end <= 7 + len(encoded) for secret in secrets)


def test_decodes_line_wrapped_base64():
    wrapped = base64.encodebytes(f"{'.' * 50} {ACCESS_KEY}".encode()).decode()
    assert [(secret.kind, secret.encodings) for secret in find_secrets(wrapped)] == [
        ("access", ("wrapping", "base64"))
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_decodes_line_wrapped_base64_in_json_string(line_end):
    wrapped = json.dumps(
        base64.encodebytes(f"{'.' * 50} {ACCESS_KEY}".encode())
        .decode()
        .replace("\n", line_end)
    )
    assert [secret[::3] for secret in find_secrets(wrapped)] == [
        ("access", ("quoting", "wrapping", "base64"))
    ]


@pytest.mark.parametrize(
    "equals", ["%" + "25" * 2000 + "3D", "&" + "amp;" * 2000 + "#61;"]
)
def test_deeply_nested_escape_decodes_in_two_layers(equals):
    (secret,) = (
        match for match in extract_secrets(f"password{equals}abcdef123") if match[2]
    )
    assert secret[:2] == ("assign", "abcdef123") and len(secret[2]) == 2


@given(
    st.lists(
        st.sampled_from(
            ["Token", "api_KEY", "AKIA", "MADEUP00", "0123abcd" * 2, *"=: 'é."]
        )
    )
)
def test_plaintext_secrets_match_reference_regexes(parts):
    text = "".join(parts)
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    matches = [
        (match.start(1), 0, "assign", match.end(1), 6)
        for match in re.finditer(assignment_pattern, text)
    ]
    matches += [
        (match.start(), 1, "access", match.end(), 20)
        for match in re.finditer("AKIA[A-Z0-9]+", text)
    ]
    matches += [
        (match.start(), 2, "hex", match.end(), 24)
        for match in re.finditer("[0-9a-f]+", text)
    ]
    expected = [
        (kind, start, end, ())
        for start, _, kind, end, min_len in sorted(matches)
        if end - start >= min_len
    ]
    assert [secret for secret in find_secrets(text) if not secret.encodings] == expected


def test_decodes_mixed_escape_types_in_one_secret():
    assert extract_secrets("a %41\nb\ntoken&#61;ab%63def\nc") == [
        ("assign", "ab%63def", ("html+url",))
    ]


def test_word_list_after_long_line_is_not_flagged():
    assert (
        find_secrets("\n".join([make_random_text(1, 5000), "Z" * 64, *["Word"] * 400]))
        == []
    )


@pytest.mark.parametrize("line_end", ["\n", " "])
def test_long_text_with_benign_escapes_is_not_flagged(line_end):
    escapes = [
        "x%25252520y",
        "R&amp;amp;amp;amp;D",
        json.dumps(json.dumps(json.dumps("café"))),
        "ｗｉｄｅ",
    ]
    assert (
        find_secrets(
            "\n".join([make_random_text(2, 60_000), *escapes]).replace("\n", line_end)
        )
        == []
    )


def test_cyclic_decoding_terminates(monkeypatch):
    def decode_reversed(text):
        yield decoding.Decoded("mirror", text[::-1], lambda *_: (0, 12))

    monkeypatch.setattr(decoding, "unescaped", decode_reversed)
    assert find_secrets("fedcba=nekot") == [("assign", 0, 12, ("mirror",))]


def test_reports_decompression_bomb_and_continues_scanning():
    bomb = encode_base64(bz2.compress(b" " * 20_000_000))
    assert [
        kind for kind, *_ in extract_secrets(f"{bomb} {ENCODERS['gzip'](ASSIGNMENT)}")
    ] == ["opaque", "assign"]


@pytest.mark.parametrize(
    ("last_line", "kinds"), [("done", []), (ASSIGNMENT, ["assign"])]
)
def test_large_gzipped_log_is_fully_scanned(last_line, kinds):
    log = ENCODERS["gzip"]("GET index 200 ok\n" * 800_000 + last_line)
    assert [secret.kind for secret in find_secrets(log)] == kinds


@pytest.mark.parametrize("compression", decoding.COMPRESSIONS)
@pytest.mark.parametrize("chunk_bytes", [1, 7, 50])
def test_detection_is_independent_of_chunk_boundaries(
    monkeypatch, compression, chunk_bytes
):
    wrapped = base64.encodebytes(f"{'.' * 50} {ACCESS_KEY}".encode()).decode()
    payloads = [
        ASSIGNMENT,
        wrapped,
        *(encode(ASSIGNMENT) for encode in ENCODERS.values()),
    ]
    texts = [
        ENCODERS[compression](f"a line, and\nthen {payload} (end)")
        for payload in payloads
    ]
    expected = [{secret.kind for secret in find_secrets(text)} for text in texts]
    monkeypatch.setattr(decoding, "CHUNK_BYTES", chunk_bytes)
    assert (
        all(expected)
        and [{secret.kind for secret in find_secrets(text)} for text in texts]
        == expected
    )


def test_reports_nested_decompression_bomb_of_repeated_lines():
    bomb = encode_base64(gzip.compress(gzip.compress(b"line\n" * 1_000_000)))
    assert [secret.kind for secret in find_secrets(bomb, 10**5)] == ["opaque"]


def test_decompression_limit_is_configurable():
    log = ENCODERS["bzip2"](" " * 100_000 + ASSIGNMENT)
    assert [
        [secret.kind for secret in find_secrets(log, limit)] for limit in (10**3, 10**6)
    ] == [["opaque"], ["assign"]]


def test_redaction_can_skip_oversized_payloads(spark):
    log = ENCODERS["bzip2"](" " * 100_000)
    df = make_corpus(spark, make_document_rows([f"{log} {ACCESS_KEY}"]))
    assert redact_secrets(df, "*", 10**3).first().text.startswith("*")
    assert (
        redact_secrets(df, "*", 10**3, ["assign", "access", "hex"]).first().text
        == f"{log} *"
    )
    with pytest.raises(ValueError, match="unknown kind of secret 'pin'"):
        redact_secrets(df, kinds=["pin"])


def test_dataframes_are_fully_scanned_and_redacted(spark):
    texts = [
        f"{make_random_text(1, 50_000)} token={'0f' * 12}, {ACCESS_KEY}.",
        f"a {quote(ASSIGNMENT)} b",
    ]
    df = make_corpus(spark, [*make_document_rows(texts), *EDGE_CASE_ROWS])
    expected = [
        (
            row[0],
            [(*secret[:3], list(secret[3])) for secret in find_secrets(row[1] or "")],
        )
        for row in df.collect()
    ]
    assert scan_secrets(df).collect() == expected

    redacted = [
        f"{make_random_text(1, 50_000)} token=[REDACTED], [REDACTED].",
        "a password%20%3D%20%22[REDACTED]%22 b",
    ]
    expected = [
        (*row, *CONFLICTING_COLUMNS)
        for row in [*make_document_rows(redacted), *EDGE_CASE_ROWS]
    ]
    assert sort_rows(redact_secrets(df).collect()) == sort_rows(expected)
    assert scan_secrets(make_corpus(spark, [])).collect() == []
