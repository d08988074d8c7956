import hashlib
import textwrap
from pathlib import Path

import pytest

from foldwise.llm.license_catalogue import known_licenses
from foldwise.llm.licenses import scan_licenses
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_document_rows,
    make_random_text,
)

FULL_TEXT = {
    identifier: text for identifier, text in known_licenses() if text.startswith("\n")
}


def collect_license_matches(spark, texts, catalogue=None):
    return [
        row[2:]
        for row in sorted(
            scan_licenses(
                make_corpus(spark, make_document_rows(texts)), catalogue
            ).collect()
        )
    ]


def test_each_catalogue_text_matches_exactly_one_license(spark):
    identifiers, texts = zip(*known_licenses())
    assert collect_license_matches(spark, texts) == [
        (identifier, [identifier]) for identifier in identifiers
    ]


def test_full_match_ignores_cosmetic_differences_but_not_changed_terms(spark):
    mit = FULL_TEXT["MIT"]
    bsd = FULL_TEXT["BSD-3-Clause"]
    # The copyright holders are fictitious.
    variants = [
        f"MIT Licence\r\n\r\nCopyright (c) 2024 A. Nobody\r\n{mit.replace('sublicense', 'sub-licence').upper()}",
        textwrap.indent(
            "© Example Ltd\n" + textwrap.fill(mit.replace(" and ", " & "), 31), " * "
        ),
        "Copyright 1999, Example\nAll rights reserved.\n"
        + bsd.replace("HOLDER", "OWNER").replace("2. ", "(b) "),
        mit.replace("without restriction", "with restriction"),
        f"{mit}\nThe Software shall be used for Good.",
    ]
    assert [
        full_match for full_match, _ in collect_license_matches(spark, variants)
    ] == ["MIT", "MIT", "BSD-3-Clause", None, None]


def test_detects_embedded_license_notices(spark):
    texts = [
        f"{make_random_text(1, 30_000)}\nThis file is released under the terms of the MIT licence\nLicensed under CC BY-NC 4.0.",
        f"{make_random_text(2, 30)}\n\nThis work is licensed under the GNU\nGeneral Public License, version 3.\n\n{make_random_text(3, 9)}",
        "It is not licensed under the MIT License.",
    ]
    assert collect_license_matches(spark, texts) == [
        (None, ["CC-BY-NC-4.0", "MIT"]),
        (None, ["GPL-3.0-only"]),
        (None, []),
    ]
    assert collect_license_matches(
        spark, ["Do as you PLEASE!"], [("Own", "do as you please")]
    ) == [("Own", ["Own"])]


def test_detects_embedded_full_license_texts(spark):
    mit = FULL_TEXT["MIT"]
    bsd = FULL_TEXT["BSD-3-Clause"]
    paragraphs = [
        " ".join(paragraph.split()) for paragraph in mit.strip().split("\n\n")
    ]
    # The copyright holder is fictitious.
    expected = {
        f"/* Copyright 2024 Example{textwrap.indent(bsd, ' * ')}\n */\nint main() {{}}": [
            "BSD-3-Clause"
        ],
        f"{make_random_text(1, 40)}{mit}{FULL_TEXT['BSD-2-Clause']}{mit}\n\n{make_random_text(2, 40)}": [
            "BSD-2-Clause",
            "MIT",
        ],
        "\n".join([make_random_text(3, 40), *paragraphs, make_random_text(4, 40)]): [
            "MIT"
        ],
        "\n\n".join(
            [*paragraphs[:2], "The Software shall be used for Good.", paragraphs[2]]
        ): [],
        "\n\n".join(paragraphs[::-1]): [],
        paragraphs[0]: [],
    }
    assert collect_license_matches(spark, list(expected)) == [
        (None, licenses) for licenses in expected.values()
    ]
    assert (
        scan_licenses(make_corpus(spark, make_document_rows(paragraphs[:1]) * 3))
        .first()
        .licenses
        == []
    )


def test_handles_edge_cases_and_empty_input(spark):
    results = scan_licenses(make_corpus(spark, EDGE_CASE_ROWS)).collect()
    assert [row[2:] for row in results] == [(None, [])] * len(set(EDGE_CASE_ROWS))
    assert collect_license_matches(spark, []) == []


def test_published_licenses_fully_match_regardless_of_line_wrapping(spark):
    identifiers = {
        "BSD": "BSD-3-Clause",
        "GPL-2": "GPL-2.0-only",
        "GPL-3": "GPL-3.0-only",
        "LGPL-3": "LGPL-3.0-only",
    }
    identifiers |= {"LGPL-2.1": "LGPL-2.1-only"} | {
        name: name for name in ("Apache-2.0", "MPL-2.0", "CC0-1.0")
    }
    paths = {
        identifier: Path("/usr/share/common-licenses", name)
        for name, identifier in identifiers.items()
    }
    if not all(path.exists() for path in paths.values()):
        pytest.skip("this system has no copies of the common licences")
    expected = {}
    for identifier, path in paths.items():
        text = path.read_text()
        rewrapped = "\n\n".join(
            textwrap.fill(" ".join(paragraph.split()), 41)
            for paragraph in text.split("\n\n")
        )
        expected |= dict.fromkeys(
            [text, rewrapped, textwrap.fill(" ".join(text.split()), 23)], identifier
        )
    apache = paths["Apache-2.0"].read_text()
    # The copyright holder and the added term are fictitious.
    with_copyright = apache.replace("[yyyy] [name of copyright owner]", "2024 Example")
    expected |= dict.fromkeys(
        [with_copyright, apache.split("END OF TERMS")[0]], "Apache-2.0"
    )
    *matches, modified_match = collect_license_matches(
        spark, [*expected, f"{apache}\nNo use on Sundays."]
    )
    assert (
        matches == [(identifier, [identifier]) for identifier in expected.values()]
        and modified_match[0] is None
    )


def test_digests_match_reference_and_ties_break_alphabetically(spark):
    texts = [
        make_random_text(seed, 30 * seed).replace("w1", "(É-W1,") for seed in range(5)
    ]
    expected = [
        hashlib.sha256("".join(filter(str.isalnum, text.lower())).encode()).hexdigest()
        for text in texts
    ]
    assert [
        row.digest
        for row in sorted(
            scan_licenses(make_corpus(spark, make_document_rows(texts))).collect()
        )
    ] == expected
    assert collect_license_matches(
        spark, ["Be kind."], [("B", "be kind"), ("A", "BE KIND!")]
    ) == [("A", ["A", "B"])]
